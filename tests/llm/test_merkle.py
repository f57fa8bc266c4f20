"""Tests for Merkle fingerprints: checking equality by root hash and locating edits by subtree."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import merkle
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

LINES_STRATEGY = st.lists(
    st.sampled_from(["", " ", "# h", "a", "b", "é😀", "c", "dd", "e"]), max_size=12
)


@given(LINES_STRATEGY, LINES_STRATEGY)
def test_tree_comparison_matches_common_line_counts(old_lines, new_lines):
    old = "\n".join(old_lines)
    new = "\n".join(new_lines)
    trees = merkle.merkle_tree(old), merkle.merkle_tree(new)
    assert (trees[0][0] == trees[1][0]) == (old == new)

    _, similarity, removed, added = merkle.compare_trees(*trees)
    old_counts = Counter(old.split("\n"))
    new_counts = Counter(new.split("\n"))
    common_chars = sum(
        (len(line) + 1) * count for line, count in (old_counts & new_counts).items()
    )
    assert abs(similarity - 2 * common_chars / (len(old) + len(new) + 2)) < 1e-12
    for text, spans, lines in (
        (old, removed, old_counts - new_counts),
        (new, added, new_counts - old_counts),
    ):
        assert (
            Counter(
                line for start, end in spans for line in text[start:end].split("\n")
            )
            == lines
        )


def test_insertion_changes_at_most_two_sections():
    lines = [random_text(n, 8) for n in range(400)]
    before, after = (
        {section[0] for section in merkle.merkle_tree("\n".join(text))[2]}
        for text in (lines, [*lines[:100], "new", *lines[100:]])
    )
    assert len(before) > 30 and len(after - before) <= 2


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    actual = merkle.fingerprint_documents(
        documents(spark, edge_case_documents())
    ).collect()
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in edge_case_documents()
    ]
    pairs = {
        (text or "", row.fingerprint)
        for (_, text), row in zip(edge_case_documents(), actual)
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert merkle.fingerprint_documents(documents(spark, [])).isEmpty()


def test_locates_edits_using_only_stored_trees(spark):
    before = [
        (1, "aa\nbb\n\ncc"),
        (1, "aa\nbb\n\ncc"),
        (2, "same"),
        (3, "gone"),
        (None, "x"),
    ]
    after = [(1, "aa\nnew\nline\n\ncc"), (2, "same"), (4, "added"), (None, "y")]
    trees = (
        merkle.fingerprint_documents(documents(spark, rows)) for rows in (before, after)
    )
    [edit] = merkle.locate_edits(*trees).collect()
    assert (edit.doc_id, edit.removed, edit.added) == (1, [(3, 5)], [(3, 11)])


def test_compares_text_columns_within_each_row(spark):
    rows = [(1, "a\nb", "a\nb", "a\nc"), (None, None, "", "z")]
    versions_df = spark.createDataFrame(
        rows, "doc_id long, text string, copy string, other string"
    )
    comparisons = merkle.compare_texts(
        with_conflicting_columns(versions_df), ["copy", "other"], ["doc_id"]
    ).collect()
    assert [(row.copy.likeness, row.other.likeness) for row in comparisons] == [
        (1, 0.5),
        (1, 0),
    ]
    assert all(
        row.fingerprint == row.copy.fingerprint != row.other.fingerprint
        for row in comparisons
    )
