"""Test inverted index search against a brute-force scan of every document for every window."""

import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm import decontamination, queries
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def match_end(words, start, window, slack):
    remaining = list(window)
    for end, word in enumerate(words[start : start + len(window) + slack], start + 1):
        if word == remaining[0]:
            del remaining[0]
            if not remaining:
                return end
    return None


def brute_force_matches(rows, items, width=10, slack=0):
    windows_by_first_word = defaultdict(list)
    for item_id, text in items:
        words = tokenize(text)
        for offset in range(max(len(words) - width + 1, bool(words))):
            windows_by_first_word[words[offset]].append(
                (item_id, words[offset : offset + width])
            )
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, window in windows_by_first_word.get(word, ()):
                if end := match_end(words, start, window, slack):
                    matched_positions.update(range(start, end))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_item_ids - {None}))
        )


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    )


def report(spark, index, items, **options):
    rows = decontamination.contamination_report(
        index, benchmark(spark, items), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"])) for row in rows
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(spark, sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(spark, sample_dir, "benchmark", "item_id", "text")
    expected = Counter(
        (doc_id, n_words, n_hit, len(ids), sha256(",".join(ids)), n_hit > 0)
        for doc_id, n_words, n_hit, ids in brute_force_matches(rows, items)
    )
    assert any(row[-1] for row in expected)
    assert (
        collect_multiset(queries.benchmark_contamination(spark, sample_dir)) == expected
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    items = [
        (1, None),
        (2, " ,"),
        (10, "ONE!"),
        (9, "one"),
        (9, "one"),
        (9, "spam " * 12),
    ]
    items += [
        (None, random_text(8, 20)),
        (3, random_text(6, 11)),
        (4, "中文 😀"),
        (5, random_text(11, 30, 200_000)),
    ]
    index = decontamination.build_index(documents(spark, edge_case_documents()))
    assert report(spark, index, items) == Counter(
        brute_force_matches(edge_case_documents(), items)
    )
    assert report(spark, index, []) == Counter(
        brute_force_matches(edge_case_documents(), [])
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_corpus_without_words(spark, rows):
    index = decontamination.build_index(documents(spark, rows))
    assert report(spark, index, [(1, "a b")]) == Counter(brute_force_matches(rows, []))


@pytest.mark.parametrize("slack, segment_bytes", [(0, 300), (2, 300), (2, 10**6)])
def test_phrase_and_proximity_matches_are_independent_of_segment_size(
    spark, folder, slack, segment_bytes
):
    rows = [(n, random_text(n, n % 23, vocabulary=5)) for n in range(150)]
    items = [(n, random_text(-n, 3 + n, vocabulary=5)) for n in range(5)]
    decontamination.build_index(documents(spark, rows), folder / "index", segment_bytes)
    index = decontamination.read_index(folder / "index")
    actual = report(spark, index, items, width=5, slack=slack)
    assert actual == Counter(brute_force_matches(rows, items, 5, slack))


def test_matches_are_independent_of_benchmark_block_size(spark):
    index = decontamination.build_index(
        documents(spark, [(n, random_text(n, 40)) for n in range(30)])
    )
    benchmark_df = benchmark(spark, [(n, random_text(n, 12)) for n in range(0, 60, 2)])
    expected = collect_multiset(decontamination.find_matches(index, benchmark_df))
    assert len(expected) == 15
    assert (
        collect_multiset(
            decontamination.find_matches(index, benchmark_df, block_bytes=800)
        )
        == expected
    )


def test_drops_only_contaminated_rows_when_doc_ids_are_duplicated(spark):
    clean_rows = [
        (1, random_text(1, 30)),
        (2, random_text(0, 9)),
        (2, random_text(0, 9)),
        (None, "x"),
        (3, None),
    ]
    docs_df = documents(
        spark, [*clean_rows, (1, random_text(0, 10)), (None, random_text(0, 15))]
    )
    decontaminated_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, [(0, random_text(0, 20))])
    )
    assert decontaminated_df.columns == docs_df.columns
    assert collect_multiset(decontaminated_df, "doc_id", "text") == Counter(clean_rows)
