"""Test the license scan and its suffix automaton against direct search."""

import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.license_texts import BASE_PHRASES, TEMPLATES, FULL_TEXTS
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    read_table_rows,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12)


def reference_license_matches(doc_id, text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = {label: phrase.encode().split() for phrase, label in BASE_PHRASES.items()}
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def run_license_scan(spark, *texts):
    return scan_licenses(documents(spark, list(enumerate(texts))), phrases={}).collect()


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_and_occurrences(sequences, tokens):
    def find_occurrences(pattern):
        ends = (
            (n, end)
            for n, sequence in enumerate(sequences)
            for end in range(len(sequence) + 1)
        )
        return [
            (n, end)
            for n, end in ends
            if sequences[n][:end][-len(pattern) :] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for position, state, length in automaton.matching_statistics(tokens):
        prefix = tokens[: position + 1]
        assert length == len(prefix) or not find_occurrences(prefix[-length - 1 :])
        for size in range(1, length + 1):
            assert (
                sorted(automaton.occurrences(state, size))
                == find_occurrences(prefix[-size:])
                != []
            )


def test_query_matches_direct_search(spark, larger_sample_dir, folder):
    rows = (
        read_table_rows(spark, larger_sample_dir, "documents", "doc_id", "text")
        + edge_case_documents()
    )
    rows += [
        (1, "CC-BY cc by\nCC cc BY-SA"),
        (2, "all rights"),
        (3, "reserved"),
        (4, "cc byé"),
    ]
    rows += [
        (5, "all all rights reserved." * 3),
        (6, TEMPLATES["gpl-3.0"]),
        (7, "general public"),
    ]
    (folder / "documents.parquet").write_parquet(documents(spark, rows))
    actual = queries.license_scan(spark, folder.path).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        reference_license_matches(*row) for row in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_distinguishes_similar_licenses_in_code_comments(spark):
    comments = [text.replace("\n", "\n// ").upper() for text in TEMPLATES.values()]
    rows = run_license_scan(
        spark, *(random_text(1, 30) + comment for comment in comments)
    )
    actual = [[(f.label, f.start, f.coverage) for f in row.findings] for row in rows]
    assert actual == [[(label, 30, 1.0)] for label in TEMPLATES]


def test_matches_are_chained_across_edits_but_not_out_of_order_or_far_apart(spark):
    words = re.findall(r"\w+", TEMPLATES["mit"])
    edited, swapped, separated, repeated = run_license_scan(
        spark,
        " ".join([*words[:20], "Acme", "Ltd", *words[20:60], *words[70:]]),
        " ".join(words[50:] + words[:50]),
        " ".join([*words[:50], random_text(0, 100), *words[50:]]),
        " ".join(words * 2),
    )
    [finding] = edited.findings
    assert (
        finding.covered == [(0, 60), (70, len(words))] and finding.end == len(words) - 8
    )
    assert finding.coverage == edited.score == (len(words) - 10) / len(words)
    assert not swapped.findings and not separated.findings
    assert swapped.score == separated.score == 50 / len(words)
    assert [(f.start, f.coverage) for f in repeated.findings] == [
        (0, 1.0),
        (len(words), 1.0),
    ]


def count_words(text):
    return len(re.findall(r"[A-Za-z0-9]+", text))


def test_full_license_produces_one_finding_spanning_its_text(spark):
    assert FULL_TEXTS.keys() == TEMPLATES.keys()
    rows = run_license_scan(
        spark, *(f"{random_text(1, 30)} {text} the end" for text in FULL_TEXTS.values())
    )
    for row, (label, text) in zip(rows, FULL_TEXTS.items(), strict=True):
        actual = [
            (f.label, f.start, f.end, f.coverage, f.whole_coverage)
            for f in row.findings
        ]
        assert actual == [(label, 30, 30 + count_words(text), 1.0, 1.0)]


def test_grant_or_notice_only_partially_covers_full_license(spark):
    findings_by_label = {
        row.findings[0].label: row.findings[0]
        for row in run_license_scan(spark, *TEMPLATES.values())
    }
    assert all(findings_by_label[label].whole_coverage < 0.7 for label in TEMPLATES)
    expected_coverage = count_words(TEMPLATES["mit"]) / count_words(FULL_TEXTS["mit"])
    assert findings_by_label["mit"].whole_coverage == expected_coverage


def test_labels_body_clauses_but_not_headings(spark):
    clause_openings = {
        "apache-2.0": "6. Trademarks.",
        "gpl-2.0": "5. You are not required to accept",
        "gpl-3.0": "No covered work shall be deemed",
        "mpl-2.0": "5.2. If You initiate litigation",
    }
    clauses = {
        label: next(
            clause for clause in FULL_TEXTS[label].split("\n\n") if opening in clause
        )
        for label, opening in clause_openings.items()
    }
    heading, *rows = run_license_scan(
        spark, "END OF TERMS AND CONDITIONS", *clauses.values()
    )
    assert not heading.findings
    for row, (label, clause) in zip(rows, clauses.items(), strict=True):
        expected_coverage = count_words(clause) / count_words(FULL_TEXTS[label])
        actual = [(f.label, f.start, f.end, f.coverage) for f in row.findings]
        assert actual == [(label, 0, count_words(clause), expected_coverage)]


def test_empty_table_and_null_text(spark):
    assert not run_license_scan(spark)
    assert run_license_scan(spark, None) == [(0, 0, [], 0.0)]
