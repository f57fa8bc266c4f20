"""Test substring deduplication against a brute-force count of every window."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.substrings import remove_repeated_passages
from skyledger.llm.superkmers import Minimisers, Packing
from skyledger.llm.words import WHITESPACE_RULE, gram_hashes, split_words
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
    sha256,
    read_table_rows,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(rows, width):
    def get_windows(words):
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(
        window for _, text in rows for window in get_windows(words_of(text))
    )
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = [
            start
            for start, window in enumerate(get_windows(words))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), sha256(deduplicated_text)


def removed(spark, rows, width, partitions=3):
    results = remove_repeated_passages(
        documents(spark, rows, partitions), width
    ).collect()
    return Counter(
        (row.doc_id, n_words, n_removed, sha256(" ".join(words_of(row.text))))
        for row, n_words, n_removed in results
    )


def test_query_matches_brute_force(spark, larger_sample_dir):
    rows = read_table_rows(spark, larger_sample_dir, "documents", "doc_id", "text")
    assert collect_multiset(
        queries.substring_dedup(spark, larger_sample_dir)
    ) == Counter(brute_force_deduplicate(rows, 35))


def test_edge_case_rows_match_brute_force(spark):
    assert removed(spark, edge_case_documents(), 35) == Counter(
        brute_force_deduplicate(edge_case_documents(), 35)
    )


def test_empty_table(spark):
    assert not removed(spark, [], 35)


@pytest.mark.parametrize("width, vocabulary", [(1, 9_000), (3, 25), (14, 2)])
def test_removes_coincidental_duplicates_in_small_vocabularies(
    spark, width, vocabulary
):
    rows = [(n, random_text(n, n % 90, vocabulary)) for n in range(200)]
    assert removed(spark, rows, width) == Counter(brute_force_deduplicate(rows, width))


def test_removes_full_and_partial_copies_of_frequent_passage(spark):
    rng = random.Random(0)
    passage = random_text(-1, 80).split()
    rows = []
    for n in range(600):
        shared_words = (
            passage
            if n % 3 == 0
            else passage[rng.randrange(40) :][: rng.randrange(30, 40)]
        )
        rows.append(
            (
                n,
                f"{random_text(n + 2, n % 50)} {' '.join(shared_words)}\n{random_text(n + 1000, 20)}",
            )
        )
    assert removed(spark, rows, 35, partitions=8) == Counter(
        brute_force_deduplicate(rows, 35)
    )


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "  a\tb\nx y z\n\nc d "), (2, "x  y z"), (3, "x y  q"), (4, None)]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeated_passages(docs_df, 3).select("row.*")
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text", "kept") == Counter(
        [
            (1, "  a\tb\nc d ", "kept"),
            (2, "", "kept"),
            (3, "x y  q", "kept"),
            (4, None, "kept"),
        ]
    )


def test_super_kmers_cover_each_window_once_with_about_3x_expansion():
    words = split_words(
        pa.array([random_text(1, 20_000), "short", random_text(2, 35)]), WHITESPACE_RULE
    )
    starts, ends, _ = Minimisers(35).super_kmers(words)
    window_starts = [
        position
        for start, end in zip(starts, ends)
        for position in range(start, end - 34)
    ]
    assert window_starts == words.windows(35).tolist()
    assert (ends - starts).sum() < 3.3 * words.counts.sum()


def test_flagging_frequent_ngrams_prevents_bucket_skew():
    passage = random_text(0, 30)
    texts = [
        f"{random_text(n, 40)} {passage} {random_text(-n - 5000, 40)}"
        for n in range(1, 400)
    ]
    words = split_words(pa.array(texts), WHITESPACE_RULE)
    ngrams = gram_hashes(split_words(pa.array([passage]), WHITESPACE_RULE).hashes(), 4)

    def get_max_bucket_size(frequent_ngrams):
        return max(
            Counter(Minimisers(35, frequent_ngrams).super_kmers(words)[2]).values()
        )

    assert get_max_bucket_size([]) > 200
    assert get_max_bucket_size(ngrams.view(np.int64)) < 10


@pytest.mark.parametrize("samples", [0, 2, 2_000])
def test_packing_round_trip_is_lossless(samples):
    packing = Packing.fit([random_text(n, 50).encode() for n in range(samples)])
    for payload in (b"a", random_text(-1, 50).encode(), bytes(range(256))):
        assert packing.unpacker()(packing.packer()(payload)) == payload
