"""Test the trie-based BPE encoder and the decoder against the tokenizers library."""

import json
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import bpe, queries
from skyledger.llm.bpe_trie import WordTrie
from skyledger.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_documents,
    sha256,
    read_table_rows,
)


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_encodings(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), packed(ids), tokenizer.decode(
            ids, skip_special_tokens=False
        )


def encode_with_spark(spark, rows, vocabulary):
    return collect_multiset(
        bpe.encode_documents(documents(spark, rows), vocabulary, round_trip=True)
    )


def test_query_matches_reference_tokenizer(spark, larger_sample_dir, library):
    rows = reference_encodings(
        library,
        read_table_rows(spark, larger_sample_dir, "documents", "doc_id", "text"),
    )
    expected = Counter(
        (doc_id, count, sha256(ids), sha256(text)) for doc_id, count, ids, text in rows
    )
    assert (
        collect_multiset(queries.bpe_round_trip(spark, larger_sample_dir)) == expected
    )


@pytest.mark.parametrize(
    "rows", [edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_encodes_edge_case_rows(spark, library, vocabulary, rows):
    assert encode_with_spark(spark, rows, vocabulary) == Counter(
        reference_encodings(library, rows)
    )


def test_encodes_whitespace_contractions_special_tokens_and_unicode(
    spark, library, vocabulary
):
    rng = random.Random(0)
    fragments = [
        *" \n\t\x1c\x85\xa0\u2003\u3000'sStd1².!é中\ua7ce\u209d",
        "  ",
        "'ll",
        "'re",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|", "\n\n", "aaaa", "===="]

    def sample_fragment():
        return (
            rng.choice(fragments)
            if rng.random() < 0.9
            else chr(rng.randrange(0xE000, 0x40000))
        )

    rows = [
        (n, "".join(sample_fragment() for _ in range(n % 25))) for n in range(5_000)
    ]
    assert encode_with_spark(spark, rows, vocabulary) == Counter(
        reference_encodings(library, rows)
    )


def test_handles_unreachable_merges_and_duplicate_merge_results(spark, path, tmp_path):
    config = json.loads(path.read_text(encoding="utf-8"))
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["a", "bc"],
        ["aa", "abc"],
    ]
    byte_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    tokens = dict.fromkeys([*map("".join, merges), *byte_tokens])
    config["model"] |= {
        "merges": merges,
        "vocab": {token: n for n, token in enumerate(tokens)},
    }
    config_path = tmp_path / "small.json"
    config_path.write_text(json.dumps(config | {"added_tokens": []}))
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("aabc", k=n % 12))) for n in range(1_000)]
    expected = Counter(reference_encodings(Tokenizer.from_file(str(config_path)), rows))
    assert encode_with_spark(spark, rows, Vocabulary.from_file(config_path)) == expected


def test_decodes_arbitrary_token_ids(spark, library, vocabulary):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(limit) for _ in range(30)]
        for limit in (256, 50_257, 60_000) * 30
    ]
    rows = [*((n, packed(ids)) for n, ids in enumerate(sequences)), (None, None)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids binary")
    expected = [
        *enumerate(library.decode_batch(sequences, skip_special_tokens=False)),
        (None, ""),
    ]
    assert collect_multiset(bpe.decode_documents(encoded_df, vocabulary)) == Counter(
        expected
    )


def test_trie_stores_shared_prefix_once():
    trie = WordTrie.of(pa.array([b"car", b"card", b"care", b"cat", b"do"]))
    assert trie.labels.tobytes() == b"cardetdo"
    assert trie.depths.tolist() == [1, 2, 3, 4, 4, 3, 1, 2]
    assert trie.ends_word.tolist() == [0, 0, 1, 1, 1, 1, 0, 1]


def test_rejects_unsupported_tokenizer_types(path):
    with pytest.raises(ValueError, match="not plain byte-level BPE"):
        Vocabulary.from_file(path.with_name("word_bpe_49k.json"))
