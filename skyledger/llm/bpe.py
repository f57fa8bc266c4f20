"""Shuffle-free byte-level BPE encoding and decoding of documents.

Each task processes its texts in batches: it builds a trie of the batch's distinct words, encodes
them in a single traversal (`bpe_trie`) and maps the token ids back to every occurrence. Ids are
packed into one binary value as little-endian uint32, the layout that training loaders memory-map.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from skyledger.llm.arrays import (
    lengths_to_offsets,
    pack_strings,
    ranges,
    unpack_strings,
)
from skyledger.llm.batches import map_columns
from skyledger.llm.bpe_trie import TrieEncoder, WordTrie
from skyledger.llm.bpe_vocabulary import Vocabulary

# Pre-tokenization regex for byte-level BPE. Merges never cross word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes of text per trie. Larger batches share more words and prefixes but use more memory.
TRIE_BYTES = 8 * 2**20

ID_TYPE = np.dtype("<u4")

_WHITESPACE_CHARS = re.findall(r"\s", "".join(map(chr, range(0x3001))))
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `n_tokens` and `token_ids` for each input row.

    Null and empty texts produce no tokens, and texts are never truncated. Special tokens that
    appear in a text map to their own ids, but none are inserted. With `round_trip`, the ids are
    also decoded into `decoded` in the same pass. Null ids and duplicate rows are preserved.
    """
    encoder = TrieEncoder(vocabulary)
    tokens = _token_table(vocabulary)

    def encode(texts: pa.Array) -> list:
        ids = _encode(texts, encoder)
        counts = pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
        return [counts, ids, *(_decode(ids, tokens) if round_trip else [])]

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return map_columns(
        docs.select("doc_id", "text"), ["text"], encode, schema, TRIE_BYTES
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `text` for each row.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode = partial(_decode, tokens=_token_table(vocabulary))
    return map_columns(
        encoded.select("doc_id", "token_ids"), ["token_ids"], decode, "text string"
    )


def _encode(texts: pa.Array, encoder: TrieEncoder) -> pa.Array:
    # A space after a non-whitespace character always starts a word. Splitting there is cheap, and
    # the pre-tokenization regex then only has to run on distinct chunks.
    data, offsets = unpack_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[data[:-1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pack_strings(data, boundaries).dictionary_encode()

    words, counts = _pretokenize(chunks.dictionary, encoder.vocabulary)
    words = words.dictionary_encode()
    encoded_words = _encode_words(words.dictionary, encoder)
    encoded_chunks = _concat_strings(
        encoded_words.take(words.indices), lengths_to_offsets(counts)
    )
    return _concat_strings(
        encoded_chunks.take(chunks.indices), np.searchsorted(boundaries, offsets)
    )


def _pretokenize(
    chunks: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split chunks into special tokens and words, returned flattened with per-chunk counts."""
    special = sorted(
        (token.decode() for token in vocabulary.special), key=len, reverse=True
    )
    split_on_special = re.compile(
        f"({'|'.join(map(re.escape, special)) or '(?!)'})"
    ).split
    # The definition of a letter depends on the Unicode version, so use the same regex engine
    # that tokenizer files are built with.
    find_words = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str

    def split(chunk: bytes) -> list[str]:
        words = []
        for part in split_on_special(chunk.decode(errors="replace")):
            words += (
                [part] if part in special else [word for word, _ in find_words(part)]
            )
        return words

    is_word = pc.match_substring_regex(chunks.view(pa.large_string()), r"^ ?\pL+$")
    to_split = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    parts = pa.array(
        map(split, chunks.take(to_split).to_pylist()), pa.list_(chunks.type)
    )
    counts = np.ones(len(chunks), np.int64)
    starts = np.arange(len(chunks))
    counts[to_split], starts[to_split] = (
        parts.value_lengths(),
        len(chunks) + parts.offsets[:-1].to_numpy(),
    )
    return pa.concat_arrays([chunks, parts.values]).take(ranges(starts, counts)), counts


def _encode_words(words: pa.Array, encoder: TrieEncoder) -> pa.Array:
    order = pc.sort_indices(words).to_numpy()
    ids, offsets = encoder.encode(WordTrie.of(words.take(order)))
    encoded = pack_strings(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize).take(
        np.argsort(order)
    )
    special = encoder.vocabulary.special
    special_ids = [
        np.array(token_id, ID_TYPE).tobytes() for token_id in special.values()
    ]
    special_indices = pc.index_in(words, pa.array(list(special), words.type))
    return pc.coalesce(
        pa.array(special_ids, encoded.type).take(special_indices), encoded
    )


def _decode(encoded: pa.Array, tokens: pa.Array) -> list[list[str]]:
    data, offsets = unpack_strings(encoded)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("token_ids must hold whole 32-bit integers")
    token_bytes = tokens.take(np.minimum(data.view(ID_TYPE), len(tokens) - 1))
    texts = _concat_strings(token_bytes, offsets // ID_TYPE.itemsize)
    return [[text.decode(errors="replace") for text in texts.to_pylist()]]


def _token_table(vocabulary: Vocabulary) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.tokens, b""], pa.large_binary())


def _concat_strings(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the strings between consecutive `bounds`."""
    data, offsets = unpack_strings(strings)
    return pack_strings(data, offsets[bounds])
