"""Tokenise a batch of texts into words, operating directly on their UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import pack_strings, ranges, unpack_strings

SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# A tokenisation rule is a `bytes.translate` table that maps every separator to a space.
WHITESPACE_RULE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
WHITESPACE_LOWERCASE_RULE = WHITESPACE_RULE.lower()
# Only ASCII is lowercased or treated as a separator, so results don't depend on a Unicode version.
ALPHANUMERIC_LOWERCASE_RULE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch, indexed consecutively from 0 across all of its texts."""

    joined: bytes  # every word followed by one space
    starts: np.ndarray  # byte offset of each word in `joined`, then the end offset
    first: np.ndarray  # index of each text's first word, then the total word count
    sources: np.ndarray  # byte offset of each word in the original texts

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_idx, "right") - 1

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within one text."""
        return ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each [start, end) range, joined by single spaces."""
        spans = map(
            slice, self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
        )
        return map(self.joined.__getitem__, spans)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = pack_strings(self.joined, self.starts).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        uint64_view = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(8), strides=1
        )

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            """Hash blocks of up to eight bytes, salted with each word's remaining byte count."""
            mixed = uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            for salt in (remaining.view(np.uint64), _ODD_MULTIPLIER):
                mixed *= _ODD_MULTIPLIER
                mixed ^= (mixed >> np.uint64(32)) + salt
            return mixed

        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = hash_blocks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_blocks)
        offsets = 8 * ranges(np.ones_like(extra_blocks), extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Split texts into words using a tokenisation rule. A null text has no words."""
    data, offsets = unpack_strings(texts)
    translated = np.frombuffer(
        np.insert(data, offsets[1:], SPACE).tobytes().translate(rule), np.uint8
    )
    in_word = translated != SPACE
    prev_in_word = np.roll(in_word, 1)
    starts, ends = np.flatnonzero(in_word != prev_in_word).reshape(-1, 2).T
    first_word_idx = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Words(
        joined=translated[in_word | prev_in_word].tobytes(),
        starts=np.concatenate([[0], np.cumsum(ends - starts + 1)]),
        first=first_word_idx,
        sources=starts - np.repeat(np.arange(len(texts)), np.diff(first_word_idx)),
    )


def gram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of every complete n-gram, ordered by start position."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes += word_hashes[offset : offset + count]
        hashes *= _ODD_MULTIPLIER
    return hashes
