"""Language-agnostic surface features of text that require no vocabulary."""

import string

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import lengths_to_parent_indices, runs, unpack_strings
from skyledger.llm.words import WHITESPACE_LOWERCASE_RULE, gram_hashes, split_words

# Character classes that each get a ratio feature. Other ASCII characters count as symbols.
CHARACTER_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
}

FEATURES = (
    *CHARACTER_CLASSES,
    "symbols",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "symbol_words",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_five_grams",
)

# Smoothing terms added to the denominators, so that very short texts do not get extreme ratios.
# Repetition is smoothed most, since a short page may well have the same header and footer.
PADDING_BYTES = 20
PADDING_WORDS = 4
PADDING_GRAMS = 50

_SYMBOL_CLASS = len(CHARACTER_CLASSES)
_BYTE_TO_CLASS = {
    byte: class_id
    for class_id, members in enumerate(CHARACTER_CLASSES.values())
    for byte in members
}
_BYTE_CLASS_TABLE = np.array(
    [_BYTE_TO_CLASS.get(byte, _SYMBOL_CLASS) for byte in range(256)], np.uint8
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` over each full text. Null and empty texts give zeros."""
    data, offsets = unpack_strings(texts)
    sizes = np.diff(offsets)
    num_classes = _SYMBOL_CLASS + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, sizes) + _BYTE_CLASS_TABLE[data]
    )
    class_counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )

    words = split_words(texts, WHITESPACE_LOWERCASE_RULE)
    text_indices = lengths_to_parent_indices(words.counts)
    lengths = np.diff(words.starts) - 1
    hashes = words.hashes()

    def compute_word_ratio(
        indices: np.ndarray, weights: np.ndarray, smoothing: int = PADDING_WORDS
    ):
        return np.bincount(indices, weights, len(texts)) / (words.counts + smoothing)

    def count_grams(length: int) -> tuple[np.ndarray, np.ndarray]:
        positions = words.windows(length)
        grams = (gram_hashes(hashes, length)[positions] >> np.uint64(24)).view(np.int64)
        keys = np.sort(text_indices[positions] << 40 | grams)
        run_starts, counts = runs(keys)
        return keys[run_starts] >> 40, counts

    gram_counts = [count_grams(length) for length in (1, 2, 5)]
    top_word_counts = np.ones(len(texts), np.int64)
    np.maximum.at(top_word_counts, *gram_counts[0])
    return np.column_stack(
        [
            class_counts / (sizes[:, None] + PADDING_BYTES),
            np.log1p(words.counts),
            np.log1p(
                np.bincount(text_indices, lengths, len(texts))
                / np.maximum(words.counts, 1)
            ),
            compute_word_ratio(text_indices, lengths <= 3),
            compute_word_ratio(text_indices, lengths >= 15),
            compute_word_ratio(
                text_indices, _BYTE_CLASS_TABLE[data[words.sources]] == _SYMBOL_CLASS
            ),
            (top_word_counts - 1) / (words.counts + PADDING_WORDS),
            compute_word_ratio(
                text_indices[1:],
                (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1]),
            ),
            *(
                compute_word_ratio(indices, counts - 1, PADDING_GRAMS)
                for indices, counts in gram_counts
            ),
        ]
    )
