"""Super-k-mers: runs of consecutive word windows that share a minimiser.

A window's minimiser is its lowest-ranking short n-gram (Roberts et al., 2004). It depends only on
the window's words, so identical windows have the same minimiser at any position, and adjacent
windows usually share one. Each run is therefore shuffled to its bucket as one string (Li et al.,
"MSPKmerCounter", 2015), which takes about 3 times the size of the text instead of 35 times.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from skyledger.llm.arrays import runs
from skyledger.llm.words import Words, gram_hashes

MINIMISER_WORDS = 4
DICTIONARY_BYTES = 2**16

_RANK_LAST_FLAG = np.uint64(1 << 63)
_RANK_MASK = np.uint64(0x7FFFFFFF << 32)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Minimisers:
    """Selects minimisers that avoid bucket skew.

    The hot n-grams in `crowded` rank last, so a window uses a rarer n-gram if it has one. A window
    with only hot n-grams falls back to an n-gram two thirds of its own length. Any value of
    `crowded` finds the same duplicates, provided that all tasks use the same one.
    """

    def __init__(self, width: int, crowded: Sequence[int] = ()):
        self.width = width
        self.short = min(MINIMISER_WORDS, width)
        self.long = max(self.short, 2 * width // 3)
        # Hash-indexed bitmap of hot n-grams. A false positive only ranks one more n-gram last.
        self._shift = np.uint64(64 - (32 * len(crowded) + 1).bit_length())
        self._crowded = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._crowded[np.asarray(crowded, np.int64).view(np.uint64) >> self._shift] = (
            True
        )

    def super_kmers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word, exclusive end and minimiser of each super-k-mer.

        A run's windows share one occurrence of the minimiser, each at a different offset, so no
        two windows of one run are equal.
        """
        windows = words.windows(self.width)
        if not windows.size:
            return windows, windows, windows
        hashes = words.hashes()
        grams = gram_hashes(hashes, self.short)
        ranks = np.where(
            self._crowded[grams >> self._shift], _RANK_LAST_FLAG, grams & _RANK_MASK
        )
        min_ranks = _sliding_minimum(ranks, self.width - self.short + 1)[windows]
        minimisers = grams[min_ranks & _POSITION_MASK]
        if (all_hot := min_ranks >= _RANK_LAST_FLAG).any():
            grams = gram_hashes(hashes, self.long)
            fallback_ranks = _sliding_minimum(
                grams & _RANK_MASK, self.width - self.long + 1
            )
            min_ranks[all_hot] = fallback_ranks[windows[all_hot]]
            minimisers[all_hot] = grams[min_ranks[all_hot] & _POSITION_MASK]
        run_starts, run_lengths = runs(min_ranks, minimisers)
        starts = windows[run_starts]
        return (
            starts,
            starts + run_lengths + self.width - 1,
            minimisers[run_starts].view(np.int64),
        )


def _sliding_minimum(ranks: np.ndarray, window_size: int) -> np.ndarray:
    """Return each sliding window's minimum rank, with its leftmost position in the low 32 bits."""
    min_ranks = ranks | np.arange(len(ranks), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        covered += step
    return min_ranks


@dataclass(frozen=True)
class Packing:
    """Lossless Zstandard dictionary compression for strings too short to compress on their own."""

    dictionary: bytes

    @classmethod
    def fit(cls, samples: list[bytes]) -> "Packing":
        """Train the dictionary on samples, falling back to no dictionary if there are too few."""
        try:
            return cls(
                zstandard.train_dictionary(
                    DICTIONARY_BYTES, samples, k=200, d=6
                ).as_bytes()
            )
        except zstandard.ZstdError:
            return cls(b"")

    def packer(self):
        """Return a function that compresses a string. The function is not thread-safe."""
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            level=1, dict_data=zstd_dict, write_dict_id=False
        ).compress

    def unpacker(self):
        """Return a function that decompresses strings compressed by `packer`."""
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        ).decompress
