"""A positional inverted index segment, with phrase search by posting list intersection."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    slice_by_weight,
)
from skyledger.llm.words import Words

CANDIDATES_PER_STEP = 2**19

_GAP_TYPE = np.dtype("<u4")
_POSITION = 0xFFFFFFFF


def build_postings(words: Words) -> tuple[pa.Array, np.ndarray, bytes]:
    """Return the distinct terms, their frequencies, and their concatenated posting lists.

    Positions are numbered continuously across the segment's documents. They are delta-encoded
    modulo 2**32, because deltas compress well.
    """
    terms, term_ids = words.numbered()
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    return (
        terms,
        np.bincount(term_ids),
        np.diff(postings, prepend=0).astype(_GAP_TYPE).tobytes(),
    )


class Segment:
    """An index segment built from `build_postings` output and document `lengths` in words."""

    def __init__(
        self, terms: pa.Array, counts: np.ndarray, gaps: bytes, lengths: np.ndarray
    ):
        self._terms = terms
        self._counts = counts
        self._lists = lengths_to_offsets(counts)
        self._first = lengths_to_offsets(lengths)
        positions = np.cumsum(np.frombuffer(gaps, _GAP_TYPE), dtype=np.uint32)
        # Pack term id and position into a sorted key so one binary search covers all posting lists.
        self._postings = np.append(
            lengths_to_parent_indices(counts) << 32 | positions, np.iinfo(np.int64).max
        )

    def look_up(self, terms: pa.Array) -> np.ndarray:
        """Return each term's id in this segment, or -1 if it is absent."""
        return pc.index_in(terms, self._terms.cast(terms.type)).fill_null(-1).to_numpy()

    def find(self, phrases: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Search for each row of term ids, yielding arrays of phrase row, document, start and end.

        A match has the terms in order, with at most `slack` intervening words in total. It starts
        at the first term and uses the earliest possible position for each subsequent term.
        """
        rows = np.flatnonzero((phrases >= 0).all(axis=1))
        min_counts = self._counts[phrases[rows]].min(axis=1).astype(np.int64)
        for batch in slice_by_weight(min_counts * (slack + 1), CANDIDATES_PER_STEP):
            batch_phrases = phrases[rows[batch]].astype(np.int64)
            phrase_ids, starts = self._intersect(batch_phrases, slack)
            ends = starts + batch_phrases.shape[1]
            if slack:
                phrase_ids, starts, ends = self._trace(
                    batch_phrases, phrase_ids, starts, slack
                )
            doc_indices = np.searchsorted(self._first, ends) - 1
            doc_starts = self._first[doc_indices]
            matches = (
                rows[batch][phrase_ids],
                doc_indices,
                starts - doc_starts,
                ends - doc_starts,
            )
            yield tuple(column[starts >= doc_starts] for column in matches)

    def _intersect(
        self, phrases: np.ndarray, slack: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align posting lists by each term's offset in the phrase and intersect, rarest first."""
        offsets = np.argsort(self._counts[phrases], axis=1)
        terms = np.take_along_axis(phrases, offsets, axis=1)
        counts = self._counts[terms[:, 0]]
        phrase_ids = lengths_to_parent_indices(counts)
        rarest_positions = (
            self._postings[ranges(self._lists[terms[:, 0]], counts)] & _POSITION
        )
        starts = rarest_positions - offsets[phrase_ids, 0]
        for rank in range(1, phrases.shape[1]):
            expected = starts + offsets[phrase_ids, rank]
            found = (
                self._next(terms[phrase_ids, rank], np.maximum(expected - slack, 0))
                <= expected + slack
            )
            phrase_ids = phrase_ids[found]
            starts = starts[found]
        return phrase_ids, starts

    def _trace(
        self,
        phrases: np.ndarray,
        phrase_ids: np.ndarray,
        approx_starts: np.ndarray,
        slack: int,
    ):
        """Verify candidates by matching the phrase term by term from each possible start."""
        candidate_starts = np.maximum(approx_starts[:, None] - np.arange(slack + 1), 0)
        candidate_keys = np.unique(phrase_ids[:, None] << 32 | candidate_starts)
        phrase_ids = candidate_keys >> 32
        starts = candidate_keys & _POSITION
        ends = starts
        for offset in range(phrases.shape[1]):
            positions = self._next(phrases[phrase_ids, offset], ends)
            found = positions <= starts + (offset + slack if offset else 0)
            phrase_ids = phrase_ids[found]
            starts = starts[found]
            ends = positions[found] + 1
        return phrase_ids, starts, ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `positions`, or at least 2**32 if none."""
        return self._postings[
            np.searchsorted(self._postings, terms << 32 | positions)
        ] - (terms << 32)
