"""Batch BPE encoding of words in a single depth-first traversal of their trie.

Every prefix of a valid BPE encoding is also valid, and a token sequence is valid if and only if
every adjacent pair is compatible (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A prefix's encoding is therefore determined by its last token: the only token that ends there and is
compatible with the last token of the preceding bytes. That state is computed once per trie node,
regardless of how many words share the node.
"""

from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    unpack_strings,
)
from skyledger.llm.bpe_vocabulary import Vocabulary

# Both encoder caches are cleared when either exceeds this many entries.
MEMO_ENTRIES = 2**19


@dataclass(frozen=True)
class WordTrie:
    """Trie nodes in depth-first order, each with a depth, a byte label and an end-of-word flag."""

    depths: np.ndarray
    labels: np.ndarray
    ends_word: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "WordTrie":
        """Build a trie from distinct, non-empty words sorted in ascending order.

        Each word adds one node per byte after its longest common prefix (LCP) with the previous one.
        """
        data, offsets = unpack_strings(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        lcp = np.minimum(lengths, np.concatenate([[0], lengths])[:-1])
        positions = ranges(starts, lcp)
        word_indices = lengths_to_parent_indices(lcp)
        mismatch = data[positions] != data[positions - lengths[word_indices - 1]]
        np.minimum.at(
            lcp, word_indices[mismatch], (positions - starts[word_indices])[mismatch]
        )
        node_counts = lengths - lcp
        ends_word = np.zeros(node_counts.sum(), bool)
        ends_word[lengths_to_offsets(node_counts)[1:] - 1] = True
        return cls(
            ranges(lcp + 1, node_counts),
            data[ranges(starts + lcp, node_counts)],
            ends_word,
        )


class TrieEncoder:
    """BPE encoder that computes each trie node's last token from the state of its ancestors.

    Each node also tracks a *tail*: its longest suffix that is a prefix of some token. The tail and
    the next byte determine which tokens end at a child node.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        tokens = vocabulary.spellings
        self._symbols = {token: symbol for symbol, token in enumerate(tokens)}
        self._tails = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}
        )
        self._tail_numbers = {tail: index for index, tail in enumerate(self._tails)}
        self._steps: dict[int, tuple[int, tuple[tuple[int, int], ...]]] = {}
        self._follows: dict[int, bool] = {}

    def encode(self, trie: WordTrie) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and offsets of the trie's words, in sorted word order."""
        transitions = self._steps
        pair_cache = self._follows
        may_follow = self.vocabulary.may_follow
        if max(len(transitions), len(pair_cache)) > MEMO_ENTRIES:
            transitions.clear()
            pair_cache.clear()
        ids = self.vocabulary.ids
        # State of each node on the current path from the root, indexed by depth.
        tails, last_symbols, token_starts = (
            [0] * (trie.depths.max(initial=0) + 1) for _ in range(3)
        )
        reversed_ids = array("I")
        offsets = array("q", [0])
        for depth, byte, ends_word in zip(
            trie.depths.data, trie.labels.data, trie.ends_word.data
        ):
            transition_key = tails[depth - 1] << 8 | byte
            tails[depth], candidates = transitions.get(transition_key) or self._step(
                transition_key
            )
            for symbol, length in candidates:
                if not (start := depth - length):
                    break
                pair_key = last_symbols[start] << 32 | symbol
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    is_compatible = pair_cache[pair_key] = may_follow(
                        last_symbols[start], symbol
                    )
                if is_compatible:
                    break
            last_symbols[depth], token_starts[depth] = symbol, start
            if ends_word:
                while depth:
                    reversed_ids.append(ids[last_symbols[depth]])
                    depth = token_starts[depth]
                offsets.append(len(reversed_ids))
        offsets = np.asarray(offsets)
        endpoint_sums = np.repeat(offsets[:-1] + offsets[1:] - 1, np.diff(offsets))
        return (
            np.asarray(reversed_ids)[endpoint_sums - np.arange(len(endpoint_sums))],
            offsets,
        )

    def _step(self, transition_key: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Cache and return the next tail and its suffix tokens' (symbol, length), longest first."""
        tail = self._tails[transition_key >> 8] + bytes([transition_key & 0xFF])
        while tail not in self._tail_numbers:
            tail = tail[1:]
        suffixes = (tail[start:] for start in range(len(tail)))
        candidates = tuple(
            (self._symbols[s], len(s)) for s in suffixes if s in self._symbols
        )
        self._steps[transition_key] = self._tail_numbers[tail], candidates
        return self._steps[transition_key]
