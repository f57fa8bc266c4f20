"""Detect licence text in documents in a single pass, without a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so comment
markers and line breaks are ignored. All phrases and templates are indexed in one suffix automaton,
and streaming a text through it gives the longest match ending at each word. Phrases must match in
full. Long template matches are chained in both document and template order, so a licence is still
detected when a name is inserted or a clause is omitted. Each licence has two templates: its grant
or file notice, and its full text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    runs,
)
from skyledger.llm.batches import map_columns
from skyledger.llm.license_texts import PHRASES, TEMPLATES, FULL_TEXTS
from skyledger.llm.suffix_automaton import SuffixAutomaton
from skyledger.llm.words import ALPHANUMERIC_LOWERCASE_RULE, split_words

LONG_MATCH_WORDS = 5
MAX_GAP_WORDS = 40
MIN_COVERAGE = 0.6

# Shorter matches, such as headings or legal boilerplate, do not identify a licence.
MIN_CLAUSE_WORDS = 20

FINDING = (
    "struct<label: string, start: long, end: long, coverage: double,"
    " covered: array<struct<start: long, end: long>>, whole_coverage: double>"
)


class Finding(NamedTuple):
    """A match at document words `start` to `end`, with the pattern fraction and spans it covers.

    The pattern may be just a phrase, grant or notice. `whole_coverage` is the fraction of the
    licence's full text matched at this location, so it is 1 only for a complete copy.
    """

    label: str
    start: int
    end: int
    coverage: float
    covered: list[tuple[int, int]]
    whole_coverage: float = 0.0


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    full_texts: Mapping[str, str] = FULL_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, licence `findings` in text order, and `score` for each row.

    `phrases` maps patterns to labels; `templates` and `full_texts` map labels to patterns. Every
    phrase occurrence is reported. A match chain is reported if it covers at least `min_coverage`
    of its pattern, unless it mostly overlaps a chain that covers more words. Ties are broken by
    higher coverage, then by label. Excerpts have the lowest priority: these are chains that reach
    `min_coverage` on individual clauses of a full text, with at least `MIN_CLAUSE_WORDS` words
    matched in those clauses.

    The score is the highest coverage of any phrase or chain, reported or not. Null and empty texts
    have no words and score 0. Null ids and duplicate rows are preserved.
    """
    scanner = _Scanner(phrases, templates, full_texts, min_coverage)
    schema = f"n_words long, findings array<{FINDING}>, score double"
    return map_columns(docs.select("doc_id", "text"), ["text"], scanner.scan, schema)


@dataclass
class _Match:
    """An exact match at document words `start` to `end`; add `shift` for template positions."""

    start: int
    end: int
    shift: int
    chained: int = (
        0  # Number of template words covered by the best chain ending at this match
    )
    previous: "_Match | None" = None
    is_taken: bool = False


class _Scanner:
    def __init__(
        self,
        phrases: Mapping[str, str],
        templates: Mapping[str, str],
        full_texts: Mapping[str, str],
        least: float,
    ):
        patterns = pa.array(
            [*phrases, *templates.values(), *full_texts.values()], pa.string()
        )
        words = split_words(patterns, ALPHANUMERIC_LOWERCASE_RULE)
        self.terms, tokens = words.numbered()
        self.labels = [*phrases.values(), *templates, *full_texts]
        self.lengths = words.counts.tolist()
        indexed_texts = enumerate(full_texts.values(), len(phrases) + len(templates))
        self.clause_bounds = {
            pattern_id: _clause_bounds(text) for pattern_id, text in indexed_texts
        }
        self.phrases = len(phrases)
        self.least_coverage = least
        self.phrase_lengths = sorted(set(self.lengths[: len(phrases)]) - {0})
        self.automaton = SuffixAutomaton(
            [s.tolist() for s in np.split(tokens, words.first[1:-1])]
        )

    def scan(self, texts: pa.Array) -> list:
        words = split_words(texts, ALPHANUMERIC_LOWERCASE_RULE)
        batch_terms, term_ids = words.numbered()
        tokens = pc.index_in(batch_terms, self.terms).fill_null(-1).to_numpy()[term_ids]

        # An out-of-vocabulary word resets the automaton to its root, so a single sentinel token can
        # replace all the text between runs of known words that are long enough to match.
        min_length = min([LONG_MATCH_WORDS, *self.phrase_lengths])
        starts, lengths = runs(tokens >= 0, lengths_to_parent_indices(words.counts))
        is_candidate = (tokens[starts] >= 0) & (lengths >= min_length)
        positions = ranges(starts[is_candidate], lengths[is_candidate] + 1)
        stream = tokens.take(positions, mode="clip")
        stream[lengths_to_offsets(lengths[is_candidate] + 1)[1:] - 1] = -1

        statistics = self.automaton.matching_statistics(stream.tolist(), min_length)
        stream_indices, states, match_lengths = np.fromiter(statistics, (np.int64, 3)).T
        doc_indices = words.text_of(positions[stream_indices])
        ends = positions[stream_indices] - words.first[doc_indices] + 1
        findings = [[]] * len(texts)
        scores = np.zeros(len(texts))
        rows = np.column_stack([doc_indices, ends, states, match_lengths]).tolist()
        for doc_index, doc_rows in groupby(rows, itemgetter(0)):
            findings[doc_index], scores[doc_index] = self._judge(doc_rows)
        return [words.counts, findings, scores]

    def _judge(self, statistics: Iterable[list[int]]) -> tuple[list[Finding], float]:
        findings = []
        matches = defaultdict(list)
        last_match = {}
        for _, end, state, match_length in statistics:
            findings += self._phrases_ending(end, state, match_length)
            if match_length < LONG_MATCH_WORDS:
                continue
            for pattern_id, template_end in self.automaton.occurrences(
                state, LONG_MATCH_WORDS
            ):
                diagonal = pattern_id, template_end - end
                if diagonal in last_match and last_match[diagonal].end == end - 1:
                    last_match[diagonal].end = end
                elif pattern_id >= self.phrases:
                    last_match[diagonal] = _Match(
                        end - LONG_MATCH_WORDS, end, template_end - end
                    )
                    matches[pattern_id].append(last_match[diagonal])
        candidates = [
            (pattern_id, self._finding(pattern_id, chain))
            for pattern_id, pattern_matches in matches.items()
            for chain in _chain_matches(pattern_matches)
        ]
        score = (
            1.0 if findings else max((f.coverage for _, f in candidates), default=0.0)
        )
        copies, excerpts = [], []
        for pattern_id, finding in candidates:
            if finding.coverage >= self.least_coverage:
                copies.append(finding)
            elif self._covers_clauses(pattern_id, finding.covered):
                excerpts.append(finding)
        full_text_findings = [
            f for pattern_id, f in candidates if pattern_id in self.clause_bounds
        ]
        findings = _with_full_text_coverage(
            findings + _resolve_overlaps(copies, excerpts), full_text_findings
        )
        return sorted(findings, key=lambda f: (f.start, f.end, f.label)), score

    def _covers_clauses(self, pattern_id: int, covered: list[tuple[int, int]]) -> bool:
        if pattern_id not in self.clause_bounds or _size(covered) < MIN_CLAUSE_WORDS:
            return False
        bounds = self.clause_bounds[pattern_id]
        matched = sum(np.diff(bounds.clip(start, end)) for start, end in covered)
        return (
            matched[matched >= self.least_coverage * np.diff(bounds)].sum()
            >= MIN_CLAUSE_WORDS
        )

    def _phrases_ending(
        self, end: int, state: int, match_length: int
    ) -> Iterator[Finding]:
        for length in self.phrase_lengths:
            if length > match_length:
                return
            for pattern_id, _ in self.automaton.occurrences(state, length):
                if pattern_id < self.phrases and self.lengths[pattern_id] == length:
                    yield Finding(
                        self.labels[pattern_id], end - length, end, 1.0, [(0, length)]
                    )

    def _finding(self, pattern_id: int, chain: list[_Match]) -> Finding:
        covered = []
        for match in chain:
            start = match.start + match.shift
            if covered and start <= covered[-1][1]:
                start = covered.pop()[0]
            covered.append((start, match.end + match.shift))
        coverage = _size(covered) / self.lengths[pattern_id]
        return Finding(
            self.labels[pattern_id], chain[0].start, chain[-1].end, coverage, covered
        )


def _clause_bounds(text: str) -> np.ndarray:
    """Return the starting word offset of each clause, followed by the total word count."""
    clauses = pa.array(re.split(r"\n\s*\n", text, flags=re.ASCII), pa.string())
    return lengths_to_offsets(split_words(clauses, ALPHANUMERIC_LOWERCASE_RULE).counts)


def _chain_matches(matches: list[_Match]) -> Iterator[list[_Match]]:
    """Group one template's matches, given in text order, into chains and yield the best first."""
    window: list[_Match] = []
    for match in matches:
        window = [prev for prev in window if prev.end + MAX_GAP_WORDS >= match.start]
        match.chained = length = match.end - match.start
        for prev in window:
            advance = match.end - prev.end
            gain = min(length, advance, advance + match.shift - prev.shift)
            if gain > 0 and prev.chained + gain > match.chained:
                match.chained, match.previous = prev.chained + gain, prev
        window.append(match)
    for node in sorted(matches, key=lambda match: -match.chained):
        chain = []
        while node and not node.is_taken:
            node.is_taken = True
            chain.append(node)
            node = node.previous
        if chain:
            yield chain[::-1]


def _resolve_overlaps(copies: list[Finding], excerpts: list[Finding]) -> list[Finding]:
    """Keep the best finding for each span, since related licences can match the same text."""

    def sort_by_priority(findings: list[Finding]) -> list[Finding]:
        return sorted(findings, key=lambda f: (-_size(f.covered), -f.coverage, f.label))

    selected, covered_positions = [], set()
    for finding in sort_by_priority(copies) + sort_by_priority(excerpts):
        span = range(finding.start, finding.end)
        if 2 * len(covered_positions.intersection(span)) <= len(span):
            selected.append(finding)
            covered_positions.update(span)
    return selected


def _with_full_text_coverage(
    findings: list[Finding], full_text_findings: list[Finding]
) -> Iterator[Finding]:
    """Set `whole_coverage` from the best overlapping full-text finding of the same licence."""
    coverage_by_label = defaultdict(dict)
    for f in sorted(full_text_findings, key=lambda f: f.coverage):
        coverage_by_label[f.label].update(
            dict.fromkeys(range(f.start, f.end), f.coverage)
        )
    for f in findings:
        coverage = max(
            coverage_by_label[f.label].get(pos, 0.0) for pos in range(f.start, f.end)
        )
        yield f._replace(whole_coverage=coverage)


def _size(spans: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)
