"""Detect benchmark contamination in a corpus using a persisted positional inverted index.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The index is
partitioned by document: each row is a segment holding all postings for a few megabytes of text.
As a result, frequent terms cause no skew, postings are never shuffled during indexing or search,
and one index can be reused for any number of benchmarks.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import merge_spans
from skyledger.llm.batches import (
    DOCUMENT_KEY,
    split_batches,
    document_key,
    to_keyed_rows,
    map_partitions,
)
from skyledger.llm.postings import Segment, build_postings
from skyledger.llm.words import ALPHANUMERIC_LOWERCASE_RULE, split_words
from skyledger.operators.joins import lookup_join
from skyledger.storage.folder import Folder
from skyledger.storage.workspace import materialize, new_workspace

WINDOW_WORDS = 10
SEGMENT_BYTES = 4 * 2**20

# The benchmark is split by total size and broadcast in blocks of about this many bytes of text.
BLOCK_BYTES = 4 * 2**20

INDEX_SCHEMA = (
    f"keys array<{DOCUMENT_KEY}>, lengths array<long>,"
    " terms array<string>, counts array<int>, gaps binary"
)

# Segment rows are large, so the writer must check sizes after every row and keep row groups small.
_INDEX_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def build_index(
    docs: DataFrame, folder: Folder | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write an inverted index of `docs` to a new `folder` or to scratch space, and read it back."""

    def build_segments(batches):
        for chunk in split_batches(batches, limit=segment_bytes):
            words = split_words(chunk["text"], ALPHANUMERIC_LOWERCASE_RULE)
            terms, counts, gaps = build_postings(words)
            columns = (chunk["key"], words.counts, terms, counts)
            yield *(pa.ListArray.from_arrays([0, len(col)], col) for col in columns), [
                gaps
            ]

    folder = folder or new_workspace(docs.sparkSession, "inverted-index") / "segments"
    segments = map_partitions(
        docs.select(document_key(), "text"), build_segments, INDEX_SCHEMA
    )
    folder.write_parquet(segments, **_INDEX_OPTIONS)
    return read_index(folder)


def read_index(folder: Folder) -> DataFrame:
    """Read the index segments written by `build_index`."""
    return folder.spark.read.schema(INDEX_SCHEMA).parquet(folder.path)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slack: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find benchmark n-grams, returning document `key`, `item_id` as a string, `start` and `end`.

    Each n-gram is a window of `width` consecutive words of an item. A shorter item yields a single
    window, and an item without words yields none. `slack` 0 requires an exact phrase match;
    otherwise a match may contain up to `slack` extra words. Spans are zero-based, end-exclusive
    word offsets and may overlap.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    match_dfs = []
    broadcast = index.sparkSession.sparkContext.broadcast
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        windows = broadcast(vars(_Windows.of(block_items.toArrow(), width)))
        matches = map_partitions(
            index,
            partial(_search, shared_windows=windows, slack=slack),
            f"key {DOCUMENT_KEY}, item_id string, start long, end long",
        )
        match_dfs.append(materialize(matches, "benchmark-matches"))
        windows.unpersist()
    return reduce(DataFrame.union, match_dfs)


def contamination_report(
    index: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and sorted `items` and `spans` for each indexed row.

    `n_hit` counts the words covered by any match. Null and empty texts have no words. Duplicate
    rows and null ids each get their own output row. Items are deduplicated by id; an item with a
    null id contributes to `n_hit` but is omitted from `items`.
    """
    matches = find_matches(index, benchmark, width, slack)
    hits = matches.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    matched_word_count = F.expr(
        """aggregate(spans, struct(0L AS words, 0L AS reach), (seen, span) -> struct(
            seen.words + greatest(span.end - greatest(span.start, seen.reach), 0) AS words,
            greatest(span.end, seen.reach) AS reach)).words"""
    )
    return (
        index.select(F.inline(F.arrays_zip("keys", "lengths")).alias("key", "n_words"))
        .join(hits, "key", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("items", "spans")})
        .select(
            "key.doc_id", "n_words", matched_word_count.alias("n_hit"), "items", "spans"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Return the rows with no benchmark match, unchanged. An empty benchmark keeps all rows.

    The texts are shuffled only if the list of matched documents is too large to broadcast.
    """
    matched = (
        find_matches(build_index(docs), benchmark, width, slack)
        .select("key")
        .distinct()
    )
    return lookup_join(to_keyed_rows(docs), matched, ["key"], "left_anti").select(
        "row.*"
    )


@dataclass(frozen=True)
class _Windows:
    """N-grams of a block of items. Each table row is one window: its item index, then term ids."""

    item_ids: pa.Array
    terms: pa.Array
    tables: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "_Windows":
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_LOWERCASE_RULE)
        terms, term_ids = words.numbered()
        starts_by_length = defaultdict(list, {width: words.windows(width)})
        for start, count in zip(words.first, words.counts):
            if 0 < count < width:
                starts_by_length[count].append(start)
        tables = []
        for length, starts in starts_by_length.items():
            columns = [
                term_ids[np.asarray(starts) + offset] for offset in range(length)
            ]
            table = np.column_stack(
                [words.text_of(starts).astype(term_ids.dtype), *columns]
            )
            tables.append(np.unique(table, axis=0))
        return cls(items["item_id"].combine_chunks(), terms, tables)


def _search(batches, shared_windows, slack: int):
    windows = _Windows(**shared_windows.value)
    for batch in batches:
        for keys, lengths, terms, counts, gaps in zip(*batch.columns):
            segment = Segment(
                terms.values,
                counts.values.to_numpy(),
                gaps.as_buffer(),
                lengths.values.to_numpy(),
            )
            term_ids = segment.look_up(windows.terms)
            for table in windows.tables:
                for rows, documents, starts, ends in segment.find(
                    term_ids[table[:, 1:]], slack
                ):
                    pairs, pair_ids = np.unique(
                        documents << 32 | table[rows, 0], return_inverse=True
                    )
                    pair_ids, starts, ends = merge_spans(pair_ids, starts, ends)
                    documents, items = np.divmod(pairs[pair_ids], 2**32)
                    yield keys.values.take(documents), windows.item_ids.take(
                        items
                    ), starts, ends
