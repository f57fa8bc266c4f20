"""Exact substring deduplication using super-k-mer partitioning.

Text is split into words on ASCII whitespace, without normalisation. A window is `width`
consecutive words of one document. It is a duplicate if the same words occur at any other position,
in the same row or another, and then every occurrence is removed. Hashes are only used for
bucketing; windows are compared word by word.

Skew from frequent passages is handled in two ways. A string that a task has already seen twice is
resolved locally, and only one representative of it is shuffled. In addition, n-grams that are
frequent in a sample are not used as minimisers, which spreads out the windows in which a common
passage is adjacent to different texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.batches import (
    DOCUMENT_KEY,
    split_batches,
    document_key,
    to_keyed_rows,
    map_columns,
    map_partitions,
)
from skyledger.llm.superkmers import Minimisers, Packing
from skyledger.llm.words import WHITESPACE_RULE, gram_hashes, split_words
from skyledger.storage.workspace import materialize, materialize_step

WINDOW_WORDS = 35

# The sample only tunes bucketing and compression. It has no effect on results.
SAMPLED_DOCUMENTS = 1_000
SAMPLED_DOCUMENTS_PER_BUCKET = 8
HOT_GRAM_MIN_SAMPLE_COUNT = 8
MAX_HOT_GRAMS = 250_000
PACKING_SAMPLES = 8_000
PACKING_SAMPLE_BYTES = 1_024

# Size limit of each task's cache of known duplicate strings.
DEDUP_CACHE_BYTES = 16 * 2**20

_SPAN = f"key {DOCUMENT_KEY}, start int, end int"


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return `row` (all columns, text deduplicated), `n_words` and `n_removed` per input row.

    Words are removed with their trailing whitespace; other formatting is preserved. Null, empty
    and short texts are unchanged. Identical rows count as duplicates of each other's windows
    regardless of their ids, and a null id is treated like any other.
    """
    spans_df = repeated_spans(docs, width)
    doc_spans_df = spans_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    joined_df = (
        to_keyed_rows(docs)
        .join(doc_spans_df.hint("shuffle_hash"), "key", "left")
        .select(
            F.col("row").withField("text", F.lit("")).alias("row"), "row.text", "spans"
        )
    )
    cleaned_df = map_columns(
        joined_df,
        ["text", "spans"],
        _remove_spans,
        "kept string, n_words long, n_removed long",
    )
    row = F.col("row").withField("text", F.col("kept"))
    return cleaned_df.select(row.alias("row"), "n_words", "n_removed")


def repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return the word spans of duplicate windows: document `key`, `start` and `end` (exclusive).

    Word positions are zero-based, and a document's spans may overlap.
    """
    texts = docs.select(document_key(), "text")
    hot_grams, packing = _fit_on_sample(texts.select("text"), width)
    # Which strings a task resolves locally depends on row order. Sort so that a task retried
    # after an executor loss sends each bucket the same records as the first attempt.
    routed_df = map_partitions(
        texts.sortWithinPartitions("key.text_hash", "key.doc_id"),
        partial(_route_to_buckets, width=width, crowded=hot_grams, packing=packing),
        f"{_SPAN}, bucket long, repeated boolean, packed binary",
    )
    bucketed_df = routed_df.repartition("bucket").sortWithinPartitions("bucket")
    spans_df = map_partitions(
        bucketed_df, partial(_count, width=width, packing=packing), _SPAN
    )
    # The buckets' shuffle files dominate the job's disk usage and are only read once.
    return materialize_step(docs.sparkSession, lambda: spans_df, "repeated-spans")


def _fit_on_sample(texts: DataFrame, width: int) -> tuple[np.ndarray, Packing]:
    """Find hot n-grams and train the compression dictionary on a sample sized by bucket count."""
    num_buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = max(SAMPLED_DOCUMENTS, SAMPLED_DOCUMENTS_PER_BUCKET * num_buckets)
    sample_df = materialize(
        texts.sample(sample_size / max(texts.count(), sample_size), seed=0), "sample"
    )
    minimisers = Minimisers(width)

    def extract_gram_hashes(batches):
        for chunk in split_batches(batches):
            words = split_words(chunk["text"], WHITESPACE_RULE)
            hashes = gram_hashes(words.hashes(), minimisers.short)
            yield [hashes[words.windows(minimisers.short)].view(np.int64)]

    def extract_super_kmers(batches):
        for chunk in split_batches(batches):
            words = split_words(chunk["text"], WHITESPACE_RULE)
            distinct = dict.fromkeys(words.phrases(*minimisers.super_kmers(words)[:2]))
            yield [
                [string for string in distinct if len(string) <= PACKING_SAMPLE_BYTES]
            ]

    gram_counts_df = (
        map_partitions(sample_df, extract_gram_hashes, "gram long")
        .groupBy("gram")
        .count()
    )
    hot_grams_df = gram_counts_df.filter(
        F.col("count") >= HOT_GRAM_MIN_SAMPLE_COUNT
    ).orderBy(F.desc("count"))
    subsample_df = sample_df.sample(SAMPLED_DOCUMENTS / sample_size, seed=1)
    training_df = map_partitions(
        subsample_df, extract_super_kmers, "string binary"
    ).orderBy(F.xxhash64("string"))
    return (
        hot_grams_df.limit(MAX_HOT_GRAMS).toArrow()["gram"].to_numpy(),
        Packing.fit(training_df.limit(PACKING_SAMPLES).toArrow()["string"].to_pylist()),
    )


def _route_to_buckets(batches, width: int, crowded: np.ndarray, packing: Packing):
    """Route each string that is new to this task to its bucket, and resolve duplicates locally."""
    minimisers = Minimisers(width, crowded)
    pack = packing.packer()
    duplicate_cache: set[bytes] = set()
    for chunk in split_batches(batches):
        words = split_words(chunk["text"], WHITESPACE_RULE)
        starts, ends, buckets = minimisers.super_kmers(words)
        string_to_id: dict[bytes, int] = {}
        phrases = words.phrases(starts, ends)
        string_ids = np.fromiter(
            (string_to_id.setdefault(s, len(string_to_id)) for s in phrases), np.int64
        )
        _, first_indices, counts = np.unique(
            string_ids, return_index=True, return_counts=True
        )
        is_new = np.fromiter(
            (string not in duplicate_cache for string in string_to_id), bool
        )
        is_duplicate = (counts > 1) | ~is_new
        if sum(map(len, duplicate_cache)) > DEDUP_CACHE_BYTES:
            duplicate_cache.clear()
        duplicate_cache.update(compress(string_to_id, is_duplicate))

        text_indices = words.text_of(starts)
        starts = starts - words.first[text_indices]
        ends = ends - words.first[text_indices]
        new_indices = first_indices[is_new]
        keys = chunk["key"].take(text_indices[new_indices])
        packed = list(map(pack, compress(string_to_id, is_new)))
        yield keys, starts[new_indices], ends[new_indices], buckets[
            new_indices
        ], is_duplicate[is_new], packed

        is_resolved = is_duplicate[string_ids]
        text_indices, starts, ends = arrays.merge_spans(
            text_indices[is_resolved], starts[is_resolved], ends[is_resolved]
        )
        keys = chunk["key"].take(text_indices)
        salted_buckets = keys.field("doc_id").fill_null(0).to_numpy() ^ (
            np.arange(len(keys)) << 32
        )
        yield keys, starts, ends, salted_buckets, np.ones(len(keys), bool), pa.nulls(
            len(keys)
        )


def _count(batches, width: int, packing: Packing):
    """Pass through resolved spans, and find duplicate windows among each bucket's strings."""
    unpack = packing.unpacker()
    for batch in _align_batches_to_buckets(batches):
        yield batch.filter(batch["repeated"]).select(["key", "start", "end"]).columns

        batch = batch.filter(batch["packed"].is_valid())
        _, bucket_sizes = arrays.runs(batch["bucket"].to_numpy())
        batch = batch.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
        encoded = batch["packed"].dictionary_encode()
        string_ids = encoded.indices.to_numpy()
        is_duplicate = batch["repeated"].to_numpy(zero_copy_only=False)
        unpacked = pa.array(
            map(unpack, encoded.dictionary.to_pylist()), pa.large_binary()
        )
        string_counts = np.bincount(string_ids, 1 + is_duplicate)
        span_string_ids, starts, ends = _find_repeated_windows(
            unpacked, string_counts, width
        )

        spans_per_string = np.bincount(span_string_ids, minlength=len(unpacked))
        spans_per_row = np.where(is_duplicate, 0, spans_per_string[string_ids])
        row_indices = arrays.lengths_to_parent_indices(spans_per_row)
        span_indices = arrays.ranges(
            arrays.lengths_to_offsets(spans_per_string)[string_ids], spans_per_row
        )
        offsets = batch["start"].to_numpy()[row_indices]
        yield batch["key"].take(row_indices), offsets + starts[
            span_indices
        ], offsets + ends[span_indices]


def _find_repeated_windows(strings: pa.Array, string_counts: np.ndarray, width: int):
    """Sort the strings' windows by their words and return the spans of the duplicates."""
    words = split_words(strings, WHITESPACE_RULE)
    windows = words.windows(width)
    string_ids = words.text_of(windows)
    if windows.size:
        word_ids = sliding_window_view(words.numbered()[1], width)[windows]
        _, window_ids = np.unique(
            word_ids.view(f"V{word_ids[0].nbytes}").ravel(), return_inverse=True
        )
        is_duplicate = (
            np.bincount(window_ids, string_counts[string_ids])[window_ids] > 1
        )
        windows = windows[is_duplicate]
        string_ids = string_ids[is_duplicate]
    starts = windows - words.first[string_ids]
    return arrays.merge_spans(string_ids, starts, starts + width)


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by bucket so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _remove_spans(texts: pa.Array, spans: pa.ListArray):
    """Return each text with its spans removed, along with its total and removed word counts."""
    words = split_words(texts, WHITESPACE_RULE)
    data, offsets = arrays.unpack_strings(texts)
    text_indices, starts, ends = arrays.merge_spans(
        arrays.lengths_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy()),
        *(field.to_numpy() for field in spans.flatten().flatten()),
    )
    word_offsets = np.append(words.sources, len(data))
    byte_starts = word_offsets[words.first[text_indices] + starts]
    byte_ends = np.minimum(
        word_offsets[words.first[text_indices] + ends], offsets[text_indices + 1]
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_before = arrays.lengths_to_offsets(sum_per_text(byte_ends - byte_starts))
    cleaned_texts = arrays.pack_strings(data[keep_mask], offsets - removed_before)
    return (
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        sum_per_text(ends - starts),
    )
