"""Null-safe joins that handle key skew on the left side.

Adaptive query execution (AQE) splits a skewed join only if the surrounding plan allows it, and
detects skew by compressed size, which hides large numbers of identical rows. These joins don't
rely on it.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Minimum task count used to split hot keys. The shuffle partition count is used if it is higher.
MIN_TASKS = 200

# Maximum number of keys that Spark's frequent-items sketch can track.
_SKETCH_LIMIT = 1_000_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that is cheap to read twice.

    The table's size is estimated first. If it fits the limit it is broadcast, which avoids
    shuffling `rows`; otherwise hot keys are salted. Hot keys cannot be detected in a streaming
    DataFrame, so join its micro-batches instead if it may be skewed.
    """
    limit = BROADCAST_LIMIT_BYTES if broadcast_limit is None else broadcast_limit
    if _estimate_size_bytes(table) <= limit:
        return _null_safe_join(rows, F.broadcast(table), keys, how)
    return (_null_safe_join if rows.isStreaming else skew_join)(rows, table, keys, how)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join to a large table, salting only the hot keys found by a sketching pass over `rows`.

    A key with more than the average rows per task gets a proportional number of salt buckets, and
    only the table rows for such keys are replicated. The salt is a hash of the `spread_by` columns.
    If none are given, it comes from the input partition ID, which also distributes identical rows.
    """
    key = key_hash(rows, keys)
    num_tasks = min(task_count(rows), _SKETCH_LIMIT // 10)
    sketch = F.call_function(
        "approx_top_k", key, F.lit(num_tasks), F.lit(10 * num_tasks)
    )
    top_keys, total_rows = rows.agg(sketch, F.count("*")).first()
    rows_per_task = max(total_rows / num_tasks, 1)
    hot_keys = {
        item: math.ceil(count / rows_per_task)
        for item, count in top_keys
        if count > rows_per_task
    }
    if not hot_keys:
        return _null_safe_join(rows, table, keys, how)
    num_buckets = salt_bucket_count(key, hot_keys)
    salt_source = F.xxhash64(*spread_by) if spread_by else F.spark_partition_id()
    salted = rows.withColumn("_salt", F.pmod(salt_source, num_buckets).cast("int"))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _null_safe_join(
        salted, force_shuffle_join(replicated), [*keys, "_salt"], how
    ).drop("_salt")


def split_by_candidate_keys(
    rows: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into possible matches for `candidates` and non-matches.

    If the candidate keys are too large to broadcast, all rows count as possible matches.
    """
    candidates = candidates.select(*keys)
    if _estimate_size_bytes(candidates) > BROADCAST_LIMIT_BYTES:
        return rows, rows.limit(0)
    candidates = F.broadcast(candidates)
    return _null_safe_join(rows, candidates, keys, "semi"), _null_safe_join(
        rows, candidates, keys, "anti"
    )


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks to distribute a hot key across."""
    return max(
        MIN_TASKS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `rows` so both join sides hash identically."""
    return F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in keys))


def salt_bucket_count(key: Column, hot_keys: Mapping[int, int]) -> Column:
    """Look up a hashed key's salt bucket count in `hot_keys`, defaulting to 1."""
    if not hot_keys:
        return F.lit(1)
    bucket_counts = F.expr(
        f"map({', '.join(f'{item}L, {count}' for item, count in hot_keys.items())})"
    )
    return F.when(key.isin(list(hot_keys)), bucket_counts[key]).otherwise(1)


def force_shuffle_join(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's size estimates ignore rows added by `explode`."""
    return exploded.hint("merge")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `updates` into `target` by key, replacing matching rows and inserting new ones."""
    combined = target.withColumn("_new", F.lit(False)).unionByName(
        updates.withColumn("_new", F.lit(True))
    )
    latest_row = F.max_by(F.struct(*target.columns), "_new").alias("_winner")
    return combined.groupBy(*keys).agg(latest_row).select("_winner.*")


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the table's size, scanning only variable-width columns.

    A stored table's row count comes from its metadata.
    """
    size = F.count("*") * 8 * (1 + len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.sum(F.octet_length(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.sum(F.octet_length(F.to_json(field.name))))
    return table.agg(size).collect()[0][0]


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
