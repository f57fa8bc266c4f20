"""Throttle a series: keep its first timestamp, then repeatedly the first at least `wait` later.

Each selection depends on the previous one, but most of the work can run in parallel. Time is split
into periods of length `wait`, and timestamps are bucketed by their offset within the period.
Adding `wait` to a timestamp leaves it in the same bucket, so the next selection is either in that
bucket too, or is the first timestamp of some bucket in its period. Each bucket can therefore prune
nearly all of its timestamps independently. The number of remaining candidates depends on the time
range, not the density of the series, and only those are scanned sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import task_count

# Buckets averaging at most this many timestamps per period are not worth pruning.
SPARSE_TIMESTAMP_THRESHOLD = 4


def throttle_timestamps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    wait: int,
    num_buckets: int | None = None,
) -> DataFrame:
    """Return a row with the keys and `chosen` for each integer timestamp the throttle keeps.

    `num_buckets` defaults to the number of tasks used to distribute a hot key.
    """
    sorted_timestamps = F.sort_array(F.collect_list(time_col))
    bucket = F.floor(
        F.pmod(time_col, F.lit(wait)) / (wait / (num_buckets or task_count(df)))
    )
    return (
        df.groupBy(*keys, bucket)
        .agg(_candidate_timestamps(sorted_timestamps, wait).alias("contenders"))
        .select(*keys, F.explode_outer("contenders").alias(time_col))
        .groupBy(*keys)
        .agg(_apply_cooldown(sorted_timestamps, wait).alias("chosen"))
        .withColumn("chosen", F.explode_outer("chosen"))
    )


def _candidate_timestamps(timestamps: Column, wait: int) -> Column:
    """Prune a bucket to its first timestamp in each period and after each candidate's cooldown."""

    def update_state(acc: Column, timestamp: Column) -> Column:
        in_cooldown = F.filter(
            acc["waiting"], lambda candidate: candidate + wait > timestamp
        )
        next_period = timestamp - F.pmod(timestamp, F.lit(wait)) + wait
        next_state = _throttle_state(
            F.array_append(acc["kept"], timestamp),
            F.array_append(in_cooldown, timestamp),
            F.least(next_period, F.array_min(in_cooldown) + wait),
        )
        return F.when(timestamp < acc["due"], acc).otherwise(next_state)

    initial_state = _throttle_state(
        _empty_timestamp_array(), _empty_timestamp_array(), F.lit(None).cast("long")
    )
    periods = (F.element_at(timestamps, -1) - timestamps[0]) / wait + 1
    pruned = F.aggregate(
        timestamps, initial_state, update_state, lambda acc: acc["kept"]
    )
    return F.when(
        F.size(timestamps) <= SPARSE_TIMESTAMP_THRESHOLD * periods, timestamps
    ).otherwise(pruned)


def _apply_cooldown(timestamps: Column, wait: int) -> Column:
    def append_if_due(acc: Column, timestamp: Column) -> Column:
        in_cooldown = timestamp < F.try_element_at(acc, F.lit(-1)) + wait
        return F.when(in_cooldown, acc).otherwise(F.array_append(acc, timestamp))

    return F.aggregate(timestamps, _empty_timestamp_array(), append_if_due)


def _throttle_state(
    candidates: Column, in_cooldown: Column, next_due: Column
) -> Column:
    return F.struct(
        candidates.alias("kept"), in_cooldown.alias("waiting"), next_due.alias("due")
    )


def _empty_timestamp_array() -> Column:
    return F.array().cast("array<long>")
