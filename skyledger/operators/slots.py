"""Partition each key's time series into slots that fit in a task, even for hot keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, to_micros, slot
from skyledger.operators.joins import salt_bucket_count

# Long enough for per-slot processing to reduce the row count of a station that reports hourly.
SPAN = 6 * HOUR

ROWS_PER_TASK = 1_000_000
SAMPLES_PER_TASK = 100
MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class Slots:
    """Time slots of length `span`. `busy` maps each hot key's hash to its splits per slot."""

    span: timedelta = SPAN
    busy: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def fitting(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("station_id",),
        time: str = "observed_at",
        span: timedelta = SPAN,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> "Slots":
        """Choose each key's split count from its largest slot, estimated from a small sample.

        Slots only affect partitioning, never results, so fit them on a plain scan even if they
        will be applied to a series derived from it.
        """
        fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
        sample = df.select(*keys, time).sample(fraction, seed=0)
        sizes = sample.groupBy(F.xxhash64(*keys).alias("key"), slot(time, span)).count()
        splits = sizes.select(
            "key", F.ceil(F.col("count") / (fraction * rows_per_task)).alias("n")
        )
        hot_keys = (
            splits.filter("n > 1")
            .groupBy("key")
            .agg(F.max("n").alias("n"))
            .orderBy(F.desc("n"))
        )
        return cls(span, dict(hot_keys.take(MAX_HOT_KEYS)))

    def pieces(self, keys: Sequence[str]) -> Column:
        """Return the number of splits per slot for a row's key."""
        return salt_bucket_count(F.xxhash64(*keys), self.busy)

    def start(self, keys: Sequence[str], time: str) -> Column:
        """Return the start of a row's slot, or its split of that slot, in epoch microseconds."""
        micros = F.unix_micros(time)
        return micros - F.pmod(micros, F.ceil(to_micros(self.span) / self.pieces(keys)))
