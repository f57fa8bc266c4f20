"""Replay stored readings in arrival order."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_week, week_start
from skyledger.session import sized_for, small_file_options, temporary_settings
from skyledger.storage.folder import Folder
from skyledger.storage.workspace import SCRATCH_OPTIONS, short_lived_workspace

# Keeping one writer open per partition avoids sorting by the partition column. A task that exceeds
# this limit (over a year of weekly partitions) falls back to sorting its remaining rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def weekly_increments(readings: DataFrame) -> dict[int, DataFrame]:
    """Split readings by the UTC week of `landed_at`, keyed by week number in ascending order.

    Each increment is a pushed-down range filter, enabling data skipping on time-ordered tables.
    """
    weeks = sorted(
        week for (week,) in readings.select(utc_week("landed_at")).distinct().collect()
    )
    landed_at = F.col("landed_at")
    return {
        week: readings.filter(landed_at >= week_start(F.lit(week))).filter(
            landed_at < week_start(F.lit(week + 1))
        )
        for week in weeks
    }


class ReplaySource:
    """A streaming file source that replays a table's numbered partitions one at a time.

    Each partition is a directory of small files, so micro-batch tasks stay small regardless of the
    table's row group size, and replay order does not depend on file modification times.
    """

    def __init__(self, df: DataFrame, workspace: Folder) -> None:
        self._waiting = workspace / "waiting"
        self._delivered = (workspace / "delivered").create()
        with temporary_settings(
            df.sparkSession, CONCURRENT_WRITER_SETTINGS, override=False
        ):
            self._waiting.write_parquet(
                df, "part", **SCRATCH_OPTIONS, **small_file_options()
            )
        self.parts = sorted(
            int(name.partition("=")[2]) for name in self._waiting.names("part=*")
        )
        reader = df.sparkSession.readStream.schema(df.drop("part").schema)
        self.stream = reader.parquet(self._delivered.path, recursiveFileLookup=True)

    def deliver(self, part: int) -> None:
        """Make one partition available to the stream. An empty partition is a no-op."""
        if part in self.parts:
            (self._waiting / f"part={part}").move_to(self._delivered / f"part={part}")


@contextmanager
def feed_of(
    rows: DataFrame, part: Column, columns: Sequence[str] = ("*",)
) -> Iterator[ReplaySource]:
    """Yield a replay source for `columns` of `rows`, partitioned by `part` and deleted on exit.

    Streams first started in this context get enough state partitions for all of `rows`.
    """
    with sized_for(rows), short_lived_workspace(rows.sparkSession, "feed") as workspace:
        yield ReplaySource(
            rows.select(*columns, part.cast("long").alias("part")), workspace
        )
