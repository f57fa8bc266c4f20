"""Tiered history storage: recent readings stay raw, and older ones are rolled up by hour.

Readings are partitioned by batch and UTC day, and whole days expire at once. An expiry therefore
aggregates only the expired partitions and never rewrites retained readings.

An expiry first writes a marker recording the batches and days it covers. It takes effect atomically
when its summaries are committed, after which readers skip the partitions covered by the marker.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.clock import HOUR, slot, truncate_to_window, utc_day
from skyledger.plans.outputs.derive import (
    TOTAL_COLUMNS,
    baselines_from_panes,
    mean_from_totals,
)
from skyledger.plans.readings import filter_timestamped
from skyledger.schemas import DOUBLE, LONG, READINGS, STRING, TIMESTAMP
from skyledger.storage.folder import Folder
from skyledger.storage.tables import (
    BEFORE_FIRST_BATCH,
    DailyLog,
    DailyTable,
    DayPartition,
)

RETENTION_DAYS = 7

SUMMARIES_SCHEMA = schemas.columns(
    station_id=STRING,
    period_start=TIMESTAMP,
    reading_count=LONG,
    temperature_sum=DOUBLE,
    temperature_count=LONG,
    humidity_sum=DOUBLE,
    humidity_count=LONG,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    last_landed_at=TIMESTAMP,
)


@dataclass(frozen=True)
class Expiry:
    """A retention run that rolls up the days before `cutoff` in all batches up to `last_batch_id`.

    Expiries are cumulative, and no raw readings remain in batches before `first_open_batch_id`.
    The defaults represent a store in which nothing has expired.
    """

    number: int = BEFORE_FIRST_BATCH
    last_batch_id: int = BEFORE_FIRST_BATCH
    cutoff: date = date.min
    first_open_batch_id: int = 0

    @property
    def note_name(self) -> str:
        return f"{self.number}.{self.last_batch_id}.{self.cutoff}.{self.first_open_batch_id}"

    @classmethod
    def from_note(cls, marker_name: str) -> "Expiry":
        number, last_id, cutoff, first_open_id = marker_name.split(".")
        return cls(
            int(number), int(last_id), date.fromisoformat(cutoff), int(first_open_id)
        )

    def covers(self, partition: DayPartition) -> bool:
        return partition.batch_id <= self.last_batch_id and partition.is_before(
            self.cutoff
        )


class HistoryStore:
    """Stores each timestamped reading in exactly one of two tiers: 'raw' or 'hourly'.

    Readings are not deduplicated or validated, and null station ids form their own group.
    Only one job at a time may add or expire data.
    """

    def __init__(self, folder: Folder, schema: StructType = READINGS) -> None:
        self._raw = DailyLog(folder / "raw", schema, by_day_of="observed_at")
        self._hourly = DailyTable(
            folder / "hourly", SUMMARIES_SCHEMA, by_day_of="period_start"
        )
        self._notes = folder / "_expiries"

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch of readings of any age. Batch ids must increase."""
        self._raw.write_batch(filter_timestamped(readings), batch_id)

    def expire(self, retention_days: int = RETENTION_DAYS) -> None:
        """Roll up readings observed over `retention_days` days before the latest UTC landing date.

        Any interrupted expiry is completed first, and expired days are never restored. Expired
        files written by this instance are deleted immediately. Those from earlier runs are no
        longer read and are listed by `superseded_paths`.
        """
        if retention_days < 0:
            raise ValueError("days_to_keep must not be negative")
        if pending_expiry := self._noted(self._last_expiry().number + 1):
            self._fold(pending_expiry)
        if (
            latest_day := self._both_tiers()
            .agg(utc_day(F.max("last_landed_at")))
            .first()[0]
        ):
            self._expire_before(latest_day - timedelta(days=retention_days))
        self._raw.remove_own(self._last_expiry().covers)

    def readings(self) -> DataFrame:
        """Return the unexpired raw readings."""
        return self._raw.read_parts(self._left_by(self._last_expiry()))

    def read(self) -> DataFrame:
        """Return the union of both tiers: one row per raw reading and per expired station-hour."""
        return self._both_tiers().select(
            "tier",
            "station_id",
            "period_start",
            "reading_count",
            "temperature_count",
            "humidity_count",
            mean_from_totals("temperature").alias("avg_temperature"),
            "min_temperature",
            "max_temperature",
            mean_from_totals("humidity").alias("avg_humidity"),
        )

    def baselines(self) -> DataFrame:
        """Compute all 7-day baselines with an hourly slide. Expiry does not affect the result."""
        pane = slot("period_start", HOUR).alias("pane")
        by_pane = self._both_tiers().groupBy("station_id", pane)
        return baselines_from_panes(
            by_pane.agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
        )

    def superseded_paths(self) -> list[str]:
        """List the directories that new readers no longer use and that can be deleted."""
        expired = filter(self._last_expiry().covers, self._raw.parts())
        return [
            partition.folder.path for partition in expired
        ] + self._hourly.superseded_paths()

    def _noted(self, expiry_number: int) -> Expiry | None:
        return next(
            map(Expiry.from_note, self._notes.names(f"{expiry_number}.*")), None
        )

    def _last_expiry(self) -> Expiry:
        return self._noted(self._hourly.last_batch_id) or Expiry()

    def _left_by(self, expiry: Expiry) -> list[DayPartition]:
        return list(
            filterfalse(expiry.covers, self._raw.parts(expiry.first_open_batch_id))
        )

    def _both_tiers(self) -> DataFrame:
        # Retry if an expiry commits between the two listings, as both would miss its readings.
        while True:
            expiry_number = self._hourly.last_batch_id
            hourly = self._hourly.read().withColumn("tier", F.lit("hourly"))
            raw = _as_summaries(self.readings()).withColumn("tier", F.lit("raw"))
            if self._hourly.last_batch_id == expiry_number:
                return raw.unionByName(hourly)

    def _expire_before(self, cutoff: date) -> None:
        previous = self._last_expiry()
        expiry = Expiry(
            previous.number + 1, self._raw.last_batch_id, max(cutoff, previous.cutoff)
        )
        partitions = self._left_by(previous)
        retained_batch_ids = [p.batch_id for p in partitions if not expiry.covers(p)]
        if len(retained_batch_ids) < len(partitions):
            first_open_id = min(retained_batch_ids, default=expiry.last_batch_id + 1)
            self._notes.mark(
                replace(expiry, first_open_batch_id=first_open_id).note_name
            )
            self._fold(expiry)

    def _fold(self, expiry: Expiry) -> None:
        expired = list(filter(expiry.covers, self._left_by(self._last_expiry())))
        existing_summaries = self._hourly.read_days(
            {partition.day for partition in expired}
        )
        summaries = (
            _as_summaries(self._raw.read_parts(expired))
            .unionByName(existing_summaries)
            .groupBy(
                "station_id",
                truncate_to_window("period_start", HOUR).alias("period_start"),
            )
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("reading_count", *TOTAL_COLUMNS)
                ),
                F.min("min_temperature").alias("min_temperature"),
                F.max("max_temperature").alias("max_temperature"),
                F.max("last_landed_at").alias("last_landed_at"),
            )
        )
        self._hourly.write_batch(summaries, expiry.number)


def _as_summaries(readings: DataFrame) -> DataFrame:
    """Convert readings to the summary schema, with one row per reading."""
    return readings.select(
        "station_id",
        F.col("observed_at").alias("period_start"),
        F.lit(1).cast("long").alias("reading_count"),
        F.col("temperature").alias("temperature_sum"),
        F.isnotnull("temperature").cast("long").alias("temperature_count"),
        F.col("humidity").alias("humidity_sum"),
        F.isnotnull("humidity").cast("long").alias("humidity_count"),
        F.col("temperature").alias("min_temperature"),
        F.col("temperature").alias("max_temperature"),
        F.col("landed_at").alias("last_landed_at"),
    )
