"""Detect stations that send no new observations, even if a stale one keeps being redelivered."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.clock import HOUR, shift, slot
from skyledger.operators.grouping import sort_aggregate
from skyledger.operators.joins import lookup_join
from skyledger.plans.readings import OBSERVATION_KEY, filter_valid_keys
from skyledger.schemas import BOOLEAN, STRING, TIMESTAMP
from skyledger.storage.folder import Folder
from skyledger.storage.tables import AppendLog, SnapshotTable
from skyledger.storage.workspace import materialize
from skyledger.streaming.job import (
    Job,
    build_stateful_query,
    checkpoint_location,
    max_landed_at,
)

NOTICES_SCHEMA = schemas.columns(
    station_id=STRING,
    last_fresh_at=TIMESTAMP,
    last_observed_at=TIMESTAMP,
    notice_at=TIMESTAMP,
)
LAST_SEEN_SCHEMA = schemas.columns(
    station_id=STRING,
    last_fresh_at=TIMESTAMP,
    last_observed_at=TIMESTAMP,
    noticed=BOOLEAN,
)
STATION_SLOT_KEYS = ["station_id", "slot"]


def silent_stations(
    readings: DataFrame, folder: Folder, patience: timedelta = 3 * HOUR
) -> Job:
    """Append a row to `notices` whenever a station has no fresh reading for longer than `patience`.

    A reading is fresh if it was observed later than all of the station's earlier arrivals. Readings
    must arrive in `landed_at` order. That column also serves as the clock, so readings from other
    stations trigger the timeout for a station that never sends another row.
    """
    valid_readings = filter_valid_keys(readings).select(*OBSERVATION_KEY, "landed_at")
    notices = AppendLog(folder / "notices", NOTICES_SCHEMA)
    state_table = SnapshotTable(folder / "last_heard", LAST_SEEN_SCHEMA)
    update_state = partial(_advance, patience=patience)
    checkpoint = checkpoint_location(folder, "notices")
    return Job(
        [
            build_stateful_query(
                valid_readings, notices, state_table, checkpoint, update_state
            )
        ]
    )


def _advance(last_heard: DataFrame, batch: DataFrame, patience: timedelta) -> DataFrame:
    """Flag fresh readings that start a new gap as `emit`, and each station's latest as `carry`."""
    next_fresh_at = F.lead("last_fresh_at").over(
        Window.partitionBy("station_id").orderBy("slot")
    )
    notice_at = shift("last_fresh_at", patience)
    is_overdue = F.coalesce(next_fresh_at, max_landed_at(batch)) > notice_at
    fresh_readings = _last_fresh_per_slot(last_heard, batch, patience).withColumns(
        {
            "notice_at": notice_at,
            "suspect": F.coalesce(is_overdue & ~F.col("noticed"), F.lit(False)),
            "carry": next_fresh_at.isNull(),
        }
    )
    fresh_readings = materialize(fresh_readings, "fresh")

    # The next slot's last fresh reading missed the deadline, but an earlier one may have met it.
    candidates = fresh_readings.filter("suspect").select(
        *STATION_SLOT_KEYS, "last_observed_at", "notice_at"
    )
    batch_by_previous_slot = batch.withColumn("slot", slot("landed_at", patience) - 1)
    false_positives = (
        lookup_join(batch_by_previous_slot, candidates, STATION_SLOT_KEYS, "inner")
        .filter("observed_at > last_observed_at AND landed_at <= notice_at")
        .groupBy(*STATION_SLOT_KEYS)
        .count()
    )
    return (
        fresh_readings.join(false_positives, STATION_SLOT_KEYS, "left")
        .withColumn("emit", F.col("suspect") & F.isnull("count"))
        .withColumn("noticed", F.col("noticed") | F.col("emit"))
    )


def _last_fresh_per_slot(
    last_heard: DataFrame, batch: DataFrame, patience: timedelta
) -> DataFrame:
    """Return the last fresh reading per station and time slot of length `patience`.

    A gap longer than `patience` cannot fit inside one slot, so only these readings can start one.
    """
    incoming = batch.select(
        "station_id",
        F.col("landed_at").alias("last_fresh_at"),
        F.col("observed_at").alias("last_observed_at"),
        F.lit(False).alias("noticed"),
    )
    earliest_arrival_first = -F.unix_micros("last_fresh_at")
    latest = F.max(
        F.struct("last_observed_at", earliest_arrival_first, "noticed", "last_fresh_at")
    )
    earlier_slots_window = (
        Window.partitionBy("station_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined = last_heard.unionByName(incoming).withColumn(
        "slot", slot("last_fresh_at", patience)
    )
    agg_exprs = [
        latest[name].alias(name)
        for name in ("last_fresh_at", "last_observed_at", "noticed")
    ]
    return (
        sort_aggregate(combined, STATION_SLOT_KEYS, *agg_exprs)
        .withColumn("known", F.max("last_observed_at").over(earlier_slots_window))
        .filter("known IS NULL OR last_observed_at > known")
        .drop("known")
    )
