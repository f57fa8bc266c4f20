"""Match each alert to the normal reading that ends it, or mark it as unrecovered.

A stream-stream join would pair every alert with every normal reading in range, which is quadratic
for a high-volume station. Sorting its readings within time slots finds only the first match.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.clock import DAY, HOUR, is_within_interval, shift
from skyledger.functions.weather import is_alert
from skyledger.operators.slots import Slots
from skyledger.plans.readings import filter_valid_temperatures
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.schemas import DOUBLE, STRING, TIMESTAMP
from skyledger.storage.folder import Folder
from skyledger.storage.tables import AppendLog, SnapshotTable
from skyledger.streaming.job import (
    Job,
    build_stateful_query,
    checkpoint_location,
    max_landed_at,
)

RECOVERIES_SCHEMA = schemas.columns(
    station_id=STRING,
    alert_at=TIMESTAMP,
    alert_temperature=DOUBLE,
    recovered_at=TIMESTAMP,
    recovery_temperature=DOUBLE,
)
RECENT_READINGS_SCHEMA = schemas.columns(
    station_id=STRING, observed_at=TIMESTAMP, temperature=DOUBLE
)


class AlertRecovery(Job):
    """Streaming job that appends each distinct alert to `settled` once its outcome is final.

    A recovery is the station's earliest normal reading observed after the alert and at most
    `within` later, regardless of which arrived first. Readings must arrive in `landed_at` order.
    Those whose `landed_at` is more than `max_delay` from their `observed_at` are ignored.
    """

    def __init__(
        self,
        readings: DataFrame,
        folder: Folder,
        rules: Rules = STANDARD_RULES,
        within: timedelta = 3 * HOUR,
        max_delay: timedelta = DAY,
    ) -> None:
        self._rules = rules
        self._within = within
        self._max_delay = max_delay
        self._settled = AppendLog(folder / "settled", RECOVERIES_SCHEMA)
        self._recent = SnapshotTable(folder / "recent", RECENT_READINGS_SCHEMA)
        self._settled_at_end = SnapshotTable(
            folder / "settled_at_end", RECOVERIES_SCHEMA
        )
        valid_readings = filter_valid_temperatures(readings).filter(
            is_within_interval("observed_at", "landed_at", max_delay)
        )
        valid_readings = valid_readings.select(
            *RECENT_READINGS_SCHEMA.names, "landed_at"
        )
        checkpoint = checkpoint_location(folder, "settled")
        super().__init__(
            [
                build_stateful_query(
                    valid_readings,
                    self._settled,
                    self._recent,
                    checkpoint,
                    self._advance,
                )
            ]
        )

    def settle_all(self) -> DataFrame:
        """Finalize pending alerts as if the stream had ended, and return every alert's outcome.

        Pending alerts go to a separate table, `settled_at_end`, so the job can still be resumed.
        """
        pending = self._outcomes(self._recent.read(), final=F.lit(True))
        self._settled_at_end.replace(pending.filter("emit"))
        return self._settled.read().unionByName(self._settled_at_end.read())

    def _advance(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        expires_at = shift("observed_at", self._within + self._max_delay)
        final = F.coalesce(expires_at < max_landed_at(batch), F.lit(False))
        return self._outcomes(state.unionByName(batch.drop("landed_at")), final)

    def _outcomes(self, readings: DataFrame, final: Column) -> DataFrame:
        """Add recoveries, flagging final alerts as `emit` and non-final readings as `carry`."""
        alert_condition = is_alert("temperature", self._rules)
        slots = Slots.fitting(readings)
        return _with_next_normal(
            readings.distinct(), alert_condition, self._within, slots
        ).withColumns(
            {
                "alert_at": F.col("observed_at"),
                "alert_temperature": F.col("temperature"),
                "recovered_at": F.col("normal.observed_at"),
                "recovery_temperature": F.col("normal.temperature"),
                "emit": alert_condition & final,
                "carry": ~final,
            }
        )


def _with_next_normal(
    readings: DataFrame, alert_condition: Column, within: timedelta, slots: Slots
) -> DataFrame:
    """Add a `normal` struct holding the first normal reading at most `within` after each alert.

    That reading is either later in the alert's time slot or the first normal reading after the
    slot, so each slot needs a copy of only one reading from later slots.
    """
    normal_reading = F.when(~alert_condition, F.struct("observed_at", "temperature"))
    slot_start = slots.start(["station_id"], "observed_at")
    later_slots_window = (
        Window.partitionBy("station_id")
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_readings = (
        readings.groupBy("station_id", slot_start.alias("slot"))
        .agg(
            F.min(normal_reading).alias("first"),
            F.bool_or(alert_condition).alias("has_alerts"),
        )
        .withColumn("first", F.min("first").over(later_slots_window))
        .filter("has_alerts AND first IS NOT NULL")
        .select("station_id", "slot", "first.*")
    )
    # Alerts sort first on ties, so a normal reading with the same timestamp is not a recovery.
    descending_window = (
        Window.partitionBy("station_id", "slot")
        .orderBy(F.desc("observed_at"), alert_condition.desc(), F.desc("temperature"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_within_limit = is_within_interval("observed_at", "normal.observed_at", within)
    return (
        readings.withColumn("slot", slot_start)
        .unionByName(lookahead_readings)
        .withColumn(
            "normal", F.last(normal_reading, ignorenulls=True).over(descending_window)
        )
        .filter(F.col("slot") == slot_start)
        .withColumn("normal", F.when(is_within_limit, F.col("normal")))
    )
