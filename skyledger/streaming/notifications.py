"""Throttle alerts to at most one notification per station and kind in each cooldown period."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import weather
from skyledger.functions.clock import HOUR, to_micros
from skyledger.operators.joins import force_shuffle_join, skew_join
from skyledger.operators.throttle import throttle_timestamps
from skyledger.plans.readings import filter_valid_alerts
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP
from skyledger.storage.folder import Folder
from skyledger.storage.tables import AppendLog, SnapshotTable
from skyledger.streaming.job import Job, build_stateful_query, checkpoint_location

KEYS = ["station_id", "kind"]
NOTIFICATIONS_SCHEMA = schemas.columns(
    station_id=STRING,
    kind=STRING,
    notified_at=TIMESTAMP,
    temperature=DOUBLE,
    suppressed_before=LONG,
)
COOLDOWN_STATE_SCHEMA = schemas.columns(
    station_id=STRING, kind=STRING, notified_at=TIMESTAMP, suppressed_since=LONG
)


def alert_notifications(
    readings: DataFrame,
    folder: Folder,
    rules: Rules = STANDARD_RULES,
    wait: timedelta = 6 * HOUR,
) -> Job:
    """Append alerts to `notifications`, with a cooldown of `wait` per station and kind.

    Readings must be ordered by `landed_at`. Alerts with the same arrival time are merged, and
    suppressed alerts do not extend the cooldown.
    """
    alerts = filter_valid_alerts(readings, rules).select(
        *KEYS, "landed_at", "temperature"
    )
    output_log = AppendLog(folder / "notifications", NOTIFICATIONS_SCHEMA)
    state_table = SnapshotTable(folder / "waits", COOLDOWN_STATE_SCHEMA)
    checkpoint = checkpoint_location(folder, "notifications")
    return Job(
        [
            build_stateful_query(
                alerts,
                output_log,
                state_table,
                checkpoint,
                partial(_advance, wait=wait),
            )
        ]
    )


def _advance(waits: DataFrame, alerts: DataFrame, wait: timedelta) -> DataFrame:
    """Flag new notifications with `emit`, and the latest per station and kind with `carry`."""
    arrivals_df = alerts.groupBy(*KEYS, F.unix_micros("landed_at").alias("moment")).agg(
        F.count("*").alias("alerts"),
        weather.peak_temperature("temperature").alias("temperature"),
    )
    # The previous notification sorts first, so it is selected again and its cooldown continues.
    last_notified_df = waits.select(
        *KEYS, F.unix_micros("notified_at").alias("moment"), "suppressed_since"
    )
    events_df = last_notified_df.unionByName(arrivals_df, allowMissingColumns=True)

    # An alert's notification is less than `wait` before it, so in the same or previous time bucket.
    def bucket_start(col_name: str) -> Column:
        return F.col(col_name) - F.pmod(col_name, F.lit(to_micros(wait)))

    candidate_buckets = F.array(
        bucket_start("chosen"), bucket_start("chosen") + to_micros(wait)
    )
    buckets_df = (
        throttle_timestamps(events_df, KEYS, "moment", to_micros(wait))
        .withColumn("period", F.explode(candidate_buckets))
        .groupBy(*KEYS, "period")
        .agg(F.min("chosen").alias("earlier"), F.max("chosen").alias("later"))
    )
    events_df = events_df.withColumn("period", bucket_start("moment"))

    arrival_time = F.col("moment")
    is_notification = arrival_time == F.col("notified")
    suppressed_count = F.when(
        is_notification, F.zeroifnull("suppressed_since")
    ).otherwise(F.col("alerts"))
    window_spec = Window.partitionBy(*KEYS).orderBy("notified")
    return (
        skew_join(
            events_df,
            force_shuffle_join(buckets_df),
            [*KEYS, "period"],
            spread_by=["moment"],
        )
        .withColumn("notified", F.expr("IF(later <= moment, later, earlier)"))
        .groupBy(*KEYS, "notified")
        .agg(
            F.max(F.when(is_notification, F.col("temperature"))).alias("temperature"),
            F.sum(suppressed_count).alias("suppressed_since"),
            (F.count("suppressed_since") == 0).alias("emit"),
        )
        .withColumns(
            {
                "notified_at": F.timestamp_micros("notified"),
                "suppressed_before": F.lag("suppressed_since", default=0).over(
                    window_spec
                ),
                "carry": F.lead("notified").over(window_spec).isNull(),
            }
        )
    )
