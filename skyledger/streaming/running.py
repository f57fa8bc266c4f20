"""Tables updated incrementally from a stream, with no limit on how late a reading can arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import weather
from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    to_interval_string,
    truncate_to_window,
)
from skyledger.plans.directory import with_area
from skyledger.plans.readings import (
    filter_timestamped,
    filter_valid_humidities,
    filter_valid_temperatures,
)
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP
from skyledger.storage.folder import Folder
from skyledger.storage.tables import SnapshotTable
from skyledger.streaming.job import (
    Job,
    checkpoint_location,
    write_to_new_table,
    write_to_table,
)

AREA_COUNTS_SCHEMA = schemas.columns(
    area=STRING,
    hour_start=TIMESTAMP,
    reading_count=LONG,
    heat_alerts=LONG,
    cold_alerts=LONG,
    alert_share=DOUBLE,
)
CONDITIONS_SCHEMA = schemas.columns(
    station_id=STRING,
    observed_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    temperature=DOUBLE,
    humidity=DOUBLE,
    severity=STRING,
)


def current_conditions(
    readings: DataFrame, folder: Folder, rules: Rules = STANDARD_RULES
) -> Job:
    """Upsert each station's latest observation into `conditions`.

    A late-arriving older reading never replaces a newer one, but a correction to the latest does.
    """
    table = SnapshotTable(folder / "conditions", CONDITIONS_SCHEMA)
    order_columns = ["observed_at", "landed_at", "temperature", "humidity"]

    def merge_latest(batch: DataFrame) -> DataFrame:
        return (
            table.read()
            .drop("severity")
            .unionByName(batch)
            .groupBy("station_id")
            .agg(F.max(F.struct(*order_columns)).alias("newest"))
            .select("station_id", "newest.*")
            .withColumn("severity", weather.severity("temperature", rules))
        )

    valid_readings = filter_valid_temperatures(readings).select(
        "station_id", *order_columns
    )
    return Job(
        [
            write_to_table(
                valid_readings,
                table,
                checkpoint_location(folder, "conditions"),
                finish=merge_latest,
            )
        ]
    )


def area_alert_counts(
    readings: DataFrame,
    folder: Folder,
    stations: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> Job:
    """Maintain reading and alert counts per area and UTC hour in `area_counts`.

    Each micro-batch is pre-aggregated by station to avoid a hot key in the join to the station
    directory, then added to the stored counts.
    """
    table = SnapshotTable(folder / "area_counts", AREA_COUNTS_SCHEMA)
    count_exprs = {
        "reading_count": F.count("*"),
        "heat_alerts": F.count_if(F.col("temperature") >= rules.heat_c),
        "cold_alerts": F.count_if(F.col("temperature") <= rules.cold_c),
    }

    def merge_counts(batch: DataFrame) -> DataFrame:
        by_station_hour = batch.groupBy(
            "station_id", truncate_to_window("observed_at", HOUR).alias("hour_start")
        )
        batch_counts = by_station_hour.agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        return (
            with_area(batch_counts, stations)
            .unionByName(table.read(), allowMissingColumns=True)
            .groupBy("area", "hour_start")
            .agg(*(F.sum(name).alias(name) for name in count_exprs))
            .withColumn(
                "alert_share", F.expr("(heat_alerts + cold_alerts) / reading_count")
            )
        )

    checkpoint = checkpoint_location(folder, "area_counts")
    return Job(
        [
            write_to_table(
                filter_timestamped(readings), table, checkpoint, finish=merge_counts
            )
        ]
    )


def humidity_sessions(
    readings: DataFrame,
    folder: Folder,
    rules: Rules = STANDARD_RULES,
    max_gap: timedelta = 90 * MINUTE,
) -> Job:
    """Sessionize each station's dry or humid readings, at most `max_gap` apart, into `sessions`.

    A late reading that bridges two sessions merges them into one.
    """
    sessions = (
        filter_valid_humidities(readings)
        .filter(weather.is_humidity_out_of_range("humidity", rules))
        .withColumn("kind", weather.humidity_kind("humidity", rules))
        .groupBy(
            "station_id",
            "kind",
            F.session_window("observed_at", to_interval_string(max_gap)),
        )
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            F.count("*").alias("critical_readings"),
            F.min("humidity").alias("min_humidity"),
            F.max("humidity").alias("max_humidity"),
        )
        .drop("session_window")
    )
    # Merge sessions within each partition to avoid shuffling all of a high-volume station's rows.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return Job(
        [write_to_new_table(sessions, folder, "sessions", "complete")], local_merge_conf
    )


def minute_stats_job(
    readings: DataFrame, folder: Folder, rules: Rules = STANDARD_RULES
) -> Job:
    """Maintain the mean temperature and reading count per station and minute in `minutes`."""
    minute_stats = (
        filter_timestamped(readings)
        .groupBy(
            "station_id",
            truncate_to_window("observed_at", rules.average_window).alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("temperature").alias("avg_temperature"),
        )
    )
    return Job([write_to_new_table(minute_stats, folder, "minutes", "complete")])


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the station-minutes that gained readings between two `minute_stats_job` snapshots."""
    join_condition = F.expr(
        "a.station_id <=> b.station_id AND a.window_start = b.window_start"
    )
    on_time_count = F.zeroifnull("b.reading_count")
    return (
        after.alias("a")
        .join(before.alias("b"), join_condition, "left")
        .select(
            "a.station_id",
            "a.window_start",
            on_time_count.alias("on_time_readings"),
            (F.col("a.reading_count") - on_time_count).alias("late_readings"),
            F.col("b.avg_temperature").alias("avg_temperature_before"),
            F.col("a.avg_temperature").alias("avg_temperature_after"),
        )
        .filter("late_readings > 0")
    )
