"""Streaming jobs that keep state bounded by using watermarks to evict finalized entries.

Both jobs expect readings ordered by `landed_at`. Readings outside the allowed delay are routed to
a separate `set_aside` table instead of being dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    is_within_interval,
    to_interval_string,
    shift,
    truncate_to_window,
)
from skyledger.plans.readings import (
    OBSERVATION_KEY,
    filter_valid_keys,
    filter_timestamped,
)
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.storage.folder import Folder
from skyledger.streaming.job import Job, write_to_new_table

NEVER = "10000 years"


def distinct_readings(
    readings: DataFrame, folder: Folder, max_delay: timedelta = DAY
) -> Job:
    """Deduplicate readings on observation key, temperature and humidity into `distinct`.

    Readings that land more than `max_delay` before or after their event time go to `set_aside`.
    """
    valid_df = filter_valid_keys(readings)
    is_in_range = is_within_interval("observed_at", "landed_at", max_delay)
    # One event time may be `max_delay` ahead of its arrival time, and the next equally far behind.
    watermark_delay = 2 * max_delay + MINUTE
    # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. A row is new
    # if it was first and last seen in the same micro-batch.
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated_df = (
        valid_df.filter(is_in_range)
        .withWatermark("observed_at", to_interval_string(watermark_delay))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*OBSERVATION_KEY, "temperature", "humidity")
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return Job(
        [
            write_to_new_table(deduplicated_df, folder, "distinct", "update"),
            write_to_new_table(valid_df.filter(~is_in_range), folder, "set_aside"),
        ]
    )


def closed_minutes(
    readings: DataFrame,
    folder: Folder,
    rules: Rules = STANDARD_RULES,
    lateness: timedelta = 2 * HOUR,
) -> Job:
    """Append each station-minute's averages to `minutes` once, `lateness` after the window ends.

    The watermark follows `landed_at`, so a station with a fast clock cannot close windows early.
    Readings that arrive after their window has closed go to `set_aside`.
    """
    duration = rules.average_window
    valid_df = filter_timestamped(readings)
    is_on_time = F.col("landed_at") < shift(
        truncate_to_window("observed_at", duration), duration + lateness
    )
    # The aggregation uses the maximum watermark of its two inputs. The readings' watermark never
    # advances, so it is driven by heartbeats: arrival times that do not affect the aggregates.
    on_time_df = valid_df.filter(is_on_time).withWatermark("observed_at", NEVER)
    heartbeats_df = valid_df.select(F.col("landed_at").alias("observed_at"))
    heartbeats_df = heartbeats_df.withWatermark(
        "observed_at", to_interval_string(lateness)
    )
    averages_df = (
        on_time_df.unionByName(heartbeats_df, allowMissingColumns=True)
        .groupBy("station_id", F.window("observed_at", to_interval_string(duration)))
        .agg(
            F.count("landed_at").alias("reading_count"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
        .filter("reading_count > 0")
        .select(
            "station_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "reading_count",
            "avg_temperature",
            "avg_humidity",
        )
    )
    return Job(
        [
            write_to_new_table(averages_df, folder, "minutes"),
            write_to_new_table(valid_df.filter(~is_on_time), folder, "set_aside"),
        ],
        settings={"spark.sql.streaming.multipleWatermarkPolicy": "max"},
    )
