"""Completeness and latency checks: reporting gaps, station coverage and landing delays."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    shift,
    slot,
    utc_day,
)
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import values_at_ranks
from skyledger.plans.ingest.pollers import explode_station_lists
from skyledger.plans.readings import OBSERVATION_KEY, filter_valid_keys
from skyledger.storage.workspace import materialize

LATE_AFTER = 2 * HOUR

# Delays range from seconds to weeks, so they are bucketed on a logarithmic scale.
DELAY_BUCKETS_PER_LOG_UNIT = 4


def find_reporting_gaps(
    readings: DataFrame, max_gap: timedelta = 3 * HOUR, grace_period: timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than `max_gap` between a station's observations and classify their cause.

    If readings for the station landed more than `grace_period` into a gap, it was still being
    polled and the cause is 'station_silent'. Otherwise the cause is 'not_polled'.
    """
    valid_readings = filter_valid_keys(readings)
    # A gap cannot fit within a `max_gap` slot, so only each slot's min and max times are needed.
    station_window = Window.partitionBy("station_id").orderBy("gap_end")
    gap_micros = micros_between("gap_start", "gap_end")
    gaps = (
        valid_readings.groupBy("station_id", slot("observed_at", max_gap))
        .agg(F.min("observed_at").alias("gap_end"), F.max("observed_at").alias("last"))
        .select(
            "station_id",
            F.lag("last").over(station_window).alias("gap_start"),
            "gap_end",
        )
        .filter(gap_micros > to_micros(max_gap))
    )
    gaps = materialize(gaps, "gaps")
    gap_days = F.explode(F.sequence(slot("gap_start", DAY), slot("gap_end", DAY)))
    arrivals = valid_readings.select(
        "station_id", "landed_at", slot("landed_at", DAY).alias("day")
    )
    poll_counts = (
        lookup_join(
            arrivals, gaps.withColumn("day", gap_days), ["station_id", "day"], "inner"
        )
        .filter(F.col("landed_at") > shift("gap_start", grace_period))
        .filter(F.col("landed_at") < F.col("gap_end"))
        .groupBy("station_id", "gap_start")
        .count()
    )
    return gaps.join(poll_counts, ["station_id", "gap_start"], "left").select(
        *gaps.columns,
        (gap_micros / 1e6).alias("gap_seconds"),
        F.zeroifnull("count").alias("polls_in_gap"),
        F.when(F.col("count") > 0, "station_silent")
        .otherwise("not_polled")
        .alias("cause"),
    )


def audit_station_coverage(
    pollers: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Reconcile all stations found in the poller lists, the station directory or the readings."""
    poller_counts = (
        explode_station_lists(pollers)
        .groupBy("station_id")
        .agg(F.count_distinct("poller_id").alias("poller_count"))
    )
    directory_stations = stations.select(
        "station_id", F.lit(True).alias("in_directory")
    )
    reading_stats = (
        readings.filter("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
    is_listed = F.col("poller_count") > 0
    has_readings = F.col("reading_count") > 0
    status = (
        F.when(is_listed & has_readings, "reporting")
        .when(is_listed, "never_reported")
        .when(has_readings, "unlisted")
        .otherwise("not_polled")
    )
    return (
        poller_counts.join(directory_stations, "station_id", "full")
        .join(reading_stats, "station_id", "full")
        .fillna({"poller_count": 0, "in_directory": False, "reading_count": 0})
        .withColumn("status", status)
    )


def summarize_landing_delays(
    readings: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Compute exact delay percentiles and duplicate, late and future counts per poller and day."""
    keys = ["poller_id", "landing_day"]
    delay, count = F.col("delay"), F.col("count")
    arrivals = filter_valid_keys(readings).withColumns(
        {
            "landing_day": utc_day("landed_at"),
            "delay": micros_between("observed_at", "landed_at") / 1e6,
        }
    )

    def nearest_rank(percentile: int) -> Callable[[Column], Column]:
        return lambda group_size: F.ceil(group_size * percentile / 100)

    def count_where(condition: Column) -> Column:
        return F.when(condition, count).otherwise(0)

    ranks = {
        "p50_delay_seconds": nearest_rank(50),
        "p95_delay_seconds": nearest_rank(95),
        "max_delay_seconds": nearest_rank(100),
    }
    sums = {
        "reading_count": count,
        "late_readings": count_where(delay > late_after.total_seconds()),
        "future_readings": count_where(delay < 0),
    }
    bucket = F.floor(
        F.signum(delay) * F.log1p(F.abs(delay)) * DELAY_BUCKETS_PER_LOG_UNIT
    )
    delay_stats = values_at_ranks(
        arrivals.groupBy(*keys, delay).count(), keys, "delay", bucket, ranks, sums
    )
    distinct_counts = arrivals.groupBy(*keys).agg(
        F.count_distinct(*OBSERVATION_KEY).alias("observations")
    )
    return delay_stats.join(distinct_counts, keys).select(
        *keys,
        "reading_count",
        (F.col("reading_count") - F.col("observations")).alias("repeated_readings"),
        "late_readings",
        "future_readings",
        *ranks,
    )
