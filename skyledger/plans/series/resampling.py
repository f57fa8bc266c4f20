"""Rolling aggregation, gap filling and downsampling for irregular temperature series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, to_micros, slot, tumbling_window_start
from skyledger.operators.joins import task_count
from skyledger.operators.sliding import trailing_aggregates
from skyledger.operators.slots import Slots
from skyledger.plans.readings import (
    hourly_temperatures,
    temperature_series,
    filter_valid_temperatures,
)

# One bad date can create a gap of millions of hours, so gaps are filled in blocks across tasks.
HOURS_PER_BLOCK = 10_000


def rolling_averages(
    readings: DataFrame, window_duration: timedelta = HOUR
) -> DataFrame:
    """Compute a station's mean, min and max temperature over a trailing window per observation."""
    observation_stats = (
        filter_valid_temperatures(readings)
        .groupBy("station_id", F.unix_micros("observed_at").alias("instant"))
        .agg(
            F.count("*").alias("reading_count"),
            F.sum("temperature").alias("temperature_sum"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )
    slots = Slots.fitting(readings, span=window_duration)
    window_stats = trailing_aggregates(
        observation_stats,
        ["station_id"],
        "instant",
        to_micros(window_duration),
        sums=["reading_count", "temperature_sum"],
        minima=["min_temperature"],
        maxima=["max_temperature"],
        pieces=slots.pieces(["station_id"]) if slots.busy else None,
    )
    return window_stats.select(
        "station_id",
        F.timestamp_micros("instant").alias("observed_at"),
        "reading_count",
        (F.col("temperature_sum") / F.col("reading_count")).alias("avg_temperature"),
        "min_temperature",
        "max_temperature",
    )


def resample_hourly(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each station to one row per hour, marked 'observed', 'interpolated' or 'missing'.

    Gaps of up to `max_gap_hours` are linearly interpolated between the adjacent observed hours.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour")
    temperature = F.col("temperature")
    step = F.col("step")
    steps = F.col("steps")
    segments = hourly_temperatures(readings).withColumns(
        {
            "steps": F.coalesce(
                F.lead("hour").over(station_window) - F.col("hour"), F.lit(1)
            ),
            "rise": F.lead(temperature).over(station_window) - temperature,
            "block": F.lit(0).cast("long"),
        }
    )
    block_start = F.col("block")
    block_size = F.lit(HOURS_PER_BLOCK).cast("long")
    extra_blocks = (
        segments.filter(steps > block_size)
        .withColumn("block", F.explode(F.sequence(block_size, steps - 1, block_size)))
        .repartition(task_count(readings), "station_id", "hour", "block")
    )
    hourly_grid = segments.unionByName(extra_blocks).withColumn(
        "step",
        F.explode(
            F.sequence(block_start, F.least(block_start + block_size, steps) - 1)
        ),
    )
    is_observed = step == 0
    can_interpolate = steps - 1 <= max_gap_hours
    interpolated = temperature + F.col("rise") * step / steps
    status = (
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return hourly_grid.select(
        "station_id",
        tumbling_window_start(F.col("hour") + step, HOUR).alias("hour_start"),
        F.when(is_observed, temperature)
        .when(can_interpolate, interpolated)
        .alias("temperature"),
        status.alias("status"),
        F.when(is_observed, F.col("reading_count")).otherwise(0).alias("reading_count"),
    )


def downsample(readings: DataFrame, bucket_duration: timedelta = 6 * HOUR) -> DataFrame:
    """Keep each bucket's first, last, minimum and maximum point (M4; Jugel et al., 2014).

    A point that meets several of these criteria is returned once, with a flag for each.
    """
    time_micros = F.unix_micros("observed_at")
    temperature = F.col("temperature")
    sort_keys = {
        "is_first": time_micros,
        "is_last": -time_micros,
        "is_min": temperature,
        "is_max": -temperature,
    }
    point = F.struct("observed_at", "temperature").alias("point")
    buckets = (
        temperature_series(readings)
        .groupBy("station_id", slot("observed_at", bucket_duration).alias("bucket"))
        .agg(
            *(
                F.min(F.struct(key, point))["point"].alias(flag)
                for flag, key in sort_keys.items()
            )
        )
    )
    return buckets.withColumn(
        "point", F.explode(F.array_distinct(F.array(*sort_keys)))
    ).select(
        "station_id",
        tumbling_window_start("bucket", bucket_duration).alias("bucket_start"),
        "point.*",
        *((F.col(flag) == F.col("point")).alias(flag) for flag in sort_keys),
    )
