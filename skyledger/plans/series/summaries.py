"""Per-station summaries by day and by hour of day."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.clock import (
    DAY,
    HOUR,
    micros_between,
    shift,
    slot,
    tumbling_window_start,
    utc_day,
)
from skyledger.operators.grouping import sort_aggregate
from skyledger.operators.ranking import values_at_ranks
from skyledger.operators.sequences import with_neighbours
from skyledger.operators.slots import Slots
from skyledger.plans.directory import with_local_time
from skyledger.plans.readings import (
    OBSERVATION_KEY,
    distinct_temperatures,
    filter_valid_humidities,
    filter_valid_temperatures,
)
from skyledger.rules import STANDARD_RULES, Rules

CLIMATE_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
PERCENTILE_BUCKET_CELSIUS = 2.0


def daily_summary(
    readings: DataFrame, stations: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute extremes, means and alert counts per station and local day."""
    hottest_sort_key = F.struct(-F.col("temperature"), "observed_at")
    return sort_aggregate(
        with_local_time(filter_valid_temperatures(readings), stations),
        ["station_id", "local_day"],
        F.count("*").alias("reading_count"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.min(hottest_sort_key)["observed_at"].alias("hottest_at"),
        F.avg(weather.plausible_humidity("humidity")).alias("avg_humidity"),
        F.count_if(weather.is_alert("temperature", rules)).alias("alerts"),
    )


def hour_of_day_climatology(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the temperature mean and percentiles of distinct readings per station and local hour.

    Percentiles are exact, with linear interpolation between ranks.
    """
    keys = ["station_id", "local_hour"]
    temperature = F.col("temperature")
    reading_count = F.col("reading_count")
    value_counts = (
        with_local_time(distinct_temperatures(readings), stations)
        .groupBy(*keys, temperature)
        .count()
    )

    def quantile_rank(
        quantile: float, round_func: Callable[[Column], Column], group_size: Column
    ) -> Column:
        return round_func(quantile * (group_size - 1)) + 1

    def interpolate_quantile(name: str, quantile: float) -> Column:
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        return (lower + (upper - lower) * (quantile * (reading_count - 1) % 1)).alias(
            name
        )

    ranks = {
        f"{name}_{side}": partial(quantile_rank, quantile, round_func)
        for name, quantile in CLIMATE_PERCENTILES.items()
        for side, round_func in (("below", F.floor), ("above", F.ceil))
    }
    sums = {
        "reading_count": F.col("count"),
        "temperature_sum": temperature * F.col("count"),
    }
    bucket = F.floor(temperature / PERCENTILE_BUCKET_CELSIUS)
    return values_at_ranks(
        value_counts, keys, "temperature", bucket, ranks, sums
    ).select(
        *keys,
        reading_count,
        (F.col("temperature_sum") / reading_count).alias("avg_temperature"),
        *(
            interpolate_quantile(name, quantile)
            for name, quantile in CLIMATE_PERCENTILES.items()
        ),
    )


def time_out_of_band(
    readings: DataFrame, rules: Rules = STANDARD_RULES, fill_limit: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute how long humidity was below or above the allowed range per station and UTC day.

    Each observation is forward-filled until the next one, for at most `fill_limit`, so duplicate
    readings do not inflate the durations.
    """
    series = (
        filter_valid_humidities(readings)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("humidity").alias("humidity"))
    )
    day, slots = F.col("day"), Slots.fitting(readings)
    period_start = F.greatest("observed_at", tumbling_window_start(day, DAY))
    period_end = F.least("held_until", tumbling_window_start(day + 1, DAY))
    periods = (
        with_neighbours(series, ["station_id"], ["observed_at"], ["observed_at"], slots)
        .withColumn(
            "held_until", F.least("next.observed_at", shift("observed_at", fill_limit))
        )
        .withColumn(
            "day",
            F.explode(F.sequence(slot("observed_at", DAY), slot("held_until", DAY))),
        )
        .withColumn("held", micros_between(period_start, period_end))
        .filter("held > 0")
    )

    def sum_seconds_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("held")).otherwise(0)) / 1e6

    humidity = F.col("humidity")
    return (
        periods.groupBy("station_id", utc_day(period_start).alias("utc_day"))
        .agg(
            sum_seconds_where(F.lit(True)).alias("covered_seconds"),
            sum_seconds_where(humidity < rules.dry_percent).alias("dry_seconds"),
            sum_seconds_where(humidity > rules.humid_percent).alias("humid_seconds"),
        )
        .withColumn(
            "out_of_band_share",
            F.expr("(dry_seconds + humid_seconds) / covered_seconds"),
        )
    )
