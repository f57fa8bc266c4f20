"""Approximate percentiles, distinct counts and heavy hitters, shuffling sketches, not readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_day
from skyledger.functions.weather import is_alert
from skyledger.plans.directory import with_area
from skyledger.plans.readings import (
    OBSERVATION_KEY,
    filter_valid_keys,
    filter_valid_temperatures,
)
from skyledger.rules import STANDARD_RULES, Rules

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def estimate_temperature_percentiles(
    readings: DataFrame, stations: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per area and UTC day."""
    estimates = F.percentile_approx(
        "temperature", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        with_area(filter_valid_temperatures(readings), stations)
        .groupBy("area", utc_day("observed_at").alias("utc_day"))
        .agg(
            F.count("*").alias("reading_count"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def estimate_distinct_observations(
    readings: DataFrame, stations: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate distinct stations and observations over a trailing window of `days` days.

    Returns one row per area and day with readings.
    """
    keys_by_metric = {
        "approx_stations": ["station_id"],
        "approx_observations": OBSERVATION_KEY,
    }
    daily_sketches = (
        with_area(filter_valid_keys(readings), stations)
        .groupBy("area", utc_day("observed_at").alias("day"))
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.hll_sketch_agg(F.xxhash64(*key), HLL_LOG_REGISTERS).alias(name)
                for name, key in keys_by_metric.items()
            ),
        )
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy("area", F.date_add("day", "age").alias("utc_day"))
        .agg(
            F.min("age").alias("age"),
            F.sum("reading_count").alias("reading_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in keys_by_metric
            ),
        )
        .filter("age = 0")
        .drop("age")
    )


def estimate_top_alerting_stations(
    readings: DataFrame, rules: Rules = STANDARD_RULES, min_share: float = 0.0015
) -> DataFrame:
    """Estimate which stations raise at least `min_share` of all alerts, using bounded memory.

    The frequent-items sketch is sized to keep the count error below a third of that share.
    """
    top_k = round(2 / min_share)
    max_tracked = round(10 / min_share)
    sketch = F.call_function(
        "approx_top_k", "station_id", F.lit(top_k), F.lit(max_tracked)
    )
    return (
        filter_valid_keys(readings)
        .filter(is_alert("temperature", rules))
        .agg(sketch.alias("top"), F.count("*").alias("total_alerts"))
        .select(F.inline("top").alias("station_id", "approx_alerts"), "total_alerts")
        .filter(F.col("approx_alerts") >= min_share * F.col("total_alerts"))
    )
