"""Entry points that run the approximate queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.estimates import sampling, sketches
from skyledger.sources.tables import load_readings, load_stations


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily temperature percentiles per area, to assess how well fixed thresholds fit."""
    readings = load_readings(spark, data_dir)
    stations = load_stations(spark, data_dir)
    return sketches.estimate_temperature_percentiles(readings, stations)


def approx_distinct_observations_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and observation counts per area over a trailing 7-day window."""
    readings = load_readings(spark, data_dir)
    stations = load_stations(spark, data_dir)
    return sketches.estimate_distinct_observations(readings, stations)


def approx_top_alerting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which stations raise the most alerts."""
    return sketches.estimate_top_alerting_stations(load_readings(spark, data_dir))


def alert_timeline_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of alerts that preserves rare severities."""
    return sampling.stratified_sample_alerts(load_readings(spark, data_dir))
