"""Batch jobs that compute the four core outputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.outputs import derive
from skyledger.schemas import MINUTE_AVERAGES
from skyledger.sources.tables import load_readings
from skyledger.storage.workspace import new_workspace


def critical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical heat and cold alerts with their severity, reason and heat index."""
    return derive.critical_events(load_readings(spark, data_dir))


def minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and humidity per station and minute over the full history."""
    return derive.minute_averages(load_readings(spark, data_dir)).select(
        *MINUTE_AVERAGES.names
    )


def humidity_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings with humidity outside 45 to 75 percent."""
    return derive.humidity_attention(load_readings(spark, data_dir))


def baseline_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean temperature and humidity over 7-day windows that slide hourly."""
    return derive.baselines(load_readings(spark, data_dir))
