"""Loaders for the five input tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical readings, including duplicates, corrections and late rows (no unique key)."""
    return _load(spark, data_dir, "readings", schemas.READINGS)


def load_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw landed NDJSON lines."""
    return _load(spark, data_dir, "landed_lines", schemas.LANDED_LINES)


def load_poll_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per request to the observation service, including those with no response."""
    return _load(spark, data_dir, "poll_responses", schemas.POLL_RESPONSES)


def load_pollers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw, unparsed poller settings."""
    return _load(spark, data_dir, "pollers", schemas.POLLERS)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station metadata, one row per station."""
    return _load(spark, data_dir, "stations", schemas.STATIONS)


def _load(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
