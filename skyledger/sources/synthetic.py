"""Synthetic observations for running and load-testing the streaming job without a live feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SECOND = 5
NUM_STATIONS = 10

# Sampling ranges. Only station 0 uses the cool temperature range.
COOL_CELSIUS = (10.0, 15.0)
WARM_CELSIUS = (20.0, 40.0)
HUMIDITY_PERCENT = (35.0, 75.0)

# Stations cycle through five locations, one degree apart in both latitude and longitude.
BASE_LOCATION = (37.0, -122.0)
NUM_LOCATIONS = 5


def synthetic_stream(
    spark: SparkSession,
    rows_per_second: int = ROWS_PER_SECOND,
    stations: int = NUM_STATIONS,
    seed: int = 0,
) -> DataFrame:
    """Generate an unbounded stream of observations with wall-clock timestamps."""
    rate_stream = spark.readStream.load(format="rate", rowsPerSecond=rows_per_second)
    return _generate_observations(
        rate_stream, F.col("value"), F.col("timestamp"), stations, seed
    )


def synthetic_history(
    spark: SparkSession,
    num_rows: int,
    start: datetime,
    rows_per_second: int = ROWS_PER_SECOND,
    stations: int = NUM_STATIONS,
    seed: int = 0,
) -> DataFrame:
    """Generate the first `num_rows` observations the stream would emit if it began at `start`."""
    elapsed_micros = (F.col("id") * 1_000_000 / rows_per_second).cast("long")
    observed_at = F.timestamp_micros(F.unix_micros(F.lit(start)) + elapsed_micros)
    return _generate_observations(
        spark.range(num_rows), F.col("id"), observed_at, stations, seed
    )


def _generate_observations(
    df: DataFrame, row_id: Column, observed_at: Column, stations: int, seed: int
) -> DataFrame:
    # Unlike `rand`, hashing the row id gives task retries and all four outputs identical rows.
    def sample_uniform(measure: str, low: float, high: float) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(measure), row_id), 32
        )
        return low + (high - low) * (hash_bits / 2**32)

    station = row_id % stations
    cool = sample_uniform("temperature", *COOL_CELSIUS)
    warm = sample_uniform("temperature", *WARM_CELSIUS)
    latitude, longitude = (
        degrees + station % NUM_LOCATIONS for degrees in BASE_LOCATION
    )
    return df.select(
        station.cast("string").alias("station_id"),
        F.when(station == 0, cool).otherwise(warm).alias("temperature"),
        sample_uniform("humidity", *HUMIDITY_PERCENT).alias("humidity"),
        observed_at.alias("observed_at"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
    )
