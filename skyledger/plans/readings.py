"""Shared filters and aggregations that prepare raw readings for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, slot
from skyledger.functions.geo import is_valid_position
from skyledger.functions.weather import (
    alert_kind,
    is_plausible_humidity,
    is_plausible_temperature,
)
from skyledger.rules import Rules

# Natural key of an observation. Repeated polling produces multiple readings with the same key.
OBSERVATION_KEY = ("station_id", "observed_at")


def filter_timestamped(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null observation time."""
    return readings.filter("observed_at IS NOT NULL")


def filter_valid_keys(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null station id and observation time."""
    return filter_timestamped(readings).filter("station_id IS NOT NULL")


def filter_valid_temperatures(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid key and a plausible temperature."""
    return filter_valid_keys(readings).filter(is_plausible_temperature("temperature"))


def filter_valid_humidities(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid key and a plausible humidity."""
    return filter_valid_keys(readings).filter(is_plausible_humidity("humidity"))


def filter_valid_alerts(readings: DataFrame, rules: Rules) -> DataFrame:
    """Keep valid temperature readings that trigger an alert, and add the alert `kind`.

    The threshold predicates are pushed down to the scan.
    """
    temperature = F.col("temperature")
    is_alert = (temperature >= rules.heat_c) | (temperature <= rules.cold_c)
    alerts = filter_valid_temperatures(readings).filter(is_alert)
    return alerts.withColumn("kind", alert_kind(temperature, rules))


def filter_geocoded(readings: DataFrame) -> DataFrame:
    """Keep readings that report valid coordinates."""
    return readings.filter(is_valid_position("latitude", "longitude"))


def distinct_temperatures(readings: DataFrame) -> DataFrame:
    """Deduplicate valid temperatures per observation, keeping both original and corrected values."""
    return (
        filter_valid_temperatures(readings)
        .select(*OBSERVATION_KEY, "temperature")
        .distinct()
    )


def temperature_series(readings: DataFrame) -> DataFrame:
    """Return one row per observation with its maximum valid temperature."""
    by_observation = filter_valid_temperatures(readings).groupBy(*OBSERVATION_KEY)
    return by_observation.agg(F.max("temperature").alias("temperature"))


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Compute mean `temperature` and `reading_count` per station and UTC `hour` index.

    Even high-volume stations have at most one row per hour, so the result can be windowed by
    station without skew.
    """
    return (
        filter_valid_temperatures(readings)
        .groupBy("station_id", slot("observed_at", HOUR).alias("hour"))
        .agg(
            F.avg("temperature").alias("temperature"),
            F.count("*").alias("reading_count"),
        )
    )
