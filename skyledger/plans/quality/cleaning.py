"""Quarantine invalid readings and remove duplicates caused by repeated polling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import is_valid_position
from skyledger.functions.weather import is_plausible_humidity, is_plausible_temperature
from skyledger.operators.grouping import sort_aggregate
from skyledger.plans.readings import OBSERVATION_KEY, filter_valid_keys
from skyledger.session import run_concurrently
from skyledger.storage.folder import Folder
from skyledger.storage.tables import SnapshotTable

CLEAN = "clean"


def verdict() -> Column:
    """Return a reading's first validation failure, or 'clean'. Missing coordinates are allowed."""
    return (
        F.when(F.isnull("observed_at"), "no_time")
        .when(F.isnull("station_id") | (F.col("station_id") == ""), "no_station")
        .when(F.col("observed_at") > F.col("landed_at"), "future_time")
        .when(
            F.isnull("temperature") | ~is_plausible_temperature("temperature"),
            "bad_temperature",
        )
        .when(F.isnull("humidity") | ~is_plausible_humidity("humidity"), "bad_humidity")
        .when(~is_valid_position("latitude", "longitude"), "bad_position")
        .otherwise(CLEAN)
    )


def screen(readings: DataFrame, folder: Folder) -> DataFrame:
    """Split readings into the `clean` and `quarantine` tables and count verdicts per poller."""
    validated = readings.withColumn("verdict", verdict())
    clean_table = SnapshotTable(folder / "clean", readings.schema)
    quarantine_table = SnapshotTable(folder / "quarantine", validated.schema)
    run_concurrently(
        folder.spark,
        lambda: clean_table.replace(validated.filter(F.col("verdict") == CLEAN)),
        lambda: quarantine_table.replace(validated.filter(F.col("verdict") != CLEAN)),
    )
    stored_readings = (
        clean_table.read()
        .withColumn("verdict", F.lit(CLEAN))
        .unionByName(quarantine_table.read())
    )
    poller_total = F.sum("reading_count").over(Window.partitionBy("poller_id"))
    return (
        stored_readings.groupBy("poller_id", "verdict")
        .agg(F.count("*").alias("reading_count"))
        .withColumn("poller_share", F.col("reading_count") / poller_total)
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest reading per observation by `landed_at`, breaking ties by greatest values."""
    value_columns = ("temperature", "humidity", "latitude", "longitude")
    latest = F.max(F.struct("landed_at", *value_columns))
    is_corrected = F.coalesce(
        F.min("temperature") != F.max("temperature"), F.lit(False)
    )
    return sort_aggregate(
        filter_valid_keys(readings),
        OBSERVATION_KEY,
        *(latest[name].alias(name) for name in value_columns),
        F.count("*").alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        latest["landed_at"].alias("last_landed_at"),
        is_corrected.alias("corrected"),
    )
