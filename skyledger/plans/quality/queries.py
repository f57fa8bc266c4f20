"""Data quality jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.quality import cleaning, delivery, sensors
from skyledger.sources.tables import load_pollers, load_readings, load_stations
from skyledger.storage.workspace import new_workspace


def reading_quality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings with missing or implausible fields, and count verdicts per poller."""
    return cleaning.screen(
        load_readings(spark, data_dir), new_workspace(spark, "screen")
    )


def dedupe_repeated_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings to one row per observation, keeping the latest correction."""
    return cleaning.deduplicate_readings(load_readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated temperature spikes and flag those that trigger false alerts."""
    return sensors.detect_spikes(load_readings(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that keep reporting new observations with a constant temperature."""
    return sensors.detect_stuck_sensors(load_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps per station, distinguishing silent stations from unpolled ones."""
    return delivery.find_reporting_gaps(load_readings(spark, data_dir))


def station_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stations across the poller lists, the station directory and the readings."""
    pollers = load_pollers(spark, data_dir)
    stations = load_stations(spark, data_dir)
    return delivery.audit_station_coverage(
        pollers, stations, load_readings(spark, data_dir)
    )


def landing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing delays and duplicate counts per poller and day."""
    return delivery.summarize_landing_delays(load_readings(spark, data_dir))
