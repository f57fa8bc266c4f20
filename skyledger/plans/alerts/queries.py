"""Entry points that run the alert analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.alerts import areas, context, episodes
from skyledger.sources.tables import load_readings, load_stations


def heat_index_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heat index of warm, humid readings and flag heat stress that raises no alert."""
    return context.heat_stress(load_readings(spark, data_dir))


def alerts_vs_prior_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each alert with its station's point-in-time trailing 7-day baseline."""
    return context.alerts_vs_prior_week(load_readings(spark, data_dir))


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers relative to their station's preceding week."""
    return context.baseline_anomalies(load_readings(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's consecutive alerts into heat and cold episodes."""
    return episodes.alert_episodes(load_readings(spark, data_dir))


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's severity changes: raised, escalated, downgraded or cleared."""
    return episodes.severity_transitions(load_readings(spark, data_dir))


def heat_and_cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive local days on which a station alerted."""
    return episodes.temperature_spells(
        load_readings(spark, data_dir), load_stations(spark, data_dir)
    )


def alert_totals_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by severity and distinct alerting stations per area and day, with subtotals."""
    return areas.alert_totals(
        load_readings(spark, data_dir), load_stations(spark, data_dir)
    )


def daily_extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest and three coldest stations per area and day."""
    return areas.rank_extreme_stations(
        load_readings(spark, data_dir), load_stations(spark, data_dir)
    )
