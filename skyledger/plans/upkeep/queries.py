"""Entry points for running the maintenance jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.upkeep.archive import ObservationArchive
from skyledger.plans.upkeep.retention import RETENTION_DAYS, HistoryStore
from skyledger.plans.upkeep.trailing import TrailingBaselines
from skyledger.session import repartition_to_cores
from skyledger.sources.lines import parse_lines
from skyledger.sources.replay import weekly_increments
from skyledger.sources.tables import load_landed_lines, load_readings
from skyledger.storage.workspace import new_workspace


def observation_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive historical readings, upsert the newly landed records, and return the archive."""
    archive = ObservationArchive(new_workspace(spark, "archive"))
    archive.load(load_readings(spark, data_dir))
    lines = repartition_to_cores(load_landed_lines(spark, data_dir))
    archive.merge(parse_lines(lines, "line_text", text_ids_only=True))
    return archive.read()


def trailing_baseline_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's exact trailing 7-day baseline by merging weekly increments."""
    baselines = TrailingBaselines(new_workspace(spark, "trailing"))
    for week, increment in weekly_increments(load_readings(spark, data_dir)).items():
        baselines.merge(increment, week)
    return baselines.read()


def history_retention(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Store the history, roll up expired readings by hour, and return the raw and hourly tiers."""
    store = HistoryStore(new_workspace(spark, "history"))
    store.add(load_readings(spark, data_dir), 0)
    store.expire(retention_days)
    return store.read()
