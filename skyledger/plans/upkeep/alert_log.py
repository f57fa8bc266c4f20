"""Compact, query and summarize the alert log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_day
from skyledger.storage.tables import DAY_PARTITION_COLUMN, AppendLog


def read_alerts_between(
    alert_log: AppendLog, start_date: date, end_date: date
) -> DataFrame:
    """Read alerts in an inclusive UTC date range, pruning partitions if the log is compacted."""
    return alert_log.read_by_day("timestamp").filter(
        F.col(DAY_PARTITION_COLUMN).between(start_date, end_date)
    )


def compact_alert_log(alert_log: AppendLog) -> DataFrame:
    """Compact the log's batches into one partition per UTC day and return a summary of each day."""
    alert_log.compact(by_day_of="timestamp")
    return (
        alert_log.read(with_batch_id=True)
        .groupBy(utc_day("timestamp").alias("utc_day"))
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("station_id").alias("alerting_stations"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("timestamp").alias("first_alert_at"),
            F.max("timestamp").alias("last_alert_at"),
        )
    )
