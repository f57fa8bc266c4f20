"""Cumulative humidity attention counts, updated by scheduled batch jobs instead of streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans.outputs.derive import humidity_attention
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.schemas import LONG, STRING
from skyledger.storage.folder import Folder
from skyledger.storage.tables import SnapshotTable

ATTENTION_COUNTS_SCHEMA = schemas.columns(station_id=STRING, critical_readings=LONG)


def open_attention_snapshots(folder: Folder) -> SnapshotTable:
    """Open the snapshot table of cumulative counts in `folder`."""
    return SnapshotTable(folder, ATTENTION_COUNTS_SCHEMA)


def publish_attention(
    snapshots: SnapshotTable,
    increment: DataFrame,
    batch_id: int,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Add the counts from `increment` to the latest complete snapshot and write a new snapshot."""
    new_counts = humidity_attention(increment, rules).select(
        *ATTENTION_COUNTS_SCHEMA.names
    )
    combined = snapshots.read().unionByName(new_counts)
    counts = combined.groupBy("station_id").agg(
        F.sum("critical_readings").alias("critical_readings")
    )
    snapshots.write_batch(counts, batch_id)
