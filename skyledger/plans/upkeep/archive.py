"""A deduplicated archive of observations, partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.clock import utc_day
from skyledger.operators.grouping import sort_aggregate
from skyledger.plans.readings import OBSERVATION_KEY, filter_valid_keys
from skyledger.schemas import DOUBLE, STRING, TIMESTAMP
from skyledger.session import cached
from skyledger.storage.folder import Folder
from skyledger.storage.tables import DailyTable

ARCHIVE_SCHEMA = schemas.columns(
    station_id=STRING,
    observed_at=TIMESTAMP,
    temperature=DOUBLE,
    humidity=DOUBLE,
    landed_at=TIMESTAMP,
    merge_action=STRING,
)


class ObservationArchive:
    """A table of the latest version of each observation by `landed_at`.

    Ties are broken by the greater temperature, then humidity. `merge_action` records the source of
    an observation: 'kept' (initial load only), 'inserted' (merges only) or 'matched' (both).
    """

    def __init__(self, folder: Folder) -> None:
        self._table = DailyTable(folder, ARCHIVE_SCHEMA, by_day_of="observed_at")

    def load(self, history: DataFrame) -> None:
        """Initialize the archive from historical readings. No-op if it is already initialized."""
        self._table.write_batch(_latest_versions(_as_versions(history, "kept")), 0)

    def merge(self, readings: DataFrame) -> None:
        """Upsert readings of any age. Only the affected day partitions are read and rewritten."""
        with cached(_as_versions(readings, "inserted")) as incoming:
            affected_days = (
                incoming.select(utc_day("observed_at").cast("string"))
                .distinct()
                .collect()
            )
            existing = self._table.read_days(day for (day,) in affected_days)
            merged = _latest_versions(existing.unionByName(incoming))
            self._table.write_batch(merged, self._table.last_batch_id + 1)

    def read(self) -> DataFrame:
        """Read the full archive."""
        return self._table.read()


def _as_versions(readings: DataFrame, merge_action: str) -> DataFrame:
    return (
        filter_valid_keys(readings)
        .withColumn("merge_action", F.lit(merge_action))
        .select(*ARCHIVE_SCHEMA.names)
    )


def _latest_versions(versions: DataFrame) -> DataFrame:
    has_single_source = F.min("merge_action") == F.max("merge_action")
    merged = sort_aggregate(
        versions,
        OBSERVATION_KEY,
        F.max(F.struct("landed_at", "temperature", "humidity")).alias("winner"),
        F.when(has_single_source, F.min("merge_action"))
        .otherwise("matched")
        .alias("merge_action"),
    )
    return merged.select(*OBSERVATION_KEY, "winner.*", "merge_action")
