"""Idempotent Parquet sinks for numbered batches, such as those from `foreachBatch`.

Each write goes to a new subfolder and then adds a commit marker to `_commits`. Readers only load
committed writes, so they never see in-progress or failed ones, and a replayed batch is skipped
because its marker exists. Data and markers are never overwritten or renamed, so these guarantees
also hold on object stores. Each table expects a single writer with increasing batch ids.

Markers for appended batches are grouped into pages by batch id, and only pages from the latest
full write onward are listed. The time to open a compacted log therefore does not grow with its age.

A table created with `pointer=True` also maintains a `_current` text file listing its current
subfolders, one per line, for readers that use neither this package nor Spark.
"""

import time
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.functions.clock import MINUTE, utc_day
from skyledger.storage.folder import Folder

BEFORE_FIRST_BATCH = -1
DAY_PARTITION_COLUMN = "utc_day"

# A full (`WHOLE`) write supersedes all earlier writes; a `PARTIAL` write is incremental.
WHOLE = "whole"
PARTIAL = "partial"

# Number of batch ids per top-level marker page and per nested page.
PAGE_SIZES = (65_536, 256)
POINTER_FILE = "_current"


@dataclass(frozen=True, order=True)
class Write:
    """A single attempt to write a batch. Retries and rewrites increment the revision."""

    batch_id: int
    revision: int
    extent: str

    @property
    def folder_name(self) -> str:
        return f"batch_{self.batch_id}_rev_{self.revision}"

    @property
    def marker_name(self) -> str:
        return f"{self.batch_id}.{self.revision}.{self.extent}"

    @classmethod
    def from_marker(cls, name: str) -> "Write":
        batch_id, revision, extent = name.split(".")
        return cls(int(batch_id), int(revision), extent)


class BatchTable:
    """Base class for tables written in batches. A table with no commits reads as empty."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        pointer: bool = False,
        **write_options: str,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self._keeps_pointer = pointer
        self._write_options = write_options
        self._markers = folder / "_commits"

    @property
    def last_batch_id(self) -> int:
        """The highest committed batch id, or `BEFORE_FIRST_BATCH` if there is none."""
        return max(
            (write.batch_id for write in self._current()), default=BEFORE_FIRST_BATCH
        )

    @property
    def was_replaced(self) -> bool:
        """Whether `replace` has overwritten the table outside the numbered batch sequence."""
        return (self._markers / "replaced").exists()

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch is committed, directly or as part of a later full write."""
        writes = self._marked([self._markers]) + self._appended(batch_id)
        return any(write.batch_id >= batch_id for write in writes)

    def read(self, with_batch_id: bool = False) -> DataFrame:
        """Read the current rows, optionally including each row's source `batch_id`."""
        return self._scan(self._data_folders(self._current()), with_batch_id)

    def current_paths(self) -> list[str]:
        """Return the paths of the current data folders, for use with any Parquet reader."""
        return [folder.path for folder in self._data_folders(self._current())]

    def superseded_paths(self) -> list[str]:
        """Return the paths that new readers no longer use, for a retention job to delete."""
        writes = self._marked([self._markers, *self._pages_from(BEFORE_FIRST_BATCH)])
        committed_folders = [
            folder for write in writes for folder in self._data_folders([write])
        ]
        current_paths = set(self.current_paths())
        return [
            folder.path
            for folder in committed_folders
            if folder.path not in current_paths
        ]

    def _current(self) -> list[Write]:
        writes = self._marked([self._markers])
        full_writes = [write for write in writes if write.extent == WHOLE]
        base_write = max(full_writes, default=Write(BEFORE_FIRST_BATCH, 0, PARTIAL))
        writes += self._marked(self._pages_from(base_write.batch_id))
        return sorted(write for write in writes if write >= base_write)

    def _appended(self, batch_id: int) -> list[Write]:
        return self._marked([self._page_of(batch_id)], f"{batch_id}.*")

    def _marked(self, folders: Iterable[Folder], pattern: str = "*.*") -> list[Write]:
        return sorted(
            Write.from_marker(name) for f in folders for name in f.names(pattern)
        )

    def _page_of(self, batch_id: int) -> Folder:
        return self._markers / "/".join(
            ["pages", *(str(batch_id // size) for size in PAGE_SIZES)]
        )

    def _pages_from(self, batch_id: int) -> list[Folder]:
        pages = [self._markers / "pages"]
        for start in (batch_id // size for size in PAGE_SIZES):
            pages = [
                page / name
                for page in pages
                for name in page.names()
                if int(name) >= start
            ]
        return pages

    def _data_folders(self, writes: Iterable[Write]) -> list[Folder]:
        return [self.folder / write.folder_name for write in writes]

    def _scan(self, folders: list[Folder], with_batch_id: bool = False) -> DataFrame:
        spark = self.folder.spark
        fields = list(self.schema)
        if with_batch_id:
            fields.append(StructField("batch_id", LongType()))
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            return spark.range(1).select(*null_cols).limit(0)
        reader = spark.read.schema(StructType(fields)).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*(folder.path for folder in folders))
        if not with_batch_id:
            return df
        # Only compacted files, which mix batches, store `batch_id`. Otherwise parse the file path.
        id_from_path = F.regexp_extract(
            "_metadata.file_path", r".*/batch_(-?\d+)_rev_", 1
        )
        return df.withColumn(
            "batch_id", F.coalesce("batch_id", id_from_path.cast("long"))
        )

    def _stage(
        self, df: DataFrame, batch_id: int, extent: str, by_day_of: str | None = None
    ) -> Write:
        return self._write(df.select(*self.schema.names), batch_id, extent, by_day_of)

    def _commit(self, write: Write, is_replacement: bool = False) -> None:
        if is_replacement and not self.was_replaced:
            self._markers.mark("replaced")
        marker_folder = (
            self._markers if write.extent == WHOLE else self._page_of(write.batch_id)
        )
        marker_folder.mark(write.marker_name)
        self._update_pointer()

    def is_replayed(self, batch_id: int) -> bool:
        """Return whether a batch is already committed.

        If so, refresh the pointer file in case the writer crashed before updating it.
        """
        if is_committed := self.holds(batch_id):
            self._update_pointer()
        return is_committed

    def _update_pointer(self) -> None:
        if self._keeps_pointer:
            lines = "".join(f"{write.folder_name}\n" for write in self._current())
            self.folder.put_text(POINTER_FILE, lines)

    def _write(
        self, df: DataFrame, batch_id: int, extent: str, by_day_of: str | None = None
    ) -> Write:
        attempts = self.folder.names(f"batch_{batch_id}_rev_*")
        revision = max(
            (int(name.rpartition("_")[2]) + 1 for name in attempts), default=0
        )
        write = Write(batch_id, revision, extent)
        if by_day_of:
            # Rebalance by day to avoid small files while still splitting oversized partitions.
            df = df.withColumn(DAY_PARTITION_COLUMN, utc_day(by_day_of)).hint(
                "rebalance", DAY_PARTITION_COLUMN
            )
        target = self.folder / write.folder_name
        target.write_parquet(
            df, DAY_PARTITION_COLUMN if by_day_of else None, **self._write_options
        )
        return write


class SnapshotTable(BatchTable):
    """A table that is fully replaced by each batch.

    Snapshots published by this instance are retained for `grace_period` after being superseded, so
    active readers can finish, and are then deleted. Snapshots from earlier runs are never deleted.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        grace_period: timedelta = 10 * MINUTE,
        pointer: bool = False,
        **write_options: str,
    ) -> None:
        super().__init__(folder, schema, pointer, **write_options)
        self._grace = grace_period
        self._published: deque[tuple[Write, float]] = deque()

    def stage(self, df: DataFrame, batch_id: int) -> Write:
        """Write a snapshot's files without committing them."""
        return self._stage(df, batch_id, WHOLE)

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Publish a batch's snapshot. Return False without writing data for a replayed batch."""
        if self.is_replayed(batch_id):
            return False
        self._publish(df, batch_id)
        return True

    def replace(self, df: DataFrame) -> None:
        """Publish a new snapshot without advancing the batch id."""
        self._publish(df, self.last_batch_id, is_replacement=True)

    def _publish(
        self, df: DataFrame, batch_id: int, is_replacement: bool = False
    ) -> None:
        write = self.stage(df, batch_id)
        self._commit(write, is_replacement)
        now = time.monotonic()
        self._published.append((write, now))
        while len(self._published) > 1:
            _, superseded_at = self._published[1]
            if now - superseded_at <= self._grace.total_seconds():
                break
            expired, _ = self._published.popleft()
            for target in (
                self._markers / expired.marker_name,
                self.folder / expired.folder_name,
            ):
                target.file_system.delete(target.hadoop_path, True)


class AppendLog(BatchTable):
    """A log that appends each batch exactly once."""

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without writing data for a replayed batch."""
        if self.is_replayed(batch_id):
            return False
        self._commit(self._stage(df, batch_id, PARTIAL))
        return True

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        return self._scan(self._data_folders(self._appended(batch_id)))

    def read_by_day(self, by_day_of: str) -> DataFrame:
        """Read the current rows with `utc_day`. Filtering on it prunes compacted partitions."""
        folders = self._data_folders(self._current())
        compacted = [
            folder
            for folder in folders[:1]
            if folder.names(f"{DAY_PARTITION_COLUMN}=*")
        ]
        df = self._scan(folders[len(compacted) :]).withColumn(
            DAY_PARTITION_COLUMN, utc_day(by_day_of)
        )
        for folder in compacted:
            df = (
                folder.spark.read.schema(df.schema).parquet(folder.path).unionByName(df)
            )
        return df

    def replace(self, df: DataFrame) -> None:
        """Replace the log's contents with `df`. Later batches append to the new contents."""
        self._commit(self._stage(df, self.last_batch_id, WHOLE), is_replacement=True)

    def compact(self, by_day_of: str) -> None:
        """Compact the log, partitioning it by the UTC day of a timestamp column.

        The rewrite is committed only after its row count is verified. Batches appended during
        compaction remain visible.
        """
        writes = self._current()
        if not writes:
            return
        log_df = self._scan(self._data_folders(writes), with_batch_id=True)
        compacted = self._write(log_df, writes[-1].batch_id, WHOLE, by_day_of)
        expected = log_df.count()
        actual = self._scan(self._data_folders([compacted])).count()
        if expected != actual:
            raise RuntimeError(
                f"compacting {self.folder.path} turned {expected} rows into {actual}"
            )
        self._commit(compacted)


class DailyTable(BatchTable):
    """A table partitioned by UTC day, where a batch overwrites only the partitions it contains."""

    def __init__(self, folder: Folder, schema: StructType, by_day_of: str) -> None:
        super().__init__(folder, schema)
        self._by_day_of = by_day_of

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Atomically replace the day partitions in `df`. Return False for a replayed batch."""
        if self.is_replayed(batch_id):
            return False
        self._commit(self._stage(df, batch_id, PARTIAL, self._by_day_of))
        return True

    def read_days(self, days: Iterable[date | str]) -> DataFrame:
        """Read the given days without listing or opening files in other partitions."""
        suffixes = tuple(f"{DAY_PARTITION_COLUMN}={day}" for day in days)
        folders = self._data_folders(self._current())
        return self._scan(
            [folder for folder in folders if folder.path.endswith(suffixes)]
        )

    def _data_folders(self, writes: Iterable[Write]) -> list[Folder]:
        latest_by_day = {
            day: folder / day
            for folder in super()._data_folders(writes)
            for day in folder.names(f"{DAY_PARTITION_COLUMN}=*")
        }
        return list(latest_by_day.values())


@dataclass(frozen=True)
class DayPartition:
    """A single UTC day partition written by one batch."""

    batch_id: int
    folder: Folder

    @property
    def day(self) -> str:
        return self.folder.name.removeprefix(f"{DAY_PARTITION_COLUMN}=")

    def is_before(self, day: date) -> bool:
        """Return whether the partition's date precedes `day`.

        Compares integer tuples because Spark supports years outside Python's `date` range.
        """
        return tuple(map(int, self.day.rsplit("-", 2))) < (day.year, day.month, day.day)


class DailyLog(BatchTable):
    """A log whose batches are partitioned by UTC day, so days can be expired individually."""

    def __init__(self, folder: Folder, schema: StructType, by_day_of: str) -> None:
        super().__init__(folder, schema)
        self._by_day_of = by_day_of
        self._own: list[DayPartition] = []

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without writing data for a replayed batch."""
        if batch_id <= self.last_batch_id:
            if self.holds(batch_id):
                return False
            raise ValueError(
                f"{self.folder.path} is past batch {batch_id}; batch ids must rise"
            )
        write = self._stage(df, batch_id, PARTIAL, self._by_day_of)
        self._commit(write)
        self._own += self._parts_of(write)
        return True

    def parts(self, first_batch_id: int = BEFORE_FIRST_BATCH) -> list[DayPartition]:
        """Return day partitions from `first_batch_id` onward, without listing earlier batches."""
        writes = self._marked(self._pages_from(first_batch_id))
        matching_writes = (
            write for write in writes if write.batch_id >= first_batch_id
        )
        return [
            partition
            for write in matching_writes
            for partition in self._parts_of(write)
        ]

    def read_parts(self, partitions: Iterable[DayPartition]) -> DataFrame:
        """Read the given partitions without listing or opening any other files."""
        return self._scan([partition.folder for partition in partitions])

    def remove_own(self, should_delete: Callable[[DayPartition], bool]) -> None:
        """Delete matching partitions written by this instance, never those from earlier runs."""
        for partition in list(filter(should_delete, self._own)):
            partition.folder.file_system.delete(partition.folder.hadoop_path, True)
            self._own.remove(partition)

    def _parts_of(self, write: Write) -> list[DayPartition]:
        batch_folder = self.folder / write.folder_name
        return [
            DayPartition(write.batch_id, batch_folder / day)
            for day in batch_folder.names(f"{DAY_PARTITION_COLUMN}=*")
        ]
