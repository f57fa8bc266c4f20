"""Connect streams to table sinks and run the resulting queries as a single job."""

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.session import (
    cached,
    parallelism_lock,
    run_concurrently,
    temporary_settings,
)
from skyledger.storage.folder import Folder
from skyledger.storage.tables import (
    BEFORE_FIRST_BATCH,
    AppendLog,
    BatchTable,
    SnapshotTable,
)
from skyledger.storage.workspace import scratch_scope

FAILURE_CHECK_SECONDS = 0.05

# RocksDB keeps state on disk, so it can exceed the heap. Session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the exact row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Share one memory budget across an executor's state stores, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Changelog checkpointing makes commits cheap, but a restart has to replay the changelog.
LONG_RUN_DEFAULTS = {
    **STATE_STORE_DEFAULTS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Query:
    """A streaming DataFrame with its sink table, checkpoint and micro-batch `write` function.

    `rows_are_state` marks a complete-mode aggregation whose trailing state columns match its output
    columns in order, as with sum, count and min. Its snapshot can also be published between runs.
    """

    rows: DataFrame
    table: BatchTable
    checkpoint: Folder
    write: Callable[[DataFrame, int], None]
    mode: str = "append"
    rows_are_state: bool = False

    def check(self) -> None:
        """Raise `ValueError` if the table was rebuilt, or has batches but no checkpoint."""
        self._refuse_rebuilt_table()
        # A new checkpoint restarts batch ids at 0, so the table would skip new batches as replays.
        has_batches = self.table.last_batch_id != BEFORE_FIRST_BATCH
        if has_batches and not (self.checkpoint / "offsets").names():
            raise ValueError(
                f"{self.table.folder.path} holds streamed batches but {self.checkpoint.path} is "
                "missing; restore the checkpoint or stream into a new folder"
            )

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._refuse_rebuilt_table()
            self.write(batch, batch_id)

        writer = self.rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(
            outputMode=self.mode,
            queryName=f"{self.table.folder.name}_{uuid.uuid4().hex[:8]}",
            checkpointLocation=self.checkpoint.path,
        )

    def without_snapshots(self) -> "Query":
        """Return a copy that only updates state, leaving output to `publish_state`.

        Queries without `rows_are_state` are returned unchanged.
        """
        return (
            replace(self, write=_force_evaluation, mode="update")
            if self.rows_are_state
            else self
        )

    def publish_state(self) -> None:
        """Publish the last committed micro-batch's state snapshot, unless already published."""
        batch_id = max(
            map(int, (self.checkpoint / "commits").names("[0-9]*")), default=None
        )
        if batch_id is None or self.table.is_replayed(batch_id):
            return
        self._refuse_rebuilt_table()
        reader = self.rows.sparkSession.read.format("statestore").option(
            "batchId", batch_id
        )
        state_df = reader.load(self.checkpoint.path)
        state_df = state_df.select(
            *_fields_by_position(state_df, "key"),
            *_fields_by_position(state_df, "value"),
        )
        internal_cols = [
            f"_key_{i}" for i in range(len(state_df.columns) - len(self.rows.columns))
        ]
        self.write(
            state_df.toDF(*internal_cols, *self.rows.columns).drop(*internal_cols),
            batch_id,
        )

    def _refuse_rebuilt_table(self) -> None:
        if self.table.was_replaced:
            raise ValueError(
                f"{self.table.folder.path} was rebuilt, and a stream would repeat or discard its "
                "rows; stream into a new folder with new checkpoints"
            )


class Job:
    """A group of concurrent streaming queries. If one fails, all are stopped."""

    def __init__(
        self, queries: Sequence[Query], settings: dict[str, str] | None = None
    ) -> None:
        self._queries = queries
        self._settings = settings or {}

    def read(self, table_name: str) -> DataFrame:
        """Read the current contents of one of the job's tables."""
        tables = {query.table.folder.name: query.table for query in self._queries}
        return tables[table_name].read()

    def catch_up(self) -> None:
        """Process all currently available input, then stop.

        Queries with `rows_are_state` publish one snapshot at the end, not one per micro-batch.
        """
        queries = [query.without_snapshots() for query in self._queries]
        self._run(queries, STATE_STORE_DEFAULTS, availableNow=True)
        self._publish_states()

    def run_forever(self, interval_seconds: float = 0) -> None:
        """Process input as it arrives, until interrupted or until a query fails."""
        # A previous `catch_up` may have been interrupted before publishing its snapshots.
        self._publish_states()
        trigger_interval = f"{round(interval_seconds * 1000)} milliseconds"
        self._run(self._queries, LONG_RUN_DEFAULTS, processingTime=trigger_interval)

    def _publish_states(self) -> None:
        if tasks := [
            query.publish_state for query in self._queries if query.rows_are_state
        ]:
            run_concurrently(self._queries[0].rows.sparkSession, *tasks)

    def _run(
        self, queries: Sequence[Query], defaults: dict[str, str], **trigger
    ) -> None:
        for query in queries:
            query.check()
        spark = queries[0].rows.sparkSession
        # A checkpoint permanently fixes the number of state partitions and AQE cannot coalesce
        # them, so default to the cluster's parallelism.
        num_cores = spark.sparkContext.defaultParallelism
        defaults = {**defaults, "spark.sql.shuffle.partitions": str(num_cores)}
        active_queries = []
        try:
            # A query copies the session config on startup, so jobs must start one at a time.
            with (
                parallelism_lock,
                temporary_settings(spark, defaults, override=False),
                temporary_settings(spark, self._settings),
            ):
                for query in queries:
                    active_queries.append(query.start(**trigger))
            _await_all(active_queries)
        finally:
            for query in active_queries:
                query.stop()


def write_to_table(
    stream_df: DataFrame,
    table: AppendLog | SnapshotTable,
    checkpoint: Folder,
    output_mode: str = "append",
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> Query:
    """Build a query that writes each micro-batch to `table` exactly once.

    `finish` applies any batch-only transformations before the write.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.write_batch(finish(batch), batch_id):
            _force_evaluation(batch, batch_id)

    return Query(stream_df, table, checkpoint, process_batch, output_mode)


def write_to_new_table(
    stream_df: DataFrame, folder: Folder, name: str, output_mode: str = "append"
) -> Query:
    """Build a query that writes to `folder/name`: snapshots in complete mode, otherwise a log."""
    table_cls = SnapshotTable if output_mode == "complete" else AppendLog
    return write_to_table(
        stream_df,
        table_cls(folder / name, stream_df.schema),
        checkpoint_location(folder, name),
        output_mode,
    )


def checkpoint_location(folder: Folder, table_name: str) -> Folder:
    """Return a table's checkpoint location under the job's root `folder`."""
    return folder / "checkpoints" / table_name


def build_stateful_query(
    stream_df: DataFrame,
    output_log: AppendLog,
    state_table: SnapshotTable,
    checkpoint: Folder,
    update_state: Callable[[DataFrame, DataFrame], DataFrame],
) -> Query:
    """Build a stateful query from a batch transformation, storing its state in a table.

    `update_state(state, batch)` returns rows with the flags `emit` (append to the log) and `carry`
    (keep as state for the next micro-batch). Spark's per-key state operators would send all of a
    station's rows to one task, whereas a batch plan can pre-aggregate and repartition them.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.holds(batch_id):
            return
        # Commit the state last, so a replay after a failure starts from the same previous state.
        with scratch_scope(stream_df.sparkSession), cached(
            update_state(state_table.read(), batch)
        ) as result_df:
            output_log.write_batch(result_df.filter("emit"), batch_id)
            state_table.write_batch(result_df.filter("carry"), batch_id)

    return Query(stream_df, output_log, checkpoint, process_batch)


def max_landed_at(batch: DataFrame) -> Column:
    """Return a micro-batch's maximum `landed_at` as a literal, or null if the batch is empty."""
    max_micros = batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    return F.timestamp_micros(F.lit(max_micros).cast("long"))


def _fields_by_position(df: DataFrame, struct_col: str) -> list[Column]:
    """Extract struct fields by position, since `struct.*` is ambiguous with duplicate names."""
    positional_schema = StructType()
    for i, field in enumerate(df.schema[struct_col].dataType):
        positional_schema.add(f"field_{i}", field.dataType)
    return [
        F.col(struct_col).cast(positional_schema)[name]
        for name in positional_schema.names
    ]


def _force_evaluation(batch: DataFrame, _: int) -> None:
    """Write a micro-batch to the noop sink, as the state store only commits evaluated batches."""
    batch.write.save(format="noop", mode="append")


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    while queries:
        time.sleep(FAILURE_CHECK_SECONDS)
        terminated = [query for query in queries if not query.isActive]
        for query in terminated:
            query.awaitTermination()
        queries = [query for query in queries if query not in terminated]
