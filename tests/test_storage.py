"""Test sink behaviour under replays and crashes, and the shared scratch space."""

import threading
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR
from skyledger.plans.outputs.derive import critical_events
from skyledger.plans.quality.cleaning import screen, verdict
from skyledger.schemas import INT, TIMESTAMP, columns
from skyledger.session import PARQUET_DEFAULTS, run_concurrently, temporary_settings
from skyledger.sources.tables import load_readings
from skyledger.storage import workspace
from skyledger.storage.folder import Folder
from skyledger.storage.tables import AppendLog, DailyTable, SnapshotTable
from tests.rows import timestamp_at, create_df, sorted_values, values

SCHEMA = columns(n=INT, time=TIMESTAMP)


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory with one row per `n`, timestamped `n` hours after midnight."""
    return lambda *numbers: create_df(
        spark, [(n, timestamp_at(n)) for n in numbers], SCHEMA
    )


@pytest.mark.parametrize("kind", [AppendLog, SnapshotTable])
def test_missing_table_reads_as_empty_with_declared_schema(folder, kind):
    result_df = kind(folder / "missing", SCHEMA).read()
    assert result_df.isEmpty() and result_df.schema == SCHEMA


@pytest.mark.parametrize(
    "kind, after_retry", [(AppendLog, [1, 2]), (SnapshotTable, [2])]
)
def test_failed_write_is_not_visible_and_can_be_retried(
    spark, folder, rows, kind, after_retry
):
    table = kind(folder, SCHEMA)
    table.write_batch(rows(1), 0)
    failing_df = spark.range(1).select(
        F.raise_error("lost").cast("int").alias("n"), F.now().alias("time")
    )
    with pytest.raises(PySparkException):
        table.write_batch(failing_df, 1)
    assert sorted_values(table.read(), "n") == [1]

    assert table.write_batch(rows(2), 1)
    assert not kind(folder, SCHEMA).write_batch(rows(2, 3), 1)
    assert sorted_values(table.read(), "n") == after_retry


def test_read_returns_latest_committed_snapshot(folder, rows):
    table = SnapshotTable(folder, SCHEMA)
    table.write_batch(rows(1), 9)
    table.write_batch(rows(2), 10)
    table.stage(rows(3), 11)
    assert sorted_values(
        SnapshotTable(folder, SCHEMA).read(with_batch_id=True), "n", "batch_id"
    ) == [(2, 10)]


@pytest.mark.parametrize(
    "grace, left", [(timedelta(0), [0, 2, 3]), (HOUR, [0, 1, 2, 3])]
)
def test_writer_removes_only_its_own_expired_snapshots(folder, rows, grace, left):
    SnapshotTable(folder, SCHEMA).write_batch(rows(0), 0)
    table = SnapshotTable(folder, SCHEMA, grace)
    for batch_id in (1, 2, 3):
        table.write_batch(rows(batch_id), batch_id)
    assert folder.names("batch_*") == [f"batch_{batch_id}_rev_0" for batch_id in left]


@pytest.mark.parametrize(
    "kind, in_the_end", [(AppendLog, [5, 6]), (SnapshotTable, [6])]
)
def test_batch_writes_continue_after_overwrite(folder, rows, kind, in_the_end):
    table = kind(folder, SCHEMA)
    table.replace(rows(0))
    assert table.write_batch(rows(1), 0)
    table.replace(rows(5))
    assert sorted_values(table.read(), "n") == [5]
    assert table.write_batch(rows(6), 1)
    assert sorted_values(table.read(), "n") == in_the_end


def test_compaction_preserves_duplicate_rows_and_batch_ids(folder, rows):
    log = AppendLog(folder, SCHEMA)
    log.write_batch(rows(1, 1, 30), 0)
    log.write_batch(rows(2), 1)
    log.compact(by_day_of="time")
    assert not log.write_batch(rows(2), 1)
    log.write_batch(rows(3), 2)
    assert (folder / "batch_1_rev_1").names("utc_day=*") == [
        "utc_day=2024-01-01",
        "utc_day=2024-01-02",
    ]
    actual = sorted_values(log.read(with_batch_id=True), "n", "batch_id")
    assert actual == [(1, 0), (1, 0), (2, 1), (3, 2), (30, 0)]


def test_compacted_log_is_read_without_listing_full_commit_history(
    folder, rows, monkeypatch
):
    log = AppendLog(folder, SCHEMA)
    log.write_batch(rows(1), 40_000)
    log.compact(by_day_of="time")
    log.write_batch(rows(2), 70_000)
    for page in range(40_000 // 256):
        (marker_dir := Path(folder.path, f"_commits/pages/0/{page}")).mkdir()
        for batch_id in range(256 * page, 256 * (page + 1)):
            (marker_dir / f"{batch_id}.0.partial").touch()

    original_names, listing_calls = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listing_calls.append(args) or original_names(*args),
    )
    assert sorted_values(log.read(), "n") == [1, 2]
    assert sum(len(original_names(args[0])) for args in listing_calls) < 200
    assert log.holds(5) and log.holds(70_000) and not log.holds(69_999)


@pytest.mark.parametrize("kind, current", [(AppendLog, [1, 2]), (SnapshotTable, [2])])
def test_pandas_reads_current_rows_via_pointer_file(folder, rows, kind, current):
    for batch_id in (0, 1):
        kind(folder, SCHEMA, pointer=True).write_batch(rows(batch_id + 1), batch_id)
    batch_dirs = Path(folder.path, "_current").read_text().split()
    assert (
        list(
            pd.concat(pd.read_parquet(Path(folder.path, name)) for name in batch_dirs).n
        )
        == current
    )


def test_concurrent_writes_preserve_timestamp_format(spark, folder, rows):
    [config_key], first_write_done = PARQUET_DEFAULTS, threading.Event()
    with temporary_settings(spark, PARQUET_DEFAULTS):
        spark.conf.unset(config_key)
        _, observed_value = run_concurrently(
            spark,
            lambda: (folder / "first").write_parquet(rows(1)) or first_write_done.set(),
            lambda: first_write_done.wait(60) and spark.conf.get(config_key, None),
        )
        assert (observed_value, spark.conf.get(config_key, None)) == (
            PARQUET_DEFAULTS[config_key],
            None,
        )


def test_clean_and_quarantined_readings_are_stored_unchanged(
    spark, folder, awkward_dir
):
    readings_df = load_readings(spark, awkward_dir)
    screen(readings_df, folder)
    classified_df = readings_df.withColumn("verdict", verdict())
    clean_df = SnapshotTable(folder / "clean", readings_df.schema).read()
    quarantine_df = SnapshotTable(folder / "quarantine", classified_df.schema).read()
    stored_df = clean_df.withColumn("verdict", F.lit("clean")).union(quarantine_df)
    assert (
        stored_df.exceptAll(classified_df).isEmpty()
        and classified_df.exceptAll(stored_df).isEmpty()
    )
    assert not clean_df.isEmpty() and "clean" not in values(quarantine_df, "verdict")


def test_compaction_that_loses_rows_is_not_committed(folder, rows, monkeypatch):
    log = AppendLog(folder, SCHEMA)
    log.write_batch(rows(1, 2), 0)
    original_write = type(folder).write_parquet
    monkeypatch.setattr(
        type(folder),
        "write_parquet",
        lambda target, df, by: original_write(target, df.limit(1), by),
    )
    with pytest.raises(RuntimeError, match="2 rows into 1"):
        log.compact(by_day_of="time")
    assert sorted_values(log.read(), "n") == [1, 2]


def test_daily_table_overwrites_only_written_partitions(folder, rows):
    table = DailyTable(folder, SCHEMA, by_day_of="time")
    table.write_batch(rows(1, 25, 26), 0)
    table.write_batch(rows(27, 50), 1)
    assert sorted_values(table.read(), "n") == [1, 27, 50]
    assert sorted_values(table.read_days(["2024-01-01", "2024-01-09"]), "n") == [1]
    assert table.superseded_paths() == [
        f"{folder.path}/batch_0_rev_0/utc_day=2024-01-02"
    ]


def test_materialize_writes_to_shared_folder(spark, rows):
    materialized_df = workspace.materialize(rows(1, 2), "kept")
    assert sorted_values(materialized_df, "n") == [1, 2]
    shared_path = workspace.shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in path for path in materialized_df.inputFiles())


def test_temporary_workspace_is_removed_on_exit(spark):
    with workspace.short_lived_workspace(spark, "brief") as scratch_folder:
        assert scratch_folder.exists()
    assert not scratch_folder.exists() and workspace.shared_folder(spark).exists()


def test_scratch_scope_removes_only_its_own_workspaces_across_threads(spark):
    existing_workspace = workspace.new_workspace(spark, "before")
    scoped_workspaces = []
    with workspace.scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: scoped_workspaces.append(workspace.new_workspace(spark, "inside")),
        )
        assert scoped_workspaces[0].exists()
    assert not scoped_workspaces[0].exists()
    assert (
        existing_workspace.exists() and workspace.new_workspace(spark, "after").exists()
    )


def test_materialize_step_removes_intermediate_files(spark):
    intermediate_files = []

    def count_by_parity():
        numbers_df = workspace.materialize(spark.range(10), "numbers")
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.groupBy((F.col("id") % 2).alias("parity")).count()

    result_df = workspace.materialize_step(spark, count_by_parity, "parities")
    assert intermediate_files and not any(
        Folder(spark, path).exists() for path in intermediate_files
    )
    assert sorted(result_df.collect()) == [(0, 5), (1, 5)]


def mock_session_without_shared_storage(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_cluster_session_without_shared_folder_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_session_without_shared_storage("yarn"))


def test_local_session_falls_back_to_a_single_temporary_folder():
    session = mock_session_without_shared_storage("local[8]")
    assert (
        workspace.shared_folder(session).path == workspace.shared_folder(session).path
    )
