"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import sized_for, temporary_settings
from skyledger.storage.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch files are only read once or twice, so dictionary encoding costs more than it saves.
SCRATCH_OPTIONS = {"parquet.enable.dictionary": "false"}

# Without this, shuffle files remain on the executors until their plan is garbage-collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_workspace(spark: SparkSession, label: str) -> Folder:
    """Create a uniquely named workspace under the shared folder.

    It is deleted when the enclosing `scratch_scope` exits, or otherwise when the application ends.
    """
    name = f"{label}-{uuid.uuid4().hex}"
    if scope := _scope.get():
        return (scope / name).create()
    workspace = (shared_folder(spark) / name).create()
    workspace.file_system.deleteOnExit(workspace.hadoop_path)
    return workspace


@contextmanager
def short_lived_workspace(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a temporary workspace and delete it on exit."""
    workspace = new_workspace(spark, label)
    try:
        yield workspace
    finally:
        workspace.file_system.delete(workspace.hadoop_path, True)
        workspace.file_system.cancelDeleteOnExit(workspace.hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete workspaces created in this context on exit, so recurring jobs do not leak them."""
    with short_lived_workspace(spark, "scope") as workspace:
        token = _scope.set(workspace)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Evaluate a DataFrame once and truncate its lineage by writing it to scratch Parquet."""
    target = new_workspace(rows.sparkSession, label) / "rows"
    target.write_parquet(rows, **SCRATCH_OPTIONS)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def materialize_sized(rows: DataFrame, source_df: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` with parallelism sized for the upstream `source_df`."""
    with sized_for(source_df):
        return materialize(rows, label)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize a step's result and clean up its intermediate tables and shuffle files."""
    target = new_workspace(spark, label) / "rows"
    with scratch_scope(spark), temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows = step()
        target.write_parquet(rows, **SCRATCH_OPTIONS)
    return spark.read.schema(rows.schema).parquet(target.path)
