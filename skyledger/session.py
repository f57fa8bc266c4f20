"""SparkSession setup and helpers for running jobs on a caller-owned session."""

import math
import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's default Parquet timestamp type, INT96, is slower and has no statistics for data skipping.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Without this, a cached plan keeps every shuffle partition, and each becomes a file when written.
CACHE_DEFAULTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

SESSION_DEFAULTS = {
    **PARQUET_DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 1_000_000

# Partition counts for scans, shuffles, and shuffles after AQE coalescing.
PARALLELISM_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)

# Guards parallelism changes so no thread mistakes another's override for the original setting.
parallelism_lock = threading.Lock()
_parallelism_ref_counts: Counter[SparkSession] = Counter()
_parallelism_overrides: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The defaults are for convenience and do not affect results."""
    builder = SparkSession.builder.appName("skyledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = True
) -> Iterator[None]:
    """Temporarily apply SQL settings. If `override` is false, only unset keys are applied."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if override or previous[key] is None]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


@contextmanager
def sized_for(*inputs: DataFrame, spark: SparkSession | None = None) -> Iterator[None]:
    """Scale actions and new streams in this context to one task per `ROWS_PER_TASK` input rows.

    Spark sizes tasks by compressed bytes, but readings are tens of times larger in a sort or hash
    table. The inputs are counted, so they should be cheap to recompute. The session's partition
    counts are never lowered, and overlapping contexts keep the highest until the last one exits.
    `spark` is the session that runs the actions, and defaults to that of the first input.
    """
    spark = spark or inputs[0].sparkSession
    num_tasks = math.ceil(sum(df.count() for df in inputs) / ROWS_PER_TASK)
    num_cores = spark.sparkContext.defaultParallelism
    with parallelism_lock:
        keys_to_raise = [
            key
            for key in PARALLELISM_SETTINGS
            if int(spark.conf.get(key, None) or num_cores) < num_tasks
        ]
        overrides = temporary_settings(
            spark, dict.fromkeys(keys_to_raise, str(num_tasks))
        )
        _parallelism_overrides.setdefault(spark, ExitStack()).enter_context(overrides)
        _parallelism_ref_counts[spark] += 1
    try:
        yield
    finally:
        with parallelism_lock:
            _parallelism_ref_counts[spark] -= 1
            if not _parallelism_ref_counts[spark]:
                del _parallelism_ref_counts[spark]
                _parallelism_overrides.pop(spark).close()


def small_file_options() -> dict[str, str]:
    """Return write options that cap file size so scans can form tasks of `ROWS_PER_TASK` rows."""
    return {"maxRecordsPerFile": str(ROWS_PER_TASK // 4)}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame shared by several writes. Lineage is kept to recompute lost blocks."""
    with temporary_settings(rows.sparkSession, CACHE_DEFAULTS, override=False):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if at least half the cores would otherwise be idle.

    Use before expensive per-row work. JSON compresses so well that even a few small files can be
    costly to parse.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to keep the cluster busy, and return their results."""
    # Apply these once up front so one action cannot unset them while another still needs them.
    shared_conf = temporary_settings(
        spark, {**PARQUET_DEFAULTS, **CACHE_DEFAULTS}, override=False
    )
    with shared_conf, ThreadPoolExecutor(len(actions)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]


def runs_in_tasks(function: Callable) -> Callable:
    """Register a function's module for pickling by value so executors do not need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
