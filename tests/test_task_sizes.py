"""Check that task count scales with input size so that per-task memory stays bounded."""

import uuid
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from skyledger import session
from skyledger.catalog import discover_queries
from skyledger.functions.clock import utc_week
from skyledger.schemas import READINGS
from skyledger.sources.replay import feed_of
from skyledger.streaming.job import Job, Query, write_to_new_table
from skyledger.streaming.queries import replay
from tests.rows import timestamp_at, create_df, sorted_values, make_reading

STATIONS, HOURS = 60, 10
TASKS = 6

QUERY_NAMES = [
    "baseline_anomalies",
    "alerts_vs_prior_week",
    "stream_late_revisions",
    "stream_closed_minute_averages",
    "trailing_baseline_merge",
    "forecast_next_hour_temperature",
    "model_scorecard",
]


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a Spark session that defaults to one task per stage."""
    monkeypatch.setattr(
        session, "ROWS_PER_TASK", STATIONS * HOURS // TASKS, raising=False
    )
    narrow = spark.newSession()
    narrow.conf.set("spark.sql.files.minPartitionNum", "1")
    narrow.conf.set("spark.sql.shuffle.partitions", "1")
    narrow.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "1")
    narrow.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    narrow.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return narrow


def get_stage_metrics(spark_context, group_id: str) -> list:
    """Return the metrics for each stage in a job group."""
    scala_context = spark_context._jsc.sc()
    tracker = spark_context.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    stages = []
    for stage_id in (stage_id for job in jobs for stage_id in job.stageIds):
        # Long-running sessions evict skipped stages from the status store first; those read no data.
        with suppress(Py4JJavaError):
            stages.append(scala_context.statusStore().lastStageAttempt(stage_id))
    return stages


def get_large_stage_task_counts(spark_context, group_id: str) -> list[int]:
    """Return task counts for a job group's stages whose shuffle read is at least the input size."""
    stages = get_stage_metrics(spark_context, group_id)
    return [
        stage.numTasks()
        for stage in stages
        if stage.shuffleReadRecords() >= STATIONS * HOURS
    ]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_large_stage_parallelism_scales_with_input_row_count(
    narrow, folder, monkeypatch, name
):
    rows = [
        make_reading(timestamp_at(hour), 33 + hour, 80, station_id=f"S{station}")
        for station in range(STATIONS)
        for hour in range(HOURS)
    ]
    (folder / "readings.parquet").write_parquet(create_df(narrow, rows))
    spark_context = narrow.sparkContext
    group_ids = [uuid.uuid4().hex]
    original_start = Query.start

    def start_and_record_group_id(query: Query, **trigger):
        streaming_query = original_start(query, **trigger)
        group_ids.append(streaming_query.runId)
        return streaming_query

    monkeypatch.setattr(Query, "start", start_and_record_group_id)
    spark_context.setLocalProperty("spark.jobGroup.id", group_ids[0])
    try:
        discover_queries()[name](narrow, folder.path).write.save(
            format="noop", mode="append"
        )
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    task_counts = [
        count
        for group_id in group_ids
        for count in get_large_stage_task_counts(spark_context, group_id)
    ]
    # Adaptive query execution may coalesce two small partitions.
    assert min(task_counts) > TASKS / 2


def test_overlapping_contexts_keep_highest_parallelism_and_restore_config(narrow):
    original_conf = narrow.conf.getAll
    large_context, small_context = (
        session.sized_for(narrow.range(row_count)) for row_count in (900, 300)
    )
    large_context.__enter__()
    with small_context:
        large_context.__exit__(None, None, None)
        assert [narrow.conf.get(key) for key in session.PARALLELISM_SETTINGS] == [
            "9"
        ] * 3
    assert narrow.conf.getAll == original_conf


@pytest.fixture
def one_row_group(narrow, folder):
    """Return readings from two weeks, interleaved in a single unsplittable Parquet row group."""
    rows = [
        make_reading(timestamp_at(hour, days=7 * (hour % 2)), station_id=f"S{station}")
        for station in range(STATIONS)
        for hour in range(HOURS)
    ]
    (folder / "readings").write_parquet(create_df(narrow, rows).coalesce(1))
    return narrow.read.parquet((folder / "readings").path)


def test_micro_batches_from_one_row_group_are_read_in_small_tasks(one_row_group):
    def build_partition_id_job(stream, folder) -> Job:
        tagged_df = stream.withColumn("task", F.spark_partition_id())
        return Job([write_to_new_table(tagged_df, folder, "noted")])

    tagged_df = replay(one_row_group, build_partition_id_job).read("noted")
    task_sizes_df = tagged_df.groupBy(utc_week("landed_at"), "task").count()
    assert max(sorted_values(task_sizes_df, "count")) <= session.ROWS_PER_TASK
    assert sorted_values(tagged_df.drop("task")) == sorted_values(one_row_group)


def test_feed_is_partitioned_by_week_without_sorting_a_row_group(narrow, one_row_group):
    spark_context = narrow.sparkContext
    group_id = uuid.uuid4().hex
    spark_context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        with feed_of(one_row_group, utc_week("landed_at")) as feed:
            assert len(feed.parts) == 2
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    [write_stage] = [
        stage
        for stage in get_stage_metrics(spark_context, group_id)
        if stage.outputRecords()
    ]
    assert (write_stage.outputRecords(), write_stage.peakExecutionMemory()) == (
        STATIONS * HOURS,
        0,
    )


def test_feed_preserves_all_rows_when_partitions_exceed_open_file_limit(narrow, folder):
    with feed_of(narrow.range(140, numPartitions=1), F.col("id") % 70) as feed:
        assert feed.parts == list(range(70))
        for partition in feed.parts:
            feed.deliver(partition)
        job = Job([write_to_new_table(feed.stream, folder, "copied")])
        job.catch_up()
    assert sorted_values(job.read("copied"), "id") == list(range(140))
