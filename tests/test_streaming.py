"""Test streaming-specific behaviour: restarts, replayed micro-batches, failures and state size."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.catalog import plain_sql
from skyledger.functions.clock import HOUR, slot
from skyledger.operators.joins import lookup_join
from skyledger.schemas import LANDED_LINES, READINGS
from skyledger.sources.landing import stream_landed
from skyledger.sources.replay import feed_of
from skyledger.sources.tables import load_readings, load_stations
from skyledger.storage.folder import Folder
from skyledger.streaming import bounded, queries, running
from skyledger.streaming.job import Job, checkpoint_location, write_to_new_table
from skyledger.streaming.notifications import alert_notifications
from skyledger.streaming.recovery import AlertRecovery
from skyledger.streaming.silence import silent_stations
from tests.comparing import assert_matches_sql
from tests.rows import timestamp_at, create_df, sorted_values, make_reading, values


class MicroBatchSource:
    """A file-based streaming source that lets tests send readings one micro-batch at a time."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder.create()
        self.stream = folder.spark.readStream.schema(READINGS).parquet(folder.path)

    def send(self, job: Job, *readings: tuple) -> None:
        create_df(self._folder.spark, readings).write.mode("append").parquet(
            self._folder.path
        )
        job.catch_up()


@pytest.fixture
def inbox(folder) -> MicroBatchSource:
    return MicroBatchSource(folder / "inbox")


def count_state_rows(folder: Folder, table_name: str) -> int:
    return folder.spark.read.load(
        checkpoint_location(folder, table_name).path, format="statestore"
    ).count()


@pytest.mark.parametrize(
    "query, make_job, table",
    [
        ("stream_distinct_readings", bounded.distinct_readings, "distinct"),
        ("stream_closed_minute_averages", bounded.closed_minutes, "minutes"),
        ("stream_current_conditions", running.current_conditions, "conditions"),
        ("stream_humidity_sessions", running.humidity_sessions, "sessions"),
        ("stream_area_alert_counts", running.area_alert_counts, "area_counts"),
        ("stream_alert_notifications", alert_notifications, "notifications"),
        ("stream_alert_recovery", AlertRecovery, "settled"),
        ("stream_silent_stations", silent_stations, "notices"),
    ],
)
def test_crash_after_commit_causes_no_data_loss_or_duplicates(
    spark, folder, awkward_dir, monkeypatch, query, make_job, table
):
    original_mark = Folder.mark
    if table == "area_counts":
        make_job = partial(make_job, stations=load_stations(spark, awkward_dir))

    def mark_then_crash(marker_folder: Folder, name: str) -> None:
        original_mark(marker_folder, name)
        if f"/{table}/" in marker_folder.path:
            raise OSError("power cut")

    with feed_of(
        load_readings(spark, awkward_dir), slot("landed_at", 131 * HOUR)
    ) as feed:
        for index, partition in enumerate(feed.parts):
            feed.deliver(partition)
            if index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(Folder, "mark", mark_then_crash)
                    make_job(feed.stream, folder).catch_up()
            job = make_job(feed.stream, folder)
            job.catch_up()

    result_df = job.settle_all() if isinstance(job, AlertRecovery) else job.read(table)
    assert_matches_sql(result_df, plain_sql()[query], awkward_dir)


def test_first_query_failure_stops_the_whole_job(spark, folder, inbox):
    create_df(spark, [make_reading(timestamp_at(0))]).write.mode("append").parquet(
        (folder / "inbox").path
    )
    failing_df = inbox.stream.withColumn(
        "humidity", F.raise_error("broken output").cast("double")
    )
    job = Job(
        [
            write_to_new_table(inbox.stream, folder, "sound"),
            write_to_new_table(failing_df, folder, "broken"),
        ]
    )
    with pytest.raises(StreamingQueryException, match="broken output"):
        job.run_forever()
    assert spark.streams.active == []


def test_job_leaves_session_config_unchanged(spark, folder, inbox):
    original_conf = spark.conf.getAll
    inbox.send(
        running.humidity_sessions(inbox.stream, folder),
        make_reading(timestamp_at(0), humidity=10),
    )
    assert spark.conf.getAll == original_conf


def test_stream_joins_lookup_table_too_large_to_broadcast(spark, folder, inbox):
    stations_df = create_df(spark, [("A", "Coast")], "station_id string, area string")
    joined_df = lookup_join(
        inbox.stream, stations_df, ["station_id"], broadcast_limit=0
    )
    job = Job(
        [
            write_to_new_table(
                joined_df.groupBy("area").count(), folder, "areas", "complete"
            )
        ]
    )
    for hour in (0, 1):
        inbox.send(
            job,
            make_reading(timestamp_at(hour)),
            make_reading(timestamp_at(hour)),
            make_reading(timestamp_at(hour), station_id=None),
        )
    assert sorted_values(job.read("areas")) == [(None, 2), ("Coast", 4)]


def test_deduplication_retains_state_only_while_duplicates_can_arrive(folder, inbox):
    job = bounded.distinct_readings(inbox.stream, folder)
    inbox.send(
        job,
        make_reading(timestamp_at(0)),
        make_reading(timestamp_at(48), landed_at=timestamp_at(24)),
    )
    inbox.send(
        job,
        make_reading(timestamp_at(0), landed_at=timestamp_at(24)),
        make_reading(timestamp_at(0), 21, landed_at=timestamp_at(24)),
    )
    inbox.send(
        job,
        make_reading(timestamp_at(0), 22, landed_at=timestamp_at(24, microseconds=1)),
        make_reading(timestamp_at(200)),
    )
    deduplicated_rows = sorted_values(
        job.read("distinct"), "observed_at", "temperature"
    )
    assert deduplicated_rows == [
        (timestamp_at(0), 20),
        (timestamp_at(0), 21),
        (timestamp_at(48), 20),
        (timestamp_at(200), 20),
    ]
    assert values(job.read("set_aside"), "temperature") == [22]
    assert count_state_rows(folder, "distinct") == 1


def test_minute_window_closes_based_only_on_ingestion_time(folder, inbox):
    job = bounded.closed_minutes(inbox.stream, folder)
    close_time = timestamp_at(2, minutes=1)
    just_before_close = timestamp_at(2, minutes=1, microseconds=-1)
    inbox.send(
        job,
        make_reading(timestamp_at(0), 10),
        make_reading(
            timestamp_at(days=900), landed_at=timestamp_at(0), station_id="fast"
        ),
    )
    inbox.send(
        job, make_reading(timestamp_at(seconds=30), 20, landed_at=just_before_close)
    )
    assert job.read("minutes").isEmpty()

    inbox.send(job, make_reading(timestamp_at(seconds=40), 99, landed_at=close_time))
    assert values(job.read("minutes"), "window_start", "avg_temperature") == [
        (timestamp_at(0), 15)
    ]
    assert values(job.read("set_aside"), "temperature") == [99]


def test_closed_minute_windows_are_evicted_from_state(folder, inbox):
    job = bounded.closed_minutes(inbox.stream, folder)
    inbox.send(job, *(make_reading(timestamp_at(3 * step)) for step in range(50)))
    assert job.read("minutes").count() == 49
    assert count_state_rows(folder, "minutes") <= 2


def test_late_reading_merges_two_session_windows(folder, inbox):
    job = running.humidity_sessions(inbox.stream, folder)
    inbox.send(
        job,
        make_reading(timestamp_at(0), humidity=80),
        make_reading(timestamp_at(3), humidity=90),
    )
    assert job.read("sessions").count() == 2
    inbox.send(
        job,
        make_reading(timestamp_at(1.5), humidity=85, landed_at=timestamp_at(days=30)),
    )
    assert values(job.read("sessions")) == [
        ("A", "humid", timestamp_at(0), timestamp_at(3), 3, 80, 90)
    ]


def test_cooldown_and_suppressed_count_persist_across_micro_batches(folder, inbox):
    job = alert_notifications(inbox.stream, folder)
    for hours in ([0, 1], [5, 5], [6, 7]):
        inbox.send(
            job, *(make_reading(timestamp_at(hour), 33 + hour) for hour in hours)
        )
    notifications = sorted_values(
        job.read("notifications"), "notified_at", "temperature", "suppressed_before"
    )
    assert notifications == [(timestamp_at(0), 33, 0), (timestamp_at(6), 39, 3)]


def test_permanently_silent_station_is_reported_once(folder, inbox):
    job = silent_stations(inbox.stream, folder)
    inbox.send(
        job,
        make_reading(timestamp_at(0)),
        make_reading(timestamp_at(3), station_id="B"),
    )
    assert job.read("notices").isEmpty()
    for hour in (4, 5):
        inbox.send(job, make_reading(timestamp_at(hour), station_id="B"))
    assert values(job.read("notices")) == [
        ("A", timestamp_at(0), timestamp_at(0), timestamp_at(3))
    ]


def test_late_recovery_is_recorded_after_early_finalization(folder, inbox):
    job = AlertRecovery(inbox.stream, folder)
    inbox.send(job, make_reading(timestamp_at(0), 35), make_reading(timestamp_at(27)))
    assert values(job.settle_all(), "alert_at", "recovered_at") == [
        (timestamp_at(0), None)
    ]
    inbox.send(
        job,
        make_reading(timestamp_at(3), landed_at=timestamp_at(27)),
        make_reading(timestamp_at(28)),
    )
    assert values(job.read("settled"), "alert_at", "recovered_at") == [
        (timestamp_at(0), timestamp_at(3))
    ]
    assert job.settle_all().count() == 1
