"""Entry points that run the streaming jobs on a data directory.

Readings are replayed in `landed_at` order, one UTC week per micro-batch regardless of the length
of the history. The job stops after each micro-batch and is resumed from its checkpoint.
"""

import itertools
import math
import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import shift, utc_week
from skyledger.plans.dashboard.refresh import build_alerts_view
from skyledger.plans.ingest.pollers import build_request_plan
from skyledger.plans.ingest.responses import ingest, open_reject_log
from skyledger.plans.quality.delivery import LATE_AFTER
from skyledger.plans.readings import OBSERVATION_KEY
from skyledger.session import repartition_to_cores, sized_for
from skyledger.sources import landing
from skyledger.sources.replay import feed_of
from skyledger.sources.service import recorded_service
from skyledger.sources.tables import (
    load_landed_lines,
    load_poll_responses,
    load_pollers,
    load_readings,
    load_stations,
)
from skyledger.storage.folder import Folder
from skyledger.storage.workspace import materialize, new_workspace
from skyledger.streaming import bounded, running
from skyledger.streaming.job import Job
from skyledger.streaming.notifications import alert_notifications
from skyledger.streaming.polling import NEVER_SECONDS, polling_job
from skyledger.streaming.recovery import AlertRecovery
from skyledger.streaming.silence import silent_stations

RESTART_AT = "2024-11-01T00:00:00Z"
BACKFILL_UNTIL = "2024-11-15T00:00:00Z"
DRY_RUN_TICK_SECONDS = 300.0

# Replaying copies the readings, so select only the columns that each job needs.
OBSERVATION_COLUMNS = (
    *OBSERVATION_KEY,
    "temperature",
    "humidity",
    "latitude",
    "longitude",
)
TEMPERATURE_COLUMNS = (*OBSERVATION_KEY, "temperature", "landed_at")

SomeJob = TypeVar("SomeJob", bound=Job)


def replay(
    readings: DataFrame,
    job_factory: Callable[[DataFrame, Folder], SomeJob],
    columns: Sequence[str] = ("*",),
) -> SomeJob:
    """Replay readings through a job that writes to a new workspace, and return the job."""
    with feed_of(readings, utc_week("landed_at"), columns) as feed:
        job = job_factory(feed.stream, new_workspace(readings.sparkSession, "stream"))
        for week in feed.parts:
            feed.deliver(week)
            job.catch_up()
    return job


def poll_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the polling job against recorded responses and return the landed records.

    A simulated clock advances until the poller with the longest interval has polled twice.
    `python -m skyledger poll` runs the same job against the live service until it is stopped.
    """
    workspace = new_workspace(spark, "polling")
    pollers = load_pollers(spark, data_dir)
    service = recorded_service(load_poll_responses(spark, data_dir))
    landing_dir = workspace / "landing"
    tick_seconds = DRY_RUN_TICK_SECONDS
    clock = itertools.count(math.floor(time.time()), tick_seconds).__next__
    job = polling_job(
        pollers, service, landing_dir, workspace, tick_seconds, clock=clock
    )
    recurring_requests = build_request_plan(pollers).filter(
        F.col("poll_seconds") < NEVER_SECONDS
    )
    max_poll_seconds = recurring_requests.agg(F.max("poll_seconds")).first()[0] or 0
    for _ in range(max(1, math.ceil(max_poll_seconds / tick_seconds))):
        job.catch_up()
    return (
        landing.read_deliveries(landing_dir)
        .withColumnRenamed("delivery_id", "tick")
        .drop("writer")
    )


def stream_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream on-time readings, then late ones, and return the minutes revised by late data."""
    is_late = F.coalesce(
        F.col("landed_at") > shift("observed_at", LATE_AFTER), F.lit(False)
    )
    snapshots = []
    with feed_of(load_readings(spark, data_dir), is_late, TEMPERATURE_COLUMNS) as feed:
        job = running.minute_stats_job(feed.stream, new_workspace(spark, "stream"))
        for part in (0, 1):
            feed.deliver(part)
            job.catch_up()
            snapshots.append(job.read("minutes"))
        return materialize(running.revisions(*snapshots), "revisions")


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated polls using bounded state, keeping corrections."""
    return replay(load_readings(spark, data_dir), bounded.distinct_readings).read(
        "distinct"
    )


def stream_closed_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return averages per station and minute, emitted once after the allowed lateness expires."""
    return replay(load_readings(spark, data_dir), bounded.closed_minutes).read(
        "minutes"
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each station, upserted from the stream."""
    readings = load_readings(spark, data_dir)
    columns = (*TEMPERATURE_COLUMNS, "humidity")
    return replay(readings, running.current_conditions, columns).read("conditions")


def stream_humidity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's out-of-range humidity readings into dry and humid sessions."""
    readings = load_readings(spark, data_dir)
    return replay(
        readings, running.humidity_sessions, (*OBSERVATION_KEY, "humidity")
    ).read("sessions")


def stream_area_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream with the station directory and return hourly alert counts per area."""
    job_factory = partial(
        running.area_alert_counts, stations=load_stations(spark, data_dir)
    )
    return replay(
        load_readings(spark, data_dir), job_factory, TEMPERATURE_COLUMNS
    ).read("area_counts")


def stream_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications, throttled to one per station and alert type every six hours."""
    readings = load_readings(spark, data_dir)
    return replay(readings, alert_notifications, TEMPERATURE_COLUMNS).read(
        "notifications"
    )


def stream_alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to the station's first normal reading in the next three hours, if any."""
    return replay(
        load_readings(spark, data_dir), AlertRecovery, TEMPERATURE_COLUMNS
    ).settle_all()


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notice for each time a station sent no new observation for three hours."""
    readings = load_readings(spark, data_dir)
    return replay(readings, silent_stations, (*OBSERVATION_KEY, "landed_at")).read(
        "notices"
    )
