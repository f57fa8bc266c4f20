"""Poll the observation service at each poller's interval and ingest every response.

Each poller's next due time is persisted. Every micro-batch (tick) reads the clock and schedules all
polls due before the next tick, and the service delays each request until its scheduled time. A
poll interval can therefore be shorter than a tick and need not be a multiple of one.
"""

import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans.ingest.pollers import (
    SERVICE_URL,
    report_invalid_settings,
    build_request_plan,
)
from skyledger.plans.ingest.responses import ingest, build_poll_report, open_reject_log
from skyledger.schemas import LONG, POLL_RESPONSES, TIMESTAMP
from skyledger.session import run_concurrently
from skyledger.sources.landing import get_or_create_writer_id
from skyledger.sources.service import Service
from skyledger.storage.folder import Folder
from skyledger.storage.tables import AppendLog, SnapshotTable
from skyledger.streaming.job import Job, Query, checkpoint_location

TICK_SECONDS = 15.0

SCHEDULE_SCHEMA = schemas.columns(poller_id=LONG, due_at=TIMESTAMP)

# Cap intervals at about 300 years so that due times stay within the timestamp range.
NEVER_SECONDS = 1e10


def due_requests(
    plan_df: DataFrame, schedule_df: DataFrame, now: float, until: float
) -> DataFrame:
    """Return the requests due between `now` and `until` (epoch seconds), with their `polled_at`.

    A new or overdue poller is polled immediately, then resumes its regular schedule. Missed polls
    are not backfilled, since the service only returns its latest value. An interval of zero or less
    means one poll per tick.
    """
    now, until = (F.lit(round(seconds * 1e6)).cast("long") for seconds in (now, until))
    due_time = F.coalesce(F.unix_micros("due_at"), now)
    first_poll = F.greatest(due_time, now)
    next_poll = _next_poll_time(due_time, first_poll)
    later_polls = F.when(
        next_poll <= until, F.sequence(next_poll, until, _poll_interval_micros())
    ).otherwise(F.array())
    return (
        plan_df.join(schedule_df, "poller_id", "left")
        .filter(due_time <= until)
        .withColumn("polled_at", F.explode(F.array_prepend(later_polls, first_poll)))
        .select(*plan_df.columns, F.timestamp_micros("polled_at").alias("polled_at"))
    )


def advance_schedule(
    plan_df: DataFrame, schedule_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return the schedule with due times advanced past the completed polls in `requests_df`."""
    poll_time = F.unix_micros("polled_at")
    time_bounds = F.min(poll_time).alias("first"), F.max(poll_time).alias("last")
    poll_bounds_df = requests_df.groupBy("poller_id").agg(*time_bounds)
    next_due = _next_poll_time(
        F.coalesce(F.unix_micros("due_at"), "first"), F.col("last")
    )
    return (
        plan_df.filter("list_position = 1")
        .join(schedule_df, "poller_id", "left")
        .join(poll_bounds_df, "poller_id", "left")
        .select(
            "poller_id",
            F.coalesce(F.timestamp_micros(next_due), "due_at").alias("due_at"),
        )
    )


def polling_job(
    pollers_df: DataFrame,
    service: Service,
    landing: Folder,
    folder: Folder,
    tick_seconds: float = TICK_SECONDS,
    service_url: str = SERVICE_URL,
    clock: Callable[[], float] = time.time,
) -> Job:
    """Build a polling job with one micro-batch per tick. Run it with `run_forever(tick_seconds)`.

    The service only returns its latest value, so a poll cannot be replayed. Raw responses are
    therefore persisted to `responses` first and ingested from there. `folder` also holds the
    `schedule`, `rejects` and `faults` tables. Jobs with different folders may share `landing`.
    """
    report_invalid_settings(pollers_df, folder / "faults")
    plan_df = build_request_plan(pollers_df, service_url)
    response_log, reject_log = _open_logs(folder)
    schedule = SnapshotTable(folder / "schedule", SCHEDULE_SCHEMA)
    checkpoint = checkpoint_location(folder, "responses")

    def poll_and_ingest(_: DataFrame, batch_id: int) -> None:
        if not response_log.holds(batch_id):
            now = clock()
            requests_df = due_requests(
                plan_df, schedule.read(), now, now + tick_seconds
            )
            if requests_df.isEmpty():
                return
            response_log.write_batch(service(requests_df), batch_id)
        responses_df = response_log.read_batch(batch_id)
        run_concurrently(
            landing.spark,
            lambda: ingest(
                responses_df,
                landing,
                reject_log,
                batch_id,
                get_or_create_writer_id(checkpoint),
            ),
            lambda: schedule.write_batch(
                advance_schedule(plan_df, schedule.read(), responses_df), batch_id
            ),
        )

    ticks_df = pollers_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return Job([Query(ticks_df, response_log, checkpoint, poll_and_ingest)])


def build_polling_report(landing: Folder, job_folders: Sequence[Folder]) -> DataFrame:
    """Report the outcome of every poll made by the jobs whose tables are in `job_folders`."""
    response_logs, reject_logs = zip(*map(_open_logs, job_folders))
    responses_df = reduce(DataFrame.unionByName, (log.read() for log in response_logs))
    return build_poll_report(responses_df, landing, reject_logs)


def _open_logs(folder: Folder) -> tuple[AppendLog, AppendLog]:
    return AppendLog(folder / "responses", POLL_RESPONSES), open_reject_log(
        folder / "rejects"
    )


def _poll_interval_micros() -> Column:
    """Return the poll interval in microseconds, or null if it is zero or negative."""
    seconds = F.least("poll_seconds", F.lit(NEVER_SECONDS))
    return F.when(seconds > 0, F.ceil(seconds * 1e6))


def _next_poll_time(origin: Column, poll_time: Column) -> Column:
    """Return the first time after `poll_time` that is a whole number of intervals from `origin`."""
    return (
        poll_time
        - F.pmod(poll_time - origin, _poll_interval_micros())
        + _poll_interval_micros()
    )
