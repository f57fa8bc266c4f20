"""The command line. Each command is one job, and jobs share nothing but folders."""

import argparse
import inspect
import logging
import time
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.catalog import discover_queries
from skyledger.plans.dashboard.refresh import DISPLAY_ZONE, Dashboard
from skyledger.plans.ingest import responses
from skyledger.plans.ingest.pollers import build_request_plan
from skyledger.plans.outputs import store
from skyledger.plans.upkeep.alert_log import compact_alert_log
from skyledger.plans.upkeep.retention import RETENTION_DAYS, HistoryStore
from skyledger.session import build_session
from skyledger.sources import landing
from skyledger.sources.service import MAX_CONNECTIONS, http_service
from skyledger.sources.synthetic import synthetic_stream
from skyledger.sources.tables import load_poll_responses, load_pollers, load_readings
from skyledger.storage.folder import Folder
from skyledger.streaming.job import Job
from skyledger.streaming.outputs import backfill as backfill_outputs
from skyledger.streaming.outputs import outputs_job
from skyledger.streaming.polling import TICK_SECONDS, polling_job, build_polling_report

REFRESH_SECONDS = 5.0


def poll(spark: SparkSession, options: Namespace) -> None:
    """Poll the observation service and land every poll as NDJSON."""
    if options.data:
        pollers = load_pollers(spark, options.data)
    else:
        settings = (1, options.stations, options.poll_seconds, options.user_agent)
        pollers = spark.createDataFrame([settings], schemas.POLLERS)
    if build_request_plan(pollers).isEmpty():
        raise SystemExit(
            "nothing to poll: a poller needs stations, a user agent and an interval"
        )
    job = polling_job(
        pollers,
        http_service(options.connections),
        Folder(spark, options.landing),
        Folder(spark, options.state),
        0 if options.once else options.tick_seconds,
        options.service_url,
    )
    _run(job, options.once, options.tick_seconds)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Validate a table of recorded responses and land it as one delivery."""
    rejects = responses.open_reject_log(Folder(spark, options.rejects))
    recorded = load_poll_responses(spark, options.data)
    responses.ingest(
        recorded, Folder(spark, options.landing), rejects, options.delivery_id
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Report each poll's landed, invalid and failed requests."""
    states = [Folder(spark, path) for path in options.state]
    _write_or_show(
        build_polling_report(Folder(spark, options.landing), states), options.out
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Fill new outputs from history and the files landed so far, for `stream` to carry on."""
    landed = Folder(spark, options.landing)
    checkpoints = Folder(spark, options.checkpoints)
    history = load_readings(spark, options.data)
    backfill_outputs(history, landed, _outputs(spark, options), checkpoints)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep alerts, minute averages, humidity attention and baselines up to date."""
    if options.landing:
        landed = Folder(spark, options.landing)
        observations = landing.stream_landed(landed, options.files_per_batch)
    else:
        observations = synthetic_stream(spark, options.synthetic)
    job = outputs_job(
        observations, _outputs(spark, options), Folder(spark, options.checkpoints)
    )
    _run(job, options.once, options.trigger_seconds)


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild all four outputs from the whole history in one batch."""
    if options.data:
        history = load_readings(spark, options.data)
    else:
        history = landing.read_landed(Folder(spark, options.landing))
    store.rebuild(history, _outputs(spark, options))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the alert log into one folder per day."""
    alert_log = _outputs(spark, options).critical
    compact_alert_log(alert_log).orderBy("utc_day", ascending=False).show()
    print("No longer read:", *alert_log.superseded_paths(), sep="\n")


def retain(spark: SparkSession, options: Namespace) -> None:
    """Add readings to the stored history, and fold the expired ones into hourly summaries."""
    history = HistoryStore(Folder(spark, options.store))
    history.add(load_readings(spark, options.data), options.batch_id)
    history.expire(options.days_to_keep)
    print("No longer read:", *history.superseded_paths(), sep="\n")


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard's datasets from the stored outputs."""
    board = Dashboard(
        _outputs(spark, options), Folder(spark, options.views), options.zone
    )
    board.refresh()
    while not options.once:
        time.sleep(options.refresh_seconds)
        board.refresh()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options.out)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Parsed options carry their command's function as `run`."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run, *folders: str, repeats: bool = False, **extra
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, **extra
        )
        sub.set_defaults(run=run)
        for name in folders:
            sub.add_argument(f"--{name}", required=True, metavar="FOLDER")
        if repeats:
            sub.add_argument(
                "--once", action="store_true", help="do what is due now, then stop"
            )
        return sub

    sub = command(poll, "landing", "state", repeats=True)
    sub.add_argument("--service-url", required=True, help="base address of the service")
    who = sub.add_mutually_exclusive_group(required=True)
    who.add_argument(
        "--data", metavar="FOLDER", help="run all pollers of a data folder"
    )
    who.add_argument("--user-agent", help="run one poller, with this contact string")
    sub.add_argument("--stations", help="that poller's comma-separated station ids")
    sub.add_argument("--poll-seconds", help="that poller's interval (default: 60)")
    sub.add_argument("--tick-seconds", type=float, default=TICK_SECONDS)
    sub.add_argument(
        "--connections", type=int, default=MAX_CONNECTIONS, help="requests open at once"
    )

    sub = command(ingest, "data", "landing", "rejects")
    sub.add_argument(
        "--delivery-id", type=int, required=True, help="lands once per --rejects"
    )

    sub = command(report, "landing")
    sub.add_argument(
        "--state", required=True, nargs="+", metavar="FOLDER", help="of each `poll`"
    )
    sub.add_argument(
        "--out", metavar="FOLDER", help="write Parquet here instead of a preview"
    )

    command(backfill, "data", "landing", "outputs", "checkpoints")

    sub = command(stream, "outputs", "checkpoints", repeats=True)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", metavar="FOLDER")
    source.add_argument("--synthetic", type=int, metavar="ROWS_PER_SECOND")
    sub.add_argument("--files-per-batch", type=int, default=landing.FILES_PER_BATCH)
    sub.add_argument("--trigger-seconds", type=float, default=REFRESH_SECONDS)

    source = command(rebuild, "outputs").add_mutually_exclusive_group(required=True)
    source.add_argument("--data", metavar="FOLDER")
    source.add_argument("--landing", metavar="FOLDER")

    command(compact, "outputs")

    sub = command(retain, "data", "store")
    sub.add_argument(
        "--batch-id", type=int, required=True, help="rising; each is stored once"
    )
    sub.add_argument("--days-to-keep", type=int, default=RETENTION_DAYS)

    sub = command(dashboard, "outputs", "views", repeats=True)
    sub.add_argument(
        "--zone", default=DISPLAY_ZONE, help="IANA zone of the local times"
    )
    sub.add_argument("--refresh-seconds", type=float, default=REFRESH_SECONDS)

    raw_text = argparse.RawDescriptionHelpFormatter
    sub = command(query, "data", epilog=_format_query_list(), formatter_class=raw_text)
    sub.add_argument("name", choices=discover_queries(), metavar="NAME")
    sub.add_argument(
        "--out", metavar="FOLDER", help="write Parquet here instead of a preview"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except KeyboardInterrupt:
        raise SystemExit("stopped") from None


def _outputs(spark: SparkSession, options: Namespace) -> store.Outputs:
    return store.Outputs(Folder(spark, options.outputs))


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=False)


def _run(job: Job, once: bool, every_seconds: float) -> None:
    if once:
        job.catch_up()
    else:
        job.run_forever(every_seconds)


def _format_query_list() -> str:
    summaries = {
        name: inspect.getdoc(run).split("\n")[0]
        for name, run in discover_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in summaries.items()
    )
