"""Entry points for running the ingest jobs on a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.ingest import census, monitoring, pollers, responses
from skyledger.schemas import LANDED_RECORD
from skyledger.session import repartition_to_cores, run_concurrently
from skyledger.sources import landing
from skyledger.sources.service import recorded_service
from skyledger.sources.tables import (
    load_landed_lines,
    load_poll_responses,
    load_pollers,
)
from skyledger.storage.workspace import new_workspace

WRITERS = 2


def poller_setting_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid settings that prevent pollers from starting."""
    return pollers.find_invalid_settings(load_pollers(spark, data_dir))


def poll_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one polling cycle's requests for valid pollers, and report misconfigured ones."""
    settings = load_pollers(spark, data_dir)
    pollers.report_invalid_settings(
        settings, new_workspace(spark, "pollers") / "faults"
    )
    return pollers.build_request_plan(settings)


def poll_stations_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every configured station once by replaying recorded responses."""
    service = recorded_service(load_poll_responses(spark, data_dir))
    is_successful = responses.is_successful_response()
    return service(pollers.build_poll_requests(load_pollers(spark, data_dir))).select(
        "poller_id",
        "list_position",
        "station_id",
        "response_id",
        is_successful.alias("fetched"),
        F.when(is_successful, F.col("payload")).alias("payload"),
    )


def ingest_polls_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid responses as NDJSON, and read them back with their batch names."""
    workspace = new_workspace(spark, "ingest")
    reject_log = responses.open_reject_log(workspace / "rejects")
    poll_responses = repartition_to_cores(load_poll_responses(spark, data_dir))
    responses.ingest(poll_responses, workspace / "landing", reject_log, 0)
    landed = landing.read_deliveries(workspace / "landing")
    return landed.select("batch_name", *LANDED_RECORD.names)


def shared_landing_poll_report(
    spark: SparkSession, data_dir: str, num_writers: int = WRITERS
) -> DataFrame:
    """Ingest all polls into a shared landing folder, and report request outcomes per poll.

    Pollers are hash-partitioned across `num_writers` concurrent ingest jobs. Each job has its own
    state and numbers its deliveries from 0; only the landing folder is shared.
    """
    workspace = new_workspace(spark, "ingest")
    poll_responses = load_poll_responses(spark, data_dir)
    landing_folder = workspace / "landing"
    reject_logs = [
        responses.open_reject_log(workspace / f"rejects_{writer}")
        for writer in range(num_writers)
    ]

    def ingest_shard(writer: int) -> None:
        shard = poll_responses.filter(
            F.pmod(F.hash("poller_id"), F.lit(num_writers)) == writer
        )
        responses.ingest(
            repartition_to_cores(shard), landing_folder, reject_logs[writer], 0
        )

    run_concurrently(
        spark, *(partial(ingest_shard, writer) for writer in range(num_writers))
    )
    return responses.build_poll_report(poll_responses, landing_folder, reject_logs)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return rejected responses, distinguishing failed fetches from invalid fields."""
    validated = responses.validate_responses(
        repartition_to_cores(load_poll_responses(spark, data_dir))
    )
    reject_log = responses.open_reject_log(new_workspace(spark, "ingest") / "rejects")
    reject_log.write_batch(validated.filter("reason IS NOT NULL"), 0)
    return reject_log.read()


def read_landed_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landed lines to files and parse them into typed observations."""
    folder = new_workspace(spark, "lines") / "landing"
    landing.restore_lines(load_landed_lines(spark, data_dir), folder)
    return landing.read_landed(folder).withColumnRenamed("observed_at", "timestamp")


def poll_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more failed requests per poller and station, with recovery times."""
    return monitoring.find_failure_streaks(load_poll_responses(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path and value type in the payloads to detect schema drift early."""
    return census.profile_payload_fields(
        repartition_to_cores(load_poll_responses(spark, data_dir))
    )


def misleading_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted responses whose payload declares an unexpected unit or station."""
    return monitoring.find_mismatched_payloads(
        repartition_to_cores(load_poll_responses(spark, data_dir))
    )


def dropped_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed lines that the streaming job drops, with file name, line number and reason."""
    return monitoring.find_dropped_lines(
        repartition_to_cores(load_landed_lines(spark, data_dir))
    )
