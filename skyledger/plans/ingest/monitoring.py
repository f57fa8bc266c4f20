"""Monitor the feed for sustained outages, mismatched payloads and malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import with_optimizer_barrier
from skyledger.functions.clock import MINUTE, parse_iso_timestamp
from skyledger.functions.text import parse_strict_json
from skyledger.functions.weather import is_alert
from skyledger.operators.sequences import aggregate_runs, with_neighbours
from skyledger.operators.slots import Slots
from skyledger.plans.ingest.responses import (
    FEATURE_DEPTH,
    validate_responses,
    is_successful_response,
)
from skyledger.rules import STANDARD_RULES, Rules

# Responses are retained for days rather than weeks, so high-volume series use shorter time slots.
POLL_SLOT = 15 * MINUTE


def find_failure_streaks(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failed requests per poller and station, with recovery times."""
    keys = ["poller_id", "station_id"]
    request = F.struct("polled_at", "response_id", "http_status")
    requests = responses.withColumns(
        {
            "failed": ~is_successful_response(),
            "unanswered": F.col("http_status").isNull().cast("long"),
            "first_request": request,
            "last_request": request,
        }
    )
    aggregations = {"unanswered": F.sum, "first_request": F.min, "last_request": F.max}
    slots = Slots.fitting(responses, keys, "polled_at", POLL_SLOT)
    order_cols = ["polled_at", "response_id"]
    runs = aggregate_runs(
        requests, keys, order_cols, ["failed"], aggregations, slots=slots
    )
    return (
        with_neighbours(
            runs, keys, ["started_at", "first_request"], ["started_at"], slots
        )
        .filter(F.col("failed") & (F.col("length") >= min_failures))
        .select(
            *keys,
            F.col("first_request.response_id").alias("first_response_id"),
            "started_at",
            "ended_at",
            F.col("length").alias("failures"),
            "unanswered",
            F.col("last_request.http_status").alias("last_status"),
            F.col("next.started_at").alias("recovered_at"),
        )
    )


def find_mismatched_payloads(
    responses: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find accepted responses whose payload declares an unexpected unit or station.

    Ingest assumes every temperature is in Celsius and belongs to the requested station. Return
    one row per `finding`, with the payload's `stated` unit or station and whether the landed
    value raises an alert.
    """
    metadata_schema = "struct<properties: struct<station: string, temperature: struct<unitCode: string>>>"
    feature = parse_strict_json("payload", metadata_schema, depth=FEATURE_DEPTH)
    unit = F.col("labels.temperature.unitCode")
    station_url = F.col("labels.station")
    same_station = F.upper(F.substring_index(station_url, "/", -1)) == F.upper(
        "station_id"
    )
    checks = {
        "other_unit": (unit, unit.endswith("degC")),
        "other_station": (station_url, same_station),
    }
    findings = [
        F.struct(
            F.lit(name).alias("finding"), value.alias("stated"), is_match.alias("fits")
        )
        for name, (value, is_match) in checks.items()
    ]
    return (
        validate_responses(responses)
        .filter("reason IS NULL")
        .withColumn("labels", with_optimizer_barrier(feature["properties"]))
        .select(
            "response_id", "station_id", "temperature", F.inline(F.array(*findings))
        )
        .filter("NOT fits")
        .withColumn("raises_alert", is_alert("temperature", rules))
        .drop("fits")
    )


def find_dropped_lines(landed_lines: DataFrame) -> DataFrame:
    """Return landed lines that cannot be parsed into an observation, each with a `reason`."""
    record = parse_strict_json(
        "line_text", "struct<timestamp: string>", allow_nan=True, depth=1
    )
    reason = (
        F.when(F.isnull("record"), "not_a_json_object")
        .when(F.isnull("record.timestamp"), "no_time")
        .when(F.isnull(parse_iso_timestamp("record.timestamp")), "unreadable_time")
    )
    return (
        landed_lines.withColumn("record", with_optimizer_barrier(record))
        .select(
            "file_name", "line_no", "landed_at", reason.alias("reason"), "line_text"
        )
        .filter("reason IS NOT NULL")
    )
