"""The ingest job: validate GeoJSON responses, land valid records and log rejected ones."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import with_optimizer_barrier
from skyledger.functions.clock import batch_name
from skyledger.functions.text import (
    is_json_null_or_missing,
    is_valid_json,
    json_numeric,
    parse_strict_json,
)
from skyledger.schemas import LONG, STRING, TIMESTAMP
from skyledger.session import cached, run_concurrently
from skyledger.sources.landing import (
    land_records,
    read_deliveries,
    get_or_create_writer_id,
)
from skyledger.storage.folder import Folder
from skyledger.storage.tables import AppendLog

log = logging.getLogger(__name__)

FETCH_FAILED = "fetch_failed"
INVALID_FIELDS = "invalid_fields"

REJECTS_SCHEMA = schemas.columns(
    response_id=LONG,
    poller_id=LONG,
    polled_at=TIMESTAMP,
    station_id=STRING,
    reason=STRING,
)

# The GeoJSON feature fields that ingest reads. Variants accept any JSON value and distinguish a
# null from a missing key. Coordinates are ordered [longitude, latitude].
FEATURE_SCHEMA = """struct<
    geometry: struct<coordinates: variant>,
    properties: struct<
        timestamp: string,
        temperature: struct<value: variant>,
        relativeHumidity: struct<value: variant>
    >
>"""
FEATURE_DEPTH = 3


def is_successful_response() -> Column:
    """Return whether a request received a response with an HTTP status below 400. Never null."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse the observation fields of each response, and set a rejection `reason` on invalid ones.

    A valid response has numeric temperature and humidity and a non-null timestamp, whose format
    is not checked until the landed line is read. Coordinates may be missing but not malformed.
    """
    coordinates = F.col("feature.geometry.coordinates")
    raw_values = {
        "temperature": F.col("feature.properties.temperature.value"),
        "humidity": F.col("feature.properties.relativeHumidity.value"),
        "latitude": F.try_variant_get(coordinates, "$[1]", "variant"),
        "longitude": F.try_variant_get(coordinates, "$[0]", "variant"),
    }
    is_valid = (
        F.expr(
            "temperature IS NOT NULL AND humidity IS NOT NULL AND timestamp IS NOT NULL"
        )
        & (coordinates.isNull() | coordinates.try_cast("array<variant>").isNotNull())
        & (F.isnotnull("latitude") | is_json_null_or_missing(raw_values["latitude"]))
        & (F.isnotnull("longitude") | is_json_null_or_missing(raw_values["longitude"]))
    )
    body = F.when(is_successful_response(), F.col("payload"))
    feature = parse_strict_json(body, FEATURE_SCHEMA, depth=FEATURE_DEPTH)
    reason = (
        F.when(is_valid, None)
        .when(is_valid_json(body), INVALID_FIELDS)
        .otherwise(FETCH_FAILED)
    )
    return (
        responses.withColumn("feature", with_optimizer_barrier(feature))
        .withColumns({name: json_numeric(value) for name, value in raw_values.items()})
        .withColumn("timestamp", F.col("feature.properties.timestamp"))
        .withColumn("reason", with_optimizer_barrier(reason))
        .drop("feature")
    )


def open_reject_log(folder: Folder) -> AppendLog:
    """Open the table of rejected responses stored in `folder`."""
    return AppendLog(folder, REJECTS_SCHEMA)


def ingest(
    responses: DataFrame,
    landing: Folder,
    reject_log: AppendLog,
    delivery_id: int,
    writer_id: str | None = None,
) -> None:
    """Land valid responses as NDJSON, write the rest to `reject_log`, and log the counts.

    Reruns with the same `writer_id` are idempotent. It defaults to the writer ID associated with
    the `reject_log` folder.
    """
    writer_id = writer_id or get_or_create_writer_id(reject_log.folder)
    with cached(validate_responses(responses).drop("payload")) as validated:
        batched = validated.withColumn("batch_name", batch_name("polled_at"))
        *_, counts = run_concurrently(
            landing.spark,
            lambda: land_records(
                batched.filter("reason IS NULL"), landing, writer_id, delivery_id
            ),
            lambda: reject_log.write_batch(
                validated.filter("reason IS NOT NULL"), delivery_id
            ),
            lambda: dict(validated.groupBy("reason").count().collect()),
        )
    outcome_counts = (
        counts.get(reason, 0) for reason in (None, INVALID_FIELDS, FETCH_FAILED)
    )
    log.info(
        "delivery %d: %d landed, %d invalid, %d failed", delivery_id, *outcome_counts
    )


def build_poll_report(
    responses: DataFrame, landing: Folder, reject_logs: Sequence[AppendLog]
) -> DataFrame:
    """Count the total, landed, invalid and failed requests for each poll in `responses`.

    The last three are counted from the landed files and the writers' reject logs, so they
    reconcile with the total only if no records were lost or duplicated. `batch_name` is null for
    a poll with no landed records.
    """
    poll_cols = "poller_id", "polled_at", batch_name("polled_at").alias("batch_name")
    outcomes = ("requests", "landed", INVALID_FIELDS, FETCH_FAILED)
    landed = read_deliveries(landing)
    outcome_dfs = [
        responses.select(*poll_cols, F.lit("requests").alias("outcome")),
        landed.select("poller_id", "batch_name", F.lit("landed").alias("outcome")),
        *(
            table.read().select(*poll_cols, F.col("reason").alias("outcome"))
            for table in reject_logs
        ),
    ]
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in outcomes]
    landed_batch_name = F.when(F.col("landed") > 0, F.col("batch_name")).alias(
        "batch_name"
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs)
        .groupBy("poller_id", "batch_name")
        .agg(F.max("polled_at").alias("polled_at"), *counts)
        .filter("requests > 0")
        .select("poller_id", "polled_at", *outcomes, landed_batch_name)
    )
