"""Validate poller settings and build the requests for a polling cycle."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import parse_decimal, split_comma_separated, trimmed
from skyledger.storage.folder import Folder
from skyledger.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

DEFAULT_STATION = "XHUB00"
DEFAULT_POLL_SECONDS = 60.0
SERVICE_URL = "https://obs.example.invalid"


def explode_station_lists(pollers: DataFrame) -> DataFrame:
    """Explode each poller's station list into rows of 1-based `list_position` and `station_id`."""
    station_ids = split_comma_separated(
        F.coalesce("station_list", F.lit(DEFAULT_STATION))
    )
    return (
        pollers.select(
            "*", F.posexplode(station_ids).alias("list_position", "station_id")
        )
        .withColumn("list_position", F.col("list_position") + 1)
        .drop("station_list")
    )


def find_invalid_settings(pollers: DataFrame) -> DataFrame:
    """Return one row per `setting` that prevents a poller from starting, with its raw `value`."""
    parsed_settings = {
        "user_agent": _user_agent(),
        "poll_seconds": _poll_interval_seconds(),
    }
    checks = [
        F.struct(
            F.lit(name).alias("setting"),
            F.col(name).alias("value"),
            value.isNull().alias("bad"),
        )
        for name, value in parsed_settings.items()
    ]
    return (
        pollers.select("poller_id", F.inline(F.array(*checks)))
        .filter("bad")
        .drop("bad")
    )


def report_invalid_settings(pollers: DataFrame, folder: Folder) -> None:
    """Overwrite the table of invalid settings in `folder`, and log a warning if there are any."""
    invalid_settings = find_invalid_settings(pollers)
    report = SnapshotTable(folder, invalid_settings.schema)
    report.replace(invalid_settings)
    if count := report.read().count():
        log.warning(
            "%d settings keep pollers from starting; see %s", count, folder.path
        )


def build_poll_requests(
    pollers: DataFrame, service_url: str = SERVICE_URL
) -> DataFrame:
    """Build one polling cycle's requests for pollers with a user agent, which the service requires.

    `poll_seconds` is null for a poller whose interval cannot be parsed.
    """
    settings = pollers.withColumns(
        {"user_agent": _user_agent(), "poll_seconds": _poll_interval_seconds()}
    )
    url = F.concat(
        F.lit(f"{service_url}/stations/"), "station_id", F.lit("/observations/latest")
    )
    return explode_station_lists(settings.filter("user_agent IS NOT NULL")).select(
        "poller_id",
        "list_position",
        "station_id",
        url.alias("url"),
        "poll_seconds",
        "user_agent",
    )


def build_request_plan(pollers: DataFrame, service_url: str = SERVICE_URL) -> DataFrame:
    """Build the requests for scheduled polling, which also requires a valid poll interval."""
    return build_poll_requests(pollers, service_url).filter("poll_seconds IS NOT NULL")


def _user_agent() -> Column:
    return F.nullif(trimmed("user_agent"), F.lit(""))


def _poll_interval_seconds() -> Column:
    raw = F.col("poll_seconds")
    return F.when(raw.isNull(), DEFAULT_POLL_SECONDS).otherwise(
        parse_decimal(trimmed(raw))
    )
