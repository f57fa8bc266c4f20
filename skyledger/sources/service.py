"""Backends for poll requests: the live observation service or recorded responses.

A service takes requests with `station_id`, `url` and `user_agent`, and returns one row per request
with `response_id`, `http_status`, `fetch_error` and `payload` added.
"""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.operators.joins import skew_join
from skyledger.schemas import INT, STRING
from skyledger.session import runs_in_tasks

Service = Callable[[DataFrame], DataFrame]
Response = tuple[int | None, str | None, str | None]

MAX_CONNECTIONS = 32
TIMEOUT_SECONDS = 15.0
MEDIA_TYPE = "application/geo+json"

RESPONSE_SCHEMA = schemas.columns(http_status=INT, fetch_error=STRING, payload=STRING)


def recorded_service(responses: DataFrame) -> Service:
    """Build an offline service that returns the latest recorded response for each station."""
    response = F.struct("response_id", *RESPONSE_SCHEMA.names)
    latest_responses = responses.groupBy("station_id").agg(
        F.max_by(response, F.struct("polled_at", "response_id")).alias("answer")
    )

    def serve(requests: DataFrame) -> DataFrame:
        joined = skew_join(requests, latest_responses, ["station_id"])
        return joined.select(*requests.columns, "answer.*")

    return serve


def http_service(
    connections: int = MAX_CONNECTIONS, timeout_seconds: float = TIMEOUT_SECONDS
) -> Service:
    """Build a live HTTP service, limiting server load to `connections` concurrent requests.

    Requests and connections are distributed across one task per core, capped at one task per
    connection. A request with a `polled_at` is not sent before that time.
    """

    def fetch_partition(
        num_tasks: int, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        base_threads, remainder = divmod(connections, num_tasks)
        threads = base_threads + (
            TaskContext.get().partitionId() % num_tasks < remainder
        )
        for batch in batches:
            scheduled_requests = zip(
                batch.pop("not_before"), batch["url"], batch["user_agent"]
            )
            responses = fetch_all(scheduled_requests, threads, timeout_seconds)
            yield batch.join(
                pd.DataFrame(
                    responses, batch.index, RESPONSE_SCHEMA.names, dtype=object
                )
            )

    def serve(requests: DataFrame) -> DataFrame:
        num_tasks = min(
            connections, requests.sparkSession.sparkContext.defaultParallelism
        )
        requests_with_id = requests.withColumn(
            "response_id", F.xxhash64(*requests.columns)
        )
        not_before = (
            F.unix_micros("polled_at") / 1e6
            if "polled_at" in requests.columns
            else F.lit(0.0)
        )
        schema = StructType(requests_with_id.schema.fields + RESPONSE_SCHEMA.fields)
        return (
            requests_with_id.withColumn("not_before", not_before)
            .repartition(num_tasks, "response_id")
            .sortWithinPartitions("not_before")
            .mapInPandas(partial(fetch_partition, num_tasks), schema)
        )

    return serve


def fetch_all(
    requests: Iterable[tuple[float, str, str]], threads: int, timeout_seconds: float
) -> list[Response]:
    """Fetch each (epoch second, url, user agent) on schedule. A hung request blocks one thread."""
    with ThreadPoolExecutor(threads) as pool:
        futures = []
        for not_before, url, user_agent in requests:
            time.sleep(max(0.0, not_before - time.time()))
            futures.append(pool.submit(fetch, url, user_agent, timeout_seconds))
        return [future.result() for future in futures]


@runs_in_tasks
def fetch(url: str, user_agent: str, timeout_seconds: float) -> Response:
    """Fetch a URL without retrying and return (status, error, body), even if the request fails."""
    try:
        request = urllib.request.Request(
            url, headers={"User-Agent": user_agent, "Accept": MEDIA_TYPE}
        )
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return (
                response.status,
                None,
                response.read().decode("utf-8", errors="replace"),
            )
    except urllib.error.HTTPError as http_error:
        return http_error.code, None, None
    except (OSError, ValueError, HTTPException) as error:
        return None, f"{type(error).__name__}: {error}", None
