"""Tests for polling and landing zone ingestion, using synthetic pollers, URLs and payloads."""

import io
import json
import logging
import threading
import time
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark import SparkContext, TaskContext
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.functions.clock import batch_name
from skyledger.plans.ingest.pollers import build_poll_requests
from skyledger.plans.ingest.responses import (
    ingest,
    build_poll_report,
    open_reject_log,
    validate_responses,
)
from skyledger.sources import landing, service
from skyledger.storage.folder import Folder
from skyledger.storage.tables import AppendLog
from skyledger.streaming.polling import polling_job
from skyledger.streaming.queries import poll_live_service
from tests.rows import timestamp_at, create_df, sorted_values, values


def payload(temperature=20.5) -> str:
    measurements = {
        "temperature": {"value": temperature},
        "relativeHumidity": {"value": 60},
    }
    return json.dumps(
        {"properties": {"timestamp": "2024-01-01T00:00:00Z", **measurements}}
    )


def responses(spark, *response_specs):
    """Build a poll responses DataFrame from (station ID, poll hour, status, payload) tuples."""
    rows = [
        (index, 1, timestamp_at(hour), station_id, status, None, body)
        for index, (station_id, hour, status, body) in enumerate(response_specs)
    ]
    return create_df(spark, rows, schemas.POLL_RESPONSES)


def landed_lines(folder) -> list[str]:
    files = Path(folder.path).rglob("*.json")
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_landed_record_has_six_fields_with_explicit_nulls(spark, folder):
    responses_df = responses(
        spark, ("Ö1", 0, 200, payload()), ("B", 0, 503, payload()), ("C", 0, 200, "{}")
    )
    reject_log = open_reject_log(folder / "rejects")
    for _ in range(2):
        ingest(responses_df, folder / "landing", reject_log, delivery_id=0)

    assert landed_lines(folder / "landing") == [
        '{"station_id":"Ö1","temperature":20.5,"humidity":60.0,'
        '"timestamp":"2024-01-01T00:00:00Z","latitude":null,"longitude":null}'
    ]
    reasons = sorted_values(reject_log.read(), "station_id", "reason")
    assert reasons == [("B", "fetch_failed"), ("C", "invalid_fields")]
    assert values(landing.read_landed(folder / "landing")) == [
        ("Ö1", 20.5, 60, timestamp_at(0), None, None)
    ]


def test_poll_without_valid_records_writes_no_landing_files(spark, folder):
    ingest(
        responses(spark, ("A", 0, 404, None)),
        folder / "landing",
        open_reject_log(folder / "rejects"),
        0,
    )
    assert (folder / "landing").names() == []


def test_report_separates_concurrent_polls_and_ignores_replays(spark, folder):
    payloads_by_poller = {
        1: [payload(), payload(), "{}"],
        2: [payload(), None],
        3: ["<html>"],
    }
    rows = [
        (10 * poller_id + index, poller_id, timestamp_at(0), "A", 200, None, body)
        for poller_id, payloads in payloads_by_poller.items()
        for index, body in enumerate(payloads)
    ]
    responses_df = create_df(spark, rows, schemas.POLL_RESPONSES)
    reject_logs = {
        poller_id: open_reject_log(folder / f"rejects_{poller_id}")
        for poller_id in payloads_by_poller
    }
    for poller_id in (*payloads_by_poller, 1):
        ingest(
            responses_df.filter(f"poller_id = {poller_id}"),
            folder / "landing",
            reject_logs[poller_id],
            0,
        )
    expected_batch_name = "batch_20240101T000000000000Z"
    assert sorted_values(
        build_poll_report(responses_df, folder / "landing", list(reject_logs.values()))
    ) == [
        (1, timestamp_at(0), 3, 2, 1, 0, expected_batch_name),
        (2, timestamp_at(0), 2, 1, 0, 1, expected_batch_name),
        (3, timestamp_at(0), 1, 0, 0, 1, None),
    ]


def test_batch_names_are_preserved_across_multiple_files(spark, folder, capsys):
    responses_df = responses(
        spark, *((f"S{n}", n % 7, 200, payload(n)) for n in range(100))
    )
    records_df = validate_responses(responses_df).withColumn(
        "batch_name", batch_name("polled_at")
    )
    landing.land_records(records_df, folder, "me", delivery_id=3, lines_per_file=20)
    assert len(list(Path(folder.path).rglob("*.json"))) >= 5
    deliveries_df = landing.read_deliveries(folder)
    assert sorted_values(deliveries_df, "temperature", "batch_name") == [
        (n, f"batch_20240101T0{n % 7}0000000000Z") for n in range(100)
    ]
    deliveries_df.explain()
    assert "Generate" not in capsys.readouterr().out.partition("Join")[2]


def test_duplicate_json_keys_use_last_value(spark):
    body = payload(1).replace('{"value": 1}', '{"value": 1, "value": 2}')
    validated_df = validate_responses(responses(spark, ("A", 0, 200, body)))
    assert values(validated_df, "temperature", "reason") == [(2, None)]


def test_fetch_sets_request_headers_and_timeout(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(
            (request.get_header("User-agent"), request.get_header("Accept"), timeout)
        )
        response = io.BytesIO(b"{}")
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert service.fetch("https://obs.example.invalid/x", "me", 15) == (200, None, "{}")
    assert calls == [("me", "application/geo+json", 15)]


@pytest.mark.parametrize(
    "failure, answer",
    [
        (urllib.error.HTTPError("", 503, "busy", None, None), (503, None, None)),
        (TimeoutError("too slow"), (None, "TimeoutError: too slow", None)),
    ],
)
def test_failed_fetch_returns_error_response_without_retrying(
    monkeypatch, failure, answer
):
    failures = [failure]

    def fake_urlopen(request, timeout):
        raise failures.pop()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert service.fetch("https://obs.example.invalid/x", "me", 15) == answer


def test_station_failure_does_not_affect_other_stations(spark, tmp_path):
    observation_path = tmp_path / "stations/A/observations/latest"
    observation_path.parent.mkdir(parents=True)
    observation_path.write_text(payload())
    pollers_df = create_df(spark, [(1, "gone,A", None, "me")], schemas.POLLERS)
    responses_df = service.http_service(connections=1)(
        build_poll_requests(pollers_df, tmp_path.as_uri())
    )
    successful_row, failed_row = sorted_values(
        responses_df, "station_id", "payload", "fetch_error"
    )
    assert successful_row == ("A", payload(), None)
    assert failed_row[1] is None and "URLError" in failed_row[2]


@pytest.mark.parametrize(
    "connections, pools", [(32, [10, 11, 11]), (2, [1, 1]), (1, [1])]
)
def test_requests_and_connections_are_split_across_tasks(
    spark, monkeypatch, connections, pools
):
    def fake_fetch_all(calls, threads, timeout_seconds):
        pool_info = json.dumps([TaskContext.get().partitionId(), threads])
        return [(200, None, pool_info) for _ in calls]

    station_ids = [f"S{n:03}" for n in range(100)]
    requests_df = build_poll_requests(
        create_df(spark, [(1, ",".join(station_ids), None, "me")], schemas.POLLERS)
    )
    monkeypatch.setattr(service, "fetch_all", fake_fetch_all)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    response_rows = service.http_service(connections)(requests_df).collect()
    assert sorted(row.station_id for row in response_rows) == station_ids
    assert (
        sorted(dict(json.loads(row.payload) for row in response_rows).values()) == pools
    )


def test_fetch_all_respects_schedule_without_blocking_on_slow_request(monkeypatch):
    request_times = {}
    last_request_started = threading.Event()

    def fake_fetch(url, user_agent, timeout_seconds):
        request_times[url] = time.time()
        if url == "last":
            last_request_started.set()
        return last_request_started.wait(timeout_seconds) if url == "hanging" else url

    monkeypatch.setattr(service, "fetch", fake_fetch)
    scheduled_at = time.time() + 0.2
    calls = [(0, "hanging", "me"), (0, "next", "me"), (scheduled_at, "last", "me")]
    assert service.fetch_all(calls, threads=2, timeout_seconds=15) == [
        True,
        "next",
        "last",
    ]
    assert request_times["last"] >= scheduled_at


def poll_at(offset_seconds, poller_configs, landing_dir, state_dir, tick_seconds=15):
    """Start a new polling job and run one tick at `offset_seconds` after midnight."""
    spark = state_dir.spark
    response_specs = [
        ("A", 0, 200, payload(1)),
        ("A", 1, 200, payload(2)),
        ("B", 0, 200, payload(3)),
    ]
    stub_service = service.recorded_service(
        responses(spark, *response_specs, ("odd", 0, 200, "{}"))
    )
    pollers_df = create_df(spark, poller_configs, schemas.POLLERS)
    now = timestamp_at(seconds=offset_seconds)
    polling_job(
        pollers_df,
        stub_service,
        landing_dir,
        state_dir,
        tick_seconds,
        clock=now.timestamp,
    ).catch_up()


def test_pollers_stay_on_schedule_after_slow_tick(folder):
    intervals = {1: "5", 2: "22.5", 3: "600", 4: None, 5: "0", 6: "soon", 7: "1e999"}
    poller_configs = [
        (poller_id, "A", interval, "me") for poller_id, interval in intervals.items()
    ]
    for seconds in (0, 25, 588):
        poll_at(seconds, poller_configs, folder / "landing", folder, tick_seconds=25)

    poll_offsets = {}
    responses_df = AppendLog(folder / "responses", schemas.POLL_RESPONSES).read()
    for poller_id, polled_at in sorted_values(responses_df, "poller_id", "polled_at"):
        poll_offsets.setdefault(poller_id, []).append(
            (polled_at - timestamp_at(0)).total_seconds()
        )
    assert poll_offsets == {
        1: [*range(0, 51, 5), 588, *range(590, 611, 5)],
        2: [0, 22.5, 45, 588, 607.5],
        3: [0, 600],
        4: [0, 588, 600],
        5: [0, 25, 588],
        7: [0],
    }
    assert landing.read_landed(folder / "landing").count() == responses_df.count()


def test_shared_landing_zone_deduplicates_only_replayed_ticks(folder, monkeypatch):
    landing_dir = folder / "landing"
    original_move_to = Folder.move_to

    def move_then_crash(source: Folder, target: Folder) -> None:
        original_move_to(source, target)
        if target.name.startswith("delivery_"):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "move_to", move_then_crash)
        poll_at(0, [(1, "A", None, "me")], landing_dir, folder / "first")
    # The restarted job replays tick 0, then runs the next poll, which is now due.
    poll_at(70, [(1, "A", None, "me")], landing_dir, folder / "first")
    poll_at(0, [(1, "B", None, "me")], landing_dir, folder / "second")
    poll_at(0, [(1, "B", None, "me")], landing_dir, folder / "second with new state")
    deliveries = sorted_values(
        landing.read_deliveries(landing_dir), "delivery_id", "station_id"
    )
    assert deliveries == [(0, "A"), (0, "B"), (0, "B"), (1, "A")]


def test_poll_logs_counts_and_persists_rejected_records(folder, caplog):
    caplog.set_level(logging.INFO, "skyledger")
    poller_configs = [(1, "A,ghost,odd,A,A,ghost", None, "me"), (3, "A", "15", " ")]
    poll_at(0, poller_configs, folder / "landing", folder)
    assert values(landing.read_landed(folder / "landing"), "temperature") == [2] * 3
    assert sorted_values(open_reject_log(folder / "rejects").read(), "station_id") == [
        "ghost",
        "ghost",
        "odd",
    ]
    assert "3 landed, 1 invalid, 2 failed" in caplog.text
    assert "keep pollers from starting" in caplog.text


def test_simulation_ingests_every_poll_within_longest_interval(spark, folder):
    poller_configs = [
        (1, "A", "15", "me"),
        (2, "A", "22.5", "me"),
        (3, "A", "600", "me"),
    ]
    (folder / "pollers.parquet").write_parquet(
        create_df(spark, poller_configs, schemas.POLLERS)
    )
    (folder / "poll_responses.parquet").write_parquet(
        responses(spark, ("A", 0, 200, payload()))
    )
    polls_df = poll_live_service(spark, folder.path).select("poller_id", "batch_name")
    assert polls_df.count() == polls_df.distinct().count()
    assert sorted_values(polls_df.groupBy("poller_id").count()) == [
        (1, 41),
        (2, 27),
        (3, 2),
    ]
