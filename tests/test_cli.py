"""End-to-end tests for CLI commands, chained through their input and output directories."""

from pathlib import Path

import pytest

from skyledger.catalog import plain_sql
from skyledger.cli import main
from skyledger.plans.ingest.responses import open_reject_log
from skyledger.plans.upkeep.retention import HistoryStore
from tests.comparing import assert_matches_sql
from tests.rows import sorted_values


def test_stream_rejects_rebuilt_outputs_without_modifying_them(folder, sample_dir):
    outputs_arg = f"--outputs={folder.path}/outputs"
    main(["rebuild", f"--data={sample_dir}", outputs_arg])
    files_before = sorted(Path(folder.path, "outputs").rglob("*"))
    path_args = [
        f"--landing={folder.path}/landing",
        f"--checkpoints={folder.path}/checkpoints",
    ]
    with pytest.raises(ValueError, match="was rebuilt.*stream into a new folder"):
        main(["stream", outputs_arg, *path_args, "--once"])
    assert sorted(Path(folder.path, "outputs").rglob("*")) == files_before


def test_retention_is_idempotent(folder, sample_dir):
    for _ in range(2):
        main(
            ["retain", f"--data={sample_dir}", f"--store={folder.path}", "--batch-id=0"]
        )
    assert_matches_sql(
        HistoryStore(folder).read(), plain_sql()["history_retention"], sample_dir
    )


def test_query_writes_its_result(spark, folder, sample_dir):
    main(
        [
            "query",
            "headline_metrics",
            f"--data={sample_dir}",
            f"--out={folder.path}/cards",
        ]
    )
    assert spark.read.parquet(f"{folder.path}/cards").count() == 4


def test_poll_requires_user_agent(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "poll",
                "--landing=a",
                "--state=b",
                "--service-url=https://obs.example.invalid",
            ]
        )
    assert "--user-agent" in capsys.readouterr().err


def test_poll_rejects_blank_user_agent(folder):
    path_args = [f"--landing={folder.path}/landing", f"--state={folder.path}"]
    with pytest.raises(SystemExit, match="nothing to poll"):
        main(
            [
                "poll",
                *path_args,
                "--service-url=https://obs.example.invalid",
                "--user-agent= ",
            ]
        )


def test_poll_logs_failed_fetches_when_service_is_unreachable(folder):
    path_args = [f"--landing={folder.path}/landing", f"--state={folder.path}"]
    poller_args = ["--user-agent=me", "--stations=A, B"]
    main(
        [
            "poll",
            *path_args,
            *poller_args,
            f"--service-url=file://{folder.path}/nothing",
            "--once",
        ]
    )
    rejected = sorted_values(
        open_reject_log(folder / "rejects").read(), "station_id", "reason"
    )
    assert rejected == [("A", "fetch_failed"), ("B", "fetch_failed")]

    main(["report", *path_args, f"--out={folder.path}/report"])
    report_df = folder.spark.read.parquet(f"{folder.path}/report").drop("polled_at")
    assert sorted_values(report_df) == [(1, 2, 0, 0, 2, None)]
