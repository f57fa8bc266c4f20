"""Test physical plan properties that cannot be verified from query results alone."""

import pytest

from skyledger.catalog import discover_queries
from skyledger.operators import joins
from skyledger.storage.folder import Folder

QUERIES = discover_queries()
ANALYSIS_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2] in ("alerts", "series", "estimates")
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_analysis_avoids_python_udfs_and_non_equi_joins(plan_of, name):
    plan = plan_of(name)
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


@pytest.mark.parametrize("name", ["baseline_anomalies", "alerts_vs_prior_week"])
def test_materialized_analysis_avoids_python_udfs_and_non_equi_joins(
    plan_of, monkeypatch, name
):
    original_write = Folder.write_parquet

    def explain_and_write(folder: Folder, df, **options) -> None:
        df.explain("formatted")
        original_write(folder, df, **options)

    monkeypatch.setattr(Folder, "write_parquet", explain_and_write)
    plan = plan_of(name)
    assert "readings.parquet" in plan
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


def test_alert_thresholds_are_pushed_down_when_nan_is_excluded(plan_of):
    pushed_filter = (
        "Or(GreaterThanOrEqual(temperature,32.0),LessThanOrEqual(temperature,-12.0))"
    )
    assert pushed_filter in plan_of("heat_and_cold_spells")


def test_baselines_prune_columns_and_do_not_replicate_readings_per_window(plan_of):
    plan = plan_of("baseline_7d")
    assert (
        "struct<station_id:string,temperature:double,humidity:double,observed_at:timestamp>"
        in plan
    )
    assert "Expand" not in plan


@pytest.mark.parametrize("name", ["daily_extreme_stations", "alert_timeline_sample"])
def test_top_n_limit_is_applied_before_the_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "WindowGroupLimit" in plan and ", Partial" in plan


@pytest.mark.parametrize(
    "name, stored, direct",
    [
        ("alerts_vs_freshest_baseline", 2, 0),
        ("minute_averages_view", 1, 0),
        ("headline_metrics", 0, 1),
    ],
)
def test_history_scan_count_stays_low_without_broadcasts(
    plan_of, monkeypatch, sample_dir, name, stored, direct
):
    original_write = Folder.write_parquet
    scanned_paths = []

    def record_scans_and_write(folder: Folder, df, **options) -> None:
        scanned_paths.extend(path for path in df.inputFiles() if sample_dir in path)
        original_write(folder, df, **options)

    monkeypatch.setattr(Folder, "write_parquet", record_scans_and_write)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert plan_of(name).count("readings.parquet") == direct
    assert len(scanned_paths) == stored
