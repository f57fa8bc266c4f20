"""Test that sketch and sample estimates match exact results within their error bounds."""

from datetime import timedelta

import numpy as np
import pytest

from skyledger.plans.estimates import queries, sketches
from tests.comparing import load_keyed_readings, load_valid_readings
from tests.rows import values


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    groups = load_valid_readings(data_dir).groupby(["area", "utc_day"])
    actual = values(queries.approx_temperature_percentiles(spark, data_dir))
    assert len(actual) == groups.ngroups
    for area, day, count, *estimates in actual:
        temperatures = groups.get_group((area, day))["temperature"]
        assert count == len(temperatures) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert (temperatures < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (temperatures <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    readings_pdf = load_keyed_readings(data_dir)
    by_area = dict(list(readings_pdf.groupby("area")))
    actual = values(queries.approx_distinct_observations_7d(spark, data_dir))
    assert len(actual) == readings_pdf.groupby(["area", "utc_day"]).ngroups
    for area, day, count, approx_stations, approx_observations in actual:
        window_pdf = by_area[area][
            by_area[area]["utc_day"].between(day - timedelta(days=6), day)
        ]
        exact_observations = len(
            window_pdf.drop_duplicates(["station_id", "observed_at"])
        )
        assert count == len(window_pdf)
        assert approx_stations == pytest.approx(
            window_pdf["station_id"].nunique(), rel=0.05, abs=2
        )
        assert approx_observations == pytest.approx(exact_observations, rel=0.05, abs=2)


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    station_expr = """CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 480 = 1 THEN 'above'
                      WHEN id % 1200 = 2 THEN 'below' ELSE CAST(id AS STRING) END"""
    alerts_df = spark.range(240_000).selectExpr(
        f"{station_expr} AS station_id",
        "now() AS observed_at",
        "double('NaN') AS temperature",
    )
    actual = values(sketches.estimate_top_alerting_stations(alerts_df))
    assert {total for _, _, total in actual} == {240_000}
    assert {station_id: count for station_id, count, _ in actual} == pytest.approx(
        {"flood": 80_000, "above": 500}, abs=240
    )


def test_stratified_sample_fills_quotas_and_is_deterministic_and_unbiased(
    spark, data_dir
):
    alerts_pdf = load_valid_readings(data_dir).query(
        "temperature >= 32 or temperature <= -12"
    )
    alerts_pdf = alerts_pdf[
        ["station_id", "observed_at", "temperature", "utc_day"]
    ].drop_duplicates()
    temperature = alerts_pdf["temperature"]
    strata = [
        alerts_pdf["utc_day"],
        temperature >= 40,
        temperature >= 32,
        temperature <= -18,
    ]
    alerts_pdf["size"] = temperature.groupby(strata).transform("count")
    sample_df, rerun_df = (
        queries.alert_timeline_sample(spark, data_dir) for _ in range(2)
    )
    assert sample_df.exceptAll(rerun_df).isEmpty()

    sample_pdf = (
        sample_df.toArrow().to_pandas().merge(alerts_pdf, validate="one_to_one")
    )
    assert (
        len(sample_pdf) == sample_df.count()
        and (sample_pdf["stratum_alerts"] == sample_pdf["size"]).all()
    )
    sample_sizes = sample_pdf.groupby(["severity", "utc_day"])["size"].transform(
        "count"
    )
    assert (sample_sizes == sample_pdf["size"].clip(upper=50)).all()
    assert sample_pdf["sample_weight"].sum() == pytest.approx(len(alerts_pdf))

    weight = (alerts_pdf["size"] / 50).clip(lower=1)
    standard_error = np.sqrt((weight - 1).groupby(alerts_pdf["station_id"]).sum())
    estimate = sample_pdf.groupby("station_id")["sample_weight"].sum()
    error = estimate.sub(alerts_pdf.groupby("station_id").size(), fill_value=0).abs()
    assert (error <= 5 * standard_error + weight.max()).all()
