"""Test models for holdout accuracy, data leakage and agreement with reference fits."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.catalog import plain_sql
from skyledger.functions.clock import DAY, HOUR
from skyledger.plans.geo.offsets import station_offsets
from skyledger.plans.models import climate, forecasts, imputation, queries, station_fits
from skyledger.plans.models.training import TRAINING_CUTOFF
from skyledger.plans.readings import hourly_temperatures
from skyledger.sources.tables import load_readings, load_stations
from tests import awkward
from tests.comparing import assert_matches_sql, load_valid_readings
from tests.rows import timestamp_at, create_df, sorted_values, make_reading, values

CUTOFF = awkward.START + 7 * DAY

# Model name -> (model function, prediction column, time column, valid prediction range).
PREDICTORS = {
    "hour": (
        forecasts.next_hour_temperature,
        "predicted_temperature",
        "hour_start",
        (-300, 300),
    ),
    "day": (forecasts.next_day_alert, "alert_probability", "utc_day", (0, 1)),
    "humidity": (
        imputation.impute_humidity,
        "estimated_humidity",
        "observed_at",
        (0, 100),
    ),
}


def test_models_outperform_naive_baselines(spark, larger_sample_dir):
    scorecard = queries.model_scorecard(spark, larger_sample_dir).collect()
    assert len(scorecard) == len(PREDICTORS)
    for metrics in scorecard:
        assert metrics.scored_rows >= 200
        assert metrics.model_error < 0.8 * metrics.naive_error


def test_hourly_forecasts_cover_holdout_hours_with_prior_hour_data(spark, awkward_dir):
    readings_pdf = load_valid_readings(awkward_dir)
    hourly_groups = readings_pdf.groupby(
        ["station_id", readings_pdf["observed_at"].dt.floor("h")]
    )
    hourly_means = hourly_groups["temperature"].mean().to_dict()
    result = forecasts.next_hour_temperature(load_readings(spark, awkward_dir), CUTOFF)
    assert sorted(values(result.predictions.drop("predicted_temperature"))) == [
        (station_id, hour, mean, hourly_means[station_id, hour - HOUR])
        for (station_id, hour), mean in hourly_means.items()
        if hour >= CUTOFF and (station_id, hour - HOUR) in hourly_means
    ]


def test_alert_probabilities_cover_holdout_days_with_prior_day_data(spark, awkward_dir):
    daily_groups = load_valid_readings(awkward_dir).groupby(["station_id", "utc_day"])[
        "temperature"
    ]
    has_alert = ((daily_groups.max() >= 32) | (daily_groups.min() <= -12)).to_dict()
    result = forecasts.next_day_alert(load_readings(spark, awkward_dir), cutoff=CUTOFF)
    assert sorted(values(result.predictions.drop("alert_probability"))) == [
        (station_id, day, label, has_alert[station_id, day - DAY])
        for (station_id, day), label in has_alert.items()
        if day >= CUTOFF.date() and (station_id, day - DAY) in has_alert
    ]


def test_imputation_covers_all_observations_outside_training_set(spark, awkward_dir):
    expected = []
    for (station_id, observed_at), group_pdf in load_valid_readings(
        awkward_dir
    ).groupby(["station_id", "observed_at"]):
        humidity = max(
            (value for value in group_pdf["humidity"] if 0 <= value <= 100),
            default=None,
        )
        if humidity is None or observed_at >= CUTOFF:
            expected.append(
                (station_id, observed_at, group_pdf["temperature"].max(), humidity)
            )
    predictions_df = imputation.impute_humidity(
        load_readings(spark, awkward_dir), CUTOFF
    ).predictions
    assert (
        sorted_values(
            predictions_df, "station_id", "observed_at", "temperature", "humidity"
        )
        == expected
    )


@pytest.mark.parametrize("name", PREDICTORS)
def test_predictions_have_no_target_or_future_data_leakage(spark, awkward_dir, name):
    model, prediction_col, time_col, (low, high) = PREDICTORS[name]
    is_holdout = F.col("observed_at") >= CUTOFF
    readings_df = load_readings(spark, awkward_dir)
    target_col = "humidity" if name == "humidity" else "temperature"
    perturbed_target = F.when(
        is_holdout & F.col(target_col).between(0, 60), 33.0
    ).otherwise(F.col(target_col))

    def get_predictions(df) -> list:
        predictions_df = model(df, cutoff=CUTOFF).predictions
        assert all(
            low <= value <= high for value in values(predictions_df, prediction_col)
        )
        if name != "humidity":
            predictions_df = predictions_df.where(
                F.col(time_col) == (CUTOFF.date() if name == "day" else CUTOFF)
            )
        return values(predictions_df.orderBy("station_id", time_col), prediction_col)

    expected = get_predictions(readings_df)
    assert expected and get_predictions(
        readings_df.withColumn(target_col, perturbed_target)
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "name, expected", [("hour", [10]), ("day", [0]), ("humidity", [60] * 3)]
)
def test_fallback_without_training_data(spark, name, expected):
    model, prediction_col, *_ = PREDICTORS[name]
    readings_df = create_df(
        spark,
        [
            make_reading(timestamp_at(23), 10),
            make_reading(timestamp_at(24), 35),
            make_reading(timestamp_at(26), 35),
        ],
    )
    assert (
        values(model(readings_df, cutoff=timestamp_at(0)).predictions, prediction_col)
        == expected
    )


@pytest.mark.parametrize(
    "name, expected", [("hour", [5]), ("day", [1]), ("humidity", [50, 50])]
)
def test_predicts_for_unseen_station_with_constant_training_data(spark, name, expected):
    model, prediction_col, *_ = PREDICTORS[name]
    training_rows = [make_reading(timestamp_at(hour), 35) for hour in range(72)]
    unseen_station_rows = [
        make_reading(TRAINING_CUTOFF + timedelta(hours=hour), 5, station_id="new")
        for hour in (23, 24)
    ]
    predictions_df = model(
        create_df(spark, training_rows + unseen_station_rows)
    ).predictions
    assert values(predictions_df, prediction_col) == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_sample_dir"])
def test_climate_clusters_have_low_within_cluster_variance(spark, request, tables):
    clusters_pdf = climate.cluster_stations_by_climate(
        load_readings(spark, request.getfixturevalue(tables))
    ).toPandas()
    features = clusters_pdf[list(climate.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf["climate_group"]).mean()
    assigned_sq_dist = (
        (
            scaled_features.to_numpy()
            - centroids.loc[clusters_pdf["climate_group"]].to_numpy()
        )
        ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert set(centroids.index) <= set(range(6))
    assert assigned_sq_dist.sum() <= (scaled_features**2).to_numpy().sum() / 2
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.95


def test_identical_climates_form_one_cluster(spark):
    reading_counts = {"A": 24, "B": 30, "too few": 23}
    readings = [
        make_reading(timestamp_at(n), 0.1, station_id=station_id)
        for station_id in reading_counts
        for n in range(reading_counts[station_id])
    ]
    clusters_df = climate.cluster_stations_by_climate(create_df(spark, readings))
    assert sorted_values(clusters_df, "station_id", "climate_group") == [
        ("A", 0),
        ("B", 0),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_daily_cycle_matches_a_direct_least_squares_fit(spark, request, tables):
    readings_df = load_readings(spark, request.getfixturevalue(tables))
    actual = {
        station_id: fit
        for station_id, *fit in values(station_fits.fit_daily_cycle(readings_df))
    }
    expected = {}
    for station_id, hourly_pdf in (
        hourly_temperatures(readings_df).toPandas().groupby("station_id")
    ):
        angle = hourly_pdf["hour"] % 24 * 2 * math.pi / 24
        if len(hourly_pdf) >= 48 and angle.nunique() >= 12:
            design_matrix = np.column_stack(
                [np.ones(len(hourly_pdf)), np.cos(angle), np.sin(angle)]
            )
            (intercept, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
                design_matrix, hourly_pdf["temperature"]
            )
            fit = [
                len(hourly_pdf),
                intercept,
                cos_coef,
                sin_coef,
                math.hypot(cos_coef, sin_coef),
                math.sqrt(rss / len(hourly_pdf)),
            ]
            expected[station_id] = pytest.approx(fit, abs=1e-9)
    assert actual and actual == expected


def test_offsets_match_sql_when_cell_exceeds_task_row_limit(spark, awkward_dir):
    readings_df = load_readings(spark, awkward_dir)
    stations_df = load_stations(spark, awkward_dir)
    join_fallback_df = station_offsets(readings_df, stations_df, rows_per_task=200)
    assert_matches_sql(join_fallback_df, plain_sql()["station_offsets"], awkward_dir)
