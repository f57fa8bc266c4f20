"""Test the four outputs and the dashboard on datasets small enough to verify by hand."""

from math import isnan, nan

from pyspark.sql import functions as F

from skyledger import Rules
from skyledger.functions.clock import HOUR, MINUTE
from skyledger.plans.alerts.context import heat_stress
from skyledger.plans.dashboard import views
from skyledger.plans.outputs import derive
from skyledger.sources.synthetic import synthetic_history
from skyledger.sources.tables import load_readings
from tests.awkward import write_tables
from tests.comparing import assert_same_table
from tests.rows import timestamp_at, create_df, sorted_values, make_reading, values

MORNING_READINGS = [
    make_reading(timestamp_at(0), 10, 50, longitude=-84),
    make_reading(
        timestamp_at(minutes=1, microseconds=-1), 20, None, latitude=39, longitude=-85
    ),
    make_reading(timestamp_at(minutes=1), 30, 60, latitude=39, longitude=-85),
    make_reading(timestamp_at(5.5), 40, 70, latitude=39, longitude=-85),
]


def test_minute_averages_use_first_non_null_value_of_each_coordinate(spark):
    averages_df = derive.minute_averages(create_df(spark, MORNING_READINGS[::-1]))
    column_names = (
        "window_start",
        "avg_temperature",
        "avg_humidity",
        "latitude",
        "longitude",
    )
    assert sorted_values(averages_df, *column_names) == [
        (timestamp_at(0), 15, 50, 39, -84),
        (timestamp_at(minutes=1), 30, 60, 39, -85),
        (timestamp_at(5.5), 40, 70, 39, -85),
    ]


def test_latest_baseline_includes_only_the_last_hour(spark):
    readings_df = create_df(spark, MORNING_READINGS)
    expected = [("A", 40, 70, timestamp_at(5), timestamp_at(5 + 168))]
    assert derive.baselines(readings_df).count() == 173
    assert values(derive.freshest(derive.baselines(readings_df))) == expected
    assert values(derive.compute_latest_baselines(readings_df)) == expected


def test_nan_propagates_only_to_windows_containing_it(spark):
    readings_df = create_df(
        spark,
        [
            make_reading(timestamp_at(hour), nan if hour == 200 else 1)
            for hour in range(500)
        ],
    )
    means = values(derive.baselines(readings_df), "avg_temperature_7d")
    assert sum(map(isnan, means)) == 168 and means.count(1) == len(means) - 168


def test_pane_aggregation_matches_spark_sliding_window(spark, awkward_dir):
    readings_df = load_readings(spark, awkward_dir)
    rules = Rules(baseline_window=2 * HOUR, baseline_slide=20 * MINUTE)
    result_df = derive.baselines(readings_df, rules)
    windows = readings_df.groupBy(
        "station_id", F.window("observed_at", "2 hours", "20 minutes")
    )
    expected_df = windows.agg(
        F.avg("temperature").alias("t"), F.avg("humidity").alias("h")
    )
    expected_df = expected_df.select("station_id", "t", "h", "window.*").toDF(
        *result_df.columns
    )
    assert_same_table(result_df.toArrow(), expected_df.toArrow())


def test_cards_break_ties_by_station_id_with_nulls_last(spark):
    readings_df = create_df(
        spark,
        [
            make_reading(timestamp_at(0), 20.25, nan, station_id=name)
            for name in (None, "b", "B")
        ],
    )
    cards_df = views.cards(
        derive.minute_averages(readings_df), derive.critical_events(readings_df)
    )
    assert sorted_values(cards_df) == [
        (1, "Hottest station", "20.2°C", "B"),
        (2, "Coldest station", "20.2°C", "B"),
        (3, "Awaiting data", "—", ""),
        (4, "Active alerts", "0", "stations crossing thresholds"),
    ]


def test_local_times_from_string_and_timestamp_ntz_columns(spark):
    naive_time = timestamp_at(0).replace(tzinfo=None)
    local_time = timestamp_at(5.5).replace(tzinfo=None)
    rows = [("2024-01-01T01:00+01:00", naive_time), ("soon", None)]
    times_df = create_df(spark, rows, "text string, timestamp timestamp_ntz")
    result_df = views.with_local_times(
        times_df, "Asia/Kolkata", "text", "timestamp", "absent"
    )
    assert values(result_df.drop("text", "timestamp")) == [
        (local_time, local_time),
        (None, None),
    ]
    assert values(views.timeline(times_df, "Asia/Kolkata"), "timestamp_local") == [
        naive_time
    ]


def test_synthetic_history_is_deterministic_and_in_range(spark):
    rows, same_seed_rows, other_seed_rows = (
        values(synthetic_history(spark, 500, timestamp_at(0), seed=seed))
        for seed in (1, 1, 2)
    )
    assert rows == same_seed_rows != other_seed_rows
    assert rows[-1][3] == timestamp_at(seconds=99.8)
    for station_id, temperature, humidity, *_ in rows:
        low, high = (10, 15) if station_id == "0" else (20, 40)
        assert low <= temperature < high and 35 <= humidity < 75


def test_nan_is_detected_when_parquet_statistics_omit_it(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        readings=[
            make_reading(timestamp_at(0), 20, 50),
            make_reading(timestamp_at(1), nan, nan),
        ],
    )
    readings_df = load_readings(spark, data_dir)
    assert derive.critical_events(readings_df).count() == 1
    assert derive.humidity_attention(readings_df).count() == 1
    assert heat_stress(readings_df).count() == 1
