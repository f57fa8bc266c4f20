"""Boundary and edge case tests for column expressions."""

from datetime import date, datetime, timedelta, timezone
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from skyledger import Rules
from skyledger.functions import clock, display, geo, text, weather
from tests.rows import timestamp_at, create_df, values


def evaluate_expression(spark, expression, input_type: str, inputs) -> list:
    return values(
        create_df(spark, [(value,) for value in inputs], f"x {input_type}"), expression
    )


def check(spark, expression, input_type: str, expected: dict) -> None:
    assert (
        dict(
            zip(expected, evaluate_expression(spark, expression, input_type, expected))
        )
        == expected
    )


def test_severity_thresholds_are_inclusive(spark):
    expected = {
        nan: "Excessive Heat",
        40.0: "Excessive Heat",
        39.75: "Heat Advisory",
        32.0: "Heat Advisory",
        31.75: None,
        -11.75: None,
        -12.0: "Wind Chill Alert",
        -17.75: "Wind Chill Alert",
        -18.0: "Extreme Cold Warning",
        None: None,
    }
    check(spark, weather.severity("x"), "double", expected)


def test_alert_reason_includes_configured_thresholds(spark):
    reason = weather.alert_reason("x", Rules(heat_c=29.5, cold_c=0))
    expected = {
        30: "Heat advisory threshold (≥29.5°C)",
        0: "Wind chill threshold (≤0°C)",
        1: None,
    }
    check(spark, reason, "double", expected)


def test_humidity_range_is_inclusive(spark):
    expected = {
        44.75: True,
        45.0: False,
        75.0: False,
        75.25: True,
        nan: True,
        None: None,
    }
    check(spark, weather.is_humidity_out_of_range("x"), "double", expected)


def test_heat_index(spark):
    expected = {
        (40, 75): 77.029826,
        (32, 70): 40.409284,
        (30, 80): 37.667048,
        (27, 40): 26.863179,
        (26.75, 90): None,
        (39.75, 39): None,
        (32, None): None,
    }
    actual = values(
        create_df(spark, expected, "t double, h double"), weather.heat_index("t", "h")
    )
    assert actual == pytest.approx(list(expected.values()), abs=1e-6)


@pytest.mark.parametrize(
    "changes",
    [
        {"heat_c": 45},
        {"dry_percent": 80},
        {"baseline_slide": timedelta(hours=5)},
        {"average_window": timedelta(0)},
    ],
)
def test_rejects_inconsistent_rules(changes):
    with pytest.raises(ValueError):
        Rules(**changes)


def test_parse_iso_timestamp_accepts_only_iso_datetimes(spark):
    expected = {
        "2024-01-01T12:00:00Z": timestamp_at(12),
        "2024-01-01T12:00:00": timestamp_at(12),
        "2024-01-01T12:00Z": timestamp_at(12),
        "2024-01-01T08:00:00-04:00": timestamp_at(12),
        "2024-01-01T17:30:00+0530": timestamp_at(12),
        "2024-01-01T12:00:00.25+00": timestamp_at(12, seconds=0.25),
        "2024-02-30T12:00:00Z": None,
        "2024-01-01 12:00:00": None,
        "2024-01-01": None,
        "now": None,
    }
    check(spark, clock.parse_iso_timestamp("x"), "string", expected)


def test_local_time_repeats_when_dst_ends(spark):
    timestamps = [
        datetime(2024, 11, 3, hour, 30, tzinfo=timezone.utc) for hour in (5, 6)
    ]
    actual = evaluate_expression(
        spark, clock.to_local_time("x", "America/New_York"), "timestamp", timestamps
    )
    assert actual == [datetime(2024, 11, 3, 1, 30)] * 2


def test_days_and_weeks_start_at_utc_midnight(spark):
    timestamps = [
        timestamp_at(microseconds=-1),
        timestamp_at(0),
        timestamp_at(days=7, microseconds=-1),
    ]
    days = evaluate_expression(spark, clock.utc_day("x"), "timestamp", timestamps)
    weeks = evaluate_expression(
        spark, clock.week_start(clock.utc_week("x")), "timestamp", timestamps
    )
    assert days == [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 7)]
    assert weeks == [timestamp_at(days=-7), timestamp_at(0), timestamp_at(0)]


def test_batch_name_preserves_microsecond_precision(spark):
    expected = {
        timestamp_at(8, microseconds=120): "batch_20240101T080000000120Z",
        timestamp_at(0): "batch_20240101T000000000000Z",
    }
    check(spark, clock.batch_name("x"), "timestamp", expected)


def test_split_comma_separated_trims_unicode_whitespace_and_keeps_duplicates(spark):
    expected = {"a, a\t, ,\n b c ,": ["a", "a", "b c"], "": [], None: None}
    check(spark, text.split_comma_separated("x"), "string", expected)


def test_parse_decimal_is_stricter_than_cast(spark):
    expected = {
        "-1.5": -1.5,
        ".5": 0.5,
        "2e1": 20.0,
        "1d": None,
        "NaN": None,
        "0x1p3": None,
    }
    check(spark, text.parse_decimal("x"), "string", expected)


def test_format_with_unit_rounds_exact_value_half_to_even(spark):
    numbers = [step / 100 for step in range(-300, 300)] + [20.25, 12345.75]
    check(
        spark,
        display.format_with_unit("x", "%"),
        "double",
        {x: f"{x:.1f}%" for x in numbers},
    )


def test_color_scale(spark):
    expected = {
        -30.0: [0, 90, 255, 220],
        12.5: [127, 90, 128, 220],
        45.0: [255, 90, 0, 220],
        inf: [255, 90, 0, 220],
        nan: None,
        None: None,
    }
    check(
        spark, display.fill_color(display.clamp_to_color_scale("x")), "double", expected
    )


def test_distance_across_antimeridian(spark):
    distance = geo.distance_km(F.lit(0), F.lit(179.5), F.lit(0), "x")
    assert evaluate_expression(
        spark, distance, "double", [-179.5, 179.5]
    ) == pytest.approx([111.194927, 0])
