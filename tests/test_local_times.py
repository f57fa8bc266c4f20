"""Test that local time conversion is independent of column type and session time zone."""

from datetime import date, datetime, timezone

import pytest

from skyledger.plans.dashboard.views import with_local_times
from skyledger.sources.lines import with_raw_timestamp
from tests.rows import create_df, values

TIME_ZONE = "America/New_York"


@pytest.mark.parametrize(
    "utc, local",
    [
        (datetime(2024, 11, 3, 5, 30, 0, 1), datetime(2024, 11, 3, 1, 30, 0, 1)),
        (datetime(2024, 11, 3, 6, 30), datetime(2024, 11, 3, 1, 30)),
        # 02:30 on this date falls in the session time zone's DST gap.
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 9, 21, 30)),
        (
            datetime(9999, 12, 31, 23, 59, 59, 999999),
            datetime(9999, 12, 31, 18, 59, 59, 999999),
        ),
    ],
)
def test_string_timestamp_and_ntz_columns_yield_same_local_time(spark, utc, local):
    row = (utc.isoformat(), utc.replace(tzinfo=timezone.utc), utc)
    input_df = create_df(
        spark, [row], "text string, instant timestamp, zoneless timestamp_ntz"
    )
    result_df = with_local_times(input_df, TIME_ZONE, *input_df.columns, "absent").drop(
        *input_df.columns
    )
    assert values(result_df) == [(local, local, local)]


def test_date_is_treated_as_utc_midnight_and_unsupported_types_yield_null(spark):
    input_df = create_df(
        spark, [(date(2024, 1, 2), 7, True)], "day date, number long, flag boolean"
    )
    result_df = with_local_times(input_df, TIME_ZONE, *input_df.columns).drop(
        *input_df.columns
    )
    assert values(result_df) == [(datetime(2024, 1, 1, 19), None, None)]


def test_keeps_well_formed_objects_regardless_of_timestamp(spark):
    # Synthetic JSON lines, some intentionally malformed.
    object_lines = [
        "{}",
        '{"timestamp": NaN}',
        '{"timestamp": {"a": 1, "a": 2}}',
        '{"Timestamp": "x"}',
    ]
    invalid_lines = [
        "",
        '""',
        "null",
        "[]",
        '[{"timestamp": "x"}]',
        '{"timestamp": "x"} 1',
        '{"a": 1',
    ]
    lines = ['{"timestamp": " soon", "humidity": NaN}', *object_lines, *invalid_lines]
    lines_df = create_df(spark, [(line,) for line in lines], "value string")
    assert values(with_raw_timestamp(lines_df), "timestamp") == [
        " soon",
        None,
        None,
        None,
        None,
    ]
