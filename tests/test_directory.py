"""Tests for local time conversion using time zones from the station directory."""

from datetime import timezone
from zoneinfo import ZoneInfo

from skyledger.plans.directory import CONSTANT_ZONES, with_local_time
from tests.rows import timestamp_at, create_df, make_reading, values


def test_local_time_uses_valid_zones_and_falls_back_to_utc(spark):
    valid_zones = [
        "EST",
        "Asia/Kathmandu",
        *(f"Etc/GMT{hours:+d}" for hours in range(-12, 13) if hours),
    ]
    invalid_zones = [
        None,
        "",
        "PST",
        "+05:00",
        "asia/tokyo",
        "SystemV/EST5",
        "Local/Unknown",
    ]
    assert len(valid_zones) > CONSTANT_ZONES
    zone_by_station = {
        str(index): zone for index, zone in enumerate(valid_zones + invalid_zones)
    }

    stations_df = create_df(
        spark, zone_by_station.items(), "station_id string, time_zone string"
    )
    readings_df = create_df(
        spark,
        [
            make_reading(timestamp_at(0.5), station_id=station_id)
            for station_id in (*zone_by_station, "absent")
        ],
    )
    actual = values(
        with_local_time(readings_df, stations_df),
        "station_id",
        "local_day",
        "local_hour",
    )
    assert len(actual) == len(zone_by_station) + 1
    for station_id, day, hour in actual:
        zone = zone_by_station.get(station_id)
        expected = timestamp_at(0.5).astimezone(
            ZoneInfo(zone) if zone in valid_zones else timezone.utc
        )
        assert (day, hour) == (expected.date(), expected.hour)
