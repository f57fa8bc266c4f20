"""Schemas for the input tables, the landed files and the four output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LOCAL_TIME = TimestampNTZType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


READINGS = columns(
    station_id=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    observed_at=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    landed_at=TIMESTAMP,
    poller_id=LONG,
)
LANDED_LINES = columns(
    file_name=STRING, line_no=LONG, landed_at=TIMESTAMP, line_text=STRING
)
POLL_RESPONSES = columns(
    response_id=LONG,
    poller_id=LONG,
    polled_at=TIMESTAMP,
    station_id=STRING,
    http_status=INT,
    fetch_error=STRING,
    payload=STRING,
)
POLLERS = columns(
    poller_id=LONG, station_list=STRING, poll_seconds=STRING, user_agent=STRING
)
STATIONS = columns(
    station_id=STRING,
    station_name=STRING,
    area=STRING,
    time_zone=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation_m=DOUBLE,
)

# One line of a landed NDJSON file.
LANDED_RECORD = columns(
    station_id=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    timestamp=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

ALERTS = columns(
    station_id=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    timestamp=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    severity=STRING,
    alert_reason=STRING,
    heat_index_c=DOUBLE,
)
MINUTE_AVERAGES = columns(
    station_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    avg_temperature=DOUBLE,
    avg_humidity=DOUBLE,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
)
HUMIDITY_ATTENTION = columns(
    station_id=STRING, critical_readings=LONG, latitude=DOUBLE, longitude=DOUBLE
)
BASELINES = columns(
    station_id=STRING,
    avg_temperature_7d=DOUBLE,
    avg_humidity_7d=DOUBLE,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
)
