"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The Unix epoch is a Thursday, three days after the start of the week.
EPOCH_WEEK_OFFSET = 3 * DAY

# Capture groups: date and time to the minute, seconds with optional fraction, UTC offset.
ISO_DATE_TIME = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
FULL_DATE_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def slot(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def tumbling_window_start(window_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of the tumbling window with the given index."""
    return F.timestamp_seconds(column(window_index) * int(duration.total_seconds()))


def truncate_to_window(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its tumbling window."""
    return tumbling_window_start(slot(timestamp, duration), duration)


def shift(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by DST transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def is_within_interval(
    left: ColumnOrName, right: ColumnOrName, duration: timedelta
) -> Column:
    """Check whether two timestamps are at most `duration` apart, in either order."""
    return F.abs(micros_between(left, right)) <= to_micros(duration)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of day (0 to 23) of a timestamp."""
    return F.pmod(slot(timestamp, HOUR), F.lit(24)).cast("int")


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's UTC week index, counted from the epoch. Weeks start on Monday."""
    return slot(shift(timestamp, EPOCH_WEEK_OFFSET), WEEK)


def week_start(week_index: ColumnOrName) -> Column:
    """Return Monday 00:00 UTC for a week index from `utc_week`."""
    return shift(
        tumbling_window_start(column(week_index).cast("long"), WEEK), -EPOCH_WEEK_OFFSET
    )


def to_local_time(timestamp: ColumnOrName, zone: Column | str) -> Column:
    """Convert a timestamp to wall-clock time in `zone` (an IANA name, as a string or column)."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp, zone))
    return F.timestamp_add("MICROSECOND", local_micros, _local_epoch())


def batch_name(polled_at: ColumnOrName) -> Column:
    """Build a batch name from the UTC poll time, e.g. batch_20241120T081502000123Z."""
    digits = F.translate(to_local_time(polled_at, "UTC").cast("string"), " -:.", "T")
    return F.concat(
        F.lit("batch_"), F.rpad(digits, len("yyyymmddThhmmssffffff"), "0"), F.lit("Z")
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 date-time, defaulting to UTC if it has no offset. Return null if invalid.

    A plain cast would also accept date-only strings, time-only strings and zone names, and would
    interpret a time without an offset in the session time zone.
    """
    text = column(text)
    minute, seconds, offset = (
        F.regexp_extract(text, ISO_DATE_TIME, group) for group in (1, 2, 3)
    )
    with_defaults = F.concat(
        minute,
        F.when(seconds == "", ":00").otherwise(seconds),
        F.when(offset == "", "Z").otherwise(offset),
    )
    normalized = F.when(text.rlike(FULL_DATE_TIME), text).when(
        text.rlike(ISO_DATE_TIME), with_defaults
    )
    return normalized.try_cast("timestamp")


def coerce_to_timestamp(value: ColumnOrName, sql_type: str) -> Column:
    """Coerce a `timestamp`, ISO-8601 `string`, `timestamp_ntz` or `date` to a timestamp.

    Values without a time zone are interpreted as UTC. Any other type returns null.
    """
    if sql_type in ("timestamp_ntz", "date"):
        # `timestamp_diff` would convert via the session time zone, shifting times in DST gaps.
        since_epoch = column(value).cast("timestamp_ntz") - _local_epoch()
        return F.timestamp_seconds(since_epoch.cast("decimal(19, 6)"))
    if sql_type == "string":
        return parse_iso_timestamp(value)
    return column(value) if sql_type == "timestamp" else F.lit(None).cast("timestamp")


def _local_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'")
