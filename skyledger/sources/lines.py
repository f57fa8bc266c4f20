"""Parse landed NDJSON lines into typed observations. Malformed lines never fail a job."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import column, with_optimizer_barrier, bind_once
from skyledger.functions.clock import parse_iso_timestamp
from skyledger.functions.text import json_number, json_string, parse_strict_json
from skyledger.schemas import DOUBLE, LANDED_RECORD

NUMERIC_FIELDS = [field.name for field in LANDED_RECORD if field.dataType == DOUBLE]

# Matches the start of a serialized non-string JSON value.
NON_STRING_START = r"\A([-\d\[{]|true|false|\"?-?(NaN|Infinity))"


def parse_lines(
    lines: DataFrame, text_col: str = "value", text_ids_only: bool = False
) -> DataFrame:
    """Parse NDJSON lines into observations using the six-field `LANDED_RECORD` schema.

    `timestamp` is parsed into `observed_at`, and other input columns are preserved. A line is
    dropped unless it is a single complete JSON object with an ISO-8601 timestamp. A measurement or
    coordinate that is not a JSON number becomes null, and the rest of the record is kept. A
    non-string station id is read as its JSON text, or as null if `text_ids_only` is set.
    """
    passthrough_cols = [name for name in lines.columns if name != text_col]
    # Nearly all lines are well typed and parse in one pass. The rest fall back to per-field checks,
    # as do lines with NaN or infinity, which the fast path also accepts as quoted strings.
    fast_parse = parse_strict_json(
        text_col, LANDED_RECORD.simpleString(), allow_nan=True
    )
    parsed = F.col("record")
    is_valid = F.greatest(*(F.abs(parsed[name]) for name in NUMERIC_FIELDS)) < math.inf
    if text_ids_only:
        is_valid &= ~parsed["station_id"].rlike(NON_STRING_START)
    record = F.when(is_valid, parsed).otherwise(
        _parse_type_checked_record(text_col, text_ids_only)
    )
    return (
        lines.withColumn("record", with_optimizer_barrier(fast_parse))
        .withColumn("record", with_optimizer_barrier(record))
        .select("record.*", *passthrough_cols)
        .withColumn(
            "timestamp", with_optimizer_barrier(parse_iso_timestamp("timestamp"))
        )
        .withColumnRenamed("timestamp", "observed_at")
        .filter("observed_at IS NOT NULL")
    )


def with_raw_timestamp(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Keep complete JSON objects and add their unparsed `timestamp` (null if not a string)."""
    record = parse_strict_json(
        text_col, "struct<timestamp: variant>", allow_nan=True, depth=1
    )
    valid_lines = lines.withColumn("timestamp", with_optimizer_barrier(record)).dropna(
        subset="timestamp"
    )
    return valid_lines.withColumn("timestamp", json_string("timestamp.timestamp"))


def _parse_type_checked_record(text_col: str, text_ids_only: bool) -> Column:
    """Parse a record, setting mistyped values to null. Variants preserve each value's JSON type."""
    parsers = dict.fromkeys(NUMERIC_FIELDS, json_number)
    names = LANDED_RECORD.names
    variant_fields = (
        [*NUMERIC_FIELDS, "station_id"] if text_ids_only else NUMERIC_FIELDS
    )
    fields_ddl = ", ".join(
        f"{name}: {'variant' if name in variant_fields else 'string'}" for name in names
    )

    def restore_nested_id(station_id: Column) -> Column:
        """Recover the full JSON text of an object or array id emptied by the depth limit."""
        full_id = parse_strict_json(
            text_col, "struct<station_id: string>", allow_nan=True
        )["station_id"]
        return F.coalesce(F.when(station_id.isin("{}", "[]"), full_id), station_id)

    parsers["station_id"] = json_string if text_ids_only else restore_nested_id

    def parse_fields(record: Column) -> Column:
        return F.struct(
            *(parsers.get(name, column)(record[name]).alias(name) for name in names)
        )

    return bind_once(
        parse_strict_json(text_col, f"struct<{fields_ddl}>", allow_nan=True, depth=1),
        parse_fields,
    )
