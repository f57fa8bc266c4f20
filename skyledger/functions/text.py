"""Parsing helpers for user-entered text and loosely typed JSON."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, column, bind_once

DECIMAL_NUMBER = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"

# The lookbehind keeps matching linear on long runs of interior whitespace.
OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"

JSON_SEGMENT_PATTERN = r'[\[\]{}]|(?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+")++'

# Sentinel keys that wrap the input during parsing. They are random so the input cannot forge them.
_OPENS, _CLOSES = (f"m{secrets.token_hex(6)}" for _ in range(2))
_UNLIMITED = str(2**31 - 1)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` strips only spaces."""
    return F.regexp_replace(text, OUTER_WHITE_SPACE, "")


def split_comma_separated(text: ColumnOrName) -> Column:
    """Split on commas into trimmed, non-empty entries, preserving order and duplicates."""
    return F.array_remove(F.transform(F.split(text, ","), trimmed), "")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number. Unlike a cast, return null for 'NaN', '1d' and hexadecimal."""
    text = column(text)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_strict_json(
    text: ColumnOrName, sql_type: str, allow_nan: bool = False, depth: int | None = None
) -> Column:
    """Parse `text` as exactly one JSON value of type `sql_type`, or return null.

    Spark cannot parse JSON nested over 1,000 levels deep or duplicate keys inside a variant.
    If `depth` is set, such input is parsed again with containers below that depth emptied, so
    unused nested fields cannot invalidate the whole record.
    """
    text = column(text)
    value = _parse_with_sentinels(text, sql_type, allow_nan)
    if depth is None:
        return value
    truncated_value = _parse_with_sentinels(
        _truncate_json_depth(text, depth), sql_type, allow_nan
    )
    return F.coalesce(value, F.when(is_valid_json(text, allow_nan), truncated_value))


def is_valid_json(text: ColumnOrName, allow_nan: bool = False) -> Column:
    """Check whether `text` is exactly one JSON value of any type and depth. Never returns null.

    The input is embedded in two fields that the parser skips. Between the sentinels it must be a
    value, optionally followed by more object members; inside an array such members are invalid.
    """
    prefix = f'{{"marks":{{"{_OPENS}":1,"skip":'
    separator = f',"{_CLOSES}":1}},"again":['
    wrapped = F.concat(
        F.lit(prefix), text, F.lit(separator), text, F.lit('],"ended":true}')
    )
    schema = f"marks struct<{_OPENS}: int, {_CLOSES}: int>, ended boolean, fault string"
    options = {**_strict_json_options(allow_nan), "maxNestingDepth": _UNLIMITED}
    expected = F.struct(
        F.struct(F.lit(1), F.lit(1)), F.lit(True), F.lit(None).cast("string")
    )
    return F.from_json(wrapped, schema, options).eqNullSafe(expected)


def json_string(value: ColumnOrName) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    value = column(value)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: ColumnOrName) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null."""
    value = column(value)
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_numeric(value: ColumnOrName) -> Column:
    """Return a variant as a double if it is a JSON number or a decimal string, otherwise null."""
    value = column(value)
    return F.coalesce(json_number(value), parse_decimal(value.try_cast("string")))


def is_json_null_or_missing(value: ColumnOrName) -> Column:
    """Check whether a variant is missing or JSON null."""
    value = column(value)
    return value.isNull() | F.is_variant_null(value)


def _parse_with_sentinels(text: Column, sql_type: str, allow_nan: bool) -> Column:
    """Parse `text` between two sentinel keys, which are adjacent only if it is a single value.

    On its own, `from_json` ignores trailing content and returns partial results for truncated JSON.
    """
    wrapped = F.concat(
        F.lit(f'{{"marks":{{"{_OPENS}":'), text, F.lit(f',"{_CLOSES}":null}}}}')
    )
    schema = f"marks map<string, {sql_type}>, fault string"

    def unwrap(parsed: Column) -> Column:
        sentinels_adjacent = F.map_keys(parsed["marks"]) == F.lit([_OPENS, _CLOSES])
        return F.when(
            sentinels_adjacent & parsed["fault"].isNull(), parsed["marks"][_OPENS]
        )

    return bind_once(
        F.from_json(wrapped, schema, _strict_json_options(allow_nan)), unwrap
    )


def _strict_json_options(allow_nan: bool) -> dict[str, str]:
    return {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
        "columnNameOfCorruptRecord": "fault",
        "maxNumLen": _UNLIMITED,
    }


def _truncate_json_depth(text: Column, depth: int) -> Column:
    """Empty the arrays and objects nested inside `depth` other containers. Expects valid JSON."""

    def make_state(level: Column, output: Column) -> Column:
        return F.struct(level.alias("level"), output.alias("kept"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        level, output = acc["level"], acc["kept"]
        next_level = (
            level
            + segment.isin("{", "[").cast("int")
            - segment.isin("}", "]").cast("int")
        )
        within_depth = F.least(level, next_level) <= depth
        return make_state(
            next_level,
            F.when(within_depth, F.concat(output, segment)).otherwise(output),
        )

    segments = F.regexp_extract_all(text, F.lit(JSON_SEGMENT_PATTERN), 0)
    return F.aggregate(segments, make_state(F.lit(0), F.lit("")), merge_segment)["kept"]
