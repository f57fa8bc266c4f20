"""Fuzz tests comparing payload validation and line parsing with Python's JSON parser.

Inputs are synthetic, generated by randomly corrupting valid JSON documents.
"""

import json
import random
import re
from datetime import datetime, timezone

import pytest

from skyledger.plans.ingest import census
from skyledger.plans.ingest.responses import validate_responses
from skyledger.sources.lines import parse_lines
from tests.rows import timestamp_at, create_df, sorted_values

TIMESTAMP_TEXT = "2024-11-03T05:30:00Z"
LINE_TEMPLATE = (
    '{"station_id": "A", "temperature": -3.5, "note": {"a": [1, "x"]}, "humidity": 60, '
    '"timestamp": @, "latitude": null, "longitude": 7e0}'
)
PAYLOAD_TEMPLATE = (
    '{"geometry": {"coordinates": [-84.5, 39]}, "more": [true, {"a": "b"}], "properties": '
    '{"timestamp": @, "temperature": {"value": 3.5}, "relativeHumidity": {"value": "60"}}}'
)
JSON_FRAGMENTS = [
    *"{}[],:\"\\' \t\x01-+.0eé/",
    "null",
    "NaN",
    "true",
    '""',
    "{}",
    "[]",
    '"NaN"',
    "\\u00e9",
]
# Suffixes that could close and reopen any JSON wrapper the parser adds around its input.
INJECTION_FRAGMENTS = [
    *('],"more":[1', '],"items":[1', ',"more":1', ",1", "]}", "}}", '},"more":{"a":1'),
    *('},"marks":{"a":1', ',"a":null},"b":{"c":1', '],"ended":true}', '},"again":[1'),
]
# Valid JSON that Spark's parsers reject: duplicate keys, deep nesting and very long numbers.
PATHOLOGICAL_JSON = [
    '{"a":1,"a":"]\\"}"}',
    "[" * 1_100 + "]" * 1_100,
    "[" * 20_000 + "]" * 20_000,
]
PATHOLOGICAL_JSON += [f"[{'7' * 2_000}]"]
MEASUREMENT_FIELDS = ("temperature", "humidity", "latitude", "longitude")


def generate_corrupted_variants(template: str, count: int = 6000) -> list[str]:
    rng = random.Random(3)
    variants = set()
    while len(variants) < count:
        tokens = re.findall(r'"[^"]*"|[\w.]+|\S', template)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(tokens) + 1)
            num_removed = rng.choice([0, 1, 1, 1, 3, 5, 9])
            tokens[position : position + num_removed] = rng.choices(
                JSON_FRAGMENTS + tokens, k=rng.choice([0, 1, 1])
            )
        variants.add("".join(tokens).replace("@", f'"{TIMESTAMP_TEXT}"'))
    return sorted(variants)


def reduce_nesting(text: str) -> str:
    """Reduce array nesting to stay within the depth limit of Python's JSON parser."""
    return text.replace("[" * 19_900 + "]" * 19_900, "").replace(
        "[" * 1_000 + "]" * 1_000, ""
    )


def refuse(constant: str) -> None:
    raise ValueError(constant)


def get_nested_value(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def is_numeric(value) -> bool:
    return isinstance(value, float) or (isinstance(value, str) and value.isdigit())


def expected_reason(payload: str) -> str | None:
    try:
        feature = json.loads(
            reduce_nesting(payload), parse_int=float, parse_constant=refuse
        )
    except ValueError:
        return "fetch_failed"
    geometry = get_nested_value(feature, "geometry")
    geometry = {} if geometry is None else geometry
    coordinates = (
        geometry.get("coordinates", []) if isinstance(geometry, dict) else None
    )
    is_valid = (
        is_numeric(get_nested_value(feature, "properties", "temperature", "value"))
        and is_numeric(
            get_nested_value(feature, "properties", "relativeHumidity", "value")
        )
        and get_nested_value(feature, "properties", "timestamp") is not None
        and isinstance(coordinates, list)
        and all(value is None or is_numeric(value) for value in coordinates[:2])
    )
    return None if is_valid else "invalid_fields"


def test_payload_validation_matches_reference_parser(spark):
    valid_payload = PAYLOAD_TEMPLATE.replace("@", f'"{TIMESTAMP_TEXT}"')
    payloads = generate_corrupted_variants(PAYLOAD_TEMPLATE) + [
        valid_payload + suffix for suffix in INJECTION_FRAGMENTS
    ]
    for value in PATHOLOGICAL_JSON:
        payloads += [valid_payload.replace(old, value) for old in ("true", "3.5", "39")]
        payloads += [valid_payload.replace("39", f"39, {value}"), value, value[:-1]]
    responses_df = create_df(
        spark,
        [(200, payload) for payload in payloads],
        "http_status int, payload string",
    )
    actual = sorted_values(validate_responses(responses_df), "payload", "reason")
    assert len(actual) == len(payloads)
    assert [row for row in actual if row[1] != expected_reason(row[0])] == []


def test_parse_lines_keeps_valid_records_and_their_measurements(spark):
    valid_line = LINE_TEMPLATE.replace("@", f'"{TIMESTAMP_TEXT}"')
    lines = generate_corrupted_variants(LINE_TEMPLATE) + [
        valid_line + suffix for suffix in INJECTION_FRAGMENTS
    ]
    expected = {}
    lines += [
        valid_line.replace(old, value)
        for old in ("60", '"x"')
        for value in PATHOLOGICAL_JSON
    ]
    for line in lines:
        try:
            record = json.loads(reduce_nesting(line), parse_int=float)
        except ValueError:
            continue
        if get_nested_value(record, "timestamp") == TIMESTAMP_TEXT:
            measurements = [
                x if isinstance(x, float) else None
                for x in map(record.get, MEASUREMENT_FIELDS)
            ]
            expected[line] = pytest.approx(measurements, nan_ok=True)

    parsed_df = parse_lines(
        create_df(spark, zip(lines, lines), "value string, line string")
    )
    actual = {
        line: measurements
        for line, *measurements in sorted_values(parsed_df, "line", *MEASUREMENT_FIELDS)
    }
    assert actual.keys() ^ expected.keys() == set()
    assert actual == expected
    assert set(sorted_values(parsed_df, "observed_at")) == {
        datetime(2024, 11, 3, 5, 30, tzinfo=timezone.utc)
    }


def test_object_station_id_is_preserved_when_another_field_has_duplicate_keys(spark):
    line = f'{{"station_id":{{"a":[1]}},"humidity":{{"a":1,"a":2}},"timestamp":"{TIMESTAMP_TEXT}"}}'
    parsed_df = parse_lines(create_df(spark, [(line,)], "value string"))
    assert sorted_values(parsed_df, "station_id", "humidity") == [('{"a":[1]}', None)]


def test_field_profiling_handles_deep_nesting_and_uses_last_duplicate_key(spark):
    depths = [census.MAX_VARIANT_DEPTH, census.MAX_VARIANT_DEPTH + 1, 2_500]
    payloads = ["[" * depth + "]" * depth for depth in depths]
    payloads += ['{"a":{"gone":1},"a":[true,null,"]",-1e3,2]}'] * 2 + [
        '{"a":1}],"more":[1'
    ]
    schema = "http_status int, polled_at timestamp, payload string"
    profile_df = census.profile_payload_fields(
        create_df(spark, [(200, timestamp_at(0), body) for body in payloads], schema)
    )
    array_path_counts = {
        "$" + "[]" * level: sum(level < depth for depth in depths)
        for level in range(2_500)
    }
    assert sorted_values(profile_df.drop("first_polled_at")) == sorted(
        [
            *(
                (path, "array", count, count)
                for path, count in array_path_counts.items()
            ),
            *(
                ("$.a[]", json_type, 2, 2)
                for json_type in ("boolean", "null", "string")
            ),
            *(("$.a[]", "number", 4, 2), ("$.a", "array", 2, 2), ("$", "object", 2, 2)),
        ]
    )
