"""Small synthetic input tables that cover edge cases.

Timestamps fall on a half-hour grid, or one microsecond off it, to test boundaries such as "at most
three hours" both exactly and on either side. Measurements are multiples of 0.25, so sums are exact.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas

# Ten days spanning a month boundary, two Mondays and the end of daylight saving time.
START = datetime(2024, 10, 27, tzinfo=timezone.utc)
HALF_HOURS = 480
TICK = timedelta(microseconds=1)

SCHEMAS = {
    "readings": schemas.READINGS,
    "landed_lines": schemas.LANDED_LINES,
    "poll_responses": schemas.POLL_RESPONSES,
    "pollers": schemas.POLLERS,
    "stations": schemas.STATIONS,
}

# ID, area, time zone, latitude, longitude.
STATIONS = [
    ("XHUB00", "Coast", "America/New_York", 40.5, -74.5),
    ("twin", "Coast", "America/St_Johns", 40.5, -74.5),
    ("Twin", "Coast", "Asia/Kathmandu", 40.5, -74.5),
    ("near", "Coast", "america/new_york", 40.71, -74.23),
    ("chain", "unknown", "+05:00", 41.12, -74.21),
    ("", "", "EST", 41.53, -74.17),
    ("east", "Dateline", "Pacific/Auckland", -16.2, 179.9),
    ("west", "Dateline", "Pacific/Pago_Pago", -16.33, -179.85),
    ("édge", "Dateline", "Local/Unknown", -16.41, 180.0),
    ("pole", None, None, 90.0, 0.0),
    ("ＰOLAR", "Ice", "UTC", 89.8, 135.0),
    ("🧊", "Ice", "UTC", 89.85, -50.0),
    ("swapped", "Coast", "America/Chicago", -120.0, 45.0),
    ("nowhere", "Coast", "America/Chicago", None, nan),
    ("mute", "Coast", "America/Chicago", 40.43, -74.61),
]
UNREGISTERED_STATIONS = [
    (None, None, None, 10.0, 10.0),
    ("xhub00", None, None, -0.1, -0.1),
]

EDGE_CASE_TEMPERATURES = [
    None,
    nan,
    inf,
    -999.0,
    85.0,
    -90.0,
    60.0,
    32.0,
    40.0,
    -12.0,
    -18.0,
    0.0,
    -0.0,
]
EDGE_CASE_HUMIDITIES = [None, nan, -1.0, 109.0, 0.0, -0.0, 100.0, 45.0, 75.0, 40.0]
DELAY_MINUTES = [0] * 12 + [30, 30, 60, 120, 121, 180, 1440, 12000, -30, -120, -1440]

EDGE_CASE_TIMESTAMPS = [
    "2024-11-03T01:30:00-04:00",
    "2024-11-03T11:00:00+05:30",
    "2024-11-03T11:00:00+0530",
    "2024-11-03T05:30:00",
    "2024-11-03T05:30:00.000Z",
    "2024-11-03T05:30:00.123456Z",
    "2024-02-30T00:00:00Z",
    "2024-11-03T25:00:00Z",
    "2024-11-03 05:30:00",
    "2024-11-03T05:30:00 UTC",
    "2024-11-03T05:30:00Z\n",
    "2024-11-03",
    "05:30:00",
    "11/03/2024 05:30",
    "",
    None,
    1730611800,
    True,
]
EDGE_CASE_VALUES = [
    0,
    -13,
    41.5,
    1e3,
    "33.5",
    "-1e1",
    "NaN",
    "1d",
    "warm",
    "",
    None,
    True,
    [55],
    {},
    nan,
]


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write the input tables as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all five input tables, populated with edge cases."""
    rng = random.Random(seed)
    return write_tables(
        folder,
        readings=_make_readings(rng),
        landed_lines=[
            (
                "1/batch.json",
                line_number,
                START + timedelta(days=line_number % 12),
                line,
            )
            for line_number, line in enumerate(_make_lines(), start=1)
        ],
        poll_responses=_make_responses(rng),
        pollers=[
            (1, None, None, "desk@example.invalid"),
            (2, " twin,\ttwin ,, Twin ,\nnear by,ghost", " 22.5\n", " padded agent "),
            (3, " , ,", "60", "agent"),
            (4, "east", "1m", "agent"),
            (5, "west", "NaN", " \t "),
            (6, "pole,XHUB00", "30", None),
            (7, "", "", "agent"),
            (8, "a/b?c,🧊", ".5", "agent"),
        ],
        stations=[
            (station_id, None, *details, None) for station_id, *details in STATIONS
        ],
    )


def _make_readings(rng: random.Random) -> list[tuple]:
    def maybe_choose(choices: list, default, probability: float = 0.06):
        return rng.choice(choices) if rng.random() < probability else default

    rows = []
    for station_id, _, _, latitude, longitude in STATIONS + UNREGISTERED_STATIONS:
        step, baseline = 0, 20.0
        while (
            step := step + rng.choice([1, 1, 1, 2, 2, 2, 3, 4, 6, 7, 14, 16])
        ) < HALF_HOURS:
            baseline = maybe_choose(
                [-20.0, -12.0, 5.0, 20.0, 32.0, 39.0], baseline, 0.1
            )
            is_stuck = station_id == "near" and 100 < step < 220
            for sample_index in range(6 if station_id == "XHUB00" else 1):
                observed_at = START + timedelta(
                    minutes=30 * step, seconds=25 * sample_index
                )
                observed_at += maybe_choose([TICK, -TICK], timedelta(0))
                temperature = baseline + rng.randrange(-6, 7) / 4
                humidity = 80 - temperature + rng.randrange(-20, 21) / 4
                for _ in range(rng.choice([1, 1, 1, 2, 4])):
                    delay = timedelta(minutes=rng.choice(DELAY_MINUTES))
                    row = (
                        station_id,
                        (
                            7.25
                            if is_stuck
                            else maybe_choose(EDGE_CASE_TEMPERATURES, temperature)
                        ),
                        maybe_choose(EDGE_CASE_HUMIDITIES, humidity),
                        maybe_choose([None], observed_at, 0.02),
                        maybe_choose([None, nan, 41.0, 91.0], latitude),
                        maybe_choose([None, nan, -180.0, 180.0], longitude),
                        observed_at + delay + maybe_choose([TICK, -TICK], timedelta(0)),
                        rng.choice([1, 2, 3]),
                    )
                    rows += [row] * maybe_choose([2, 3], 1)

    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    rows += [
        ("reset", 33.0, 80.0, epoch + timedelta(seconds=seconds), 1.0, 1.0, START, 1)
        for seconds in (-3600.5, -30, -0.5, 0, 30)
    ]
    rng.shuffle(rows)
    return rows


def _make_lines() -> list[str]:
    valid_record = {
        "station_id": "XHUB00",
        "temperature": 33.5,
        "humidity": 80.0,
        "timestamp": "2024-11-03T05:30:00+00:00",
        "latitude": 40.5,
        "longitude": None,
    }
    valid_line = json.dumps(valid_record)
    records = [
        *(
            {**valid_record, "timestamp": timestamp}
            for timestamp in EDGE_CASE_TIMESTAMPS
        ),
        *(
            {**valid_record, key: value, "station_id": key}
            for key in ("temperature", "latitude")
            for value in EDGE_CASE_VALUES
        ),
        *(
            {**valid_record, "station_id": station_id}
            for station_id in (None, "", " twin ", "🧊", 17, False)
        ),
        *(
            {key: value for key, value in valid_record.items() if key != omitted_key}
            for omitted_key in valid_record
        ),
        {
            **valid_record,
            "Temperature": 99,
            "wind": {"temperature": -40},
            "note": "} {" * 3000,
        },
        dict(reversed(valid_record.items())),
    ]
    # Deliberately corrupted lines.
    malformed_lines = [
        valid_line[:length] for length in (1, 60, 112, 126, len(valid_line) - 1)
    ]
    malformed_lines += [
        "",
        " ",
        "null",
        "{}",
        "disk full",
        f"[{valid_line}]",
        valid_line + valid_line,
        valid_line + " x",
        valid_line + "}",
    ]
    malformed_lines += [
        valid_line.replace('"', "'"),
        valid_line.replace("80.0", "eighty"),
    ]
    return [
        valid_line,
        valid_line,
        f"\t {valid_line} \r",
        *map(json.dumps, records),
        *malformed_lines,
    ]


def _make_payload(
    temperature=33.5, timestamp="2024-11-03T05:30:00+00:00", **feature_fields
) -> str:
    properties = {
        "timestamp": timestamp,
        "temperature": {"value": temperature},
        "relativeHumidity": {"value": 60},
        "layers": [[1, None], {"a.b": True, "é": "x"}, []],
    }
    return json.dumps({"properties": properties, **feature_fields})


def _make_responses(rng: random.Random) -> list[tuple]:
    valid_body = _make_payload(geometry={"coordinates": [-84.5, 39.0]})
    coordinates = [
        None,
        [],
        [1],
        [1, None],
        [None, "2.5", "x"],
        ["x", 1],
        [1, True],
        [[1], 2],
        "12",
        {},
    ]
    payloads = [
        *(_make_payload(temperature=value) for value in EDGE_CASE_VALUES),
        *(_make_payload(timestamp=timestamp) for timestamp in EDGE_CASE_TIMESTAMPS),
        *(
            _make_payload(geometry=geometry)
            for geometry in (None, {}, [], "point", "", 0)
        ),
        *(_make_payload(geometry={"coordinates": value}) for value in coordinates),
        json.dumps(json.loads(valid_body), indent=2),
        # Deliberately corrupted bodies.
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            "{}",
            "7",
            '"text"',
            "<html></html>",
            '{"properties": null}',
        ),
        *(
            valid_body[:-1],
            valid_body[:40],
            valid_body + "]",
            valid_body + " x",
            f"{valid_body},{valid_body}",
            valid_body + valid_body,
        ),
        valid_body.replace("temperature", "Temperature"),
        *(
            valid_body.replace("33.5", f'33.5, "unitCode": "unit:deg{unit}"')
            for unit in "CF"
        ),
        *(
            valid_body.replace(
                '"layers"', f'"station": "/stations/{station_id}", "layers"'
            )
            for station_id in ("TWIN", "x")
        ),
    ]
    responses = [(200, payload) for payload in payloads]
    responses += [
        (rng.choice([None, 304, 399, 400, 404, 503]), valid_body) for _ in range(200)
    ]
    rng.shuffle(responses)
    return [
        (
            response_id,
            rng.choice([1, 2]),
            START
            + timedelta(
                minutes=20 * rng.randrange(20), microseconds=rng.choice([0, 120])
            ),
            rng.choice(["XHUB00", "twin", "Twin"]),
            status,
            None if status else "no answer",
            payload,
        )
        for response_id, (status, payload) in enumerate(responses)
    ]
