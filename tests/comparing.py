"""Compare Spark results with DuckDB or pandas reference results from the same Parquet tables."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = ("readings", "landed_lines", "poll_responses", "pollers", "stations")


def load_keyed_readings(data_dir: str) -> pd.DataFrame:
    """Load readings with a non-null `station_id` and `observed_at`, adding `area` and `utc_day`."""
    readings = pd.read_parquet(f"{data_dir}/readings.parquet")
    readings = readings.dropna(subset=["station_id", "observed_at"])
    area_by_station = pd.read_parquet(f"{data_dir}/stations.parquet").set_index(
        "station_id"
    )["area"]
    area = readings["station_id"].map(area_by_station).fillna("unknown")
    return readings.assign(area=area, utc_day=readings["observed_at"].dt.date)


def load_valid_readings(data_dir: str) -> pd.DataFrame:
    """Load readings with non-null keys and a temperature in the valid range."""
    return load_keyed_readings(data_dir).query("-90 <= temperature <= 60")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            # Copy the table in: Parquet statistics omit NaN, so predicate pushdown could skip rows.
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query's output."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order, within a floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_rows(actual.cast(expected.schema))
    expected = _sort_rows(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"list of {kind.value_type}"
    return "instant" if getattr(kind, "tz", None) else str(kind)


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by the non-float columns first, so that rounding errors cannot change the order."""
    exact_keys, rounded_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            rounded_keys[name] = pc.round(pc.multiply(column, np.pi), 6)
        elif not pa.types.is_list(column.type):
            exact_keys[name] = column
    keys = pa.table({**exact_keys, **rounded_keys})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
