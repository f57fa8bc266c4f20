"""Test helpers for building small DataFrames and collecting results as Python values."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import READINGS

BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from Monday 2024-01-01 00:00 UTC."""
    return BASE_TIME + timedelta(hours=hours, **timedelta_kwargs)


def make_reading(observed_at, temperature=20.0, humidity=50.0, **overrides) -> tuple:
    """Build a reading tuple, defaulting to station A with no ingestion delay."""
    row = {"station_id": "A", "landed_at": observed_at, "poller_id": 1, **overrides}
    row.update(observed_at=observed_at, temperature=temperature, humidity=humidity)
    return tuple(row.get(name) for name in READINGS.names)


def create_df(
    spark: SparkSession, rows, schema: StructType | str = READINGS
) -> DataFrame:
    """Create a DataFrame from tuples, using the readings schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns) -> list:
    """Collect columns (default: all) in row order as tuples, or as scalars for one column."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def sorted_values(df: DataFrame, *columns) -> list:
    """Collect columns like `values`, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return values(selected_df.orderBy(*selected_df.columns))
