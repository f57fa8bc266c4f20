"""Aggregation over high-cardinality keys with small groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggregates)`, optimised for sort-based aggregation.

    Spark computes aggregates such as the minimum of a struct by sorting on the keys. Sorting is
    fastest when the first key alone distinguishes groups, so a hash of all keys is prepended.
    """
    grouped = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
    return grouped.agg(*aggregates).drop("_hash")
