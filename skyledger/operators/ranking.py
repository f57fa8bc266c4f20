"""Exact ranks and percentiles of groups that are too large to sort in one task.

The caller supplies a `band`: a coarse, order-preserving bucketing of the sort value, such as the
hour of a timestamp. Rows are sorted only within a band. Each band's offset is a prefix sum of the
band totals, which take one row per band regardless of the input size.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import mark_non_nullable
from skyledger.operators.joins import lookup_join
from skyledger.storage.workspace import materialize


def with_rows_before(
    df: DataFrame, keys: Sequence[str], order: Column, band: Column, weight: Column
) -> DataFrame:
    """Add `rows_before`, the total `weight` of the preceding rows with the same key.

    `order` must be unique within a key.
    """
    banded = df.withColumns({"_band": mark_non_nullable(band), "_weight": weight})
    band_offsets = _band_totals(banded, keys).select(*keys, "_band", "_before_band")
    row_offset = F.col("_before_band") + _sum_before("_weight", [*keys, "_band"], order)
    return (
        banded.join(band_offsets, [*keys, "_band"])
        .withColumn("rows_before", row_offset)
        .drop("_band", "_weight", "_before_band")
    )


def with_sort_position(df: DataFrame, sort_key: Column, band_width: int) -> DataFrame:
    """Prepend a `sort_position` column: 1 plus the number of rows with a smaller `sort_key`.

    The key must be a non-null integer. Tied rows are counted, never sorted.
    """
    keyed = df.withColumn("_key", mark_non_nullable(sort_key))
    key = F.col("_key")
    key_counts = keyed.groupBy("_key").count()
    positions = with_rows_before(
        key_counts, [], key, F.floor(key / band_width), F.col("count")
    )
    positions = positions.select(
        "_key", (F.col("rows_before") + 1).alias("sort_position")
    )
    ranked = lookup_join(keyed, materialize(positions, "sort-positions"), ["_key"])
    return ranked.select("sort_position", *df.columns)


def values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    band: Column,
    ranks: Mapping[str, Callable[[Column], Column]],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each key's values at the given ascending ranks, one column per entry of `ranks`.

    `counts` has the non-null keys, `value_col` and its `count`. Each rank is a function from the
    group size to a 1-based position. Only bands containing a requested rank are sorted.
    Each expression in `sums` is also summed over the whole group.
    """
    sums = sums or {}
    banded = counts.withColumns(
        {"_band": mark_non_nullable(band), "_weight": F.col("count"), **sums}
    )
    group_window = Window.partitionBy(*keys)
    target_bands = (
        _band_totals(banded, keys, *sums)
        .withColumns(
            {
                "_size": F.sum("_in_band").over(group_window),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
        .withColumns({name: rank_fn(F.col("_size")) for name, rank_fn in ranks.items()})
        .filter(
            reduce(
                or_,
                (_contains_rank("_before_band", "_in_band", name) for name in ranks),
            )
        )
    )
    row_offset = F.col("_before_band") + _sum_before(
        "_weight", [*keys, "_band"], F.col(value_col)
    )
    rank_values = {
        name: F.when(_contains_rank("_before", "_weight", name), F.col(value_col))
        for name in ranks
    }
    return (
        banded.drop(*sums)
        .join(target_bands, [*keys, "_band"])
        .withColumn("_before", row_offset)
        .withColumns(rank_values)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in (*ranks, *sums)))
    )


def _band_totals(banded: DataFrame, keys: Sequence[str], *sum_cols: str) -> DataFrame:
    totals = banded.groupBy(*keys, "_band").agg(
        F.sum("_weight").alias("_in_band"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    return totals.withColumn(
        "_before_band", _sum_before("_in_band", keys, F.col("_band"))
    )


def _sum_before(weight_col: str, keys: Sequence[str], order: Column) -> Column:
    running_window = Window.partitionBy(*keys).orderBy(order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(weight_col).over(running_window) - F.col(weight_col)


def _contains_rank(offset_col: str, size_col: str, rank_col: str) -> Column:
    return F.expr(f"{rank_col} BETWEEN {offset_col} + 1 AND {offset_col} + {size_col}")
