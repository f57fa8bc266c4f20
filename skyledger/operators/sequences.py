"""Lag/lead and run aggregation over time series, without sorting a whole key in one task.

Both operators partition a series into time slots and process each slot first. A second stage
merges only the boundary rows across a key's slots, at most two rows per slot. A key's cost in that
stage therefore depends on its slot count, not its row count.

A slot's interior rows are final after the first stage, and pass through the second in their own
window partition (`_lane`). Pass a result filter as `keep` to apply it to them before that shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import is_within_interval
from skyledger.operators.slots import Slots

Merge = Callable[[str], Column]


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slots: Slots = Slots(),
    keep: Column | bool = True,
) -> DataFrame:
    """Add `previous` and `next` structs with `columns` from the adjacent rows of the same key.

    `order` starts with a timestamp and must be unique within a key. At either end of a series
    the corresponding struct is null.
    """
    values = F.struct(*columns)
    neighbours = {"previous": F.lag(values), "next": F.lead(values)}
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(*order)
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(*order)
    is_interior = F.isnotnull("previous") & F.isnotnull("next")
    return (
        df.withColumn("_slot", slots.start(keys, order[0]))
        .withColumns(
            {name: expr.over(slot_window) for name, expr in neighbours.items()}
        )
        .filter(~is_interior | keep)
        .withColumn("_lane", F.when(is_interior, F.col("_slot")))
        .withColumns(
            {
                name: F.coalesce(name, expr.over(merge_window))
                for name, expr in neighbours.items()
            }
        )
        .filter(F.lit(keep))
        .drop("_slot", "_lane")
    )


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    labels: Sequence[str],
    measures: Mapping[str, Merge] | None = None,
    max_gap: timedelta | None = None,
    slots: Slots = Slots(),
    keep: Column | bool = True,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal `labels`.

    `order` starts with a timestamp and must be unique within a key. A gap longer than `max_gap`
    also ends a run. The result has the keys, the labels, `started_at`, `ended_at`, `length` and
    each aggregated measure. Aggregates must also merge their own partial results (sum, min, max).
    """
    agg_fns = {
        "started_at": F.min,
        "ended_at": F.max,
        "length": F.sum,
        **(measures or {}),
    }
    aggregates = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    label = F.struct(*labels)

    def continues_run(window: WindowSpec) -> Column:
        same_label = F.lag(label).over(window).eqNullSafe(label)
        if max_gap is None:
            return same_label
        return same_label & is_within_interval(
            F.lag("ended_at").over(window), "started_at", max_gap
        )

    def assign_run_id(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.count_if(~F.col("_continues")).over(running_window)

    timestamp = F.col(order[0])
    single_row_run = {
        "started_at": timestamp,
        "ended_at": timestamp,
        "length": F.lit(1),
    }
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(*order)
    is_last_in_slot = F.lead(timestamp).over(slot_window).isNull()
    partial_runs = (
        df.withColumns({"_slot": slots.start(keys, order[0]), **single_row_run})
        .withColumns(
            {"_continues": continues_run(slot_window), "_last": is_last_in_slot}
        )
        .withColumn("_piece", assign_run_id(slot_window))
        .groupBy(*keys, "_slot", "_piece", *labels)
        .agg(*aggregates, F.max("_last").alias("_last"))
    )

    is_first_in_slot = F.col("_piece") == 1
    is_interior = ~is_first_in_slot & ~F.col("_last")
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_slot", "_piece")
    return (
        partial_runs.filter(~is_interior | keep)
        .withColumn("_lane", F.when(is_interior, F.col("_slot")))
        .withColumn("_continues", is_first_in_slot & continues_run(merge_window))
        .withColumn("_run", assign_run_id(merge_window))
        .groupBy(*keys, "_lane", "_run", *labels)
        .agg(*aggregates)
        .filter(F.lit(keep))
        .drop("_lane", "_run")
    )
