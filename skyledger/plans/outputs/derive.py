"""Batch and streaming transformations that derive the four core outputs from observations.

Input is not cleaned: duplicates are counted, null station ids form their own group, and values
are not validated. Only rows without an observation timestamp are dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.clock import slot, tumbling_window_start
from skyledger.operators.grouping import sort_aggregate
from skyledger.operators.sliding import sliding_sums
from skyledger.plans.readings import filter_timestamped
from skyledger.rules import STANDARD_RULES, Rules

# Means cannot be merged, so partial aggregates store sums and counts instead.
TOTAL_COLUMNS = (
    "temperature_sum",
    "temperature_count",
    "humidity_sum",
    "humidity_count",
)
POSITION_COLUMNS = ("latitude", "longitude")


def critical_events(
    observations: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return every heat or cold alert with its severity, reason and heat index."""
    alerts = filter_timestamped(observations).filter(
        weather.is_alert("temperature", rules)
    )
    return alerts.select(
        "station_id",
        "temperature",
        "humidity",
        F.col("observed_at").alias("timestamp"),
        "latitude",
        "longitude",
        weather.severity("temperature", rules).alias("severity"),
        weather.alert_reason("temperature", rules).alias("alert_reason"),
        weather.heat_index("temperature", "humidity").alias("heat_index_c"),
    )


def minute_averages(
    observations: DataFrame, rules: Rules = STANDARD_RULES, **extra_aggs: Column
) -> DataFrame:
    """Compute mean temperature and humidity, position and `reading_count` per station and minute.

    `extra_aggs` maps output column names to additional aggregates computed in the same pass.
    """
    window_duration = rules.average_window
    averages = sort_aggregate(
        filter_timestamped(observations).withColumn(
            "minute", slot("observed_at", window_duration)
        ),
        ["station_id", "minute"],
        *earliest_position_aggs(),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.count("*").alias("reading_count"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return averages.withColumns(
        window_bounds(F.col("minute"), 1, window_duration)
    ).drop("minute")


def humidity_attention(
    observations: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count out-of-range humidity readings per station, with the earliest position among them."""
    out_of_range = filter_timestamped(observations).filter(
        weather.is_humidity_out_of_range("humidity", rules)
    )
    by_station = out_of_range.groupBy("station_id")
    return by_station.agg(
        F.count("*").alias("critical_readings"), *earliest_position_aggs()
    )


def baselines(observations: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute mean temperature and humidity per station and non-empty sliding window."""
    return baselines_from_panes(baseline_panes(observations, rules), rules)


def baseline_panes(observations: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute `TOTAL_COLUMNS` per station and `pane` index. A pane covers one slide interval.

    Spark's sliding `window()` would replicate each reading 168 times; panes aggregate it once.
    """
    pane = slot("observed_at", rules.baseline_slide).alias("pane")
    return (
        filter_timestamped(observations)
        .groupBy("station_id", pane)
        .agg(*sum_and_count_aggs())
    )


def baselines_from_panes(panes: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Aggregate panes into a baseline for every sliding window that contains at least one."""
    panes_per_window = rules.baseline_panes
    window_totals = sliding_sums(
        panes, ["station_id"], "pane", panes_per_window, TOTAL_COLUMNS
    )
    return _as_baselines(window_totals, F.col("pane") - panes_per_window + 1, rules)


def freshest(baseline_rows: DataFrame) -> DataFrame:
    """Return the baseline with the latest `window_start` for each station.

    That window starts at the station's last pane and extends forward, so it contains only that pane.
    """
    value_columns = [name for name in baseline_rows.columns if name != "station_id"]
    latest_aggs = [F.max_by(name, "window_start").alias(name) for name in value_columns]
    return baseline_rows.groupBy("station_id").agg(*latest_aggs)


def compute_latest_baselines(
    observations: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the result of `freshest(baselines(observations))` without building older windows."""
    return freshest(
        _as_baselines(baseline_panes(observations, rules), F.col("pane"), rules)
    )


def sum_and_count_aggs() -> list[Column]:
    """Return the aggregates for `TOTAL_COLUMNS`. Nulls are ignored separately for each measure."""
    return [
        agg_func(measure).alias(f"{measure}_{suffix}")
        for measure in ("temperature", "humidity")
        for agg_func, suffix in ((F.sum, "sum"), (F.count, "count"))
    ]


def mean_from_totals(measure: str) -> Column:
    """Compute mean 'temperature' or 'humidity' from `TOTAL_COLUMNS`; null if the count is zero."""
    return F.try_divide(f"{measure}_sum", f"{measure}_count")


def earliest_position_aggs() -> list[Column]:
    """Return aggregates for the earliest non-null latitude and longitude, chosen independently."""
    return [earliest_non_null(name)[name].alias(name) for name in POSITION_COLUMNS]


def earliest_non_null(column_name: str) -> Column:
    """Return an aggregate for a column's earliest non-null value, as an (`observed_at`, value) struct.

    Ties are broken by the smallest value, so the result does not depend on arrival order.
    """
    return F.min(F.when(F.isnotnull(column_name), F.struct("observed_at", column_name)))


def window_bounds(
    first_slot: Column, num_slots: int, slot_duration: timedelta
) -> dict[str, Column]:
    """Return `window_start` and `window_end` for `num_slots` time slots starting at `first_slot`."""
    return {
        "window_start": tumbling_window_start(first_slot, slot_duration),
        "window_end": tumbling_window_start(first_slot + num_slots, slot_duration),
    }


def _as_baselines(
    window_totals: DataFrame, first_pane: Column, rules: Rules
) -> DataFrame:
    bounds = window_bounds(first_pane, rules.baseline_panes, rules.baseline_slide)
    return window_totals.withColumns(bounds).select(
        "station_id",
        mean_from_totals("temperature").alias("avg_temperature_7d"),
        mean_from_totals("humidity").alias("avg_humidity_7d"),
        *bounds,
    )
