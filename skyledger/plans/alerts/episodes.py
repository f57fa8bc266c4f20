"""Time series analyses of alerts: episodes, severity transitions and multi-day spells."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.clock import HOUR
from skyledger.operators.sequences import aggregate_runs, with_neighbours
from skyledger.operators.slots import Slots
from skyledger.plans.directory import with_local_time
from skyledger.plans.readings import temperature_series, filter_valid_alerts
from skyledger.rules import STANDARD_RULES, Rules

NORMAL = "Normal"


def alert_episodes(
    readings: DataFrame, rules: Rules = STANDARD_RULES, max_gap: timedelta = 3 * HOUR
) -> DataFrame:
    """Sessionize each station's heat or cold alerts into episodes with a time range and peak.

    An episode ends at a normal observation, a change of alert kind or a gap longer than `max_gap`.
    """
    temperature = F.col("temperature")
    series = temperature_series(readings).withColumns(
        {
            "kind": weather.alert_kind(temperature, rules),
            "low": temperature,
            "high": temperature,
        }
    )
    runs = aggregate_runs(
        series,
        keys=["station_id"],
        order=["observed_at"],
        labels=["kind"],
        measures={"low": F.min, "high": F.max},
        max_gap=max_gap,
        slots=Slots.fitting(readings),
        keep=F.isnotnull("kind"),
    )
    peak = F.when(F.col("kind") == weather.HEAT, F.col("high")).otherwise(F.col("low"))
    return runs.select(
        "station_id",
        "kind",
        "started_at",
        "ended_at",
        F.col("length").alias("observations"),
        peak.alias("peak_temperature"),
    )


def severity_transitions(
    readings: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each station's severity changes, with the previous severity and its start time."""
    severity = F.coalesce(weather.severity("temperature", rules), F.lit(NORMAL))
    series = temperature_series(readings).withColumn("severity", severity)
    keys = ["station_id"]
    order_by = ["observed_at"]
    slots = Slots.fitting(readings)
    is_run_start = ~F.col("severity").eqNullSafe(F.col("previous.severity"))
    run_starts = with_neighbours(
        series, keys, order_by, ["severity"], slots, keep=is_run_start
    )
    run_starts = run_starts.select(series.columns)
    return (
        with_neighbours(run_starts, keys, order_by, ["severity", "observed_at"], slots)
        .filter("previous IS NOT NULL")
        .select(
            "station_id",
            F.col("observed_at").alias("changed_at"),
            "temperature",
            "severity",
            F.col("previous.severity").alias("previous_severity"),
            F.col("previous.observed_at").alias("previous_since"),
        )
    )


def temperature_spells(
    readings: DataFrame,
    stations: DataFrame,
    rules: Rules = STANDARD_RULES,
    min_days: int = 3,
) -> DataFrame:
    """Find heat waves and cold spells: at least `min_days` consecutive local days with an alert."""
    daily_peaks = (
        with_local_time(filter_valid_alerts(readings, rules), stations)
        .groupBy("station_id", "kind", F.col("local_day").alias("day"))
        .agg(weather.peak_temperature("temperature").alias("temperature"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("station_id", "kind").orderBy("day")
    )
    return (
        daily_peaks.withColumn("spell", F.unix_date("day") - row_number)
        .groupBy("station_id", "kind", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("spell_days"),
            weather.peak_temperature("temperature").alias("peak_temperature"),
        )
        .filter(F.col("spell_days") >= min_days)
        .drop("spell")
    )
