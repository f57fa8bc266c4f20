"""Detect sensor faults from each station's own temperature series."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    is_within_interval,
    to_micros,
    micros_between,
)
from skyledger.functions.weather import is_alert
from skyledger.operators.sequences import aggregate_runs, with_neighbours
from skyledger.operators.slots import Slots
from skyledger.plans.readings import OBSERVATION_KEY, temperature_series
from skyledger.rules import STANDARD_RULES, Rules


def detect_spikes(
    readings: DataFrame,
    rules: Rules = STANDARD_RULES,
    threshold_c: float = 10.0,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Find observations more than `threshold_c` above both neighbours or below both.

    Both neighbours must be within `max_gap` of the observation. `false_alert` flags a spike that
    triggers an alert when neither neighbour does.
    """
    current_temp, prev_temp, next_temp = map(
        F.col, ("temperature", "previous.temperature", "next.temperature")
    )
    rise = current_temp - F.greatest(prev_temp, next_temp)
    drop = F.least(prev_temp, next_temp) - current_temp
    is_spike = (
        (F.greatest(rise, drop) > threshold_c)
        & is_within_interval("previous.observed_at", "observed_at", max_gap)
        & is_within_interval("observed_at", "next.observed_at", max_gap)
    )
    spikes = with_neighbours(
        temperature_series(readings),
        keys=["station_id"],
        order=["observed_at"],
        columns=["observed_at", "temperature"],
        slots=Slots.fitting(readings),
        keep=is_spike,
    )
    is_false_alert = (
        is_alert(current_temp, rules)
        & ~is_alert(prev_temp, rules)
        & ~is_alert(next_temp, rules)
    )
    return spikes.select(
        *OBSERVATION_KEY,
        current_temp,
        prev_temp.alias("previous_temperature"),
        next_temp.alias("next_temperature"),
        is_false_alert.alias("false_alert"),
    )


def detect_stuck_sensors(
    readings: DataFrame, min_observations: int = 6, min_duration: timedelta = 12 * HOUR
) -> DataFrame:
    """Find long runs of observations with a constant temperature. Duplicate readings count once."""
    run_length = F.col("length")
    duration_micros = micros_between("started_at", "ended_at")
    runs = aggregate_runs(
        temperature_series(readings),
        keys=["station_id"],
        order=["observed_at"],
        labels=["temperature"],
        slots=Slots.fitting(readings),
        keep=(run_length >= min_observations)
        & (duration_micros >= to_micros(min_duration)),
    )
    observation_count = run_length.alias("observations")
    return runs.select(
        "station_id", "started_at", "ended_at", "temperature", observation_count
    )
