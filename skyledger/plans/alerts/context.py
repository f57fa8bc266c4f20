"""Evaluate readings beyond fixed thresholds, using rolling weekly baselines and the heat index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import mark_non_nullable, weather
from skyledger.functions.clock import slot
from skyledger.operators.joins import skew_join
from skyledger.operators.sliding import trailing_aggregates
from skyledger.plans.outputs.derive import (
    TOTAL_COLUMNS,
    mean_from_totals,
    sum_and_count_aggs,
)
from skyledger.plans.readings import (
    OBSERVATION_KEY,
    distinct_temperatures,
    filter_timestamped,
    filter_valid_temperatures,
)
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.storage.workspace import materialize_sized

PANE = ["station_id", "pane"]


def heat_stress(readings: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute the heat index of warm, humid readings and flag heat stress that raises no alert."""
    heat_index = weather.heat_index("temperature", "humidity").alias("heat_index_c")
    is_missed = (F.col("temperature") < rules.heat_c) & (
        F.col("heat_index_c") >= rules.heat_c
    )
    return (
        filter_timestamped(readings)
        .filter(weather.has_heat_index("temperature", "humidity"))
        .select(*OBSERVATION_KEY, "temperature", "humidity", heat_index)
        .withColumn("missed_by_alert", is_missed)
    )


def alerts_vs_prior_week(
    readings: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare each alert with its station's baseline for the preceding week.

    The baseline ends at the start of the alert's hour, so later readings never change its row.
    """
    pane = slot("observed_at", rules.baseline_slide)
    valid_readings = filter_valid_temperatures(readings).withColumn("pane", pane)
    is_alert = weather.is_alert("temperature", rules)
    humidity = weather.plausible_humidity("humidity")
    pane_totals = (
        valid_readings.withColumn("humidity", humidity)
        .groupBy(*PANE)
        .agg(*sum_and_count_aggs(), F.bool_or(is_alert).alias("alerted"))
        .withColumn(
            "needed", F.bool_or("alerted").over(Window.partitionBy("station_id"))
        )
        .filter("needed")
    )
    weekly_totals = trailing_aggregates(
        pane_totals,
        ["station_id"],
        "pane",
        rules.baseline_panes,
        sums=TOTAL_COLUMNS,
        include_current=False,
    )
    baseline_temperature, baseline_humidity = map(
        mean_from_totals, ("temperature", "humidity")
    )
    compared_alerts = skew_join(
        valid_readings.filter(is_alert), weekly_totals, PANE
    ).select(
        *OBSERVATION_KEY,
        "temperature",
        "humidity",
        F.zeroifnull("temperature_count").alias("baseline_readings"),
        baseline_temperature.alias("avg_temperature_7d"),
        baseline_humidity.alias("avg_humidity_7d"),
        (F.col("temperature") - baseline_temperature).alias("temp_vs_7d"),
        (humidity - baseline_humidity).alias("humidity_vs_7d"),
    )
    return materialize_sized(compared_alerts, readings, "compared-alerts")


def baseline_anomalies(
    readings: DataFrame,
    rules: Rules = STANDARD_RULES,
    min_readings: int = 48,
    max_z: float = 3.0,
) -> DataFrame:
    """Return distinct readings whose absolute z-score exceeds `max_z`.

    The baseline is the station's trailing week, ending at the start of the reading's hour.
    """
    temperature = F.col("temperature")
    pane = mark_non_nullable(slot("observed_at", rules.baseline_slide))
    deduplicated = distinct_temperatures(readings).withColumn("pane", pane)
    weekly_stats = _weekly_rolling_stats(deduplicated, rules.baseline_panes)
    joined = deduplicated.join(
        weekly_stats.filter(F.col("baseline_readings") >= min_readings), PANE
    )
    z_score = F.try_divide(temperature - F.col("baseline_mean"), "baseline_stddev")
    anomalies = (
        joined.withColumn("z_score", z_score)
        .filter(F.abs("z_score") > max_z)
        .drop("pane")
    )
    return materialize_sized(anomalies, readings, "anomalies")


def _weekly_rolling_stats(readings: DataFrame, width: int) -> DataFrame:
    """Compute count, mean and sample standard deviation over the `width` panes before each pane.

    Windows with no temperature variation are dropped.
    """
    count = F.col("count")
    mean = F.col("mean")
    shift = F.col("pivot")
    pane_stats = readings.groupBy(*PANE).agg(
        F.count("*").alias("count"),
        F.avg("temperature").alias("mean"),
        F.var_pop("temperature").alias("variance"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
    )
    # Center values on the station's approximate mean before squaring, for numerical stability.
    station_mean = F.round(F.avg("mean").over(Window.partitionBy("station_id")))
    moments = pane_stats.withColumn("pivot", station_mean).withColumns(
        {
            "offsets": count * (mean - shift),
            "squares": count * (F.col("variance") + (mean - shift) ** 2),
        }
    )
    weekly_moments = trailing_aggregates(
        moments,
        ["station_id", "pivot"],
        "pane",
        width,
        sums=["count", "offsets", "squares"],
        minima=["low"],
        maxima=["high"],
        include_current=False,
    )
    # Guard against rounding error: the min and max alone add at least this to the sum of squares.
    lower_bound = (F.col("high") - F.col("low")) ** 2 / 2
    sum_of_squares = F.greatest(
        F.col("squares") - F.col("offsets") ** 2 / count, lower_bound
    )
    return weekly_moments.filter("low < high").select(
        *PANE,
        count.alias("baseline_readings"),
        (shift + F.col("offsets") / count).alias("baseline_mean"),
        F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("baseline_stddev"),
    )
