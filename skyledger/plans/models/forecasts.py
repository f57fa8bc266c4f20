"""Forecasts based on each station's history. Features use only earlier hours or days."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, tumbling_window_start, utc_day
from skyledger.functions.weather import is_alert
from skyledger.plans.models.training import (
    TRAINING_CUTOFF,
    ScoringResult,
    clip,
    fit_least_squares,
    score,
)
from skyledger.plans.readings import hourly_temperatures, filter_valid_temperatures
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.storage.workspace import materialize_sized

# Larger changes in the hourly mean usually indicate a sensor spike rather than real weather.
TYPICAL_CHANGE_C = 4.0

# The station's mean change at this hour of day, the change predicted by a harmonic daily cycle,
# the previous change's residual from that cycle, and the size of any spike in the previous hour.
HOUR_FEATURES = ["same_hour_change", "cycle_change", "last_surprise", "last_spike"]

# The previous day's alert flag, the historical daily alert rate, and the margins from the previous
# day's extremes and typical range (mean +/- one standard deviation) to an alert threshold.
DAY_FEATURES = ["was_alerted", "alert_share", "extreme_margin", "typical_margin"]


def next_hour_temperature(
    readings: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> ScoringResult:
    """Forecast each station-hour at or after `cutoff` that directly follows an observed hour.

    A linear model predicts the change from the previous hour. It is evaluated by mean absolute
    error against a persistence baseline (repeating the previous hour), which is also the fallback
    when there is no training data.
    """
    examples = materialize_sized(
        _build_hourly_examples(readings), readings, "hour-examples"
    )
    is_training = F.col("hour_start") < cutoff
    predicted_change = fit_least_squares(
        examples.filter(is_training), HOUR_FEATURES, "label"
    )

    actual = F.col("actual_temperature")
    previous = F.col("previous_temperature")
    predicted = (previous + predicted_change).alias("predicted_temperature")
    held_out = examples.filter(~is_training)
    return score(
        "next-hour-temperature",
        held_out.select("station_id", "hour_start", actual, previous, predicted),
        model_loss=F.abs(actual - F.col("predicted_temperature")),
        naive_loss=F.abs(actual - previous),
    )


def next_day_alert(
    readings: DataFrame,
    rules: Rules = STANDARD_RULES,
    cutoff: datetime = TRAINING_CUTOFF,
) -> ScoringResult:
    """Predict alert probability for station-days at or after `cutoff` that follow an observed day.

    A logistic regression is evaluated by mean squared error against a baseline that always
    predicts the training alert rate. That baseline is also the fallback when the training set
    does not contain both classes.
    """
    examples = materialize_sized(
        _build_daily_examples(readings, rules), readings, "day-examples"
    )
    examples = examples.withColumn("features", array_to_vector(F.array(*DAY_FEATURES)))
    is_training = F.col("utc_day") < utc_day(F.lit(cutoff))
    training = examples.filter(is_training)
    held_out = examples.filter(~is_training)
    base_rate = training.agg(F.avg("label")).first()[0] or 0.0
    probability = F.lit(base_rate)
    if 0 < base_rate < 1:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
        held_out = model.transform(held_out)
        probability = vector_to_array(F.col("probability"))[1]

    actual = F.col("alerted").cast("double")
    output_cols = ["station_id", "utc_day", "alerted", "alerted_day_before"]
    return score(
        "next-day-alert",
        held_out.select(*output_cols, probability.alias("alert_probability")),
        model_loss=(actual - F.col("alert_probability")) ** 2,
        naive_loss=(actual - base_rate) ** 2,
    )


def _build_hourly_examples(readings: DataFrame) -> DataFrame:
    hour = F.col("hour")
    temperature = F.col("temperature")
    change = F.col("change")
    station_window = Window.partitionBy("station_id").orderBy(hour)
    hour_of_day_window = Window.partitionBy(
        "station_id", F.pmod(hour, F.lit(24))
    ).orderBy(hour)
    fourier_terms = [trig_fn(hour * (2 * math.pi / 24)) for trig_fn in (F.cos, F.sin)]

    def clip_change(difference: Column) -> Column:
        return clip(difference, -TYPICAL_CHANGE_C, TYPICAL_CHANGE_C)

    lags = {
        f"back_{lag}": F.lag(temperature, lag).over(station_window) for lag in (1, 2, 3)
    }
    lag_cols = [F.col(name) for name in lags]
    previous = F.when(F.col("hour_before") == hour - 1, lag_cols[0])
    above_median = lag_cols[0] - (
        sum(lag_cols) - F.greatest(*lag_cols) - F.least(*lag_cols)
    )
    hourly_features = (
        hourly_temperatures(readings)
        .withColumns({**lags, "hour_before": F.lag(hour).over(station_window)})
        .withColumns({"previous_temperature": previous, "above_median": above_median})
        .withColumn("label", temperature - F.col("previous_temperature"))
        .withColumn("change", clip_change(F.col("label")))
        .withColumn(
            "cycle_change",
            sum(
                2 * term * _smoothed_expanding_mean(change * term, station_window)
                for term in fourier_terms
            ),
        )
    )
    examples = hourly_features.select(
        "station_id",
        tumbling_window_start(hour, HOUR).alias("hour_start"),
        temperature.alias("actual_temperature"),
        "previous_temperature",
        "label",
        "cycle_change",
        F.lag(change - F.col("cycle_change"))
        .over(station_window)
        .alias("last_surprise"),
        _smoothed_expanding_mean(change, hour_of_day_window).alias("same_hour_change"),
        (F.col("above_median") - clip_change(F.col("above_median"))).alias(
            "last_spike"
        ),
    )
    return examples.filter("label IS NOT NULL").fillna(0.0, HOUR_FEATURES)


def _build_daily_examples(readings: DataFrame, rules: Rules) -> DataFrame:
    def compute_margin(low: Column, high: Column) -> Column:
        """Return the signed amount by which a range exceeds the nearer alert threshold.

        The result is clipped because larger magnitudes add no predictive information.
        """
        return clip(F.greatest(high - rules.heat_c, rules.cold_c - low), -12.0, 6.0)

    mean = F.avg("temperature")
    stddev = F.stddev_pop("temperature")
    daily_features = (
        filter_valid_temperatures(readings)
        .groupBy("station_id", utc_day("observed_at").alias("utc_day"))
        .agg(
            F.bool_or(is_alert("temperature", rules)).alias("alerted"),
            compute_margin(F.min("temperature"), F.max("temperature")).alias(
                "extreme_margin"
            ),
            compute_margin(mean - stddev, mean + stddev).alias("typical_margin"),
        )
        .withColumn("label", F.col("alerted").cast("double"))
    )
    station_window = Window.partitionBy("station_id").orderBy("utc_day")
    lag_sources = {
        "day_before": "utc_day",
        "alerted_day_before": "alerted",
        "was_alerted": "label",
        "extreme_margin": "extreme_margin",
        "typical_margin": "typical_margin",
    }
    return (
        daily_features.withColumns(
            {
                name: F.lag(source).over(station_window)
                for name, source in lag_sources.items()
            }
        )
        .withColumn(
            "alert_share", _smoothed_expanding_mean(F.col("label"), station_window)
        )
        .filter(F.datediff("utc_day", "day_before") == 1)
    )


def _smoothed_expanding_mean(value: Column, window: WindowSpec) -> Column:
    """Return the mean over strictly earlier rows, shrunk toward 0 for small samples."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.sum(value).over(preceding_window) / (
        F.count(value).over(preceding_window) + 1
    )
