"""Impute missing or implausible humidity values."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_hour_of_day
from skyledger.functions.weather import PLAUSIBLE_PERCENT, plausible_humidity
from skyledger.operators.joins import lookup_join
from skyledger.plans.models.training import (
    TRAINING_CUTOFF,
    ScoringResult,
    clip,
    fit_least_squares,
    score,
)
from skyledger.plans.readings import OBSERVATION_KEY, filter_valid_temperatures
from skyledger.session import sized_for
from skyledger.storage.workspace import materialize

DEFAULT_HUMIDITY_PERCENT = 60.0
FEATURES = ["usual_humidity", "humidity_swing", "temperature_swing", "unusual_warmth"]
PROFILE_KEYS = ["station_id", "hour_of_day"]


def impute_humidity(
    readings: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> ScoringResult:
    """Estimate the humidity of every observation outside the training set.

    The training set contains observations before `cutoff` with valid humidity. A linear model
    combines the station's daily cycle with the temperature anomaly. It is evaluated by mean
    absolute error against the `station_humidity` baseline, the station's training mean.
    """
    with sized_for(readings):
        return _fit_and_score(readings, cutoff)


def _fit_and_score(readings: DataFrame, cutoff: datetime) -> ScoringResult:
    observations = (
        filter_valid_temperatures(readings)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max("temperature").alias("temperature"),
            F.max(plausible_humidity("humidity")).alias("humidity"),
        )
        .withColumns(
            {
                "hour_of_day": utc_hour_of_day("observed_at"),
                "in_training": F.isnotnull("humidity")
                & (F.col("observed_at") < cutoff),
            }
        )
    )
    observations = materialize(observations, "observations")
    profiles = materialize(_build_hourly_profiles(observations), "humidity-profiles")
    network_mean = profiles.agg(F.avg("station_humidity")).first()[0]
    examples = lookup_join(observations, profiles, PROFILE_KEYS)

    prediction = F.lit(DEFAULT_HUMIDITY_PERCENT)
    if network_mean is not None:
        anomaly = (
            F.col("temperature")
            - F.col("station_temperature")
            - F.col("temperature_swing")
        )
        derived_features = {
            "usual_humidity": F.coalesce("station_humidity", F.lit(network_mean)),
            "unusual_warmth": clip(anomaly, -10.0, 10.0),
        }
        examples = examples.withColumns(derived_features).fillna(0.0, FEATURES)
        prediction = fit_least_squares(
            examples.filter("in_training"), FEATURES, "humidity"
        )

    humidity = F.col("humidity")
    estimate = clip(prediction, *PLAUSIBLE_PERCENT).alias("estimated_humidity")
    held_out = examples.filter("NOT in_training")
    return score(
        "imputed-humidity",
        held_out.select(
            *OBSERVATION_KEY, "temperature", humidity, estimate, "station_humidity"
        ),
        model_loss=F.abs(humidity - F.col("estimated_humidity")),
        naive_loss=F.abs(humidity - F.col("station_humidity")),
    )


def _build_hourly_profiles(observations: DataFrame) -> DataFrame:
    """Compute each station's training means and its mean deviation from them by hour of day."""
    measures = ("temperature", "humidity")
    is_training = F.col("in_training")
    station_window = Window.partitionBy("station_id")
    hourly_totals = observations.groupBy(*PROFILE_KEYS).agg(
        F.count_if(is_training).alias("count"),
        *(F.sum(F.when(is_training, F.col(name))).alias(name) for name in measures),
    )

    def build_profile_cols(name: str) -> list[Column]:
        mean = F.try_divide(
            F.sum(name).over(station_window), F.sum("count").over(station_window)
        )
        # Shrink hours with few observations toward the station mean.
        deviation = (F.col(name) - F.col("count") * mean) / (F.col("count") + 1)
        return [mean.alias(f"station_{name}"), deviation.alias(f"{name}_swing")]

    return hourly_totals.select(
        *PROFILE_KEYS, *(col for name in measures for col in build_profile_cols(name))
    )
