"""Per-station least-squares models, solved from aggregates.

Spark merges covariances across tasks, so fitting never collects a station's readings in one place.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.plans.readings import (
    OBSERVATION_KEY,
    hourly_temperatures,
    filter_valid_humidities,
    filter_valid_temperatures,
)
from skyledger.storage.workspace import materialize


def fit_daily_cycle(
    readings: DataFrame, min_hours: int = 48, min_hours_of_day: int = 12
) -> DataFrame:
    """Fit base + a*cos + b*sin of the UTC hour of day to each station's hourly mean temperature."""
    hours, mean = F.col("hours"), F.col("mean")
    # The curve depends only on the hour of day, so 24 weighted rows per station are sufficient.
    hourly_profile = (
        hourly_temperatures(readings)
        .groupBy(
            "station_id",
            (F.pmod("hour", F.lit(24)) * (2 * math.pi / 24)).alias("angle"),
        )
        .agg(
            F.count("*").alias("hours"),
            F.avg("temperature").alias("mean"),
            F.var_pop("temperature").alias("variance"),
        )
    )
    station_window = Window.partitionBy("station_id")

    def weighted_mean(value: Column) -> Column:
        return F.sum(hours * value).over(station_window) / F.sum(hours).over(
            station_window
        )

    cos, sin = F.cos("angle"), F.sin("angle")
    # Centring cosine (c), sine (s) and temperature (t) reduces the fit to two normal equations.
    centred = {
        "c": cos - weighted_mean(cos),
        "s": sin - weighted_mean(sin),
        "t": mean - weighted_mean(mean),
    }
    covariances = {
        a + b: weighted_mean(F.col(a) * F.col(b))
        for a, b in ("cc", "cs", "ss", "ct", "st")
    }
    coefficients = (
        hourly_profile.withColumns(
            {**centred, "hours_of_day": F.count("*").over(station_window)}
        )
        .filter(F.col("hours_of_day") >= min_hours_of_day)
        .withColumns(covariances)
        .withColumns(
            {
                "cos_c": F.expr("try_divide(ct * ss - st * cs, cc * ss - cs * cs)"),
                "sin_c": F.expr("try_divide(st * cc - ct * cs, cc * ss - cs * cs)"),
            }
        )
    )
    cos_c, sin_c = F.col("cos_c"), F.col("sin_c")
    intercept = mean - cos_c * cos - sin_c * sin
    squared_error = F.col("variance") + F.expr("t - cos_c * c - sin_c * s") ** 2
    return (
        coefficients.groupBy("station_id", cos_c, sin_c)
        .agg(
            F.sum(hours).alias("hours_fitted"),
            (F.sum(hours * intercept) / F.sum(hours)).alias("base_c"),
            F.sqrt(F.sum(hours * squared_error) / F.sum(hours)).alias("rmse_c"),
        )
        .filter(F.col("hours_fitted") >= min_hours)
        .select(
            "station_id",
            "hours_fitted",
            "base_c",
            cos_c,
            sin_c,
            F.hypot(cos_c, sin_c).alias("amplitude_c"),
            "rmse_c",
        )
    )


def detect_humidity_anomalies(
    readings: DataFrame, min_readings: int = 50, max_z: float = 3.0
) -> DataFrame:
    """Return distinct outliers from each station's linear regression of humidity on temperature."""
    humidity = F.col("humidity")
    temperature = F.col("temperature")
    valid_readings = filter_valid_humidities(filter_valid_temperatures(readings))
    valid_readings = valid_readings.select(*OBSERVATION_KEY, temperature, humidity)

    can_fit = (F.count("*") >= min_readings) & (F.min(temperature) < F.max(temperature))
    covariance = F.covar_pop(temperature, humidity)
    slope = F.try_divide(covariance, F.var_pop(temperature))
    residual_variance = F.var_pop(humidity) - slope * covariance
    station_models = (
        valid_readings.distinct()
        .groupBy("station_id")
        .agg(
            can_fit.alias("fits"),
            slope.alias("slope"),
            (F.avg(humidity) - slope * F.avg(temperature)).alias("intercept"),
            # Floor at one percentage point of humidity: smaller residuals are mostly rounding noise.
            F.sqrt(F.greatest(residual_variance, F.lit(1.0))).alias("residual_stddev"),
        )
        .filter("fits")
    )
    expected_humidity = F.col("intercept") + F.col("slope") * temperature
    # Deduplicate after filtering so that only the few anomalous rows are shuffled.
    return (
        lookup_join(
            valid_readings,
            materialize(station_models, "humidity-lines"),
            ["station_id"],
            "inner",
        )
        .select(
            *valid_readings.columns,
            expected_humidity.alias("expected_humidity"),
            "residual_stddev",
            ((humidity - expected_humidity) / F.col("residual_stddev")).alias(
                "z_score"
            ),
        )
        .filter(F.abs("z_score") > max_z)
        .distinct()
    )
