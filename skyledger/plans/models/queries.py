"""Entry points for running the models on a data directory. Predictive models log held-out error."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.models import climate, forecasts, imputation, station_fits
from skyledger.sources.tables import load_readings


def forecast_next_hour_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next-hour mean temperature on held-out data."""
    return forecasts.next_hour_temperature(load_readings(spark, data_dir)).predictions


def predict_next_day_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's probability of a next-day heat or cold alert on held-out data."""
    return forecasts.next_day_alert(load_readings(spark, data_dir)).predictions


def impute_missing_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid humidity, so every hot observation can have a heat index."""
    result = imputation.impute_humidity(load_readings(spark, data_dir))
    return result.predictions.drop("station_humidity")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the held-out error of each predictive model and its naive baseline."""
    readings = load_readings(spark, data_dir)
    models = (
        forecasts.next_hour_temperature,
        forecasts.next_day_alert,
        imputation.impute_humidity,
    )
    return reduce(DataFrame.unionByName, (model(readings).report for model in models))


def station_climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into up to six groups of similar climate."""
    return climate.cluster_stations_by_climate(load_readings(spark, data_dir))


def station_daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily temperature cycle per station, for use as a time-of-day baseline."""
    return station_fits.fit_daily_cycle(load_readings(spark, data_dir))


def humidity_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect humidity values outside the range expected at their temperature, fitted per station."""
    return station_fits.detect_humidity_anomalies(load_readings(spark, data_dir))
