"""Time-series jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.series import positions, resampling, summaries
from skyledger.sources.tables import load_readings, load_stations


def rolling_hour_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-hour mean, min and max temperature at every observation."""
    return resampling.rolling_averages(load_readings(spark, data_dir))


def hourly_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to an hourly series, interpolating short gaps."""
    return resampling.resample_hourly(load_readings(spark, data_dir))


def trend_chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each station's temperature series for charts, preserving shape and extremes."""
    return resampling.downsample(load_readings(spark, data_dir))


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extremes, means and alert counts per station and local day."""
    return summaries.daily_summary(
        load_readings(spark, data_dir), load_stations(spark, data_dir)
    )


def hour_of_day_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature mean and percentiles per station and local hour of day."""
    readings = load_readings(spark, data_dir)
    stations = load_stations(spark, data_dir)
    return summaries.hour_of_day_climatology(readings, stations)


def humidity_time_out_of_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long humidity was out of range per station and day."""
    return summaries.time_out_of_band(load_readings(spark, data_dir))


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's history of reported positions, with validity periods."""
    return positions.build_location_history(load_readings(spark, data_dir))


def station_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose reported coordinates are far from their registered position."""
    return positions.audit_positions(
        load_readings(spark, data_dir), load_stations(spark, data_dir)
    )
