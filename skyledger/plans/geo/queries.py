"""Entry points for running the spatial jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.geo import events, grids, neighbours, offsets
from skyledger.sources.tables import load_readings, load_stations


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 100 km, as fallbacks during outages."""
    return neighbours.find_nearest_stations(load_stations(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly temperature with its neighbours' to detect faulty sensors."""
    readings = load_readings(spark, data_dir)
    stations = load_stations(spark, data_dir)
    return neighbours.compare_with_neighbours(readings, stations)


def station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset relative to nearby stations."""
    return offsets.station_offsets(
        load_readings(spark, data_dir), load_stations(spark, data_dir)
    )


def map_grid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into daily grid cells at three zoom levels to render large networks."""
    return grids.aggregate_grid_levels(load_readings(spark, data_dir))


def temperature_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean temperature between stations on a quarter-degree grid."""
    return grids.interpolate_temperature_surface(
        load_readings(spark, data_dir), load_stations(spark, data_dir)
    )


def temperature_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill empty cells in the daily temperature grid, working outward from observed cells."""
    return grids.fill_empty_cells(load_readings(spark, data_dir))


def alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's alerting stations to distinguish regional events from isolated alerts."""
    return events.cluster_alerting_stations(
        load_readings(spark, data_dir), load_stations(spark, data_dir)
    )


def extreme_event_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heat and cold events across space and time."""
    return events.track_extreme_events(load_readings(spark, data_dir))
