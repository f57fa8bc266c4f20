"""Daily temperature on regular map grids: aggregation, interpolation and gap filling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_day
from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km
from skyledger.functions.weather import is_alert
from skyledger.operators.joins import force_shuffle_join
from skyledger.plans.directory import filter_geocoded_stations
from skyledger.plans.readings import filter_geocoded, filter_valid_temperatures
from skyledger.rules import STANDARD_RULES, Rules

# Cell sizes by zoom level. Each is a multiple of the finest size, so cells nest.
ZOOM_CELL_DEGREES = (4.0, 1.0, 0.25)
NODES_PER_DEGREE = 4


def aggregate_grid_levels(
    readings: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate readings into daily cells per zoom level. Cell means weight stations equally."""
    finest_degrees = ZOOM_CELL_DEGREES[-1]
    cell_key = ["zoom_level", "cell_row", "cell_col", "utc_day"]
    station_cells = (
        filter_geocoded(filter_valid_temperatures(readings))
        .groupBy(
            "station_id",
            utc_day("observed_at").alias("utc_day"),
            F.floor(F.col("latitude") / finest_degrees).alias("cell_row"),
            F.floor(F.col("longitude") / finest_degrees).alias("cell_col"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.sum("temperature").alias("temperature_sum"),
            F.count_if(is_alert("temperature", rules)).alias("alerts"),
        )
    )
    zoom_levels = F.posexplode(
        F.lit([degrees / finest_degrees for degrees in ZOOM_CELL_DEGREES])
    )
    scaled_indices = {
        name: F.floor(F.col(name) / F.col("scale")).cast("int")
        for name in ("cell_row", "cell_col")
    }
    return (
        station_cells.select("*", zoom_levels.alias("zoom_level", "scale"))
        .withColumns(scaled_indices)
        .groupBy(*cell_key, "station_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("reading_count", "temperature_sum", "alerts")
            )
        )
        .groupBy(*cell_key)
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.count("*").alias("station_count"),
            F.avg(F.col("temperature_sum") / F.col("reading_count")).alias(
                "avg_temperature"
            ),
            F.sum("alerts").alias("alerts"),
        )
    )


def interpolate_temperature_surface(
    readings: DataFrame, stations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Interpolate daily temperature at grid nodes by inverse distance weighting (power 2)."""
    daily_means = (
        filter_valid_temperatures(readings)
        .groupBy("station_id", utc_day("observed_at").alias("utc_day"))
        .agg(F.avg("temperature").alias("mean"))
    )
    weight = 1 / F.greatest("distance_km", F.lit(1.0)) ** 2
    weights = _grid_nodes_within_radius(
        filter_geocoded_stations(stations), radius_km
    ).withColumn("weight", weight)
    weighted_mean = F.sum(F.col("weight") * F.col("mean")) / F.sum("weight")
    # Clamp the estimate so rounding error cannot push it outside the range of its inputs.
    estimate = F.least(F.greatest(weighted_mean, F.min("mean")), F.max("mean"))
    return (
        daily_means.join(force_shuffle_join(weights), "station_id")
        .groupBy("utc_day", "node_row", "node_col")
        .agg(F.count("*").alias("station_count"), estimate.alias("temperature"))
    )


def _grid_nodes_within_radius(
    geocoded_stations: DataFrame, radius_km: float
) -> DataFrame:
    """List grid nodes within `radius_km` of each station, using a bounding box to avoid a join."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    max_row = 90 * NODES_PER_DEGREE - 1
    num_cols = 360 * NODES_PER_DEGREE
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    sin_lon_delta = math.sin(angular_radius) / F.cos(F.radians(latitude))
    # A circle that contains a pole spans every longitude.
    lon_delta = F.when(sin_lon_delta < 1, F.degrees(F.asin(sin_lon_delta))).otherwise(
        180.0
    )

    row_indices = F.sequence(
        F.greatest(F.floor((latitude - lat_delta) * NODES_PER_DEGREE), F.lit(-max_row)),
        F.least(F.ceil((latitude + lat_delta) * NODES_PER_DEGREE), F.lit(max_row)),
    )
    first_col = F.floor((longitude - lon_delta) * NODES_PER_DEGREE)
    last_col = F.least(
        F.ceil((longitude + lon_delta) * NODES_PER_DEGREE), first_col + num_cols - 1
    )
    wrapped_col = (
        F.pmod(F.col("node_col") + num_cols // 2, F.lit(num_cols)) - num_cols // 2
    )
    node_coords = [F.col(name) / NODES_PER_DEGREE for name in ("node_row", "node_col")]
    return (
        geocoded_stations.withColumn("node_row", F.explode(row_indices))
        .withColumn("node_col", F.explode(F.sequence(first_col, last_col)))
        .withColumns(
            {
                "node_row": F.col("node_row").cast("int"),
                "node_col": wrapped_col.cast("int"),
            }
        )
        .withColumn("distance_km", distance_km(latitude, longitude, *node_coords))
        .filter(F.col("distance_km") <= radius_km)
    )


def fill_empty_cells(readings: DataFrame, iterations: int = 5) -> DataFrame:
    """Fill gaps in a daily one-degree grid, expanding from observed cells one ring per iteration.

    An empty cell gets the mean of its previously filled neighbours. `fill_round` is the iteration
    that filled the cell, or 0 for an observed cell.
    """
    cell_key = ["utc_day", "cell_row", "cell_col"]
    cells = (
        filter_geocoded(filter_valid_temperatures(readings))
        .filter("latitude < 90")
        .groupBy(
            utc_day("observed_at").alias("utc_day"),
            F.floor("latitude").cast("int").alias("cell_row"),
            F.pmod(F.floor("longitude"), F.lit(360)).cast("int").alias("cell_col"),
        )
        .agg(F.avg("temperature").alias("temperature"), F.lit(0).alias("fill_round"))
    )
    fill_round = F.col("fill_round")
    temperature = F.col("temperature")
    is_same_cell = (F.col("north") == 0) & (F.col("east") == 0)
    shifted_indices = {
        "cell_row": F.col("cell_row") + F.col("north"),
        "cell_col": F.pmod(F.col("cell_col") + F.col("east"), F.lit(360)),
    }
    filled_temperature = F.coalesce(
        F.max(F.when(is_same_cell, temperature)), F.avg(temperature)
    )
    for iteration in range(1, iterations + 1):
        # Propagate only from the frontier (last filled ring): no other cell has empty neighbours.
        offsets = F.explode(
            F.when(fill_round == iteration - 1, F.lit([-1, 0, 1])).otherwise(F.lit([0]))
        )
        cells = (
            cells.withColumn("north", offsets)
            .withColumn("east", offsets)
            .withColumns(shifted_indices)
            .filter(F.col("cell_row").between(-90, 89))
            .groupBy(*cell_key)
            .agg(
                filled_temperature.alias("temperature"),
                F.min(F.when(is_same_cell, fill_round).otherwise(iteration)).alias(
                    "fill_round"
                ),
            )
        )
    return cells
