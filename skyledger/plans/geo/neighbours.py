"""Compare stations with their nearest neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, tumbling_window_start
from skyledger.operators.joins import skew_join
from skyledger.operators.nearest import nearest_neighbours
from skyledger.plans.directory import filter_geocoded_stations
from skyledger.plans.readings import hourly_temperatures
from skyledger.storage.workspace import materialize

NEIGHBOURS = 5
NEIGHBOUR_RADIUS_KM = 100.0


def find_nearest_stations(
    stations: DataFrame, k: int = NEIGHBOURS, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return the exact `k` nearest neighbours of each geocoded station within `radius_km`."""
    return nearest_neighbours(
        filter_geocoded_stations(stations), "station_id", k, radius_km
    )


def compare_with_neighbours(
    readings: DataFrame,
    stations: DataFrame,
    min_neighbours: int = 3,
    tolerance_c: float = 5.0,
) -> DataFrame:
    """Compare each station's hourly mean temperature with the median of its neighbours.

    Hours in which fewer than `min_neighbours` neighbours reported are excluded.
    """
    station_mean, *neighbour_means = (
        F.max(F.when(F.col("neighbour_rank") == rank, F.col("temperature")))
        for rank in range(NEIGHBOURS + 1)
    )
    count = F.size("others")
    lower, upper = (
        F.get("others", (index / 2).cast("int")) for index in (count - 1, count)
    )
    median = (lower + upper) / 2
    return (
        join_neighbour_means(readings, stations)
        .groupBy("station_id", "hour")
        .agg(
            station_mean.alias("avg_temperature"),
            F.sort_array(F.array_compact(F.array(*neighbour_means))).alias("others"),
        )
        .filter(F.isnotnull("avg_temperature") & (count >= min_neighbours))
        .select(
            "station_id",
            tumbling_window_start("hour", HOUR).alias("hour_start"),
            "avg_temperature",
            count.alias("neighbours"),
            median.alias("neighbour_median"),
            (F.abs(F.col("avg_temperature") - median) > tolerance_c).alias("suspect"),
        )
    )


def join_neighbour_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each station to its neighbours' hourly mean temperatures, with its own at rank 0.

    Co-located stations share the same few neighbours, which skews the join key.
    """
    means = hourly_temperatures(readings).withColumnRenamed(
        "station_id", "neighbour_id"
    )
    pairs = _add_self_pairs(find_nearest_stations(stations))
    return skew_join(pairs, means, ["neighbour_id"], "inner", spread_by=["station_id"])


def _add_self_pairs(neighbour_pairs: DataFrame) -> DataFrame:
    """Add each station as its own rank-0 neighbour, so a single join fetches all means."""
    pairs = materialize(neighbour_pairs.drop("distance_km"), "neighbours")
    self_pair_cols = {"neighbour_rank": F.lit(0), "neighbour_id": F.col("station_id")}
    return pairs.unionByName(
        pairs.filter("neighbour_rank = 1").withColumns(self_pair_cols)
    )
