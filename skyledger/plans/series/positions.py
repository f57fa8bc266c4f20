"""Track and audit the positions that stations report over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km, is_valid_position
from skyledger.operators.grouping import sort_aggregate
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import with_rows_before
from skyledger.operators.sequences import aggregate_runs, with_neighbours
from skyledger.operators.slots import Slots
from skyledger.plans.directory import filter_geocoded_stations
from skyledger.plans.readings import OBSERVATION_KEY, filter_valid_keys, filter_geocoded
from skyledger.storage.workspace import materialize


def build_location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station positions, each version valid until the next begins.

    Returning to an earlier position starts a new version. Conflicting readings of one observation
    resolve to the smallest latitude, then longitude.
    """
    keys = ["station_id"]
    slots = Slots.fitting(readings)
    position = F.min(F.struct("latitude", "longitude")).alias("position")
    series = sort_aggregate(
        filter_geocoded(filter_valid_keys(readings)), OBSERVATION_KEY, position
    )
    series = series.select(*OBSERVATION_KEY, "position.*")
    position_runs = materialize(
        aggregate_runs(
            series, keys, ["observed_at"], ["latitude", "longitude"], slots=slots
        ),
        "stays",
    )
    started_at = F.col("started_at")
    versions = with_rows_before(
        position_runs, keys, started_at, slots.start(keys, "started_at"), F.lit(1)
    )
    return with_neighbours(
        versions, keys, ["started_at"], ["started_at"], slots
    ).select(
        "station_id",
        (F.col("rows_before") + 1).cast("int").alias("version_no"),
        "latitude",
        "longitude",
        started_at.alias("valid_from"),
        F.col("next.started_at").alias("valid_to"),
        F.col("length").alias("observations"),
    )


def audit_positions(
    readings: DataFrame, stations: DataFrame, tolerance_km: float = 5.0
) -> DataFrame:
    """Find stations that report positions more than `tolerance_km` from their registered one.

    The map plots readings at their reported coordinates. `swapped_readings` counts misplaced
    readings that would be within tolerance if latitude and longitude were swapped.
    """
    registered_positions = filter_geocoded_stations(stations).selectExpr(
        "station_id", "struct(latitude, longitude) AS home"
    )

    def km_from_registered(latitude: str, longitude: str) -> Column:
        distance = distance_km("home.latitude", "home.longitude", latitude, longitude)
        return F.when(is_valid_position(latitude, longitude), distance)

    is_misplaced = F.isnull("km") | (F.col("km") > tolerance_km)
    is_swapped = is_misplaced & (
        km_from_registered("longitude", "latitude") <= tolerance_km
    )
    geocoded = readings.dropna(subset=["latitude", "longitude"])
    return (
        lookup_join(geocoded, registered_positions, ["station_id"], "inner")
        .withColumn("km", km_from_registered("latitude", "longitude"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("located_readings"),
            F.count_if(is_misplaced).alias("misplaced_readings"),
            F.count_if(is_swapped).alias("swapped_readings"),
            F.max("km").alias("max_distance_km"),
        )
        .filter("misplaced_readings > 0")
    )
