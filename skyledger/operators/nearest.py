"""Exact k-nearest neighbours on the globe, with linear cost regardless of point density.

A fixed-radius join produces all pairs in a dense area. Instead, each site (distinct position) finds
its smallest enclosing cube with more than k points. The distance to that cube's far corner bounds
the search radius, and the search uses cubes of a matching size. A site only searches coarse cubes
when its own cube is nearly empty, so each cube is searched by few sites.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import cartesian_km, chord_km, distance_km
from skyledger.operators import cubes
from skyledger.operators.cubes import AXES, CUBE, TOLERANCE_KM
from skyledger.operators.joins import force_shuffle_join, skew_join
from skyledger.storage.workspace import materialize

SITE = ("latitude", "longitude")

# Each level halves the cube side; starting from 100 km, the finest cubes are 1.5 mm wide.
FINEST_LEVEL = 26


def nearest_neighbours(
    points: DataFrame, key: str, k: int, radius_km: float
) -> DataFrame:
    """Find each point's `k` nearest other points within `radius_km`, breaking ties by smaller key.

    `points` has a unique `key`, `latitude` and `longitude`. The result has the key, a 1-based
    `neighbour_rank`, `neighbour_id` and `distance_km`.
    """
    # Points at the same site share one search. Only the first k + 1 of them can be neighbours of
    # any point, and k + 1 results still leave k after excluding the point itself.
    sites = (
        _limit_per_site(points, k + 1, key)
        .groupBy(*SITE)
        .agg(F.collect_list(key).alias("ids"))
        .withColumns(cartesian_km(*SITE))
    )
    candidates = _find_candidate_pairs(
        materialize(sites, "sites"), k, chord_km(radius_km) + TOLERANCE_KM
    )
    in_range = candidates.filter(F.col("distance_km") <= radius_km)
    ranked = F.sort_array(F.collect_list(F.struct("distance_km", "neighbour_id")))
    site_neighbours = (
        _limit_per_site(in_range, k + 1, "distance_km", "neighbour_id")
        .groupBy(*SITE)
        .agg(ranked.alias("nearest"))
    )
    excluding_self = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_id"] != F.col(key)
    )
    return (
        skew_join(points, site_neighbours, SITE, "inner", spread_by=[key])
        .select(
            key, F.posexplode(F.slice(excluding_self, 1, k)).alias("place", "answer")
        )
        .select(
            key,
            (F.col("place") + 1).alias("neighbour_rank"),
            "answer.neighbour_id",
            "answer.distance_km",
        )
    )


def _limit_per_site(df: DataFrame, limit: int, *order: str) -> DataFrame:
    """Keep the first `limit` rows per site.

    Spark applies the window group limit before and after the shuffle, so dense sites stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*SITE).orderBy(*order))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def _find_candidate_pairs(sites: DataFrame, k: int, max_radius_km: float) -> DataFrame:
    """Pair each site with all points in a radius guaranteed to contain its k + 1 nearest."""
    side_km = max_radius_km / F.pow(F.lit(2.0), "level")
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL)))
    indexed = sites.withColumn("level", levels).withColumns(
        cubes.cube_coordinates(side_km)
    )

    dense_cubes = (
        indexed.groupBy("level", *CUBE)
        .agg(F.sum(F.size("ids")).alias("points"), *cubes.bounding_box())
        .filter(F.col("points") > k)
    )
    search_radii = (
        skew_join(
            indexed, force_shuffle_join(dense_cubes), ["level", *CUBE], spread_by=SITE
        )
        .groupBy(*SITE, *AXES)
        .agg(
            F.least(F.min(_far_corner_km()) + TOLERANCE_KM, F.lit(max_radius_km)).alias(
                "reach_km"
            )
        )
    )

    radius_km = F.col("reach_km")
    search_level = F.least(
        F.floor(F.log2(max_radius_km / radius_km)), F.lit(FINEST_LEVEL)
    )
    probes = cubes.replicate_to_cubes(
        search_radii.withColumn("level", search_level.cast("int")),
        AXES,
        radius_km,
        side_km,
    )
    candidates = indexed.select(
        "level", *CUBE, F.struct(*SITE, *AXES, "ids").alias("found")
    )
    euclidean_km = cubes.length(F.col(axis) - F.col(f"found.{axis}") for axis in AXES)
    return (
        probes.join(force_shuffle_join(candidates), ["level", *CUBE])
        .filter(euclidean_km <= radius_km)
        .select(
            *SITE,
            distance_km(*SITE, "found.latitude", "found.longitude").alias(
                "distance_km"
            ),
            F.explode("found.ids").alias("neighbour_id"),
        )
    )


def _far_corner_km() -> Column:
    return cubes.length(
        F.greatest(
            F.col(axis) - F.col(f"low_{axis}"), F.col(f"high_{axis}") - F.col(axis)
        )
        for axis in AXES
    )
