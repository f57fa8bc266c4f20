"""Exact single-linkage clustering on the globe, without enumerating the pairs within a cluster.

Points are bucketed into cubes small enough that any two points in a cube are linked. The cubes
become graph nodes, with an edge wherever two cubes contain a linked pair of points. Bounding box
distance prunes candidate edges, and one sample point per cube usually confirms the rest.
Unresolved pairs are compared point by point if they are small, and are otherwise subdivided into
octants and checked again.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import cartesian_km, chord_km, distance_km
from skyledger.operators import cubes
from skyledger.operators.components import connected_components
from skyledger.operators.cubes import AXES, CUBE, TOLERANCE_KM
from skyledger.operators.joins import force_shuffle_join
from skyledger.storage.workspace import materialize

SITE = ("latitude", "longitude")
EDGE = ("source", "target", "tile")
DIRECT_COMPARISONS = 4096
LINKS_PER_TILE_SIDE = 32

# At this level boxes are smaller than the coordinate precision, so subdividing further won't help.
FINEST_LEVEL = 40


def with_clusters(
    points: DataFrame,
    group_cols: Sequence[str],
    link_km: float,
    max_comparisons: int = DIRECT_COMPARISONS,
) -> DataFrame:
    """Add a `cluster` label shared by a group's directly or transitively linked points.

    `points` has the non-null `group_cols`, `latitude` and `longitude`. Two points in a group
    are linked if they are at most `link_km` apart. Labels are not shared between groups.
    """
    side_km = (chord_km(link_km) - TOLERANCE_KM) / math.sqrt(3)
    indexed = points.withColumns(
        {**cartesian_km(*SITE), "group": F.to_csv(F.struct(*group_cols))}
    )
    indexed = materialize(
        indexed.withColumn("node", _box_id(side_km)), "cluster-points"
    )
    sites = indexed.select("group", "node", *SITE, *AXES).distinct()
    labels = connected_components(_links(sites, side_km, link_km, max_comparisons))
    labelled = indexed.join(labels, "node", "left")
    return labelled.select(
        *points.columns, F.coalesce("component", "node").alias("cluster")
    )


def _links(
    sites: DataFrame, side_km: float, link_km: float, max_comparisons: int
) -> DataFrame:
    """Return an edge for each pair of nodes containing sites at most `link_km` apart."""
    radius_km = chord_km(link_km) + TOLERANCE_KM
    comparisons = F.col("a.sites") * F.col("b.sites")
    edges = []
    pairs = _find_nearby_box_pairs(
        _aggregate_boxes(sites, side_km), radius_km + side_km
    )
    for level in range(FINEST_LEVEL + 1):
        box_km = side_km / 2**level
        pairs = materialize(
            _as_edges(pairs.filter(_box_distance_km() <= radius_km), link_km),
            "cluster-pairs",
        )
        confirmed = pairs.filter("proven").select(*EDGE)
        unconfirmed = pairs.filter("NOT proven")
        unresolved = unconfirmed.join(confirmed, ["source", "target"], "anti")

        is_small = (
            F.lit(True) if level == FINEST_LEVEL else comparisons <= max_comparisons
        )
        matched = _match_close_sites(
            unresolved.filter(is_small), sites, box_km, link_km
        )
        edges += [confirmed, matched.select(*EDGE)]
        if unconfirmed.filter(~is_small).isEmpty():
            break
        pairs = _subdivide_box_pairs(
            unresolved.filter(~is_small), _aggregate_boxes(sites, box_km / 2)
        )
    return reduce(DataFrame.unionByName, edges).distinct()


def _as_edges(pairs: DataFrame, link_km: float) -> DataFrame:
    """Add candidate edge columns for boxes `a` and `b`, with `proven` set if their samples link."""
    tile = [
        F.floor(F.col(f"a.low_{axis}") / (link_km * LINKS_PER_TILE_SIDE))
        for axis in AXES
    ]
    return pairs.withColumns(
        {
            "source": F.col("a.node"),
            "target": F.col("b.node"),
            "tile": F.xxhash64("a.group", *tile),
            "proven": _site_distance_km("a.sample", "b.sample") <= link_km,
        }
    )


def _box_id(side_km: float) -> Column:
    return F.concat_ws("/", "group", *cubes.cube_coordinates(side_km).values())


def _aggregate_boxes(sites: DataFrame, side_km: float) -> DataFrame:
    """Return one row per non-empty cube, with its site count, bounding box and a sample site."""
    box_ids = (_box_id(side_km).alias("box"), _box_id(2 * side_km).alias("parent"))
    return sites.groupBy("group", "node", *box_ids).agg(
        F.count("*").alias("sites"),
        F.min(F.struct(*SITE)).alias("sample"),
        *cubes.bounding_box(),
    )


def _find_nearby_box_pairs(boxes: DataFrame, radius_km: float) -> DataFrame:
    """Pair boxes `a` and `b` in the same group whose lower corners may be within `radius_km`."""
    lower_corner = [f"low_{axis}" for axis in AXES]
    box = F.struct(*boxes.columns)
    probes = cubes.replicate_to_cubes(boxes, lower_corner, radius_km, radius_km)
    candidates = boxes.withColumns(cubes.cube_coordinates(radius_km, lower_corner))
    return (
        force_shuffle_join(probes.select("group", *CUBE, box.alias("a")))
        .join(candidates.select("group", *CUBE, box.alias("b")), ["group", *CUBE])
        .filter("a.box < b.box")
        .select("a", "b")
    )


def _subdivide_box_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Replace each pair of boxes with all pairs of their children (up to eight per box)."""
    child_pairs = pairs.selectExpr("a.box AS parent_a", "b.box AS parent_b")
    for side in ("a", "b"):
        parent = f"parent_{side}"
        aliased = children.select(
            F.col("parent").alias(parent), F.struct(*children.columns).alias(side)
        )
        child_pairs = child_pairs.join(aliased, parent)
    return child_pairs.select("a", "b")


def _match_close_sites(
    pairs: DataFrame, sites: DataFrame, box_km: float, link_km: float
) -> DataFrame:
    """Return each box pair once for every pair of its sites within `link_km`."""
    for side in ("a", "b"):
        box_sites = sites.select(
            _box_id(box_km).alias(f"box_{side}"), F.struct(*SITE).alias(f"site_{side}")
        )
        pairs = pairs.join(box_sites, F.col(f"{side}.box") == F.col(f"box_{side}"))
    return pairs.filter(_site_distance_km("site_a", "site_b") <= link_km)


def _box_distance_km() -> Column:
    return cubes.length(
        F.expr(
            f"greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0)"
        )
        for axis in AXES
    )


def _site_distance_km(site_a: str, site_b: str) -> Column:
    return distance_km(
        *(f"{name}.{coordinate}" for name in (site_a, site_b) for coordinate in SITE)
    )
