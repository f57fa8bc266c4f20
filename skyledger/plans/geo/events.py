"""Heat and cold events as connected components of stations per day or grid cells over time."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.clock import HOUR, slot, tumbling_window_start, utc_day
from skyledger.operators.components import connected_components
from skyledger.operators.joins import skew_join
from skyledger.operators.proximity import with_clusters
from skyledger.plans.directory import filter_geocoded_stations
from skyledger.plans.readings import filter_geocoded, filter_valid_alerts
from skyledger.rules import STANDARD_RULES, Rules
from skyledger.storage.workspace import materialize

TRACK_SLOT = 6 * HOUR
CELLS_PER_DEGREE = 2
GRID_COLUMNS = 360 * CELLS_PER_DEGREE
BLOCKS_PER_TILE_SIDE = 32


def cluster_alerting_stations(
    readings: DataFrame,
    stations: DataFrame,
    rules: Rules = STANDARD_RULES,
    link_km: float = 50.0,
) -> DataFrame:
    """Cluster each day's alerting stations by single linkage, with links of at most `link_km`.

    The cluster id is the smallest station id in the cluster.
    """
    alerting_stations = (
        filter_valid_alerts(readings, rules)
        .select(utc_day("observed_at").alias("utc_day"), "kind", "station_id")
        .distinct()
        .join(filter_geocoded_stations(stations), "station_id")
    )
    members = materialize(
        with_clusters(alerting_stations, ["utc_day", "kind"], link_km), "members"
    )
    clusters = members.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, ["cluster"], spread_by=["station_id"]).select(
        "utc_day", "kind", "station_id", "cluster_id", "cluster_size"
    )


def track_extreme_events(
    readings: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return one row per heat or cold event, with its first block, duration, extent and peak.

    A block is a half-degree cell over a six-hour window. An event is a connected component of
    blocks with the same alert kind that are adjacent in space or time, including diagonally and
    across the antimeridian.
    """
    block_key = ["slot", "row", "col"]
    row, col = (
        F.floor(F.col(name) * CELLS_PER_DEGREE) for name in ("latitude", "longitude")
    )
    blocks = (
        filter_geocoded(filter_valid_alerts(readings, rules))
        .groupBy(
            "kind",
            slot("observed_at", TRACK_SLOT).alias("slot"),
            row.cast("int").alias("row"),
            F.pmod(col, F.lit(GRID_COLUMNS)).cast("int").alias("col"),
        )
        .agg(weather.peak_temperature("temperature").alias("temperature"))
        .withColumn("node", _encode_block_id(*map(F.col, block_key)))
    )
    blocks = materialize(blocks, "blocks")
    first_block = F.min(F.struct(*block_key))
    return (
        blocks.join(
            connected_components(_build_adjacency_edges(blocks)), "node", "left"
        )
        .groupBy("kind", F.coalesce("component", "node").alias("event"))
        .agg(
            tumbling_window_start(first_block["slot"], TRACK_SLOT).alias("first_slot"),
            first_block["row"].alias("first_row"),
            first_block["col"].alias("first_col"),
            tumbling_window_start(F.max("slot"), TRACK_SLOT).alias("last_slot"),
            F.count("*").alias("blocks"),
            F.count_distinct("row", "col").alias("cells"),
            weather.peak_temperature("temperature").alias("peak_temperature"),
        )
        .drop("event")
    )


def _encode_block_id(time_slot: Column, row: Column, col: Column) -> Column:
    """Encode a block's kind, time slot, row and column as a single mixed-radix integer."""
    flat_index = (time_slot * GRID_COLUMNS + row) * GRID_COLUMNS + F.pmod(
        col, F.lit(GRID_COLUMNS)
    )
    return flat_index * 2 + (F.col("kind") == weather.HEAT).cast("int")


def _build_adjacency_edges(blocks: DataFrame) -> DataFrame:
    """Build one edge per pair of adjacent blocks by checking half of each block's 26 neighbours."""
    forward_offsets = [
        list(step) for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)
    ]
    axes = [F.col(name) for name in ("slot", "row", "col")]
    neighbour_id = _encode_block_id(
        *(axis + F.col("step")[i] for i, axis in enumerate(axes))
    )
    tile = F.xxhash64("kind", *(F.floor(axis / BLOCKS_PER_TILE_SIDE) for axis in axes))
    candidates = blocks.withColumn("step", F.explode(F.lit(forward_offsets))).select(
        F.col("node").alias("source"), neighbour_id.alias("target"), tile.alias("tile")
    )
    return candidates.join(
        blocks.select(F.col("node").alias("target")), "target", "semi"
    )
