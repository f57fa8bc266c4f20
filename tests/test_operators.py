"""Check each generic operator against a brute-force reference on random data with a skewed key."""

import math
import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, MINUTE
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join, skew_join, upsert
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.proximity import with_clusters
from skyledger.operators.ranking import values_at_ranks, with_sort_position
from skyledger.operators.sequences import aggregate_runs, with_neighbours
from skyledger.operators.slots import Slots
from skyledger.operators.throttle import throttle_timestamps
from skyledger.plans.geo.neighbours import join_neighbour_means
from skyledger.plans.series.resampling import HOURS_PER_BLOCK, resample_hourly
from skyledger.session import temporary_settings
from tests.rows import timestamp_at, create_df, sorted_values, make_reading, values

ROWS_PER_KEY = {"busy": 300, "calm": 40, "lone": 1}
POINTS_SCHEMA = "id string, latitude double, longitude double"


@pytest.fixture
def dice():
    return random.Random(7)


def generate_positions(rng) -> dict[str, list[int]]:
    return {
        key: sorted(rng.sample(range(-300, 300), size))
        for key, size in ROWS_PER_KEY.items()
    }


def great_circle_km(a, b) -> float:
    hav_lat, hav_lon = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2 for axis in (1, 2)
    )
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    return 2 * 6371 * math.asin(math.sqrt(hav_lat + cos_lat_product * hav_lon))


def generate_random_points(
    rng,
    id_prefix: str,
    count: int,
    latitude: float,
    longitude: float,
    spread_degrees: float,
) -> list:
    return [
        (
            f"{id_prefix}{index}",
            latitude + rng.uniform(-spread_degrees, spread_degrees),
            (longitude + rng.uniform(-spread_degrees, spread_degrees) + 180) % 360
            - 180,
        )
        for index in range(count)
    ]


def group_by_label(labelled_items) -> set[frozenset]:
    members = {}
    for item, label in labelled_items:
        members.setdefault(label, set()).add(item)
    return set(map(frozenset, members.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("span", [MINUTE, 17 * MINUTE, 100 * HOUR])
def test_with_neighbours_is_independent_of_slot_size(spark, dice, span):
    series = generate_positions(dice)
    rows = [
        (key, timestamp_at(minutes=m), m)
        for key, minutes in series.items()
        for m in minutes
    ]
    rows = create_df(spark, rows, "key string, time timestamp, m int")
    slots = Slots.fitting(rows, ["key"], "time", span, rows_per_task=45)
    result_df = with_neighbours(rows, ["key"], ["time"], ["m"], slots)
    assert values(
        result_df.orderBy("key", "m"), "key", "previous.m", "m", "next.m"
    ) == [
        (key, *triple)
        for key, minutes in series.items()
        for triple in zip([None, *minutes], minutes, [*minutes[1:], None])
    ]


@pytest.mark.parametrize(
    "span, max_minutes", [(MINUTE, 4), (17 * MINUTE, None), (40 * MINUTE, 4)]
)
def test_aggregate_runs_is_independent_of_slot_size(spark, dice, span, max_minutes):
    rows, runs = [], []
    for key, minutes in generate_positions(dice).items():
        for minute in minutes:
            row = (
                key,
                timestamp_at(minutes=minute),
                dice.choice(["a"] * 6 + ["b", None]),
                minute,
            )
            previous_row = rows[-1] if rows else None
            same_key_and_label = previous_row and (
                previous_row[0],
                previous_row[2],
            ) == (key, row[2])
            if not same_key_and_label or minute - previous_row[3] > (
                max_minutes or math.inf
            ):
                runs.append([])
            rows.append(row)
            runs[-1].append(row)

    series_df = create_df(
        spark, rows, "key string, time timestamp, label string, m long"
    )
    max_gap = max_minutes and max_minutes * MINUTE
    slots = Slots.fitting(series_df, ["key"], "time", span, rows_per_task=9)
    result_df = aggregate_runs(
        series_df, ["key"], ["time"], ["label"], {"m": F.sum}, max_gap, slots
    )
    assert sorted_values(
        result_df, "key", "started_at", "label", "ended_at", "length", "m"
    ) == [
        (*run[0][:3], run[-1][1], len(run), sum(row[3] for row in run)) for run in runs
    ]


@pytest.mark.parametrize("busy_rows", [4_000, 40_000])
def test_slots_split_hot_key_by_target_row_count(spark, busy_rows):
    df = spark.range(busy_rows + 100).selectExpr(
        "if(id < 100, 'calm', 'busy') AS key",
        "timestamp_millis(id * 7919 % 21600000) AS time",
    )
    slots = Slots.fitting(df, ["key"], "time", rows_per_task=1_000)
    slot_sizes = values(
        df.groupBy("key", slots.start(["key"], "time")).count(), "key", "count"
    )
    assert ("calm", 100) in slot_sizes
    assert 500 < max(size for _, size in slot_sizes) < 1_500


def test_sort_position_is_shared_by_ties(spark, dice):
    keys = sorted(dice.choice([5, 5, dice.randrange(-99, 99)]) for _ in range(300))
    result_df = with_sort_position(
        create_df(spark, zip(keys), "key long"), F.col("key"), band_width=10
    )
    assert sorted_values(result_df) == [(keys.index(key) + 1, key) for key in keys]


def test_values_at_ranks(spark, dice):
    groups = {
        key: sorted(dice.randrange(-40, 40) / 4 for _ in range(size))
        for key, size in ROWS_PER_KEY.items()
    }
    df = create_df(
        spark,
        [(key, v) for key, vs in groups.items() for v in vs],
        "key string, v double",
    )
    ranks = {
        "least": lambda size: F.lit(1),
        "middle": lambda size: F.ceil(size / 2),
        "most": F.abs,
    }
    counts_df = df.groupBy("key", "v").count()
    result_df = values_at_ranks(
        counts_df, ["key"], "v", F.floor("v"), ranks, {"size": F.col("count")}
    )
    assert sorted_values(result_df) == [
        (key, vs[0], vs[(len(vs) - 1) // 2], vs[-1], len(vs))
        for key, vs in groups.items()
    ]


@pytest.mark.parametrize(
    "wait, lanes", [(60, 1), (60, 3), (60, 7), (25, 2), (25, 5), (10, 360)]
)
def test_throttle_matches_sequential_scan(spark, dice, wait, lanes):
    series = generate_positions(dice)
    expected = {key: timestamps[:1] for key, timestamps in series.items()}
    for key, timestamps in series.items():
        for ts in timestamps:
            if ts >= expected[key][-1] + wait:
                expected[key].append(ts)
    df = create_df(
        spark,
        [(key, ts) for key, timestamps in series.items() for ts in timestamps],
        "key string, m long",
    )
    actual = sorted_values(throttle_timestamps(df, ["key"], "m", wait, lanes))
    assert actual == [
        (key, ts) for key, timestamps in expected.items() for ts in timestamps
    ]


@pytest.mark.parametrize("limit, broadcast", [(10_000, True), (10, False)])
def test_lookup_join_broadcasts_only_within_size_limit(spark, capsys, limit, broadcast):
    df = create_df(
        spark, zip(["hot"] * 50 + ["absent", None]), "key string"
    ).repartition(5)
    lookup_df = create_df(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "key string, value int"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], broadcast_limit=limit)
    joined_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == broadcast
    assert sorted_values(joined_df) == [(None, 2), ("absent", None)] + [("hot", 1)] * 50


def test_skew_join_spreads_identical_rows_across_partitions(spark):
    df = spark.range(0, 3000, 1, 16).selectExpr("if(id % 3 = 0, -1, id) AS key")
    lookup_df = spark.range(-1, 3000).selectExpr(
        "CAST(id AS INT) AS key", "id AS value"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = values(
            skew_join(df, lookup_df, ["key"]), "key", "value", F.spark_partition_id()
        )
    assert len(joined_rows) == 3000 and all(
        key == value for key, value, _ in joined_rows
    )
    assert len({partition_id for key, _, partition_id in joined_rows if key == -1}) >= 4


def test_skew_join_without_hot_keys_does_not_replicate_rows(spark, capsys):
    skew_join(spark.range(3000), spark.range(3000), ["id"]).explain()
    assert "Generate" not in capsys.readouterr().out


def test_neighbour_join_spreads_colocated_stations_across_partitions(spark, dice):
    points = [(f"same{n}", 40.0, -80.0) for n in range(400)] + generate_random_points(
        dice, "s", 800, 30, 10, 2
    )
    readings_df = create_df(
        spark, [make_reading(timestamp_at(0), station_id=name) for name, _, _ in points]
    )
    stations_df = create_df(
        spark, points, "station_id string, latitude double, longitude double"
    )
    means_df = join_neighbour_means(readings_df, stations_df)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
    }
    with temporary_settings(spark, settings):
        joined_rows = values(means_df, "neighbour_id", F.spark_partition_id())
    assert (
        len(
            {
                partition_id
                for neighbour_id, partition_id in joined_rows
                if neighbour_id == "same0"
            }
        )
        > 5
    )
    assert max(Counter(partition_id for _, partition_id in joined_rows).values()) < 300


def test_resample_hourly_spreads_long_gap_across_partitions(spark):
    last_hour = 30 * HOURS_PER_BLOCK
    resampled_df = resample_hourly(
        create_df(
            spark,
            [make_reading(timestamp_at(0)), make_reading(timestamp_at(last_hour))],
        )
    )
    assert values(resampled_df.agg(F.count("*"), F.count_distinct("hour_start"))) == [
        (last_hour + 1,) * 2
    ]
    assert (
        max(values(resampled_df.groupBy(F.spark_partition_id()).count(), "count"))
        < last_hour / 5
    )


def test_upsert(spark):
    target_df = create_df(
        spark, [("a", 1), ("b", 1), (None, 1)], "key string, value int"
    )
    updates_df = create_df(
        spark, [("b", 2), ("c", 2), (None, 2)], "key string, value int"
    )
    assert sorted_values(upsert(target_df, updates_df, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


@pytest.mark.parametrize("edges_per_task", [1_000_000, 25])
def test_connected_components_on_chain_star_and_random_edges(
    spark, dice, edges_per_task
):
    chain = dice.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(1000, 1000 + leaf) for leaf in range(60)]
    edges += [
        (dice.randrange(2000, 2100), dice.randrange(2000, 2100)) for _ in range(60)
    ]
    # Random tile assignment is the worst case: nearly all merging happens across tile boundaries.
    edges_df = create_df(
        spark,
        [(*edge, dice.randrange(50)) for edge in edges],
        "source long, target long, tile int",
    )
    labelled_nodes = values(connected_components(edges_df, edges_per_task))
    nodes = {node for edge in edges for node in edge}
    assert len(labelled_nodes) == len(nodes)
    assert group_by_label(labelled_nodes) == find_connected_components(nodes, edges)


def test_nearest_neighbours_match_brute_force_across_densities(spark, dice):
    points = [
        *generate_random_points(dice, "wide", 60, 45, 10, 4),
        *generate_random_points(dice, "town", 80, 45, 10, 0.05),
        *generate_random_points(dice, "roof", 40, 45.3, 10.2, 1e-5),
        *generate_random_points(dice, "mast", 60, 44.9, 10.1, 0),
        *generate_random_points(dice, "dateline", 30, -17, 180, 0.5),
        *(
            (f"polar{n}", dice.uniform(89.3, 90), dice.uniform(-180, 180))
            for n in range(30)
        ),
        ("alone", 0.0, 0.0),
    ]
    expected = {}
    for point in points:
        candidates = sorted(
            (great_circle_km(point, other), other[0])
            for other in points
            if other != point
        )
        for rank, (distance_km, other) in enumerate(candidates[:5], start=1):
            if distance_km <= 100:
                expected[point[0], rank, other] = distance_km
    actual = values(
        nearest_neighbours(
            create_df(spark, points, POINTS_SCHEMA), "id", k=5, radius_km=100
        )
    )
    assert len(actual) == len(expected)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


@pytest.mark.parametrize("direct_comparisons", [4096, 3])
def test_clusters_match_pairwise_comparison(spark, dice, direct_comparisons):
    points = [
        *generate_random_points(dice, "wide", 70, 45, 10, 2.5),
        *generate_random_points(dice, "dateline", 30, -17, 180, 1.2),
    ]
    # Space the towns along a line so that only their outermost points determine connectivity.
    for town in range(8):
        points += generate_random_points(
            dice, f"town{town}-", 15, 10 + town * 0.53, 20, 0.05
        )
    edges = [
        (a[0], b[0]) for a, b in combinations(points, 2) if great_circle_km(a, b) <= 50
    ]
    expected = find_connected_components([point[0] for point in points], edges) | {
        frozenset(["other day"])
    }

    rows = [(*point, 1) for point in points] + [("other day", *points[0][1:], 2)]
    result_df = with_clusters(
        create_df(spark, rows, f"{POINTS_SCHEMA}, day int"),
        ["day"],
        50,
        direct_comparisons,
    )
    assert group_by_label(values(result_df, "id", "cluster")) == expected
