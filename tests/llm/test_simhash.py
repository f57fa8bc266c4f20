"""Test SimHash clustering and BK-trees against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skyledger.llm import queries, simhash
from skyledger.llm.bktree import BKForest
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
    read_table_rows,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in doc_fingerprints}
    clusters = components(values, find_pairs_within_radius(values, 4))
    for doc_id, value in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_value in doc_fingerprints
            if other_value in clusters[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def generate_clustered_fingerprints(count, sample_flip_count, seed=0):
    """Generate distinct signed fingerprints, mostly within a few bits of one of three centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {rng.getrandbits(64) for _ in range(count // 4)} | {0, 2**64 - 1}
    while len(values) < count:
        values.add(
            rng.choice(centres)
            ^ sum(1 << b for b in rng.sample(range(64), sample_flip_count(rng)))
        )
    return np.array(list(values), np.uint64).view(np.int64)


def test_query_matches_brute_force(spark, larger_sample_dir):
    rows = read_table_rows(spark, larger_sample_dir, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in brute_force_clusters(rows)
    )
    assert (
        collect_multiset(queries.simhash_groups(spark, larger_sample_dir)) == expected
    )


def test_edge_case_rows_match_brute_force(spark):
    groups = simhash.near_duplicate_groups(
        documents(spark, edge_case_documents())
    ).collect()
    actual = Counter(
        (row.key.doc_id, row.fingerprint % 2**64, row.leader.doc_id) for row in groups
    )
    assert actual == Counter(brute_force_clusters(edge_case_documents()))


def test_keeps_one_row_per_cluster_and_shuffles_text_once(spark, capsys):
    text = random_text(1, 3_000)
    other_text = random_text(2, 50)
    null_id_text = random_text(3, 50)
    rows = [
        (9, text),
        (4, text.upper() + " more"),
        (None, text),
        (5, other_text),
        (5, other_text),
    ]
    docs_df = documents(
        spark, [*rows, (None, null_id_text), (None, null_id_text), (7, None), (6, " ")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    deduplicated_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Join")[0]
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], (5, other_text), (None, null_id_text), (6, " ")]
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_split_shards_preserve_connected_components_with_fewer_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "NODES_PER_SEARCH", 20)
    # In addition to the large clusters, generate many small clusters that all share one shard.
    rng = random.Random(1)
    free_bits = [bit for bit in range(64) if bit % 5][:24]
    sparse_values = {
        sum(rng.getrandbits(1) << bit for bit in free_bits) for _ in range(900)
    }
    values = list(
        sparse_values.union(
            generate_clustered_fingerprints(900, lambda rng: rng.randint(1, 6)).tolist()
        )
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.near_links(fingerprints_df, radius=4, tree_nodes=16).collect()
    pairs = find_pairs_within_radius(values, 4)
    assert components(values, edges) == components(values, pairs)
    assert len(edges) < len(pairs) / 2


def test_probe_skips_matched_cluster_but_still_searches_others(monkeypatch):
    monkeypatch.setattr(simhash, "NODES_PER_SEARCH", 1)
    trees = {"nodes": [[1], [2], [4]], "parents": [[0]] * 3, "crowd": [1, 1, 4]}
    search_batch = pa.record_batch({**trees, "strays": [[0]] * 3, "probes": [[0]] * 3})
    edges = [
        sorted(edge)
        for endpoints in simhash._probe_batches([search_batch], 4)
        for edge in zip(*endpoints)
    ]
    assert edges == [[0, 1], [0, 4]]


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = generate_clustered_fingerprints(500, lambda rng: rng.randint(1, 8))
    sizes = np.array([1, 299, 200])
    tree_ids = np.repeat([0, 1, 2], sizes)
    match_batches = BKForest.grow(values, sizes).search(values, tree_ids, radius)
    actual = Counter(
        pair
        for probes, nodes in match_batches
        for pair in zip(values[probes], values[nodes])
    )
    tree_id_by_value = dict(zip(values.tolist(), tree_ids))
    pairs = find_pairs_within_radius(values.tolist(), radius)
    assert actual == Counter(
        (a, b) for a, b in pairs if tree_id_by_value[a] == tree_id_by_value[b]
    )


@pytest.mark.parametrize(
    "fingerprints, count", [(0, 5), (10**7, 15), (10**9, 35), (10**11, 70)]
)
def test_near_duplicate_fingerprints_share_a_shard_across_corpus_sizes(
    fingerprints, count
):
    masks = simhash.shard_masks(fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == count
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)
