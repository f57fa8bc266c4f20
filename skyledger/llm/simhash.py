"""Near-duplicate detection with SimHash (Charikar, 2002) and one BK-tree per shard.

Fingerprints are deduplicated first, then sharded by blocks of their bits so that any two within
the Hamming radius share a shard (Manku et al., 2007). A probe therefore searches a few small trees
instead of all of them. Tasks emit a spanning forest, never all pairs.

A shard too large for one tree is split into several trees, which are first searched independently.
Such a shard is mostly one cluster of near-duplicates, so this already connects nearly all of it.
Its trees are then broadcast to the few outliers outside its largest component, and an outlier
stops probing once it matches that component. No edge between components is missed, since each has
an outlier as an endpoint.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.batches import (
    document_key,
    to_keyed_rows,
    map_columns,
    map_partitions,
)
from skyledger.llm.bktree import BKForest
from skyledger.llm.words import WHITESPACE_LOWERCASE_RULE, split_words
from skyledger.operators.components import connected_components, label_edges
from skyledger.operators.joins import lookup_join, skew_join
from skyledger.storage.workspace import materialize

SHINGLE_WORDS = 4
RADIUS = 4

# The maximum mean shard size, and the size above which a shard is split into several trees.
MEAN_SHARD_NODES = 64
TREE_NODES = 512
NODES_PER_SEARCH = 2**13

_SHARD = ("mask", "bits")
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return each input row's `key`, its `fingerprint` and the key of its group's `leader`.

    Groups are the connected components of fingerprints within Hamming distance `radius`.
    The leader is the document with the smallest id, nulls last. Null texts and texts without
    words have fingerprint 0 and are matched like any other.
    """
    fingerprints_df = _materialize_fingerprints(docs, shingle_words)
    members_df = materialize(
        _cluster_fingerprints(fingerprints_df, radius, tree_nodes), "components"
    )
    leaders_df = skew_join(
        members_df.drop("claim"), _select_leaders(members_df), ["component"]
    ).drop("component")
    return skew_join(fingerprints_df, leaders_df, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each group's leader with all of its columns, dropping exact duplicate rows too."""
    members_df = _cluster_fingerprints(
        _materialize_fingerprints(docs, shingle_words), radius, TREE_NODES
    )
    leaders_df = _select_leaders(members_df).select(F.col("leader").alias("key"))
    leader_rows_df = to_keyed_rows(docs).join(
        leaders_df.hint("shuffle_hash"), "key", "left_semi"
    )
    return leader_rows_df.dropDuplicates(["key"]).select("row.*")


def near_links(
    distinct_df: DataFrame, radius: int = RADIUS, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connectivity as all pairs within `radius`."""
    masks = shard_masks(distinct_df.count(), radius)
    shard_keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    sharded_df = distinct_df.select(
        "fingerprint", F.posexplode(shard_keys).alias("mask", "bits")
    )
    part_counts_df = sharded_df.groupBy(*_SHARD).agg(
        F.ceil(F.count("*") / tree_nodes).alias("parts")
    )
    oversized_df = materialize(part_counts_df.where("parts > 1"), "split-shards")
    parts_df = (
        lookup_join(sharded_df, oversized_df, _SHARD)
        .groupBy(
            *_SHARD, F.pmod(F.xxhash64("mask", "fingerprint"), "parts").alias("part")
        )
        .agg(F.collect_list("fingerprint").alias("nodes"))
        .where("size(nodes) > 1 OR part IS NOT NULL")
    )
    tree_schema = (
        "mask int, bits long, part long, nodes array<long>, parents array<int>"
    )
    trees_df = materialize(
        map_partitions(parts_df, _build_trees, tree_schema), "shard-trees"
    )
    self_probes_df = trees_df.selectExpr(
        "*", "nodes AS probes", "nodes AS strays", "0L AS crowd"
    )
    edges_df = _find_near_duplicate_links(self_probes_df, radius)
    if oversized_df.isEmpty():
        return edges_df
    cross_probes_df = _build_cross_tree_probes(
        trees_df.where("part IS NOT NULL"), edges_df, tree_nodes
    )
    return edges_df.union(_find_near_duplicate_links(cross_probes_df, radius))


def shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    With `radius + n` blocks of bits, at least `n` blocks are identical. More fingerprints require
    a larger `n`, which gives more masks but smaller shards.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"the radius must be from 0 to 31, not {radius}")
    num_blocks = radius + 1
    while num_fingerprints > MEAN_SHARD_NODES * 2 ** (
        64 * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_fn = partial(_compute_simhashes, shingle_words=shingle_words)
    fingerprints_df = map_columns(
        docs.select(document_key(), "text"), ["text"], simhash_fn, "fingerprint long"
    )
    return materialize(fingerprints_df, "fingerprints")


def _cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int, tree_nodes: int
) -> DataFrame:
    """Return each distinct `fingerprint`, its `component` and its leader candidate (`claim`)."""
    leader_sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(leader_sort_key).alias("claim")
        ),
        "distinct-fingerprints",
    )
    edges_df = near_links(distinct_df.select("fingerprint"), radius, tree_nodes)
    return _with_components(distinct_df, edges_df)


def _select_leaders(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("component").agg(F.min("claim")["key"].alias("leader"))


def _build_cross_tree_probes(
    trees_df: DataFrame, edges_df: DataFrame, block_size: int
) -> DataFrame:
    """Pair each tree of a split shard with each block of the shard's outliers (`probes`).

    `crowd` is the id of the shard's largest component; `strays` are the tree's nodes outside it.
    """
    nodes_df = trees_df.select(*_SHARD, "part", F.explode("nodes").alias("fingerprint"))
    nodes_df = materialize(_with_components(nodes_df, edges_df), "components")
    largest_components = nodes_df.groupBy(*_SHARD, "component").count().groupBy(*_SHARD)
    largest_components = largest_components.agg(
        F.max_by("component", "count").alias("crowd"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("blocks"),
    )
    outliers_df = lookup_join(
        nodes_df, materialize(largest_components, "crowds"), _SHARD
    ).where("component <> crowd")
    fingerprint_list = F.collect_list("fingerprint")
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    part_outliers_df = outliers_df.groupBy(*_SHARD, "part").agg(
        fingerprint_list.alias("strays")
    )
    trees_df = materialize(
        trees_df.join(part_outliers_df, [*_SHARD, "part"], "left"), "split-trees"
    )
    probes_df = outliers_df.groupBy(*_SHARD, "crowd", block.alias("block")).agg(
        fingerprint_list.alias("probes")
    )
    # Blocks are small but compute-heavy, so set the partition count to prevent coalescing.
    parallelism = trees_df.sparkSession.sparkContext.defaultParallelism
    return lookup_join(
        probes_df.repartition(parallelism, *_SHARD, "block"), trees_df, _SHARD, "inner"
    )


def _find_near_duplicate_links(searches_df: DataFrame, radius: int) -> DataFrame:
    # A task's spanning forest depends on row order. Materialize the edges so that losing an
    # executor cannot mix the output of two task attempts.
    searches_df = searches_df.select("nodes", "parents", "crowd", "strays", "probes")
    edges_df = map_partitions(
        searches_df, partial(_probe_batches, radius=radius), "source long, target long"
    )
    return materialize(edges_df, "near-links")


def _with_components(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    components_df = connected_components(
        edges_df.withColumn("tile", F.xxhash64("source"))
    )
    df = df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return df.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    words = split_words(texts, WHITESPACE_LOWERCASE_RULE)
    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = arrays.ranges(words.first[:-1], shingle_counts)
    text_indices = arrays.lengths_to_parent_indices(shingle_counts)
    hashes = arrays.digests(words.phrases(starts, starts + lengths[text_indices]))
    byte_counts = (
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    )
    majority = (
        2 * np.hstack([counts @ _BYTE_TO_BITS for counts in byte_counts])
        > shingle_counts[:, None]
    )
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _build_trees(batches):
    for batch in _split_by_node_count(batches):
        nodes, sizes = _flatten_with_lengths(batch["nodes"])
        parents = BKForest.grow(nodes, sizes).parents
        yield *batch.columns, pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(sizes), parents
        )


def _probe_batches(batches, radius: int):
    """Search the trees. A probe that matches the largest component skips its remaining trees."""
    largest_component, matched_probes = None, []
    for batch in _split_by_node_count(batches):
        for start, count in zip(*arrays.runs(batch["crowd"].to_numpy())):
            if batch["crowd"][start] != largest_component:
                largest_component = batch["crowd"][start]
                matched_probes = []
            *edges, matched_probes = _probe(
                batch.slice(start, count), radius, matched_probes
            )
            yield edges


def _probe(searches: pa.RecordBatch, radius: int, matched_probes: Sequence[int]):
    """Return a spanning forest's sources and targets, and the probes in the largest component."""
    (nodes, sizes), (probes, counts) = _flatten_with_lengths(
        searches["nodes"]
    ), _flatten_with_lengths(searches["probes"])
    forest = BKForest(nodes, _flatten_with_lengths(searches["parents"])[0], sizes)
    distinct, inverse = np.unique(np.concatenate([probes, nodes]), return_inverse=True)
    probe_ids, node_ids = np.split(inverse, [len(probes)])
    is_active = ~np.isin(probes, matched_probes)
    active_ids = probe_ids[is_active]
    labels = np.arange(len(distinct))
    for probe_indices, match_indices in forest.search(
        probes[is_active], arrays.lengths_to_parent_indices(counts)[is_active], radius
    ):
        sources = labels[active_ids[probe_indices]]
        targets = labels[node_ids[match_indices]]
        if (is_new := sources != targets).any():
            merged = label_edges(
                pd.DataFrame({"source": sources[is_new], "target": targets[is_new]})
            )
            labels[merged["node"].to_numpy()] = merged["component"].to_numpy()
            labels = labels[labels]
    has_parent = labels != np.arange(len(distinct))
    largest_component_labels = labels[
        node_ids[~np.isin(nodes, searches["strays"].flatten())]
    ]
    is_matched = ~is_active | np.isin(labels[probe_ids], largest_component_labels)
    return (
        distinct[has_parent],
        distinct[labels[has_parent]],
        np.unique(probes[is_matched]),
    )


def _split_by_node_count(batches):
    for batch in batches:
        for row_slice in arrays.slice_by_weight(
            _flatten_with_lengths(batch["nodes"])[1], NODES_PER_SEARCH
        ):
            yield batch[row_slice]


def _flatten_with_lengths(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
