"""Connected components of a graph whose edges are mostly local, such as cells on a map.

Components are first computed locally within each map tile. This leaves a much smaller graph of
partial components that meet at tile boundaries. That graph is contracted with joins (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020) until its edges fit in one task.
The number of iterations does not depend on the graph's diameter.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import runs_in_tasks
from skyledger.storage.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by a representative node.

    `edges` has `source`, `target` and `tile`. Any tiling gives the same components, but one that
    co-locates nearby edges reduces the merging needed at tile boundaries.
    """
    tiled = edges.repartition("tile").sortWithinPartitions("tile")
    local_labels = materialize(_label_in_chunks(tiled, edges_per_task), "graph-pieces")
    nodes = (
        local_labels.groupBy("node")
        .agg(F.collect_set("component").alias("pieces"))
        .withColumn("component", F.array_min("pieces"))
    )
    boundary_edges = nodes.select(
        F.col("component").alias("source"), F.explode("pieces").alias("target")
    )
    merged_labels = _label_by_contraction(boundary_edges, edges_per_task, seed=0)
    return _relabel(nodes.select("node", "component"), "component", merged_labels)


def _label_by_contraction(
    edges: DataFrame, edges_per_task: int, seed: int
) -> DataFrame:
    edges = materialize(edges.where("source <> target").distinct(), "graph-edges")
    if edges.count() <= edges_per_task:
        return materialize(
            _label_in_chunks(edges.coalesce(1), edges_per_task), "graph-labels"
        )

    # Map each node to the node with the lowest hash among itself and its neighbours.
    def hash_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(hash_sort_key("source"), hash_sort_key("target"))
    labels = (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            min_endpoint.alias("end"),
        )
        .groupBy("node")
        .agg(F.min("end")["node"].alias("component"))
    )
    labels = materialize(labels, "graph-moves")
    contracted = _relabel(_relabel(edges, "source", labels), "target", labels)
    return _relabel(
        labels, "component", _label_by_contraction(contracted, edges_per_task, seed + 1)
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    relabelled = df.join(mapping, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.select(*df.columns)


def _label_in_chunks(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += len(batch)
            if edge_count >= edges_per_task:
                yield label_edges(pd.concat(chunk))
                chunk, edge_count = [], 0
        if edge_count:
            yield label_edges(pd.concat(chunk))

    node_type = edges.schema["source"].dataType.simpleString()
    return edges.select("source", "target").mapInPandas(
        label_partition, f"node {node_type}, component {node_type}"
    )


@runs_in_tasks
def label_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Label one chunk's components using union-find (smallest root) with path compression."""
    codes, nodes = pd.factorize(pd.concat([edges["source"], edges["target"]]))
    endpoints = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})
