"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup
from signyard.sources.workspace import materialize

# Finish in a single task once the contracted graph has at most this many edges (8 MB).
SMALL_GRAPH_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``component``, the id of one member.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    This contracts the graph by a constant factor regardless of diameter (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Parent selection uses partial
    aggregation, so high-degree nodes do not cause skew.
    """
    edges = materialize(edges.select("a", "b"))
    parent_maps = []
    while edges.count() > max_local_edges:
        parent_maps.append(materialize(_select_parents(edges, seed=len(parent_maps))))
        edges = materialize(_contract_edges(edges, parent_maps[-1]))

    labels = edges.coalesce(1).mapInArrow(
        _label_small_graph, "node long, component long"
    )
    for parent_map in reversed(parent_maps):
        parent_labels = labels.withColumnRenamed("node", "parent")
        labels = salted_lookup(parent_map, parent_labels, ["parent"], ["node"]).select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return labels


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS parent"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(parent, xxhash64(parent, {seed})) AS parent")
    )


def _contract_edges(edges: DataFrame, parent_map: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint in "ab":
        parents = parent_map.toDF(endpoint, f"new_{endpoint}")
        relabeled = salted_lookup(
            relabeled, parents, [endpoint], ["a", "b"], keys_like=edges
        )
    cross_edges = relabeled.filter("new_a <> new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components in memory using vectorized union-find with path compression."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, indexes = np.unique(np.hstack(endpoints), return_inverse=True)
    a, b = indexes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
