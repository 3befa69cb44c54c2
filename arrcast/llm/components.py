"""Connected components of a graph given as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrcast.llm.batches import rebatch_by_key
from arrcast.sources.scratch import RollingMaterializer

EDGES_PER_BATCH = 1_000_000
MERGED_EDGES_SCHEMA = "node long, parent long, own boolean"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given edges (a, b) of type long.

    Root nodes are omitted from the result. Each iteration first merges edges locally within a task,
    which never increases the edge count, then applies pointer jumping to halve path lengths. Pointer
    jumping is a plain join, so Spark can split the skewed partition of a high-degree node.
    """
    edges = build_parent_edges(input_edges)
    materializer = RollingMaterializer()
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        forest = materializer.store(
            partitioned_edges.mapInArrow(_merge_local_components, MERGED_EDGES_SCHEMA)
        )
        parents = forest.filter("own").selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        if (
            forest.filter("NOT own").isEmpty()
            and forest.join(parents, "parent", "semi").count() == 0
        ):
            return forest.selectExpr("node", "parent AS root")
        edges = forest.join(parents, "parent", "left").selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )


def build_parent_edges(input_edges: DataFrame) -> DataFrame:
    """Return edges from `node` to a smaller `parent` with the same connectivity, merged without a shuffle.

    Each task emits one edge per node, so even a high-degree node with the largest ID receives only
    one edge from each task.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    return edges.mapInArrow(_merge_local_components, MERGED_EDGES_SCHEMA).drop("own")


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return `roots`, the smallest index connected to each index, after adding the edges from `src` to `dst`."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its local component. `own` marks rows from the task that owns the node."""
    for edges in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
        nodes, node_indices = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        children, parents = np.split(node_indices, 2)
        roots = nodes[merge_roots(np.arange(len(nodes)), children, parents)]
        is_owned = np.zeros(len(nodes), bool)
        is_owned[children] = True
        yield pa.record_batch({"node": nodes, "parent": roots, "own": is_owned}).filter(
            nodes != roots
        )
