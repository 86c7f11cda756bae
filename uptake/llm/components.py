"""Find connected components by contracting a graph until it fits in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.operators.skew import left_join_lookup
from uptake.workspace import stored

EDGE_SCHEMA = "a long, b long"
# This many edges use roughly 100 MB of memory in a task.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each `node` and its component's `root`, given materialized edges from `a` to `b`.

    Each node is merged into the first node of its neighbourhood in a random order. This leaves a
    constant fraction of the nodes regardless of graph shape, and is repeated until at most
    `links_per_task` edges remain. Neighbourhoods are only aggregated, never collected into lists.
    """
    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "other")
    candidates = symmetric_edges.select(
        "node", F.explode(F.array("node", "other")).alias("other")
    )
    min_hash_neighbour = F.min_by("other", F.xxhash64(F.lit(seed), "other"))
    hubs = stored(candidates.groupBy("node").agg(min_hash_neighbour.alias("hub")))

    source_mapped = left_join_lookup(
        edges.toDF("node", "b"), hubs, "node", "b"
    ).selectExpr("hub AS a", "b AS node")
    hub_edges = left_join_lookup(source_mapped, hubs, "node", "a").filter("a != hub")
    contracted = stored(
        hub_edges.selectExpr("least(a, hub) AS a", "greatest(a, hub) AS b").distinct()
    )
    if contracted.count() > links_per_task:
        roots = connected_components(contracted, links_per_task, seed + 1)
    else:
        roots = stored(
            contracted.repartition(1).mapInArrow(_reduce_to_star_edges, EDGE_SCHEMA)
        )
    node_roots = left_join_lookup(hubs, roots.toDF("hub", "root"), "hub", "node")
    return stored(node_roots.select("node", F.coalesce("root", "hub").alias("root")))


def build_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a minimal star, with edges from all other nodes to its smallest."""
    nodes, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = indices[: len(a)], indices[len(a) :], np.arange(len(nodes))
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root[is_leaf]]


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        yield pa.record_batch(
            list(build_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["a", "b"],
        )
