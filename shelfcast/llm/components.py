"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each iteration, every task contracts the edges in its own bounded-size partition. Like a map-side
combiner, this doesn't change the result, and it eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import Batches
from shelfcast.llm.frames import salted_left_join
from shelfcast.session import materialise


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node. These root nodes get no row of their own.

    `edges` must have integer columns `high` and `low`, with `high > low`.
    """
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        edges = materialise(edges)
        n_tasks = max(edges.count() // links_per_task + 1, n_cores)
        partitioned_edges = edges.repartitionByRange(n_tasks, "low", "high")
        edges = materialise(
            partitioned_edges.mapInArrow(_contracted, "high long, low long")
        )
        if _has_converged(edges):
            return edges.selectExpr("high AS node", "low AS component")
        edges = _small_star(materialise(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return (
        salted_left_join(edges, min_neighbours, "low", spread_by="high")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = salted_left_join(
        edges,
        edges.groupBy("high").agg(F.min("low").alias("least")),
        "high",
        spread_by="low",
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _contracted(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Contract each connected component within a partition into a star rooted at its smallest node."""
    edge_arrays = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"high": nodes[leaves], "low": nodes[root[leaves]]})
