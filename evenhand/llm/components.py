"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.frames import salted_join
from evenhand.llm.scratch import ScratchDirectory

# Graphs with at most this many edges (16 bytes each) are resolved in a single task, without a shuffle.
MAX_TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    Each edge is a (``node``, ``other``) pair with ``other < node``. The steps rewire edges until every component is a
    star centred on its smallest node. The edge count never grows, and no step collects a node's full adjacency list.
    """
    edges = scratch.store(edges.select("node", "other"))
    if edges.count() <= MAX_TASK_EDGES:
        return scratch.store(
            edges.coalesce(1).mapInArrow(
                _resolve_local_components, "node long, component long"
            )
        )
    for step in cycle([_large_star, _small_star]):
        edges = scratch.store(edges.select("node", "other").distinct())
        nodes = scratch.store(
            edges.unionByName(_reverse_edges(edges))
            .groupBy("node")
            .agg(
                F.least(F.min("other"), "node").alias("component"),
                F.count("*").alias("degree"),
            )
        )
        if nodes.filter("component < node AND degree > 1").isEmpty():
            return nodes.drop("degree")
        edges = step(edges, nodes)


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find in memory: link each root to its smallest adjacent root and compress paths until convergence."""
    edges = np.vstack(
        [
            np.empty((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[roots[endpoints[:, 0]] != roots[endpoints[:, 1]]]):
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("other AS node", "node AS other")


def _link_to_min_neighbour(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each edge's destination to the smallest of its source and the source's neighbours."""
    joined = salted_join(edges, nodes, "node", "degree", F.col("other"))
    return joined.selectExpr("other AS node", "component AS other")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return _link_to_min_neighbour(_reverse_edges(edges), nodes)


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return (
        _link_to_min_neighbour(edges, nodes)
        .unionByName(nodes.selectExpr("node", "component AS other"))
        .filter("other < node")
    )
