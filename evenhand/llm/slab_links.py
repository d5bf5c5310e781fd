"""Find connected components within candidate groups without materializing all candidate pairs.

Each task takes one chunk of a group (the ``slab`` column), compares only members that are not yet connected, and
returns at most one edge per member. Multi-chunk groups are partitioned twice with independent hashes, which connects
large clusters of near-duplicates in linear work. Members that remain disconnected and cannot be filtered out are
then compared across chunk pairs, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.components import connected_components
from evenhand.llm.frames import broadcast_if_small, shuffle_partitions
from evenhand.llm.scratch import ScratchDirectory
from evenhand.plans.bounded import materialize, materialize_and_count
from evenhand.plans.joins import lookup_join

SLAB_NODES = 1024
SLAB_VALUES = 500_000
# With up to this many chunks outside a group's largest component, direct comparison is cheaper than prefiltering.
MAX_UNSCREENED_SLABS = 4

# Takes a member index and an array of candidate indices, and returns which candidates link to that member.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Filters (``node``, ``component``) rows to those that may link to a node in another component.
CandidateFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChunkLinker:
    """Link the members of candidate groups chunk by chunk.

    ``payloads`` has one row per ``node``. ``compare`` builds a link predicate from the payloads of a task's members.
    """

    payloads: DataFrame
    compare: Callable[[pa.Table], LinkPredicate]
    screen: CandidateFilter
    scratch: ScratchDirectory

    def components(self, members: DataFrame) -> DataFrame:
        """Return each linked ``node`` with the smallest reachable node as its ``component``.

        ``members`` has ``group``, ``node`` and payload ``size`` columns. A node may belong to multiple groups.
        """
        n_slabs = F.col("n_slabs")
        chunk_counts = members.groupBy("group").agg(
            _chunk_count(F.count("*"), F.sum("size")).alias("n_slabs")
        )
        large_groups, n_large_groups = materialize_and_count(
            chunk_counts.filter(n_slabs > 1)
        )
        members = lookup_join(members, large_groups, ["group"], "left").fillna(
            {"n_slabs": 1}
        )
        first_chunk = _assign_chunk(n_slabs, 1)
        second_chunk = n_slabs + _assign_chunk(n_slabs, 2)
        chunk_ids = F.explode(
            F.when(n_slabs > 1, F.array(first_chunk, second_chunk)).otherwise(
                F.array(first_chunk)
            )
        )
        assignments = members.withColumn("slab", chunk_ids).withColumns(
            {"partner": F.col("slab"), "component": F.col("node")}
        )
        initial_components = connected_components(
            self._edges(assignments), self.scratch
        )
        if not n_large_groups:
            return initial_components

        labelled = members.filter(n_slabs > 1).join(
            broadcast_if_small(initial_components), "node", "left"
        )
        large_group_members = labelled.withColumn(
            "component", F.coalesce("component", "node")
        )
        plans = self._plans(large_group_members)
        if (max_outer_chunks := plans.agg(F.max("n_outer")).first()[0]) is None:
            return initial_components
        if max_outer_chunks > MAX_UNSCREENED_SLABS:
            candidates = self.screen(
                large_group_members.select("node", "component").distinct()
            )
            large_group_members = self.scratch.store(
                large_group_members.join(candidates, "node", "left_semi")
            )
            plans = self._plans(large_group_members)
        return connected_components(
            self._edges(_explode_chunk_pairs(large_group_members, plans)).union(
                initial_components
            ),
            self.scratch,
        )

    def _plans(self, members: DataFrame) -> DataFrame:
        """Return each multi-component group's largest component and the chunk counts inside and outside it."""
        largest_n_nodes = F.col("largest.n_nodes")
        largest_size = F.col("largest.size")
        return materialize(
            members.groupBy("group", "component")
            .agg(F.count("*").alias("n_nodes"), F.sum("size").alias("size"))
            .groupBy("group")
            .agg(
                F.max(F.struct("n_nodes", "size", "component")).alias("largest"),
                *[F.sum(name).alias(name) for name in ("n_nodes", "size")],
            )
            .filter(F.col("n_nodes") > largest_n_nodes)
            .select(
                "group",
                F.col("largest.component").alias("largest"),
                _chunk_count(largest_n_nodes, largest_size).alias("n_inner"),
                _chunk_count(
                    F.col("n_nodes") - largest_n_nodes, F.col("size") - largest_size
                ).alias("n_outer"),
            )
        )

    def _edges(self, assignments: DataFrame) -> DataFrame:
        compare = self.compare
        pair_keys = ["group", "lower", "upper"]
        pair_columns = F.least("slab", "partner").alias("lower"), F.greatest(
            "slab", "partner"
        ).alias("upper")
        return (
            assignments.select("group", "node", "component", "slab", *pair_columns)
            .join(self.payloads.hint("merge"), "node")
            # The cost of a chunk pair isn't proportional to its size, so prevent AQE from coalescing partitions.
            .repartition(shuffle_partitions(assignments.sparkSession), *pair_keys)
            .groupBy(*pair_keys)
            .applyInArrow(
                lambda members: _find_spanning_edges(members, compare),
                "node long, other long",
            )
        )


def _explode_chunk_pairs(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one row per member and chunk to compare against, skipping pairs within a group's largest component."""
    is_inner = F.col("component") == F.col("largest")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    n_partners = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        lookup_join(members, plans, ["group"])
        .withColumn(
            "slab",
            F.when(is_inner, n_outer + _assign_chunk(n_inner, 3)).otherwise(
                _assign_chunk(n_outer, 3)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
    )


def _chunk_count(n_nodes: Column, size: Column) -> Column:
    return F.least(
        F.ceil(F.greatest(n_nodes / SLAB_NODES, size / SLAB_VALUES)), n_nodes
    )


def _assign_chunk(n_slabs: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), n_slabs)


def _find_spanning_edges(
    members: pa.Table, compare: Callable[[pa.Table], LinkPredicate]
) -> pa.Table:
    """Return edges from each component in a chunk or chunk pair to the smallest component connected to it."""
    members = members.sort_by("slab")
    lower = members["lower"][0].as_py()
    upper = members["upper"][0].as_py()
    components = members["component"].to_numpy()
    n_lower = int(np.sum(members["slab"].to_numpy() == lower))
    is_linked = compare(members)
    roots = components.copy()
    for probe in range(n_lower):
        start = probe + 1 if lower == upper else n_lower
        candidates = start + np.flatnonzero(roots[start:] != roots[probe])
        if len(candidates) and len(matches := candidates[is_linked(probe, candidates)]):
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": components, "other": roots}).filter(roots < components)
