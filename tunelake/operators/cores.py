"""Exact k-core decomposition of a graph given as cliques: groups whose members are all neighbours.

Each node's core estimate starts at its degree and is replaced by the h-index of its neighbours' estimates until
convergence (Montresor et al., "Distributed k-Core Decomposition", 2013). This needs only the number of neighbours with
each estimate, so large groups are never expanded into edges. Nodes in the same set of large groups form an equivalence
class (a `crowd`) and have the same neighbours in those groups, which are counted once per class.

Once few estimates are changing, iterations become incremental: only the neighbours of changed nodes are recomputed,
and only the delta is stored. A decrease would still propagate along a chain at one node per iteration, so a periodic
cascade step lowers entire chains at once.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tunelake.operators.graph import symmetrize_edges, connected_components
from tunelake.operators.joins import lookup_join, repeated_join
from tunelake.operators.numbering import NumberedGraph
from tunelake.operators.reshape import explode_pairs
from tunelake.runtime.scratch import IterationState, materialize, stores_result
from tunelake.runtime.sizing import is_broadcastable

# Update incrementally while at most this fraction of the nodes has changed since the last full iteration.
_SMALL_FRACTION = 0.1
# The cascade step first runs in this iteration, and again each time the iteration count doubles.
_FIRST_CASCADE_ROUND = 8


@dataclass(frozen=True)
class _Crowds:
    """Equivalence classes of nodes that belong to the same set of large groups.

    `members` maps each `node` to its class (`crowd`). `contacts` pairs each class with every `other` class that it
    shares a large group with, including itself.
    """

    members: DataFrame
    contacts: DataFrame

    @classmethod
    def of(cls, memberships: DataFrame) -> "_Crowds":
        # Identify a node's set of groups by a 128-bit digest, so the set never has to be collected.
        digest = struct(
            *[
                bit_xor(xxhash64(lit(half), "group")).alias(half)
                for half in ("high", "low")
            ]
        )
        members = materialize(memberships.groupBy("node").agg(digest.alias("crowd")))
        with_classes = lookup_join(memberships, members, ["node"], spread_by="group")
        group_classes = materialize(with_classes.select("group", "crowd").distinct())
        class_pairs = lookup_join(
            group_classes,
            group_classes.toDF("group", "other"),
            ["group"],
            spread_by="crowd",
        )
        return cls(members, materialize(class_pairs.drop("group").distinct()))

    def not_covering(self, edges: DataFrame) -> DataFrame:
        """Filter the materialized `edges` to those whose endpoints share no large group."""
        with_classes = lookup_join(
            edges, self.members.toDF("src", "crowd"), ["src"], "left", spread_by="dst"
        )
        with_classes = lookup_join(
            with_classes,
            self.members.toDF("dst", "other"),
            ["dst"],
            "left",
            spread_by="src",
        )
        return lookup_join(
            with_classes, self.contacts, ["crowd", "other"], "anti", spread_by="src"
        ).select("src", "dst")

    def around(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share a large group with any of `nodes`."""
        node_classes = (
            self.members.join(nodes, "node", "semi")
            .select(col("crowd").alias("other"))
            .distinct()
        )
        adjacent_classes = (
            lookup_join(
                self.contacts, node_classes, ["other"], "semi", spread_by="crowd"
            )
            .select("crowd")
            .distinct()
        )
        return lookup_join(
            self.members, adjacent_classes, ["crowd"], "semi", spread_by="node"
        ).select("node")

    def neighbour_values(self, cores: DataFrame) -> DataFrame:
        """Return the `count` of each `core` estimate among each `node`'s neighbours in large groups."""
        member_cores = cores.join(self.members, "node")
        class_counts = member_cores.groupBy(col("crowd").alias("other"), "core").count()
        adjacent_counts = lookup_join(
            self.contacts, class_counts, ["other"], spread_by="crowd"
        )
        class_histograms = adjacent_counts.groupBy("crowd", "core").agg(
            F.sum("count").alias("count")
        )
        own_cores = member_cores.withColumnRenamed("core", "own")
        node_histograms = lookup_join(
            own_cores,
            class_histograms,
            ["crowd"],
            spread_by="node",
            keys_like=self.members,
        )
        count_excluding_self = col("count") - (col("core") == col("own")).cast("long")
        return node_histograms.select(
            "node", "core", count_excluding_self.alias("count")
        )


def _h_index(neighbour_cores: DataFrame) -> DataFrame:
    """Compute each `node`'s h-index: the largest h such that h of its neighbours' `core` estimates are at least h.

    Counts are pre-aggregated, so each window partition has one row per distinct estimate.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("core"))
    )
    counts = neighbour_cores.groupBy("node", "core").agg(F.sum("count").alias("count"))
    return (
        counts.withColumn("bound", least("core", cumulative_count))
        .groupBy("node")
        .agg(F.max("bound").alias("core"))
    )


@dataclass(frozen=True)
class _Adjacency:
    """Neighbour lookups over explicit edges, which `follow` joins on `src`, and over large groups (`crowds`)."""

    follow: Callable[[DataFrame], DataFrame]
    crowds: _Crowds | None

    def values(self, cores: DataFrame) -> DataFrame:
        """Return the `count` of each `core` estimate among every `node`'s neighbours."""
        counts = (
            self.follow(cores.toDF("src", "core"))
            .select("dst", "core", lit(1))
            .toDF("node", "core", "count")
        )
        return (
            counts.union(self.crowds.neighbour_values(cores)) if self.crowds else counts
        )

    def values_near(self, lowered: DataFrame, cores: DataFrame) -> DataFrame:
        """Compute `values` only for the `lowered` nodes and for the neighbours whose estimates they may affect."""
        min_lowered_cores = (
            self.follow(lowered.toDF("src", "core"))
            .groupBy("dst")
            .agg(F.min("core"))
            .toDF("node", "low")
        )
        higher_neighbours = min_lowered_cores.join(cores, "node").filter(
            col("core") > col("low")
        )
        affected = higher_neighbours.select("node").union(lowered.select("node"))
        affected = materialize(
            (
                affected.union(self.crowds.around(lowered)) if self.crowds else affected
            ).distinct()
        )
        affected_edges = materialize(
            self.follow(affected.toDF("src")).select(col("src").alias("node"), "dst")
        )
        if is_broadcastable(affected_edges):
            neighbour_cores = cores.toDF("dst", "core").join(
                broadcast(affected_edges), "dst"
            )
        else:
            neighbour_cores = lookup_join(
                affected_edges, cores.toDF("dst", "core"), ["dst"], spread_by="node"
            )
        counts = neighbour_cores.select("node", "core", lit(1).alias("count"))
        return (
            counts.union(
                self.crowds.neighbour_values(cores).join(affected, "node", "semi")
            )
            if self.crowds
            else counts
        )

    def toppled(self, cores: DataFrame) -> DataFrame:
        """Run the cascade step: decrement the estimates of nodes with too little support and of their dependents.

        A node with estimate k and exactly k neighbours at k or above has no slack. Adjacent nodes with no slack and
        equal estimates depend on each other, so their whole connected component is decremented together.
        """
        own_core = col("own")
        counts = (
            self.values(cores)
            .groupBy("node", "core")
            .agg(F.sum("count").alias("count"))
        )
        support = F.sum(when(col("core") >= own_core, col("count")).otherwise(0))
        slack = (
            counts.join(cores.toDF("node", "own"), "node")
            .groupBy("node", own_core)
            .agg((support - own_core).alias("spare"))
        )
        critical_nodes = materialize(slack.filter(col("spare") <= 0))
        outgoing_edges = self.follow(
            critical_nodes.select(col("node").alias("src"), own_core)
        )
        critical_edges = lookup_join(
            outgoing_edges,
            critical_nodes.withColumnRenamed("node", "dst"),
            ["dst", "own"],
            "semi",
            spread_by="src",
        )
        components = materialize(connected_components(critical_nodes, critical_edges))
        unsupported = components.filter(col("spare") < 0).select("component").distinct()
        return lookup_join(
            components, unsupported, ["component"], "semi", spread_by="node"
        ).select("node", own_core - 1)


def _merged(base: DataFrame, delta: DataFrame) -> DataFrame:
    joined = base.join(
        delta.select("node", col("core").alias("lowered")), "node", "left"
    )
    return joined.select("node", least("core", "lowered").alias("core"))


def _get_lowered_cores(cores: DataFrame, proposed: DataFrame) -> DataFrame:
    lowered = (
        proposed.toDF("node", "lowered")
        .join(cores, "node")
        .filter(col("lowered") < col("core"))
    )
    return lowered.select(
        "node", col("lowered").alias("core"), lit(True).alias("is_new")
    )


@stores_result
def _converge_cores(edges: DataFrame, crowds: _Crowds | None) -> DataFrame:
    neighbour_counts = edges.select(col("src").alias("node"), lit(1).alias("count"))
    if crowds:
        zero_cores = crowds.members.select("node", lit(0).alias("core"))
        neighbour_counts = neighbour_counts.union(
            crowds.neighbour_values(zero_cores).drop("core")
        )
    degrees = neighbour_counts.groupBy("node").agg(F.sum("count").alias("degree"))
    base = IterationState(degrees.toDF("node", "core"))
    # An incremental update takes more steps than a full iteration, so it doesn't pay off on a small graph.
    max_delta_count = (
        0 if is_broadcastable(edges) else _SMALL_FRACTION * base.rows.count()
    )
    with repeated_join(edges, "src", spread_by="dst") as join_edges:
        adjacency = _Adjacency(join_edges, crowds)
        delta = IterationState(
            _get_lowered_cores(base.rows, _h_index(adjacency.values(base.rows)))
        )
        for iteration in itertools.count(1):
            new_change_count, delta_count = delta.rows.agg(
                count_if("is_new"), count("*")
            ).first()
            cores = _merged(base.rows, delta.rows)
            if not new_change_count:
                return degrees.join(cores, "node")
            if iteration >= _FIRST_CASCADE_ROUND and iteration.bit_count() == 1:
                previous_delta, proposed = delta.rows, adjacency.toppled(cores)
            elif delta_count > max_delta_count:
                base.advance(cores)
                previous_delta, cores, proposed = (
                    delta.rows.limit(0),
                    base.rows,
                    _h_index(adjacency.values(base.rows)),
                )
            else:
                previous_delta, new_changes = delta.rows.withColumn(
                    "is_new", lit(False)
                ), delta.rows.filter("is_new")
                proposed = _h_index(
                    adjacency.values_near(new_changes.drop("is_new"), cores)
                )
            changes = (
                _get_lowered_cores(cores, proposed)
                .union(previous_delta)
                .groupBy("node")
            )
            delta.advance(
                changes.agg(
                    F.min("core").alias("core"), bool_or("is_new").alias("is_new")
                )
            )


def compute_core_numbers(groups: DataFrame, max_pairwise_size: int = 100) -> DataFrame:
    """Compute the `degree` and `core` number of every `node` with at least one neighbour.

    `groups` must be materialized and have an array of distinct `members`. Groups with more than `max_pairwise_size`
    members count as large and aren't expanded into edges.
    """
    is_large = size("members") > max_pairwise_size
    edges = explode_pairs(
        groups.filter(~is_large).select("members"), "members", "src", "dst"
    )
    if groups.filter(is_large).isEmpty():
        graph = NumberedGraph.of(edges)
        return graph.with_ids(
            _converge_cores(materialize(symmetrize_edges(graph.edges)), None), "node"
        )

    large_groups = groups.filter(is_large).withColumn(
        "group", monotonically_increasing_id()
    )
    memberships = materialize(
        large_groups.select(explode("members").alias("node"), "group")
    )
    # Add self-loops so that nodes that appear only in large groups also get a numeric id.
    graph = NumberedGraph.of(edges.union(memberships.select("node", "node")))
    crowds = _Crowds.of(materialize(graph.with_numbers(memberships, "node")))
    symmetric_edges = materialize(
        symmetrize_edges(graph.edges.filter(col("src") != col("dst")))
    )
    return graph.with_ids(
        _converge_cores(materialize(crowds.not_covering(symmetric_edges)), crowds),
        "node",
    )
