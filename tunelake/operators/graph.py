"""Iterative graph algorithms over edges (`src`, `dst`) and per-`node` state.

Each iteration is a join followed by an aggregation with a map-side combine, so a node's neighbours are never collected
in one task. State is checkpointed to shared storage every few iterations, which bounds recomputation on executor loss.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tunelake.operators.aggregates import union_by_name
from tunelake.operators.joins import lookup_join, repeated_join
from tunelake.runtime.scratch import IterationState, materialize

Step = Callable[[DataFrame], DataFrame]

_CHECKPOINT_INTERVAL = 5
# Virtual PageRank node holding the mass that is distributed uniformly (teleportation and dangling nodes).
_POOL_NODE = -1


def symmetrize_edges(edges: DataFrame, *, with_loops: bool = False) -> DataFrame:
    """Return the distinct edges in both directions, optionally with a self-loop for every node."""
    endpoint_pairs = [("src", "dst"), ("dst", "src")] + (
        [("src", "src"), ("dst", "dst")] if with_loops else []
    )
    edge_structs = [
        struct(col(src_col).alias("src"), col(dst_col).alias("dst"))
        for src_col, dst_col in endpoint_pairs
    ]
    return edges.select(inline(array(*edge_structs))).distinct()


def _rename_node_to_src(state: DataFrame) -> DataFrame:
    return state.withColumnRenamed("node", "src")


def _majority_label(votes: DataFrame) -> DataFrame:
    """Return the most frequent `label` for each `dst`, breaking ties by the lowest label."""
    label_counts = votes.groupBy(col("dst").alias("node"), "label").count()
    return label_counts.groupBy("node").agg(
        F.min(struct(-col("count"), "label"))["label"].alias("label")
    )


def _chain_steps(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Chain several steps into one query plan. `step` must use its input only once, or the plan grows exponentially."""
    for _ in range(iterations):
        state = step(state)
    return state


def _iterate(initial_state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Apply `step` for `iterations` iterations with periodic checkpoints and return the materialized state."""
    state = IterationState(
        _chain_steps(initial_state, step, min(_CHECKPOINT_INTERVAL, iterations))
    )
    for completed in range(_CHECKPOINT_INTERVAL, iterations, _CHECKPOINT_INTERVAL):
        state.advance(
            _chain_steps(
                state.rows, step, min(_CHECKPOINT_INTERVAL, iterations - completed)
            )
        )
    return state.rows


def _build_transition_weights(
    edges: DataFrame, out_degrees: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the `share` of mass that each `src` sends to each `dst` per iteration, including the virtual pool node.

    The pool node sends its mass to every node. Mass entering a dangling node must be redistributed to all nodes in the
    next iteration, so it is also sent to the pool node. No iteration then needs a global sum from the previous one,
    which lets several iterations run as one job.
    """
    pool_node = lit(_POOL_NODE).cast("long")
    edges_with_degree = lookup_join(
        edges, out_degrees.toDF("src", "fan_out"), ["src"], spread_by="dst"
    )
    edge_weights = edges_with_degree.select(
        "src", "dst", (damping / col("fan_out")).alias("share")
    )
    dangling_nodes = out_degrees.filter(col("fan_out") == 0).select(
        col("node").alias("dst")
    )
    dangling_weights = lookup_join(
        edge_weights, dangling_nodes, ["dst"], "semi", spread_by="src", keys_like=edges
    )
    pool_weights = (
        dangling_weights.select("src", "share")
        .union(out_degrees.select(pool_node, (col("fan_out") == 0).cast("double")))
        .groupBy("src")
        .agg(pool_node, F.sum("share") * damping / node_count)
    )
    return edge_weights.union(out_degrees.select(pool_node, "node", lit(1.0))).union(
        pool_weights
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each integer-encoded `node` over the distinct edges.

    The mass of dangling nodes (those without outgoing edges) is redistributed uniformly.
    """
    edges = materialize(edges.distinct())
    endpoints = edges.select(
        posexplode(array("dst", "src")).alias("is_outgoing", "node")
    )
    out_degrees = materialize(
        endpoints.groupBy("node").agg(F.sum("is_outgoing").alias("fan_out"))
    )
    node_count = max(1, out_degrees.count())
    weights = materialize(
        _build_transition_weights(edges, out_degrees, damping, node_count)
    )

    # Mass is the score scaled by the node count, so every node starts at 1.
    initial_pool = out_degrees.agg(
        lit(_POOL_NODE),
        1 - damping + damping * count_if(col("fan_out") == 0) / node_count,
    )
    initial_state = out_degrees.select("node", lit(1.0).alias("mass")).union(
        initial_pool
    )
    incoming_mass = F.sum(col("mass") * col("share")) + when(
        col("dst") == _POOL_NODE, 1 - damping
    ).otherwise(0)
    with repeated_join(weights, "src", spread_by="dst") as join_edges:

        def step(state: DataFrame) -> DataFrame:
            return (
                join_edges(_rename_node_to_src(state))
                .groupBy("dst")
                .agg(incoming_mass)
                .toDF("node", "mass")
            )

        final_state = _iterate(initial_state, step, iterations)
    return final_state.filter(col("node") != _POOL_NODE).select(
        "node", (col("mass") / node_count).alias("score")
    )


def label_propagation(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign each `node` a `label` by repeated majority vote over the node itself and its neighbours."""
    undirected_edges = materialize(symmetrize_edges(edges, with_loops=True))
    # All labels are initially distinct, so the first iteration is always a tie that resolves to the lowest id.
    initial_labels = undirected_edges.groupBy(col("dst").alias("node")).agg(
        F.min("src").alias("label")
    )
    with repeated_join(undirected_edges, "src", spread_by="dst") as join_edges:
        return _iterate(
            initial_labels,
            lambda labels: _majority_label(join_edges(_rename_node_to_src(labels))),
            iterations - 1,
        )


def _min_parent_per_child(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("as_child"), count("*").alias("in_all")
    )
    return degrees.filter((col("as_child") > 0) & (col("in_all") > 1)).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column holding the lowest node reachable from each `node`, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which collapse a chain of n nodes in about log n iterations and never increase the edge count.
    """
    child = col("child")
    parent = col("parent")
    min_parent = col("lowest")
    oriented_edges = edges.select(
        greatest("src", "dst").alias("child"), least("src", "dst").alias("parent")
    )
    links = IterationState(oriented_edges.filter(child != parent).distinct())
    while not _is_star_forest(links.rows):
        grandparents = _min_parent_per_child(links.rows).toDF("parent", "lowest")
        with_grandparent = lookup_join(
            links.rows, grandparents, ["parent"], "left", spread_by="child"
        )
        links.advance(
            with_grandparent.select(child, coalesce(min_parent, parent).alias("parent"))
        )

        with_min_parent = lookup_join(
            links.rows, _min_parent_per_child(links.rows), ["child"], spread_by="parent"
        )
        new_child = when(parent == min_parent, child).otherwise(parent)
        links.advance(
            with_min_parent.select(
                new_child.alias("child"), min_parent.alias("parent")
            ).distinct()
        )
    labelled = nodes.join(links.rows.toDF("node", "component"), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _breadth_first_search(seeds: DataFrame, step: Step) -> DataFrame:
    """Expand the frontier with `step` until it is empty, and return the visited nodes with their depth as `level`."""
    frontiers = [materialize(seeds)]
    while not frontiers[-1].isEmpty():
        # In an undirected graph, a step can only revisit nodes from the last two levels.
        visited = union_by_name(frontiers[-2:]).select("node")
        frontiers.append(materialize(step(frontiers[-1]).join(visited, "node", "anti")))
    return union_by_name(
        df.withColumn("level", lit(level).cast("long"))
        for level, df in enumerate(frontiers)
    )


def shortest_paths_via_groups(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its hop count from a source (`level`) and its lowest predecessor (`via`).

    Two nodes are adjacent if they share a group in the materialized `memberships` (`node`, `group`). The search
    traverses the bipartite node-group graph, which avoids generating all pairs of a group's members.
    """
    with (
        repeated_join(memberships, "node", spread_by="group") as join_on_node,
        repeated_join(memberships, "group", spread_by="node") as join_on_group,
    ):

        def step(frontier: DataFrame) -> DataFrame:
            reached_groups = (
                join_on_node(frontier.select("node"))
                .groupBy("group")
                .agg(F.min("node").alias("via"))
            )
            return (
                join_on_group(reached_groups)
                .groupBy("node")
                .agg(F.min("via").alias("via"))
            )

        null_node = lit(None).cast(sources.schema["node"].dataType)
        return _breadth_first_search(
            sources.select("node", null_node.alias("via")), step
        )


def propagate_nearest_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Fill each `node`'s null `label` with the majority label of its nearest labelled neighbours.

    `level` is the distance to those neighbours, or 0 if the node was already labelled. Both columns are null for
    unreachable nodes.
    """
    unlabelled = nodes.filter(col("label").isNull()).select(col("node").alias("dst"))
    inbound_edges = materialize(
        lookup_join(
            symmetrize_edges(edges),
            unlabelled,
            ["dst"],
            "semi",
            spread_by="src",
            keys_like=edges,
        )
    )
    with repeated_join(inbound_edges, "src", spread_by="dst") as join_edges:
        seeds = nodes.filter(col("label").isNotNull())
        reached = _breadth_first_search(
            seeds,
            lambda frontier: _majority_label(join_edges(_rename_node_to_src(frontier))),
        )
    return nodes.select("node").join(reached, "node", "left")
