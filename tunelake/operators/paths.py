"""Two-step path counts for a directed graph, avoiding the cross product of a hub's incoming and outgoing edges.

Enumerating all paths through a hub costs its in-degree times its out-degree. However, nodes that link to the same hubs
reach the same targets through them. These paths are therefore counted and scored once per hub set, and each node reads
only as many top-ranked targets as its own top-n list needs. The hub threshold does not affect the results.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tunelake.functions.missing import null_to_zero
from tunelake.operators.aggregates import union_by_name
from tunelake.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from tunelake.operators.ranking import with_global_row_number
from tunelake.operators.reshape import explode_range
from tunelake.runtime.scratch import materialize
from tunelake.runtime.sizing import choose_partition_count

# Adds a `score` column computed from `dst`, `paths`, `is_linked` and `links_back`. It must not depend on `src`.
Scorer = Callable[[DataFrame], DataFrame]

_EVIDENCE = ["dst", "paths", "is_linked", "links_back"]
_PATH, _FORWARD, _BACKWARD = range(3)
# Counting and ranking one pair uses about 200 bytes in a task's hash tables and sort buffer.
_PATHS_PER_TASK = 500_000


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree (`outgoing`) and in-degree (`incoming`) of each `node`."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    is_src = col("end") == 0
    return endpoints.groupBy("node").agg(
        count_if(is_src).alias("outgoing"), count_if(~is_src).alias("incoming")
    )


@dataclass(frozen=True)
class _Layout:
    """Partitioning strategy for paths. Spark would size partitions by the edges, which the paths far outnumber.

    `tasks` is the partition count. `busy` holds the hot intermediate nodes, which have too many paths for one task.
    `is_crowded` matches rows whose `src` is a hot node or a hub, and so may have too many pairs for one task. It is None
    if there are no such nodes, and always true if there are too many hubs to enumerate.
    """

    tasks: int
    busy: HotKeys
    is_crowded: Column | None

    @classmethod
    def of(cls, degrees: DataFrame, is_hub: Column, hub_count: int) -> "_Layout":
        in_degree = col("incoming")
        out_degree = col("outgoing")
        # Paths through a hub are enumerated individually only when they start at another hub.
        paths = (
            when(is_hub, least(in_degree, lit(hub_count))).otherwise(in_degree)
            * out_degree
        )
        load = (paths + in_degree + out_degree) / _PATHS_PER_TASK
        # Each hot node needs more than one task, so the collected list is bounded by the task count.
        hot_node_struct = when(
            load > 1,
            struct("node", xxhash64("node").alias("hash"), ceil(load).alias("salts")),
        )
        required_tasks, hot_nodes = degrees.agg(
            null_to_zero(ceil(F.sum(load))), collect_list(hot_node_struct)
        ).first()
        num_tasks = max(required_tasks, choose_partition_count(degrees))
        hot_keys = HotKeys(["via"], {row.hash: row.salts for row in hot_nodes})

        if hub_count > num_tasks:
            return cls(num_tasks, hot_keys, lit(True))
        skewed_nodes = hot_nodes + (
            degrees.filter(is_hub).collect() if hub_count else []
        )
        return cls(
            num_tasks,
            hot_keys,
            (
                col("src").isin([row.node for row in skewed_nodes])
                if skewed_nodes
                else None
            ),
        )

    def by_via(self, in_edges: DataFrame, out_edges: DataFrame) -> list[DataFrame]:
        """Salt both sides of the path join on `via`, storing the salt in `lane`."""
        sides = self.busy.scatter_by_value(in_edges, ["src"]), self.busy.replicate(
            out_edges
        )
        return [side.withColumnRenamed(SALT_COLUMN, "lane") for side in sides]

    def by_pair(self, rows: DataFrame) -> GroupedData:
        """Group by `src` and `dst`, co-locating each non-skewed node's pairs so they can be ranked in the same task.

        Repartitions first, because a pair's paths come from different tasks and a map-side combine would gain little.
        """
        if self.is_crowded is None:
            return rows.repartition(self.tasks, "src").groupBy("src", "dst")
        salted = rows.withColumn("lane", when(self.is_crowded, F.hash("dst")))
        return salted.repartition(self.tasks, "src", "lane").groupBy(
            "src", "dst", "lane"
        )


def _extend_paths(
    first_steps: DataFrame, edges: DataFrame, layout: _Layout | None = None
) -> DataFrame:
    """Return the endpoints (`src`, `dst`) of each two-step path that starts with an edge in `first_steps`."""
    in_edges, out_edges = first_steps.select(
        "src", col("dst").alias("via")
    ), edges.toDF("via", "dst")
    if layout is None:
        return lookup_join(in_edges, out_edges, ["via"], spread_by="src").drop("via")
    join_keys, (in_edges, out_edges) = ["via", "lane"], layout.by_via(
        in_edges, out_edges
    )
    sides = (
        side.repartition(layout.tasks, *join_keys) for side in (in_edges, out_edges)
    )
    return lookup_join(*sides, join_keys, spread_by="src", keys_like=in_edges).drop(
        *join_keys
    )


def _count_paths(edges: DataFrame, paths: DataFrame, layout: _Layout) -> DataFrame:
    """Count the paths per pair and flag direct edges in the same aggregation, which avoids a separate join."""
    pairs_by_kind = {_PATH: paths, _FORWARD: edges, _BACKWARD: edges.toDF("dst", "src")}
    tagged_pairs = union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in pairs_by_kind.items()
    )
    return (
        layout.by_pair(tagged_pairs.filter(col("src") != col("dst")))
        .agg(
            count_if(col("kind") == _PATH).alias("paths"),
            bool_or(col("kind") == _FORWARD).alias("is_linked"),
            bool_or(col("kind") == _BACKWARD).alias("links_back"),
        )
        .select("src", *_EVIDENCE)
    )


def _group_by_hub_set(edges_to_hubs: DataFrame) -> DataFrame:
    """Return each non-hub `src` with its small set of linked `hubs` and the lowest node with the same set (`leader`)."""
    hub_sets = edges_to_hubs.groupBy("src").agg(
        sort_array(collect_list("dst")).alias("hubs")
    )
    representatives = hub_sets.groupBy("hubs").agg(F.min("src").alias("leader"))
    return materialize(
        lookup_join(hub_sets, representatives, ["hubs"], spread_by="src")
    )


def _mark_hub_only_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"paths": col("hub_paths"), "is_linked": lit(False), "links_back": lit(False)}
    )


@dataclass(frozen=True)
class TwoStepPairs:
    """All node pairs that are linked in either direction or two steps apart, with `paths`, `is_linked` and `links_back`.

    `listed` stores one row for each pair that is connected by more than just hubs. Hub-only pairs are derived from each
    node's hub set (`sets`) and the targets of each hub set (`shared`); both are None if the graph has no hubs.
    """

    listed: DataFrame
    sets: DataFrame | None = None
    shared: DataFrame | None = None

    @classmethod
    def of(cls, edges: DataFrame, hub_edges: int = 500) -> "TwoStepPairs":
        """Build the pairs from materialized, distinct `edges`. A hub is a node with out-degree above `hub_edges`."""
        degrees = materialize(_compute_degrees(edges))
        is_hub = col("outgoing") > hub_edges
        hubs = degrees.filter(is_hub).select(col("node").alias("src"))
        hub_count = hubs.count()
        layout = _Layout.of(degrees, is_hub, hub_count)
        if not hub_count:
            return cls(_count_paths(edges, _extend_paths(edges, edges, layout), layout))

        hubs = materialize(hubs)
        edges_from_non_hubs = lookup_join(edges, hubs, ["src"], "anti", spread_by="dst")
        edges_to_hubs = materialize(
            lookup_join(
                edges_from_non_hubs, hubs.toDF("dst"), ["dst"], "semi", spread_by="src"
            )
        )
        hub_sets = _group_by_hub_set(edges_to_hubs)
        representative_edges = hub_sets.filter(col("src") == col("leader")).select(
            "src", explode("hubs").alias("dst")
        )
        hub_targets = materialize(
            _extend_paths(representative_edges, edges)
            .groupBy("src", "dst")
            .count()
            .toDF("leader", "dst", "hub_paths")
        )

        paths = _extend_paths(
            edges.join(edges_to_hubs, ["src", "dst"], "anti"), edges, layout
        )
        path_counts = materialize(_count_paths(edges, paths, layout))
        with_hub_set = lookup_join(
            path_counts, hub_sets.drop("hubs"), ["src"], "left", spread_by="dst"
        )
        with_hub_paths = lookup_join(
            with_hub_set, hub_targets, ["leader", "dst"], "left", spread_by="src"
        )
        listed_pairs = materialize(
            with_hub_paths.withColumn("paths", col("paths") + null_to_zero("hub_paths"))
        )
        return cls(listed_pairs, hub_sets.drop("hubs"), hub_targets)

    def stored(self) -> "TwoStepPairs":
        """Return the pairs materialized, for jobs that read them more than once."""
        return TwoStepPairs(materialize(self.listed)) if self.shared is None else self

    def _exceptions(self) -> DataFrame:
        """Return the hub targets to exclude from each `src`'s hub-only pairs: itself and those already in `listed`."""
        columns = ["src", "dst", "hub_paths"]
        self_pairs = self.sets.withColumn("dst", col("src")).join(
            self.shared, ["leader", "dst"]
        )
        return (
            self.listed.filter(col("hub_paths") > 0)
            .select(*columns)
            .union(self_pairs.select(*columns))
        )

    def census(self) -> DataFrame:
        """Return the features of all pairs, without `src`, with a signed `count` that sums to their frequency."""
        parts = [self.listed.withColumn("count", lit(1))]
        if self.shared is not None:
            member_counts = materialize(self.sets.groupBy("leader").count())
            weighted_targets = lookup_join(
                self.shared, member_counts, ["leader"], spread_by="dst"
            )
            parts += map(
                _mark_hub_only_pairs,
                (weighted_targets, self._exceptions().withColumn("count", lit(-1))),
            )
        return union_by_name(part.select(*_EVIDENCE, "count") for part in parts)

    def contenders(self, n: int, scorer: Scorer) -> DataFrame:
        """Return a scored superset of each node's top `n` unlinked pairs by descending `score`, then ascending `dst`."""
        columns = ["src", *_EVIDENCE, "score"]
        scored_pairs = scorer(self.listed).select(*columns)
        if self.shared is None:
            return scored_pairs
        ranked_targets = with_global_row_number(
            scorer(_mark_hub_only_pairs(self.shared)),
            ["leader", desc("score"), "dst"],
            "place",
        )
        start_positions = materialize(
            ranked_targets.groupBy("leader").agg(F.min("place").alias("first"))
        )

        # Read the top (n + exclusion count) targets per node: at least n remain, and they outrank all later targets.
        exclusions = self._exceptions()
        exclusion_counts = self.sets.join(
            exclusions.groupBy("src").count(), "src", "left"
        )
        with_start = lookup_join(
            exclusion_counts,
            start_positions,
            ["leader"],
            spread_by="src",
            keys_like=self.sets,
        )
        ranks = explode_range(
            with_start.withColumn("depth", null_to_zero("count") + n), "depth", "rank"
        )
        target_positions = materialize(
            ranks.select(
                "src", "leader", (col("first") + col("rank") - 1).alias("place")
            )
        )
        top_targets = lookup_join(
            target_positions, ranked_targets, ["leader", "place"], spread_by="src"
        )
        return scored_pairs.union(
            top_targets.join(exclusions, ["src", "dst"], "anti").select(*columns)
        )


def count_two_step_paths(edges: DataFrame, n: int, hub_edges: int = 500) -> DataFrame:
    """Return a superset of each node's top `n` unlinked `TwoStepPairs` by descending `paths`, then ascending `dst`."""
    candidates = TwoStepPairs.of(edges, hub_edges).contenders(
        n, lambda pairs: pairs.withColumn("score", col("paths"))
    )
    return candidates.drop("score")
