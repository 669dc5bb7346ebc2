"""Connected components. Edges are contracted to stars within each task to avoid materializing all pairs in a group."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tunelake.operators.graph import connected_components
from tunelake.operators.joins import lookup_join
from tunelake.runtime.scratch import materialize

_EDGES_PER_TASK = 2**20


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest of stars: one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract materialized edges with a local union-find per task, saving most of the distributed iterations' work."""

    def to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.record_batch(
            list(
                compute_star_edges(*map(np.asarray, pa.concat_batches(batches).columns))
            ),
            ["src", "dst"],
        )

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= edges_per_task:
                yield to_star_edges(buffered)
                buffered = []
        if buffered:
            yield to_star_edges(buffered)

    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    return (
        edges.select("src", "dst")
        .coalesce(num_partitions)
        .mapInArrow(contract, "src long, dst long")
    )


def with_component_id(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the minimum node reachable via materialized `edges` (`src`, `dst`).

    `component_id` is the smallest `first_id` among the nodes of that component.
    """
    components = materialize(
        connected_components(nodes, _contract_edges(edges, edges_per_task))
    )
    stats = components.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    non_singletons = materialize(stats.filter(col("size") > 1).drop("size"))
    labeled = lookup_join(
        components, non_singletons, ["component"], "left", spread_by="node"
    )
    return labeled.withColumn("component_id", coalesce("component_id", "first_id"))
