"""A forest of random-projection trees with spill, which puts vectors that point the same way into common leaves.

Every split is a random hyperplane through the origin, and a vector close to it goes to both sides, as in Liu et al.,
"An Investigation of Practical Approximate Nearest Neighbor Algorithms" (2004). A node's hyperplane follows from a hash
of its path, so the trees are never stored or sent: all that the cluster must agree on is how many vectors a node has.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_set, count, lit, log, when

from tunelake.llm.arrays import iter_bounded_slices, positions_within_runs
from tunelake.llm.sign_sketch import (
    SKETCH_COLUMNS,
    prefilter_by_sketch,
    compute_sketches,
)
from tunelake.operators.aggregates import union_by_name
from tunelake.operators.joins import lookup_join
from tunelake.runtime.scratch import materialize, stores_result

_NUM_DIRECTIONS = 1024
_COMPONENTS_PER_SLICE = 2**15
_MEMBER_SCHEMA = ", ".join(
    f"{name} long" for name in ("bucket", "node", "parent_size", *SKETCH_COLUMNS)
)


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of doubles, each scaled exactly, by a power of two, so that no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_child_nodes(nodes: np.ndarray, branches: np.ndarray | int) -> np.ndarray:
    """The names of tree nodes' children, by one step of the SplitMix64 generator."""
    mixed = nodes.view(np.uint64) + (
        np.full(len(nodes), branches, np.uint64) + 1
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed.view(np.int64)


def _assign_buckets(
    rows: pa.RecordBatch, directions: np.ndarray, margin: float
) -> pa.RecordBatch:
    """Send vectors of one length down `levels` splits from their `bucket`, in `branches` independent ways."""
    matrix = to_scaled_matrix(rows["vector"])
    projections = matrix @ directions / np.linalg.norm(matrix, axis=1, keepdims=True)
    branches = rows["branches"].to_numpy()
    levels = rows["levels"].to_numpy()
    row = np.arange(len(rows)).repeat(branches)
    node = _hash_child_nodes(
        rows["bucket"].to_numpy()[row], positions_within_runs(branches)
    )
    for level in range(levels.max()):
        side = projections[row, node % _NUM_DIRECTIONS]
        is_open = level < levels[row]
        left = is_open & (side <= margin)
        right = is_open & (side > -margin)
        row = np.concatenate([row[~is_open], row[left], row[right]])
        node = np.concatenate(
            [
                node[~is_open],
                _hash_child_nodes(node[left], 0),
                _hash_child_nodes(node[right], 1),
            ]
        )
    members = {
        "bucket": node,
        "node": rows["node"].take(row),
        "parent_size": rows["size"].take(row),
    }
    return pa.record_batch(
        members
        | {name: bits[row] for name, bits in compute_sketches(projections).items()}
    )


@dataclass(frozen=True)
class ProjectionForest:
    """The shape of a forest. `spill` is the margin around a hyperplane, as a share of the distance that links.

    With the defaults, a split parts a pair at cosine 0.98 once in 75 times. All eight trees lose that pair once in
    about 10⁹ times at a depth of 6 (thousands of vectors), and once in about 10⁴ times at a depth of 28 (billions).
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.5
    seed: int = 0

    @stores_result
    def candidates(self, points: DataFrame, threshold: float) -> DataFrame:
        """Sets of vectors that may link, as (`bucket`, `node`), for stored `points` (`node`, `root`, `vector`).

        Points under one `root` have one length. A round counts the open nodes, and sends the vectors of each crowded
        one down as many levels as should leave its descendants half full. One that still holds most of its ancestor's
        vectors is a clump that no hyperplane parts, and stays a leaf however large; so every round halves the sizes.

        Clumps, and roots too small to split, are candidates as a whole. All other leaves are `screened`.
        """
        seed = self.seed
        margin = self.spill * math.sqrt(2 - 2 * threshold)
        kept_per_side = (1 + math.erf(margin / math.sqrt(2))) / 2
        if kept_per_side > 0.65:
            raise ValueError(
                f"a spill of {self.spill} copies too many vectors at cosine {threshold}; lower it"
            )
        size = col("size")
        parent_size = col("parent_size")
        plan = {
            "splits": parent_size.isNull() | (2 * size <= parent_size),
            "levels": ceil(log(1 / kept_per_side, 2 * size / self.leaf_size)),
            "branches": when(parent_size.isNull(), self.trees).otherwise(1),
        }

        def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch["vector"].value_lengths().to_numpy()
                for length in np.unique(lengths):
                    directions = np.random.default_rng(seed).standard_normal(
                        (length, _NUM_DIRECTIONS)
                    )
                    alike = batch.filter(lengths == length)
                    for rows in iter_bounded_slices(
                        alike["vector"], _COMPONENTS_PER_SLICE
                    ):
                        yield _assign_buckets(alike[rows], directions, margin)

        members = points.select(col("root").alias("bucket"), "node", "vector")
        members = members.withColumn("parent_size", lit(None).cast("long"))
        whole = []
        leaves = []
        for depth in itertools.count():
            sizes = members.groupBy("bucket", parent_size).agg(count("*").alias("size"))
            crowded = materialize(
                sizes.filter(size > self.leaf_size)
                .withColumns(plan)
                .drop("parent_size")
            )
            members = members.drop("parent_size")
            verdicts = crowded.agg(collect_set("splits")).first()[0]
            (leaves if depth else whole).append(
                lookup_join(members, crowded, ["bucket"], "anti", spread_by="node")
            )
            if not all(verdicts):
                whole.append(
                    lookup_join(
                        members,
                        crowded.filter("not splits"),
                        ["bucket"],
                        "semi",
                        spread_by="node",
                    )
                )
            if not any(verdicts):
                break
            moving = lookup_join(
                members.drop(*SKETCH_COLUMNS),
                crowded.filter("splits"),
                ["bucket"],
                spread_by="node",
            )
            if depth:
                # Usually few are left to move, and once they are measured their vectors are fetched without a shuffle.
                moving = materialize(moving).join(
                    points.select("node", "vector"), "node"
                )
            members = materialize(moving.mapInArrow(descend, _MEMBER_SCHEMA))
        if leaves:
            whole.append(prefilter_by_sketch(union_by_name(leaves), threshold))
        return union_by_name([part.select("bucket", "node") for part in whole])
