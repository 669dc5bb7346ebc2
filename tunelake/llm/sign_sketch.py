"""Prefilter the vectors in each leaf using 128-bit sketches, so full vectors are shuffled only for likely duplicates.

A sketch records which side of each of 128 random hyperplanes a vector lies on. Two vectors at angle a differ in each
bit with probability a / pi. See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, struct, xxhash64

from tunelake.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    configure_arrow_batch_size,
)
from tunelake.llm.components import compute_star_edges

SKETCH_BITS = 128
SKETCH_COLUMNS = ("sketch_high", "sketch_low")

# Maximum false negative rate for pairs exactly at the similarity threshold. It is lower for more similar pairs.
_MISS_RATE = 1e-9
_VECTORS_PER_SLICE = 2**13


def compute_sketches(projections: np.ndarray) -> dict[str, np.ndarray]:
    """Compute `SKETCH_COLUMNS` from each vector's projections onto at least `SKETCH_BITS` random directions."""
    return dict(
        zip(
            SKETCH_COLUMNS,
            np.packbits(projections[:, :SKETCH_BITS] > 0, axis=1).view(np.int64).T,
        )
    )


def max_hamming_distance(threshold: float) -> int:
    """Return the Hamming distance cutoff that misses at most `_MISS_RATE` of pairs at cosine similarity `threshold`."""
    flip_prob = math.acos(threshold) / math.pi
    tail_prob = 0.0
    for distance in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (SKETCH_BITS - distance)
        )
        if tail_prob > _MISS_RATE:
            return distance
    return 0


def find_candidate_sets(leaves: pa.ListArray, radius: int) -> pa.ListArray:
    """Return the connected components of two or more nodes within each leaf, as sorted lists.

    Two nodes are connected if the Hamming distance between their sketches is at most `radius`.
    """
    members = leaves.flatten()
    offsets = lengths_to_offsets(leaves.value_lengths().to_numpy())
    sketch_words = [
        members.field(name).to_numpy().view(np.uint64) for name in SKETCH_COLUMNS
    ]
    edges = []
    for start, stop in itertools.pairwise(offsets):
        distances = sum(
            np.bitwise_count(word[start:stop, None] ^ word[start:stop])
            for word in sketch_words
        )
        left, right = np.divmod(np.flatnonzero(distances <= radius), stop - start)
        edges.append(start + np.stack([left, right])[:, left < right])
    children, roots = compute_star_edges(*np.concatenate(edges, axis=1))
    unique_roots, child_counts = np.unique(roots, return_counts=True)
    nodes = members.field("node").to_numpy()[np.concatenate([unique_roots, children])]
    order = np.lexsort([nodes, np.concatenate([unique_roots, roots])])
    return pa.ListArray.from_arrays(lengths_to_offsets(child_counts + 1), nodes[order])


def prefilter_by_sketch(leaves_df: DataFrame, threshold: float) -> DataFrame:
    """Reduce bounded-size leaves (`bucket`, `node`, `SKETCH_COLUMNS`) to candidate sets, as (`bucket`, `node`) rows.

    Each set from `find_candidate_sets` is keyed by a hash of its members, so sets found in several leaves are
    deduplicated.
    """
    radius = max_hamming_distance(threshold)

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["members"], _VECTORS_PER_SLICE):
                yield pa.record_batch(
                    {"nodes": find_candidate_sets(batch["members"][row_slice], radius)}
                )

    configure_arrow_batch_size(leaves_df.sparkSession)
    grouped_df = leaves_df.groupBy("bucket").agg(
        collect_list(struct("node", *SKETCH_COLUMNS)).alias("members")
    )
    candidates_df = grouped_df.mapInArrow(
        prefilter_batches, "nodes array<long>"
    ).withColumn("bucket", xxhash64("nodes"))
    return candidates_df.select("bucket", explode("nodes").alias("node")).distinct()
