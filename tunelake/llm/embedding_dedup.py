"""Group near-duplicate embeddings by cosine similarity, such as those of paraphrased or lightly edited documents.

A `ProjectionForest` assigns likely neighbours to the same leaves, where their sketches are compared. Only candidates
that pass this filter are joined to their vectors, and exact cosine similarities are computed within each bucket. A pair
that shares several buckets is counted only in the lowest one, so links can be counted and merged into components
locally, without materializing a list of pairs. Links within cliques of oversized buckets are counted without comparing.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from tunelake.llm.cliques import (
    find_cliques,
    get_intra_clique_edges,
    flag_largest_clique_members,
)
from tunelake.llm.components import compute_star_edges, with_component_id
from tunelake.llm.projection_forest import ProjectionForest, to_scaled_matrix
from tunelake.llm.tiles import compare_in_tiles
from tunelake.operators.joins import lookup_join
from tunelake.runtime.scratch import materialize, stores_result

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_EDGES_SCHEMA = "node long, links long, dst long"
_BUCKETS_PER_MATMUL = 1024
# For buckets of up to this many blocks, pairwise comparison is faster than clique detection.
_MAX_PLAIN_BLOCKS = 2


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all components are finite and at least one is nonzero. Spark orders NaN above infinity."""
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _shares_lower_bucket(
    bucket: int, first: pa.ListArray, second: pa.ListArray
) -> np.ndarray:
    """Return a pairwise mask of the bucket lists in `first` and `second` that share a bucket lower than `bucket`."""
    flat_buckets = [
        bucket_lists.flatten().to_numpy() for bucket_lists in (first, second)
    ]
    common_buckets = np.intersect1d(
        *(bucket_ids[bucket_ids < bucket] for bucket_ids in flat_buckets)
    )
    shares_bucket = np.zeros((len(first), len(second)), bool)
    for start in range(0, len(common_buckets), _BUCKETS_PER_MATMUL):
        chunk = common_buckets[start : start + _BUCKETS_PER_MATMUL]
        incidences = []
        for bucket_lists, bucket_ids in zip((first, second), flat_buckets):
            in_chunk = np.isin(bucket_ids, chunk)
            incidence = np.zeros((len(bucket_lists), len(chunk)), np.float32)
            incidence[
                bucket_lists.value_parent_indices().to_numpy()[in_chunk],
                np.searchsorted(chunk, bucket_ids[in_chunk]),
            ] = 1
            incidences.append(incidence)
        shares_bucket |= incidences[0] @ incidences[1].T > 0
    return shares_bucket


def _verify_tile(
    threshold: float, tile: pa.Table, first: np.ndarray, second: np.ndarray
) -> pa.Table:
    """Return the link count and lowest reachable node `dst` for each `node` linked outside its clique in this tile."""
    matrix = to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    is_match = (
        matrix[first] @ matrix[second].T / np.outer(norms[first], norms[second])
        >= threshold
    )
    if "clique" in tile.column_names:
        cliques = tile["clique"].fill_null(0).to_numpy()
        in_clique = tile["clique"].is_valid().to_numpy()
        is_match &= (cliques[first, None] != cliques[second]) | ~np.outer(
            in_clique[first], in_clique[second]
        )
    if first is second:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        bucket_lists = (
            tile["buckets"].combine_chunks().take(side)
            for side in (first[rows], second[columns])
        )
        is_match[np.ix_(rows, columns)] &= ~_shares_lower_bucket(
            tile["bucket"][0].as_py(), *bucket_lists
        )

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    left, right = (
        side[indices] for side, indices in zip((first, second), np.nonzero(is_match))
    )
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    dst, (children, roots) = nodes.copy(), compute_star_edges(left, right)
    dst[children] = nodes[roots]
    return pa.table({"node": nodes, "links": links, "dst": dst}).filter(links > 0)


def _compute_verified_edges(
    points_df: DataFrame, candidates_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return (`node`, `links`, `dst`) edges that sum to each node's link count and preserve connected components."""

    def verify_in_tiles(entries_df: DataFrame, payload_df: DataFrame) -> DataFrame:
        verify = functools.partial(_verify_tile, threshold)
        return compare_in_tiles(
            entries_df, verify, _EDGES_SCHEMA, block_rows=block_rows, payload=payload_df
        )

    node_buckets_df = candidates_df.groupBy("node").agg(
        collect_list("bucket").alias("buckets")
    )
    payload_df = points_df.select("node", "vector", "copies").join(
        node_buckets_df, "node"
    )
    bucket_sizes_df = candidates_df.groupBy("bucket").agg(count("*").alias("size"))
    oversized_df = materialize(
        bucket_sizes_df.filter(col("size") > _MAX_PLAIN_BLOCKS * block_rows)
    )
    if oversized_df.isEmpty():
        return verify_in_tiles(
            candidates_df.withColumn("visiting", lit(False)), payload_df
        )
    cliques_df = find_cliques(
        points_df,
        lookup_join(candidates_df, oversized_df, ["bucket"], spread_by="node"),
        threshold,
    )
    payload_df = payload_df.join(cliques_df.select("node", "clique"), "node", "left")
    return verify_in_tiles(
        flag_largest_clique_members(candidates_df, cliques_df), payload_df
    ).union(get_intra_clique_edges(cliques_df))


@stores_result
def embedding_groups(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    forest: ProjectionForest = ProjectionForest(),
    block_rows: int = 768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (its component's smallest id) and `kept` (the two ids match).

    Two rows are linked if their labels are equal and their double-precision cosine similarity is at least `threshold`.
    There are no false positives, and `forest` sets the false negative rate. Without a `label_column`, all rows are
    compared.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or non-finite component.
    Vectors of different lengths are never linked. Identical vectors are deduplicated before the search and are always
    linked. Every row is counted, even if its id is null or duplicated; `component_id` is null only if all ids in the
    component are null. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a cosine above 0")
    label = col(label_column) if label_column else lit(0)
    rows_df = embeddings.select(id_column, label, vector_column).toDF(
        "id", "label", "vector"
    )
    digests = {
        name: xxhash64(lit(seed), "label", "vector")
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }
    is_valid = col("label").isNotNull() & _is_finite_nonzero(col("vector"))
    rows_df = rows_df.withColumn("vector", when(is_valid, col("vector"))).withColumns(
        digests
    )

    points_df = materialize(
        rows_df.filter(col("vector").isNotNull())
        .groupBy(
            *_DIGEST_COLUMNS, xxhash64("label", size("vector")).alias("root"), "vector"
        )
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges_df = materialize(
        _compute_verified_edges(
            points_df, forest.candidates(points_df, threshold), threshold, block_rows
        )
    )
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = points_df.drop("root", "vector").join(link_counts_df, "node", "left")
    components_df = with_component_id(
        nodes_df, edges_df.withColumnRenamed("node", "src")
    )

    component_id = coalesce("component_id", "id")
    return lookup_join(
        rows_df.select("id", *_DIGEST_COLUMNS),
        components_df,
        _DIGEST_COLUMNS,
        "left",
        spread_by="id",
    ).select(
        col("id").alias(id_column),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
