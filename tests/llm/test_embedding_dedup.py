"""Tests for embedding deduplication against a brute-force all-pairs comparison. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, lit

from tests.llm.support import assert_matches_sql, reference_connected_components
from tests.support.build import NAN
from tests.support.compare import assert_same_rows
from tunelake.llm import queries, sql
from tunelake.llm.cliques import find_cliques
from tunelake.llm.embedding_dedup import embedding_groups
from tunelake.llm.projection_forest import ProjectionForest
from tunelake.llm.sign_sketch import (
    SKETCH_COLUMNS,
    SKETCH_BITS,
    find_candidate_sets,
    max_hamming_distance,
    compute_sketches,
)

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def table(rows):
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )


def make_clustered_vectors():
    """Generate singletons, pairs on both sides of the threshold, exact duplicates, and a cluster (1/3 of all rows)."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 24))
    neighbors = 3 * (base_vectors[:150] + 0.2 * rng.normal(size=(150, 24)))
    cluster = rng.normal(size=24) + 0.13 * rng.normal(size=(250, 24))
    return np.concatenate(
        [base_vectors, neighbors, cluster, cluster[:25], cluster[:25]]
    ).astype(np.float32)


def brute_force_duplicate_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    group_ids = map(
        min, reference_connected_components(len(vectors), np.argwhere(adjacency))
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), group_id, group_id == vec_id)
        for vec_id, group_id in enumerate(group_ids)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_counts_each_edge_once_with_deep_trees_and_tiled_clusters(spark):
    vectors = make_clustered_vectors()
    labels = np.arange(len(vectors)) % 5 == 0
    embeddings_df = spark.createDataFrame(
        table(zip(range(len(vectors)), vectors, labels.astype(int)))
    )
    result_df = embedding_groups(
        embeddings_df, forest=ProjectionForest(leaf_size=64), block_rows=60
    )
    assert_same_rows(result_df, brute_force_duplicate_groups(vectors, labels))


def test_counts_each_edge_once_within_and_around_cliques(spark):
    """Label 0 is a cluster with a dense center, sparse outskirts and exact duplicates. Label 1 is a single clique."""
    rng = np.random.default_rng(4)
    noise_scales = np.concatenate([np.linspace(0.01, 0.2, 400), np.full(200, 0.02)])
    clusters = rng.normal(size=24) + noise_scales[:, None] * rng.normal(size=(600, 24))
    clusters *= rng.uniform(1, 9, (600, 1))
    vectors = np.concatenate([clusters[:400:10], clusters]).astype(np.float32)
    labels = np.repeat([0, 1], [440, 200])
    embeddings_df = spark.createDataFrame(
        table(zip(range(len(vectors)), vectors, labels))
    )
    result_df = embedding_groups(
        embeddings_df, forest=ProjectionForest(leaf_size=64), block_rows=50
    )
    assert_same_rows(result_df, brute_force_duplicate_groups(vectors, labels))


def test_clique_radius_is_half_the_threshold_angle(spark):
    angles = np.arccos(0.98) * np.array([-0.51, -0.49, 0, 0.49, 0.51])
    vectors = [
        *(1e300 * np.column_stack([np.cos(angles), np.sin(angles)])).tolist(),
        [1.0, 0.0],
        [-1.0, 0.0],
    ]
    points_df = spark.createDataFrame(
        pa.table({"node": range(7), "copies": [1] * 7, "vector": vectors})
    )
    sizes = [5] * 5 + [2] * 2
    large_buckets_df = spark.createDataFrame(
        pa.table({"bucket": sizes, "size": sizes, "node": range(7)})
    )
    assert_same_rows(
        find_cliques(points_df, large_buckets_df, 0.98),
        [(5, node, 1) for node in (1, 2, 3)],
    )


def test_sketches_of_pairs_at_threshold_are_within_hamming_radius():
    rng = np.random.default_rng(2)
    planes, _ = np.linalg.qr(rng.normal(size=(20_000, 16, 2)))
    directions = rng.normal(size=(16, SKETCH_BITS))
    left, right = (
        compute_sketches(planes @ [cosine, (1 - cosine**2) ** 0.5] @ directions)
        for cosine in (1, 0.98)
    )
    distances = sum(
        np.bitwise_count((left[name] ^ right[name]).view(np.uint64))
        for name in SKETCH_COLUMNS
    )
    assert distances.max() <= max_hamming_distance(0.98) < SKETCH_BITS / 4


def test_candidate_sets_are_transitive_but_do_not_span_leaves():
    def make_leaf(*members):
        return [dict(zip(["node", *SKETCH_COLUMNS], member)) for member in members]

    chain = make_leaf((9, 0, 0), (5, -1, -1), (7, 1, 1), (8, 1, 0))
    leaves = pa.array([chain, make_leaf((1, 0, 0)), make_leaf((3, -1, 0), (2, -2, 0))])
    assert find_candidate_sets(leaves, radius=1).to_pylist() == [[7, 8, 9], [2, 3]]
    assert find_candidate_sets(leaves, radius=0).to_pylist() == []


def test_candidate_sets_are_unique_and_limited_to_likely_duplicates(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(1500, 128))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:50] + 0.15 * rng.normal(size=(50, 128))]
    )
    points = pa.table(
        {
            "node": range(len(vectors)),
            "root": [0] * len(vectors),
            "vector": list(vectors),
        }
    )
    buckets_df = (
        ProjectionForest()
        .candidates(spark.createDataFrame(points), 0.98)
        .groupBy("bucket")
        .agg(collect_list("node"))
    )
    candidate_sets = [sorted(nodes) for _, nodes in buckets_df.collect()]
    assert all(
        candidate_sets.count([node, node + len(base_vectors)]) == 1
        for node in range(50)
    )
    assert len(candidate_sets) < 100


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [float("inf"), 1.0],
        [1.0, None, 0.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 20)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e-30, -0.0], 0),
        (None, [3e38, 1.0], 0),
        (None, None, 0),
    ]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (None, 0, None, True),
    ]
    rows += [
        (3, [1.0, 0.0], 1),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], 0),
        (7, [-1, 0], 0),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(3, 8)]
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "node", "n_links", "kept"], lit("theirs")
    )
    assert_same_rows(
        embedding_groups(
            spark.createDataFrame(table(rows)).withColumns(conflicting_columns)
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        embedding_groups(spark.createDataFrame(table([])), label_column=None).collect()
        == []
    )


def test_query_matches_reference_sql(spark, tmp_path):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(make_clustered_vectors()[:480])
    ]
    pq.write_table(
        table([*rows, (900, None, 0), (901, rows[0][1], None)]),
        tmp_path / "embeddings.parquet",
    )
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, tmp_path, "embeddings", sql.EMBEDDING_DUPLICATES)
