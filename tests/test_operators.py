"""Tests for ranking, join and similarity operators against plain Python or Spark reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc, col, desc, spark_partition_id, when

from tests.support.build import NAN
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.measure import count_jobs, count_rows_read_since
from tunelake.operators import nearest as neighbours
from tunelake.operators.aggregates import max_row_per_key, merge_by_id, count_missing
from tunelake.operators.cells import Cells, search
from tunelake.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    lookup_join,
    repartition_unless_skewed,
    repeated_join,
)
from tunelake.operators.nearest import nearest_neighbours
from tunelake.operators.numbering import NumberedGraph
from tunelake.operators.overlap import find_similar_sets
from tunelake.operators.paths import count_two_step_paths
from tunelake.operators.ranking import with_global_row_number, top_n_per_group
from tunelake.operators.reshape import explode_pairs
from tunelake.runtime.scratch import materialize
from tunelake.runtime.session import session_settings
from tunelake.runtime.sizing import (
    repartition_small_input,
    sample_with_file_pruning,
    choose_partition_count,
)


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, of which a third have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(9000).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows for each key below 300."""
    return spark.range(600).select(
        (col("id") % 300).alias("key"), col("id").alias("value")
    )


def test_merge_by_id_takes_max_per_column_and_ignores_nan(spark):
    rows = [("a", "x", NAN), ("a", "Z", 1.0), ("b", None, NAN), (None, "y", 2.0)]
    merged_df = merge_by_id(
        spark.createDataFrame(rows, "id string, name string, score double")
    )
    assert_same_rows(merged_df, [("a", "x", 1.0), ("b", None, None)])


def test_max_row_per_key_takes_all_values_from_one_row(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, "m"),
        ("a", 2, "n"),
        ("a", None, "zz"),
        ("b", None, "k"),
    ]
    result_df = max_row_per_key(
        spark.createDataFrame(rows, "key string, score int, label string"),
        ["key"],
        ["score", "label"],
    )
    assert_same_rows(result_df, [("a", 2, "n"), ("b", None, "k")])


def test_count_missing_counts_nan_only_in_numeric_columns(spark):
    df = spark.createDataFrame(
        [("NaN", NAN), ("", None), (None, 0.0)], "name string, score double"
    )
    assert_same_rows(count_missing(df), [(3, 1, 2)])


def test_explode_pairs_returns_combinations_in_array_order(spark):
    df = spark.createDataFrame(
        [(["a", "b", "c"],), (["d"],), ([],), (None,)], "items array<string>"
    )
    assert_same_rows(explode_pairs(df, "items", "x", "y"), combinations("abc", 2))


def test_global_row_number_follows_sort_order(skewed):
    order = [desc("key"), asc("id")]
    expected = [
        (*row, position)
        for position, row in enumerate(skewed.orderBy(*order).collect(), start=1)
    ]
    assert_same_rows(with_global_row_number(skewed, order, "position"), expected)
    assert with_global_row_number(skewed.limit(0), order, "position").isEmpty()


def test_distinct_top_n_deduplicates_rows(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 5), ("b", 5)],
        "key string, value int",
    )
    expected = [("a", 1, 1), ("a", 2, 2), ("b", 1, 5)]
    assert_same_rows(
        top_n_per_group(df, ["key"], ["value"], 2, distinct=True), expected
    )


def test_top_n_per_group_limits_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    salted_df = lookup_join(skewed, lookup, ["key"], how, spread_by="id")
    assert SALT_COLUMN in get_physical_plan(salted_df)
    assert_same_rows(salted_df, skewed.join(lookup, "key", how))


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_spreads_hot_keys_across_partitions(spark, skewed, lookup):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = lookup_join(skewed, lookup, ["key"], "left", spread_by="id")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_allows_aqe_to_split_skewed_lookup(spark, skewed):
    skewed_lookup_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed, skewed_lookup_df, ["key"], spread_by="id")
        joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


def test_small_lookup_is_broadcast_without_salting(skewed, lookup):
    plan = get_physical_plan(lookup_join(skewed, lookup, ["key"], spread_by="id"))
    assert "BroadcastHashJoin" in plan and SALT_COLUMN not in plan


def test_uniform_or_empty_input_has_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(1000), ["id"]).hashes
    assert not HotKeys.find(spark.range(0), ["id"]).hashes


def test_salt_assignment_is_deterministic(skewed):
    first_df, second_df = (
        HotKeys.find(skewed, ["key"]).scatter(skewed, "id") for _ in range(2)
    )
    assert_same_rows(first_df, second_df)


def test_salt_count_scales_with_key_frequency(skewed):
    assert sorted(HotKeys.find(skewed, ["key"]).hashes.values()) == [6, 11]


@pytest.mark.usefixtures("no_broadcast")
def test_repartitions_by_key_only_if_not_skewed(skewed):
    assert "Exchange hashpartitioning(id" in get_physical_plan(
        repartition_unless_skewed(skewed, "id")
    )
    assert "Exchange" not in get_physical_plan(repartition_unless_skewed(skewed, "key"))


@pytest.mark.parametrize(
    ("count", "is_dealt_out"), [(10, False), (10**6, True), (10**12, False)]
)
def test_repartition_small_input_skips_tiny_and_large_inputs(
    spark, count, is_dealt_out
):
    assert (
        "Exchange"
        in get_physical_plan(repartition_small_input(spark.range(count), "id"))
    ) == is_dealt_out


def test_partition_count_exceeds_shuffle_partitions_for_large_input(spark):
    assert choose_partition_count(spark.range(10)) <= 8 and choose_partition_count(
        spark.range(2**40)
    ) == pytest.approx(2**17, rel=0.01)


def test_sampling_prunes_input_files(spark):
    df = materialize(spark.range(4000, numPartitions=40)).where("id >= 0")
    first_job = count_jobs(spark)
    assert (
        0
        < len(sample_with_file_pruning(df, col("id"), 0.1, min_files=8).collect())
        < 1000
    )
    assert count_rows_read_since(spark, first_job) <= 2200


def test_lookup_join_rejects_full_join_and_mismatched_key_types(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, lookup, ["key"], "full", spread_by="id")
    with pytest.raises(TypeError, match="key"):
        lookup_join(
            skewed,
            lookup.withColumn("key", col("key").cast("int")),
            ["key"],
            spread_by="id",
        )


@pytest.mark.usefixtures("no_broadcast")
def test_repeated_join_shuffles_only_lookup_side(skewed, lookup):
    with repeated_join(materialize(skewed), "key", spread_by="id") as join:
        joined_df = join(lookup)
        assert_same_rows(joined_df.collect(), skewed.join(lookup, "key"))
        assert (
            get_physical_plan(joined_df)
            .rpartition("== Initial Plan ==")[2]
            .count("ENSURE_REQUIREMENTS")
            == 1
        )


@pytest.mark.usefixtures("no_broadcast")
def test_node_numbering_preserves_byte_order_and_round_trips_ids(spark):
    ids = ["", " ", "B", "a", "a ", "é", "￮", "🎵"]
    edges = [*combinations(ids, 2), ("a", "a "), ("a", "a ")]
    graph = NumberedGraph.of(spark.createDataFrame(edges, "src string, dst string"))
    assert all(0 <= row.src < row.dst for row in graph.edges.collect())
    assert_same_rows(graph.with_ids(graph.edges, "src", "dst"), edges)


def _reference_top_unlinked_pairs(path_counts, edges, n):
    """Return the top `n` unlinked pairs per source node, by path count descending, then target ascending."""
    count_by_src, top_pairs = Counter(), set()
    for pair in sorted(path_counts, key=lambda pair: (-path_counts[pair], pair)):
        if path_counts[pair] and pair not in edges and count_by_src[pair[0]] < n:
            count_by_src[pair[0]] += 1
            top_pairs.add(pair)
    return top_pairs


@pytest.mark.parametrize("hub_edges", [2, 6, 500])
def test_two_step_path_counts_are_exact_for_any_hub_threshold(spark, hub_edges):
    rng = random.Random(5)
    adjacency = {hub: rng.sample(range(90), 45) for hub in range(3)}
    adjacency |= {
        node: rng.sample(range(90), node % 4) + rng.sample(range(3), node % 3 + 1)
        for node in range(3, 80)
    }
    edges = {(src, dst) for src in adjacency for dst in adjacency[src] if src != dst}
    expected_counts = Counter(
        (src, dst)
        for src, via in edges
        for start, dst in edges
        if start == via and src != dst
    )

    result_df = count_two_step_paths(
        materialize(spark.createDataFrame(sorted(edges), "src long, dst long")),
        3,
        hub_edges,
    )
    actual_counts = {(row.src, row.dst): row.paths for row in result_df.collect()}
    assert_same_rows(
        result_df,
        [
            (*pair, expected_counts[pair], pair in edges, pair[::-1] in edges)
            for pair in actual_counts
        ],
    )
    assert _reference_top_unlinked_pairs(
        actual_counts, edges, 3
    ) == _reference_top_unlinked_pairs(expected_counts, edges, 3)


def test_two_step_path_output_is_bounded_for_star_graph(spark):
    nodes_df = spark.range(1, 20_001)
    edges_df = materialize(
        nodes_df.selectExpr("id AS src", "0L AS dst").union(
            nodes_df.selectExpr("0L", "id")
        )
    )
    assert count_two_step_paths(edges_df, 10).count() < 15 * 20_000


@pytest.mark.parametrize(
    ("threshold", "array_limit"), [(0.5, 2000), (0.5, 8), (0.3, 5), (0.8, 2000)]
)
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold, array_limit):
    rng = random.Random(1)
    sets = {
        f"k{key:03}": {0, *rng.sample(range(18), rng.randint(1, 14))}
        for key in range(150)
    }
    sets |= {f"copy{i}": sets["k000"] for i in range(4)}
    expected = [
        (a, b, len(sets[a] & sets[b]), jaccard)
        for a, b in combinations(sorted(key for key in sets if len(sets[key]) >= 3), 2)
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    rows = [(key, item) for key in sets for item in sets[key]]
    items_df = spark.createDataFrame(pd.DataFrame(rows, columns=["key", "item"]))
    assert_same_rows(find_similar_sets(items_df, threshold, 3, array_limit), expected)


def _make_points(count):
    """Generate random points, of which a third are identical and another third lie in one hyperplane."""
    points = np.random.default_rng(2).random((count, 4))
    points[: count // 3] = 0.5
    points[count // 3 : 2 * count // 3, 0] = 0
    return points


@pytest.mark.parametrize(
    ("count", "fan_out"), [(0, 64), (1, 64), (4, 64), (3000, 64), (3000, 2)]
)
def test_nearest_neighbours_are_exact_with_bounded_group_size(
    spark, monkeypatch, count, fan_out
):
    def bounded_search(candidates, queries, radii, k):
        if max(len(candidates), len(queries)) > 400:
            raise ValueError("a group is too large")
        return search(candidates, queries, radii, k)

    monkeypatch.setattr(neighbours, "search", bounded_search)
    points = _make_points(count)
    feature_cols = ["w", "x", "y", "z"]
    rows = [(str(index), *map(float, point)) for index, point in enumerate(points)]
    points_df = spark.createDataFrame(
        rows, "id string, w double, x double, y double, z double"
    )
    result = nearest_neighbours(
        points_df, feature_cols, 5, region_points=200, fan_out=fan_out
    ).collect()

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    nearest_distances = np.sort(distances, axis=1)[:, 1:6]
    expected = [
        (str(index), rank + 1, distance)
        for (index, rank), distance in np.ndenumerate(nearest_distances)
    ]
    assert_same_rows([(row.id, row.rank, row.distance) for row in result], expected)
    assert len(
        {(row.id, row.neighbour) for row in result if row.id != row.neighbour}
    ) == len(result)
    assert np.allclose(
        [row.distance for row in result],
        [distances[int(row.id), int(row.neighbour)] for row in result],
    )


def test_cells_split_duplicate_points():
    points = _make_points(3000)
    tiebreakers = np.arange(3000)
    assert (
        np.bincount(
            Cells.fit(points, tiebreakers, 100).locate(points, tiebreakers)
        ).max()
        <= 100
    )
