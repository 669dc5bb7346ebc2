"""Test the iterative graph jobs against pure-Python reference implementations."""

import random
from collections import Counter

import pytest

from tests.support import by_hand
from tests.support.build import NAN, artist, make_json_file_rows, track, write_catalog
from tests.support.compare import assert_same_rows, run_sql
from tests.support.measure import count_jobs, list_scratch_folders
from tunelake.graph import queries
from tunelake.operators.cores import compute_core_numbers
from tunelake.operators.graph import connected_components, pagerank
from tunelake.plans.sql import UNIQUE_ARTISTS
from tunelake.runtime.scratch import materialize


@pytest.fixture(params=["sample", "odd shapes"])
def data_dir(request, sample_dir, tmp_path):
    """Return the directory of the sample catalog or of an edge-case graph.

    The edge-case graph has a chain, a clique, a hub and isolated nodes, and runs with broadcast joins disabled.
    """
    if request.param == "sample":
        return sample_dir
    request.getfixturevalue("no_broadcast")
    chain = ["hub", "c3", "c1", "c4", "c0", "k1"]
    groups = [
        *zip(chain, chain[1:]),
        [f"k{n}" for n in range(6)],
        *[("hub", f"s{n}") for n in range(12)],
    ]
    groups += [["s1", "s2"], ["x", "y"], ["y", "x"], ["alone", "alone"], []]
    return write_catalog(
        tmp_path,
        tracks=[track(None, str(list(group))) for group in groups] + [track("t", None)],
        artists=[
            artist("s3", followers=99.0, genres="['', 'rock', 'pop']"),
            artist("s4", followers=99.0, genres="['jazz']"),
            artist("x", followers=NAN),
            artist(None, followers=500.0, genres="['none']"),
            artist("uncredited", followers=500.0),
            *[
                artist(artist_id, genres=None)
                for artist_id in ("hub", "hub", "c3", "c1", "c0", "k1")
            ],
        ],
        related_artist_files=make_json_file_rows(
            *[{group[0]: list(group)} for group in groups if group], '{"x": ["s3"'
        ),
    )


def _query_rows(data_dir, query):
    return run_sql(data_dir, query).to_pylist()


def _reference_collaborators(data_dir):
    return by_hand.collaborators(_query_rows(data_dir, "SELECT id_artists FROM tracks"))


def test_collaboration_components_match_reference(spark, data_dir):
    component_by_node = by_hand.components(_reference_collaborators(data_dir))
    component_sizes = Counter(component_by_node.values())
    expected = [
        (node, component, component_sizes[component])
        for node, component in component_by_node.items()
    ]
    scratch_before = list_scratch_folders(spark)
    assert_same_rows(queries.collaboration_components(spark, data_dir), expected)
    assert len(list_scratch_folders(spark) - scratch_before) == 1


def test_connected_components_converge_on_chain_longer_than_iteration_count(spark):
    edges_df = spark.range(499).selectExpr(
        "id * 37 % 500 AS src", "(id + 1) * 37 % 500 AS dst"
    )
    result_df = connected_components(spark.range(501).toDF("node"), edges_df)
    assert_same_rows(result_df, [(node, 0) for node in range(500)] + [(500, 500)])


def test_collaboration_distance_matches_reference(spark, data_dir):
    adjacency = _reference_collaborators(data_dir)
    followers = {
        row["id"]: row["followers"]
        for row in _query_rows(data_dir, f"FROM {UNIQUE_ARTISTS}")
    }
    distances = by_hand.bfs_distances(
        max(sorted(adjacency), key=lambda node: followers.get(node) or 0), adjacency
    )
    expected = [
        (
            node,
            distances.get(node),
            min(
                (
                    n
                    for n in neighbours
                    if node in distances and distances[n] < distances[node]
                ),
                default=None,
            ),
        )
        for node, neighbours in adjacency.items()
    ]
    assert_same_rows(queries.collaboration_distance(spark, data_dir), expected)


def test_collaboration_cores_match_reference(spark, data_dir):
    adjacency = _reference_collaborators(data_dir)
    expected = [
        (node, len(adjacency[node]), core)
        for node, core in by_hand.cores(adjacency).items()
    ]
    assert_same_rows(queries.collaboration_cores(spark, data_dir), expected)


def _materialize_groups(spark, groups):
    return materialize(
        spark.createDataFrame(
            [(list(group),) for group in groups], "members array<long>"
        )
    )


@pytest.mark.parametrize(
    ("paired_members", "is_salted"), [(1, False), (3, False), (3, True)]
)
def test_core_numbers_are_independent_of_large_group_threshold(
    request, spark, paired_members, is_salted
):
    if is_salted:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(4)
    groups = [
        rng.sample(range(60), size) for size in [1, 2, 2, 3] * 15 + [4, 5, 7, 9, 9, 12]
    ]
    adjacency = by_hand.build_adjacency(groups)
    expected = [
        (node, len(adjacency[node]), core)
        for node, core in by_hand.cores(adjacency).items()
        if core
    ]
    assert_same_rows(
        compute_core_numbers(
            _materialize_groups(spark, groups + groups[-1:]), paired_members
        ),
        expected,
    )


def test_core_numbers_scale_to_groups_with_billions_of_pairs(spark):
    result_df = compute_core_numbers(
        _materialize_groups(spark, [range(60_000), range(50_000, 90_000), [-1, 0]])
    )
    expected_in_one_group = [
        (59_999, 59_999, 49_999),
        (39_999, 39_999, 30_000),
        (1, 1, 1),
    ]
    expected_in_two_groups = [(89_999, 59_999, 10_000), (60_000, 59_999, 1)]
    assert_same_rows(
        result_df.groupBy("degree", "core").count(),
        expected_in_one_group + expected_in_two_groups,
    )


def test_core_numbers_avoid_one_iteration_per_node_on_long_chain(spark):
    groups = [[node, node + 1] for node in range(1000)] + [
        [0, -1, -2],
        [-2, -3],
        [-3, -4],
        [-4, 0],
    ]
    first_job_id = count_jobs(spark)
    result_df = compute_core_numbers(_materialize_groups(spark, groups))
    assert_same_rows(
        result_df.select("node", "core"),
        by_hand.cores(by_hand.build_adjacency(groups)).items(),
    )
    assert count_jobs(spark) - first_job_id < 500


@pytest.mark.parametrize(
    "edges", [[(0, 1), (1, 2), (2, 0), (2, 1)], [(0, 1), (0, 1), (0, 2), (3, 0)]]
)
def test_pagerank_with_and_without_dangling_nodes(spark, edges):
    result_df = pagerank(
        spark.createDataFrame(edges, "src long, dst long"), iterations=7
    )
    assert_same_rows(result_df, by_hand.pagerank(set(edges), 7).items())
