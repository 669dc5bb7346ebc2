"""Tests that evaluate models on held-out data or against NumPy references. The inline artists are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support.awkward import make_edge_case_catalog
from tests.support.build import artist, make_df, track, write_catalog
from tests.support.compare import assert_same_rows, collect_dicts, run_sql
from tunelake.jobs import scoring
from tunelake.models import forecast, identity, popularity, queries, recommender, sound
from tunelake.plans.sql import TRACK_READINGS, UNIQUE_TRACKS
from tunelake.schemas import AUDIO_FEATURES, UNIT_FEATURES
from tunelake.sources.sql import ARTIST_EDGES
from tunelake.sources.tables import read_table, read_tables


def _table(df, key):
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def _load_tracks(data_dir):
    return (
        run_sql(data_dir, f"FROM {UNIQUE_TRACKS}")
        .to_pandas()
        .set_index("id")
        .sort_index()
    )


def _load_standardized_audio_features(data_dir):
    features = _load_tracks(data_dir)[list(AUDIO_FEATURES)].dropna()
    return (features - features.mean()) / features.std()


def _load_edges(data_dir):
    return {
        (edge["src"], edge["dst"])
        for edge in run_sql(data_dir, f"FROM {ARTIST_EDGES}").to_pylist()
    }


def _rmse(predicted, actual):
    return np.sqrt(((predicted - actual) ** 2).mean())


def _auc(positives, negatives):
    return (np.asarray(positives)[:, None] > np.asarray(negatives)).mean()


def _replace_values(df, condition, column, value):
    return df.withColumn(
        column, when(condition & col(column).isNotNull(), value).otherwise(col(column))
    )


def test_saved_models_reproduce_reported_metrics(spark, lake, sample_dir):
    tables = read_tables(spark, sample_dir, "tracks", "artists")
    metrics = _table(scoring.train_models(*tables, lake), "model")[
        ["held_out_tracks", "value", "baseline"]
    ]
    scores = _table(scoring.score_tracks(*tables, lake), "track_id").dropna()
    is_test = scores.index.str[-1].str.isdigit()
    test_set = scores[is_test]
    train_mean = scores[~is_test].popularity.mean()

    errors = [
        _rmse(predicted, test_set.popularity)
        for predicted in (test_set.predicted_popularity, train_mean)
    ]
    assert list(metrics.loc["popularity"]) == pytest.approx([len(test_set), *errors])
    is_hit = test_set.popularity >= popularity.HIT_POPULARITY_THRESHOLD
    auc = _auc(test_set.hit_probability[is_hit], test_set.hit_probability[~is_hit])
    assert list(metrics.loc["hit"]) == pytest.approx([len(test_set), auc, 0.5])


def test_top_residuals_returns_largest_positive_and_negative_residuals(spark):
    rows = [
        ("t1", 90, 40.0),
        ("t2", 60, 10.0),
        ("t3", 51, 50.0),
        ("t4", 0, 30.0),
        ("t5", None, 9.0),
        ("t6", 0, 0.0),
    ]
    predictions_df = spark.createDataFrame(
        rows, "track_id string, popularity long, predicted_popularity double"
    )
    result_df = popularity.top_residuals(predictions_df, n=2).select(
        "side", "rank", "track_id", "gap"
    )
    assert_same_rows(
        result_df,
        [("above", 1, "t1", 50.0), ("above", 2, "t2", 50.0), ("below", 1, "t4", -30.0)],
    )


def test_forecast_beats_last_value_baseline_without_target_leakage(spark, sample_dir):
    result_df = queries.popularity_forecast(spark, sample_dir)
    expected_sql = f"""
        SELECT id, newest, arg_max(popularity, snapshot_month) FILTER (snapshot_month < newest) AS last_known,
            max(popularity) FILTER (snapshot_month = newest)
        FROM (SELECT *, max(snapshot_month) OVER () AS newest FROM {TRACK_READINGS})
        GROUP BY ALL HAVING last_known IS NOT NULL"""
    assert_same_rows(
        result_df.drop("forecast_popularity"),
        run_sql(sample_dir, expected_sql).to_pylist(),
    )
    forecasts = _table(result_df, "track_id")
    assert forecasts.forecast_popularity.between(0, 100).all()
    actual = forecasts.actual_popularity
    assert _rmse(forecasts.forecast_popularity, actual) < _rmse(
        forecasts.last_popularity, actual
    )

    is_target = col("snapshot_month") == forecasts.snapshot_month.iloc[0]
    snapshots_df = read_table(spark, sample_dir, "track_snapshots")
    altered_df = forecast.forecast_popularity(
        _replace_values(snapshots_df, is_target, "popularity", 0)
    )
    assert np.allclose(
        _table(altered_df, "track_id").forecast_popularity,
        forecasts.forecast_popularity,
    )


def _best_k_means_cost(points, runs=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = rng.choice(points, 8, replace=False)
        for _ in range(50):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == cluster].mean(axis=0)
                    for cluster in range(8)
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_audio_clusters_have_low_cost_and_reproducible_assignments(
    spark, lake, sample_dir
):
    tracks_df = read_table(spark, sample_dir, "tracks")
    points = _load_standardized_audio_features(sample_dir)
    result = _table(sound.cluster_sounds(tracks_df, lake), "track_id")
    assert result.index.equals(points.index) and set(result.cluster_id) == set(range(8))
    distances = np.linalg.norm(
        points.to_numpy()[:, None]
        - points.groupby(result.cluster_id).mean().to_numpy(),
        axis=2,
    )
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (result.distance**2).sum() <= 1.05 * _best_k_means_cost(points.to_numpy())
    assert _table(
        sound.assign_sound_clusters(tracks_df, lake), "track_id"
    ).cluster_id.equals(result.cluster_id)


def test_eight_distinct_points_form_eight_clusters_despite_duplicates(spark, lake):
    rows = [track(f"t{i}", tempo=100.0 + min(i, 7) ** 3) for i in range(400)]
    result = _table(
        sound.cluster_sounds(make_df(spark, "tracks", rows), lake), "track_id"
    )
    assert set(result.cluster_id) == set(range(8)) and np.allclose(result.distance, 0)


def test_sound_map_matches_numpy_pca(spark, lake, sample_dir):
    points = _load_standardized_audio_features(sample_dir)
    variances, eigenvectors = np.linalg.eigh(points.cov())
    components = [
        vector * np.sign(max(vector, key=abs)) for vector in eigenvectors.T[:-4:-1]
    ]
    expected = [
        (rank, feature, loading, variances[-rank] / variances.sum())
        for rank, component in enumerate(components, start=1)
        for feature, loading in zip(AUDIO_FEATURES, component)
    ]
    assert_same_rows(
        sound.map_sounds(read_table(spark, sample_dir, "tracks"), lake), expected
    )
    assert np.allclose(
        _table(lake.dataset(sound.SOUND_MAP).read(), "track_id"),
        points @ np.transpose(components),
    )


def test_sound_map_is_empty_for_fewer_than_ten_tracks(spark, lake):
    rows = [track(f"t{i}", tempo=float(i)) for i in range(9)]
    assert sound.map_sounds(make_df(spark, "tracks", rows), lake).isEmpty()


def test_similar_tracks_are_exact_nearest_neighbours(spark, sample_dir):
    points = _load_tracks(sample_dir)[list(UNIT_FEATURES)].dropna()
    vectors = points.to_numpy()
    expected = [
        (track_id, rank, distance)
        for track_id, vector in zip(points.index, vectors)
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6], start=1
        )
    ]
    assert_same_rows(
        queries.similar_tracks(spark, sample_dir).drop("similar_track_id"), expected
    )


def _assert_valid_recommendations(recommendations, train_edges):
    """Assert each artist gets ten eligible ids (all, if fewer) by descending score, and return the eligible ids."""
    in_degrees = Counter(dst for _, dst in train_edges)
    rows_by_artist = defaultdict(list)
    ranked_ids = sorted(in_degrees, key=lambda dst: (-in_degrees[dst], dst))
    src_ids = {src for src, _ in train_edges}
    eligible = {
        src: [dst for dst in ranked_ids if dst != src and (src, dst) not in train_edges]
        for src in src_ids
    }
    for row in sorted(recommendations, key=lambda row: row["rank"]):
        rows_by_artist[row["artist_id"]].append(row)
    assert rows_by_artist.keys() <= eligible.keys()
    for src, candidates in eligible.items():
        rows, expected_count = rows_by_artist[src], min(10, len(candidates))
        assert [row["rank"] for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row["recommended_id"] for row in rows} & set(candidates))
            == expected_count
        )
        assert all(
            earlier["score"] >= later["score"] for earlier, later in zip(rows, rows[1:])
        )
    return eligible


@pytest.mark.usefixtures("no_broadcast")
def test_recommender_backfills_short_lists_with_eligible_artists(spark):
    edges = {("hub", f"a{i}") for i in range(14)} | {
        ("x", "y"),
        ("y", "x"),
        ("a1", "a2"),
        ("z", "hub"),
    }
    result_df = recommender.recommend_artists(
        spark.createDataFrame(list(edges), ["src", "dst"])
    )
    _assert_valid_recommendations(collect_dicts(result_df), edges)


def test_recommendations_are_independent_of_hub_threshold(spark):
    rng = random.Random(2)
    adjacency = {hub: rng.sample(range(120), 60) for hub in range(2)}
    adjacency |= {
        node: rng.sample(range(120), node % 4) + [0, 1][: node % 3]
        for node in range(2, 100)
    }
    edges_df = spark.createDataFrame(
        [
            (f"a{src}", f"a{dst}")
            for src in adjacency
            for dst in adjacency[src]
            if src != dst
        ]
    )
    with_hubs, without_hubs = (
        _table(
            recommender.recommend_artists(
                edges_df.toDF("src", "dst"), hub_edges=threshold
            ),
            ["artist_id", "rank"],
        )
        for threshold in (3, 10**6)
    )
    assert with_hubs.recommended_id.equals(without_hubs.recommended_id) and np.allclose(
        with_hubs.score, without_hubs.score
    )


def test_identity_resolution_uses_all_credits_and_credited_names(spark):
    def make_peer_ids(prefix, start, stop):
        return [f"{prefix}{i}" for i in range(start, stop)]

    profiles = {
        # Two guest artists credited on the same track, and a third id similar to both.
        "guest1": ("John Smith", make_peer_ids("s", 0, 8)),
        "guest2": ("John Smith", make_peer_ids("s", 8, 16)),
        "bridge": ("John Smith", make_peer_ids("s", 0, 16)),
        # An id credited once under the other artist's name, but mostly under its own.
        "solo": ("Mira Vale", make_peer_ids("m", 0, 6)),
        "alias": ("DJ Comet", make_peer_ids("m", 0, 6)),
        # A true duplicate pair, and a same-name artist who has a superset of their features but is co-credited with them.
        "pair1": ("Echo", make_peer_ids("e", 0, 8)),
        "pair2": ("Echo", make_peer_ids("e", 0, 7)),
        "rich": ("Echo", make_peer_ids("e", 0, 30)),
    }
    artists = [artist(key, name=name) for key, (name, _) in profiles.items()] + [
        artist(f"x{n}") for n in range(300)
    ]
    tracks = [
        track(f"t{lead}", f"['x{lead}', 'guest1', 'guest2']") for lead in range(3)
    ]
    tracks += [
        track("t", "['alias']", artists=f"['{name}']")
        for name in ("DJ Comet", "DJ Comet", "mira vale")
    ]
    tracks += [track("t", f"['x9', 'rich', '{key}']") for key in ("pair1", "pair2")]
    edges_df = spark.createDataFrame(
        [(key, peer) for key, (_, peers) in profiles.items() for peer in peers],
        ["src", "dst"],
    )
    result_df = identity.resolve_identities(
        make_df(spark, "artists", artists), make_df(spark, "tracks", tracks), edges_df
    )
    expected = [
        ("alias", "alias"),
        ("solo", "alias"),
        ("pair1", "pair1"),
        ("pair2", "pair1"),
    ]
    assert_same_rows(
        result_df.where("verdict = 'merged'").select("artist_id", "performer_id"),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.popularity_regression, "predicted_popularity"),
        (queries.hit_classifier, "hit_probability"),
        (queries.popularity_forecast, "forecast_popularity"),
        (queries.audio_clusters, "distance"),
        (queries.audio_components, "loading"),
    ],
)
def test_model_outputs_are_non_null_for_edge_case_rows(spark, tmp_path, query, column):
    outputs = (
        query(spark, write_catalog(tmp_path, **make_edge_case_catalog()))
        .toArrow()
        .to_pandas()[column]
    )
    assert len(outputs) > 0 and outputs.explode().notna().all()
