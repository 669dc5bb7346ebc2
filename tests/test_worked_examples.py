"""Test each analysis against hand-computed results on a synthetic catalog with ties, nulls and boundary values."""

import datetime

import pytest

from tests.support.build import (
    NAN,
    artist,
    make_delivery_rows,
    make_df,
    month,
    pull,
    track,
    write_catalog,
)
from tests.support.compare import assert_same_rows
from tunelake.graph import influence
from tunelake.plans.history import join_monthly_popularity
from tunelake.plans.queries import sort_rows
from tunelake.quality import credits, deliveries, duplicates
from tunelake.reports import artists as artist_reports
from tunelake.reports import charts, genres, sound
from tunelake.schemas import ARTISTS
from tunelake.trends import artists as artist_trends
from tunelake.trends import rankings
from tunelake.trends import tracks as track_trends
from tunelake.trends.queries import approx_period_totals
from tunelake.trends.volumes import compute_monthly_catalog_totals

JAN, FEB, MAR, APR = (month(f"2024-0{n}") for n in range(1, 5))

ARTIST_ROWS = [
    artist(
        "a1", name="Aster", popularity=90, followers=600.0, genres="['folk', 'pop']"
    ),
    artist("a1", name="Aster", popularity=80, followers=NAN, genres="['folk', 'pop']"),
    artist(
        "a2",
        name="Birch",
        popularity=90,
        followers=200.0,
        genres="['pop', 'folk', 'pop']",
    ),
    artist("a3", name="Cedar", popularity=None, followers=200.0, genres="['pop']"),
    artist("a4", name="Dune", popularity=10, followers=None, genres="['jazz']"),
    artist(None, name="Nobody", genres="['pop']"),
]
TRACK_ROWS = [
    track("t1", "['a1']", name="Dawn", popularity=100, release_date="1999", energy=0.1),
    track(
        "t2",
        "['a1']",
        name="dawn - Remastered",
        popularity=10,
        release_date="2000-01",
        energy=0.3,
    ),
    track(
        "t3",
        "['a1', 'a2']",
        artists="['Aster', 'BIRCH']",
        popularity=40,
        release_date="2000-12-31",
        energy=0.5,
    ),
    track("t4", "['a2', 'a1', 'a2']", popularity=40, release_date="2000", energy=NAN),
    track(
        "t5",
        "['a3', 'zz']",
        artists="['Cedar ', 'Zed']",
        popularity=None,
        release_date=None,
        energy=0.7,
    ),
    track("t6", "[]", popularity=9, release_date="0000", energy=None),
    track(None, None, popularity=101),
]


@pytest.fixture(scope="module")
def artists(spark):
    return make_df(spark, "artists", ARTIST_ROWS)


@pytest.fixture(scope="module")
def tracks(spark):
    return make_df(spark, "tracks", TRACK_ROWS)


@pytest.fixture(scope="module")
def pulls(spark):
    """Track snapshots with January to April popularity of t1: 10 20 30 35, t2: 20 20 - 50, and t3: - 5 40 -."""
    rows = [
        pull("t1", f"2024-0{n}", value, id_artists="['a1']")
        for n, value in enumerate([10, 20, 30, 35], 1)
    ]
    rows += [
        pull("t1", "2024-02", 99, hours_after=0.5, id_artists="['a1']"),
        pull("t2", "2024-03", None),
    ]
    rows += [
        pull("t2", "2024-01", 20, id_artists="['a1']"),
        pull("t2", "2024-02", 20, id_artists="['a2', 'a1']"),
    ]
    rows += [
        pull("t2", "2024-04", 50, hours_after=72, id_artists="['a2']"),
        pull(None, "2024-04", 1),
    ]
    rows += [
        pull("t3", "2024-02", 5, hours_after=71.9),
        pull("t3", "2024-03", 40, id_artists="[]"),
    ]
    return make_df(spark, "track_snapshots", rows)


def test_sort_rows_orders_credits_by_artist_and_track(spark, tmp_path):
    actual = sort_rows(
        spark, write_catalog(tmp_path, tracks=TRACK_ROWS[::-1], artists=ARTIST_ROWS[1:])
    ).collect()
    assert [
        row.artist_id + row.track_id for row in actual
    ] == "a1t1 a1t2 a1t3 a1t4 a2t3 a2t4 a2t4 a3t5".split()


def test_top_recordings(tracks):
    actual = charts.top_recordings(tracks).select("rank", "track_id", "release_count")
    assert_same_rows(
        actual, [(1, "t1", 2), (2, "t3", 1), (3, "t4", 1), (4, "t6", 1), (5, "t5", 1)]
    )


def test_top_tracks_by_release_year(tracks):
    actual = charts.top_tracks_by_release_year(tracks, n=2).select(
        "release_year", "rank", "track_id"
    )
    assert_same_rows(actual, [(1999, 1, "t1"), (2000, 1, "t3"), (2000, 2, "t4")])


def test_popularity_histogram(tracks):
    counts = [1, 1, 0, 0, 2, 0, 0, 0, 0, 1]
    cumulative_counts = [1, 2, 2, 2, 4, 4, 4, 4, 4, 5]
    expected = [
        (10 * bucket, counts[bucket], counts[bucket] / 5, cumulative_counts[bucket] / 5)
        for bucket in range(10)
    ]
    assert_same_rows(charts.popularity_histogram(tracks), expected)


def test_artist_scorecard(tracks, artists):
    expected = [
        ("a1", "Aster", 90, 600.0, 4, 47.5, 40.0, 1999, 2000),
        ("a2", "Birch", 90, 200.0, 2, 40.0, 40.0, 2000, 2000),
        ("a3", "Cedar", None, 200.0, 1, None, None, None, None),
        ("a4", "Dune", 10, 0.0, 0, None, None, None, None),
    ]
    assert_same_rows(artist_reports.artist_scorecard(tracks, artists), expected)


def test_lead_artist_roles(tracks):
    with_popularity = [("a1", 2, 1, 1, 55.0, 40.0), ("a2", 0, 1, 1, None, 40.0)]
    without_popularity = [("a3", 0, 1, 0, None, None), ("zz", 0, 0, 1, None, None)]
    assert_same_rows(
        artist_reports.lead_artist_roles(tracks), with_popularity + without_popularity
    )


def test_collaboration_pairs(tracks):
    expected = [("a1", "a2", 2, 40.0, "t3"), ("a3", "zz", 1, None, "t5")]
    assert_same_rows(artist_reports.collaboration_pairs(tracks), expected)


def test_follower_concentration(artists):
    expected = [
        (1, 1, 600.0, 600.0, 0.6),
        (26, 1, 200.0, 200.0, 0.8),
        (51, 1, 200.0, 200.0, 1.0),
        (76, 1, 0, 0, 1.0),
    ]
    assert_same_rows(artist_reports.follower_concentration(artists), expected)


def test_genre_popularity(tracks, artists):
    expected = [
        ("folk", 2, 800.0, 90.0, 4, 47.5),
        ("pop", 3, 1000.0, 90.0, 5, 47.5),
        ("jazz", 1, 0.0, 10.0, 0, None),
    ]
    assert_same_rows(genres.genre_popularity(tracks, artists), expected)


def test_top_artists_per_genre(artists):
    actual = genres.top_artists_per_genre(artists, n=2).select(
        "genre", "rank", "artist_id"
    )
    expected = [
        ("folk", 1, "a1"),
        ("folk", 2, "a2"),
        ("pop", 1, "a1"),
        ("pop", 2, "a2"),
        ("jazz", 1, "a4"),
    ]
    assert_same_rows(actual, expected)


def test_genre_cooccurrence(artists):
    assert_same_rows(
        genres.genre_cooccurrence(artists), [("folk", "pop", 2, 2 / 3, 4 / 3)]
    )


def test_audio_profile_rollup(tracks):
    actual = sound.audio_profile_rollup(tracks).select(
        "grain", "period", "track_count", "avg_popularity", "avg_energy"
    )
    years = [("year", 1999, 1, 100.0, 0.1), ("year", 2000, 3, 30.0, 0.4)]
    decades = [("decade", 1990, 1, 100.0, 0.1), ("decade", 2000, 3, 30.0, 0.4)]
    assert_same_rows(actual, [*years, *decades, ("all", 0, 6, 39.8, 0.4)])


def test_feature_correlations(tracks):
    # Deviations from the mean are -0.2, 0 and 0.2 for energy, and 50, -40 and -10 for popularity. Tempo is constant.
    expected = [("energy", "popularity", 3, -12 / (0.08 * 4200) ** 0.5)]
    expected += [("energy", "tempo", 4, None), ("popularity", "tempo", 5, None)]
    assert_same_rows(
        sound.feature_correlations(tracks, ["tempo", "popularity", "energy"]), expected
    )


def test_trending_genres(spark, artists):
    popularity = {"a1": (10, 20), "a2": (10, 12), "a3": (0, 6), "a4": (0, 90)}
    rows = [
        pull(key, f"2024-0{n}", value)
        for key, values in popularity.items()
        for n, value in enumerate(values, 1)
    ]
    actual = rankings.rank_trending_genres(
        make_df(spark, "artist_snapshots", rows), artists, min_artists=2
    )
    assert_same_rows(actual, [(FEB, 1, "folk", 2, 6.0), (FEB, 2, "pop", 3, 6.0)])


def test_chart_movements(pulls):
    expected = [
        (JAN, 1, "t2", 20, None, "new", 1, 1),
        (JAN, 2, "t1", 10, None, "new", 2, 1),
        (FEB, 1, "t1", 20, 2, "up", 1, 2),
        (FEB, 2, "t2", 20, 1, "down", 1, 2),
        (MAR, 1, "t3", 40, None, "new", 1, 1),
        (MAR, 2, "t1", 30, 1, "down", 1, 3),
        (APR, 1, "t2", 50, None, "re-entry", 1, 3),
        (APR, 2, "t1", 35, 2, "same", 1, 4),
    ]
    assert_same_rows(rankings.compute_chart_movements(pulls, size=2), expected)


def test_chart_runs(pulls):
    expected = [
        ("t1", JAN, APR, 4, 1),
        ("t2", JAN, FEB, 2, 1),
        ("t2", APR, APR, 1, 1),
        ("t3", MAR, MAR, 1, 1),
    ]
    assert_same_rows(rankings.compute_chart_runs(pulls, size=2), expected)


def test_popularity_gap_fill(pulls):
    expected = [
        ("t2", JAN, 20, 0, 20.0),
        ("t2", FEB, 20, 0, 20.0),
        ("t2", MAR, 20, 1, 20.0),
        ("t2", APR, 50, 0, 30.0),
    ]
    expected += [("t3", FEB, 5, 0, 5.0), ("t3", MAR, 40, 0, 22.5)]
    assert_same_rows(
        track_trends.forward_fill_series(pulls).filter("track_id <> 't1'"), expected
    )


def test_breakout_requires_minimum_increase_and_three_prior_observations(pulls):
    assert_same_rows(
        track_trends.detect_breakouts(pulls), [("t1", APR, 35, 3, 20.0, 30)]
    )
    assert track_trends.detect_breakouts(pulls, jump=16).isEmpty()


def test_popularity_as_of(spark):
    rows = [
        pull("t1", "2024-01", 10),
        pull("t1", "2024-01", 15, hours_after=24),
        pull("t1", "2024-02", 20),
    ]
    rows += [
        pull("t2", "2024-01", 7, hours_after=24),
        pull("t2", "2024-01", 8, hours_after=24),
    ]
    feb_2 = datetime.date(2024, 2, 2)
    mar_2 = datetime.date(2024, 3, 2)
    actual = track_trends.get_popularity_as_of(
        make_df(spark, "track_snapshots", rows), [JAN, feb_2, mar_2]
    )
    assert_same_rows(
        actual,
        [
            (feb_2, "t1", JAN, 10, 15),
            (mar_2, "t1", FEB, 20, 20),
            (mar_2, "t2", JAN, 8, 8),
        ],
    )


def test_snapshot_diff(pulls):
    expected = [
        (FEB, "t2", "recredited", 1, 0),
        (FEB, "t3", "added", 0, 0),
        (MAR, "t2", "removed", 0, 2),
    ]
    expected += [(APR, "t2", "added", 1, 0), (APR, "t3", "removed", 0, 0)]
    assert_same_rows(track_trends.diff_snapshots(pulls), expected)


def test_release_decay_curve(spark, pulls):
    release_dates = {"t1": "2023-01-31", "t2": "2024-02", "t3": "2024-02-29"}
    tracks = make_df(
        spark,
        "tracks",
        [
            track(track_id, release_date=date)
            for track_id, date in release_dates.items()
        ],
    )
    expected = [
        (month("2023-01"), 12, 1, 10, 10),
        (JAN, 0, 2, 12.5, 12.5),
        (JAN, 1, 1, 40, 40),
        (JAN, 2, 1, 50, 50),
    ]
    assert_same_rows(track_trends.compute_release_decay_curve(tracks, pulls), expected)


def test_follower_growth(spark):
    followers = {
        "2023-01": 100.0,
        "2023-11": NAN,
        "2023-12": 0.0,
        "2024-01": 150.0,
        "2024-02": 120.0,
    }
    rows = [
        pull("a1", year_month, None, followers=count)
        for year_month, count in followers.items()
    ]
    expected = [
        ("a1", month(year_month), followers[year_month], *[None] * 4)
        for year_month in ("2023-01", "2023-12")
    ]
    expected += [
        ("a1", JAN, 150.0, 150.0, None, 50.0, 0.5),
        ("a1", FEB, 120.0, -30.0, -0.2, None, None),
    ]
    assert_same_rows(
        artist_trends.compute_follower_growth(make_df(spark, "artist_snapshots", rows)),
        expected,
    )


def test_catalog_momentum(pulls):
    expected = [
        ("a1", JAN, 2, 15.0, 0, None),
        ("a1", FEB, 2, 20.0, 1, 5.0),
        ("a1", MAR, 1, 30.0, 1, 10.0),
    ]
    expected += [
        ("a1", APR, 1, 35.0, 1, 5.0),
        ("a2", FEB, 1, 20.0, 0, 0.0),
        ("a2", APR, 1, 50.0, 0, None),
    ]
    assert_same_rows(artist_trends.compute_catalog_momentum(pulls), expected)


def test_monthly_catalog_totals(spark, pulls):
    rows = [
        pull("a1", "2024-01", 1, followers=5.0),
        pull("a2", "2024-01", 1, followers=900.0),
    ]
    rows += [
        pull("a1", "2024-02", 1, followers=7.0),
        pull("a2", "2024-02", 1, followers=NAN),
    ]
    rows += [pull("a1", "2024-03", None, followers=9.0)]
    actual = compute_monthly_catalog_totals(
        join_monthly_popularity(pulls, make_df(spark, "artist_snapshots", rows))
    )
    assert_same_rows(actual, [(JAN, 2, 1, 5.0), (FEB, 2, 2, 7.0)])


def test_period_totals_include_grand_total_for_empty_input(spark, tmp_path):
    assert_same_rows(
        approx_period_totals(spark, write_catalog(tmp_path)), [("all", 0, 0, 0)]
    )


def test_credit_reconciliation(tracks, artists):
    assert_same_rows(
        credits.credit_reconciliation(tracks, artists), [(7, 6, 1, 8, 1, 1, 12, 2, 2)]
    )


def test_unmatched_artist_ids(tracks, artists):
    assert_same_rows(
        credits.unmatched_artist_ids(tracks, artists),
        [("zz", "unknown", 1), ("a4", "uncredited", 1)],
    )


def test_credit_name_mismatches(tracks, artists):
    expected = [("a2", "BIRCH", "Birch", 1), ("a3", "Cedar ", "Cedar", 1)]
    assert_same_rows(credits.credit_name_mismatches(tracks, artists), expected)


def test_csv_load_report(spark):
    header = ",".join(ARTISTS.names)
    valid_line = 'a1,1e3,[],"x, ""y""",+1'
    lines = make_delivery_rows(
        1, header, valid_line, valid_line, "", 'a2,1,[],"x,1', "a3,1,[],x,1.0"
    ) + make_delivery_rows(2, "id", "", valid_line)
    actual = deliveries.csv_load_report(
        make_df(spark, "artist_csv_lines", lines + make_delivery_rows(3, header)),
        ARTISTS,
    )
    assert_same_rows(
        actual,
        [(1, True, 0, 1, 1, 1, 2), (2, False, 2, 0, 0, 0, 0), (3, True, 0, 0, 0, 0, 0)],
    )


def test_snapshot_delivery_report(pulls):
    expected = [
        (JAN, 2, 0, 2, 0, 0, 0),
        (FEB, 4, 0, 3, 1, 0, 2),
        (MAR, 3, 1, 2, 0, 0, 0),
        (APR, 3, 1, 2, 0, 1, 3),
    ]
    assert_same_rows(deliveries.snapshot_delivery_report(pulls), expected)


def test_duplicate_id_report(spark):
    rows = [
        *ARTIST_ROWS,
        ARTIST_ROWS[2],
        ARTIST_ROWS[3] | {"popularity": 1},
        ARTIST_ROWS[5],
    ]
    expected = [
        ("a1", 2, 2, "followers,popularity"),
        ("a2", 2, 1, ""),
        ("a3", 2, 2, "popularity"),
    ]
    assert_same_rows(
        duplicates.duplicate_ids(make_df(spark, "artists", rows)), expected
    )


def test_related_artist_reach(spark, artists):
    rows = [("a1", "a2"), ("a1", "a2"), ("a2", "a1"), ("a4", "a2"), ("zz", "a2")]
    edges = spark.createDataFrame(rows, ["src", "dst"])
    expected = [
        ("a1", 1, 1, 1, 200.0),
        ("a2", 1, 3, 1, 600.0),
        ("a4", 1, 0, 0, 0.0),
        ("zz", 1, 0, 0, 0.0),
    ]
    assert_same_rows(influence.reach(edges, artists), expected)


def test_label_propagation_splits_bridged_triangles_into_two_communities(spark):
    # The labels are a a a c d d after the first iteration and converge to a a a d d d in the second.
    edges = spark.createDataFrame(
        map(tuple, "ab bc ca cd de ef fd xy".split()), ["src", "dst"]
    )
    expected = [
        (node, community[0], len(community))
        for community in ("abc", "def", "xy")
        for node in community
    ]
    assert_same_rows(influence.scenes(edges, iterations=3), expected)
