"""Tests for the wide table and reports, using synthetic catalogs small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tests.support.build import (
    NAN,
    artist,
    make_archive_row,
    export,
    make_df,
    month,
    pull,
    track,
    write_catalog,
)
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    run_sql,
)
from tunelake.plans.sql import RELEASE_YEAR
from tunelake.plans.wide import flatten_credits, wide_table
from tunelake.quality.duplicates import duplicate_recordings
from tunelake.quality.profiles import missing_profile
from tunelake.quality.queries import export_turnover
from tunelake.reports import dashboard, queries
from tunelake.schemas import TRACK_MEASURES, WIDE
from tunelake.sources.tables import read_table
from tunelake.trends import rankings, volumes
from tunelake.trends.queries import approx_period_totals
from tunelake.trends.sql import EXACT_PERIOD_TOTALS


@pytest.fixture(scope="module")
def artists(spark):
    rows = [
        artist("a1", followers=1000.0, name="Aster", popularity=90),
        artist("a2", followers=None, name="Ash, Oak & Elm", popularity=70),
        artist("a3", followers=2000.0, name="Cedar", popularity=90),
        artist("a4", followers=NAN, name="Aster", popularity=10),
        artist("a5", followers=9000.0, name="Uncredited", popularity=99),
    ]
    return make_df(spark, "artists", rows)


@pytest.fixture(scope="module")
def tracks(spark):
    rows = [
        track("t1", "['a1']", popularity=80, loudness=-5.0),
        track("t2", "['a1', 'a2']", popularity=95, loudness=-7.0),
        track("t3", "['a3', 'zz']", popularity=95, loudness=-3.0),
        track("t4", "[]", popularity=100, loudness=-1.0),
        track("t5", None, popularity=60, loudness=-2.0),
        track("t6", "['a4', 'a4']", popularity=40, loudness=-20.0),
        track("t7", "['a4']", popularity=0, loudness=-10.0, name=None),
        track("t8", '["a1"]', popularity=50, loudness=-4.0),
    ]
    return make_df(spark, "tracks", rows)


@pytest.fixture(scope="module")
def pulls(spark):
    popularity = {
        "2023-12": {"t1": 50, "t2": 70},
        "2024-01": {"t1": 80, "t2": 60, "t3": 10},
        "2024-02": {"t1": 70, "t2": 95},
        "2024-03": {"t3": 90},
    }
    rows = [
        pull(key, period, value, 900)
        for period in popularity
        for key, value in popularity[period].items()
    ]
    ignored_rows = [
        pull("t3", "2024-01", 100),
        pull("t2", "2024-02", 1, 900),
        pull("t1", "2024-01", None, 999),
    ]
    return make_df(spark, "track_snapshots", rows + ignored_rows)


def test_wide_table_has_one_row_per_matched_credit(tracks, artists):
    wide_df = wide_table(tracks, artists)
    assert flatten_credits(tracks).count() == 10
    assert wide_df.schema.simpleString() == WIDE.simpleString()
    unchanged_rows = [("t1", "a1", 1000.0), ("t2", "a1", 1000.0), ("t3", "a3", 2000.0)]
    imputed_rows = [
        ("t2", "a2", 0.0),
        ("t6", "a4", 0.0),
        ("t6", "a4", 0.0),
        ("t7", "a4", 0.0),
    ]
    assert_same_rows(
        wide_df.select("track_id", "artist_id", "followers"),
        unchanged_rows + imputed_rows,
    )


def test_only_followers_are_imputed(tracks, artists):
    missing_df = missing_profile(tracks, artists).where(col("missing_before") > 0)
    assert_same_rows(missing_df, [("followers", 7, 4, 0), ("track_name", 7, 1, 1)])


def test_dashboard_tiles_count_each_track_and_artist_once(tracks, artists):
    expected = {
        "total_tracks": {None: 5},
        "total_artists": {None: 4},
        "total_followers": {None: 3000},
        "top_tracks": {"t2": 95, "t3": 95, "t1": 80, "t6": 40},
        "top_artists_by_followers": {"a3": 2000, "a1": 1000, "a2": 0, "a4": 0},
        "top_artists_by_popularity": {"a1": 90, "a3": 90, "a2": 70, "a4": 10},
        "popularity_distribution": {
            "a1": 9 / 26,
            "a3": 9 / 26,
            "a2": 7 / 26,
            "a4": 1 / 26,
        },
        "top_artists_by_loudness": {"a3": -3, "a1": -6, "a2": -7, "a4": -15},
    }
    assert_same_rows(
        dashboard.dashboard_tiles(wide_table(tracks, artists), n=4).drop("label"),
        [
            (tile, rank, *entry)
            for tile in expected
            for rank, entry in enumerate(expected[tile].items(), start=1)
        ],
    )


def test_rank_top_by_period_uses_corrected_snapshots(pulls):
    top_tracks = [
        ("2023-12", "t2", 70),
        ("2024-01", "t1", 80),
        ("2024-02", "t2", 95),
        ("2024-03", "t3", 90),
    ]
    monthly = [
        ("month", month(period), 1, key, value) for period, key, value in top_tracks
    ]
    yearly = [
        ("year", month("2023-01"), 1, "t2", 70.0),
        ("year", month("2024-01"), 1, "t2", 77.5),
    ]
    assert_same_rows(rankings.rank_top_by_period(pulls, n=1), monthly + yearly)


def test_top_risers_compares_only_consecutive_months(pulls):
    january = month("2024-01")
    february = month("2024-02")
    expected = [
        (january, 1, "t1", 30),
        (january, 2, "t2", -10),
        (february, 1, "t2", 35),
        (february, 2, "t1", -10),
    ]
    assert_same_rows(rankings.top_risers(pulls).drop("popularity"), expected)


def test_duplicate_recordings_match_transitively_within_duration_tolerance(spark):
    durations = {"t1": 100_000, "t2": 102_000, "t3": 104_000, "t4": 106_001}
    rows = [
        track(key, name="Rain", duration_ms=duration, popularity=None)
        for key, duration in durations.items()
    ]
    rows += [
        track(
            "t5",
            "['a1', 'a1']",
            name="RAIN - Remastered",
            duration_ms=99_000,
            popularity=0,
        )
    ]
    rows += [track("t6", "['a2']", name="Rain", duration_ms=100_000)]
    duplicates_df = duplicate_recordings(make_df(spark, "tracks", rows))
    assert_same_rows(
        duplicates_df, [(key, "t5", 4) for key in ("t1", "t2", "t3", "t5")]
    )


def test_export_turnover_compares_with_previous_month(spark, tmp_path):
    may = [
        track("same"),
        track("rerated"),
        track("gone"),
        track("unrated", popularity=None),
        track(None),
    ]
    june = [
        track("same"),
        track("same"),
        track("rerated", popularity=9),
        track("new"),
        track("unrated"),
        track(None),
    ]
    downloads = [
        make_archive_row(1, export(may, [artist("a1")])),
        make_archive_row(2, export([track("superseded")]), "2024-06", "raw/a.zip"),
        make_archive_row(3, export(june, [artist("a1")]), "2024-06", "raw/a.zip"),
        make_archive_row(4, b"not found", "2024-06"),
        make_archive_row(5, export([track("same")]), "2024-08"),
    ]
    expected = [
        ("tracks", month("2024-05"), 5, 4, 4, 0, 0),
        ("tracks", month("2024-06"), 6, 4, 1, 1, 2),
        ("tracks", month("2024-08"), 1, 1, 1, 0, 0),
        ("artists", month("2024-05"), 1, 1, 1, 0, 0),
        ("artists", month("2024-06"), 1, 1, 0, 0, 0),
    ]
    assert_same_rows(
        export_turnover(spark, write_catalog(tmp_path, catalog_archives=downloads)),
        expected,
    )


def test_top_track_per_artist_is_sorted_by_artist_id(spark, sample_dir):
    artist_ids = [
        row.artist_id
        for row in queries.top_track_per_artist(spark, sample_dir).collect()
    ]
    assert artist_ids == sorted(artist_ids)


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(queries.top_artists_by_loudness(spark, sample_dir))
    assert "struct<id:string,id_artists:string,loudness:double>" in plan
    assert "struct<id:string,name:string>" in plan
    assert "TakeOrderedAndProject" in plan and "Python" not in plan


def test_approx_quantiles_are_within_one_percent_rank_error(spark, sample_dir):
    pdf = run_sql(
        sample_dir,
        f"SELECT *, coalesce({RELEASE_YEAR} // 10 * 10, -1) AS era FROM tracks",
    ).to_pandas()
    values = (
        pdf.melt("era", TRACK_MEASURES)
        .dropna()
        .groupby(["era", "variable"])["value"]
        .apply(np.array)
        .to_dict()
    )
    actual = collect_dicts(queries.approx_feature_quantiles(spark, sample_dir))
    assert len(actual) == 5 * len(values)
    for row in actual:
        group = values[row["decade"], row["column_name"]]
        quantile = row["percentile"] / 100
        assert row["value_count"] == len(group) and row["value"] in group
        assert (group < row["value"]).sum() <= (quantile + 0.01) * len(group) + 1
        assert (group <= row["value"]).sum() >= (quantile - 0.01) * len(group) - 1


def test_approx_period_totals_are_within_five_percent(spark, sample_dir):
    exact = {
        row["period"]: row
        for row in run_sql(sample_dir, EXACT_PERIOD_TOTALS).to_pylist()
    }
    estimates = {
        row["period"]: row
        for row in collect_dicts(approx_period_totals(spark, sample_dir))
    }
    assert estimates.keys() == exact.keys()
    for period, row in estimates.items():
        assert row["row_count"] == exact[period]["row_count"]
        assert row["approx_tracks"] == pytest.approx(exact[period]["tracks"], rel=0.05)
        assert row["approx_artists"] == pytest.approx(
            exact[period]["artists"], rel=0.05
        )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket, total = col("id") % 1000, 600_000
    frequent_artist = (
        when(bucket < 333, "star")
        .when(bucket < 338, "just_in")
        .when(bucket < 342, "just_out")
    )
    df = spark.range(total).select(
        lit(month("2024-01")).alias("snapshot_month"),
        frequent_artist.otherwise(col("id").cast("string")).alias("id_artists"),
    )
    heavy_hitters = {
        row.artist_id: row for row in volumes.find_heavy_hitters(df).collect()
    }
    assert heavy_hitters.keys() == {"star", "just_in"}
    for artist_id, share in (("star", 0.333), ("just_in", 0.005)):
        assert heavy_hitters[artist_id].month_credits == total
        assert (
            share <= heavy_hitters[artist_id].approx_credits / total <= share + 0.0003
        )


def test_estimates_range_totals_from_upserted_monthly_summaries(spark, lake, tiny_dir):
    snapshots = read_table(spark, tiny_dir, "track_snapshots")
    start = month("2023-02")
    end = month("2023-04")
    volumes.upsert_monthly_summaries(
        snapshots.where(col("snapshot_month") <= start), lake
    )
    summaries = volumes.upsert_monthly_summaries(
        snapshots.where(col("snapshot_month") >= start), lake
    )
    in_range_df = snapshots.where(col("snapshot_month").between(start, end))
    row_count, track_count = in_range_df.agg(count("*"), count_distinct("id")).first()
    totals = volumes.estimate_range_totals(summaries, start, end).first()
    assert (totals.row_count, totals.approx_tracks) == (
        row_count,
        pytest.approx(track_count, rel=0.05),
    )
