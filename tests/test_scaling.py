"""Tests for the shuffle volume, disk usage and task size of large jobs, using synthetic inputs."""

import gc
import re
import time

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.build import (
    artist,
    make_csv_text,
    make_delivery_rows,
    make_df,
    month,
    pull,
    track,
    write_catalog,
    write_rows,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.measure import (
    count_jobs,
    max_rows_per_task_since,
    count_rows_read_since,
    count_rows_shuffled_since,
    list_scratch_folders,
)
from tunelake.graph.recommendations import two_hop_candidates
from tunelake.jobs.merges import merge_deliveries
from tunelake.jobs.publish import store_wide_table
from tunelake.jobs.sql import SNAPSHOT_HISTORY
from tunelake.operators import paths, screening
from tunelake.operators.joins import HotKeys
from tunelake.operators.nearest import nearest_neighbours
from tunelake.plans.history import join_monthly_popularity
from tunelake.plans.wide import wide_table
from tunelake.runtime import sizing
from tunelake.runtime.scratch import materialize
from tunelake.runtime.session import releasing_shuffles
from tunelake.schemas import ARTISTS, HISTORY, TRACKS
from tunelake.sources.tables import read_tables
from tunelake.streaming import queries as streams
from tunelake.streaming import sql as stream_sql
from tunelake.streaming.feeds import Feed, start
from tunelake.streaming.pairing import pull_pairs, start_pull_pairing
from tunelake.streaming.totals import monthly_totals, start_monthly_totals
from tunelake.trends.queries import period_top_tracks
from tunelake.trends.sql import PERIOD_TOP_TRACKS
from tunelake.trends.volumes import compute_monthly_catalog_totals


def test_unreferenced_shuffle_is_released_while_job_is_running(spark):
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    with releasing_shuffles(spark):
        shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
        rdd = spark.sparkContext.parallelize(range(10), 2).repartition(2)
        assert rdd.count() == 10 and map_output_tracker.containsShuffle(shuffle_id)
        del rdd
        gc.collect()
        deadline = time.monotonic() + 120
        while (
            map_output_tracker.containsShuffle(shuffle_id)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert not map_output_tracker.containsShuffle(shuffle_id)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task input budget to 2 KiB so that small inputs require multiple tasks."""
    monkeypatch.setattr(sizing, "HELD_BYTES_PER_TASK", 2048)


def _make_snapshots(num_ids, num_months, **overrides):
    return [
        pull(f"e{i}", f"2024-{month_num:02}", i * month_num % 100, i / 100, **overrides)
        for month_num in range(1, num_months + 1)
        for i in range(num_ids)
    ]


@pytest.mark.usefixtures("small_tasks")
def test_monthly_totals_state_partitions_scale_with_backlog(spark, tmp_path):
    data_dir = write_catalog(tmp_path, track_snapshots=_make_snapshots(3000, 1))
    first_job = count_jobs(spark)
    totals = streams.stream_monthly_totals(spark, data_dir)
    assert max_rows_per_task_since(spark, first_job) < 400
    assert_matches_sql(totals, data_dir, stream_sql.STREAM_MONTHLY_TOTALS)


def test_monthly_totals_shuffle_each_track_once_across_months(spark, tmp_path):
    snapshots = _make_snapshots(300, 12)
    data_dir = write_catalog(tmp_path, track_snapshots=snapshots + snapshots[:1] * 900)
    first_job = count_jobs(spark)
    totals = streams.stream_monthly_totals(spark, data_dir)
    assert count_rows_shuffled_since(spark, first_job) < 1.3 * len(snapshots)
    assert_matches_sql(totals, data_dir, stream_sql.STREAM_MONTHLY_TOTALS)


def test_monthly_totals_handle_nulls_duplicates_and_irregular_dates_across_batches(
    spark, tmp_path, lake
):
    may_31 = month("2024-05").replace(day=31)
    jan_row = pull("t1", "2024-01", 10)
    batch_1 = [
        jan_row,
        jan_row,
        pull(None, "2024-01", 1),
        pull("t2", "2024-01", None),
        pull("t1", "2024-03", 1, 720),
    ]
    batch_1 += [
        pull("t1", "2024-04", 1, landed_at=None),
        pull("t1", "2024-04", 1, snapshot_month=None),
    ]
    batch_2 = [
        pull("t1", "2024-03", 3),
        pull("t1", "2024-05", 5),
        pull("t1", "2024-07", 7),
    ]
    batch_3 = [
        jan_row,
        pull("t1", "2024-01", 20, 2),
        pull("t1", "2024-05", 6, snapshot_month=may_31),
    ]
    (tmp_path / "track_snapshots").mkdir()
    for batch_index, rows in enumerate(([], batch_1, batch_2, batch_3)):
        write_rows(
            tmp_path / "track_snapshots" / f"{batch_index}.parquet",
            "track_snapshots",
            rows,
        )
        feed = Feed.of_table(spark, str(tmp_path), "track_snapshots")
        start_monthly_totals(feed, lake, state_partitions=2).awaitTermination()
    expected = [
        (None, 0, 0, 0, None),
        (month("2024-01"), 2, 0, 1, 15.0),
        (month("2024-03"), 1, 1, 1, 3.0),
        (month("2024-04"), 0, 0, 0, None),
        (month("2024-05"), 1, 0, 1, 5.0),
        (may_31, 1, 0, 1, 6.0),
        (month("2024-07"), 1, 0, 1, 7.0),
    ]
    assert_same_rows(monthly_totals(lake), expected)


@pytest.mark.usefixtures("small_tasks")
def test_split_stream_reads_small_partitions_and_leaves_session_unchanged(
    spark, tmp_path, lake
):
    feed = Feed.of_table(
        spark,
        write_catalog(tmp_path, track_snapshots=_make_snapshots(3000, 1)),
        "track_snapshots",
    )
    original_conf, batch_stats = spark.conf.getAll, []
    stream = feed.split_stream()
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        "global_temp", "feed_*"
    )

    def record_batch_stats(batch_df, batch_id):
        batch_stats.append((batch_df.rdd.getNumPartitions(), batch_df.count()))

    start(
        stream.writeStream.foreachBatch(record_batch_stats), lake, "splits", None
    ).awaitTermination()
    ((num_partitions, row_count),) = batch_stats
    assert num_partitions >= 3 and row_count == 3000


@pytest.mark.usefixtures("no_broadcast")
def test_stream_join_shuffles_each_credit_once(spark, tmp_path):
    tracks = _make_snapshots(1000, 2, id_artists="['e0', 'e1']")
    data_dir = write_catalog(
        tmp_path,
        track_snapshots=tracks + tracks[:50],
        artist_snapshots=_make_snapshots(2, 2),
    )
    first_job = count_jobs(spark)
    joined_df = streams.stream_track_artist_join(spark, data_dir)
    assert count_rows_shuffled_since(spark, first_job) < 1.2 * 4000
    assert_matches_sql(joined_df, data_dir, stream_sql.STREAM_TRACK_ARTIST_JOIN)


@pytest.mark.usefixtures("no_broadcast")
def test_stream_join_scans_inputs_twice_and_output_once(spark, tmp_path):
    tracks = _make_snapshots(2000, 2, id_artists="['e0']")
    data_dir = write_catalog(
        tmp_path, track_snapshots=tracks, artist_snapshots=_make_snapshots(2, 2)
    )
    first_job = count_jobs(spark)
    scratch_before = list_scratch_folders(spark)
    joined_df = streams.stream_track_artist_join(spark, data_dir)
    assert count_rows_read_since(spark, first_job) < 3.5 * len(tracks)
    assert list_scratch_folders(spark) == scratch_before
    assert_matches_sql(joined_df, data_dir, stream_sql.STREAM_TRACK_ARTIST_JOIN)


def test_stream_join_salts_skewed_artist_key(spark, tmp_path, monkeypatch):
    tracks = [
        pull(f"t{n}", "2024-01", 1, id_artists=f"['e{n if n % 5 else 0}']")
        for n in range(10_000)
    ]
    data_dir = write_catalog(
        tmp_path, track_snapshots=tracks, artist_snapshots=_make_snapshots(2, 1)
    )
    original_replicate = HotKeys.replicate
    salt_counts = []

    def replicate_spy(hot_keys, lookup_df):
        salt_counts.extend(hot_keys.hashes.values())
        return original_replicate(hot_keys, lookup_df)

    monkeypatch.setattr(HotKeys, "replicate", replicate_spy)
    assert streams.stream_track_artist_join(spark, data_dir).count() == 2001
    assert len(salt_counts) == 1 and salt_counts[0] >= 4


_EDGE_CASE_TRACK_SNAPSHOTS = [
    *[pull("t1", "2024-01", 1, id_artists="['a1', 'a1', '', 'a2']")] * 2,
    pull(None, "2024-01", 2, id_artists="['a1']"),
    pull("t2", "2024-01", None, id_artists="['a1']"),
    pull("t3", "2024-01", 3, id_artists=None),
    pull("t4", "2024-01", 4, id_artists="['a1']", landed_at=None),
]
_EDGE_CASE_ARTIST_SNAPSHOTS = [
    *[pull("a1", "2024-01", 5)] * 2,
    pull(None, "2024-01", 6),
    pull("a2", "2024-01", None),
]


@pytest.mark.parametrize(
    ("tracks", "artists", "expected"),
    [
        (_EDGE_CASE_TRACK_SNAPSHOTS, _EDGE_CASE_ARTIST_SNAPSHOTS, [("t1", "a1")]),
        (_EDGE_CASE_TRACK_SNAPSHOTS, [], []),
        ([], _EDGE_CASE_ARTIST_SNAPSHOTS, []),
    ],
)
def test_stream_join_handles_nulls_duplicates_and_empty_inputs(
    spark, tmp_path, tracks, artists, expected
):
    data_dir = write_catalog(tmp_path, track_snapshots=tracks, artist_snapshots=artists)
    assert_same_rows(
        streams.stream_track_artist_join(spark, data_dir).select(
            "track_id", "artist_id"
        ),
        expected,
    )


def test_later_artist_snapshot_joins_matched_and_pending_credits_once(
    spark, tmp_path, lake
):
    tracks = [pull("t1", "2024-01", 7, 1, id_artists="['a1', 'a2']")]
    early_batch = [pull("a1", "2024-01", 1, 2), pull("a1", "2024-01", 2, 3)]
    late_batch = [
        pull("a1", "2024-01", 3, 73),
        pull("a2", "2024-01", 4, 73),
        pull("a1", "2024-01", 5, 73.1),
    ]
    for batch_index, artists in enumerate((early_batch, late_batch)):
        feeds = []
        for table, rows in (("track_snapshots", tracks), ("artist_snapshots", artists)):
            (tmp_path / table).mkdir(exist_ok=True)
            write_rows(tmp_path / table / f"{batch_index}.parquet", table, rows)
            feeds.append(Feed.of_table(spark, str(tmp_path), table))
        start_pull_pairing(*feeds, lake).awaitTermination()
    expected = [("a1", 1), ("a1", 2), ("a1", 3), ("a2", 4)]
    assert_same_rows(
        pull_pairs(lake).select("artist_id", "artist_popularity"), expected
    )


@pytest.mark.usefixtures("no_broadcast", "small_tasks")
def test_period_top_tracks_parallelism_scales_with_input_size(spark, tmp_path):
    data_dir = write_catalog(tmp_path, track_snapshots=_make_snapshots(1500, 2))
    top_tracks = period_top_tracks(spark, data_dir)
    first_job = count_jobs(spark)
    assert_matches_sql(top_tracks, data_dir, PERIOD_TOP_TRACKS)
    assert max_rows_per_task_since(spark, first_job) < 1000


@pytest.mark.usefixtures("no_broadcast")
def test_history_joins_each_credit_once_across_months(spark, tmp_path):
    tracks = _make_snapshots(300, 12, id_artists="['e0', 'e1', 'e1', 'unknown']")
    tracks += [
        pull("e5", "2024-03", 1, 500, id_artists="['e2']"),
        pull("e6", "2024-03", 1, 500),
    ]
    data_dir = write_catalog(
        tmp_path, track_snapshots=tracks, artist_snapshots=_make_snapshots(3, 11)
    )
    history = join_monthly_popularity(
        *read_tables(spark, data_dir, "track_snapshots", "artist_snapshots")
    )
    first_job = count_jobs(spark)
    assert_matches_sql(history, data_dir, SNAPSHOT_HISTORY)
    assert count_rows_shuffled_since(spark, first_job) < 1.5 * len(tracks)


@pytest.mark.usefixtures("no_broadcast")
def test_merge_deliveries_shuffles_unchanged_rows_only_for_clustering(spark, lake):
    lake.create_table(
        "tracks_data",
        make_df(
            spark, "tracks", [track(f"t{n}", f"['a{n % 50}']") for n in range(3000)]
        ),
    )
    lake.create_table(
        "artists_data", make_df(spark, "artists", [artist(f"a{n}") for n in range(50)])
    )
    store_wide_table(
        wide_table(lake.scan("tracks_data"), lake.scan("artists_data")), lake
    )
    track_lines = make_delivery_rows(
        1, *make_csv_text(TRACKS, [track("t1", "['a2', 'a3']")]).splitlines()
    )
    artist_lines = make_delivery_rows(
        1, *make_csv_text(ARTISTS, [artist("a2", name="Renamed")]).splitlines()
    )
    first_job = count_jobs(spark)
    merged = merge_deliveries(
        *(
            make_df(spark, "track_csv_lines", rows)
            for rows in (track_lines, artist_lines)
        ),
        lake,
    )
    assert count_rows_shuffled_since(spark, first_job) < 3.5 * 3000
    assert_same_rows(
        merged, wide_table(lake.scan("tracks_data"), lake.scan("artists_data"))
    )
    assert merged.count() == 3001


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
@pytest.mark.parametrize("words", [1, 2**20])
def test_screened_join_matches_plain_join_regardless_of_filter_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(screening, "_MAX_WORDS", words)
    df = spark.range(3000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    lookup = spark.range(400).selectExpr("nullif(id % 200, 9) AS key", "id AS value")
    assert_same_rows(
        screening.screened_join(df, lookup, ["key"], how, spread_by="id"),
        df.join(lookup, "key", how),
    )


def test_monthly_catalog_totals_shuffle_each_track_once_across_months(spark):
    month_starts = [month(f"2024-{month_num:02}") for month_num in range(1, 13)]
    rows = [
        (day, f"t{i}", 1, "a1", 5.0, 1)
        for day in month_starts
        for i in range(300 - day.month)
    ]
    edge_dates = [
        month("2024-02").replace(day=29),
        month("2024-12").replace(day=31),
        month("2025-01"),
        None,
    ]
    rows += [
        (day, "t1", 1, artist_id, 2.0, 1)
        for day in edge_dates
        for artist_id in ("a1", "t1", "t1")
    ]
    first_job = count_jobs(spark)
    expected = [(day, 300 - day.month, 1, 5.0) for day in month_starts] + [
        (day, 1, 2, 4.0) for day in edge_dates
    ]
    assert_same_rows(
        compute_monthly_catalog_totals(
            spark.createDataFrame(rows, HISTORY).coalesce(2)
        ),
        expected,
    )
    assert count_rows_shuffled_since(spark, first_job) < 1000


@pytest.mark.usefixtures("small_tasks")
def test_trending_artists_state_partitions_scale_with_backlog(spark, tmp_path):
    data_dir = write_catalog(tmp_path, artist_snapshots=_make_snapshots(1500, 2))
    first_job = count_jobs(spark)
    trending_df = streams.stream_trending_artists(spark, data_dir)
    assert max_rows_per_task_since(spark, first_job) < 400
    assert_matches_sql(trending_df, data_dir, stream_sql.STREAM_TRENDING_ARTISTS)


@pytest.mark.usefixtures("small_tasks")
def test_nearest_neighbours_parallelism_scales_with_input_size(spark):
    points = spark.range(1000).selectExpr(
        "string(id) AS id", "rand(1) AS x", "rand(2) AS y"
    )
    first_job = count_jobs(spark)
    assert len(nearest_neighbours(points, ["x", "y"], 5).collect()) == 5000
    assert max_rows_per_task_since(spark, first_job) < 400


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("star_fans", [0, 15_000])
def test_count_two_step_paths_bounds_partition_size(spark, monkeypatch, star_fans):
    monkeypatch.setattr(paths, "_PATHS_PER_TASK", 2000, raising=False)
    random_edges = spark.range(400 * 12).selectExpr(
        "id % 400 AS src", "pmod(xxhash64(id), 400) AS dst"
    )
    hub_in_edges = spark.range(400, 400 + star_fans).selectExpr(
        "id AS src", "-1L AS dst"
    )
    hub_out_edges = spark.range(2).selectExpr("-1L AS src", "id AS dst")
    edges = materialize(
        random_edges.union(hub_in_edges)
        .union(hub_out_edges)
        .filter("src != dst")
        .distinct()
    )
    counts = paths.count_two_step_paths(edges, 10)
    assert (
        max(size for _, size in counts.groupBy(spark_partition_id()).count().collect())
        < 4000
    )
    expected = (
        edges.toDF("src", "via")
        .join(edges.toDF("via", "dst"), "via")
        .filter("src != dst")
    )
    assert_same_rows(
        counts.filter("paths > 0").select("src", "dst", "paths"),
        expected.groupBy("src", "dst").count(),
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("paths_per_task", [2, 1000])
def test_two_hop_candidates_ignore_null_and_duplicate_edges(
    spark, monkeypatch, paths_per_task
):
    monkeypatch.setattr(paths, "_PATHS_PER_TASK", paths_per_task, raising=False)
    rows = [
        *map(tuple, ["ab", "ab", "ac", "ba", "bc", "bd", "bd", "cd", "ce"]),
        ("a", None),
        (None, "f"),
    ]
    edges = spark.createDataFrame(rows, "src string, dst string")
    assert_same_rows(
        two_hop_candidates(edges),
        [("a", 1, "d", 2), ("a", 2, "e", 1), ("b", 1, "e", 1)],
    )
    assert two_hop_candidates(edges.limit(0)).isEmpty()
