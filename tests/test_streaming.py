"""Test on synthetic data that streaming results match batch results regardless of batch boundaries and restarts."""

import os
import random
import time
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import by_hand
from tests.support.awkward import make_edge_case_catalog
from tests.support.build import (
    artist,
    make_archive_row,
    export,
    make_df,
    month,
    pull,
    track,
    write_catalog,
    write_rows,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)
from tests.support.measure import (
    count_jobs,
    count_rows_read_since,
    list_scratch_folders,
)
from tunelake.operators.joins import SALT_COLUMN
from tunelake.schemas import DATE, build_schema
from tunelake.sinks.partitioned import BatchLog
from tunelake.sources.tables import SCHEMAS
from tunelake.streaming import (
    archives,
    credits,
    lookback,
    pairing,
    popularity,
    queries,
    sql,
    totals,
)
from tunelake.streaming.feeds import Feed

CATALOG = make_edge_case_catalog()


class MicroBatchFeed:
    """A file source directory in which each written file is read as a separate micro-batch."""

    def __init__(self, spark, parent_dir, table):
        self.table = table
        self.folder = parent_dir / table
        self.count = 0
        self.folder.mkdir()
        self.feed = Feed(spark, str(self.folder), SCHEMAS[table], files_per_batch=1)

    def deliver(self, *batches, weeks_old=0):
        for rows in batches:
            self.count += 1
            write_rows(path := self.folder / f"{self.count}.parquet", self.table, rows)
            os.utime(path, (time.time() + self.count - weeks_old * 7 * 86_400,) * 2)


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(MicroBatchFeed, spark, tmp_path)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("feeds"), **CATALOG)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


def delete_last_commit(lake):
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    (commits_dir,) = Path(urlparse(lake.folder).path).glob("progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_out_of_order_with_crash(source, lake, start_stream):
    rows = random.Random(3).sample(CATALOG[source.table], len(CATALOG[source.table]))
    source.deliver(rows[:500], rows[500:510])
    start_stream(source.feed, lake=lake).awaitTermination()
    delete_last_commit(lake)
    source.deliver([], rows[510:], weeks_old=11)
    start_stream(source.feed, lake=lake).awaitTermination()


def test_latest_popularity(inbox, lake, data_dir):
    run_out_of_order_with_crash(
        inbox("track_snapshots"), lake, popularity.start_latest_popularity
    )
    assert_matches_sql(
        popularity.latest_popularity(lake).read(),
        data_dir,
        sql.STREAM_LATEST_POPULARITY,
    )


def test_rising_artists(inbox, lake, data_dir):
    run_out_of_order_with_crash(
        inbox("artist_snapshots"), lake, popularity.start_rising_artists
    )
    assert_matches_sql(
        popularity.rising_artists(lake).read(), data_dir, sql.STREAM_TRENDING_ARTISTS
    )


def test_previous_month_correction_retracts_rising_artist_in_running_stream(
    inbox, lake
):
    source = inbox("artist_snapshots")
    source.deliver([pull("a1", "2023-12", 10), pull("a1", "2024-01", 15)])
    stream = popularity.start_rising_artists(
        source.feed, lake, interval="100 milliseconds"
    )
    try:
        stream.processAllAvailable()
        assert_same_rows(
            popularity.rising_artists(lake).read(), [("a1", month("2024-01"), 15, 5)]
        )
        source.deliver([pull("a1", "2023-12", 11, hours_after=5000)])
        stream.processAllAvailable()
        assert popularity.rising_artists(lake).read().isEmpty()
    finally:
        stream.stop()


@pytest.mark.usefixtures("either_join")
def test_monthly_totals_and_late_rows(inbox, lake, data_dir):
    run_out_of_order_with_crash(
        inbox("track_snapshots"), lake, totals.start_monthly_totals
    )
    assert_matches_sql(totals.monthly_totals(lake), data_dir, sql.STREAM_MONTHLY_TOTALS)
    late_rows_sql = """FROM track_snapshots WHERE id IS NOT NULL AND popularity IS NOT NULL
        AND landed_at >= snapshot_month + INTERVAL 1 MONTH + INTERVAL 30 DAY"""
    assert_matches_sql(
        totals.late_rows(lake).read().drop("batch_id"), data_dir, late_rows_sql
    )


@pytest.mark.usefixtures("no_broadcast")
def test_credit_enrichment(spark, inbox, lake, data_dir):
    start_stream = partial(
        credits.start_credit_enrichment,
        artists=make_df(spark, "artists", CATALOG["artists"]),
    )
    run_out_of_order_with_crash(inbox("track_snapshots"), lake, start_stream)
    assert_matches_sql(
        credits.enriched_credits(lake), data_dir, sql.STREAM_CREDIT_ENRICHMENT
    )


def _sort_by_landed_at(rows):
    return sorted(rows, key=lambda row: row["landed_at"])


def _shuffle_rows(rows):
    return random.Random(3).sample(rows, len(rows))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("order", [_sort_by_landed_at, _shuffle_rows])
def test_snapshot_join_with_one_feed_running_ahead(spark, inbox, lake, data_dir, order):
    track_source = inbox("track_snapshots")
    artist_source = inbox("artist_snapshots")
    track_rows = order(CATALOG[track_source.table])
    artist_rows = order(CATALOG[artist_source.table])
    track_source.deliver(track_rows[:333], track_rows[333:800])
    artist_source.deliver(artist_rows[:50], artist_rows[50:555])
    pairing.start_pull_pairing(
        track_source.feed, artist_source.feed, lake
    ).awaitTermination()
    delete_last_commit(lake)
    track_source.deliver(track_rows[799:900], track_rows[900:], weeks_old=11)
    artist_source.deliver(artist_rows[554:900], artist_rows[900:], weeks_old=11)
    pairing.start_pull_pairing(
        track_source.feed, artist_source.feed, lake
    ).awaitTermination()

    assert_matches_sql(pairing.pull_pairs(lake), data_dir, sql.STREAM_TRACK_ARTIST_JOIN)
    assert (
        spark.table(lake.table_name(pairing.SNAPSHOT_PAIRS)).count()
        == pairing.pull_pairs(lake).count()
    )


def test_lookback_reads_only_partitions_within_window(spark, lake):
    batch_log = lake.batch_log(
        "pulls", build_schema(landed_on=DATE), lookback.LANDING_DATE_COLUMN
    )

    def make_dates_df(*days):
        return spark.createDataFrame(
            [(month("2024-06").replace(day=day),) for day in days], batch_log.schema
        )

    batch_log.append(make_dates_df(6, 7, 13, 14), 0)
    batch_log.append(make_dates_df(10), 1)
    lookback_df = lookback.read_lookback_window(batch_log, 1, make_dates_df(10), days=3)
    assert_same_rows(lookback_df, make_dates_df(7, 13))
    assert {path.split("/")[-2][-2:] for path in lookback_df.inputFiles()} == {
        "07",
        "10",
        "13",
    }


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (totals.start_monthly_totals, "track_snapshots"),
        (popularity.start_rising_artists, "artist_snapshots"),
    ],
)
def test_micro_batch_does_not_rescan_previous_batches(spark, inbox, lake, start, table):
    source = inbox(table)
    num_batches = 30
    batch_size = 200
    for batch_id in range(num_batches):
        source.deliver(
            [pull(f"{batch_id}-{i}", "2024-01", 1, 5 * i) for i in range(batch_size)]
        )
    first_job = count_jobs(spark)
    stream = start(source.feed, lake, state_partitions=2)
    stream.awaitTermination()
    assert stream.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    assert count_rows_read_since(spark, first_job) <= 6 * batch_size * num_batches
    assert len(list(Path(urlparse(lake.folder).path).glob("data/**/"))) <= 3


@pytest.mark.usefixtures("no_broadcast")
def test_credit_enrichment_salts_hot_key_after_empty_start(
    spark, inbox, lake, monkeypatch
):
    source, plans = inbox("track_snapshots"), []
    monkeypatch.setattr(
        BatchLog,
        "append",
        lambda log, rows, batch_id: plans.append(get_physical_plan(rows)),
    )
    stream = credits.start_credit_enrichment(
        source.feed, make_df(spark, "artists", [artist("a1")]), lake, "1 second"
    )
    try:
        stream.processAllAvailable()
        source.deliver(
            [pull(f"t{i}", "2024-01", 1, id_artists="['a1']") for i in range(100)]
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert SALT_COLUMN in plans[-1]


@pytest.mark.usefixtures("no_broadcast")
def test_latest_download_replaces_older_one_regardless_of_arrival_order(
    spark, inbox, lake
):
    def make_archive(archive_id, path, *popularities):
        members = export(
            [track("t1", popularity=value) for value in popularities], [artist("a1")]
        )
        return make_archive_row(archive_id, members, path=path)

    source = inbox("catalog_archives")
    may = month("2024-05")
    initial_scratch_dirs = list_scratch_folders(spark)
    source.deliver(
        [
            make_archive(1, "a", 1),
            make_archive(4, "b", 4, None),
            make_archive(5, "c", 5),
        ]
    )
    archives.start_archive_ingest(source.feed, lake).awaitTermination()
    delete_last_commit(lake)
    source.deliver(
        [
            make_archive(2, "a", 2, 2),
            make_archive(3, "b", 3),
            make_archive_row(6, b"cut", path="c"),
        ],
        weeks_old=11,
    )
    archives.start_archive_ingest(source.feed, lake).awaitTermination()
    assert list_scratch_folders(spark) == initial_scratch_dirs

    expected = [
        (may, "a", 2, "loaded", 2, 1, 4),
        (may, "b", 4, "loaded", 2, 1, 4),
        (may, "c", 6, "rejected", 0, 0, 0),
    ]
    assert_same_rows(archives.get_ingest_status(lake), expected)
    stored_df = archives.read_current_records(lake, "tracks").select(
        "archive_id", "popularity"
    )
    assert_same_rows(stored_df, [(2, 2), (2, 2), (4, 4), (4, None)])


def test_archive_ingest_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in by_hand.get_latest_downloads(
        run_sql(sample_dir, "FROM catalog_archives").to_pylist()
    ):
        records_by_table = by_hand.parse_archive_records(row["zip_bytes"])
        tracks, artists = records_by_table.values() if records_by_table else ([], [])
        metrics = (
            len(tracks),
            len(artists),
            sum(record["popularity"] or 0 for record in tracks),
        )
        status = "loaded" if records_by_table else "rejected"
        expected.append(
            (
                row["snapshot_month"],
                row["file_path"],
                row["archive_id"],
                status,
                *metrics,
            )
        )
    assert_same_rows(queries.stream_archive_ingest(spark, sample_dir), expected)
