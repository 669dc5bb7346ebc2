"""Tests for batch job outputs, quarantining and failure recovery. The invalid inputs are synthetic."""

import csv
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import by_hand
from tests.support.awkward import make_edge_case_catalog
from tests.support.build import (
    artist,
    make_csv_text,
    make_delivery_rows,
    make_archive_row,
    export,
    make_df,
    make_json_file_rows,
    month,
    pull,
    track,
    write_catalog,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    run_sql,
)
from tests.support.measure import list_scratch_folders
from tunelake.jobs import deliveries, exports, history, merges, publish, queries, sql
from tunelake.jobs.ingest import TableNames, extract_archives, ingest_month
from tunelake.plans.wide import flatten_credits, wide_table
from tunelake.quality.validation import validate_tracks
from tunelake.schemas import ARTISTS, TRACKS
from tunelake.sinks.datasets import ParquetDataset
from tunelake.sinks.lake import Lake
from tunelake.sources.tables import read_table

MAY, JUNE = month("2024-05"), month("2024-06")
ARTIST_HEADER = ",".join(ARTISTS.names)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


class WriteRecorder:
    """Records dataset writes and raises `SimulatedCrash` once, before writing the dataset named by `stop_at`."""

    def __init__(self, lake):
        self.lake = lake
        self.done = []
        self.stop_at = None

    def watch(self, publish_fn):
        def wrapper(dataset, rows, **tags):
            name = dataset.path.removeprefix(f"{self.lake.folder}/").split("/")[1]
            if name == self.stop_at:
                self.stop_at = None
                raise SimulatedCrash
            self.done.append(name)
            return publish_fn(dataset, rows, **tags)

        return wrapper


@pytest.fixture
def writes(lake, monkeypatch):
    recorder = WriteRecorder(lake)
    monkeypatch.setattr(
        ParquetDataset, "publish", recorder.watch(ParquetDataset.publish)
    )
    return recorder


@pytest.fixture(scope="module")
def archives(spark):
    rows = [
        make_archive_row(1, export([track("old1"), track("old2")], [artist("a1")])),
        make_archive_row(2, export([track("superseded")]), "2024-06", "raw/a.zip"),
        make_archive_row(
            3, export([track("t1", "['a2', 'a1']")]), "2024-06", "raw/a.zip"
        ),
        make_archive_row(4, export(artists=[artist("a2", followers=None)]), "2024-06"),
        make_archive_row(5, b"not found", "2024-06"),
    ]
    return make_df(spark, "catalog_archives", rows)


def _folder(uri):
    return Path(urlparse(uri).path)


def _read_csv_rows(uri):
    rows = []
    for path in sorted(_folder(uri).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows.append(list(csv.reader(csv_file)))
    return rows


def _reference_latest_month(data_dir):
    downloads = by_hand.get_latest_downloads(
        run_sql(data_dir, "FROM catalog_archives").to_pylist()
    )
    latest_month = max(row["snapshot_month"] for row in downloads)
    parsed = [
        by_hand.parse_archive_records(row["zip_bytes"])
        for row in downloads
        if row["snapshot_month"] == latest_month
    ]
    return {
        dataset: [row for records in parsed if records for row in records[dataset]]
        for dataset in ("tracks", "artists")
    }


def test_ingest_catalog_matches_reference(spark, sample_dir):
    null_row = dict.fromkeys(["dataset", *TRACKS.names, *ARTISTS.names])
    reference = _reference_latest_month(sample_dir)
    expected = [
        null_row | row | {"dataset": name}
        for name, rows in reference.items()
        for row in rows
    ]
    assert_same_rows(queries.ingest_catalog(spark, sample_dir), expected)


def test_full_refresh_matches_reference(spark, sample_dir, tmp_path):
    reference_dir = write_catalog(tmp_path, **_reference_latest_month(sample_dir))
    assert_matches_sql(
        queries.full_refresh(spark, sample_dir), reference_dir, sql.TRACKS_ARTISTS
    )


def test_refresh_resumes_from_each_failed_step(lake, archives, writes):
    def collect_wide_rows():
        return sorted(
            map(
                tuple,
                lake.scan(TableNames.wide)
                .select("track_id", "artist_id", "followers")
                .collect(),
            )
        )

    publish.refresh_month(archives, MAY, lake)
    writes_per_run = []
    for step in ("artists", "tracks_data", TableNames.wide):
        writes.stop_at, writes.done = step, []
        with pytest.raises(SimulatedCrash):
            publish.refresh_month(archives, JUNE, lake)
        assert collect_wide_rows() == [("old1", "a1", 10.0), ("old2", "a1", 10.0)]
    for _ in range(2):
        writes_per_run.append(writes.done)
        writes.done = []
        publish.refresh_month(archives, JUNE, lake)
        assert collect_wide_rows() == [("t1", "a2", 0.0)]

    assert [*writes_per_run, writes.done] == [["tracks_data"], [TableNames.wide], []]
    assert_same_rows(lake.scan("tracks_external"), [track("t1", "['a2', 'a1']")])
    assert [
        row.archive_id for row in lake.dataset("rejected_archives").read().collect()
    ] == [5]
    assert not [
        path
        for path in _folder(lake.folder).rglob("*")
        if "temporary" in path.name or "draft" in path.name
    ]


def test_wide_table_build_rejects_raw_tables_from_different_loads(
    lake, archives, writes
):
    may_load_id = ingest_month(archives, MAY, lake)
    writes.stop_at = "artists_data"
    with pytest.raises(SimulatedCrash):
        ingest_month(archives, JUNE, lake)
    for load_id in (may_load_id, lake.table("tracks_data").receipt()["load"]):
        with pytest.raises(RuntimeError, match="finish the ingestion"):
            publish.build_wide_table_for_load(lake, load_id)


def test_ingest_reloads_month_on_new_download_and_rejects_unknown_month(lake, archives):
    ingest_month(archives.filter("archive_id <> 3"), JUNE, lake)
    ingest_month(archives, JUNE, lake)
    with pytest.raises(ValueError, match="no archive for 2024-07"):
        ingest_month(archives, month("2024-07"), lake)
    assert_same_rows(lake.scan("tracks_data").select("id"), [("t1",)])


@pytest.mark.usefixtures("no_broadcast")
def test_refresh_reloads_changed_archive_with_same_id_and_cleans_up_staging(
    spark, lake
):
    scratch_before = list_scratch_folders(spark)
    for track_id in ("t1", "t2"):
        archives_df = make_df(
            spark,
            "catalog_archives",
            [make_archive_row(1, export([track(track_id)], [artist("a1")]))],
        )
        assert_same_rows(
            publish.refresh_month(archives_df, MAY, lake).select("track_id"),
            [(track_id,)],
        )
    assert list_scratch_folders(spark) == scratch_before


def test_extract_archives_preserves_members_of_other_months(lake, archives):
    for snapshot_month in (MAY, JUNE, JUNE):
        manifest_df = extract_archives(
            archives.filter(archives["snapshot_month"] == snapshot_month), lake
        )
    assert Counter(row.archive_id for row in manifest_df.collect()) == {
        1: 2,
        2: 2,
        3: 2,
        4: 2,
        5: 1,
    }


def test_exceeding_max_rejected_preserves_previous_month(lake, archives):
    ingest_month(archives, MAY, lake, max_rejected=0)
    with pytest.raises(ValueError, match="1 archives"):
        publish.refresh_month(archives, JUNE, lake, max_rejected=0)
    assert lake.scan("tracks_data").count() == lake.scan("tracks").count() == 2
    assert publish.refresh_month(archives, JUNE, lake, max_rejected=1).count() == 1


def test_malformed_csv_record_fails_publish_and_preserves_table(
    spark, lake, monkeypatch
):
    table_names = TableNames("songs", "bands", "credits")
    lake.create_table("songs", make_df(spark, "tracks", [track("t1")]))
    lake.create_table("bands", make_df(spark, "artists", [artist("a1")]))
    publish.publish_via_csv(lake, table_names)

    def export_with_bad_record(name, rows):
        path = Lake.export_csv(lake, name, rows)
        (_folder(path) / "part-extra.csv").write_text("t2,Song,many" + "," * 20 + "\n")
        return path

    with monkeypatch.context() as patch, pytest.raises(
        Py4JJavaError, match="MALFORMED_RECORD"
    ):
        patch.setattr(lake, "export_csv", export_with_bad_record)
        publish.publish_via_csv(lake, table_names)
    assert lake.scan("credits").count() == 1
    assert publish.publish_via_csv(lake, table_names).count() == 1


def test_popularity_filter_pushdown_can_skip_most_files(spark, sample_dir):
    result_df = queries.popularity_filter(spark, sample_dir)
    assert "GreaterThanOrEqual(artist_popularity,70)" in get_physical_plan(result_df)
    max_values = [
        pq.read_metadata(_folder(uri)).row_group(0).column(22).statistics.max
        for uri in result_df.inputFiles()
    ]
    assert sum(value >= 70 for value in max_values) <= 1 + len(max_values) // 4


def test_bad_lines_and_files_are_quarantined_with_raw_text(spark, lake):
    lines = make_delivery_rows(
        1, ARTIST_HEADER, "a1,1,[],x,1", "", "a2,1", "a3,one,[],x,1"
    ) + make_delivery_rows(2, "id", "a4,1,[],x,1")
    loaded_df = deliveries.load_csv_lines(
        make_df(spark, "artist_csv_lines", lines), ARTISTS, lake, "new"
    )
    assert_same_rows(loaded_df, [("a1", 1.0, "[]", "x", 1)])
    bad_lines = [(1, 4, "a2,1", "misshapen"), (1, 5, "a3,one,[],x,1", "bad_number")]
    bad_file_lines = [(2, 1, "id", "skipped"), (2, 2, "a4,1,[],x,1", "skipped")]
    assert_same_rows(lake.dataset("new_quarantine").read(), bad_lines + bad_file_lines)


def test_malformed_recommendation_files_are_quarantined(spark, lake):
    deliveries.load_related_artists(
        make_df(
            spark, "related_artist_files", make_json_file_rows({"a": ["b"]}, '{"a": [')
        ),
        lake,
    )
    assert_same_rows(lake.scan("related_artists"), [("a", 1, "b")])
    assert_same_rows(
        lake.dataset("related_artists_quarantine").read(), [(1, '{"a": [')]
    )


def test_validation_puts_every_row_in_exactly_one_output(spark, lake):
    rows = [*make_edge_case_catalog()["tracks"], track("clean"), track("clean")]
    validate_tracks(make_df(spark, "tracks", rows), lake)
    valid_df = lake.dataset("valid_tracks").read()
    quarantined_df = lake.dataset("valid_tracks_quarantine").read()
    assert valid_df.filter("id = 'clean'").count() == 2
    assert_same_rows(valid_df.union(quarantined_df.drop("broken_rules")), rows)


def test_upsert_is_consistent_across_incremental_batch_and_retried_runs(
    spark, lake, writes
):
    first_delivery = make_delivery_rows(
        1, ARTIST_HEADER, "a1,1,[],First,1", "a3,3,[],New,3", ",9,[],Nobody,9"
    )
    second_delivery = make_delivery_rows(
        2, ARTIST_HEADER, "a1,2,[],Second,2", "a1,,,Last,"
    )
    existing_rows = [
        artist("a1"),
        artist("a1"),
        artist("a2"),
        artist("a2"),
        artist(None),
    ]
    expected = [
        *existing_rows[2:],
        ("a1", None, None, "Last", None),
        ("a3", 3.0, "[]", "New", 3),
    ]
    lake.create_table("artists_data", make_df(spark, "artists", existing_rows))

    def upsert(lines):
        return merges.upsert_artists(
            make_df(spark, "artist_csv_lines", lines), lake
        ).drop("action")

    writes.stop_at = "artists_data"
    with pytest.raises(SimulatedCrash):
        upsert(first_delivery)
    assert_same_rows(lake.scan("artists_data"), existing_rows)
    upsert(first_delivery)
    assert_same_rows(upsert(second_delivery), expected)
    assert_same_rows(upsert(first_delivery + second_delivery), expected)
    assert_same_rows(
        lake.dataset("artists_data_quarantine").read(),
        [(1, 4, ",9,[],Nobody,9", "no_id")],
    )


def test_merge_deliveries_inserts_updates_and_deletes_credits_after_crash(
    spark, lake, writes
):
    tracks = [
        track("t1", "['a1', 'a2']"),
        track("t2", "['a2', 'a3']"),
        track(None, "['a1', 'a2']"),
    ]
    lake.create_table("tracks_data", make_df(spark, "tracks", tracks))
    lake.create_table(
        "artists_data",
        make_df(spark, "artists", [artist("a1"), artist("a2"), artist("a2")]),
    )
    publish.store_wide_table(
        wide_table(lake.scan("tracks_data"), lake.scan("artists_data")), lake
    )
    track_lines = make_delivery_rows(
        1, *make_csv_text(TRACKS, [track("t1", "['a3']")]).splitlines(), "broken"
    )
    artist_lines = make_delivery_rows(
        1, ARTIST_HEADER, "a2,,[],Renamed,2", "a3,3,[],New,3"
    )
    delivery_dfs = [
        make_df(spark, "track_csv_lines", rows) for rows in (track_lines, artist_lines)
    ]

    writes.stop_at = "artists_data"
    with pytest.raises(SimulatedCrash):
        merges.merge_deliveries(*delivery_dfs, lake)
    credits_df = merges.merge_deliveries(*delivery_dfs, lake).select(
        "track_id", "artist_name", "followers"
    )
    changed_rows = [
        ("t1", "New", 3.0),
        ("t2", "Renamed", 0.0),
        ("t2", "New", 3.0),
        (None, "Renamed", 0.0),
    ]
    assert_same_rows(credits_df, [*changed_rows, (None, "Artist a1", 10.0)])
    assert_same_rows(
        lake.scan(TableNames.wide),
        wide_table(lake.scan("tracks_data"), lake.scan("artists_data")),
    )
    assert_same_rows(
        lake.scan("tracks_data_quarantine"), [(1, 3, "broken", "misshapen")]
    )


def test_archive_trend_history_matches_reference(spark, tiny_dir):
    latest_versions = {}
    for row in by_hand.get_latest_downloads(
        run_sql(tiny_dir, "FROM catalog_archives").to_pylist()
    ):
        for dataset, rows in (
            by_hand.parse_archive_records(row["zip_bytes"]) or {}
        ).items():
            for record in rows:
                if record["id"] is not None and record["popularity"] is not None:
                    key = dataset, row["snapshot_month"], record["id"]
                    version = row["landed_at"], record["popularity"]
                    latest_versions[key] = max(
                        latest_versions.get(key, version), version
                    )
    deltas = {
        (dataset, JUNE, entity_id): popularity
        - latest_versions[dataset, MAY, entity_id][1]
        for (dataset, snapshot_month, entity_id), (
            _,
            popularity,
        ) in latest_versions.items()
        if snapshot_month == JUNE and (dataset, MAY, entity_id) in latest_versions
    }
    ranks = {}
    for dataset in ("tracks", "artists"):
        ranks |= zip(
            sorted(
                (key for key in deltas if key[0] == dataset),
                key=lambda k: (-deltas[k], k),
            ),
            range(1, 11),
        )
    expected = [
        (*key, popularity, deltas.get(key), ranks.get(key))
        for key, (_, popularity) in latest_versions.items()
    ]
    assert ranks
    assert_same_rows(queries.archive_trend_history(spark, tiny_dir), expected)


def test_merge_pulls_is_idempotent(spark, lake, tiny_dir):
    snapshot_dfs = [
        read_table(spark, tiny_dir, name)
        for name in ("track_snapshots", "artist_snapshots")
    ]
    publish.store_wide_table(queries.tracks_artists(spark, tiny_dir), lake)
    merges.merge_pulls(*snapshot_dfs, lake)
    assert_matches_sql(
        merges.merge_pulls(*snapshot_dfs, lake), tiny_dir, sql.WIDE_TABLE_MERGE
    )


def test_load_history_overwrites_only_requested_partitions(spark, lake):
    artists_df = make_df(
        spark,
        "artist_snapshots",
        [pull("a1", year_month, 9) for year_month in ("2024-05", "2024-06")],
    )

    def load_and_count(months, **track_counts):
        sizes = {"2024-05": track_counts["may"], "2024-06": track_counts["june"]}
        rows = [
            pull(f"t{n}", year_month, 1, id_artists="['a1']")
            for year_month in sizes
            for n in range(sizes[year_month])
        ]
        history_df = history.load_history(
            make_df(spark, "track_snapshots", rows), artists_df, months, lake
        )
        return Counter(row.snapshot_month for row in history_df.collect())

    assert load_and_count([JUNE, MAY], may=3, june=4) == {MAY: 3, JUNE: 4}
    june_partition = (
        _folder(lake.path(history.POPULARITY_HISTORY)) / f"snapshot_month={JUNE}"
    )
    june_files = sorted(june_partition.iterdir())
    assert load_and_count([MAY], may=2, june=1) == {MAY: 2, JUNE: 4}
    assert load_and_count([MAY], may=0, june=1) == {JUNE: 4}
    assert sorted(june_partition.iterdir()) == june_files


def test_artist_versions_are_independent_of_delivery_order(spark, lake, tmp_path):
    rows = make_edge_case_catalog()["artist_snapshots"]
    for batch in (rows[300:], rows[:5], rows[:400]):
        versions_df = history.merge_artist_versions(
            make_df(spark, "artist_snapshots", batch), lake
        )
    assert_matches_sql(
        versions_df,
        write_catalog(tmp_path, artist_snapshots=rows),
        sql.ARTIST_POPULARITY_VERSIONS,
    )


def test_top_tracks_export_is_single_file_sorted_by_rank(spark, lake, sample_dir):
    tracks_df = read_table(spark, sample_dir, "tracks")
    exports.export_top_tracks(tracks_df, lake, n=2000)
    exports.export_top_tracks(tracks_df, lake)
    (rows,) = _read_csv_rows(lake.path("top_tracks_csv"))
    assert [int(row[0]) for row in rows] == list(range(1, 1001))


def test_chart_files_are_sorted_by_position(spark, lake, sample_dir):
    chart_df = exports.publish_track_chart(
        read_table(spark, sample_dir, "tracks"), lake
    )
    parts = [
        pq.read_table(_folder(uri))["chart_position"].to_pylist()
        for uri in sorted(chart_df.inputFiles())
    ]
    assert [position for part in parts for position in part] == list(
        range(1, chart_df.count() + 1)
    )


def test_export_preview_returns_exported_rows(spark, lake):
    tracks_df = make_df(
        spark, "tracks", [track(f"t{i}", "['a1', ]") for i in range(50)]
    )
    sample = collect_dicts(exports.export_preview(tracks_df, lake))
    flattened = collect_dicts(flatten_credits(tracks_df, "cleaned_artist_id"))
    assert len([row for row in flattened if row in sample]) == len(sample) == 5
    exported = [
        (row[0], row[-1])
        for rows in _read_csv_rows(lake.path("credit_preview_csv"))
        for row in rows
    ]
    assert_same_rows(
        exported, [(row["track_id"], row["cleaned_artist_id"]) for row in sample]
    )
