"""End-to-end CLI tests, from ZIP files on disk to the dashboard. The exports are synthetic."""

import json

import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException

from tests.support.build import artist, make_csv_text, export, month, track, zip_bytes
from tests.support.compare import assert_same_rows
from tests.support.measure import list_scratch_folders
from tunelake import registry
from tunelake.cli import main
from tunelake.schemas import ARTISTS, TRACKS


@pytest.fixture
def run(lake):
    return lambda *args: main(
        [*args, "--lake", lake.folder, "--database", lake.database]
    )


def test_monthly_refresh_populates_dashboard_totals(run, lake, tmp_path):
    (tmp_path / "tracks.zip").write_bytes(
        zip_bytes(export([track("t1", "['a1', 'a2']"), track("t2")]))
    )
    (tmp_path / "artists.zip").write_bytes(
        zip_bytes(export(artists=[artist("a1"), artist("a2", followers=5.0)]))
    )
    run(
        "refresh",
        "--data",
        str(tmp_path),
        "--files",
        "--month",
        "2024-05",
        "--wide-table",
        "credits",
    )
    run("dashboard", "--wide-table", "credits")
    totals_df = (
        lake.scan("dashboard_tiles")
        .filter("tile LIKE 'total%'")
        .select("tile", "value")
    )
    assert dict(totals_df.collect()) == {
        "total_tracks": 2,
        "total_artists": 2,
        "total_followers": 15,
    }


def test_trending_tracks_handle_out_of_order_monthly_exports(run, lake, tmp_path):
    def refresh(export_month, **popularity_by_track):
        tracks = [
            track(track_id, popularity=value)
            for track_id, value in popularity_by_track.items()
        ]
        (tmp_path / "export.zip").write_bytes(zip_bytes(export(tracks)))
        run(
            "refresh",
            "--data",
            str(tmp_path / "export.zip"),
            "--files",
            "--month",
            export_month,
        )

    refresh("2024-05", t1=99, t3=1)
    refresh("2024-06", t1=50, t2=30, t3=70)
    refresh("2024-05", t1=55, t2=10, t3=None)
    expected = [
        (month("2024-06"), 1, "t2", 30, 20),
        (month("2024-06"), 2, "t1", 50, -5),
    ]
    run("report", "trending_tracks", "--data", f"{lake.folder}/data")
    assert_same_rows(lake.scan("report_trending_tracks"), expected)
    assert_same_rows(
        lake.scan("trending").select(
            "snapshot_month", "rank", "id", "popularity", "delta"
        ),
        expected,
    )


def _make_csv_folder_args(parent_dir, **csv_by_dataset):
    """Write each dataset's CSV file to its own directory and yield the matching CLI arguments."""
    for dataset, text in csv_by_dataset.items():
        (parent_dir / dataset).mkdir(parents=True)
        (parent_dir / dataset / "week 1+.csv").write_bytes(text.encode())
        yield from (f"--{dataset}", str(parent_dir / dataset))


def test_ingests_and_merges_csv_folders(spark, run, lake, tmp_path):
    scratch_before = list_scratch_folders(spark)
    tracks_csv = (
        make_csv_text(TRACKS, [track("t1", "['a1', 'a2']")], "\r\n") + "\r\nt2,cut"
    )
    run(
        "ingest-csv",
        *_make_csv_folder_args(
            tmp_path / "first",
            tracks=tracks_csv,
            artists=make_csv_text(ARTISTS, [artist("a1")]),
        ),
    )
    assert_same_rows(
        lake.scan("tracks_data").select("id", "file_name", "line_no"),
        [("t1", "week 1+.csv", 2)],
    )
    assert_same_rows(
        lake.scan("tracks_quarantine"), [(1, 4, "t2,cut", "week 1+.csv", "misshapen")]
    )

    run("publish")
    run(
        "merge-csv",
        *_make_csv_folder_args(
            tmp_path / "second",
            tracks="",
            artists=make_csv_text(ARTISTS, [artist("a2")]),
        ),
    )
    assert_same_rows(
        lake.scan("tracks_artists_data").select("artist_id"), [("a1",), ("a2",)]
    )
    run("import-csv", "newcomers", "--data", str(tmp_path / "second" / "artists"))
    assert_same_rows(lake.scan("newcomers"), [artist("a2")])
    assert list_scratch_folders(spark) == scratch_before


def test_transform_applies_formats_options_and_save_mode(spark, tmp_path):
    (tmp_path / "tracks.txt").write_text(
        make_csv_text(TRACKS, [track("t1")]).replace(",", ";")
    )
    spark.createDataFrame([artist("a1", followers=7)]).createOrReplaceTempView(
        "their_artists"
    )
    store_configs = {
        "--tracks": {
            "format": "csv",
            "location": f"{tmp_path}/tracks.txt",
            "options": {"sep": ";", "header": "true"},
        },
        "--artists": {"format": "parquet", "table": "their_artists"},
        "--target": {
            "format": "orc",
            "location": f"{tmp_path}/wide",
            "options": {"compression": "zlib"},
        },
    }

    def run_transform(*mode_args):
        main(
            [
                "transform",
                *(
                    arg
                    for flag, config in store_configs.items()
                    for arg in (flag, json.dumps(config))
                ),
                *mode_args,
            ]
        )
        return [row.followers for row in spark.read.orc(f"{tmp_path}/wide").collect()]

    assert run_transform() == [7.0]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_transform()
    assert [
        len(run_transform("--mode", mode)) for mode in ("append", "ignore", "overwrite")
    ] == [2, 2, 1]
    assert {
        pyarrow.orc.ORCFile(path).compression for path in tmp_path.glob("wide/*.orc")
    } == {"ZLIB"}


def test_batch_commands_run_against_shared_lake(run, lake, tiny_dir, capsys):
    for command in ("ingest", "extract"):
        run(command, "--data", tiny_dir, "--month", "2024-06")
    for command in ("upsert-artists", "load-track-lines", "load-related", "versions"):
        run(command, "--data", tiny_dir)
    for command in ("validate", "publish", "charts", "train", "score"):
        run(command)
    run("merge-pulls", "--data", tiny_dir)
    run("history", "--data", tiny_dir, "--months", "2023-01", "2023-02")

    tables = [
        "tracks_artists_data",
        "delivered_tracks",
        "related_artists",
        "artist_popularity_versions",
    ]
    assert not any(
        lake.scan(name).isEmpty()
        for name in [*tables, "track_scores", "popularity_history"]
    )
    capsys.readouterr()
    run("show", "model_accuracy")
    assert "roc_auc" in capsys.readouterr().out


def test_stream_stops_after_processing_available_data(run, lake, tiny_dir):
    run("stream", "monthly-totals", "--data", tiny_dir)
    assert not lake.scan("monthly_totals").isEmpty()


def test_query_writes_result_to_output_path(spark, tiny_dir, tmp_path):
    main(
        [
            "query",
            "top_tracks",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_list_prints_every_query_with_summary(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert all(
        name in output and registry.summary(query) in output
        for name, query in registry.get_all_queries().items()
    )


def test_describe_prints_full_query_description(capsys):
    main(["describe", "trending_tracks"])
    assert "`delta`" in capsys.readouterr().out


def test_rejects_invalid_month_format(run, capsys):
    with pytest.raises(SystemExit):
        run("ingest", "--data", "unused", "--month", "May")
    assert "yyyy-MM" in capsys.readouterr().err
