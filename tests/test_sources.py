"""Tests for the source readers. The corrupt archives and malformed text inputs are synthetic."""

import hashlib
import json
import zipfile

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import by_hand
from tests.support.awkward import MULTILINE_TEXTS, TEXTS
from tests.support.build import (
    artist,
    make_csv_text,
    make_archive_row,
    export,
    make_df,
    month,
    track,
    zip_bytes,
)
from tests.support.compare import assert_same_rows, collect_dicts, run_sql
from tunelake.jobs.queries import archive_extract
from tunelake.runtime.session import session_settings
from tunelake.schemas import ARTISTS, TRACKS
from tunelake.sources import archives, queries, unzip
from tunelake.sources.csv_files import infer_schema, read_csv, read_csv_lines

ARTIST_HEADER = ",".join(ARTISTS.names)


def _make_zip_with_bad_checksum(members):
    return zip_bytes(members | {"notes.txt": "intact"}, zipfile.ZIP_STORED).replace(
        b"intact", b"broken"
    )


def _load_sample_archives(sample_dir):
    return run_sql(sample_dir, "FROM catalog_archives").to_pylist()


def test_archived_text_round_trips_with_lf_and_crlf(spark):
    rows = [track(None, name=text) for text in TEXTS + MULTILINE_TEXTS] * 2
    archive_rows = [
        make_archive_row(1, export(rows)),
        make_archive_row(2, export(rows, line_end="\r\n")),
    ]
    downloads = make_df(spark, "catalog_archives", archive_rows)
    actual_df = archives.read_records(
        archives.extract_valid_blocks(downloads), "tracks"
    )
    assert_same_rows(
        actual_df, [row | {"name": row["name"] or None} for row in rows] * 2
    )


def test_invalid_archive_is_fully_rejected_with_reason(spark):
    valid = export([track("t1")], [artist("a1")])
    invalid_cases = [
        (zip_bytes(valid)[:-30], "not an intact ZIP"),
        (b"<html>Try again later</html>", "not an intact ZIP"),
        (_make_zip_with_bad_checksum(valid), "not an intact ZIP"),
        (
            zip_bytes(valid, zipfile.ZIP_STORED).replace(b"Song", b"Sung"),
            "not an intact ZIP",
        ),
        ({}, "not an intact ZIP"),
        ({"tracks.csv": valid["tracks.csv"]}, "artists.csv: member is missing"),
        (valid | {"artists.csv": ""}, "artists.csv: header differs"),
        (
            valid | {"artists.csv": "id,name,followers,genres,popularity\n"},
            "artists.csv: header differs",
        ),
        (
            valid | {"artists.csv": f"{ARTIST_HEADER}\na1,1,[],x,1\na2,1\n"},
            "artists.csv: record 2 is misshapen",
        ),
        (
            valid | {"artists.csv": f'{ARTIST_HEADER}\na1,1,[],x,"1\n'},
            "artists.csv: record 1 is misshapen",
        ),
        (
            valid | {"artists.csv": f"{ARTIST_HEADER}\na1,NaN,[],x,1"},
            "artists.csv: record 1 has an invalid number",
        ),
        (
            valid | {"artists.csv": f"{ARTIST_HEADER}\na1,1,[],é,1".encode("latin-1")},
            "artists.csv: not UTF-8",
        ),
    ]
    archive_rows = [
        make_archive_row(index, content)
        for index, (content, _) in enumerate(invalid_cases)
    ]
    archive_rows += [
        make_archive_row(98, export()),
        make_archive_row(99, valid | {"docs/about.txt": "extra"}),
    ]
    blocks = archives.extract_csv_blocks(
        make_df(spark, "catalog_archives", archive_rows)
    )
    rejected_df = archives.rejected_archives(blocks)

    reasons = {row.archive_id: row.reason for row in rejected_df.collect()}
    assert sorted(reasons) == list(range(len(invalid_cases)))
    for index, (_, reason) in enumerate(invalid_cases):
        assert reasons[index].startswith(reason)
    assert_same_rows(
        archives.read_records(archives.exclude_archives(blocks, rejected_df), "tracks"),
        [track("t1")],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_record_text_and_numbering_are_preserved_across_blocks(spark, line_end):
    rows = [artist(f"a{i}", name='"é\r\n,\n' * (i % 90 + 1)) for i in range(4000)]
    valid = export(artists=rows, line_end=line_end)
    assert len(valid["artists.csv"]) > 4 * unzip.BLOCK_CHARACTERS
    invalid = valid | {"artists.csv": valid["artists.csv"] + "a,one,[],x,1"}
    downloads = make_df(
        spark,
        "catalog_archives",
        [make_archive_row(1, valid), make_archive_row(2, invalid)],
    )

    reasons = archives.validate_archives(archives.extract_csv_blocks(downloads)).select(
        "archive_id", "reason"
    )
    assert_same_rows(
        reasons, [(1, None), (2, "artists.csv: record 4001 has an invalid number")]
    )
    assert_same_rows(
        archives.read_records(archives.extract_valid_blocks(downloads), "artists"), rows
    )


def test_accepts_bom_blank_lines_and_missing_trailing_newline(spark):
    members = export() | {
        "artists.csv": f"\ufeff{ARTIST_HEADER}\r\n\r\na1,,,,\n\na2,,,,"
    }
    blocks = archives.extract_valid_blocks(
        make_df(spark, "catalog_archives", [make_archive_row(1, members)])
    )
    assert_same_rows(
        archives.read_records(blocks, "artists").select("id"), [("a1",), ("a2",)]
    )


def test_keeps_latest_download_per_path_and_month(spark):
    archive_rows = [
        make_archive_row(1, b"", path="a"),
        make_archive_row(3, b"", path="a"),
    ]
    archive_rows += [make_archive_row(2, b"", "2024-06", "a"), make_archive_row(0, b"")]
    latest_df = archives.latest_downloads(
        make_df(spark, "catalog_archives", archive_rows)
    )
    assert_same_rows(latest_df.select("archive_id"), [(0,), (2,), (3,)])


def test_member_bytes_round_trip_regardless_of_name_or_size(spark):
    members = {
        "../../outside.txt": b"\x00\xff",
        "/rooted": b"",
        "large.bin": b"ab" * (unzip.CHUNK_BYTES // 2 + 9),
    }
    chunks = archives.extract_member_chunks(
        make_df(spark, "catalog_archives", [make_archive_row(1, members)])
    )
    reassembled = dict.fromkeys(members, b"")
    for chunk in sorted(collect_dicts(chunks), key=lambda row: row["chunk_no"]):
        assert len(chunk["content"]) <= unzip.CHUNK_BYTES
        reassembled[chunk["member_name"]] += chunk["content"]
    assert reassembled == members


def test_archive_manifest_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in _load_sample_archives(sample_dir):
        members = by_hand.unzip_members(row["zip_bytes"]) or []
        expected += [
            (
                row["archive_id"],
                member_no,
                name,
                len(content),
                hashlib.sha256(content).hexdigest(),
                "ok",
            )
            for member_no, (name, content) in enumerate(members, start=1)
        ] or [(row["archive_id"], 0, None, None, None, "unreadable")]
    assert_same_rows(archive_extract(spark, sample_dir), expected)


def test_archive_scan_matches_reference_on_sample_data(spark, sample_dir):
    expected = [
        record | {"archive_id": row["archive_id"]}
        for row in _load_sample_archives(sample_dir)
        for record in (by_hand.parse_archive_records(row["zip_bytes"]) or {}).get(
            "tracks", []
        )
    ]
    assert_same_rows(queries.archive_scan(spark, sample_dir), expected)


def test_rejected_archives_match_reference_on_sample_data(spark, sample_dir):
    latest = by_hand.get_latest_downloads(_load_sample_archives(sample_dir))
    expected = [
        (row["archive_id"],)
        for row in latest
        if by_hand.parse_archive_records(row["zip_bytes"]) is None
    ]
    assert_same_rows(
        queries.rejected_archives(spark, sample_dir).select("archive_id"), expected
    )


def test_large_archive_is_parsed_across_multiple_partitions(spark, tmp_path):
    rows = [artist(hashlib.sha256(str(i).encode()).hexdigest()) for i in range(20_000)]
    (tmp_path / "all.zip").write_bytes(zip_bytes(export(artists=rows)))
    blocks = archives.extract_valid_blocks(
        archives.read_zip_files(spark, str(tmp_path), month("2024-05"))
    )
    actual_df = archives.read_records(blocks, "artists")
    assert_same_rows(actual_df, rows)
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_read_csv_applies_explicit_schema(spark, tmp_path):
    rows = [
        track("t1", name=' x "q", y\\\n', release_date=day)
        for day in ("1999-05-06", "1999", "1999-05")
    ]
    (tmp_path / "tracks.csv").write_text(make_csv_text(TRACKS, rows))
    assert_same_rows(read_csv(spark, str(tmp_path), TRACKS, multiline=True), rows)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [text for i in range(400) for text in (f"é{i}\rsame line\u2028", "")]
    for name, line_end in (("10.csv", "\r\n"), ("9.csv", "\n")):
        (tmp_path / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2001"}):
        actual_df = read_csv_lines(spark, str(tmp_path))
    files = enumerate(["9.csv", "10.csv"], 1)
    assert_same_rows(
        actual_df,
        [
            (file_id, *line, name)
            for file_id, name in files
            for line in enumerate(lines, 1)
        ],
    )


def test_read_csv_infers_schema_when_omitted(spark, tmp_path):
    (tmp_path / "artists.csv").write_text(make_csv_text(ARTISTS, [artist("a1")]))
    assert collect_dicts(read_csv(spark, str(tmp_path))) == [artist("a1")]


@pytest.mark.parametrize(
    "text",
    [
        f"{ARTIST_HEADER}\na1,1,[],x,many\n",
        "id,followers,name,genres,popularity\na,1,x,[],1\n",
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "artists.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), ARTISTS).collect()


def test_infer_schema_widens_types_to_fit_all_values(spark):
    lines = [(f"1,1,1,,1999,{2**63}",), ('"+2",2.0,NaN,"",1999-05,1',), (",,,,,",)]
    schema = infer_schema(
        spark.createDataFrame(lines, "line_text string"), list("abcdef")
    )
    assert (
        schema.simpleString()
        == "struct<a:bigint,b:double,c:string,d:string,e:string,f:double>"
    )
