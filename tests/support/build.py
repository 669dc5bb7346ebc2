"""Builders for small test inputs. All names, IDs and corrupt files built here are synthetic."""

import csv
import datetime
import io
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tunelake.schemas import ARTISTS, AUDIO_FEATURES, TRACKS
from tunelake.sources.tables import SCHEMAS

NAN = float("nan")


def month(year_month):
    return datetime.date.fromisoformat(f"{year_month}-01")


def track(track_id, id_artists="['a1']", **overrides):
    defaults = {
        "name": f"Song {track_id}",
        "popularity": 50,
        "duration_ms": 180_000,
        "explicit": 0,
    }
    defaults |= {
        "artists": "['Aster']",
        "release_date": "2020-05-17",
        "key": 5,
        "mode": 1,
        "time_signature": 4,
    }
    defaults |= dict.fromkeys(AUDIO_FEATURES, 0.5) | {"loudness": -8.0, "tempo": 120.0}
    row = defaults | {"id": track_id, "id_artists": id_artists} | overrides
    return {name: row[name] for name in TRACKS.names}


def artist(artist_id, **overrides):
    defaults = {
        "id": artist_id,
        "followers": 10.0,
        "genres": "[]",
        "name": f"Artist {artist_id}",
        "popularity": 50,
    }
    return defaults | overrides


def pull(entity_id, year_month, popularity, hours_after=1.0, **overrides):
    """Build a snapshot row that lands `hours_after` hours after the end of its snapshot month."""
    next_month = (month(year_month) + datetime.timedelta(31)).replace(day=1)
    landed_at = datetime.datetime.combine(
        next_month, datetime.time()
    ) + datetime.timedelta(hours=hours_after)
    row = {
        "id": entity_id,
        "snapshot_month": month(year_month),
        "landed_at": landed_at,
        "popularity": popularity,
    }
    return row | overrides


def make_csv_text(schema, rows, line_end="\n"):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, schema.names, lineterminator=line_end)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def export(tracks=(), artists=(), line_end="\n"):
    return {
        "tracks.csv": make_csv_text(TRACKS, tracks, line_end),
        "artists.csv": make_csv_text(ARTISTS, artists, line_end),
    }


def make_archive_row(archive_id, content, export_month="2024-05", path=None):
    """Build an archive row. `content` is either raw ZIP bytes or a mapping of member names to contents."""
    return {
        "archive_id": archive_id,
        "snapshot_month": month(export_month),
        "landed_at": datetime.datetime(2024, 7, 1),
        "file_path": path or f"raw/{archive_id}.zip",
        "zip_bytes": content if isinstance(content, bytes) else zip_bytes(content),
    }


def make_delivery_rows(file_id, *lines):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_json_file_rows(*documents):
    texts = [
        document if isinstance(document, str) else json.dumps(document)
        for document in documents
    ]
    return [
        {"file_id": file_id, "json_text": text} for file_id, text in enumerate(texts)
    ]


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    """Create a DataFrame from `rows` using the schema of the given input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_rows(path, table_name, rows):
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_catalog(data_dir, **rows_by_table):
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, ()),
        )
    return str(data_dir)
