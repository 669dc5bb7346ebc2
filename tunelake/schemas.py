"""Schemas for the music catalog's source feeds and the wide table. All columns are nullable."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
FLOAT = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BYTES = BinaryType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRACKS = build_schema(
    id=TEXT,
    name=TEXT,
    popularity=INTEGER,
    duration_ms=INTEGER,
    explicit=INTEGER,
    artists=TEXT,
    id_artists=TEXT,
    release_date=TEXT,
    danceability=FLOAT,
    energy=FLOAT,
    key=INTEGER,
    loudness=FLOAT,
    mode=INTEGER,
    speechiness=FLOAT,
    acousticness=FLOAT,
    instrumentalness=FLOAT,
    liveness=FLOAT,
    valence=FLOAT,
    tempo=FLOAT,
    time_signature=INTEGER,
)
ARTISTS = build_schema(
    id=TEXT, followers=FLOAT, genres=TEXT, name=TEXT, popularity=INTEGER
)
SNAPSHOT_BASE = build_schema(
    id=TEXT, snapshot_month=DATE, landed_at=TIMESTAMP, popularity=INTEGER
)
TRACK_SNAPSHOTS = StructType([*SNAPSHOT_BASE, StructField("id_artists", TEXT)])
ARTIST_SNAPSHOTS = StructType([*SNAPSHOT_BASE, StructField("followers", FLOAT)])
ARCHIVES = build_schema(
    archive_id=INTEGER,
    snapshot_month=DATE,
    landed_at=TIMESTAMP,
    file_path=TEXT,
    zip_bytes=BYTES,
)
CSV_LINES = build_schema(file_id=INTEGER, line_no=INTEGER, line_text=TEXT)
RELATED_ARTIST_FILES = build_schema(file_id=INTEGER, json_text=TEXT)

# The two datasets in a catalog export.
DATASETS = {"tracks": TRACKS, "artists": ARTISTS}

# The wide table is exported as headerless CSV and read by position, so the column order must not change.
WIDE = build_schema(
    track_id=TEXT,
    track_name=TEXT,
    track_popularity=INTEGER,
    duration_ms=INTEGER,
    explicit=INTEGER,
    release_date=TEXT,
    danceability=FLOAT,
    energy=FLOAT,
    key=INTEGER,
    loudness=FLOAT,
    mode=INTEGER,
    speechiness=FLOAT,
    acousticness=FLOAT,
    instrumentalness=FLOAT,
    liveness=FLOAT,
    valence=FLOAT,
    tempo=FLOAT,
    time_signature=INTEGER,
    artist_id=TEXT,
    followers=FLOAT,
    genres=TEXT,
    artist_name=TEXT,
    artist_popularity=INTEGER,
)
HISTORY = build_schema(
    snapshot_month=DATE,
    track_id=TEXT,
    track_popularity=INTEGER,
    artist_id=TEXT,
    followers=FLOAT,
    artist_popularity=INTEGER,
)

AUDIO_FEATURES = tuple(field.name for field in TRACKS if field.dataType == FLOAT)
# Audio features with values in the range [0, 1].
UNIT_FEATURES = tuple(
    name for name in AUDIO_FEATURES if name not in ("loudness", "tempo")
)
TRACK_MEASURES = ("popularity", "duration_ms", *AUDIO_FEATURES)
