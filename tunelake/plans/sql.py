"""DuckDB reference SQL for the shared relations and wide table steps, which tests compare with Spark's results.

These statements follow the definitions as literally as possible and are not optimized for performance.
"""

from tunelake.schemas import ARTISTS, FLOAT, TRACKS, WIDE

ARTIST_ID_TOKENS = (
    r"string_split(regexp_replace(id_artists, '[''\[\] ]', '', 'g'), ',')"
)
NON_EMPTY_TOKENS = f"list_filter({ARTIST_ID_TOKENS}, lambda token: token <> '')"
DISTINCT_ARTIST_IDS = f"list_distinct({NON_EMPTY_TOKENS})"
GENRE_ITEMS = """list_filter(
    list_transform(regexp_extract_all(genres, '''[^'']*''|"[^"]*"'), lambda item: item[2:-2]),
    lambda item: item <> '')"""
DISTINCT_GENRES = f"list_distinct({GENRE_ITEMS})"
ARTIST_NAMES = r"""list_transform(
    regexp_extract_all(artists, '(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'),
    lambda item: regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g'))"""
RELEASE_YEAR = "CASE WHEN regexp_matches(release_date, '^[0-9]{4}') THEN nullif(release_date[:4]::BIGINT, 0) END"
KNOWN_FOLLOWERS = "CASE WHEN NOT isnan(followers) THEN followers END"
FILLED_FOLLOWERS = f"coalesce({KNOWN_FOLLOWERS}, 0)"


def _max_column_sql(field):
    nan_filter = f"FILTER (NOT isnan({field.name}))" if field.dataType == FLOAT else ""
    return f'max("{field.name}") {nan_filter} AS "{field.name}"'


def _merged(table, schema):
    max_columns = ", ".join(map(_max_column_sql, schema[1:]))
    return f"(SELECT id, {max_columns} FROM {table} WHERE id IS NOT NULL GROUP BY id)"


def _readings(table, tiebreaker):
    return f"""(
    SELECT * FROM {table} WHERE id IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, snapshot_month ORDER BY landed_at DESC, popularity DESC, {tiebreaker} DESC NULLS LAST) = 1)"""


UNIQUE_TRACKS = _merged("tracks", TRACKS)
UNIQUE_ARTISTS = _merged("artists", ARTISTS)
TRACK_READINGS = _readings("track_snapshots", "id_artists")
ARTIST_READINGS = _readings("artist_snapshots", KNOWN_FOLLOWERS)
JOINED_POPULARITY = f"""(
SELECT t.snapshot_month, t.id AS track_id, t.popularity AS track_popularity,
    a.id AS artist_id, {FILLED_FOLLOWERS} AS followers, a.popularity AS artist_popularity
FROM (SELECT *, unnest({ARTIST_ID_TOKENS}) AS token FROM {TRACK_READINGS}) t
JOIN {ARTIST_READINGS} a ON a.id = t.token AND a.snapshot_month = t.snapshot_month)"""

RENAME_TRACKS = "SELECT * RENAME (id AS track_id, name AS track_name, popularity AS track_popularity) FROM tracks"
RENAME_ARTISTS = "SELECT * RENAME (id AS artist_id, name AS artist_name, popularity AS artist_popularity) FROM artists"
DROP_COLUMNS = f"SELECT * EXCLUDE (artists, id_artists) FROM ({RENAME_TRACKS})"
STRIP_LIST_SYNTAX = f"SELECT id AS track_id, array_to_string({ARTIST_ID_TOKENS}, ',') AS artist_ids FROM tracks"
SPLIT_LIST = f"""
SELECT id AS track_id, generate_subscripts({ARTIST_ID_TOKENS}, 1) - 1 AS position, unnest({ARTIST_ID_TOKENS}) AS token FROM tracks"""
EXPLODE_CREDITS = f"""
SELECT * EXCLUDE (artists, id_artists), unnest({ARTIST_ID_TOKENS}) AS cleaned_artist_id FROM ({RENAME_TRACKS})"""
QUALIFIED_PROJECTION = f"""
SELECT {", ".join(WIDE.names)} FROM ({EXPLODE_CREDITS}) JOIN ({RENAME_ARTISTS}) ON cleaned_artist_id = artist_id"""
CREDIT_JOIN = (
    f"SELECT track_id, track_name, artist_id, artist_name FROM ({QUALIFIED_PROJECTION})"
)
FILL_MISSING = (
    f"SELECT * REPLACE ({FILLED_FOLLOWERS} AS followers) FROM ({QUALIFIED_PROJECTION})"
)
WIDE_TABLE = f"({FILL_MISSING})"
ROW_COUNT = f"SELECT count(*) AS row_count FROM {WIDE_TABLE}"
IS_MISSING = """
SELECT id, id IS NULL AS id_missing, followers IS NULL OR isnan(followers) AS followers_missing,
    genres IS NULL AS genres_missing, name IS NULL AS name_missing, popularity IS NULL AS popularity_missing
FROM artists"""
STRUCT_FIELDS = f"""
SELECT id AS track_id, popularity AS track_popularity,
    {NON_EMPTY_TOKENS}[1] AS lead_artist_id, {ARTIST_NAMES}[1] AS lead_artist_name
FROM tracks"""
ARRAY_FIRST = f"SELECT track_id, lead_artist_id FROM ({STRUCT_FIELDS})"
FILTER_NOT_NULL = f"SELECT * FROM ({STRUCT_FIELDS}) WHERE lead_artist_id IS NOT NULL"
GROUP_ARGMAX = f"""
SELECT lead_artist_id, track_popularity, track_id FROM ({FILTER_NOT_NULL}) WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lead_artist_id ORDER BY track_popularity DESC NULLS LAST, track_id DESC) = 1"""
SORT_ROWS = f"""
SELECT * FROM ({CREDIT_JOIN})
ORDER BY artist_id, track_id NULLS FIRST, artist_name NULLS FIRST, track_name NULLS FIRST"""
LIMIT_ROWS = f"{SORT_ROWS} LIMIT 5"
