"""DuckDB reference queries for the expected output of each batch job. Tests compare them with the Spark results."""

from tunelake.plans.sql import (
    ARTIST_READINGS,
    FILLED_FOLLOWERS,
    JOINED_POPULARITY,
    TRACK_READINGS,
    UNIQUE_TRACKS,
    WIDE_TABLE,
)
from tunelake.reports import sql as reports
from tunelake.schemas import ARTISTS
from tunelake.sinks.sql import EXTERNAL_CSV_TABLE
from tunelake.sources.sql import (
    ARTIST_LINES,
    VALID_ARTIST_RECORDS,
    VALID_TRACK_RECORDS,
    FLOAT_PATTERN,
    INTEGER_PATTERN,
    RANKED_RELATED_ARTISTS,
)

TRACKS_ARTISTS = f"SELECT * FROM {WIDE_TABLE}"
PUBLISH_TRACKS_ARTISTS = EXTERNAL_CSV_TABLE
POPULARITY_FILTER = (
    f"SELECT * FROM {WIDE_TABLE} WHERE artist_popularity BETWEEN 70 AND 100"
)

POPULARITY_DASHBOARD = f"""
WITH totals AS ({reports.CATALOG_TOTALS}), popular AS ({reports.TOP_ARTISTS_BY_POPULARITY})
SELECT 'top_tracks' AS tile, rank, track_id AS entity_id, track_name AS label, track_popularity::DOUBLE AS value
FROM ({reports.TOP_TRACKS})
UNION ALL SELECT 'top_artists_by_followers', rank, artist_id, artist_name, followers
    FROM ({reports.TOP_ARTISTS_BY_FOLLOWERS})
UNION ALL SELECT 'top_artists_by_popularity', rank, artist_id, artist_name, artist_popularity FROM popular
UNION ALL SELECT 'popularity_distribution', rank, artist_id, artist_name,
    artist_popularity / nullif(sum(artist_popularity) OVER (), 0) FROM popular
UNION ALL SELECT 'top_artists_by_loudness', rank, artist_id, artist_name, avg_loudness
    FROM ({reports.TOP_ARTISTS_BY_LOUDNESS})
UNION ALL SELECT 'total_tracks', 1, NULL, NULL, total_tracks FROM totals
UNION ALL SELECT 'total_artists', 1, NULL, NULL, total_artists FROM totals
UNION ALL SELECT 'total_followers', 1, NULL, NULL, total_followers FROM totals"""

WIDE_TABLE_MERGE = f"""
WITH t AS (SELECT * FROM {TRACK_READINGS} QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY id)),
a AS (
    SELECT id, popularity, {FILLED_FOLLOWERS} AS followers FROM {ARTIST_READINGS}
    QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY id))
SELECT w.* REPLACE (
    coalesce(t.popularity, w.track_popularity) AS track_popularity,
    coalesce(a.popularity, w.artist_popularity) AS artist_popularity,
    coalesce(a.followers, w.followers) AS followers)
FROM {WIDE_TABLE} w LEFT JOIN t ON t.id = w.track_id LEFT JOIN a ON a.id = w.artist_id"""

ARTIST_UPSERT = f"""
WITH incoming AS (
    SELECT * EXCLUDE (file_id, line_no) FROM {VALID_ARTIST_RECORDS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT *, 'kept' AS action FROM artists ANTI JOIN incoming USING (id)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN artists USING (id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN artists USING (id)"""

_UPSERT_TEMPLATE = """
WITH incoming AS (
    SELECT * EXCLUDE (file_id, line_no) FROM {delivered} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT * FROM main.{stored} ANTI JOIN incoming USING (id) UNION ALL SELECT * FROM incoming"""

CATALOG_DELIVERY_MERGE = f"""
WITH tracks AS ({_UPSERT_TEMPLATE.format(stored="tracks", delivered=VALID_TRACK_RECORDS)}),
artists AS ({_UPSERT_TEMPLATE.format(stored="artists", delivered=VALID_ARTIST_RECORDS)})
SELECT * FROM {WIDE_TABLE}"""

SNAPSHOT_HISTORY = f"SELECT * FROM {JOINED_POPULARITY}"

ARTIST_POPULARITY_VERSIONS = f"""
WITH marked AS (
    SELECT *, popularity IS DISTINCT FROM lag(popularity) OVER (PARTITION BY id ORDER BY snapshot_month) AS changed
    FROM {ARTIST_READINGS}),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY snapshot_month) AS stretch FROM marked)
SELECT id AS artist_id, min(snapshot_month) AS valid_from,
    lead(min(snapshot_month)) OVER (PARTITION BY id ORDER BY stretch) AS valid_to, popularity, count(*) AS reading_count
FROM numbered GROUP BY id, stretch, popularity"""

CSV_TO_PARQUET = f"SELECT * EXCLUDE (file_id, line_no) FROM {VALID_TRACK_RECORDS}"

EXTERNAL_CSV_AUTODETECT = f"""
WITH cells AS (
    SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS cell
    FROM {ARTIST_LINES} WHERE verdict IN ('good', 'bad_number'))
SELECT column_position, {ARTISTS.names}[column_position] AS column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '{INTEGER_PATTERN}')) AND count(try_cast(cell AS BIGINT)) = count(cell)
            THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '{FLOAT_PATTERN}')) THEN 'float' ELSE 'string' END AS detected_type,
    count(place) AS row_count, count(cell) AS filled_count
FROM range(1, 6) positions(column_position) LEFT JOIN cells ON place = column_position GROUP BY column_position"""

RELATED_ARTISTS_SCAN = f"SELECT * FROM {RANKED_RELATED_ARTISTS}"

CSV_EXPORT_SINGLE_FILE = f"""
SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS rank, nullif(id, '') AS track_id,
    nullif(name, '') AS track_name, popularity AS track_popularity, nullif(release_date, '') AS release_date
FROM {UNIQUE_TRACKS} QUALIFY rank <= 1000"""

SORTED_TRACK_CHART = f"""
SELECT id AS track_id, name AS track_name, popularity AS track_popularity,
    row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS chart_position,
    rank() OVER (ORDER BY popularity DESC NULLS LAST) AS tied_rank,
    (rank() OVER (ORDER BY popularity NULLS FIRST) - 1) / count(*) OVER () AS share_below
FROM {UNIQUE_TRACKS}"""
