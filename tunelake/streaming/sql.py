"""DuckDB reference queries for each streaming job's expected final output, which tests compare with Spark's results."""

from tunelake.plans.sql import (
    FILLED_FOLLOWERS,
    DISTINCT_ARTIST_IDS,
    ARTIST_ID_TOKENS,
    TRACK_READINGS,
)
from tunelake.trends.sql import ARTIST_DELTAS

STREAM_LATEST_POPULARITY = f"""
SELECT id AS track_id, snapshot_month, landed_at, popularity FROM {TRACK_READINGS}
QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY id)"""

STREAM_TRENDING_ARTISTS = f"""
SELECT id AS artist_id, snapshot_month, popularity, delta FROM {ARTIST_DELTAS} WHERE delta >= 5"""

STREAM_MONTHLY_TOTALS = """
SELECT snapshot_month, count(*) FILTER (NOT late) AS accepted_rows, count(*) FILTER (late) AS late_rows,
    count(DISTINCT id) FILTER (NOT late) AS track_count, avg(popularity) FILTER (NOT late) AS avg_popularity
FROM (
    SELECT DISTINCT id, snapshot_month, landed_at, popularity,
        landed_at >= snapshot_month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS late
    FROM track_snapshots WHERE id IS NOT NULL AND popularity IS NOT NULL)
GROUP BY snapshot_month"""

STREAM_CREDIT_ENRICHMENT = f"""
SELECT t.id AS track_id, snapshot_month, landed_at, t.popularity AS track_popularity,
    a.id AS artist_id, a.name AS artist_name, {FILLED_FOLLOWERS} AS followers, a.popularity AS artist_popularity
FROM (SELECT *, unnest({ARTIST_ID_TOKENS}) AS token FROM track_snapshots) t JOIN artists a ON a.id = t.token"""

STREAM_TRACK_ARTIST_JOIN = f"""
SELECT DISTINCT t.snapshot_month, t.id AS track_id, t.landed_at AS track_landed_at, t.popularity AS track_popularity,
    a.id AS artist_id, a.landed_at AS artist_landed_at, a.popularity AS artist_popularity
FROM (SELECT *, unnest({DISTINCT_ARTIST_IDS}) AS listed FROM track_snapshots) t
JOIN artist_snapshots a ON a.id = t.listed AND a.snapshot_month = t.snapshot_month
WHERE t.id IS NOT NULL AND t.popularity IS NOT NULL AND a.popularity IS NOT NULL
    AND a.landed_at BETWEEN t.landed_at - INTERVAL 72 HOUR AND t.landed_at + INTERVAL 72 HOUR"""
