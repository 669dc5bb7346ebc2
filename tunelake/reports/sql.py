"""DuckDB reference SQL for the catalog reports, used by the tests to verify Spark's results."""

from itertools import combinations

from tunelake.plans.sql import (
    FILLED_FOLLOWERS,
    DISTINCT_GENRES,
    DISTINCT_ARTIST_IDS,
    NON_EMPTY_TOKENS,
    RELEASE_YEAR,
    UNIQUE_ARTISTS,
    UNIQUE_TRACKS,
    WIDE_TABLE,
)
from tunelake.quality.sql import DUPLICATE_RECORDINGS
from tunelake.reports.sound import PROFILE_COLUMNS
from tunelake.schemas import TRACK_MEASURES

_WIDE_TRACKS = f"""(
SELECT track_id, max(track_name) AS track_name, max(track_popularity) AS track_popularity
FROM {WIDE_TABLE} WHERE track_id IS NOT NULL GROUP BY track_id)"""
_WIDE_ARTISTS = f"""(
SELECT artist_id, max(artist_name) AS artist_name, max(followers) AS followers,
    max(artist_popularity) AS artist_popularity
FROM {WIDE_TABLE} GROUP BY artist_id)"""
_CREDITS = (
    f"(SELECT *, unnest({DISTINCT_ARTIST_IDS}) AS artist_id FROM {UNIQUE_TRACKS})"
)
_ARTIST_GENRES = f"(SELECT *, unnest({DISTINCT_GENRES}) AS genre FROM {UNIQUE_ARTISTS})"


def _top_ten_sql(relation, order_by):
    return f"SELECT row_number() OVER (ORDER BY {order_by}) AS rank, * FROM {relation} QUALIFY rank <= 10"


TOTAL_TRACKS = f"SELECT count(DISTINCT track_id) AS total_tracks FROM {WIDE_TABLE}"
TOTAL_ARTISTS = f"SELECT count(DISTINCT artist_id) AS total_artists FROM {WIDE_TABLE}"
TOTAL_FOLLOWERS = (
    f"SELECT coalesce(sum(followers), 0) AS total_followers FROM {_WIDE_ARTISTS}"
)
CATALOG_TOTALS = f"""
SELECT ({TOTAL_TRACKS}) AS total_tracks, ({TOTAL_ARTISTS}) AS total_artists, ({TOTAL_FOLLOWERS}) AS total_followers"""
TOP_TRACKS = _top_ten_sql(_WIDE_TRACKS, "track_popularity DESC NULLS LAST, track_id")
TOP_ARTISTS_BY_FOLLOWERS = _top_ten_sql(_WIDE_ARTISTS, "followers DESC, artist_id")
TOP_ARTISTS_BY_POPULARITY = _top_ten_sql(
    _WIDE_ARTISTS, "artist_popularity DESC NULLS LAST, artist_id"
)
POPULARITY_DISTRIBUTION = f"""
SELECT artist_id, artist_name, artist_popularity, artist_popularity / nullif(sum(artist_popularity) OVER (), 0) AS share
FROM ({TOP_ARTISTS_BY_POPULARITY})"""
TOP_ARTISTS_BY_LOUDNESS = _top_ten_sql(
    f"""(
    SELECT artist_id, max(name) AS artist_name, count(*) AS track_count, avg(decibels) AS avg_loudness
    FROM (
        SELECT artist_id, track_id, max(artist_name) AS name, max(loudness) FILTER (NOT isnan(loudness)) AS decibels
        FROM {WIDE_TABLE} WHERE track_id IS NOT NULL GROUP BY ALL)
    GROUP BY artist_id)""",
    "round(avg_loudness, 9) DESC NULLS LAST, artist_id",
)

TOP_TRACK_PER_ARTIST = f"""
SELECT artist_id, track_id, track_popularity FROM {WIDE_TABLE} WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY track_popularity DESC NULLS LAST, track_id DESC) = 1"""

TOP_TRACKS_BY_RELEASE_YEAR = f"""
SELECT release_year, row_number() OVER (PARTITION BY release_year ORDER BY popularity DESC NULLS LAST, id) AS rank,
    id AS track_id, name AS track_name, popularity AS track_popularity
FROM (SELECT *, {RELEASE_YEAR} AS release_year FROM {UNIQUE_TRACKS})
WHERE release_year IS NOT NULL QUALIFY rank <= 10"""

POPULARITY_HISTOGRAM = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, band_start, count(id) AS id_count,
        count(id) / nullif(sum(count(id)) OVER (), 0) AS share,
        sum(count(id)) OVER (ORDER BY band_start) / nullif(sum(count(id)) OVER (), 0) AS cumulative_share
    FROM range(0, 100, 10) bands(band_start) LEFT JOIN {relation}
        ON popularity BETWEEN band_start AND band_start + CASE band_start WHEN 90 THEN 10 ELSE 9 END
    GROUP BY band_start"""
    for dataset, relation in (("tracks", UNIQUE_TRACKS), ("artists", UNIQUE_ARTISTS))
)

ARTIST_SCORECARD = f"""
SELECT a.id AS artist_id, a.name AS artist_name, a.popularity AS artist_popularity,
    coalesce(a.followers, 0) AS followers,
    count(c.id) AS track_count, avg(c.popularity) AS avg_track_popularity,
    median(c.popularity) AS median_track_popularity,
    min({RELEASE_YEAR}) AS first_year, max({RELEASE_YEAR}) AS last_year
FROM {UNIQUE_ARTISTS} a LEFT JOIN {_CREDITS} c ON c.artist_id = a.id GROUP BY a.id, a.name, a.popularity, a.followers"""

LEAD_ARTIST_ROLES = f"""
SELECT artist_id, count(*) FILTER (size = 1) AS solo_tracks,
    count(*) FILTER (size > 1 AND artist_id = leader) AS lead_tracks,
    count(*) FILTER (artist_id <> leader) AS guest_tracks,
    avg(popularity) FILTER (size = 1) AS avg_solo_popularity, avg(popularity) FILTER (size > 1) AS avg_shared_popularity
FROM (SELECT *, len({DISTINCT_ARTIST_IDS}) AS size, {NON_EMPTY_TOKENS}[1] AS leader FROM {_CREDITS}) GROUP BY artist_id"""

COLLABORATION_PAIRS = f"""
WITH credits AS {_CREDITS}
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS track_count, avg(a.popularity) AS avg_popularity,
    first(a.id ORDER BY a.popularity DESC NULLS LAST, a.id) AS best_track_id
FROM credits a JOIN credits b ON a.id = b.id AND a.artist_id < b.artist_id GROUP BY ALL"""

FOLLOWER_CONCENTRATION = f"""
WITH placed AS (
    SELECT fans, 100 * (row_number() OVER (ORDER BY fans DESC, id) - 1) // count(*) OVER () + 1 AS percentile
    FROM (SELECT id, max({FILLED_FOLLOWERS}) AS fans FROM artists WHERE id IS NOT NULL GROUP BY id))
SELECT percentile, count(*) AS artist_count, sum(fans) AS total_followers, min(fans) AS min_followers,
    sum(sum(fans)) OVER (ORDER BY percentile) / nullif(sum(sum(fans)) OVER (), 0) AS cumulative_share
FROM placed GROUP BY percentile"""

GENRE_POPULARITY = f"""
WITH members AS {_ARTIST_GENRES},
genre_tracks AS (SELECT DISTINCT genre, c.id, c.popularity FROM members m JOIN {_CREDITS} c ON c.artist_id = m.id)
SELECT genre, count(*) AS artist_count, sum(coalesce(followers, 0)) AS total_followers,
    avg(popularity) AS avg_artist_popularity,
    (SELECT count(*) FROM genre_tracks t WHERE t.genre = members.genre) AS track_count,
    (SELECT avg(t.popularity) FROM genre_tracks t WHERE t.genre = members.genre) AS avg_track_popularity
FROM members GROUP BY genre"""

TOP_ARTISTS_PER_GENRE = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY popularity DESC NULLS LAST, id) AS rank,
    id AS artist_id, name AS artist_name, popularity AS artist_popularity
FROM {_ARTIST_GENRES} QUALIFY rank <= 10"""

GENRE_COOCCURRENCE = f"""
WITH members AS (SELECT id, genre, count(*) OVER (PARTITION BY genre) AS size FROM {_ARTIST_GENRES})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artist_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT id) FROM members) / (a.size * b.size) AS lift
FROM members a JOIN members b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size HAVING count(*) >= 2"""

_PROFILE_AGGREGATES = "count(*) AS track_count, " + ", ".join(
    f"avg({name}) AS avg_{name}" for name in PROFILE_COLUMNS
)
AUDIO_PROFILE_ROLLUP = f"""
WITH dated AS (SELECT *, {RELEASE_YEAR} AS released FROM {UNIQUE_TRACKS})
SELECT 'year' AS grain, released AS period, {_PROFILE_AGGREGATES} FROM dated WHERE released IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'decade', released // 10 * 10, {_PROFILE_AGGREGATES} FROM dated WHERE released IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'all', 0, {_PROFILE_AGGREGATES} FROM dated"""

FEATURE_CORRELATIONS = f"WITH merged AS MATERIALIZED {UNIQUE_TRACKS}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS track_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM merged WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a, b in combinations(sorted(TRACK_MEASURES), 2)
)

TOP_RECORDINGS = f"""
SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS rank, id AS track_id, name AS track_name,
    popularity AS track_popularity, coalesce(group_size, 1) AS release_count
FROM {UNIQUE_TRACKS} t LEFT JOIN ({DUPLICATE_RECORDINGS}) d ON d.track_id = t.id
WHERE canonical_id IS NULL OR canonical_id = id QUALIFY rank <= 100"""
