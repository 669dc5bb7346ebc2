"""DuckDB reference queries for the trend reports, used in tests to validate the Spark results."""

from tunelake.plans.sql import (
    ARTIST_READINGS,
    DISTINCT_GENRES,
    JOINED_POPULARITY,
    DISTINCT_ARTIST_IDS,
    TRACK_READINGS,
    UNIQUE_ARTISTS,
    UNIQUE_TRACKS,
)


def _top_by_period_sql(readings, entity):
    return f"""
    SELECT grain, period, row_number() OVER (PARTITION BY grain, period ORDER BY mean DESC, id) AS rank,
        id AS {entity}_id, mean AS popularity
    FROM (
        SELECT grain, date_trunc(grain, snapshot_month)::DATE AS period, id, avg(popularity) AS mean
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM {readings}) GROUP BY ALL)
    QUALIFY rank <= 10"""


def _monthly_deltas_sql(readings):
    return f"""(
    WITH readings AS {readings}
    SELECT later.*, later.popularity - earlier.popularity AS delta FROM readings later LEFT JOIN readings earlier
        ON earlier.id = later.id AND earlier.snapshot_month = later.snapshot_month - INTERVAL 1 MONTH)"""


def _top_gainers_sql(deltas, entity):
    return f"""
    SELECT snapshot_month, row_number() OVER (PARTITION BY snapshot_month ORDER BY delta DESC, id) AS rank,
        id AS {entity}_id, popularity, delta
    FROM {deltas} WHERE delta IS NOT NULL QUALIFY rank <= 10"""


def _monthly_charts_sql(readings):
    return f"""(
    SELECT snapshot_month, row_number() OVER (PARTITION BY snapshot_month ORDER BY popularity DESC, id) AS rank,
        id, popularity
    FROM {readings} QUALIFY rank <= 100)"""


TRACK_DELTAS = _monthly_deltas_sql(TRACK_READINGS)
ARTIST_DELTAS = _monthly_deltas_sql(ARTIST_READINGS)

PERIOD_TOP_TRACKS = _top_by_period_sql(TRACK_READINGS, "track")
PERIOD_TOP_ARTISTS = _top_by_period_sql(ARTIST_READINGS, "artist")
TRENDING_TRACKS = _top_gainers_sql(TRACK_DELTAS, "track")
TRENDING_ARTISTS = _top_gainers_sql(ARTIST_DELTAS, "artist")

TRENDING_GENRES = f"""
SELECT snapshot_month, row_number() OVER (PARTITION BY snapshot_month ORDER BY avg_delta DESC, genre) AS rank,
    genre, artist_count, avg_delta
FROM (
    SELECT snapshot_month, genre, count(delta) AS artist_count, sum(delta) / count(delta) AS avg_delta
    FROM {ARTIST_DELTAS} JOIN (SELECT id, unnest({DISTINCT_GENRES}) AS genre FROM {UNIQUE_ARTISTS}) USING (id)
    GROUP BY ALL HAVING count(delta) >= 3)
QUALIFY rank <= 10"""

CHART_MOVEMENTS = f"""
WITH charts AS {_monthly_charts_sql(TRACK_READINGS)},
records AS (
    SELECT c.*, max(past.rank) FILTER (past.snapshot_month = c.snapshot_month - INTERVAL 1 MONTH) AS previous_rank,
        min(past.rank) AS best_rank, count(*) AS months_on_chart
    FROM charts c JOIN charts past ON past.id = c.id AND past.snapshot_month <= c.snapshot_month GROUP BY ALL)
SELECT snapshot_month, rank, id AS track_id, popularity, previous_rank,
    coalesce(['up', 'same', 'down'][2 + sign(rank - previous_rank)],
        CASE WHEN months_on_chart = 1 THEN 'new' ELSE 're-entry' END) AS movement,
    best_rank, months_on_chart
FROM records"""

CHART_RUNS = f"""
WITH RECURSIVE charts AS MATERIALIZED {_monthly_charts_sql(ARTIST_READINGS)},
runs AS (
    SELECT id, snapshot_month AS first_month, snapshot_month, rank FROM charts c
    WHERE NOT EXISTS (FROM charts p WHERE p.id = c.id AND p.snapshot_month = c.snapshot_month - INTERVAL 1 MONTH)
    UNION ALL
    SELECT c.id, r.first_month, c.snapshot_month, c.rank
    FROM runs r JOIN charts c ON c.id = r.id AND c.snapshot_month = r.snapshot_month + INTERVAL 1 MONTH)
SELECT id AS artist_id, first_month, max(snapshot_month) AS last_month, count(*) AS month_count, min(rank) AS best_rank
FROM runs GROUP BY ALL"""

POPULARITY_GAP_FILL = f"""
WITH readings AS {TRACK_READINGS},
calendar AS (
    SELECT id, unnest(generate_series(min(snapshot_month), max(snapshot_month), INTERVAL 1 MONTH))::DATE AS first_day
    FROM readings GROUP BY id)
SELECT c.id AS track_id, c.first_day AS snapshot_month, r.popularity,
    date_diff('month', r.snapshot_month, c.first_day) AS months_stale,
    avg(r.popularity) OVER (PARTITION BY c.id ORDER BY c.first_day ROWS 2 PRECEDING) AS moving_avg
FROM calendar c ASOF JOIN readings r ON r.id = c.id AND r.snapshot_month <= c.first_day"""

BREAKOUT_TRACKS = f"""
WITH readings AS {TRACK_READINGS}
SELECT r.id AS track_id, r.snapshot_month, r.popularity, count(*) AS baseline_months,
    avg(b.popularity) AS baseline_mean, max(b.popularity) AS baseline_max
FROM readings r JOIN readings b
    ON b.id = r.id AND date_diff('month', b.snapshot_month, r.snapshot_month) BETWEEN 1 AND 6
GROUP BY r.id, r.snapshot_month, r.popularity
HAVING count(*) >= 3 AND (r.popularity - 15) * count(*) >= sum(b.popularity)"""

TRACK_POPULARITY_AS_OF = f"""
WITH known AS (
    SELECT * FROM (SELECT *, unnest(['2023-01-05', '2023-07-05', '2024-01-05'])::DATE AS as_of FROM track_snapshots)
    WHERE popularity IS NOT NULL AND landed_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, id ORDER BY snapshot_month DESC, landed_at DESC, popularity DESC) = 1)
SELECT as_of, id AS track_id, snapshot_month, known.popularity AS known_popularity, r.popularity AS final_popularity
FROM known JOIN {TRACK_READINGS} r USING (id, snapshot_month)"""

SNAPSHOT_DIFF = f"""
WITH readings AS (
    SELECT id, snapshot_month, dense_rank() OVER (ORDER BY snapshot_month) AS pull, coalesce({DISTINCT_ARTIST_IDS}, []) AS ids
    FROM {TRACK_READINGS}),
compared AS (
    SELECT pull, id, later.ids IS NULL AS gone, earlier.ids IS NULL AS fresh,
        coalesce(len(later.ids), 0) AS after_size, coalesce(len(earlier.ids), 0) AS before_size,
        len(list_intersect(coalesce(later.ids, []), coalesce(earlier.ids, []))) AS common
    FROM readings later FULL JOIN (SELECT id, pull + 1 AS pull, ids FROM readings) earlier USING (id, pull))
SELECT snapshot_month, id AS track_id,
    CASE WHEN fresh THEN 'added' WHEN gone THEN 'removed' ELSE 'recredited' END AS change_type,
    after_size - common AS ids_added, before_size - common AS ids_removed
FROM compared JOIN (SELECT DISTINCT pull, snapshot_month FROM readings) USING (pull)
WHERE pull > 1 AND (fresh OR gone OR ids_added + ids_removed > 0)"""

RELEASE_DECAY_CURVE = f"""
WITH releases AS (
    SELECT id, try_cast(release_date[:7] || '-01' AS DATE) AS released FROM {UNIQUE_TRACKS}
    WHERE regexp_matches(release_date, '^[0-9]{{4}}-[0-9]{{2}}'))
SELECT date_trunc('quarter', released)::DATE AS release_quarter,
    date_diff('month', released, snapshot_month) AS age_months, count(*) AS track_count,
    avg(popularity) AS avg_popularity, median(popularity) AS median_popularity
FROM {TRACK_READINGS} JOIN releases USING (id) WHERE age_months BETWEEN 0 AND 12 GROUP BY ALL"""

ARTIST_FOLLOWER_GROWTH = """
WITH kept AS (
    SELECT * FROM artist_snapshots WHERE id IS NOT NULL AND NOT isnan(followers)
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_month ORDER BY landed_at DESC, followers DESC) = 1)
SELECT k.id AS artist_id, k.snapshot_month, k.followers,
    k.followers - m.followers AS month_gain, month_gain / nullif(m.followers, 0) AS month_rate,
    k.followers - y.followers AS year_gain, year_gain / nullif(y.followers, 0) AS year_rate
FROM kept k
LEFT JOIN kept m ON m.id = k.id AND m.snapshot_month = k.snapshot_month - INTERVAL 1 MONTH
LEFT JOIN kept y ON y.id = k.id AND y.snapshot_month = k.snapshot_month - INTERVAL 1 YEAR"""

ARTIST_CATALOG_MOMENTUM = f"""
SELECT artist_id, snapshot_month, count(*) AS track_count, avg(popularity) AS avg_popularity,
    count(*) FILTER (delta > 0) AS rising_tracks, avg(delta) AS avg_delta
FROM (SELECT *, unnest({DISTINCT_ARTIST_IDS}) AS artist_id FROM {TRACK_DELTAS}) GROUP BY ALL"""

HEAVY_HITTER_ARTISTS = f"""
SELECT snapshot_month, artist_id, count(*) AS approx_credits,
    (sum(count(*)) OVER (PARTITION BY snapshot_month))::BIGINT AS month_credits
FROM (SELECT snapshot_month, unnest({DISTINCT_ARTIST_IDS}) AS artist_id FROM track_snapshots)
GROUP BY snapshot_month, artist_id QUALIFY 200 * approx_credits >= month_credits"""

# Exact counts for validating the sketch estimates from `approx_period_totals`.
EXACT_PERIOD_TOTALS = f"""
SELECT period, count(*) AS row_count, count(DISTINCT id) AS tracks, len(list_distinct(flatten(list(ids)))) AS artists
FROM (
    SELECT id, coalesce({DISTINCT_ARTIST_IDS}, []) AS ids,
        unnest([strftime(snapshot_month, '%Y-%m'), strftime(snapshot_month, '%Y'), 'all']) AS period
    FROM track_snapshots)
GROUP BY period"""

MONTHLY_CATALOG_TOTALS = f"""
SELECT snapshot_month, count(DISTINCT track_id) AS total_tracks, count(DISTINCT artist_id) AS total_artists,
    sum(followers) FILTER (mention = 1) AS total_followers
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_month, artist_id) AS mention FROM {JOINED_POPULARITY})
GROUP BY snapshot_month"""
