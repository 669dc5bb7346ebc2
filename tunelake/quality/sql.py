"""DuckDB reference SQL for the data quality audits, which tests compare with Spark's results."""

from tunelake.plans.sql import (
    DISTINCT_ARTIST_IDS,
    ARTIST_NAMES,
    QUALIFIED_PROJECTION,
    ARTIST_ID_TOKENS,
    UNIQUE_ARTISTS,
    UNIQUE_TRACKS,
    WIDE_TABLE,
)
from tunelake.schemas import ARTISTS, FLOAT, TRACKS, UNIT_FEATURES, WIDE
from tunelake.sources.sql import ARTIST_LINES, TRACK_LINES


def _missing(field):
    return f"count(*) FILTER ({field.name} IS NULL" + (
        f" OR isnan({field.name}))" if field.dataType == FLOAT else ")"
    )


MISSING_PROFILE = (
    f"WITH unfilled AS MATERIALIZED ({QUALIFIED_PROJECTION}), filled AS MATERIALIZED {WIDE_TABLE}"
    + " UNION ALL ".join(f"""
        SELECT '{field.name}' AS column_name, count(*) AS row_count, {_missing(field)} AS missing_before,
            (SELECT {_missing(field)} FROM filled) AS missing_after
        FROM unfilled""" for field in WIDE)
)

CREDIT_RECONCILIATION = f"""
WITH tokens AS MATERIALIZED (
    SELECT *, EXISTS (FROM artists a WHERE a.id = token) AS matches
    FROM (SELECT line, unnest({ARTIST_ID_TOKENS}) AS token FROM (SELECT row_number() OVER () AS line, id_artists FROM tracks)))
SELECT (SELECT count(*) FROM tracks) AS track_rows, (SELECT count(*) FROM artists) AS artist_rows,
    (SELECT count(*) FROM tracks WHERE id_artists IS NULL) AS null_list_rows,
    count(*) FILTER (matches) AS matched_tokens,
    count(*) FILTER (NOT matches AND token = '') AS empty_tokens,
    count(*) FILTER (NOT matches AND token <> '') AS unknown_tokens,
    (SELECT count(*) FROM {WIDE_TABLE}) AS wide_rows,
    (SELECT count(*) FROM tracks) - count(DISTINCT line) FILTER (matches) AS lost_track_rows,
    (SELECT count(*) FROM artists a ANTI JOIN tokens t ON t.token = a.id) AS uncredited_artist_rows
FROM tokens"""

UNMATCHED_ARTIST_IDS = f"""
WITH listed AS (SELECT unnest({DISTINCT_ARTIST_IDS}) AS id FROM tracks)
SELECT id AS artist_id, 'unknown' AS problem, count(*) AS row_count FROM listed ANTI JOIN artists USING (id) GROUP BY id
UNION ALL SELECT id, 'uncredited', count(*) FROM artists ANTI JOIN listed USING (id) WHERE id IS NOT NULL GROUP BY id"""

CREDIT_NAME_MISMATCHES = f"""
SELECT artist_id, listed_name, a.name AS catalog_name, count(*) AS credit_count
FROM (SELECT unnest({ARTIST_ID_TOKENS}) AS artist_id, unnest({ARTIST_NAMES}) AS listed_name
    FROM tracks WHERE len({ARTIST_ID_TOKENS}) = len({ARTIST_NAMES}))
JOIN {UNIQUE_ARTISTS} a ON a.id = artist_id AND a.name <> listed_name GROUP BY ALL"""

CSV_LOAD_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, file_id, header_ok, count(*) FILTER (verdict = 'skipped') AS skipped_lines,
        count(*) FILTER (verdict = 'empty') AS empty_lines, count(*) FILTER (verdict = 'misshapen') AS misshapen_lines,
        count(*) FILTER (verdict = 'bad_number') AS bad_number_lines, count(*) FILTER (verdict = 'good') AS good_lines
    FROM {lines} GROUP BY ALL"""
    for dataset, lines in (("tracks", TRACK_LINES), ("artists", ARTIST_LINES))
)

SNAPSHOT_DELIVERY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, snapshot_month, count(*) AS row_count, count(*) FILTER (NOT usable) AS unusable_rows,
        count(DISTINCT id) FILTER (usable) AS id_count, count(DISTINCT id) FILTER (variants > 1) AS corrected_ids,
        count(*) FILTER (usable AND delay >= 3) AS late_rows, max(delay) FILTER (usable) AS max_delay_days
    FROM (
        SELECT *, id IS NOT NULL AND popularity IS NOT NULL AS usable,
            count(DISTINCT popularity) OVER (PARTITION BY id, snapshot_month) AS variants,
            landed_at::DATE - (snapshot_month + INTERVAL 1 MONTH)::DATE AS delay
        FROM {table})
    GROUP BY snapshot_month"""
    for dataset, table in (
        ("tracks", "track_snapshots"),
        ("artists", "artist_snapshots"),
    )
)

_RULES = {
    "id_missing": "id IS NULL OR id = ''",
    "name_missing": "name IS NULL OR name = ''",
    "no_artist": r"id_artists IS NULL OR regexp_full_match(id_artists, '[''\[\] ,]*')",
    "release_date_invalid": """release_date IS NOT NULL AND NOT (
        regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}){0,2}') AND release_date[:4] <> '0000'
        AND try_cast((release_date || '-01-01')[:10] AS DATE) IS NOT NULL)""",
    "popularity_range": "popularity NOT BETWEEN 0 AND 100",
    "duration_ms_range": "duration_ms < 1",
    "loudness_range": "isnan(loudness) OR loudness NOT BETWEEN -60 AND 0",
    "key_range": "key NOT BETWEEN 0 AND 11",
    **{
        f"{column}_range": f"isnan({column}) OR {column} NOT BETWEEN 0 AND 1"
        for column in ("explicit", "mode", *UNIT_FEATURES)
    },
}
TRACK_VALIDATION = " UNION ALL ".join(
    f"SELECT id AS track_id, '{rule}' AS rule FROM tracks WHERE {failure_condition}"
    for rule, failure_condition in _RULES.items()
)


def _duplicate_ids_sql(table, schema):
    conflicting_columns = ", ".join(
        f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
        for column in schema.names
    )
    return f"""
    SELECT '{table}' AS dataset, id, count(*) AS row_count, count(DISTINCT record) AS version_count,
        concat_ws(',', {conflicting_columns}) AS differing_columns
    FROM {table} AS record WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


DUPLICATE_ID_REPORT = f"{_duplicate_ids_sql('tracks', TRACKS)} UNION ALL {_duplicate_ids_sql('artists', ARTISTS)}"

DUPLICATE_RECORDINGS = f"""
WITH RECURSIVE described AS MATERIALIZED (
    SELECT id, popularity, duration_ms, list_sort({DISTINCT_ARTIST_IDS}) AS ids,
        regexp_replace(trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' '), ' - remastered$', '') AS title
    FROM {UNIQUE_TRACKS} WHERE title <> '' AND len(ids) > 0 AND duration_ms > 0),
alike AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM described a JOIN described b USING (title, ids)
    WHERE abs(a.duration_ms - b.duration_ms) <= 2000),
reached AS (SELECT * FROM alike UNION SELECT r.id, a.other FROM reached r JOIN alike a ON a.id = r.other)
SELECT r.id AS track_id, first(d.id ORDER BY d.popularity DESC NULLS LAST, d.id) AS canonical_id, count(*) AS group_size
FROM reached r JOIN described d ON d.id = r.other GROUP BY r.id HAVING count(*) > 1"""
