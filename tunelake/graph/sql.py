"""DuckDB SQL reference implementations of the graph analyses, which the tests compare with Spark's results."""

from tunelake.plans.sql import DISTINCT_ARTIST_IDS, UNIQUE_ARTISTS, UNIQUE_TRACKS
from tunelake.sources.sql import ARTIST_EDGES

_GRAPH_CTES = f"""
links AS MATERIALIZED {ARTIST_EDGES}, nodes AS MATERIALIZED (SELECT src AS id FROM links UNION SELECT dst FROM links)"""

RELATED_ARTIST_REACH = f"""
WITH {_GRAPH_CTES}
SELECT id AS artist_id,
    (SELECT count(*) FROM links WHERE src = nodes.id) AS out_links,
    (SELECT count(*) FROM links WHERE dst = nodes.id) AS in_links,
    (SELECT count(*) FROM links a JOIN links b ON b.src = a.dst AND b.dst = a.src
        WHERE a.src = nodes.id) AS mutual_links,
    (SELECT coalesce(sum(followers), 0) FROM links JOIN {UNIQUE_ARTISTS} a ON a.id = src
        WHERE dst = nodes.id) AS audience
FROM nodes"""

_PAGERANK_STEPS = "".join(f""",
    scores_{step + 1} AS MATERIALIZED (
        SELECT id, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores_{step} s ANTI JOIN links ON src = s.id))
            / (SELECT count(*) FROM nodes) + 0.85 * coalesce(received, 0) AS score
        FROM nodes LEFT JOIN (
            SELECT dst AS id, sum(score * share) AS received
            FROM shares JOIN scores_{step} s ON s.id = src GROUP BY dst)
        USING (id))""" for step in range(20))
ARTIST_PAGERANK = f"""
WITH {_GRAPH_CTES}, shares AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS share FROM links),
scores_0 AS (SELECT id, 1 / count(*) OVER () AS score FROM nodes){_PAGERANK_STEPS}
SELECT id AS artist_id, score FROM scores_20"""

_LABEL_PROPAGATION_STEPS = "".join(f""",
    labels_{step + 1} AS MATERIALIZED (
        SELECT dst AS id, first(label ORDER BY votes DESC, label) AS label
        FROM (SELECT dst, label, count(*) AS votes FROM voters JOIN labels_{step} l ON l.id = src GROUP BY ALL)
        GROUP BY dst)""" for step in range(10))
ARTIST_COMMUNITIES = f"""
WITH {_GRAPH_CTES},
voters AS MATERIALIZED (SELECT * FROM links UNION SELECT dst, src FROM links UNION SELECT id, id FROM nodes),
labels_0 AS (SELECT id, id AS label FROM nodes){_LABEL_PROPAGATION_STEPS}
SELECT id AS artist_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size FROM labels_10"""

TWO_HOP_RECOMMENDATIONS = f"""
WITH links AS MATERIALIZED {ARTIST_EDGES},
paths AS (
    SELECT a.src, b.dst, count(*) AS path_count
    FROM links a JOIN links b ON b.src = a.dst AND b.dst <> a.src GROUP BY ALL)
SELECT src AS artist_id, row_number() OVER (PARTITION BY src ORDER BY path_count DESC, dst) AS rank,
    dst AS candidate_id, path_count
FROM paths ANTI JOIN links USING (src, dst) QUALIFY rank <= 10"""

RELATED_TRACK_PLAYLISTS = f"""
SELECT src AS artist_id, row_number() OVER (PARTITION BY src ORDER BY popularity DESC NULLS LAST, id) AS rank,
    id AS track_id, popularity AS track_popularity
FROM (
    SELECT DISTINCT src, id, popularity
    FROM {ARTIST_EDGES} JOIN (SELECT id, popularity, {DISTINCT_ARTIST_IDS} AS ids, unnest({DISTINCT_ARTIST_IDS}) AS dst FROM {UNIQUE_TRACKS}) USING (dst)
    WHERE NOT list_contains(ids, src))
QUALIFY rank <= 10"""

SIMILAR_ARTISTS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM {ARTIST_EDGES} QUALIFY size >= 5)
SELECT a.src AS artist_a, b.src AS artist_b, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size HAVING jaccard >= 0.5"""
