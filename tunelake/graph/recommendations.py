"""Recommendations computed exactly from the existing links: two-hop candidates, playlists and similar artists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, desc, explode

from tunelake.functions.lists import listed_ids
from tunelake.operators.joins import lookup_join
from tunelake.operators.numbering import NumberedGraph
from tunelake.operators.overlap import find_similar_sets
from tunelake.operators.paths import count_two_step_paths
from tunelake.operators.ranking import top_n_per_group
from tunelake.plans.catalog import chart_order, deduplicate_tracks
from tunelake.runtime.scratch import materialize, stores_result
from tunelake.runtime.session import run_concurrently


@stores_result
def two_hop_candidates(links: DataFrame, n: int = 10) -> DataFrame:
    """Return each artist's top `n` candidates by two-hop path count, excluding artists it already links to."""
    graph = NumberedGraph.of(links)
    path_counts = count_two_step_paths(materialize(graph.edges.distinct()), n)
    candidates = path_counts.filter((col("paths") > 0) & ~col("is_linked")).select(
        "src", "dst", "paths"
    )
    top_candidates = top_n_per_group(candidates, ["src"], [desc("paths"), "dst"], n)
    return graph.with_ids(top_candidates, "src", "dst").toDF(
        "artist_id", "rank", "candidate_id", "path_count"
    )


@stores_result
def fan_playlists(links: DataFrame, tracks: DataFrame, n: int = 10) -> DataFrame:
    """For each artist, return the `n` most popular tracks by its recommended artists, excluding tracks that credit it.

    A recommended artist's top `n` tracks are sufficient unless the source artist is credited on one of them. Only
    those links are joined to the recommended artist's full catalog.
    """
    track_credits = deduplicate_tracks(tracks).select(
        "track_id", "track_popularity", listed_ids("id_artists").alias("credited")
    )
    links, track_credits = run_concurrently(
        links.sparkSession,
        lambda: materialize(links.distinct()),
        lambda: materialize(track_credits),
    )
    catalogs = track_credits.select(explode("credited").alias("dst"), "*")
    top_tracks = materialize(
        top_n_per_group(catalogs, ["dst"], chart_order("track"), n)
    )

    top_track_credits = top_tracks.select(
        explode("credited").alias("src"), "dst"
    ).distinct()
    full_catalog_links = materialize(
        links.join(top_track_credits, ["src", "dst"], "semi")
    )
    linked_tracks = lookup_join(
        links, top_tracks.drop("rank"), ["dst"], spread_by="src"
    ).unionByName(
        lookup_join(catalogs, full_catalog_links, ["dst"], spread_by="track_id")
    )
    eligible_tracks = linked_tracks.filter(~array_contains("credited", col("src")))
    candidates = eligible_tracks.select(
        col("src").alias("artist_id"), "track_id", "track_popularity"
    )
    return top_n_per_group(
        candidates, ["artist_id"], chart_order("track"), n, distinct=True
    )


@stores_result
def look_alike_artists(
    links: DataFrame, threshold: float = 0.5, min_links: int = 5
) -> DataFrame:
    """Return all artist pairs whose sets of recommended ids have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        links.distinct().toDF("key", "item"), threshold, min_links
    )
    return pairs.toDF("artist_a", "artist_b", "shared_count", "jaccard")
