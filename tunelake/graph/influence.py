"""Recommendation graph analyses: artist reach, PageRank, community detection and genre inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tunelake.functions.lists import first_item, listed_genres
from tunelake.functions.missing import null_to_zero
from tunelake.operators.graph import (
    label_propagation,
    pagerank,
    propagate_nearest_labels,
)
from tunelake.operators.joins import lookup_join, with_group_size
from tunelake.operators.numbering import NumberedGraph
from tunelake.plans.catalog import artist_followers, deduplicate_artists
from tunelake.runtime.scratch import materialize, stores_result
from tunelake.runtime.session import run_concurrently


@stores_result
def reach(links: DataFrame, artists: DataFrame) -> DataFrame:
    """Count each artist's outgoing, incoming and mutual links, and sum its in-neighbours' followers as `audience`."""

    def build_neighbour_struct(artist_col: str, neighbour_col: str) -> Column:
        is_outgoing = lit(artist_col == "src")
        return struct(
            col(artist_col).alias("artist_id"),
            col(neighbour_col).alias("other"),
            is_outgoing.alias("out"),
        )

    neighbours = materialize(
        links.select(
            inline(
                array(
                    build_neighbour_struct("src", "dst"),
                    build_neighbour_struct("dst", "src"),
                )
            )
        )
        .groupBy("artist_id", "other")
        .agg(bool_or("out").alias("outgoing"), bool_or(~col("out")).alias("incoming"))
    )
    followers = artist_followers(artists).toDF("other", "followers")
    outgoing = col("outgoing")
    incoming = col("incoming")
    return (
        lookup_join(neighbours, followers, ["other"], "left", spread_by="artist_id")
        .groupBy("artist_id")
        .agg(
            count_if(outgoing).alias("out_links"),
            count_if(incoming).alias("in_links"),
            count_if(outgoing & incoming).alias("mutual_links"),
            null_to_zero(F.sum(when(incoming, col("followers")))).alias("audience"),
        )
    )


@stores_result
def influence_scores(links: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each artist's PageRank over the distinct links."""
    graph = NumberedGraph.of(links)
    return graph.with_ids(pagerank(graph.edges, iterations), "node").toDF(
        "artist_id", "score"
    )


@stores_result
def scenes(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by label propagation and return each artist's community id and size."""
    graph = NumberedGraph.of(links)
    communities = with_group_size(
        label_propagation(graph.edges, iterations), "label", "size", spread_by="node"
    )
    return graph.with_ids(communities, "node", "label").toDF(
        "artist_id", "community_id", "community_size"
    )


@stores_result
def inferred_genres(artists: DataFrame, links: DataFrame) -> DataFrame:
    """Return each artist's first genre, or infer one from the nearest labelled artists, `round_no` hops away."""
    nodes = (
        deduplicate_artists(artists)
        .select("artist_id", first_item(listed_genres("genres")))
        .toDF("node", "label")
    )
    materialized_inputs = run_concurrently(
        artists.sparkSession, lambda: materialize(nodes), lambda: materialize(links)
    )
    return propagate_nearest_labels(*materialized_inputs).toDF(
        "artist_id", "genre", "round_no"
    )
