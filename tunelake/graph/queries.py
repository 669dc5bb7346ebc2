"""Entry points that run the graph analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.graph import collaborations, influence, recommendations
from tunelake.sources.tables import read_table, read_tables


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of artists linked by shared track credits.

    Each credited id gets its component's lowest id and size. An artist with no collaborators is a component of size 1.
    """
    return collaborations.networks(read_table(spark, data_dir, "tracks"))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance from the most followed artist.

    One hop is a shared track. `via_artist_id` is the predecessor on a shortest path; `hops` is null for unreachable
    artists.
    """
    return collaborations.separation_from_top_artist(
        *read_tables(spark, data_dir, "tracks", "artists")
    )


def collaboration_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the collaboration graph.

    `core_number` is the largest k for which the artist belongs to a subgraph whose members all have at least k
    collaborators within it. Having many one-off collaborators doesn't raise it.
    """
    return collaborations.circles(read_table(spark, data_dir, "tracks"))
