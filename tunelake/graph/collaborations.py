"""Collaboration graph analyses. Each credited artist id is a node, and ids on the same track row are neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, monotonically_increasing_id, size

from tunelake.functions.lists import first_item
from tunelake.functions.missing import null_to_zero
from tunelake.operators.cores import compute_core_numbers
from tunelake.operators.graph import connected_components, shortest_paths_via_groups
from tunelake.operators.joins import with_group_size
from tunelake.plans.catalog import artist_followers, distinct_lineups
from tunelake.runtime.scratch import materialize, stores_result


def _get_distinct_nodes(lineups: DataFrame) -> DataFrame:
    return lineups.select(explode("members").alias("node")).distinct()


@stores_result
def networks(tracks: DataFrame) -> DataFrame:
    """Return each artist's connected component, identified by its lowest artist id, and the component size."""
    lineups = materialize(distinct_lineups(tracks))
    # Linking each member to the first one yields the same components as generating all pairs.
    edges = lineups.select(
        first_item("members").alias("src"), explode("members").alias("dst")
    )
    components = materialize(
        connected_components(_get_distinct_nodes(lineups), edges).toDF(
            "artist_id", "component_id"
        )
    )
    return with_group_size(
        components, "component_id", "component_size", spread_by="artist_id"
    )


@stores_result
def separation_from_top_artist(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each artist's `hops` from the most followed artist and its shortest-path predecessor; null if unreachable."""
    # The generated ids are non-deterministic, so materialize them before a task retry can change them.
    lineups = materialize(
        distinct_lineups(tracks).withColumn("group", monotonically_increasing_id())
    )
    memberships = materialize(
        lineups.filter(size("members") > 1).select(
            explode("members").alias("node"), "group"
        )
    )
    node_followers = _get_distinct_nodes(lineups).join(
        artist_followers(artists).toDF("node", "followers"), "node", "left"
    )
    source = node_followers.orderBy(null_to_zero("followers").desc(), "node").limit(1)
    distances = _get_distinct_nodes(lineups).join(
        shortest_paths_via_groups(memberships, source), "node", "left"
    )
    return distances.select("node", "level", "via").toDF(
        "artist_id", "hops", "via_artist_id"
    )


@stores_result
def circles(tracks: DataFrame) -> DataFrame:
    """Return each artist's degree (`collaborators`) and `core_number` from the k-core decomposition."""
    lineups = materialize(distinct_lineups(tracks))
    cores = compute_core_numbers(lineups)
    return (
        _get_distinct_nodes(lineups)
        .join(cores, "node", "left")
        .fillna(0)
        .toDF("artist_id", "collaborators", "core_number")
    )
