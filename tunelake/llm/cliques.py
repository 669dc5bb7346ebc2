"""Find cliques of vectors that are guaranteed to meet the similarity threshold, without pairwise comparisons.

Angular distance satisfies the triangle inequality, so any two vectors within half the threshold angle of the same
centroid are similar. A large group of near-duplicates therefore costs one cosine per vector instead of one per pair.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from tunelake.operators.joins import lookup_join
from tunelake.runtime.scratch import materialize, stores_result

# Much larger than the rounding error of a cosine. Vectors this close to a clique's boundary are excluded from it.
_SAFETY_MARGIN = 1e-9


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _normalize_vectors(df: DataFrame) -> DataFrame:
    """L2-normalize each `vector`, first scaling by its largest absolute component to avoid overflow when squaring."""
    vector = col("vector")
    for scale in (
        array_max(transform(vector, F.abs)).cast("double"),
        sqrt(_dot(vector, vector)),
    ):
        scales = array_repeat(scale, size(vector))
        df = df.withColumn("vector", zip_with(vector, scales, try_divide))
    return df


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute the normalized centroid of each `clique`. Its components are null if the vectors sum to zero."""
    components = members.select("clique", posexplode("vector").alias("place", "value"))
    means = components.groupBy("clique", "place").agg(avg("value").alias("value"))
    mean_vector = sort_array(collect_list(struct("place", "value")))["value"]
    return _normalize_vectors(
        means.groupBy("clique").agg(mean_vector.alias("vector"))
    ).toDF("clique", "centre")


@stores_result
def find_cliques(points: DataFrame, crowded: DataFrame, threshold: float) -> DataFrame:
    """Find disjoint cliques (`clique`, `node`, `copies`) within the `crowded` buckets (`bucket`, `size`, `node`).

    Each vector is compared only with the centroid of its largest bucket. Clique membership affects performance, never
    the resulting edges.
    """
    assignments = crowded.groupBy("node").agg(
        F.max(struct("size", "bucket"))["bucket"].alias("clique")
    )
    members = materialize(
        _normalize_vectors(
            points.select("node", "copies", "vector").join(assignments, "node")
        )
    )
    with_centroids = lookup_join(
        members, materialize(_compute_centroids(members)), ["clique"], spread_by="node"
    )
    is_in_clique = (
        _dot(col("vector"), col("centre"))
        >= math.cos(math.acos(threshold) / 2) + _SAFETY_MARGIN
    )
    return with_centroids.filter(is_in_clique).select("clique", "node", "copies")


def get_intra_clique_edges(cliques: DataFrame) -> DataFrame:
    """Summarize the edges within materialized cliques, with one row per `node`.

    `links` is the total number of copies of the clique's other nodes, and `dst` is the clique's minimum node.
    """
    totals = materialize(
        cliques.groupBy("clique").agg(
            F.sum("copies").alias("total"), F.min("node").alias("dst")
        )
    )
    with_totals = lookup_join(cliques, totals, ["clique"], spread_by="node")
    return with_totals.select(
        "node", (col("total") - col("copies")).alias("links"), "dst"
    )


def flag_largest_clique_members(candidates: DataFrame, cliques: DataFrame) -> DataFrame:
    """Flag the members of each bucket's largest clique as `visiting`, so no comparison tile is built just for them."""
    with_cliques = materialize(
        candidates.join(cliques.select("node", "clique"), "node", "left")
    )
    sizes = (
        with_cliques.filter(col("clique").isNotNull())
        .groupBy("bucket", "clique")
        .count()
    )
    largest = materialize(
        sizes.groupBy("bucket").agg(max_by("clique", "count").alias("largest"))
    )
    in_largest = coalesce(col("clique") == col("largest"), lit(False)).alias("visiting")
    return lookup_join(
        with_cliques, largest, ["bucket"], "left", spread_by="node"
    ).select("bucket", "node", in_largest)
