"""Artist recommendations based on link prediction.

Candidates are the artists two hops away and those with a reverse link. A logistic regression learns the feature
weights by classifying candidates as already linked or not. A pair's features never use its own link, so the same
table serves for training and scoring without label leakage. Cost scales with the number of two-hop paths; no artist
is ever scored against the whole catalog.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    exp,
    isnull,
    lit,
    log1p,
    right,
)

from tunelake.models.features import flag
from tunelake.models.training import Predictor, build_examples
from tunelake.operators.aggregates import union_by_name
from tunelake.operators.joins import lookup_join
from tunelake.operators.numbering import NumberedGraph
from tunelake.operators.paths import TwoStepPairs
from tunelake.operators.ranking import with_global_row_number, top_n_per_group
from tunelake.operators.reshape import explode_range
from tunelake.runtime.scratch import materialize, stores_result
from tunelake.runtime.session import run_concurrently


def is_held_out_link() -> Column:
    """Return true for links held out for evaluation: those whose two ids end in the same character."""
    return right("src", lit(1)) == right("dst", lit(1))


def _rank_by_in_degree(links: DataFrame) -> DataFrame:
    """Return each `dst` with its in-degree (`listings`) and its rank by descending in-degree (`place`)."""
    in_degrees = links.groupBy("dst").agg(count("*").alias("listings"))
    return with_global_row_number(in_degrees, [desc("listings"), "dst"], "place")


def _build_features() -> list[Column]:
    log_paths = log1p("paths")
    log_in_degree = log1p(col("listings") - flag(col("is_linked")))
    return [
        log_paths,
        log_paths * log_paths,
        log_in_degree,
        log_paths * log_in_degree,
        flag(col("links_back")),
    ]


def _train_link_model(pair_counts: DataFrame) -> Predictor:
    """Fit the link model. Identical examples become one weighted row, so training cost barely grows with the graph."""
    grouped = pair_counts.groupBy("paths", "links_back", "listings", "is_linked").agg(
        F.sum("count").alias("count")
    )
    train_df = build_examples(
        grouped.filter("count > 0"),
        array(*_build_features()),
        "count",
        flag(col("is_linked")).alias("label"),
    )
    return Predictor.fit(
        LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-4, tol=1e-4
        ),
        train_df,
    )


def _get_popularity_fallbacks(
    links: DataFrame, ranking: DataFrame, recommendations: DataFrame, n: int
) -> DataFrame:
    """Return the ids with the highest in-degree, scored below zero, for artists with fewer than `n` candidates."""
    existing_pairs = union_by_name([links, recommendations])
    counts = existing_pairs.groupBy("src").agg(
        count("score").alias("found"), count_if(isnull("score")).alias("linked")
    )
    # The top `depth` ids of the ranking include n that are neither the artist itself nor already linked.
    underfilled = counts.filter(col("found") < n).select(
        "src", (col("linked") + n + 1).alias("depth")
    )
    candidates = lookup_join(
        explode_range(underfilled, "depth", "place").drop("depth"),
        ranking,
        ["place"],
        spread_by="src",
    )
    fallbacks = candidates.filter(col("src") != col("dst")).join(
        existing_pairs, ["src", "dst"], "anti"
    )
    return fallbacks.select("src", "dst", (-col("place")).cast("double").alias("score"))


@stores_result
def recommend_artists(links: DataFrame, n: int = 10, hub_edges: int = 500) -> DataFrame:
    """For each artist with an outgoing link, recommend the top `n` link targets that it doesn't link to yet.

    The model trains on and ranks all candidates. Those reached through a hub with more than `hub_edges` links are
    processed in bulk, which affects the cost but not the result.
    """
    graph = NumberedGraph.of(links)
    links = materialize(graph.edges.distinct())
    pairs, ranking = run_concurrently(
        links.sparkSession,
        lambda: TwoStepPairs.of(links, hub_edges).stored(),
        lambda: _rank_by_in_degree(links),
    )

    def with_in_degree(df: DataFrame) -> DataFrame:
        return lookup_join(df, ranking.drop("place"), ["dst"], spread_by="paths")

    probability = 1 / (
        1
        + exp(
            -_train_link_model(with_in_degree(pairs.census())).linear_score(
                _build_features()
            )
        )
    )
    candidates = pairs.contenders(
        n, lambda df: with_in_degree(df).withColumn("score", probability)
    )
    scored = candidates.filter(~col("is_linked")).select("src", "dst", "score")

    sort_order = [desc("score"), "dst"]
    top_candidates = top_n_per_group(scored, ["src"], sort_order, n).drop("rank")
    recommendations = materialize(
        top_candidates.join(links.select("src").distinct(), "src")
    )
    with_fallbacks = top_n_per_group(
        recommendations.union(
            _get_popularity_fallbacks(links, ranking, recommendations, n)
        ),
        ["src"],
        sort_order,
        n,
    )
    return graph.with_ids(with_fallbacks, "src", "dst").toDF(
        "artist_id", "rank", "recommended_id", "score"
    )
