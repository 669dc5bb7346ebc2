"""Model evaluation on held-out tracks. Each evaluator returns one row with a metric and its naive baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Probabilities are ranked within this many bins and then across bins, so no window partition holds all of them.
_PROBABILITY_STEPS = 10_000


def _build_metric_columns(
    model: str, metric: str, test_count: Column, value: Column, baseline: Column
) -> list[Column]:
    return [
        lit(model).alias("model"),
        lit(metric).alias("metric"),
        coalesce(test_count, lit(0)).alias("held_out_tracks"),
        value.alias("value"),
        baseline.alias("baseline"),
    ]


def evaluate_popularity_model(scored_df: DataFrame) -> DataFrame:
    """Compute the RMSE of `predicted_popularity`, along with that of a baseline that predicts the training mean."""
    actual = when(col("held_out"), col("popularity"))
    training_mean = avg(when(~col("held_out"), col("popularity")))
    rmse = sqrt(avg((col("predicted_popularity") - actual) ** 2))
    baseline_rmse = sqrt(var_pop(actual) + (avg(actual) - training_mean) ** 2)
    return scored_df.agg(
        *_build_metric_columns("popularity", "rmse", count(actual), rmse, baseline_rmse)
    )


def evaluate_hit_model(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC of `hit_probability`: the probability that a hit is ranked above a non-hit."""
    positives = col("hits")
    negatives = col("misses")
    bin_id = floor(col("hit_probability") * _PROBABILITY_STEPS).alias("step")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("step").orderBy("hit_probability"))
        - negatives / 2
    )
    bins_df = (
        scored_df.filter("held_out")
        .groupBy(bin_id, "hit_probability")
        .agg(count_if("is_hit").alias("hits"), count_if(~col("is_hit")).alias("misses"))
        .withColumn("wins", positives * negatives_below)
        .groupBy("step")
        .agg(*[F.sum(name).alias(name) for name in ("hits", "misses", "wins")])
    )
    ranked_df = bins_df.withColumn(
        "below",
        (F.sum(negatives).over(Window.orderBy("step")) - negatives).cast("double"),
    )
    auc = try_divide(
        F.sum(col("wins") + positives * col("below")),
        F.sum(positives).cast("double") * F.sum(negatives),
    )
    return ranked_df.agg(
        *_build_metric_columns(
            "hit", "roc_auc", F.sum(positives + negatives), auc, lit(0.5)
        )
    )
