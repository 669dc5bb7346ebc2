"""Track popularity models: a regression on track and artist features, and a hit classifier on track features only.

Both are linear models over nonlinear feature expansions. They train on the full training set, in a number of passes
that doesn't grow with the row count.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, instr, lit, log1p, min_by, when

from tunelake.functions.missing import clip, finite
from tunelake.models.features import curves, flag, is_held_out, scaled, track_inputs
from tunelake.models.training import L2_REG_PARAM, Predictor, build_examples
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import top_n_per_group
from tunelake.plans.catalog import (
    explode_artist_ids,
    deduplicate_artists,
    deduplicate_tracks,
)
from tunelake.runtime.scratch import stores_result
from tunelake.sinks.lake import Lake

HIT_POPULARITY_THRESHOLD = 50
POPULARITY_MODEL = "popularity_model"
HIT_MODEL = "hit_model"


def _aggregate_artist_features(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Aggregate the popularity and follower counts of the known artists in each distinct `id_artists`."""
    credits = explode_artist_ids(tracks.select("id_artists").distinct())
    profiles = deduplicate_artists(artists).select(
        "artist_id", "artist_popularity", "followers"
    )
    return (
        lookup_join(credits, profiles, ["artist_id"], spread_by="id_artists")
        .groupBy("id_artists")
        .agg(
            F.max("artist_popularity").alias("best_artist"),
            avg("artist_popularity").alias("mean_artist"),
            min_by("artist_popularity", instr("id_artists", col("artist_id"))).alias(
                "lead_artist"
            ),
            F.max(log1p(finite("followers"))).alias("log_followers"),
        )
    )


def build_popularity_examples(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Build one example per track from its own features and those of its known artists."""
    unique_tracks = deduplicate_tracks(tracks)
    artist_features = _aggregate_artist_features(tracks, artists)
    enriched = lookup_join(
        unique_tracks,
        artist_features,
        ["id_artists"],
        "left",
        spread_by="track_id",
        keys_like=tracks,
    )
    popularity_features = [
        scaled(name, 0, 100) for name in ("best_artist", "mean_artist", "lead_artist")
    ]
    inputs = concat(
        track_inputs(), curves(scaled("log_followers", 0, 20), *popularity_features)
    )
    held_out = is_held_out("track_id").alias("held_out")
    popularity = col("track_popularity").alias("popularity")
    return build_examples(enriched, inputs, "track_id", held_out, popularity)


def train_popularity_model(examples: DataFrame) -> Predictor:
    """Fit a linear regression on the labeled rows from `build_popularity_examples` that aren't held out."""
    train_df = examples.filter(~col("held_out") & col("popularity").isNotNull())
    return Predictor.fit(
        LinearRegression(labelCol="popularity", regParam=L2_REG_PARAM), train_df
    )


def predict_popularity(model: Predictor, examples: DataFrame) -> DataFrame:
    """Add each example's `predicted_popularity`, clipped to [0, 100]."""
    return model.apply(
        examples,
        "predicted_popularity",
        clip(col("prediction"), 0, 100),
        if_blank=lit(50.0),
    )


@stores_result
def learn_expected_popularity(
    tracks: DataFrame, artists: DataFrame, lake: Lake
) -> DataFrame:
    """Train the popularity model, save it to the lake, and score all tracks."""
    examples = build_popularity_examples(tracks, artists)
    model = train_popularity_model(examples)
    model.save(lake, POPULARITY_MODEL)
    return predict_popularity(model, examples)


def top_residuals(predictions: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` tracks 'above' and 'below' their predicted popularity, ranked by absolute residual (`gap`)."""
    residual = col("gap")
    residuals = predictions.withColumn(
        "gap", col("popularity") - col("predicted_popularity")
    ).filter(residual != 0)
    with_side = residuals.withColumn(
        "side", when(residual > 0, "above").otherwise("below")
    ).drop("held_out")
    return top_n_per_group(with_side, ["side"], [F.abs(residual).desc(), "track_id"], n)


def build_hit_examples(tracks: DataFrame) -> DataFrame:
    """Build one example per track from track features only."""
    is_hit = (col("track_popularity") >= HIT_POPULARITY_THRESHOLD).alias("is_hit")
    held_out = is_held_out("track_id").alias("held_out")
    return build_examples(
        deduplicate_tracks(tracks), track_inputs(), "track_id", held_out, is_hit
    )


def train_hit_model(examples: DataFrame) -> Predictor:
    """Fit a logistic regression on the labeled rows from `build_hit_examples` that aren't held out."""
    train_df = examples.filter(~col("held_out") & col("is_hit").isNotNull())
    estimator = LogisticRegression(family="binomial", regParam=L2_REG_PARAM, tol=1e-4)
    return Predictor.fit(estimator, train_df.withColumn("label", flag(col("is_hit"))))


def predict_hit_probability(model: Predictor, examples: DataFrame) -> DataFrame:
    """Add each example's `hit_probability`."""
    return model.apply(
        examples,
        "hit_probability",
        vector_to_array(col("probability"))[1],
        if_blank=lit(0.5),
    )


@stores_result
def learn_hit_probabilities(tracks: DataFrame, lake: Lake) -> DataFrame:
    """Train the hit model, save it to the lake, and score all tracks."""
    examples = build_hit_examples(tracks)
    model = train_hit_model(examples)
    model.save(lake, HIT_MODEL)
    return predict_hit_probability(model, examples)
