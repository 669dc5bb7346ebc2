"""Jobs that periodically train the popularity models and score each new load with the saved models."""

import logging

from pyspark.sql import DataFrame

from tunelake.models import popularity
from tunelake.models.evaluation import evaluate_hit_model, evaluate_popularity_model
from tunelake.models.training import Predictor
from tunelake.runtime.scratch import scratch_scope
from tunelake.runtime.session import run_concurrently
from tunelake.sinks.lake import Lake

log = logging.getLogger(__name__)

MODEL_ACCURACY = "model_accuracy"
TRACK_SCORES = "track_scores"


@scratch_scope()
def train_models(
    tracks: DataFrame, artists: DataFrame, lake: Lake, name: str = MODEL_ACCURACY
) -> DataFrame:
    """Train and save the popularity and hit models, and overwrite the table of their held-out accuracy metrics."""
    popularity_metrics, hit_metrics = run_concurrently(
        lake.spark,
        lambda: evaluate_popularity_model(
            popularity.learn_expected_popularity(tracks, artists, lake)
        ),
        lambda: evaluate_hit_model(popularity.learn_hit_probabilities(tracks, lake)),
    )
    log.info(
        "saved %s and %s",
        lake.path(popularity.POPULARITY_MODEL),
        lake.path(popularity.HIT_MODEL),
    )
    return lake.table(name).replace(popularity_metrics.union(hit_metrics))


@scratch_scope()
def score_tracks(
    tracks: DataFrame, artists: DataFrame, lake: Lake, name: str = TRACK_SCORES
) -> DataFrame:
    """Overwrite the table of each track's predicted popularity and hit probability, using the saved models."""
    popularity_model = Predictor.load(lake, popularity.POPULARITY_MODEL)
    hit_model = Predictor.load(lake, popularity.HIT_MODEL)
    popularity_scores, hit_scores = run_concurrently(
        lake.spark,
        lambda: popularity.predict_popularity(
            popularity_model, popularity.build_popularity_examples(tracks, artists)
        ),
        lambda: popularity.predict_hit_probability(
            hit_model, popularity.build_hit_examples(tracks)
        ),
    )
    scores = popularity_scores.join(
        hit_scores.select("track_id", "hit_probability"), "track_id"
    ).drop("held_out")
    return lake.table(name).replace(scores)
