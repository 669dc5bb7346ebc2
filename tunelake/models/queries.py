"""Entry points that train each model on a data directory and apply it to the same data."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.models import forecast, identity, popularity, recommender, sound
from tunelake.sinks.lake import Lake
from tunelake.sources.tables import read_table, read_tables


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's popularity from its audio features, age and artists.

    The model is trained without the `held_out` tracks, saved, and applied to all tracks, even with missing values.
    """
    return popularity.learn_expected_popularity(
        *read_tables(spark, data_dir, "tracks", "artists"), Lake.fresh(spark)
    )


def popularity_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 tracks furthest above their predicted popularity and the 100 furthest below it.

    These are the outliers that audio features, age and artists don't explain.
    """
    return popularity.top_residuals(popularity_regression(spark, data_dir))


def hit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's probability of being a hit from track features only.

    A hit has a popularity of 50 or more. No artist features are used, so tracks by new artists can be scored too. The
    model is trained without the `held_out` tracks and saved.
    """
    return popularity.learn_hit_probabilities(
        read_table(spark, data_dir, "tracks"), Lake.fresh(spark)
    )


def popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each track's popularity one month ahead, backtested on the latest month.

    The model is trained on earlier months only, so the forecast can be compared with `actual_popularity`, and both
    with `last_popularity`.
    """
    return forecast.forecast_popularity(read_table(spark, data_dir, "track_snapshots"))


def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of eight audio clusters.

    K-means runs on the nine standardized audio features, excluding tracks that are missing any of them. `distance` is
    the track's distance from its cluster centroid.
    """
    return sound.cluster_sounds(
        read_table(spark, data_dir, "tracks"), Lake.fresh(spark)
    )


def audio_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the nine audio features.

    Returns each component's loadings and explained variance ratio. Every track's coordinates are published as
    `sound_map`.
    """
    return sound.map_sounds(read_table(spark, data_dir, "tracks"), Lake.fresh(spark))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbours by audio features.

    The search is exact and uses Euclidean distance over the seven audio features in the range [0, 1]. Tracks missing
    any of them are excluded.
    """
    return sound.similar_tracks(read_table(spark, data_dir, "tracks"))
