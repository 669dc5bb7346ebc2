"""K-means clustering, PCA and nearest-neighbour search on the audio features of tracks."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, sqrt

from tunelake.functions.missing import finite
from tunelake.functions.vectors import dot, elements, total
from tunelake.operators.nearest import nearest_neighbours
from tunelake.plans.catalog import deduplicate_tracks
from tunelake.runtime.scratch import materialize, stores_result
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import (
    AUDIO_FEATURES,
    FLOAT,
    INTEGER,
    TEXT,
    UNIT_FEATURES,
    build_schema,
)
from tunelake.sinks.datasets import empty_dataframe
from tunelake.sinks.lake import Lake

SOUND_CLUSTER_MODEL = "sound_cluster_model"
SOUND_MAP = "sound_map"

_MIN_TRACKS_FOR_PCA = 10
_CLUSTERS_SCHEMA = build_schema(track_id=TEXT, cluster_id=INTEGER, distance=FLOAT)
_LOADINGS_SCHEMA = build_schema(
    component=INTEGER, feature=TEXT, loading=FLOAT, explained_share=FLOAT
)


def _select_complete_tracks(tracks: DataFrame, features: Sequence[str]) -> DataFrame:
    return (
        deduplicate_tracks(tracks)
        .select("track_id", *[finite(name).alias(name) for name in features])
        .dropna()
    )


def _build_audio_vectors(tracks: DataFrame) -> DataFrame:
    """Assemble the nine audio features into a vector, dropping tracks that are missing any of them."""
    audio_vector = array_to_vector(array(*AUDIO_FEATURES))
    return _select_complete_tracks(tracks, AUDIO_FEATURES).select(
        "track_id", audio_vector.alias("sound")
    )


def _fit_scaler(audio_vectors: DataFrame) -> StandardScalerModel:
    return StandardScaler(inputCol="sound", outputCol="features", withMean=True).fit(
        audio_vectors
    )


@stores_result
def cluster_sounds(
    tracks: DataFrame, lake: Lake, k: int = 8, restarts: int = 3
) -> DataFrame:
    """Group the tracks into `k` clusters by audio features, with each track's distance from its cluster centroid.

    The scaler and the best of `restarts` k-means models are saved for `assign_sound_clusters`.
    """
    audio_vectors = materialize(_build_audio_vectors(tracks))
    if audio_vectors.isEmpty():
        return empty_dataframe(lake.spark, _CLUSTERS_SCHEMA)
    scaler = _fit_scaler(audio_vectors)
    estimators = [
        KMeans(k=k, seed=seed, initSteps=3, maxIter=40, tol=0.02)
        for seed in range(restarts)
    ]
    runs = run_concurrently(
        lake.spark,
        *[
            partial(estimator.fit, scaler.transform(audio_vectors))
            for estimator in estimators
        ],
    )
    model = PipelineModel(
        [
            scaler,
            min(
                runs,
                key=lambda run: (-len(run.clusterCenters()), run.summary.trainingCost),
            ),
        ]
    )
    model.write().overwrite().save(lake.path(SOUND_CLUSTER_MODEL))

    assignments = model.transform(audio_vectors).select(
        "track_id",
        col("prediction").cast("long").alias("cluster_id"),
        vector_to_array(col("features")).alias("point"),
    )
    point, centroid = (
        elements(name, len(AUDIO_FEATURES)) for name in ("point", "mean")
    )
    centroids = assignments.groupBy("cluster_id").agg(
        array(*map(avg, point)).alias("mean")
    )
    distance = sqrt(total((value - mean) ** 2 for value, mean in zip(point, centroid)))
    with_centroids = assignments.join(broadcast(centroids), "cluster_id")
    return with_centroids.select("track_id", "cluster_id", distance.alias("distance"))


def assign_sound_clusters(tracks: DataFrame, lake: Lake) -> DataFrame:
    """Assign new tracks to the nearest cluster of the saved model."""
    assignments = PipelineModel.load(lake.path(SOUND_CLUSTER_MODEL)).transform(
        _build_audio_vectors(tracks)
    )
    return assignments.select(
        "track_id", col("prediction").cast("long").alias("cluster_id")
    )


@stores_result
def map_sounds(tracks: DataFrame, lake: Lake, axes: int = 3) -> DataFrame:
    """Publish each track's coordinates on the first principal components as `sound_map`, and return their loadings."""
    audio_vectors = materialize(_build_audio_vectors(tracks))
    if audio_vectors.count() < _MIN_TRACKS_FOR_PCA:
        return empty_dataframe(lake.spark, _LOADINGS_SCHEMA)
    standardized = _fit_scaler(audio_vectors).transform(audio_vectors)
    pca_model = PCA(k=axes, inputCol="features").fit(standardized)
    # A component's sign is arbitrary; making its largest-magnitude entry positive keeps it stable between runs.
    components = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in pca_model.pc.toArray().T
    ]

    point = elements(vector_to_array(col("features")), len(AUDIO_FEATURES))
    coordinates = [
        dot(point, vector).alias(f"component_{number}")
        for number, vector in enumerate(components, start=1)
    ]
    lake.dataset(SOUND_MAP).publish(standardized.select("track_id", *coordinates))
    loadings = [
        (number, feature, float(loading), float(variance_ratio))
        for number, (vector, variance_ratio) in enumerate(
            zip(components, pca_model.explainedVariance), start=1
        )
        for feature, loading in zip(AUDIO_FEATURES, vector)
    ]
    return lake.spark.createDataFrame(loadings, _LOADINGS_SCHEMA)


@stores_result
def similar_tracks(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Find each track's `k` nearest neighbours, excluding itself, by the seven audio features in the range [0, 1]."""
    points = _select_complete_tracks(tracks, UNIT_FEATURES).withColumnRenamed(
        "track_id", "id"
    )
    return nearest_neighbours(points, UNIT_FEATURES, k).toDF(
        "track_id", "rank", "similar_track_id", "distance"
    )
