"""Streaming jobs that maintain the latest track popularity and rising artists tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tunelake.plans.readings import get_latest_readings, is_valid_snapshot
from tunelake.sinks.lake import Lake
from tunelake.sinks.tables import DELETED_COLUMN, UpsertTable
from tunelake.streaming.feeds import Feed, start_stateful_stream


def latest_popularity(lake: Lake) -> UpsertTable:
    """Return the table holding each track's latest popularity."""
    return lake.upsert_table("latest_popularity", ["track_id"])


def start_latest_popularity(
    track_pulls: Feed,
    lake: Lake,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert changes into `latest_popularity`. Late rows are always accepted, and the state is one row per track."""
    updates = get_latest_readings(track_pulls.split_stream()).withColumnRenamed(
        "id", "track_id"
    )
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _: latest_popularity(lake).upsert(batch_df)
    )
    return start_stateful_stream(
        writer, lake, "latest_popularity", interval, state_partitions
    )


def rising_artists(lake: Lake) -> UpsertTable:
    """Return the table of large month-over-month popularity gains, keyed by artist and month."""
    return lake.upsert_table("rising_artists", ["artist_id", "snapshot_month"])


def _compute_trending_updates(snapshots: DataFrame, min_gain: int) -> DataFrame:
    """Compute upserts and deletes for `rising_artists`.

    Each snapshot contributes to its own month, and serves as the previous-month baseline for the next.
    """
    popularity = col("popularity")
    is_current_month = col("months_on") == 0
    version = struct("landed_at", popularity)
    current_popularity, previous_popularity = (
        F.max(when(condition, version))["popularity"]
        for condition in (is_current_month, ~is_current_month)
    )
    # If no pair of snapshots reaches `min_gain`, the key was never written and needs no tombstone.
    max_possible_gain = F.max(when(is_current_month, popularity)) - F.min(
        when(~is_current_month, popularity)
    )
    return (
        snapshots.withColumn("months_on", explode(lit([0, 1])))
        .groupBy(
            col("id").alias("artist_id"),
            add_months("snapshot_month", "months_on").alias("snapshot_month"),
        )
        .agg(
            current_popularity.alias("popularity"),
            (current_popularity - previous_popularity).alias("delta"),
            max_possible_gain.alias("best_gain"),
        )
        .filter(col("best_gain") >= min_gain)
        .withColumn(DELETED_COLUMN, col("delta") < min_gain)
        .drop("best_gain")
    )


def start_rising_artists(
    artist_pulls: Feed,
    lake: Lake,
    interval: str | None = None,
    min_gain: int = 5,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain `rising_artists`. A new snapshot can insert, update or delete the rows for its month and the next."""
    updates = _compute_trending_updates(
        artist_pulls.split_stream().filter(is_valid_snapshot()), min_gain
    )
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _: rising_artists(lake).upsert(batch_df)
    )
    return start_stateful_stream(
        writer, lake, "rising_artists", interval, state_partitions
    )
