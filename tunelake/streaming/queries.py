"""Queries that run a streaming job over a data directory into a new lake until caught up, then return its output.

These runs process only the existing input, so their state partition count is sized to it.
"""

from pyspark.sql import DataFrame, SparkSession

from tunelake.sinks.lake import Lake
from tunelake.sources.tables import read_table
from tunelake.streaming import archives, credits, pairing, popularity, totals
from tunelake.streaming.feeds import Feed


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they arrive, and return the status of each path's current download.

    A later download supersedes an earlier one regardless of arrival order, even if the later one is rejected. Row
    counts are computed from the stored records.
    """
    lake = Lake.fresh(spark)
    archives.start_archive_ingest(
        Feed.of_table(spark, data_dir, "catalog_archives"), lake
    ).awaitTermination()
    return archives.get_ingest_status(lake)


def stream_latest_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each track's latest popularity.

    A correction replaces its month's value, but a late row for an older month never overwrites a newer month's value.
    """
    lake = Lake.fresh(spark)
    track_feed = Feed.of_table(spark, data_dir, "track_snapshots")
    popularity.start_latest_popularity(
        track_feed, lake, state_partitions=track_feed.state_width()
    ).awaitTermination()
    return popularity.latest_popularity(lake).read()


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the table of artists who gained at least five popularity points in a month.

    Late rows and corrections are applied whenever they arrive, so existing rows can be updated or deleted.
    """
    lake = Lake.fresh(spark)
    artist_feed = Feed.of_table(spark, data_dir, "artist_snapshots")
    popularity.start_rising_artists(
        artist_feed, lake, state_partitions=artist_feed.state_width()
    ).awaitTermination()
    return popularity.rising_artists(lake).read()


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the totals for each snapshot month, counting late rows separately.

    A month closes 30 days after it ends, and rows that land from then on are late. Exact duplicates count once.
    """
    lake = Lake.fresh(spark)
    track_feed = Feed.of_table(spark, data_dir, "track_snapshots")
    totals.start_monthly_totals(
        track_feed, lake, state_partitions=track_feed.state_width()
    ).awaitTermination()
    return totals.monthly_totals(lake)


def stream_credit_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming track snapshots to the artist table.

    Each incoming row is exploded into its credits, as in the wide table. Duplicates and corrections are appended like
    any other row.
    """
    lake = Lake.fresh(spark)
    track_feed = Feed.of_table(spark, data_dir, "track_snapshots")
    credits.start_credit_enrichment(
        track_feed, read_table(spark, data_dir, "artists"), lake
    ).awaitTermination()
    return credits.enriched_credits(lake)


def stream_track_artist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the track and artist feeds, matching snapshots that landed within 72 hours of each other.

    A track snapshot matches the same-month snapshots of its credited artists. Exact duplicates count once; a
    correction within the window produces an additional pair.
    """
    lake = Lake.fresh(spark)
    feeds = [
        Feed.of_table(spark, data_dir, table_name)
        for table_name in ("track_snapshots", "artist_snapshots")
    ]
    pairing.start_pull_pairing(*feeds, lake).awaitTermination()
    return pairing.pull_pairs(lake)
