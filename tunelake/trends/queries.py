"""Trend report queries over the tables in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.history import join_monthly_popularity
from tunelake.sinks.lake import Lake
from tunelake.sources.tables import read_table, read_tables
from tunelake.trends import artists, rankings, tracks, volumes

REPORT_DATES = (
    datetime.date(2023, 1, 5),
    datetime.date(2023, 7, 5),
    datetime.date(2024, 1, 5),
)


def period_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular tracks for each month and year.

    Yearly popularity is the mean of the track's readings in that year. `grain` is 'month' or 'year', and `period` is
    the first day of the period.
    """
    return rankings.rank_top_by_period(
        read_table(spark, data_dir, "track_snapshots")
    ).withColumnRenamed("id", "track_id")


def period_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular artists for each month and year.

    Yearly popularity is the mean of the artist's readings in that year. `grain` is 'month' or 'year', and `period` is
    the first day of the period.
    """
    return rankings.rank_top_by_period(
        read_table(spark, data_dir, "artist_snapshots")
    ).withColumnRenamed("id", "artist_id")


def trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tracks with the largest popularity gain in each month.

    `delta` is the change since the previous calendar month. Tracks need a reading in both months to be ranked.
    """
    return rankings.top_risers(
        read_table(spark, data_dir, "track_snapshots")
    ).withColumnRenamed("id", "track_id")


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten artists with the largest popularity gain in each month.

    `delta` is the change since the previous calendar month. Artists need a reading in both months to be ranked.
    """
    return rankings.top_risers(
        read_table(spark, data_dir, "artist_snapshots")
    ).withColumnRenamed("id", "artist_id")


def trending_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genres whose artists gained the most popularity in each month.

    Genres are ranked by the mean month-over-month change of their artists. A genre needs at least three artists with
    a non-null change, so that a single artist isn't reported as a trend.
    """
    return rankings.rank_trending_genres(
        *read_tables(spark, data_dir, "artist_snapshots", "artists")
    )


def chart_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly top 100 tracks with rank movements, re-entries and best ranks.

    `movement` is 'up', 'down' or 'same' relative to the previous calendar month, 're-entry' after an absence, and
    'new' otherwise.
    """
    return rankings.compute_chart_movements(
        read_table(spark, data_dir, "track_snapshots")
    ).withColumnRenamed("id", "track_id")


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's runs of consecutive months in the top 100.

    Each row is one run, with its first and last month, length and best rank. A run ends when the artist drops off the
    chart or has no reading for a month.
    """
    return rankings.compute_chart_runs(
        read_table(spark, data_dir, "artist_snapshots")
    ).withColumnRenamed("id", "artist_id")


def popularity_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled, smoothed monthly popularity series for each track.

    Missing months are forward-filled, and `months_stale` is the age of the reading used. `moving_avg` is a three-month
    moving average.
    """
    return tracks.forward_fill_series(read_table(spark, data_dir, "track_snapshots"))


def breakout_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose popularity spikes above their recent baseline.

    A reading qualifies if it is at least 15 points above the track's mean over the previous six months. At least
    three of those months must have a reading.
    """
    return tracks.detect_breakouts(read_table(spark, data_dir, "track_snapshots"))


def track_popularity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's point-in-time popularity on three past report dates, with its corrected value.

    Use this to audit past reports. `known_popularity` is the latest value that arrived before the report date;
    `final_popularity` is the current value for the same month.
    """
    return tracks.get_popularity_as_of(
        read_table(spark, data_dir, "track_snapshots"), REPORT_DATES
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that were added, removed or recredited in each snapshot.

    A track is 'recredited' if its set of artist ids has changed. `ids_added` and `ids_removed` count the difference.
    """
    return tracks.diff_snapshots(read_table(spark, data_dir, "track_snapshots"))


def release_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity over the first year after release, by release quarter.

    Reports the count, mean and exact median of the readings at each age from 0 to 12 months. Tracks whose release
    date has no month are excluded.
    """
    return tracks.compute_release_decay_curve(
        *read_tables(spark, data_dir, "tracks", "track_snapshots")
    )


def artist_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's month-over-month and year-over-year follower growth.

    A gain requires a follower count from exactly one or twelve months earlier. Unlike in the wide table, missing
    counts aren't treated as 0.
    """
    return artists.compute_follower_growth(
        read_table(spark, data_dir, "artist_snapshots")
    )


def artist_catalog_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly popularity and trend of each artist's catalog.

    A track is attributed to the artists it credits in that month. Its change is relative to its own reading in the
    previous month.
    """
    return artists.compute_catalog_momentum(
        read_table(spark, data_dir, "track_snapshots")
    )


def monthly_catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total tracks, artists and followers for each month.

    Applies the dashboard's definitions to each month's readings: only tracks with a known artist and artists with a
    credit are counted.
    """
    snapshot_dfs = read_tables(spark, data_dir, "track_snapshots", "artist_snapshots")
    return volumes.compute_monthly_catalog_totals(
        join_monthly_popularity(*snapshot_dfs)
    )


def approx_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tracks and artists per month, per year and overall from stored monthly sketches.

    Sketches are mergeable, so an id that appears in several months is counted once per year. Row counts are exact.
    """
    snapshots = read_table(spark, data_dir, "track_snapshots")
    return volumes.estimate_period_totals(
        volumes.upsert_monthly_summaries(snapshots, Lake.fresh(spark))
    )


def heavy_hitter_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists that account for at least 0.5% of a snapshot's credits.

    These are the keys that would skew a join. All delivered rows are counted, including duplicates.
    """
    return volumes.find_heavy_hitters(read_table(spark, data_dir, "track_snapshots"))
