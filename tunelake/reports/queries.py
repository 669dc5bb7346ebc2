"""Query entry points that compute the catalog reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tunelake.functions.missing import null_to_zero
from tunelake.plans.catalog import run_per_dataset, deduplicate_artists
from tunelake.plans.wide import flatten_credits
from tunelake.reports import artists, charts, dashboard, genres, sound
from tunelake.sources.tables import read_table, read_tables


def _load_matched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.matched_tracks(*read_tables(spark, data_dir, "tracks", "artists"))


def _load_credited_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.credited_artists(
        *read_tables(spark, data_dir, "tracks", "artists")
    )


def catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's track, artist and follower totals in one row.

    Totals match the wide table: tracks with a known artist, and artists with at least one credit. Each artist's
    followers are counted once, regardless of track count.
    """
    return dashboard.catalog_totals(
        _load_matched_tracks(spark, data_dir), _load_credited_artists(spark, data_dir)
    )


def total_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks with a known artist."""
    return _load_matched_tracks(spark, data_dir).agg(count("*").alias("total_tracks"))


def total_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credited artists."""
    return _load_credited_artists(spark, data_dir).agg(
        count("*").alias("total_artists")
    )


def total_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the followers of all credited artists, counting each artist once."""
    return _load_credited_artists(spark, data_dir).agg(
        null_to_zero(F.sum("followers")).alias("total_followers")
    )


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular tracks.

    As on the dashboard, only tracks that credit a known artist are included, with one row per track.
    """
    return dashboard.top_tracks(_load_matched_tracks(spark, data_dir))


def top_artists_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most followed artists.

    Only artists credited on at least one track are included. Missing follower counts are treated as 0.
    """
    return dashboard.top_artists_by_followers(_load_credited_artists(spark, data_dir))


def top_artists_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular artists.

    Only artists credited on at least one track are included. Track count doesn't affect the ranking.
    """
    return dashboard.top_artists_by_popularity(_load_credited_artists(spark, data_dir))


def popularity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity share of each of the ten most popular artists.

    `share` is the artist's fraction of the top ten's total popularity, so the shares sum to 1.
    """
    return dashboard.popularity_distribution(
        _load_credited_artists(spark, data_dir)
    ).drop("rank", "followers")


def top_artists_by_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten artists with the highest mean track loudness.

    The mean is over the decibel values of an artist's distinct tracks. A single track is enough to qualify, so check
    `track_count` for the sample size.
    """
    credits = flatten_credits(read_table(spark, data_dir, "tracks"))
    return dashboard.top_artists_by_loudness(
        credits, deduplicate_artists(read_table(spark, data_dir, "artists"))
    )


def top_track_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's most popular track, ordered by artist id.

    Guest and lead credits are treated equally. In this report, ties are broken by highest track id.
    """
    return charts.top_track_per_artist(
        *read_tables(spark, data_dir, "tracks", "artists")
    ).orderBy("artist_id")


def top_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most popular recordings, deduplicating re-releases.

    Each recording appears under its most popular track id; `release_count` is its number of track ids.
    """
    return charts.top_recordings(read_table(spark, data_dir, "tracks"))


def top_tracks_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular tracks per release year.

    Any release date that starts with a year is accepted, regardless of precision. Other tracks are excluded.
    """
    return charts.top_tracks_by_release_year(read_table(spark, data_dir, "tracks"))


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks and artists in popularity bins of width 10.

    All ten bins are always returned for both datasets, each with its count, share and cumulative share. Popularity
    values outside 0-100 are excluded.
    """
    return run_per_dataset(
        charts.popularity_histogram, *read_tables(spark, data_dir, "tracks", "artists")
    )


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per artist.

    Each row has the artist's followers and popularity, track count, mean and median track popularity, and first and
    last release year. Artists without tracks are included.
    """
    return artists.artist_scorecard(*read_tables(spark, data_dir, "tracks", "artists"))


def lead_artist_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's solo, lead and guest credits.

    The first artist id on a track is the lead. Mean popularity is reported separately for solo and shared tracks. Ids
    don't need to exist in the artist table.
    """
    return artists.lead_artist_roles(read_table(spark, data_dir, "tracks"))


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of artists credited on the same track.

    Each pair appears once, lower id first, with its shared track count, mean popularity and top track.
    """
    return artists.collaboration_pairs(read_table(spark, data_dir, "tracks"))


def follower_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of followers across artist percentiles.

    Percentile 1 is the most followed 1% of all artists, including uncredited ones. `cumulative_share` shows how
    concentrated followers are among the top artists.
    """
    return artists.follower_concentration(read_table(spark, data_dir, "artists"))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate artist, follower and track statistics by genre.

    An artist is counted in each of its genres. A track is counted once per genre, even if several of its artists
    have that genre.
    """
    return genres.genre_popularity(*read_tables(spark, data_dir, "tracks", "artists"))


def top_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular artists per genre.

    Artists are ranked in each of their genres, even if they have no tracks. Genre names are not normalized.
    """
    return genres.top_artists_per_genre(read_table(spark, data_dir, "artists"))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of genres that co-occur on artists.

    A pair needs at least two artists in common. `jaccard` is the artists with both genres divided by those with
    either, and a `lift` above 1 means more overlap than expected by chance.
    """
    return genres.genre_cooccurrence(read_table(spark, data_dir, "artists"))


def audio_profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean audio features and popularity by release year, by decade and overall.

    `grain` is 'year', 'decade' or 'all', and `period` is the period's first year, or 0 for 'all'. Tracks with an
    unknown year are included only in the 'all' row.
    """
    return sound.audio_profile_rollup(read_table(spark, data_dir, "tracks"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between popularity, duration and the audio features.

    Each Pearson correlation is computed over the tracks that have both values. It is null if either column is
    constant.
    """
    return sound.feature_correlations(read_table(spark, data_dir, "tracks"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of popularity, duration and the audio features by release decade.

    The 5th, 25th, 50th, 75th and 95th percentiles are estimated over all rows, including duplicates. Unknown years
    are grouped under decade -1.
    """
    return sound.feature_quantiles(read_table(spark, data_dir, "tracks"))
