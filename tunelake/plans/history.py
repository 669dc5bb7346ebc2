"""Historical counterpart of the wide table: credits with monthly track and artist popularity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from tunelake.functions.missing import nan_to_null
from tunelake.operators.joins import lookup_join
from tunelake.plans.readings import get_reading_series
from tunelake.plans.wide import fill_followers, flatten_credits, prefix_artist_columns
from tunelake.schemas import HISTORY


def _build_credit_series(track_snapshots: DataFrame) -> DataFrame:
    """Return one row per credit, with parallel `months` and `popularities` arrays for that track and artist list."""
    series_df = (
        get_reading_series(track_snapshots, "id_artists")
        .groupBy("id", "id_artists")
        .agg(collect_list(struct("snapshot_month", "popularity")).alias("readings"))
    )
    array_columns = {
        "months": col("readings.snapshot_month"),
        "popularities": col("readings.popularity"),
    }
    return flatten_credits(series_df.withColumns(array_columns).drop("readings"))


def _build_artist_series(artist_snapshots: DataFrame) -> DataFrame:
    """Return one row per artist, with a `by_month` map from month to reading."""
    dated_df = artist_snapshots.filter(col("snapshot_month").isNotNull())
    readings_df = fill_followers(
        prefix_artist_columns(
            get_reading_series(dated_df, nan_to_null("followers").alias("followers"))
        )
    )
    map_entry = struct("snapshot_month", struct("followers", "artist_popularity"))
    return readings_df.groupBy("artist_id").agg(
        map_from_entries(collect_list(map_entry)).alias("by_month")
    )


def join_monthly_popularity(
    track_snapshots: DataFrame, artist_snapshots: DataFrame
) -> DataFrame:
    """Join each credit in a track's monthly reading to the artist's reading for the same month.

    Ids account for most of the row size, so readings are collected into series and joined once for all months. Each
    series has one entry per month, even for hot keys in the feed.
    """
    joined_df = lookup_join(
        _build_credit_series(track_snapshots),
        _build_artist_series(artist_snapshots),
        ["artist_id"],
        spread_by="track_id",
        keys_like=flatten_credits(track_snapshots),
    )
    artist_readings = transform(
        "months", lambda month: try_element_at("by_month", month)
    )
    monthly_rows = inline(arrays_zip("months", "popularities", artist_readings))
    credits_df = joined_df.select(
        "track_id",
        "artist_id",
        monthly_rows.alias("snapshot_month", "track_popularity", "artist"),
    )
    return (
        credits_df.filter(col("artist").isNotNull())
        .select("*", "artist.*")
        .select(*HISTORY.names)
    )
