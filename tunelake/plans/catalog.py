"""Track and artist entities. The exports contain duplicate ids, so analyses deduplicate by id first."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, bitwise_not, col, desc, explode, lit, struct

from tunelake.functions.lists import (
    first_item,
    parse_sorted_ids,
    listed_genres,
    listed_ids,
    listed_names,
)
from tunelake.operators.aggregates import merge_by_id, union_by_name
from tunelake.plans.wide import (
    fill_followers,
    prefix_artist_columns,
    prefix_track_columns,
)


def deduplicate_tracks(tracks: DataFrame) -> DataFrame:
    """Return one row per track id with the maximum of each column, using the wide table's column names."""
    return prefix_track_columns(merge_by_id(tracks))


def deduplicate_artists(artists: DataFrame) -> DataFrame:
    """Return one row per artist id with the maximum of each column, using the wide table's column names."""
    return prefix_artist_columns(merge_by_id(artists))


def artist_followers(artists: DataFrame) -> DataFrame:
    """Return the maximum `followers` for each `artist_id`, treating missing counts as 0."""
    return deduplicate_artists(fill_followers(artists)).select("artist_id", "followers")


def explode_artist_ids(df: DataFrame) -> DataFrame:
    """Explode the distinct ids in `id_artists` into an `artist_id` column."""
    return df.withColumn("artist_id", explode(listed_ids("id_artists")))


def lead_credit() -> Column:
    """Return a struct of the first artist's `id` and credited `name`; each is null if its list has no items."""
    return struct(
        first_item(listed_ids("id_artists")).alias("id"),
        first_item(listed_names("artists")).alias("name"),
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode the distinct items in `genres` into a `genre` column."""
    return df.withColumn("genre", explode(listed_genres("genres")))


def distinct_lineups(tracks: DataFrame) -> DataFrame:
    """Return the distinct sets of artists credited together on a track row, as sorted `members` arrays."""
    return tracks.select(parse_sorted_ids("id_artists").alias("members")).distinct()


def union_datasets(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Union track and artist results, with a leading `dataset` column identifying each row's source."""
    datasets = {"tracks": tracks, "artists": artists}
    return union_by_name(
        df.select(lit(dataset).alias("dataset"), "*")
        for dataset, df in datasets.items()
    )


def run_per_dataset(
    report_fn: Callable[[DataFrame], DataFrame], tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Apply `report_fn` to the track and artist tables and union the results."""
    return union_datasets(report_fn(tracks), report_fn(artists))


def chart_order(entity: str) -> list[Column]:
    """Return the sort order: popularity descending (nulls last), then id ascending. `entity` is 'track' or 'artist'."""
    return [desc(f"{entity}_popularity"), asc(f"{entity}_id")]


def chart_sort_key() -> Column:
    """Return a struct ending in `track_id` whose ascending order matches `chart_order`, for use with `min`."""
    popularity = col("track_popularity")
    return struct(
        popularity.isNull().alias("unrated"),
        bitwise_not(popularity).alias("reversed"),
        "track_id",
    )
