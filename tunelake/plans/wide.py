"""The denormalized wide table: every track row joined to the artist rows it credits.

The grain is one row per credit, so track values repeat for each artist and artist values for each track. Rows are
not deduplicated and ids must match exactly; credits for unknown artists are dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tunelake.functions.lists import id_tokens
from tunelake.operators.joins import lookup_join
from tunelake.operators.reshape import prefix_columns
from tunelake.schemas import WIDE

# Columns present in both the track and artist schemas.
_SHARED_COLUMNS = ("id", "name", "popularity")


def prefix_track_columns(tracks: DataFrame) -> DataFrame:
    """Rename the shared columns to `track_id`, `track_name` and `track_popularity`."""
    return prefix_columns(tracks, "track_", _SHARED_COLUMNS)


def prefix_artist_columns(artists: DataFrame) -> DataFrame:
    """Rename the shared columns to `artist_id`, `artist_name` and `artist_popularity`."""
    return prefix_columns(artists, "artist_", _SHARED_COLUMNS)


def drop_list_columns(tracks: DataFrame) -> DataFrame:
    """Drop the artist name and artist id list columns."""
    return tracks.drop("artists", "id_artists")


def flatten_credits(tracks: DataFrame, output_column: str = "artist_id") -> DataFrame:
    """Prefix the track columns and explode `id_artists` into a trailing `output_column`. Null lists yield no rows."""
    return drop_list_columns(
        prefix_track_columns(tracks).withColumn(
            output_column, explode(id_tokens("id_artists"))
        )
    )


def fill_followers(df: DataFrame) -> DataFrame:
    """Replace null and NaN `followers` with 0."""
    return df.fillna({"followers": 0.0})


def join_credits(
    tracks: DataFrame, artists: DataFrame, join: Callable[..., DataFrame] = lookup_join
) -> DataFrame:
    """Join each credit to every artist row with that id, returning the track columns and then the artist columns."""
    joined_df = join(
        flatten_credits(tracks),
        prefix_artist_columns(artists),
        ["artist_id"],
        spread_by="track_id",
    )
    return joined_df.select(*WIDE.names)


def wide_table(
    tracks: DataFrame, artists: DataFrame, join: Callable[..., DataFrame] = lookup_join
) -> DataFrame:
    """Build the 23-column wide table, with missing followers set to 0. Pass `screened_join` for a subset of artists."""
    return join_credits(tracks, fill_followers(artists), join)


def filter_by_artist_popularity(
    wide_df: DataFrame, min_popularity: int, max_popularity: int
) -> DataFrame:
    """Filter credits to an inclusive artist popularity range. Benefits from data skipping on the clustered table."""
    return wide_df.filter(
        col("artist_popularity").between(min_popularity, max_popularity)
    )
