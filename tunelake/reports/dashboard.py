"""The eight tiles of the popularity dashboard.

The wide table repeats tracks per artist and artists per track, so tiles are computed from deduplicated entities:
one row per track id or artist id, holding the maximum of each column. The entities can be derived from the stored
wide table, or directly from the raw tables without building it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, try_divide, when

from tunelake.functions.missing import nan_to_null, normalize_missing
from tunelake.operators.aggregates import merge_by_id, combine_totals, union_by_name
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import top_n
from tunelake.plans.catalog import chart_order
from tunelake.plans.wide import fill_followers, flatten_credits, prefix_artist_columns
from tunelake.runtime.scratch import materialize
from tunelake.runtime.session import run_concurrently

TILE_ROWS = 10


def tracks_from_wide(wide: DataFrame) -> DataFrame:
    """Deduplicate the wide table to one row per track."""
    return merge_by_id(
        wide.select("track_id", "track_name", "track_popularity"), "track_id"
    )


def artists_from_wide(wide: DataFrame) -> DataFrame:
    """Deduplicate the wide table to one row per artist."""
    return merge_by_id(
        wide.select("artist_id", "artist_name", "followers", "artist_popularity"),
        "artist_id",
    )


def matched_tracks(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return tracks that credit a known artist. Equivalent to `tracks_from_wide`, but uses the raw tables."""
    known_ids = prefix_artist_columns(artists).select("artist_id").distinct()
    return tracks_from_wide(
        lookup_join(
            flatten_credits(tracks),
            known_ids,
            ["artist_id"],
            "semi",
            spread_by="track_id",
        )
    )


def credited_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return artists credited on at least one track. Equivalent to `artists_from_wide`, but uses the raw tables."""
    credited_ids = flatten_credits(tracks).select("artist_id").distinct()
    return artists_from_wide(prefix_artist_columns(fill_followers(artists))).join(
        credited_ids, "artist_id"
    )


def catalog_totals(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Aggregate deduplicated tracks and artists into one row: `total_tracks`, `total_artists`, `total_followers`."""
    return combine_totals(
        tracks.agg(count("*").alias("total_tracks")),
        artists.agg(
            count("*").alias("total_artists"),
            F.sum("followers").alias("total_followers"),
        ),
    )


def top_tracks(tracks: DataFrame, n: int = TILE_ROWS) -> DataFrame:
    """Return the `n` most popular tracks."""
    return top_n(tracks, chart_order("track"), n)


def top_artists_by_followers(artists: DataFrame, n: int = TILE_ROWS) -> DataFrame:
    """Return the `n` most followed artists."""
    return top_n(artists, [desc("followers"), "artist_id"], n)


def top_artists_by_popularity(artists: DataFrame, n: int = TILE_ROWS) -> DataFrame:
    """Return the `n` most popular artists."""
    return top_n(artists, chart_order("artist"), n)


def popularity_distribution(artists: DataFrame, n: int = TILE_ROWS) -> DataFrame:
    """Return the `n` most popular artists, each with its `share` of their total popularity."""
    total_popularity = F.sum("artist_popularity").over(Window.partitionBy())
    return top_artists_by_popularity(artists, n).withColumn(
        "share", try_divide("artist_popularity", total_popularity)
    )


def _mean_loudness_per_artist(credits: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute `track_count` and `avg_loudness` over each artist's distinct tracks, plus the max of `extra_cols`."""
    max_exprs = [
        F.max(normalize_missing(credits.schema[name])).alias(name)
        for name in extra_cols
    ]
    loudness = when(col("track_id").isNotNull(), nan_to_null("loudness"))
    return (
        credits.groupBy("artist_id", "track_id")
        .agg(F.max(loudness).alias("loudness"), *max_exprs)
        .groupBy("artist_id")
        .agg(
            count("track_id").alias("track_count"),
            avg("loudness").alias("avg_loudness"),
            *max_exprs,
        )
    )


def _rank_by_loudness(artist_stats: DataFrame, n: int) -> DataFrame:
    return top_n(
        artist_stats.filter(col("track_count") > 0),
        [F.round("avg_loudness", 9).desc(), "artist_id"],
        n,
    )


def top_artists_by_loudness(
    credits: DataFrame, artists: DataFrame, n: int = TILE_ROWS
) -> DataFrame:
    """Return the `n` artists with the highest mean loudness (dB) over their distinct tracks.

    `credits` is the wide table or the flattened tracks. Means are rounded to nine decimals for ranking, so that
    floating-point summation order can't affect tie-breaking.
    """
    return _rank_by_loudness(
        artists.select("artist_id", "artist_name").join(
            _mean_loudness_per_artist(credits), "artist_id"
        ),
        n,
    )


def _build_tile_columns(tile_name: str, entity: str, value_col: str) -> list[Column]:
    return [
        lit(tile_name).alias("tile"),
        col("rank"),
        col(f"{entity}_id").alias("entity_id"),
        col(f"{entity}_name").alias("label"),
        col(value_col).cast("double").alias("value"),
    ]


def dashboard_tiles(wide: DataFrame, n: int = TILE_ROWS) -> DataFrame:
    """Return all eight tiles as at most 5n + 3 rows of (`tile`, `rank`, `entity_id`, `label`, `value`).

    The wide table is aggregated once by track and once by artist, each pass reading only the columns it needs.
    """
    artist_stats = _mean_loudness_per_artist(
        wide, "artist_name", "followers", "artist_popularity"
    )
    tracks, artists = run_concurrently(
        wide.sparkSession,
        lambda: materialize(tracks_from_wide(wide)),
        lambda: materialize(artist_stats),
    )
    totals = catalog_totals(tracks, artists).unpivot([], None, "tile", "value")
    return union_by_name(
        [
            top_tracks(tracks, n).select(
                _build_tile_columns("top_tracks", "track", "track_popularity")
            ),
            top_artists_by_followers(artists, n).select(
                _build_tile_columns("top_artists_by_followers", "artist", "followers")
            ),
            top_artists_by_popularity(artists, n).select(
                _build_tile_columns(
                    "top_artists_by_popularity", "artist", "artist_popularity"
                )
            ),
            popularity_distribution(artists, n).select(
                _build_tile_columns("popularity_distribution", "artist", "share")
            ),
            _rank_by_loudness(artists, n).select(
                _build_tile_columns("top_artists_by_loudness", "artist", "avg_loudness")
            ),
            totals.withColumn("rank", lit(1)),
        ]
    )
