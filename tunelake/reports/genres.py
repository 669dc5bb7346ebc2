"""Genre reports. Genres are an artist attribute; a track inherits the genres of its credited artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, size, sort_array, try_divide

from tunelake.functions.lists import listed_genres
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import top_n_per_group
from tunelake.operators.reshape import explode_pairs
from tunelake.plans.catalog import (
    chart_order,
    explode_genres,
    explode_artist_ids,
    deduplicate_artists,
    deduplicate_tracks,
)
from tunelake.plans.wide import fill_followers
from tunelake.runtime.scratch import materialize, materialize_unless_small


def genre_popularity(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Aggregate artist, follower and track statistics by genre, counting each track at most once per genre."""
    profiles = fill_followers(deduplicate_artists(artists))
    artist_stats = (
        explode_genres(profiles)
        .groupBy("genre")
        .agg(
            count("*").alias("artist_count"),
            F.sum("followers").alias("total_followers"),
            avg("artist_popularity").alias("avg_artist_popularity"),
        )
    )
    # Tracks with the same `id_artists` string have the same genres, so pre-aggregate before exploding the lists.
    artist_list_stats = (
        deduplicate_tracks(tracks)
        .groupBy("id_artists")
        .agg(
            count("*").alias("tracks"),
            count("track_popularity").alias("rated"),
            F.sum("track_popularity").alias("points"),
        )
    )
    credits = lookup_join(
        explode_artist_ids(artist_list_stats),
        profiles.select("artist_id", "genres"),
        ["artist_id"],
        spread_by="id_artists",
        keys_like=explode_artist_ids(tracks),
    )
    track_stats = (
        explode_genres(credits)
        .select("genre", *artist_list_stats.columns)
        .distinct()
        .groupBy("genre")
        .agg(
            F.sum("tracks").alias("track_count"),
            try_divide(F.sum("points"), F.sum("rated")).alias("avg_track_popularity"),
        )
    )
    return artist_stats.join(track_stats, "genre", "left").fillna({"track_count": 0})


def top_artists_per_genre(artists: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most popular artists per genre."""
    artist_genres = explode_genres(deduplicate_artists(artists)).select(
        "genre", "artist_id", "artist_name", "artist_popularity"
    )
    return top_n_per_group(artist_genres, ["genre"], chart_order("artist"), n)


def genre_cooccurrence(artists: DataFrame, min_artists: int = 2) -> DataFrame:
    """Return genre pairs shared by at least `min_artists` artists, with their Jaccard similarity and lift.

    Artists are pre-aggregated by genre set, so each distinct set is exploded into pairs only once.
    """
    genre_sets = (
        deduplicate_artists(artists)
        .groupBy(sort_array(listed_genres("genres")).alias("genres"))
        .count()
    )
    genre_sets = materialize(genre_sets).filter(size("genres") > 0)
    num_artists_with_genre = genre_sets.agg(F.sum("count")).first()[0] or 0
    genre_sizes = materialize_unless_small(
        genre_sets.select(explode("genres").alias("genre"), "count")
        .groupBy("genre")
        .sum("count")
    )
    pairs = materialize_unless_small(
        explode_pairs(genre_sets, "genres", "genre_a", "genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("artist_count"))
        .filter(col("artist_count") >= min_artists)
    )
    with_sizes = lookup_join(
        pairs, genre_sizes.toDF("genre_a", "size_a"), ["genre_a"], spread_by="genre_b"
    )
    with_sizes = lookup_join(
        with_sizes,
        genre_sizes.toDF("genre_b", "size_b"),
        ["genre_b"],
        spread_by="genre_a",
        keys_like=pairs,
    )
    overlap, size_a, size_b = (
        col(name).cast("double") for name in ("artist_count", "size_a", "size_b")
    )
    return with_sizes.select(
        "genre_a",
        "genre_b",
        "artist_count",
        (overlap / (size_a + size_b - overlap)).alias("jaccard"),
        (overlap * num_artists_with_genre / (size_a * size_b)).alias("lift"),
    )
