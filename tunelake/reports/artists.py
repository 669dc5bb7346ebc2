"""Artist reports: catalog statistics, credit roles, collaborations and follower concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    desc,
    lit,
    median,
    posexplode,
    size,
    try_divide,
    when,
)

from tunelake.functions.dates import release_year
from tunelake.functions.lists import parse_sorted_ids, listed_ids
from tunelake.operators.ranking import with_global_row_number
from tunelake.operators.reshape import explode_pairs, with_column_evaluated_once
from tunelake.plans.catalog import (
    artist_followers,
    chart_sort_key,
    explode_artist_ids,
    deduplicate_artists,
    deduplicate_tracks,
)
from tunelake.plans.wide import fill_followers


def artist_scorecard(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return followers, popularity, track statistics and release year range per artist, including uncredited ones."""
    # Spark's exact median stores a count per distinct value, so its state per artist is bounded by the 0-100 scale.
    track_stats = (
        explode_artist_ids(
            deduplicate_tracks(tracks).withColumn("year", release_year("release_date"))
        )
        .groupBy("artist_id")
        .agg(
            count("*").alias("track_count"),
            avg("track_popularity").alias("avg_track_popularity"),
            median("track_popularity").alias("median_track_popularity"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    profiles = deduplicate_artists(artists).select(
        "artist_id", "artist_name", "artist_popularity", "followers"
    )
    return (
        fill_followers(profiles)
        .join(track_stats, "artist_id", "left")
        .fillna({"track_count": 0})
    )


def lead_artist_roles(tracks: DataFrame) -> DataFrame:
    """Count solo, lead and guest tracks per credited artist id, with mean popularity for solo and shared tracks."""
    with_artist_ids = with_column_evaluated_once(
        deduplicate_tracks(tracks), "ids", listed_ids("id_artists")
    )
    credits = with_artist_ids.select(
        "track_popularity",
        (size("ids") == 1).alias("solo"),
        posexplode("ids").alias("place", "artist_id"),
    )
    is_solo = col("solo")
    popularity = col("track_popularity")
    return credits.groupBy("artist_id").agg(
        count_if(is_solo).alias("solo_tracks"),
        count_if(~is_solo & (col("place") == 0)).alias("lead_tracks"),
        count_if(col("place") > 0).alias("guest_tracks"),
        avg(when(is_solo, popularity)).alias("avg_solo_popularity"),
        avg(when(~is_solo, popularity)).alias("avg_shared_popularity"),
    )


def collaboration_pairs(tracks: DataFrame) -> DataFrame:
    """Return the shared track count, mean popularity and top track for each pair of co-credited artist ids.

    Tracks are pre-aggregated by artist set, so each distinct set is exploded into pairs only once.
    """
    artist_set_stats = (
        with_column_evaluated_once(
            deduplicate_tracks(tracks), "members", parse_sorted_ids("id_artists")
        )
        .filter(size("members") > 1)
        .groupBy("members")
        .agg(
            count("*").alias("tracks"),
            count("track_popularity").alias("rated"),
            F.sum("track_popularity").alias("points"),
            F.min(chart_sort_key()).alias("best"),
        )
    )
    return (
        explode_pairs(artist_set_stats, "members", "artist_a", "artist_b")
        .groupBy("artist_a", "artist_b")
        .agg(
            F.sum("tracks").alias("track_count"),
            try_divide(F.sum("points"), F.sum("rated")).alias("avg_popularity"),
            F.min("best")["track_id"].alias("best_track_id"),
        )
    )


def follower_concentration(artists: DataFrame) -> DataFrame:
    """Return follower totals and cumulative share per artist percentile, where percentile 1 is the most followed."""
    ranked = with_global_row_number(
        artist_followers(artists), [desc("followers"), "artist_id"], "position"
    )
    percentile = (
        call_function("div", (col("position") - 1) * 100, lit(max(1, ranked.count())))
        + 1
    )
    percentiles = ranked.groupBy(percentile.alias("percentile")).agg(
        count("*").alias("artist_count"),
        F.sum("followers").alias("total_followers"),
        F.min("followers").alias("min_followers"),
    )
    # Unpartitioned windows are safe here: there are at most 100 percentile rows.
    running_window = Window.orderBy("percentile")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    followers = F.sum("total_followers")
    return percentiles.withColumn(
        "cumulative_share",
        try_divide(followers.over(running_window), followers.over(total_window)),
    )
