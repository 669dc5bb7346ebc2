"""Rankings and distributions of popularity over the whole catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from tunelake.functions.dates import release_year
from tunelake.operators.aggregates import max_row_per_key, merge_by_id
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import with_global_row_number, top_n, top_n_per_group
from tunelake.plans.catalog import chart_order, deduplicate_tracks
from tunelake.plans.wide import flatten_credits, prefix_artist_columns
from tunelake.quality.duplicates import duplicate_recordings
from tunelake.runtime.scratch import materialize_unless_small

_CHART_COLUMNS = ("track_id", "track_name", "track_popularity")
_BIN_WIDTH = 10


def full_track_chart(tracks: DataFrame) -> DataFrame:
    """Rank all tracks by popularity, adding `chart_position`, `tied_rank` and `share_below` (the share ranked lower)."""
    chart = with_global_row_number(
        deduplicate_tracks(tracks).select(*_CHART_COLUMNS),
        chart_order("track"),
        "chart_position",
    )
    track_count = lit(chart.count())
    # Wrap the join key in a struct so that tracks with null popularity match (null-safe join).
    keyed = chart.withColumn("tie", struct("track_popularity"))
    tie_stats = keyed.groupBy("tie").agg(
        F.min("chart_position").alias("tied_rank"),
        try_divide(track_count - F.max("chart_position"), track_count).alias(
            "share_below"
        ),
    )
    return lookup_join(
        keyed, materialize_unless_small(tie_stats), ["tie"], spread_by="track_id"
    ).drop("tie")


def top_recordings(tracks: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` recordings by popularity, each deduplicated to the most popular of its `release_count` ids."""
    with_groups = deduplicate_tracks(tracks).join(
        duplicate_recordings(tracks), "track_id", "left"
    )
    canonical_tracks = with_groups.filter(
        coalesce("canonical_id", "track_id") == col("track_id")
    )
    release_count = coalesce("group_size", lit(1)).alias("release_count")
    return top_n(
        canonical_tracks.select(*_CHART_COLUMNS, release_count), chart_order("track"), n
    )


def top_tracks_by_release_year(tracks: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most popular tracks per release year, excluding tracks with an unknown year."""
    with_year = deduplicate_tracks(tracks).select(
        release_year("release_date").alias("release_year"), *_CHART_COLUMNS
    )
    return top_n_per_group(
        with_year.filter(col("release_year").isNotNull()),
        ["release_year"],
        chart_order("track"),
        n,
    )


def top_track_per_artist(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the most popular track per known artist, breaking ties by highest track id."""
    credits = flatten_credits(tracks).filter(col("track_id").isNotNull())
    top_tracks = max_row_per_key(
        credits, ["artist_id"], ["track_popularity", "track_id"]
    )
    known_ids = prefix_artist_columns(artists).select("artist_id").distinct()
    return top_tracks.join(known_ids, "artist_id").select(
        "artist_id", "track_id", "track_popularity"
    )


def popularity_histogram(entities: DataFrame) -> DataFrame:
    """Count distinct raw track or artist ids in ten popularity bins, keeping empty bins. The last bin includes 100."""
    in_range = merge_by_id(entities).filter(col("popularity").between(0, 100))
    bin_start = least(
        col("popularity") - col("popularity") % _BIN_WIDTH, lit(100 - _BIN_WIDTH)
    )
    bins = [
        struct(
            lit(start).cast("long").alias("band_start"),
            count_if(bin_start == start).alias("id_count"),
            try_divide(count_if(bin_start == start), count("*")).alias("share"),
            try_divide(count_if(bin_start <= start), count("*")).alias(
                "cumulative_share"
            ),
        )
        for start in range(0, 100, _BIN_WIDTH)
    ]
    return in_range.agg(array(*bins).alias("bands")).select(inline("bands"))
