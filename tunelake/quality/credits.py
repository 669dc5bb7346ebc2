"""Audits of the credits that link tracks to artists. Both sides are aggregated by id before joining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    struct,
    when,
)

from tunelake.functions.lists import id_tokens, listed_names
from tunelake.operators.aggregates import combine_totals
from tunelake.operators.joins import lookup_join
from tunelake.operators.reshape import with_column_evaluated_once
from tunelake.plans.catalog import explode_artist_ids, deduplicate_artists
from tunelake.plans.wide import flatten_credits


def _count_rows_per_artist(artists: DataFrame) -> DataFrame:
    return artists.groupBy(col("id").alias("artist_id")).agg(count("*").alias("copies"))


def credit_reconciliation(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one row of counts that accounts for every row added or dropped when building the wide table."""
    list_counts_df = tracks.groupBy("id_artists").agg(count("*").alias("rows"))
    tokens_df = list_counts_df.withColumn("artist_id", explode(id_tokens("id_artists")))
    artist_counts_df = _count_rows_per_artist(artists)
    per_id_df = (
        tokens_df.groupBy("artist_id")
        .agg(F.sum("rows").alias("mentions"))
        .join(artist_counts_df, "artist_id", "full")
    )
    matched_lists_df = lookup_join(
        tokens_df,
        artist_counts_df,
        ["artist_id"],
        "semi",
        spread_by="id_artists",
        keys_like=flatten_credits(tracks),
    )

    mentions = col("mentions")
    copies = col("copies")
    is_empty = col("artist_id") == ""
    totals_df = combine_totals(
        tracks.agg(
            count("*").alias("track_rows"),
            count_if(isnull("id_artists")).alias("null_list_rows"),
        ),
        matched_lists_df.select("id_artists", "rows")
        .distinct()
        .agg(F.sum("rows").alias("kept_track_rows")),
        per_id_df.agg(
            F.sum(copies).alias("artist_rows"),
            F.sum(when(copies.isNotNull(), mentions)).alias("matched_tokens"),
            F.sum(when(copies.isNull() & is_empty, mentions)).alias("empty_tokens"),
            F.sum(when(copies.isNull() & ~is_empty, mentions)).alias("unknown_tokens"),
            F.sum(mentions * copies).alias("wide_rows"),
            F.sum(when(mentions.isNull(), copies)).alias("uncredited_artist_rows"),
        ),
    )
    return totals_df.select(
        "track_rows",
        "artist_rows",
        "null_list_rows",
        "matched_tokens",
        "empty_tokens",
        "unknown_tokens",
        "wide_rows",
        (col("track_rows") - col("kept_track_rows")).alias("lost_track_rows"),
        "uncredited_artist_rows",
    )


def unmatched_artist_ids(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the artist ids dropped by the join: 'unknown' (only in tracks) or 'uncredited' (only in artists)."""
    credit_counts_df = (
        explode_artist_ids(tracks)
        .groupBy("artist_id")
        .agg(count("*").alias("mentions"))
    )
    artist_counts_df = _count_rows_per_artist(artists.filter(col("id").isNotNull()))
    problem = when(isnull("copies"), "unknown").when(isnull("mentions"), "uncredited")
    return (
        credit_counts_df.join(artist_counts_df, "artist_id", "full")
        .select(
            "artist_id",
            problem.alias("problem"),
            coalesce("mentions", "copies").alias("row_count"),
        )
        .filter(col("problem").isNotNull())
    )


def count_credited_names(tracks: DataFrame) -> DataFrame:
    """Count credits by artist id and credited name, excluding rows whose id and name lists differ in length."""
    parsed_lists = struct(
        id_tokens("id_artists").alias("artist_id"),
        listed_names("artists").alias("listed_name"),
    )
    return (
        with_column_evaluated_once(tracks, "lists", parsed_lists)
        .select("lists.*")
        .filter(array_size("artist_id") == array_size("listed_name"))
        .select(inline(arrays_zip("artist_id", "listed_name")))
        .groupBy("artist_id", "listed_name")
        .agg(count("*").alias("credit_count"))
    )


def credit_name_mismatches(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the credited names that do not exactly match the artist table's name for the same id."""
    catalog_df = deduplicate_artists(artists).select(
        "artist_id", col("artist_name").alias("catalog_name")
    )
    joined_df = lookup_join(
        count_credited_names(tracks),
        catalog_df,
        ["artist_id"],
        spread_by="listed_name",
        keys_like=flatten_credits(tracks),
    )
    mismatches_df = joined_df.filter(col("listed_name") != col("catalog_name"))
    return mismatches_df.select(
        "artist_id", "listed_name", "catalog_name", "credit_count"
    )
