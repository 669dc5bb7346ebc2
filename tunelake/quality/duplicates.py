"""Duplicate detection: ids that appear in multiple rows, and recordings released under multiple ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    when,
)

from tunelake.functions.lists import parse_sorted_ids
from tunelake.functions.names import recording_title
from tunelake.operators.joins import lookup_join
from tunelake.plans.catalog import chart_sort_key, deduplicate_tracks
from tunelake.runtime.scratch import materialize, materialize_unless_small

DURATION_TOLERANCE_MS = 2000


def _has_conflicting_values(column: str) -> Column:
    is_partially_null = count(column).between(1, count("*") - 1)
    return is_partially_null | (F.min(column) != F.max(column))


def duplicate_ids(rows: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, distinct row count and conflicting columns.

    Duplicate ids are found from the id column alone, so only their rows need a full comparison.
    """
    duplicate_ids_df = rows.groupBy("id").count().filter(col("count") > 1).select("id")
    duplicates_df = lookup_join(
        rows.filter(col("id").isNotNull()),
        materialize_unless_small(duplicate_ids_df),
        ["id"],
        "semi",
        spread_by="name",
    )
    conflicting_columns = [
        when(_has_conflicting_values(column), column)
        for column in rows.columns
        if column != "id"
    ]
    return (
        duplicates_df.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .groupBy("id")
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
            concat_ws(",", *conflicting_columns).alias("differing_columns"),
        )
    )


def duplicate_recordings(
    tracks: DataFrame, tolerance_ms: int = DURATION_TOLERANCE_MS
) -> DataFrame:
    """Map each re-released track to the most popular id of its recording (`canonical_id`).

    Tracks match if they have the same title and set of artists and their durations are within `tolerance_ms`; a
    recording is a connected component of matching tracks. To avoid pairwise comparisons, durations are grouped into
    buckets narrow enough that all tracks in a bucket match, and adjacent buckets are merged based on their minimum
    and maximum durations. Even a heavily duplicated title therefore adds only one row per bucket to the window.
    """
    normalized_df = deduplicate_tracks(tracks).select(
        "track_id",
        "track_popularity",
        "duration_ms",
        recording_title("track_name").alias("title"),
        array_join(parse_sorted_ids("id_artists"), ",").alias("performers"),
        call_function("div", col("duration_ms"), lit(tolerance_ms + 1)).alias("slot"),
    )
    candidates_df = materialize(normalized_df).filter(
        (col("title") != "") & (col("performers") != "") & (col("duration_ms") > 0)
    )
    bucket_key = ["title", "performers", "slot"]
    duration_window = Window.partitionBy("title", "performers").orderBy("slot")
    recording_window = Window.partitionBy("title", "performers", "chain")
    starts_new_group = (
        col("shortest") - lag("longest").over(duration_window) > tolerance_ms
    )
    buckets_df = (
        candidates_df.groupBy(*bucket_key)
        .agg(
            F.min("duration_ms").alias("shortest"),
            F.max("duration_ms").alias("longest"),
            count("*").alias("tracks"),
            F.min(chart_sort_key()).alias("best"),
        )
        .withColumn("chain", count_if(starts_new_group).over(duration_window))
        .select(
            *bucket_key,
            F.min("best").over(recording_window)["track_id"].alias("canonical_id"),
            F.sum("tracks").over(recording_window).alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    joined_df = lookup_join(candidates_df, buckets_df, bucket_key, spread_by="track_id")
    return joined_df.select("track_id", "canonical_id", "group_size")
