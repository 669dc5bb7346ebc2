"""Snapshot volume metrics: exact and sketch-based track and artist counts, and heavy-hitter artists."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    substring,
)

from tunelake.functions.dates import month_index
from tunelake.functions.lists import listed_ids
from tunelake.plans.catalog import explode_artist_ids
from tunelake.sinks.lake import Lake

# HyperLogLog sketches of 2**14 buckets take about 8 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The frequent-items sketch is exact for months with at most this many distinct artists.
_MAX_TRACKED_ARTISTS = 10_000
# A multiple of 12, so each bitmask starts in January. January has 31 days, so `add_months` preserves the day of month.
_MONTHS_PER_MASK = 60


def compute_monthly_catalog_totals(history: DataFrame) -> DataFrame:
    """Compute the dashboard's track, artist and follower totals per month in a single pass over the joined history.

    The months in which an id occurs are encoded as a bitmask, so a track is shuffled and stored once per mask rather
    than once per month.
    """
    track_struct = struct(
        lit(True).alias("is_track"),
        col("track_id").alias("id"),
        lit(0.0).alias("followers"),
    )
    artist_struct = struct(
        lit(False).alias("is_track"), col("artist_id").alias("id"), col("followers")
    )
    month_offset = coalesce(
        pmod(month_index("snapshot_month") - 1, _MONTHS_PER_MASK).cast("int"), lit(0)
    )
    start_month = add_months("snapshot_month", -month_offset).alias("start")
    month_bit = call_function("shiftleft", lit(1).cast("long"), month_offset).alias(
        "bit"
    )
    entity_masks = (
        history.select("*", start_month, month_bit)
        .select("start", "bit", inline(array(track_struct, artist_struct)))
        .groupBy("start", "is_track", "id", "followers")
        .agg(bit_or("bit").alias("mask"))
    )
    aggregates = {
        "total_tracks": count_if("is_track"),
        "total_artists": count_if(~col("is_track")),
        "total_followers": F.sum("followers"),
    }
    return (
        entity_masks.groupBy("start", "mask")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .withColumn("place", explode(sequence(lit(0), lit(_MONTHS_PER_MASK - 1))))
        .filter(bit_get("mask", "place") == 1)
        .groupBy(add_months("start", "place").alias("snapshot_month"))
        .agg(*[F.sum(name).alias(name) for name in aggregates])
    )


def monthly_summaries(track_snapshots: DataFrame) -> DataFrame:
    """Return one row per month with its exact `row_count` and HLL sketches of its track and credited artist ids."""
    credits = track_snapshots.select(
        "snapshot_month",
        "id",
        posexplode_outer(listed_ids("id_artists")).alias("place", "artist_id"),
    )
    return credits.groupBy("snapshot_month").agg(
        count_if(coalesce("place", lit(0)) == 0).alias("row_count"),
        hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("track_sketch"),
        hll_sketch_agg("artist_id", _HLL_LG_CONFIG_K).alias("artist_sketch"),
    )


def upsert_monthly_summaries(
    track_snapshots: DataFrame, lake: Lake, name: str = "monthly_summaries"
) -> DataFrame:
    """Upsert the summaries for the months in `track_snapshots` and return the full summary table."""
    table = lake.upsert_table(name, ["snapshot_month"])
    table.upsert(monthly_summaries(track_snapshots))
    return table.read()


def _build_estimate_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("track_sketch", True)).alias("approx_tracks"),
        hll_sketch_estimate(hll_union_agg("artist_sketch", True)).alias(
            "approx_artists"
        ),
    ]


def estimate_range_totals(
    summaries: DataFrame, first_month: datetime.date, last_month: datetime.date
) -> DataFrame:
    """Estimate totals for an inclusive range of months using only the summaries."""
    return summaries.filter(col("snapshot_month").between(first_month, last_month)).agg(
        *_build_estimate_aggregates()
    )


def estimate_period_totals(summaries: DataFrame) -> DataFrame:
    """Estimate totals per month ('yyyy-MM'), per year ('yyyy') and overall ('all')."""
    date_str = col("snapshot_month").cast("string")
    periods = array(substring(date_str, 1, 7), substring(date_str, 1, 4))
    overall_totals = summaries.agg(
        lit("all").alias("period"), *_build_estimate_aggregates()
    )
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*_build_estimate_aggregates())
        .union(overall_totals)
    )


def find_heavy_hitters(
    track_snapshots: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the artists whose `approx_credits` are at least `min_share` of the month's total (`month_credits`).

    Only one frequent-items sketch per month and task is shuffled. The sketch never undercounts, so there are no false
    negatives, but it can overcount by up to 0.03% of the month's credits.
    """
    top_artists = call_function(
        "approx_top_k",
        col("artist_id"),
        lit(_MAX_TRACKED_ARTISTS),
        lit(_MAX_TRACKED_ARTISTS),
    )
    return (
        explode_artist_ids(track_snapshots)
        .groupBy("snapshot_month")
        .agg(top_artists.alias("artists"), count("*").alias("month_credits"))
        .select(
            "snapshot_month",
            inline("artists").alias("artist_id", "approx_credits"),
            "month_credits",
        )
        .filter(col("approx_credits") / col("month_credits") >= min_share)
    )
