"""Audio feature reports: rollups by release period, quantiles and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    get,
    grouping,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tunelake.functions.dates import decade, release_year
from tunelake.functions.missing import clip, finite
from tunelake.operators.aggregates import merge_by_id, union_by_name
from tunelake.schemas import TRACK_MEASURES

PROFILE_COLUMNS = (
    "popularity",
    "duration_ms",
    "explicit",
    "loudness",
    "energy",
    "danceability",
    "acousticness",
    "valence",
    "tempo",
)
PERCENTILES = (5, 25, 50, 75, 95)


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which the aggregates ignore, so that fixed report rows appear even for empty input."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def audio_profile_rollup(tracks: DataFrame) -> DataFrame:
    """Roll up mean popularity and audio features by release year, decade and overall. Null years count only overall."""
    with_year = _append_null_row(merge_by_id(tracks)).withColumn(
        "year", release_year("release_date")
    )
    grain = (
        when(grouping("year") == 0, "year")
        .when(grouping("decade") == 0, "decade")
        .otherwise("all")
    )
    avg_exprs = [avg(name).alias(f"avg_{name}") for name in PROFILE_COLUMNS]
    totals = (
        with_year.withColumn("decade", decade("year"))
        .rollup("decade", "year")
        .agg(grain.alias("grain"), count("id").alias("track_count"), *avg_exprs)
        .filter((col("grain") == "all") | col("decade").isNotNull())
    )
    period = coalesce("year", "decade", lit(0)).alias("period")
    return totals.select(
        "grain", period, "track_count", *[f"avg_{name}" for name in PROFILE_COLUMNS]
    )


def feature_correlations(
    tracks: DataFrame, columns: Sequence[str] = TRACK_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the tracks where both values are finite."""
    names = sorted(columns)
    pair_ids = lit([i * len(names) + j for i, j in combinations(range(len(names)), 2)])
    index_a = (col("pair") / len(names)).cast("int")
    index_b = col("pair") % len(names)
    # Pairs are exploded and partially aggregated in one stage, so only one row per pair and partition is shuffled.
    pair_values = (
        _append_null_row(merge_by_id(tracks))
        .select(array(*[finite(name) for name in names]).alias("values"))
        .select("values", explode(pair_ids).alias("pair"))
        .select(
            "pair", get("values", index_a).alias("x"), get("values", index_b).alias("y")
        )
    )
    x = when(col("y").isNotNull(), col("x"))
    y = when(col("x").isNotNull(), col("y"))
    # Floating-point error can give a constant column nonzero variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    correlation = when(both_vary, clip(pearson, -1, 1))
    return (
        pair_values.groupBy("pair")
        .agg(count(x).alias("track_count"), correlation.alias("correlation"))
        .select(
            get(lit(names), index_a).alias("column_a"),
            get(lit(names), index_b).alias("column_b"),
            "track_count",
            "correlation",
        )
    )


def feature_quantiles(
    tracks: DataFrame, columns: Sequence[str] = TRACK_MEASURES, accuracy: int = 1000
) -> DataFrame:
    """Estimate five percentiles per column and release decade (-1 if unknown), with rank error about 1/`accuracy`."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(finite(name)).alias("value_count"),
            percentile_approx(finite(name), probabilities, accuracy).alias("values"),
        )
        for name in columns
    ]
    return (
        tracks.withColumn("year", release_year("release_date"))
        .groupBy(coalesce(decade("year"), lit(-1)).alias("decade"))
        .agg(array(*summaries).alias("summaries"))
        .select("decade", inline("summaries"))
        .select("*", posexplode("values").alias("index", "value"))
        .withColumn("percentile", get(lit(list(PERCENTILES)), "index").cast("long"))
        .select("decade", "column_name", "percentile", "value_count", "value")
    )
