"""Popularity rankings and top gainers. Functions accept track or artist snapshots and preserve the `id` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from tunelake.functions.dates import month_index
from tunelake.functions.lists import listed_genres
from tunelake.operators.aggregates import merge_by_id
from tunelake.operators.ranking import top_n_per_group
from tunelake.plans.readings import (
    previous_month_value,
    get_monthly_readings,
    get_reading_series,
    timeline_window,
    with_delta,
)

CHART_SIZE = 100


def rank_top_by_period(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` ids by mean popularity for each calendar month and year (`grain`, `period`)."""

    def build_entry(grain: str, period: Column, popularity: Column) -> Column:
        return struct(
            lit(grain).alias("grain"),
            period.alias("period"),
            popularity.alias("popularity"),
        )

    month = col("snapshot_month")
    year = trunc("snapshot_month", "year")
    year_window = Window.partitionBy("id", year)
    yearly_entry = build_entry("year", year, avg("popularity").over(year_window))
    # Emit a monthly entry for every reading, and a yearly entry with the mean for each id's first reading of the year.
    entries = get_reading_series(snapshots).select(
        "id",
        build_entry("month", month, col("popularity").cast("double")).alias("monthly"),
        when(month == F.min(month).over(year_window), yearly_entry).alias("yearly"),
    )
    candidates = entries.select("id", inline(array("monthly", "yearly"))).filter(
        col("grain").isNotNull()
    )
    return top_n_per_group(
        candidates, ["grain", "period"], [desc("popularity"), "id"], n
    )


def top_risers(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's top `n` ids by popularity gain since the previous calendar month."""
    deltas = (
        with_delta(get_reading_series(snapshots))
        .filter(col("delta").isNotNull())
        .drop("landed_at")
    )
    return top_n_per_group(deltas, ["snapshot_month"], [desc("delta"), "id"], n)


def rank_trending_genres(
    artist_snapshots: DataFrame, artists: DataFrame, n: int = 10, min_artists: int = 3
) -> DataFrame:
    """Return each month's top `n` genres by mean gain, requiring at least `min_artists` artists with a delta."""
    deltas = with_delta(get_reading_series(artist_snapshots)).filter(
        col("delta").isNotNull()
    )
    artist_genres = merge_by_id(artists).select(
        "id", explode(listed_genres("genres")).alias("genre")
    )
    genre_stats = (
        deltas.join(artist_genres, "id")
        .groupBy("snapshot_month", "genre")
        .agg(count("*").alias("artist_count"), avg("delta").alias("avg_delta"))
        .filter(col("artist_count") >= min_artists)
    )
    return top_n_per_group(
        genre_stats, ["snapshot_month"], [desc("avg_delta"), "genre"], n
    )


def build_monthly_chart(snapshots: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each month's top `size` ids, ranked by popularity."""
    readings = get_monthly_readings(snapshots).drop("landed_at")
    return top_n_per_group(
        readings, ["snapshot_month"], [desc("popularity"), "id"], size
    )


def compute_chart_movements(snapshots: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the monthly charts with each entry's previous rank, movement, and best rank and months on chart to date."""
    rank = col("rank")
    previous_rank = col("previous_rank")
    months_on_chart = count("*").over(timeline_window())
    movement = (
        when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .when(rank == previous_rank, "same")
        .when(months_on_chart > 1, "re-entry")
        .otherwise("new")
    )
    return (
        build_monthly_chart(snapshots, size)
        .withColumn("previous_rank", previous_month_value("rank"))
        .withColumns(
            {
                "movement": movement,
                "best_rank": F.min(rank).over(timeline_window()),
                "months_on_chart": months_on_chart,
            }
        )
    )


def compute_chart_runs(snapshots: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each id's runs of consecutive months on the chart."""
    # Gaps and islands: month index minus row number is constant within a run, so it identifies the run.
    run_id = month_index("snapshot_month") - row_number().over(timeline_window())
    return (
        build_monthly_chart(snapshots, size)
        .withColumn("run", run_id)
        .groupBy("id", "run")
        .agg(
            F.min("snapshot_month").alias("first_month"),
            F.max("snapshot_month").alias("last_month"),
            count("*").alias("month_count"),
            F.min("rank").alias("best_rank"),
        )
        .drop("run")
    )
