"""Track time series analysis over monthly snapshots."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    median,
    sequence,
    size,
    struct,
    trunc,
    try_element_at,
    when,
)

from tunelake.functions.dates import month_index, release_month
from tunelake.functions.lists import listed_ids
from tunelake.operators.aggregates import merge_by_id
from tunelake.operators.joins import lookup_join, repartition_unless_skewed
from tunelake.plans.readings import (
    is_valid_snapshot,
    get_monthly_readings,
    collect_snapshot_months,
    get_reading_series,
    timeline_window,
)


def forward_fill_series(snapshots: DataFrame, smoothing_months: int = 3) -> DataFrame:
    """Forward-fill missing months between each track's first and last reading, and add a moving average."""
    month = month_index("snapshot_month")
    gap_months = coalesce(lead(month).over(timeline_window()) - month - 1, lit(0))
    filled_df = (
        get_reading_series(snapshots)
        .withColumn("gap", gap_months)
        .withColumn("months_stale", explode(sequence(lit(0), "gap")))
        .withColumn(
            "snapshot_month",
            add_months("snapshot_month", col("months_stale").cast("int")),
        )
    )
    moving_avg = avg("popularity").over(
        timeline_window().rowsBetween(1 - smoothing_months, 0)
    )
    return filled_df.select(
        col("id").alias("track_id"),
        "snapshot_month",
        "popularity",
        "months_stale",
        moving_avg.alias("moving_avg"),
    )


def detect_breakouts(
    snapshots: DataFrame,
    jump: int = 15,
    lookback_months: int = 6,
    min_readings: int = 3,
) -> DataFrame:
    """Return readings at least `jump` points above the track's mean over the previous `lookback_months` months."""
    baseline_window = timeline_window("month").rangeBetween(-lookback_months, -1)
    readings_with_baseline = (
        get_reading_series(snapshots)
        .withColumn("month", month_index("snapshot_month"))
        .select(
            col("id").alias("track_id"),
            "snapshot_month",
            "popularity",
            count("*").over(baseline_window).alias("baseline_months"),
            avg("popularity").over(baseline_window).alias("baseline_mean"),
            F.max("popularity").over(baseline_window).alias("baseline_max"),
        )
    )
    return readings_with_baseline.filter(
        (col("baseline_months") >= min_readings)
        & (col("popularity") - jump >= col("baseline_mean"))
    )


def get_popularity_as_of(
    snapshots: DataFrame, report_dates: Sequence[datetime.date]
) -> DataFrame:
    """Return each track's latest popularity as of the start of each report date, with that month's final value.

    Each report date is a column in the same two aggregations, which avoids exploding or joining the snapshots.
    """
    version = struct("landed_at", "popularity")
    cutoff_dates = {
        f"report_{index}": lit(report_date)
        for index, report_date in enumerate(sorted(set(report_dates)))
    }
    as_of_columns = [
        F.max(when(col("landed_at") < cutoff.cast("timestamp_ntz"), version))[
            "popularity"
        ].alias(name)
        for name, cutoff in cutoff_dates.items()
    ]

    def build_as_of_struct(name: str) -> Column:
        values = struct(
            "snapshot_month", col(name).alias("known_popularity"), "final_popularity"
        )
        return struct(
            cutoff_dates[name].alias("as_of"),
            F.max(when(col(name).isNotNull(), values)).alias("values"),
        )

    return (
        repartition_unless_skewed(snapshots.filter(is_valid_snapshot()), "id")
        .groupBy("id", "snapshot_month")
        .agg(F.max(version)["popularity"].alias("final_popularity"), *as_of_columns)
        .groupBy("id")
        .agg(array(*map(build_as_of_struct, cutoff_dates)).alias("reports"))
        .select(col("id").alias("track_id"), inline("reports"))
        .filter(col("values").isNotNull())
        .select("as_of", "track_id", "values.*")
    )


def _build_change_struct(
    month: Column, change_type: str, before: Column, after: Column
) -> Column:
    change_type_col = lit(change_type).alias("change_type")
    return struct(
        month.alias("snapshot_month"),
        change_type_col,
        before.alias("before"),
        after.alias("after"),
    )


def _count_ids_only_in(left_column: str, right_column: str) -> Column:
    left_ids, right_ids = (
        listed_ids(coalesce(name, lit(""))) for name in (left_column, right_column)
    )
    return size(array_except(left_ids, right_ids)).cast("long")


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the tracks 'added', 'removed' or 'recredited' in each snapshot relative to the previous one."""
    months = lit(collect_snapshot_months(snapshots.filter(is_valid_snapshot()))).cast(
        "array<date>"
    )
    snapshot_index = col("pull")
    credits = col("id_artists")
    empty_credits = lit("")
    flagged_readings = (
        get_reading_series(snapshots, "id_artists")
        .withColumn("pull", array_position(months, col("snapshot_month")).cast("int"))
        .withColumns(
            {
                "is_new": ~lag(snapshot_index)
                .over(timeline_window())
                .eqNullSafe(snapshot_index - 1),
                "is_last": ~lead(snapshot_index)
                .over(timeline_window())
                .eqNullSafe(snapshot_index + 1),
                "credits_before": lag(credits).over(timeline_window()),
            }
        )
    )
    month = col("snapshot_month")
    next_month = try_element_at(months, snapshot_index + 1)
    previous_credits = col("credits_before")
    upsert_event = when(
        col("is_new"), _build_change_struct(month, "added", empty_credits, credits)
    )
    upsert_event = upsert_event.when(
        ~credits.eqNullSafe(previous_credits),
        _build_change_struct(month, "recredited", previous_credits, credits),
    )
    delete_event = when(
        col("is_last"),
        _build_change_struct(next_month, "removed", credits, empty_credits),
    )
    return (
        flagged_readings.filter(
            col("is_new") | col("is_last") | ~credits.eqNullSafe(previous_credits)
        )
        .select(
            col("id").alias("track_id"),
            inline(array(when(snapshot_index > 1, upsert_event), delete_event)),
        )
        .filter(month.isNotNull())
        .withColumns(
            {
                "ids_added": _count_ids_only_in("after", "before"),
                "ids_removed": _count_ids_only_in("before", "after"),
            }
        )
        .filter(
            (col("change_type") != "recredited")
            | (col("ids_added") + col("ids_removed") > 0)
        )
        .select("snapshot_month", "track_id", "change_type", "ids_added", "ids_removed")
    )


def compute_release_decay_curve(
    tracks: DataFrame, snapshots: DataFrame, max_age_months: int = 12
) -> DataFrame:
    """Compute mean and median popularity by release quarter and months since release."""
    releases = (
        merge_by_id(tracks)
        .select("id", release_month("release_date").alias("released"))
        .dropna()
    )
    # Few readings fall within the age range, so filter before deduplicating to the latest correction.
    early_snapshots = (
        lookup_join(
            snapshots.filter(is_valid_snapshot()),
            releases,
            ["id"],
            spread_by="landed_at",
        )
        .withColumn(
            "age_months", month_index("snapshot_month") - month_index("released")
        )
        .filter(col("age_months").between(0, max_age_months))
    )
    return (
        get_monthly_readings(early_snapshots, "released", "age_months")
        .groupBy(trunc("released", "quarter").alias("release_quarter"), "age_months")
        .agg(
            count("*").alias("track_count"),
            avg("popularity").alias("avg_popularity"),
            median("popularity").alias("median_popularity"),
        )
    )
