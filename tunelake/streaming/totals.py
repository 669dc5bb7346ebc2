"""Streaming monthly totals. Lateness is based on each row's `landed_at`, not on when the stream delivers it."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    current_timestamp,
    date_add,
    dayofmonth,
    explode,
    lit,
    month,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.dates import arrival_delay_days
from tunelake.functions.missing import null_to_zero
from tunelake.operators.aggregates import union_by_name
from tunelake.plans.readings import is_valid_snapshot
from tunelake.runtime.scratch import staged
from tunelake.schemas import TRACK_SNAPSHOTS
from tunelake.sinks.lake import Lake
from tunelake.sinks.partitioned import BATCH_ID_COLUMN, BatchLog
from tunelake.sinks.tables import DoubleBufferedTable
from tunelake.streaming.feeds import Feed, start_stateful_stream

MONTHLY_TOTALS = "monthly_totals"

_SUM_COLUMNS = ("accepted_rows", "late_rows", "track_count", "popularity_sum")
_MONTHS_PER_PERIOD = 6


def monthly_totals(lake: Lake) -> DataFrame:
    """Return the accepted row count, late row count, track count and mean popularity for each month."""
    return lake.table(MONTHLY_TOTALS).read().drop("popularity_sum")


def late_rows(lake: Lake) -> BatchLog:
    """Return the log of rows that arrived after their month closed, stored in full for backfilling."""
    return lake.batch_log("late_track_rows", TRACK_SNAPSHOTS)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first micro-batch that contains it.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. `current_timestamp` is the batch
    timestamp, so a row is new if its earliest and latest `seen_at` are equal.
    """
    grouped = df.withColumn("seen_at", current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _find_new_track_months(snapshots: DataFrame) -> DataFrame:
    """For each track and half-year in a batch, return the `months` in which the track appears for the first time.

    Tracks recur in every monthly snapshot. Using one aggregate column per month stores a track id in state once per
    half-year, and shuffles it once per task for all the months in that half-year.
    """
    month_offset = (month("snapshot_month") - 1) % _MONTHS_PER_PERIOD
    track_months = snapshots.select(
        "id",
        add_months(trunc("snapshot_month", "month"), -month_offset).alias("period"),
        # Keep snapshot dates that fall on different days of the same month in separate groups.
        (dayofmonth("snapshot_month") - 1).alias("days_in"),
        month_offset.alias("place"),
        current_timestamp().alias("seen_at"),
    )

    def month_if_new(offset: int) -> Column:
        seen_at = when(col("place") == offset, col("seen_at"))
        batch_time = current_timestamp()
        is_new = (F.min(seen_at) == batch_time) & (F.max(seen_at) == batch_time)
        return when(is_new, date_add(add_months("period", offset), "days_in"))

    new_months = array_compact(array(*map(month_if_new, range(_MONTHS_PER_PERIOD))))
    return (
        track_months.groupBy("id", "period", "days_in")
        .agg(new_months.alias("months"))
        .select("months")
    )


def _compute_increments(snapshots: DataFrame, is_late: Column) -> DataFrame:
    """Compute increments to the totals of `months` from new rows and from tracks first accepted in each month."""
    row_increments = _deduplicate_stream(
        snapshots.select("id", "snapshot_month", "landed_at", "popularity")
    ).select(
        array("snapshot_month").alias("months"),
        (~is_late).cast("long").alias("accepted_rows"),
        is_late.cast("long").alias("late_rows"),
        when(~is_late, col("popularity")).alias("popularity_sum"),
    )
    return union_by_name(
        [
            row_increments,
            _find_new_track_months(snapshots.filter(~is_late)).withColumn(
                "track_count", lit(1)
            ),
        ]
    )


def _update_totals(
    table: DoubleBufferedTable, late_log: BatchLog, batch: DataFrame, batch_id: int
) -> None:
    with staged(batch) as staged_df:
        late_log.append(staged_df.filter(col("id").isNotNull()), batch_id)
        # The table records the last committed batch id, which makes replays idempotent.
        if table.receipt().get(BATCH_ID_COLUMN) == batch_id:
            table.register()
            return
        increments = staged_df.select(
            explode("months").alias("snapshot_month"), *_SUM_COLUMNS
        )
        dfs = [increments, table.read()] if table.receipt() else [increments]
        totals = (
            union_by_name(dfs)
            .groupBy("snapshot_month")
            .agg(*[null_to_zero(F.sum(name)).alias(name) for name in _SUM_COLUMNS])
        )
        avg_popularity = try_divide("popularity_sum", "accepted_rows")
        table.replace(
            totals.withColumn("avg_popularity", avg_popularity), batch_id=batch_id
        )


def start_monthly_totals(
    track_pulls: Feed,
    lake: Lake,
    interval: str | None = None,
    open_days: int = 30,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the stream that updates `monthly_totals`, ignoring duplicates. A month closes `open_days` after it ends."""
    snapshots = track_pulls.split_stream().filter(is_valid_snapshot())
    is_late = arrival_delay_days() >= open_days
    updates = union_by_name(
        [_compute_increments(snapshots, is_late), snapshots.filter(is_late)]
    )
    writer = updates.writeStream.foreachBatch(
        partial(_update_totals, lake.table(MONTHLY_TOTALS), late_rows(lake))
    )
    return start_stateful_stream(
        writer, lake, MONTHLY_TOTALS, interval, state_partitions
    )
