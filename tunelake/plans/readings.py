"""Monthly readings: snapshots deduplicated to one row per id and month, resolving redeliveries and corrections."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import add_months, col, lag, when

from tunelake.functions import ColumnOrName
from tunelake.functions.dates import arrival_delay_days
from tunelake.operators.aggregates import max_row_per_key
from tunelake.operators.joins import repartition_unless_skewed

# A monthly snapshot is due within this many days of the start of the following month.
GRACE_PERIOD_DAYS = 3


def is_valid_snapshot() -> Column:
    """Return a predicate for snapshot rows with a non-null id and popularity."""
    return col("id").isNotNull() & col("popularity").isNotNull()


def is_late_arrival() -> Column:
    """Return a predicate for snapshot rows that arrived after the grace period."""
    return arrival_delay_days() >= GRACE_PERIOD_DAYS


def get_monthly_readings(
    snapshots: DataFrame, *extra_columns: ColumnOrName
) -> DataFrame:
    """Return the latest valid row by `landed_at` for each `id` and `snapshot_month`.

    Ties are broken by highest popularity, then by highest `extra_columns`, which are also included in the output.
    """
    return max_row_per_key(
        snapshots.filter(is_valid_snapshot()),
        ["id", "snapshot_month"],
        ["landed_at", "popularity", *extra_columns],
    )


def get_reading_series(snapshots: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return `get_monthly_readings`, repartitioned by id unless skewed, for reports that use `timeline_window`."""
    return get_monthly_readings(
        repartition_unless_skewed(snapshots.filter(is_valid_snapshot()), "id"),
        *extra_columns
    )


def get_latest_readings(
    snapshots: DataFrame, *extra_columns: ColumnOrName
) -> DataFrame:
    """Return each id's reading for its latest month. Also supports streaming DataFrames."""
    return max_row_per_key(
        snapshots.filter(is_valid_snapshot()),
        ["id"],
        ["snapshot_month", "landed_at", "popularity", *extra_columns],
    )


def timeline_window(order_by: str = "snapshot_month") -> WindowSpec:
    """Return a window over each id's readings in month order. Even hot keys have only one reading per month."""
    return Window.partitionBy("id").orderBy(order_by)


def previous_month_value(column: str) -> Column:
    """Return the id's value of `column` in the previous calendar month, or null if it has no row for that month."""
    is_adjacent = lag("snapshot_month").over(timeline_window()) == add_months(
        "snapshot_month", -1
    )
    return when(is_adjacent, lag(column).over(timeline_window()))


def with_delta(readings: DataFrame) -> DataFrame:
    """Add `delta`, the month-over-month change in popularity. It is null if the previous calendar month is missing."""
    return readings.withColumn(
        "delta", col("popularity") - previous_month_value("popularity")
    )


def collect_snapshot_months(df: DataFrame) -> list:
    """Collect the sorted distinct `snapshot_month` values to the driver (at most twelve per year of history)."""
    return sorted(
        month for (month,) in df.select("snapshot_month").distinct().collect()
    )
