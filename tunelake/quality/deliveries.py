"""Completeness, validity and timeliness reports for source data deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when
from pyspark.sql.types import StructType

from tunelake.functions.dates import arrival_delay_days, month_index
from tunelake.functions.missing import null_to_zero
from tunelake.plans.readings import (
    is_late_arrival,
    is_valid_snapshot,
    previous_month_value,
)
from tunelake.sources.csv_files import (
    BAD_NUMBER,
    EMPTY,
    VALID,
    HEADER,
    MALFORMED,
    SKIPPED,
    validate_lines,
)


def csv_load_report(lines: DataFrame, schema: StructType) -> DataFrame:
    """Report, for each file, whether its header matches `schema` and its data line counts by validation status."""
    status_counts = [
        count_if((col("line_no") > 1) & (col("verdict") == status)).alias(
            f"{status}_lines"
        )
        for status in (SKIPPED, EMPTY, MALFORMED, BAD_NUMBER, VALID)
    ]
    header_ok = bool_or(col("verdict") == HEADER).alias("header_ok")
    return (
        validate_lines(lines, schema).groupBy("file_id").agg(header_ok, *status_counts)
    )


def snapshot_delivery_report(snapshots: DataFrame) -> DataFrame:
    """Report one feed's monthly row and id counts, including invalid rows, corrected ids and late arrivals."""
    per_id_df = snapshots.groupBy(
        "snapshot_month", when(is_valid_snapshot(), col("id")).alias("usable_id")
    ).agg(
        count("*").alias("rows"),
        (F.min("popularity") < F.max("popularity")).alias("corrected"),
        count_if(is_late_arrival()).alias("overdue"),
        F.max(arrival_delay_days()).alias("delay"),
    )
    is_valid = col("usable_id").isNotNull()
    return per_id_df.groupBy("snapshot_month").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(is_valid, 0).otherwise(col("rows"))).alias("unusable_rows"),
        count_if(is_valid).alias("id_count"),
        count_if(is_valid & col("corrected")).alias("corrected_ids"),
        F.sum(when(is_valid, col("overdue")).otherwise(0)).alias("late_rows"),
        F.max(when(is_valid, col("delay"))).alias("max_delay_days"),
    )


def export_turnover(records: DataFrame) -> DataFrame:
    """Report row and id counts per monthly export of one dataset, with ids added, removed or changed in popularity.

    Each refresh fully overwrites the tables, so a spike in `removed_ids` indicates missing archives. Each export is
    compared with the previous calendar month's; if there is none, all its ids count as added.
    """
    per_id_df = records.groupBy("id", "snapshot_month").agg(
        count("*").alias("rows"), F.max("popularity").alias("popularity")
    )
    is_retained = col("id").isNotNull() & previous_month_value("rows").isNotNull()
    has_changed = is_retained & ~previous_month_value("popularity").eqNullSafe(
        col("popularity")
    )
    per_month_df = (
        per_id_df.withColumns({"is_kept": is_retained, "has_changed": has_changed})
        .groupBy("snapshot_month")
        .agg(
            F.sum("rows").alias("row_count"),
            count("id").alias("id_count"),
            count_if("is_kept").alias("kept_ids"),
            count_if("has_changed").alias("changed_ids"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per month.
    previous_id_count = F.sum("id_count").over(
        Window.orderBy(month_index("snapshot_month")).rangeBetween(-1, -1)
    )
    return per_month_df.select(
        "snapshot_month",
        "row_count",
        "id_count",
        (col("id_count") - col("kept_ids")).alias("added_ids"),
        (null_to_zero(previous_id_count) - col("kept_ids")).alias("removed_ids"),
        "changed_ids",
    )
