"""Lookback reads and deduplication across the micro-batches of a streaming join.

Spark's built-in stream-stream join would keep all rows of a hot key in one task's state, and could evict them only with
a watermark, which silently drops late rows. Instead, past rows are logged in the lake, partitioned by landing date, and
each micro-batch lists and reads only the partitions it can join with.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tunelake.sinks.partitioned import BATCH_ID_COLUMN, BatchLog

LANDING_DATE_COLUMN = "landed_on"


def _collect_landing_dates(df: DataFrame) -> list[datetime.date]:
    return [date for (date,) in df.select(LANDING_DATE_COLUMN).distinct().collect()]


def read_lookback_window(
    log: BatchLog, batch_id: int, batch_df: DataFrame, days: int
) -> DataFrame:
    """Read the rows from earlier batches that landed within `days` of any landing date in `batch_df`."""
    batch_dates = _collect_landing_dates(batch_df) if batch_id else []
    window_dates = {
        date + datetime.timedelta(offset)
        for date in batch_dates
        for offset in range(-days, days + 1)
    }
    return (
        log.read(sorted(window_dates))
        .filter(col(BATCH_ID_COLUMN) < batch_id)
        .drop(BATCH_ID_COLUMN)
    )


def append_deduplicated(
    log: BatchLog,
    batch_id: int,
    batch_df: DataFrame,
    landed_at_col: str,
    num_partitions: int,
) -> DataFrame:
    """Append and return the distinct rows of `batch_df` that no earlier batch logged. Rows must not contain nulls.

    Duplicates have the same `landed_at_col` value, so as long as a feed arrives in order, Parquet statistics let Spark
    skip earlier files.
    """
    columns = log.schema.names
    landing_dates, *time_bounds = batch_df.agg(
        collect_set(LANDING_DATE_COLUMN),
        *(agg_fn(landed_at_col).cast("string") for agg_fn in (F.min, F.max))
    ).first()
    in_time_range = col(landed_at_col).between(
        *(lit(bound).cast("timestamp_ntz") for bound in time_bounds)
    )
    # Range-partition by date first, so each task writes files to only a few of the log's partitions.
    range_cols = [
        LANDING_DATE_COLUMN,
        *(name for name in columns if name != LANDING_DATE_COLUMN),
    ]
    distinct_df = (
        batch_df.select(*columns)
        .repartitionByRange(num_partitions, *range_cols)
        .distinct()
    )
    # Semi-join the log to the batch first, so a small batch can be broadcast and the log isn't shuffled.
    existing_df = (
        log.read(landing_dates)
        .filter((col(BATCH_ID_COLUMN) < batch_id) & in_time_range)
        .join(distinct_df, columns, "semi")
    )
    log.append(distinct_df.join(existing_df, columns, "anti"), batch_id)
    return (
        log.read(landing_dates)
        .filter(col(BATCH_ID_COLUMN) == batch_id)
        .drop(BATCH_ID_COLUMN)
    )
