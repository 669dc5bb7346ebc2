"""Top-n selection and global row numbering. `order_by` must break all ties for results to be deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tunelake.functions import ColumnOrName
from tunelake.runtime.scratch import materialize
from tunelake.runtime.sizing import choose_partition_count


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows with a leading 1-based `rank` column. Each partition emits only its local top `n`."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    *,
    distinct: bool = False
) -> DataFrame:
    """Return each group's top `n` rows as (keys, 1-based `rank`, other columns). `distinct` deduplicates the rows.

    Spark also applies the limit before the shuffle (for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`),
    so a skewed group shuffles only its top `n` ranks from each input partition.
    """
    value_cols = [name for name in df.columns if name not in keys]
    rank = dense_rank() if distinct else row_number()
    ranked = (
        df.withColumn("rank", rank.over(Window.partitionBy(*keys).orderBy(*order_by)))
        .filter(col("rank") <= n)
        .select(*keys, col("rank").cast("long"), *value_cols)
    )
    return ranked.distinct() if distinct else ranked


def sort_range_partitioned(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally using a partition count based on the input size. Output files are written in sort order."""
    return df.repartitionByRange(
        choose_partition_count(df), *order_by
    ).sortWithinPartitions(*order_by)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using per-partition row counts.
    """
    temp_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered = materialize(sort_range_partitioned(df, order_by).withColumns(temp_cols))
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    return numbered.withColumn(
        output_col, col("_serial") + get(lit(offsets), "_range")
    ).drop(*temp_cols)
