"""Aggregations that combine on the map side, so a hot key costs one shuffled row per input partition."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from tunelake.functions import ColumnOrName
from tunelake.functions.missing import is_missing, null_to_zero, normalize_missing


def merge_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate to one row per non-null key, taking the maximum of each column. NaN is treated as null.

    Spark prunes the aggregates of columns that aren't used downstream.
    """
    max_exprs = [
        F.max(normalize_missing(field)).alias(field.name)
        for field in df.schema
        if field.name != key
    ]
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*max_exprs)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the `order_by` columns of each key's maximum row, comparing the columns in order with nulls lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def count_missing(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each group's rows (`row_count`) and the missing values in every non-grouping column, in a single pass."""
    missing_counts = [
        count_if(is_missing(field)).alias(field.name)
        for field in df.schema
        if field.name not in by
    ]
    return df.groupBy(*by).agg(count("*").alias("row_count"), *missing_counts)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    parts = list(dfs)
    if len(parts) <= 1:
        return parts[0]
    middle = len(parts) // 2
    return union_by_name(parts[:middle]).unionByName(
        union_by_name(parts[middle:]), allowMissingColumns=True
    )


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames of numeric totals into one row. Null totals become 0."""
    unioned = union_by_name(totals)
    return unioned.agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in unioned.columns]
    )
