"""Narrow transformations that reshape rows without a shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
)

_BLOCK_SIZE = 1024


def prefix_columns(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Add `prefix` to the names of `columns`, preserving column order."""
    return df.withColumnsRenamed({name: prefix + name for name in columns})


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter on it. Wrapping the expression in a
    generator prevents this.
    """
    return df.withColumn(output_col, explode(array(expr)))


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Replace `array_col` with one row per pair of an earlier (`first_col`) and a later (`second_col`) element.

    Intended for results that inherently require all pairs within a row's array. The pairs are streamed from two
    generators, so they are never all held in memory.
    """
    later_elements = F.slice(array_col, col("_index") + 2, size(array_col))
    return (
        df.select("*", posexplode(array_col).alias("_index", first_col))
        .withColumn(second_col, explode(later_elements))
        .drop(array_col, "_index")
    )


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Repeat each row with `output_col` from 1 to `end_col` inclusive, exploding in blocks to bound the array size."""
    blocks = df.withColumn(
        output_col, explode(sequence(lit(1), end_col, lit(_BLOCK_SIZE)))
    )
    return blocks.withColumn(
        output_col,
        explode(
            sequence(output_col, least(end_col, col(output_col) + _BLOCK_SIZE - 1))
        ),
    )
