"""Integer encoding of string ids, for jobs that make many passes over a graph.

Integers take a third of the space in each shuffle, and Spark compares, hashes and aggregates them much faster.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, monotonically_increasing_id

from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import sort_range_partitioned
from tunelake.runtime.scratch import materialize
from tunelake.runtime.sizing import is_broadcastable


def _map_values(
    df: DataFrame, mapping: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Replace the values in `columns` using `mapping`, a two-column lookup table of (old value, new value)."""
    mapped = df
    for column in columns:
        spread_col = next(name for name in (*columns, *df.columns) if name != column)
        joined = lookup_join(
            mapped,
            mapping.toDF(column, "_value"),
            [column],
            spread_by=spread_col,
            keys_like=df,
        )
        mapped = joined.withColumn(column, col("_value")).select(*df.columns)
    return mapped


@dataclass(frozen=True)
class NumberedGraph:
    """Edges (`src`, `dst`) with node ids encoded as non-negative integers that preserve the original sort order."""

    edges: DataFrame
    numbers: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "NumberedGraph":
        """Encode the endpoints of `edges` as integers. The input is evaluated once, and duplicate edges are kept."""
        edges = materialize(edges.select("src", "dst"))
        ids = edges.select(explode(array("src", "dst")).alias("id")).distinct()
        id_mapping = materialize(
            sort_range_partitioned(ids, ["id"]).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        return cls(_map_values(edges, id_mapping, ("src", "dst")), id_mapping)

    def with_numbers(self, df: DataFrame, *columns: str) -> DataFrame:
        """Encode the ids in `columns` of the materialized `df` using this graph's mapping."""
        return _map_values(df, self.numbers, columns)

    def with_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the integers in `columns` back to the original ids."""
        # A salted join samples its input first, so materialize it to avoid recomputation.
        df = df if is_broadcastable(self.numbers) else materialize(df)
        return _map_values(df, self.numbers.select("number", "id"), columns)
