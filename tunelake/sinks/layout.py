"""File layout optimizations for data skipping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tunelake.operators.ranking import sort_range_partitioned


def cluster_by_range(df: DataFrame, cluster_col: str, tiebreak_col: str) -> DataFrame:
    """Range-partition and sort by `cluster_col` so that filters can skip files using Parquet min/max statistics.

    Spark accepts `CLUSTER BY` on a Parquet table but ignores it. `tiebreak_col` lets a skewed value span several
    files, and the input partition ID does the same for exact duplicate rows.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return sort_range_partitioned(
        tagged_df, [cluster_col, tiebreak_col, "_origin"]
    ).drop("_origin")
