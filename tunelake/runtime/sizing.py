"""Size estimates from Spark's plan statistics, and tuning decisions based on them. Nothing here triggers a job."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

BYTES_PER_TASK = 64 * 2**20
# A narrow row takes about 10 bytes in Parquet, but over 100 in each of a task's sort buffers or hash tables.
HELD_BYTES_PER_TASK = 4 * 2**20

# Below this input size, a separate task isn't worth the overhead, regardless of per-row cost.
_MIN_BYTES_PER_TASK = 128 * 2**10
# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size, in bytes, of the sources that `df` reads."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Tell whether `frame` is within `spark.sql.autoBroadcastJoinThreshold`, and so may be broadcast."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def choose_partition_count(df: DataFrame, *, held: bool = False) -> int:
    """Choose a partition count for `df`: about one per 64 MB of input, rounded to a multiple of the core count.

    Set `held` to target 4 MB when narrow rows all stay in memory, as in chained sorts or high-cardinality aggregations.
    Small inputs are capped at the shuffle partition count, which is also the fallback when the size is unknown.
    """
    spark = df.sparkSession
    input_bytes = get_input_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = get_shuffle_partitions(spark)
    if input_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions
    num_tasks = input_bytes / (HELD_BYTES_PER_TASK if held else BYTES_PER_TASK)
    return num_cores * round(num_tasks / num_cores) or max(
        min(num_cores, shuffle_partitions), math.ceil(num_tasks)
    )


def small_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return a config that caps the file split size so each split fits in an in-memory sort or hash table."""
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(
            min(current_max_bytes, 6 * HELD_BYTES_PER_TASK)
        )
    }


def repartition_small_input(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work. `key_cols` should identify a row.

    Each archive or Parquet row group is read by a single task, so an input with only a few leaves most cores idle.
    A large input already has enough parallelism and is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(df)
    num_tasks = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, *key_cols)
        if num_tasks > 1 and input_bytes < num_cores * BYTES_PER_TASK
        else df
    )


def sample_with_file_pruning(
    df: DataFrame, value: Column, fraction: float, min_files: int
) -> DataFrame:
    """Select `value` from a sample of approximately `fraction` of the rows.

    `DataFrame.sample` still reads every row, so when `df` is a direct scan of many files, the scan is first pruned
    to a pseudorandom subset of roughly `min_files` or more.
    """
    if fraction >= 1:
        return df.select(value)
    is_file_scan = df._jdf.queryExecution().analyzed().metadataOutput().size() == 1
    num_buckets = (
        int(min(1 / fraction, len(df.inputFiles()) / min_files)) if is_file_scan else 1
    )
    if num_buckets <= 1:
        return df.select(value).sample(fraction, seed=0)
    is_sampled_file = (
        xxhash64(df.metadataColumn("_metadata")["file_path"]) % num_buckets == 0
    )
    return (
        df.filter(is_sampled_file)
        .select(value)
        .sample(min(1.0, fraction * num_buckets), seed=0)
    )
