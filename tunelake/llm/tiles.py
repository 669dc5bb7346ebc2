"""Pairwise comparison of rows within buckets, without loading a large bucket into a single task.

Each bucket is hash-partitioned into blocks of bounded size, and each pair of blocks to compare forms a tile. A typical
bucket is a single tile. A skewed bucket is split into many tiles, which are distributed across the cluster and
together cover each of its row pairs exactly once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tunelake.operators.joins import lookup_join
from tunelake.runtime.scratch import materialize
from tunelake.runtime.sizing import get_shuffle_partitions

# Takes a tile's rows and the row indices of its two blocks. For a self-comparison, the same array is passed twice.
TileComparison = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def _assign_blocks(entries_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each entry a `block` and the number of blocks to compare it with, dropping buckets that have no pairs."""
    is_probe = col("visiting")
    n_index = col("own_blocks")
    n_probe = col("guest_blocks")
    counts = [
        ceil(count_if(flag) / block_rows).cast("int") for flag in (~is_probe, is_probe)
    ]
    sizes_df = (
        entries_df.groupBy("bucket")
        .agg(count("*"), *counts)
        .toDF("bucket", "size", "own_blocks", "guest_blocks")
    )
    node_hash = F.hash("node")
    candidate_buckets_df = materialize(
        sizes_df.filter((col("size") > 1) & (n_index > 0))
    )
    return lookup_join(
        entries_df, candidate_buckets_df, ["bucket"], spread_by="node"
    ).select(
        "bucket",
        "node",
        when(is_probe, n_index + pmod(node_hash, n_probe))
        .otherwise(pmod(node_hash, n_index))
        .alias("block"),
        when(is_probe, n_index).otherwise(n_index + n_probe).alias("partners"),
    )


def compare_in_tiles(
    entries_df: DataFrame,
    compare: TileComparison,
    schema: str,
    *,
    block_rows: int,
    payload: DataFrame | None = None
) -> DataFrame:
    """Apply `compare`, which returns rows of `schema`, to every tile of `entries_df` (`bucket`, `node`, `visiting`).

    Probe rows (`visiting` is true) are compared with the bucket's index rows (`visiting` is false), but not with each
    other. `payload` provides additional columns, joined on `node`.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low, high = (part.as_py() for part in key)
        blocks = tile["block"].to_numpy()
        low_indices = np.flatnonzero(blocks == low)
        return compare(
            tile,
            low_indices,
            low_indices if low == high else np.flatnonzero(blocks == high),
        )

    blocks_df = _assign_blocks(entries_df, block_rows)
    tile_key = ["bucket", "low", "high"]
    return (
        (blocks_df if payload is None else blocks_df.join(payload, "node"))
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "partners")
        # Tiles are small but expensive to process. Fix the partition count so that AQE doesn't coalesce them by size.
        .repartition(get_shuffle_partitions(entries_df.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, schema)
    )
