"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle. It cannot
when one side is cached or was just aggregated on the join key, so this module salts hot keys explicitly. A lookup table
with many duplicates of one key is by definition not aggregated, so skew on that side is left to AQE.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tunelake.runtime.sizing import (
    sample_with_file_pruning,
    get_input_bytes,
    is_broadcastable,
    get_shuffle_partitions,
    choose_partition_count,
)

SALT_COLUMN = "_salt"

# With more shuffle partitions, a smaller key can skew one of them, so detecting it takes a larger sample.
_SAMPLE_BYTES_PER_PARTITION = 64 * 2**10
_MIN_SAMPLE_SHARE = 1e-5
# A key large enough to skew a partition appears in this many sampled files, even if the table is sorted by that key.
_SAMPLE_FILES_PER_PARTITION = 4
# In a small sample, one or two occurrences of a key are not evidence of skew.
_MIN_HOT_COUNT = 2


@dataclass(frozen=True)
class HotKeys:
    """Join keys frequent enough to skew a shuffle partition. `hashes` maps each key's hash to its salt count."""

    on: Sequence[str]
    hashes: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, on: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys from a sample. Estimation errors affect partition balance, never the join result."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        fraction = max(
            _MIN_SAMPLE_SHARE,
            num_partitions
            * _SAMPLE_BYTES_PER_PARTITION
            / max(1, get_input_bytes(rows)),
        )
        sample = sample_with_file_pruning(
            rows,
            xxhash64(*on).alias("hash"),
            fraction,
            _SAMPLE_FILES_PER_PARTITION * num_partitions,
        )
        # Fewer than 2 * num_partitions keys can each exceed half a partition, so the limit never drops a hot key.
        counts = dict(
            sample.rollup("hash")
            .count()
            .orderBy(desc("count"))
            .limit(2 * num_partitions + 1)
            .collect()
        )
        threshold = max(_MIN_HOT_COUNT, counts.pop(None, 0) / (2 * num_partitions))
        hot_counts = {key: count for key, count in counts.items() if count > threshold}
        return cls(
            on,
            {
                key: math.ceil(2 * count / threshold)
                for key, count in hot_counts.items()
            },
        )

    def includes(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.on).isin(list(self.hashes))

    def _salt_count(self) -> Column:
        """Return the salt count for each row's key, or 1 if the key is not hot.

        Salt counts total only a few per partition, so there are few distinct counts and each uses one hash set lookup.
        """
        key_hash = xxhash64(*self.on)
        count_expr = when(~self.includes(), 1)
        for num_salts in sorted(set(self.hashes.values())):
            count_expr = count_expr.when(
                key_hash.isin(
                    [
                        hot_hash
                        for hot_hash, count in self.hashes.items()
                        if count == num_salts
                    ]
                ),
                num_salts,
            )
        return count_expr.otherwise(1)

    def scatter(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salts.

        The salt hashes the input partition id along with `spread_by`, so exact duplicates are distributed too. Unlike a
        random salt, it is deterministic across task retries.
        """
        return rows.withColumn(
            SALT_COLUMN,
            pmod(F.hash(spread_by, spark_partition_id()), self._salt_count()),
        )

    def scatter_by_value(self, rows: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Add a salt column derived from `value_cols`, so a hot key's rows with equal values get the same salt."""
        return rows.withColumn(
            SALT_COLUMN, pmod(F.hash(*value_cols), self._salt_count())
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row with a hot key once per salt."""
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salt_count() - 1))
        )


def require_same_key_types(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> None:
    """Raise `TypeError` if a join key has a different type on each side.

    Hot keys are matched by hash, and equal values of different types hash differently.
    """
    for name in on:
        left_type, right_type = (
            df.schema[name].dataType.simpleString() for df in (rows, lookup)
        )
        if left_type != right_type:
            raise TypeError(
                f"join key {name} is {left_type} on one side and {right_type} on the other"
            )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to `lookup`, broadcasting it if it is small enough and salting hot keys otherwise.

    `spread_by` names a column of `rows` that varies within a join key. Pass `keys_like` to sample it instead of `rows`
    when `rows` is streaming or expensive to recompute.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join can't be salted")
    require_same_key_types(rows, lookup, on)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    hot_keys = HotKeys.find(rows if keys_like is None else keys_like, on)
    if not hot_keys.hashes:
        return rows.join(lookup, list(on), how)
    return (
        hot_keys.scatter(rows, spread_by)
        .join(hot_keys.replicate(lookup), [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition `rows` by `key`, so that a finer-grained aggregation and subsequent windows share one shuffle.

    If any key is hot, `rows` is returned unchanged so that the aggregation reduces that key before it reaches a single
    task. Inputs small enough for one task skip skew detection. Each downstream operator buffers a whole partition in
    its own sort, so the partition count scales with the input size.
    """
    if is_broadcastable(rows):
        return rows.repartition(key)
    return (
        rows
        if HotKeys.find(rows, [key]).hashes
        else rows.repartition(choose_partition_count(rows, held=True), key)
    )


def with_group_size(
    rows: DataFrame, key: str, output_col: str, *, spread_by: str
) -> DataFrame:
    """Add the row count of each row's non-null key. Unlike a window, this never moves a whole group to one task."""
    group_sizes = rows.groupBy(key).agg(F.count("*").alias(output_col))
    return lookup_join(rows, group_sizes, [key], spread_by=spread_by).select(
        *rows.columns, output_col
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, *, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins materialized `rows` to a lookup table, for use in iterative jobs.

    If `rows` is large, it is salted, shuffled, sorted and cached once, so each iteration shuffles only the lookup side.
    """
    if is_broadcastable(rows):
        yield lambda lookup: rows.join(lookup, key)
        return
    hot_keys = HotKeys.find(rows, [key])
    partitioned = (
        hot_keys.scatter(rows, spread_by)
        .repartition(choose_partition_count(rows), key, SALT_COLUMN)
        .sortWithinPartitions(key, SALT_COLUMN)
    )

    def join(lookup: DataFrame) -> DataFrame:
        require_same_key_types(rows, lookup, [key])
        return partitioned.join(
            hot_keys.replicate(lookup).hint("merge"), [key, SALT_COLUMN]
        ).drop(SALT_COLUMN)

    partitioned.persist()
    try:
        yield join
    finally:
        partitioned.unpersist()
