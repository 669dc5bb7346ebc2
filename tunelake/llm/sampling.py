"""Deterministic, bounded-size sampling for model training, independent of how the input is partitioned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**53


def sample_by_hash(df: DataFrame, fraction: Column | float, limit: int) -> DataFrame:
    """Sample about `fraction` of the distinct rows, selected and ordered by hash, up to `limit` rows.

    The fraction is applied as a map-side filter, so little more than the sample itself is shuffled.
    """
    scaled_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE / fraction
    return (
        df.filter(scaled_hash < 1)
        .distinct()
        .orderBy(scaled_hash, *df.columns)
        .limit(limit)
    )
