"""Bloom filter joins, for when most rows have no match and the lookup table is too large to broadcast.

A size-bounded Bloom filter of the lookup keys is broadcast instead, and only the rows that pass it are shuffled for
the exact join. A saturated filter yields more false positives, which affects performance but never the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tunelake.operators.joins import lookup_join, require_same_key_types
from tunelake.runtime.sizing import is_broadcastable

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**20


def split_by_possible_match(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches in `lookup` and definite non-matches."""
    require_same_key_types(rows, lookup, on)
    key_hash = xxhash64(*on)
    word_index = pmod(
        key_hash, lit(min(_MAX_WORDS, lookup.count() // _KEYS_PER_WORD + 1))
    )
    bit_positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (46, 52, 58)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter_df = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = rows.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
        ~might_match
    ).select(*rows.columns)


def screened_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` with a Bloom filter pre-filter to avoid shuffling unmatched rows.

    Both inputs are read more than once, so they should be materialized.
    """
    if how not in ("inner", "semi", "anti"):
        raise ValueError(f"a {how} join can't be screened")
    if is_broadcastable(lookup):
        return lookup_join(rows, lookup, on, how, spread_by=spread_by)
    candidates_df, unmatched_df = split_by_possible_match(rows, lookup, on)
    joined_df = lookup_join(
        candidates_df, lookup, on, how, spread_by=spread_by, keys_like=keys_like
    )
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df
