"""Exact set similarity join using prefix filtering.

Each set is sorted by ascending item frequency. Two sufficiently similar sets must share an item in their prefixes, so
frequent items, which sort last, generate no candidates (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Each candidate pair is then verified against the full sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tunelake.operators.joins import lookup_join, with_group_size
from tunelake.runtime.scratch import materialize

# Prevents floating-point error from rounding an exact integer bound up to the next integer.
_EPSILON = 1e-9


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *[name if name == "item" else f"{name}_{suffix}" for name in df.columns]
    )


def _is_canonical_order() -> Column:
    """Return a predicate that keeps one orientation of each pair: the smaller set on side a, with ties broken by key."""
    size_a, size_b = col("size_a"), col("size_b")
    return (size_a < size_b) | ((size_a == size_b) & (col("key_a") < col("key_b")))


def _select_prefix_items(sets: DataFrame, min_overlap_ratio: float) -> DataFrame:
    """Explode each set's prefix. Any set containing `min_overlap_ratio` of its items must include a prefix item."""
    prefix_length = col("size") - ceil(col("size") * min_overlap_ratio - _EPSILON) + 1
    return sets.select(
        "key",
        "size",
        posexplode(F.slice("items", 1, prefix_length.cast("int"))).alias(
            "place", "item"
        ),
    )


def _count_overlaps_by_array(
    items: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    items_by_frequency = sort_array(collect_list(struct("frequency", "item")))["item"]
    sets = materialize(
        with_group_size(items, "item", "frequency", spread_by="key")
        .groupBy("key")
        .agg(count("*").alias("size"), items_by_frequency.alias("items"))
        .filter(col("size") >= min_size)
    )
    overlap_factor = threshold / (1 + threshold)
    index_prefixes = _suffix_columns(
        _select_prefix_items(sets, 2 * overlap_factor), "a"
    )
    probe_prefixes = _suffix_columns(_select_prefix_items(sets, threshold), "b")
    max_overlap = least(col("size_a") - col("place_a"), col("size_b") - col("place_b"))
    min_overlap = (col("size_a") + col("size_b")) * overlap_factor - _EPSILON
    candidates = lookup_join(
        probe_prefixes, index_prefixes, ["item"], spread_by="key_b"
    ).filter(_is_canonical_order() & (max_overlap >= min_overlap))
    # Both sides of these two joins come directly from a shuffle, so adaptive query execution handles any skew.
    pairs = (
        candidates.select("key_a", "key_b")
        .distinct()
        .join(_suffix_columns(sets, "a"), "key_a")
        .join(_suffix_columns(sets, "b"), "key_b")
    )
    intersection_size = size(array_intersect("items_a", "items_b")).cast("long")
    return pairs.select(
        "key_a", "key_b", "size_a", "size_b", intersection_size.alias("shared")
    )


def _count_overlaps_by_join(
    items_with_size: DataFrame, threshold: float, max_array_size: int
) -> DataFrame:
    oversized_set_items = _suffix_columns(
        items_with_size.filter(col("size") > max_array_size), "b"
    )
    matches = lookup_join(
        oversized_set_items,
        _suffix_columns(items_with_size, "a"),
        ["item"],
        spread_by="key_b",
    )
    candidates = matches.filter(
        _is_canonical_order() & (col("size_a") >= col("size_b") * threshold - _EPSILON)
    )
    return candidates.groupBy("key_a", "key_b", "size_a", "size_b").agg(
        count("*").alias("shared")
    )


def _group_identical_sets(items: DataFrame, min_size: int) -> DataFrame:
    """Return each `key` with its `size` and the lowest key with an identical set (`leader`), using a 128-bit digest."""
    digests = [
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")
    ]
    sets = materialize(
        items.groupBy("key")
        .agg(count("*").alias("size"), *digests)
        .filter(col("size") >= min_size)
    )
    representatives = sets.groupBy("high", "low").agg(F.min("key").alias("leader"))
    return materialize(
        lookup_join(sets, representatives, ["high", "low"], spread_by="key").drop(
            "high", "low"
        )
    )


def _expand_to_all_keys(pairs: DataFrame, set_groups: DataFrame) -> DataFrame:
    """Expand pairs of representative keys to all unique pairs of their group members, with `key_a` < `key_b`."""
    pairs = materialize(
        pairs.withColumnsRenamed({"key_a": "leader_a", "key_b": "leader_b"})
    )
    members = set_groups.select("leader", "key")
    left_expanded = materialize(
        lookup_join(
            _suffix_columns(members, "a"), pairs, ["leader_a"], spread_by="key_a"
        )
    )
    return (
        lookup_join(
            left_expanded,
            _suffix_columns(members, "b"),
            ["leader_b"],
            spread_by="key_a",
        )
        .filter((col("leader_a") != col("leader_b")) | (col("key_a") < col("key_b")))
        .select(
            least("key_a", "key_b"), greatest("key_a", "key_b"), "shared", "jaccard"
        )
        .toDF("key_a", "key_b", "shared", "jaccard")
    )


def find_similar_sets(
    items: DataFrame, threshold: float, min_size: int = 1, max_array_size: int = 2000
) -> DataFrame:
    """Return all pairs (`key_a` < `key_b`) with `jaccard` >= `threshold`, along with their intersection size `shared`.

    `items` must contain distinct (`key`, `item`) rows. Sets larger than `max_array_size` are never collected into
    arrays; their overlaps are counted with a row-level join instead. Identical sets are deduplicated before the join,
    and the resulting pairs are then expanded back to all keys.
    """
    items = materialize(items)
    set_groups = _group_identical_sets(items, min_size)
    representatives = set_groups.filter(col("key") == col("leader"))
    items = materialize(
        lookup_join(items, representatives, ["key"], "semi", spread_by="item")
    )
    # Only sets at least this large can be similar to a set that exceeds `max_array_size`.
    large_sets = (
        items.groupBy("key")
        .agg(count("*").alias("size"))
        .filter(col("size") >= max_array_size * threshold)
    )
    large_sets = materialize(large_sets)
    oversized_sets = large_sets.filter(col("size") > max_array_size)
    if oversized_sets.isEmpty():
        overlaps = _count_overlaps_by_array(items, threshold, min_size)
    else:
        regular_set_items = lookup_join(
            items, oversized_sets, ["key"], "anti", spread_by="item"
        )
        large_set_items = lookup_join(
            items, large_sets.filter(col("size") >= min_size), ["key"], spread_by="item"
        )
        overlaps = _count_overlaps_by_array(regular_set_items, threshold, min_size)
        overlaps = overlaps.union(
            _count_overlaps_by_join(large_set_items, threshold, max_array_size)
        )
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    similar_pairs = overlaps.filter(jaccard >= threshold).select(
        "key_a", "key_b", "shared", jaccard.alias("jaccard")
    )
    duplicated_sets = (
        set_groups.filter(col("key") != col("leader"))
        .select("leader", "size")
        .distinct()
    )
    return _expand_to_all_keys(
        similar_pairs.union(
            duplicated_sets.select("leader", "leader", "size", lit(1.0))
        ),
        set_groups,
    )
