"""Near-duplicate detection using SimHash fingerprints and an exact Hamming distance search.

The search uses multi-index hashing from Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
If two fingerprints differ in at most d bits, one of their m segments differs in at most d // m. Each fingerprint
therefore probes the buckets within that radius of its segments, and candidates are verified on the full distance.
"""

import functools
import itertools
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tunelake.functions import ColumnOrName
from tunelake.llm.arrays import apply_kernel
from tunelake.llm.components import compute_star_edges, with_component_id
from tunelake.llm.corpus import sanitize_text, unique_column_name
from tunelake.llm.tiles import compare_in_tiles
from tunelake.operators.joins import lookup_join
from tunelake.runtime.scratch import materialize, stores_result
from tunelake.runtime.sizing import is_broadcastable

_FINGERPRINT_BITS = 64
_SEED = 42
# Split text at word boundaries into chunks small enough that the per-bit counts fit in a uint16.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def _count_bit_votes(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    """Return, for each bit position, the number of shingle hashes with the bit set minus the number with it clear."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)),
        "<u8",
    )
    set_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint16)
    )
    return set_counts * np.int64(2) - len(hashes)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    votes, words, n_words = np.zeros(_FINGERPRINT_BITS, np.int64), [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words, n_words = words[
            max(0, len(words) - shingle_words + 1) :
        ] + new_words, n_words + len(new_words)
        votes += _count_bit_votes(
            zip(
                *(
                    itertools.islice(words, offset, None)
                    for offset in range(shingle_words)
                )
            )
        )
    if 0 < n_words < shingle_words:
        votes = _count_bit_votes([words])
    return np.packbits(votes > 0).tobytes()


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count once per occurrence. A text with
    fewer than `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        hashes = (
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(hashes), "<i8"))

    return apply_kernel(lambda: kernel, sanitize_text(text), "long")


def _verify_candidates(
    max_distance: int, tile: pa.Table, first: np.ndarray, second: np.ndarray
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    distances = np.bitwise_count((nodes[first, None] ^ nodes[second]).view(np.uint64))
    left, right = np.nonzero(distances <= max_distance)
    return pa.table(
        list(compute_star_edges(nodes[first[left]], nodes[second[right]])),
        ["src", "dst"],
    )


@dataclass(frozen=True)
class HammingSearch:
    """Links fingerprints within a Hamming distance of `max_distance`. The other fields only affect performance.

    Segments should be about log2(number of fingerprints) bits wide, so two segments suit billions of fingerprints.
    Each task compares two blocks of about `block_rows` fingerprints at a time.
    """

    max_distance: int = 3
    segments: int = 2
    block_rows: int = 1024

    def _lookups(self, nodes_df: DataFrame, radii: range) -> DataFrame:
        """Return the buckets at the given Hamming distances from each segment of each node.

        Only buckets with a lower segment value are probed. No pair is missed, because the node with the higher segment
        value finds the other.
        """
        node, segment_specs = col("node"), []
        for bits in np.array_split(
            np.left_shift(1, np.arange(_FINGERPRINT_BITS, dtype=np.int64)),
            self.segments,
        ):
            bits = bits.tolist()
            flip_masks = [
                sum(subset)
                for radius in radii
                for subset in itertools.combinations(bits, radius)
            ]
            mask = lit(sum(bits)).cast("long")
            segment_specs.append(
                struct(
                    mask.alias("mask"),
                    lit(flip_masks).cast("array<long>").alias("flips"),
                )
            )
        segment = node.bitwiseAND(col("mask"))
        neighbor = segment.bitwiseXOR(col("flip"))
        return (
            nodes_df.select(node, inline(array(*segment_specs)))
            .select(node, "mask", explode("flips").alias("flip"))
            .filter(neighbor <= segment)
            .select(
                xxhash64("mask", neighbor).alias("bucket"),
                node,
                (col("flip") != 0).alias("visiting"),
            )
        )

    def links(self, nodes_df: DataFrame) -> DataFrame:
        """Return materialized edges (`src`, `dst`) between the distinct `node` values.

        The edges yield the same connected components as the full set of pairs within `max_distance`.
        """
        index_df = self._lookups(nodes_df, range(1))
        probes_df = self._lookups(
            nodes_df, range(1, self.max_distance // self.segments + 1)
        )
        entries_df = index_df.union(
            materialize(probes_df.join(index_df, "bucket", "semi"))
        )
        verify = functools.partial(_verify_candidates, self.max_distance)
        return materialize(
            compare_in_tiles(
                entries_df, verify, "src long, dst long", block_rows=self.block_rows
            )
        )


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    search: HammingSearch,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `id`, `text_hash` and fingerprint (`node`), with its group's `component` and `component_id`."""
    columns = (
        col(id_column),
        xxhash64(text_column),
        fingerprint(text_column, shingle_words),
    )
    hashed_df = materialize(documents.select(*columns).toDF("id", "text_hash", "node"))
    nodes_df = materialize(hashed_df.groupBy("node").agg(F.min("id").alias("first_id")))
    return lookup_join(
        hashed_df,
        with_component_id(nodes_df, search.links(nodes_df)),
        ["node"],
        spread_by="id",
    )


@stores_result
def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    search: HammingSearch = HammingSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts are read once and never shuffled, and fingerprints are deduplicated before the search. Null and blank texts
    all have fingerprint 0, so they form one group. Every row is treated as a separate document, even if its id is null
    or duplicated; `component_id` is null only if every id in the group is null. Other columns are ignored, and empty
    input produces empty output.
    """
    groups_df = _assign_duplicate_groups(
        documents, shingle_words, search, id_column, text_column
    )
    return groups_df.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def _row_key(id_column: str, text_hash: Column) -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties by text hash."""
    return struct(
        isnull(id_column).alias("lacks_id"),
        col(id_column).alias("id"),
        text_hash.alias("text_hash"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    search: HammingSearch = HammingSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Null ids sort last, and ties are broken by the smaller text hash. If several rows share both id and text, an
    arbitrary one is kept.
    """

    @stores_result
    def select_representatives() -> DataFrame:
        groups_df = _assign_duplicate_groups(
            documents, shingle_words, search, id_column, text_column
        )
        counts_df = groups_df.groupBy(
            "component", _row_key("id", col("text_hash")).alias("key")
        ).count()
        return (
            counts_df.groupBy("component")
            .agg(F.min(struct("key", "count")).alias("first"))
            .select("first.*")
        )

    join_key = unique_column_name(documents, "key")
    representatives_df = select_representatives()
    keys_df = representatives_df.select(col("key").alias(join_key))
    keyed_df = documents.withColumn(
        join_key, _row_key(id_column, xxhash64(text_column))
    )
    kept_df = keyed_df.join(
        keys_df.hint("broadcast" if is_broadcastable(keys_df) else "shuffle_hash"),
        join_key,
        "semi",
    )
    # Dropping exact duplicates requires sorting the texts, so skip it when there are none.
    has_duplicates = not representatives_df.filter(col("count") > 1).isEmpty()
    return (kept_df.dropDuplicates([join_key]) if has_duplicates else kept_df).drop(
        join_key
    )
