"""Deduplicate lines across documents, using only Spark's built-in functions.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by document and position, so a single pass sees each
line's first document before any later ones. The result is joined back as a compressed bitmap per document, not as text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_or,
    bitwise_not,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    getbit,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tunelake.llm.corpus import unique_column_name
from tunelake.operators.joins import SALT_COLUMN, HotKeys
from tunelake.runtime.scratch import materialize, stores_result
from tunelake.runtime.sizing import is_broadcastable

_LINE_HASH_COLUMNS = ["line_high", "line_low"]
_WORD_BITS = 64
_KEEP_ALL = -1
# Rows with a null id are treated as a single document that sorts last.
_NULL_ID_SENTINEL = 2**63 - 1


def _row_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the join key between a row and its bitmap. The text hash distinguishes rows that share an id."""
    return {
        "document": coalesce(col(id_column).cast("long"), lit(_NULL_ID_SENTINEL)),
        "text_hash": xxhash64(text_column),
    }


def _ascii_lowercase(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent there and much faster than `translate`."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _get_line_occurrences(
    documents: DataFrame, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    """Return the row key, position and hash of every line with at least `min_chars` characters after trimming."""
    row_key = _row_key(id_column, text_column)
    return (
        documents.select(
            *(key.alias(name) for name, key in row_key.items()),
            col(text_column).alias("text"),
        )
        .select(*row_key, posexplode(split("text", "\n")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(string.whitespace)))
        .filter(length("line") >= min_chars)
        .withColumn("line", _ascii_lowercase(col("line")))
        .withColumns(
            {
                name: xxhash64(lit(seed), "line")
                for seed, name in enumerate(_LINE_HASH_COLUMNS)
            }
        )
        .drop("line")
    )


def _find_duplicate_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Return the occurrences outside each line's first document. The input should be materialized.

    To avoid skew, hot lines are salted across several range partitions. Their first document is found by a map-side
    aggregation and replicated to every salt value as an extra row that sorts first.
    """
    hot_keys = HotKeys.find(occurrences_df, _LINE_HASH_COLUMNS)
    first_docs_df = (
        occurrences_df.filter(hot_keys.includes())
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.min("document").alias("document"))
    )
    salted_df = hot_keys.scatter(occurrences_df, "document").unionByName(
        hot_keys.replicate(first_docs_df), allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*_LINE_HASH_COLUMNS, SALT_COLUMN)
        .orderBy("document", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_df.repartitionByRange(*_LINE_HASH_COLUMNS, SALT_COLUMN)
        .withColumn("first_document", first("document").over(window))
        .filter(col("document") > col("first_document"))
    )


@stores_result
def keep_bitmaps(
    documents: DataFrame,
    *,
    min_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a `keep` bitmap for every text with lines to drop, keyed by `document` and `text_hash`.

    Bit `i % 64` of word `i // 64` is set if line i is kept. `keep` is a sparse map from word index to word that omits
    words with all bits set.
    """
    occurrences_df = materialize(
        _get_line_occurrences(documents, min_chars, id_column, text_column)
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("position") % _WORD_BITS
    )
    return (
        _find_duplicate_occurrences(occurrences_df)
        .groupBy(
            "document",
            "text_hash",
            (col("position") / _WORD_BITS).cast("int").alias("word"),
        )
        .agg(bitwise_not(bit_or(bit_mask)).alias("bits"))
        .groupBy("document", "text_hash")
        .agg(
            map_from_entries(sort_array(collect_list(struct("word", "bits")))).alias(
                "keep"
            )
        )
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter lines one bitmap word at a time, because each map lookup is a linear scan."""
    word_indices = sequence(lit(0), (size(lines) / _WORD_BITS).cast("int"))
    words = transform(
        word_indices,
        lambda word_idx: coalesce(try_element_at(bitmap, word_idx), lit(_KEEP_ALL)),
    )

    def filter_chunk(word: Column, word_idx: Column) -> Column:
        return F.filter(
            F.slice(lines, word_idx * _WORD_BITS + 1, _WORD_BITS),
            lambda _, bit: getbit(word, bit) == 1,
        )

    return when(bitmap.isNull(), lines).otherwise(
        flatten(transform(words, filter_chunk))
    )


def deduplicate_lines(
    documents: DataFrame,
    *,
    min_chars: int = 10,
    with_counts: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove from each text the lines that also appear in a document with a smaller id.

    `with_counts` adds `n_lines` (before deduplication) and `n_dropped`, overwriting existing columns with those names.
    All other columns pass through. Empty input produces empty output.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Lines with fewer than `min_chars` code
    points after trimming are always kept, as are duplicates within a line's first document.

    No rows are dropped, even if all their lines are removed. A null or empty text counts as one line and is unchanged.
    Rows that share an id are treated as one document and are not deduplicated against each other; null ids sort last.
    Texts are shuffled once for the join with their bitmaps, or not at all if the bitmaps are small enough to broadcast.
    """
    document_column, hash_column, bitmap_column, lines_column, kept_column = (
        unique_column_name(documents, name)
        for name in ("document", "text_hash", "keep", "lines", "kept")
    )
    bitmaps_df = keep_bitmaps(
        documents, min_chars=min_chars, id_column=id_column, text_column=text_column
    )
    # Bitmaps are much smaller than their documents, so a hash join fits in memory where a sort-merge join would spill.
    bitmaps_df = bitmaps_df.toDF(document_column, hash_column, bitmap_column).hint(
        "broadcast" if is_broadcastable(bitmaps_df) else "shuffle_hash"
    )
    join_key = _row_key(id_column, text_column)
    n_lines, n_kept = (
        coalesce(array_size(name), lit(1)).cast("long")
        for name in (lines_column, kept_column)
    )
    count_columns = (
        {"n_lines": n_lines, "n_dropped": n_lines - n_kept} if with_counts else {}
    )
    return (
        documents.join(
            bitmaps_df,
            [
                join_key["document"] == col(document_column),
                join_key["text_hash"] == col(hash_column),
            ],
            "left",
        )
        .withColumn(lines_column, split(text_column, "\n"))
        .withColumn(
            kept_column, _filter_lines_by_bitmap(col(lines_column), col(bitmap_column))
        )
        .withColumns({text_column: array_join(kept_column, "\n")} | count_columns)
        .drop(document_column, hash_column, bitmap_column, lines_column, kept_column)
    )
