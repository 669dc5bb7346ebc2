"""Store a corpus as grammar-compressed token ids, sorted by document id, with random access to any token range.

A store is a directory on any file system that Spark can access:

    shards/         Parquet with one row per shard: its document ids and lengths, and its `Grammar`
    manifest.json   the start position of each part (the shards written by one task); written last

Token ids are returned as binary values of little-endian unsigned 32-bit integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from tunelake.llm.arrays import split_bytes, lengths_to_offsets
from tunelake.llm.corpus import sanitize_text
from tunelake.llm.document_ids import (
    TokenizerFile,
    map_text_partitions,
    iter_token_runs,
)
from tunelake.llm.grammar import Grammar
from tunelake.operators.ranking import sort_range_partitioned
from tunelake.runtime import files

_SHARD_SCHEMA = "part long, part_offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, grammar binary"
# Keep row groups small: readers load one at a time and skip those outside the requested range.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. `part_starts` holds each file's start position, then the total token count."""

    shards: DataFrame
    part_starts: np.ndarray

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at `path`. Raise `FileNotFoundError` if it is missing or incomplete."""
        manifest = files.read_json(spark, f"{path}/manifest.json")
        if manifest is None:
            raise FileNotFoundError(f"{path} holds no finished token store")
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"),
            np.array(manifest["part_starts"]),
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `tokens`, with no shuffle."""
        part_starts = self.part_starts

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, position, grammar in _iter_shards(batches, part_starts):
                lengths = shard["doc_tokens"].values
                offsets = lengths_to_offsets(lengths.to_numpy())
                metadata = {
                    "doc_id": shard["doc_ids"].values,
                    "start": position + offsets[:-1],
                    "n_tokens": lengths,
                }
                yield pa.record_batch(
                    metadata
                    | {
                        "tokens": split_bytes(grammar.expand(), offsets).cast(
                            pa.binary()
                        )
                    }
                )

        return self.shards.mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, tokens binary"
        )

    def stretch(self, start: int, stop: float = math.inf) -> DataFrame:
        """Return the token ids in the range [`start`, `stop`), as one row (`start`, `tokens`) per overlapping shard.

        Only those shards are decoded, and within them only the symbols that overlap the range.
        """
        part_starts = self.part_starts
        start, stop = (
            int(np.clip(position, 0, part_starts[-1])) for position in (start, stop)
        )
        first_part, last_part = (
            int(np.searchsorted(part_starts, position, "right")) - 1
            for position in (start, stop)
        )
        part, offset = col("part"), col("part_offset")
        pruned_df = self.shards.filter(
            part.between(first_part, last_part)
            & (
                (part > first_part)
                | (offset + col("n_tokens") > start - int(part_starts[first_part]))
            )
            & ((part < last_part) | (offset < stop - int(part_starts[last_part])))
        )

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, position, grammar in _iter_shards(batches, part_starts):
                if len(
                    tokens := grammar.expand(max(start - position, 0), stop - position)
                ):
                    yield pa.record_batch(
                        {"start": [max(start, position)], "tokens": [tokens.tobytes()]}
                    )

        return pruned_df.select("part", "part_offset", "grammar").mapInArrow(
            decode_range, "start long, tokens binary"
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], part_starts: np.ndarray
) -> Iterator[tuple[pa.Scalar, int, Grammar]]:
    """Yield each shard with its global token offset and deserialized grammar."""
    for batch in batches:
        for shard in batch.to_struct_array():
            position = (
                int(part_starts[shard["part"].as_py()]) + shard["part_offset"].as_py()
            )
            yield shard, position, Grammar.from_bytes(shard["grammar"].as_py())


def write_token_store(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    shard_tokens: int = 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize each full text, append `end_id`, and write a new store at `path`. Fail if one already exists.

    Texts are shuffled once, to range-partition them by id. A shard ends with the document that brings its size to at
    least `shard_tokens`, so documents are never split. Null or empty text is stored as just `end_id`. Every row is
    stored: null ids sort last, and rows with the same id are ordered by text hash. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = documents_df.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for run in iter_token_runs(batches, tokenizer, end_id, shard_tokens):
            metadata = {
                "part": [run.part],
                "part_offset": [offset],
                "n_tokens": [len(run.tokens)],
            }
            doc_ids = pa.ListArray.from_arrays([0, len(run.doc_ids)], run.doc_ids)
            grammar = Grammar.compress(run.tokens).to_bytes()
            yield pa.record_batch(
                metadata
                | {
                    "doc_ids": doc_ids,
                    "doc_tokens": [run.lengths],
                    "grammar": [grammar],
                }
            )
            offset += len(run.tokens)

    texts_df = documents_df.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    # Use the input partition id as the last sort key, so range partitioning can split even large runs of identical rows.
    keyed_df = texts_df.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = sort_range_partitioned(
        keyed_df, [asc_nulls_last("doc_id"), "text_hash", "origin"]
    )
    map_text_partitions(sorted_df, build_shards, _SHARD_SCHEMA).write.options(
        **_ROW_GROUP_OPTIONS
    ).parquet(f"{path}/shards")

    sizes = dict(
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    part_starts = lengths_to_offsets(
        [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)]
    )
    manifest = {
        "tokenizer": Path(tokenizer_path).name,
        "end_id": end_id,
        "part_starts": part_starts.tolist(),
    }
    files.write_json_atomic(spark, f"{path}/manifest.json", manifest)
    return TokenStore.open(spark, path)
