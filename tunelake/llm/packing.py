"""Pack documents into full training sequences with balanced compute cost.

With per-document attention masking, a segment of n tokens costs n for the dense layers plus a multiple of n^2 for
attention. Two full sequences can therefore differ widely in cost, and a training step waits for the slowest one. To
balance them, segments are assigned longest first, each to the lowest-cost sequence with enough remaining capacity.

Documents are packed in bounded-size pools within each partition, so neither text nor tokens are shuffled.
"""

import heapq
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from tunelake.llm.arrays import lengths_to_offsets
from tunelake.llm.corpus import sanitize_text
from tunelake.llm.document_ids import (
    TOKEN_DTYPE,
    TokenizerFile,
    TokenRun,
    map_text_partitions,
    iter_token_runs,
)
from tunelake.runtime.sizing import get_input_bytes

_SEGMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "cost": pa.float64(),
        "pieces": pa.list_(_SEGMENT_TYPE),
        "tokens": pa.binary(),
    }
)
_SEQUENCES_PER_BATCH = 512
# Every task adds a padded sequence and has to warm up its own tokenizer cache. Partitions are therefore coalesced up to
# the minimum size, and up to the target size when that leaves no core idle.
_MIN_PARTITION_BYTES = 2**20
_TARGET_PARTITION_BYTES = 24 * 2**20


class DocumentSegment(NamedTuple):
    """A span of `length` tokens beginning at `start`, from the document at index `document` in a pool."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class SequenceSpec:
    """The token capacity and cost model of a training sequence.

    `attention_weight` is the cost of a token pair relative to the cost of a single token. For a causal transformer with
    hidden size d it is about 1 / (12 d); the default assumes a hidden size of 1,024.
    """

    capacity: int = 2048
    attention_weight: float = 1 / 12288

    def cost(self, length: int) -> float:
        """Estimate the training cost of a segment of `length` tokens."""
        return length + self.attention_weight * length**2

    def padded_length(self, n_tokens: int) -> int:
        """Return the length after padding: `n_tokens` if it is a power of two, otherwise the full capacity."""
        return n_tokens if n_tokens.bit_count() == 1 else self.capacity


def pack_balanced(
    lengths: Sequence[int], shape: SequenceSpec
) -> list[list[DocumentSegment]]:
    """Pack documents of the given lengths into the minimum number of sequences, balancing their cost.

    Full sequences are first split off the start of long documents. After that, a segment is split only if it fits in no
    sequence: it fills the one with the most free space, and the remainder is requeued. Ties go to the earlier document
    and sequence.
    """
    capacity, full_sequences, pending = shape.capacity, [], []
    for doc_idx, length in enumerate(lengths):
        remainder = length % capacity
        full_sequences += [
            [DocumentSegment(doc_idx, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            pending.append((-remainder, doc_idx, length - remainder))
    heapq.heapify(pending)

    sequences = [[] for _ in range(-(-sum(lengths) // capacity) - len(full_sequences))]
    # A sequence that cannot fit the current segment moves to `space_heap` until the segments are short enough to fit.
    cost_heap = [(0.0, seq_idx, capacity) for seq_idx in range(len(sequences))]
    space_heap = []
    while pending:
        neg_size, doc_idx, start = heapq.heappop(pending)
        length = -neg_size
        while cost_heap and cost_heap[0][2] < length:
            cost, seq_idx, free_space = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-free_space, cost, seq_idx))
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_size, cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, -neg_size))

        cost, seq_idx, free_space = heapq.heappop(cost_heap)
        sequences[seq_idx].append(
            DocumentSegment(doc_idx, start, min(length, free_space))
        )
        if length < free_space:
            heapq.heappush(
                cost_heap, (cost + shape.cost(length), seq_idx, free_space - length)
            )
        elif length > free_space:
            heapq.heappush(pending, (free_space - length, doc_idx, start + free_space))
    return full_sequences + sequences


def _build_sequences(
    pool: TokenRun, shape: SequenceSpec, pad_id: int, id_counter: Iterator[int]
) -> Iterator[dict]:
    doc_ids = pool.doc_ids.to_pylist()
    lengths = pool.lengths.tolist()
    doc_offsets = lengths_to_offsets(pool.lengths).tolist()
    for sequence in pack_balanced(lengths, shape):
        tokens = np.full(shape.capacity, pad_id, TOKEN_DTYPE)
        segments = []
        offset = 0
        for doc_idx, start, length in sequence:
            pool_offset = doc_offsets[doc_idx] + start
            tokens[offset : offset + length] = pool.tokens[
                pool_offset : pool_offset + length
            ]
            segments.append((doc_ids[doc_idx], start, length, lengths[doc_idx], offset))
            offset += length
        yield {
            "sequence_id": pool.part << 32 | next(id_counter),
            "n_tokens": offset,
            "cost": sum(shape.cost(segment.length) for segment in sequence),
            "pieces": segments,
            "tokens": tokens[: shape.padded_length(offset)].tobytes(),
        }


def _coalesce_small_partitions(df: DataFrame) -> DataFrame:
    input_bytes = get_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(num_cores, input_bytes // _MIN_PARTITION_BYTES),
        input_bytes // _TARGET_PARTITION_BYTES,
    )
    return df.coalesce(min(num_partitions, 2**31 - 1))


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    pad_id: int = 0,
    shape: SequenceSpec = SequenceSpec(),
    pool_tokens: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text without truncation, append `end_id`, and return one row per packed sequence.

    - `sequence_id`: unique, but not consecutive.
    - `n_tokens`, `cost`: the token count and estimated training cost, excluding padding.
    - `tokens`: the token ids, padded with `pad_id`, as little-endian unsigned 32-bit integers.
    - `pieces`: the segments in order, each with its `doc_id`, its `start` in the document, its `length`, the document's
      total `doc_tokens` and its `offset` in the sequence.

    A pool ends with the document that brings it to `pool_tokens`, and has less than one sequence of padding. A null or
    empty text is encoded as just `end_id`. Every row is packed, including those with null or duplicate ids. The result
    depends on partitioning but not on row order within a partition, so task retries produce the same sequences. Other
    columns are ignored. Empty input produces empty output.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_counter = itertools.count()
        for pool in iter_token_runs(batches, tokenizer, end_id, pool_tokens):
            for rows in itertools.batched(
                _build_sequences(pool, shape, pad_id, id_counter), _SEQUENCES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(rows), _SEQUENCES_SCHEMA)

    texts_df = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    sorted_df = _coalesce_small_partitions(texts_df).sortWithinPartitions(
        "doc_id", "text"
    )
    return map_text_partitions(
        sorted_df, pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )


def explode_segments(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its fields, `sequence_id` and slice of `tokens`."""
    byte_offset, byte_length = (
        (col(name) * TOKEN_DTYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    segments_df = sequences_df.select("sequence_id", inline("pieces"), "tokens")
    return segments_df.withColumn(
        "tokens", substring("tokens", byte_offset + 1, byte_length)
    )
