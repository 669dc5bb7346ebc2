"""Exact token counts for documents of any length, in bounded memory.

A tokenizer needs about 100 times its input size in memory, so long texts are encoded in overlapping chunks. Tokens near
a chunk's edge can differ from those of the full text. Adjacent chunks are therefore merged at a splice point: a token
boundary that both chunks share, that is far enough from their edges, and that is stable (no token can span it). If an
overlap contains no splice point, it is doubled until it does.
"""

import itertools
import os
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from tunelake.llm.arrays import Kernel, apply_kernel
from tunelake.llm.corpus import sanitize_text

# Maximum lookahead and lookbehind of a normalizer or pre-tokenizer, in characters.
_CONTEXT_CHARS = 16


class Chunk(NamedTuple):
    """An encoded chunk of text, with the character offset and preceding token count of each stable boundary."""

    n_tokens: int
    boundaries: np.ndarray
    tokens_before: np.ndarray


class SentencePieceModel:
    """Tokenizer for a `.model` file. A boundary is stable if no vocabulary piece contains the bigram that spans it."""

    def __init__(self, content: bytes):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        pieces = processor.id_to_piece(list(range(len(processor))))
        # Byte and unknown pieces represent out-of-vocabulary characters, so use NUL as a placeholder for them.
        is_text = [
            not (processor.is_byte(id_) or processor.is_unknown(id_))
            for id_ in range(len(pieces))
        ]
        piece_texts = [
            piece if is_literal else "\0" for piece, is_literal in zip(pieces, is_text)
        ]
        self._first, self._last = (
            np.array([ord(piece[index]) for piece in piece_texts]) for index in (0, -1)
        )
        self._joinable = list(
            {
                ord(a) << 32 | ord(b)
                for piece in piece_texts
                for a, b in itertools.pairwise(piece)
            }
        )
        self.margin = _CONTEXT_CHARS + max(map(len, pieces))

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        return len(self._processor.encode(text))

    def encode(self, text: str) -> Chunk:
        """Return the token count and stable boundaries of `text`."""
        encoded = self._processor.encode_as_offset_mapping(text)
        ids = np.array(encoded["ids"], np.int64)
        starts = np.array([start for start, _ in encoded["offsets"]], np.int64)
        is_mergeable = np.isin(
            self._last[ids[:-1]] << 32 | self._first[ids[1:]], self._joinable
        )
        stable_indices = np.flatnonzero((np.diff(starts) > 0) & ~is_mergeable) + 1
        return Chunk(len(ids), starts[stable_indices], stable_indices)


class TokenizerJsonModel:
    """Tokenizer for a `.json` file. Boundaries between pre-tokens are stable, because each is encoded independently."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _CONTEXT_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def encode(self, text: str) -> Chunk:
        """Return the token count and stable boundaries of `text`."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoded.offsets], np.int64)
        stable_indices = (
            np.flatnonzero((np.diff(starts) > 0) & (np.diff(encoded.word_ids) != 0)) + 1
        )
        return Chunk(len(starts), starts[stable_indices], stable_indices)


MODEL_BY_SUFFIX = {".model": SentencePieceModel, ".json": TokenizerJsonModel}


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes: each chunk overlaps the previous one by `overlap_chars` and adds `chunk_chars` new characters."""

    chunk_chars: int = 2**15
    overlap_chars: int = 256

    def __post_init__(self):
        if min(self.chunk_chars, self.overlap_chars) < 1:
            raise ValueError("chunks and overlaps must hold at least one character")

    def count(self, text: str, model: SentencePieceModel | TokenizerJsonModel) -> int:
        """Return the number of tokens that `model` produces for the full text, encoding it in chunks."""
        if len(text) <= self.chunk_chars:
            return model.count(text)

        def encode_chunk(start: int, stop: int) -> Chunk:
            n_tokens, boundaries, tokens_before = model.encode(text[start:stop])
            is_interior = (boundaries >= model.margin) & (
                boundaries <= stop - start - model.margin
            )
            return Chunk(
                n_tokens, boundaries[is_interior] + start, tokens_before[is_interior]
            )

        # Invariant: from the last splice point on, token i of `left` is token `token_offset + i` of the full text.
        start, stop, splice_point, token_offset, overlap = (
            0,
            self.chunk_chars,
            0,
            0,
            self.overlap_chars,
        )
        left = encode_chunk(start, stop)
        while stop < len(text):
            right_start = max(splice_point, stop - overlap)
            right = encode_chunk(right_start, stop + self.chunk_chars)
            candidates, left_idx, right_idx = np.intersect1d(
                left.boundaries, right.boundaries, return_indices=True
            )
            if len(candidates):
                middle = len(candidates) // 2
                token_offset += int(
                    left.tokens_before[left_idx[middle]]
                    - right.tokens_before[right_idx[middle]]
                )
                left, start, splice_point = right, right_start, int(candidates[middle])
                stop, overlap = stop + self.chunk_chars, self.overlap_chars
            else:
                stop, overlap = stop + overlap, 2 * overlap
                left = encode_chunk(start, stop)
        return token_offset + left.n_tokens


def count_tokens(
    documents_df: DataFrame,
    tokenizer_path: str | Path,
    *,
    limit: int = 4096,
    chunking: ChunkingConfig = ChunkingConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` columns for each full text, without a shuffle.

    Counts match the underlying tokenizer library, excluding BOS, EOS and padding tokens. Null text is treated as empty,
    and duplicate rows get the same counts. Memory use scales with the chunk size, except when a longer span has no
    stable boundary (e.g. a single repeated letter): such a span is encoded in one piece to keep the count exact.
    Existing columns with these three names are overwritten, and empty input produces empty output.
    """
    path = Path(tokenizer_path)
    if path.suffix not in MODEL_BY_SUFFIX:
        raise ValueError(f"{path.name} is none of {', '.join(MODEL_BY_SUFFIX)}")
    model_cls = MODEL_BY_SUFFIX[path.suffix]
    content = path.read_bytes()

    def make_kernel() -> Kernel:
        model = model_cls(content)
        return lambda texts: pa.array(
            [chunking.count(text, model) for text in texts.to_pylist()], pa.int64()
        )

    text = sanitize_text(text_column)
    counts = {
        "n_bytes": octet_length(text).cast("long"),
        "n_tokens": apply_kernel(make_kernel, text, "long"),
    }
    return documents_df.withColumns(counts).withColumn(
        "over_limit", col("n_tokens") > limit
    )
