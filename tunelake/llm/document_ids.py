"""Tokenize whole documents with a `tokenizers` file, for the jobs that store or pack token ids."""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tunelake.llm.arrays import (
    iter_bounded_slices,
    split_bytes,
    get_bytes_and_offsets,
    lengths_to_offsets,
    configure_arrow_batch_size,
    run_with_memory_cleanup,
)
from tunelake.llm.word_cache import (
    ID_LIST_TYPE,
    WordCache,
    encode_by_word,
    flag_word_starts,
)

# Storage type of token ids in binary columns. Read them with `numpy.frombuffer(value, TOKEN_DTYPE)`.
TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128
# Each slice requires a full scan of the word cache.
_SLICE_BYTES = 4 * 2**20


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, which never looks across a `flag_word_starts` boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]

    def is_plain_token(added_token: dict) -> bool:
        content = added_token["content"]
        is_context_sensitive = (
            added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
        )
        return (
            content.isascii()
            and not is_context_sensitive
            and not set(content) & set(" \n")
        )

    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_plain_token, definition["added_tokens"]))
    )


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer `definition`, with precomputed metadata so that tasks don't have to parse it in Python.

    The metadata is set only for tokenizers that support word-by-word encoding: `token_bytes` holds the byte length of
    each token id, and `marks` holds the punctuation characters at which words may be split.
    """

    definition: bytes
    token_bytes: np.ndarray | None = None
    marks: str = ""

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a `tokenizer.json` file."""
        content = Path(path).read_bytes()
        definition = json.loads(content)
        if not _is_plain_byte_bpe(definition):
            return cls(content)
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = definition["model"]["vocab"] | added_tokens
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        return cls(
            content,
            token_bytes,
            "".join(sorted(set(string.punctuation).difference(*added_tokens))),
        )


class TextEncoder:
    """Per-task encoder that returns the same ids as `tokenizers`, without special tokens, truncation or padding.

    With plain byte-level BPE, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_file: TokenizerFile):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The library's own word cache outlives its tokenizer and would leak memory in a reused worker.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._token_bytes = tokenizer_file.token_bytes
        self._marks = tokenizer_file.marks
        self._words = WordCache()

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        strings = texts.cast(pa.large_string()).to_pylist()
        return pa.array(
            [encode([text], add_special_tokens=False)[0].ids for text in strings],
            ID_LIST_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Batch words into one call where the pre-tokenizer splits them again, then regroup the ids by byte length."""
        data, offsets = get_bytes_and_offsets(words)
        is_batch_start = ~flag_word_starts(data, self._marks)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = self._encode_texts(split_bytes(data, offsets[is_batch_start])).values
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
            ids,
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._token_bytes is None:
            return self._encode_texts(texts)
        return encode_by_word(
            texts,
            lambda words: self._words.ids_of(words, self._encode_words),
            self._marks,
        )


@dataclass(frozen=True)
class TokenRun:
    """Consecutive documents from partition `part`, with their `doc_ids`, `lengths` and concatenated `tokens`."""

    part: int
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.RecordBatch], eos_id: int) -> "TokenRun":
        """Concatenate batches of (`part`, `doc_id`, `ids`), appending `eos_id` to each document."""
        rows = pa.concat_batches(batches)
        lengths = rows["ids"].value_lengths().to_numpy().astype(np.int64)
        tokens = np.insert(
            rows["ids"].flatten().to_numpy().view(TOKEN_DTYPE),
            np.cumsum(lengths),
            eos_id,
        )
        return cls(rows["part"][0].as_py(), rows["doc_id"], lengths + 1, tokens)


def iter_token_runs(
    batches: Iterable[pa.RecordBatch],
    tokenizer: TokenizerFile,
    eos_id: int,
    tokens_per_run: int,
) -> Iterator[TokenRun]:
    """Encode a partition's (`part`, `doc_id`, `text`) into runs that end once a document reaches `tokens_per_run`."""
    encoder = None
    pending = []
    remaining = tokens_per_run
    for batch in batches:
        encoder = encoder or TextEncoder(tokenizer)
        for row_slice in iter_bounded_slices(batch["text"], _SLICE_BYTES):
            encoded = (
                batch[row_slice]
                .select(["part", "doc_id"])
                .append_column("ids", encoder(batch["text"][row_slice]))
            )
            while len(encoded):
                cumulative_tokens = np.cumsum(
                    encoded["ids"].value_lengths().to_numpy() + 1
                )
                num_docs = min(
                    len(encoded), int(np.searchsorted(cumulative_tokens, remaining)) + 1
                )
                # Copy the rows, since a slice would keep the whole batch of texts in memory.
                pending.append(encoded.take(np.arange(num_docs)))
                encoded = encoded[num_docs:]
                remaining = remaining - cumulative_tokens[num_docs - 1]
                if remaining <= 0:
                    run = TokenRun.of(pending, eos_id)
                    pending = []
                    remaining = tokens_per_run
                    yield run
    if pending:
        yield TokenRun.of(pending, eos_id)


def map_text_partitions(
    texts: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Apply a generator to each partition's batches of (`part`, `doc_id`, `text`), where `part` is the partition id."""
    configure_arrow_batch_size(texts.sparkSession)
    input_df = texts.select(spark_partition_id().alias("part"), "doc_id", "text")
    return input_df.mapInArrow(
        lambda batches: run_with_memory_cleanup(func(batches)), schema
    )
