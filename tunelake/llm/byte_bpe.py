"""Byte-level BPE encoding and decoding from a file of merge ranks, as column expressions that need no shuffle.

    vocabulary = RankedVocabulary.read("vocabulary.tiktoken")
    documents.withColumn("ids", encode("text", vocabulary)).withColumn("bytes", decode("ids", vocabulary))

Text is split into pre-tokens, which are encoded in two tiers. A minimal perfect hash resolves those that are already in
the vocabulary. The rest are merged from their bytes using a heap and a linked list, in O(n log n) for n bytes.
"""

import base64
import functools
import heapq
import itertools
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tunelake.functions import ColumnOrName, as_column
from tunelake.llm.arrays import Kernel, apply_kernel, concat_lists, lengths_to_offsets
from tunelake.llm.corpus import sanitize_text
from tunelake.llm.perfect_hash import PerfectHash
from tunelake.llm.word_cache import ID_LIST_TYPE, WordCache, encode_by_word

# GPT-2-style pre-tokenization: contractions, words, numbers, punctuation and symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RankedVocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("the split pattern can't have capturing groups")
        self.tokens = PerfectHash(list(ranks))
        self.ids = np.fromiter(ranks.values(), np.int32)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "RankedVocabulary":
        """Read a vocabulary file with one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            ),
            pattern,
        )


def encode(text: ColumnOrName, vocabulary: RankedVocabulary) -> Column:
    """Encode text as an array of token ids. Null or empty text gives an empty array; there are no special tokens."""
    return apply_kernel(
        lambda: BpeEncoder(vocabulary), sanitize_text(text), "array<int>"
    )


def decode(ids: ColumnOrName, vocabulary: RankedVocabulary) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    return apply_kernel(
        lambda: functools.partial(_decode, vocabulary),
        as_column(ids).try_cast("array<int>"),
        "binary",
    )


def encode_and_decode(text: ColumnOrName, vocabulary: RankedVocabulary) -> Column:
    """Return a struct of the text's token `ids` and their `decoded` bytes, using one Python worker instead of two."""

    def create_kernel() -> Kernel:
        encoder = BpeEncoder(vocabulary)

        def round_trip(texts: pa.Array) -> pa.StructArray:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(vocabulary, ids)], ["ids", "decoded"]
            )

        return round_trip

    return apply_kernel(
        create_kernel, sanitize_text(text), "ids array<int>, decoded binary"
    )


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, and return the ranks of the resulting tokens.

    Each token is identified by its start offset, and `ends` and `prev_starts` form a doubly linked list. Candidate
    merges are heap entries of (rank, start, middle, end); an entry is stale once either of its two tokens has changed.
    """
    size, get_rank = len(pretoken), ranks.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pretoken[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(pretoken[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(pretoken[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[pretoken[start:end]] for start, end in enumerate(ends) if end]


class BpeEncoder:
    """A per-task encoder that looks up each distinct pre-token once per slice and caches merge results."""

    def __init__(self, vocabulary: RankedVocabulary):
        self._vocabulary = vocabulary
        self._ranks = dict(
            zip(vocabulary.tokens.keys.to_pylist(), vocabulary.ids.tolist())
        )
        self._merged = WordCache()

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                merge_bytes(pretoken, self._ranks)
                for pretoken in pretokens.to_numpy(zero_copy_only=False)
            ],
            ID_LIST_TYPE,
        )

    def _look_up(self, pretokens: pa.Array) -> pa.ListArray:
        positions = self._vocabulary.tokens.find(pretokens)
        hits = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(positions < 0)
        hit_ids = pa.ListArray.from_arrays(
            np.arange(len(hits) + 1), self._vocabulary.ids[positions[hits]]
        )
        ids = pa.concat_arrays(
            [hit_ids, self._merged.ids_of(pretokens.take(misses), self._merge)]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _split_and_look_up(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        matches = list(map(self._vocabulary.pattern.findall, strings))
        pretokens = pa.array(
            list(itertools.chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        return concat_lists(
            self._look_up(pretokens.dictionary).take(pretokens.indices),
            lengths_to_offsets(list(map(len, matches))),
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        # The default pattern never matches across words, so each distinct word only needs to be split once.
        if self._vocabulary.pattern.pattern == SPLIT_PATTERN:
            return encode_by_word(texts, self._split_and_look_up)
        return self._split_and_look_up(texts)


def _decode(vocabulary: RankedVocabulary, ids: pa.ListArray) -> pa.Array:
    tokens = vocabulary.tokens.keys.cast(pa.binary()).take(
        pc.index_in(ids.flatten(), pa.array(vocabulary.ids))
    )
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
    )
