"""Per-task cache that tokenizes each distinct word once, since most words in a text have been seen before."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunelake.llm.arrays import (
    Kernel,
    split_bytes,
    get_bytes_and_offsets,
    ascii_char_mask,
)

ID_LIST_TYPE = pa.list_(pa.int32())

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WHITESPACE_HINT_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Number of lookbehind bytes that `flag_word_starts` needs.
_CONTEXT_BYTES = 2


def flag_word_starts(
    data: np.ndarray, punctuation: str = string.punctuation
) -> np.ndarray:
    """Flag the offsets in UTF-8 text where GPT-2's pre-tokenizer pattern always splits, regardless of wider context.

    These are a space or line feed after a non-whitespace character, and a `punctuation` character after an ASCII
    letter. The mask includes an entry for the end offset.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    after_whitespace = prev_bytes <= ord(" ")
    for hint in _WHITESPACE_HINT_BYTES:
        after_whitespace[1:] |= prev_bytes[:-1] == hint
    after_letter = (prev_bytes | 0x20) - ord("a") < 26
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (
        ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & ~after_whitespace
    ) | (after_letter & ascii_char_mask(next_bytes, punctuation))
    return starts


def _iter_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, punctuation: str, stretch_bytes: int
) -> Iterator[np.ndarray]:
    """Yield word and text start offsets, one chunk at a time. A word that crosses a chunk's end is carried over."""
    boundaries = offsets[:0]
    for start in range(0, len(data) + 1, stretch_bytes):
        context = min(start, _CONTEXT_BYTES)
        stop = start + stretch_bytes
        is_boundary = flag_word_starts(data[start - context : stop], punctuation)[
            context : context + stretch_bytes
        ]
        is_boundary[offsets[(start <= offsets) & (offsets < stop)] - start] = True
        boundaries = np.concatenate(
            [boundaries[-1:], start + np.flatnonzero(is_boundary)]
        )
        yield boundaries


def encode_by_word(
    texts: pa.Array,
    encode_words: Kernel,
    punctuation: str = string.punctuation,
    stretch_bytes: int = 4 * 2**20,
) -> pa.ListArray:
    """Split texts with `flag_word_starts`, call `encode_words` on the distinct words, and concatenate each text's ids.

    Apart from the texts and their token ids, memory use scales with `stretch_bytes`, regardless of text length.
    """
    data, offsets = get_bytes_and_offsets(texts)
    id_chunks = []
    id_offsets = np.zeros(len(offsets), np.int64)
    for boundaries in _iter_word_boundaries(data, offsets, punctuation, stretch_bytes):
        words = split_bytes(data, boundaries).dictionary_encode()
        ids_per_word = encode_words(words.dictionary).take(words.indices)
        id_offsets += ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries[:-1], offsets)
        ]
        id_chunks.append(ids_per_word.values)
    return pa.ListArray.from_arrays(id_offsets, pa.concat_arrays(id_chunks))


class WordCache:
    """Cache of binary words and their token ids, limited to about `max_bytes`.

    The cache holds no reference to its encoder, because the reference cycle would keep both alive across tasks in a
    reused worker.
    """

    def __init__(self, max_bytes: int = 40 * 2**20):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids_of(self, words: pa.Array, encode: Kernel) -> pa.ListArray:
        """Return the token ids of each word in `words`, which must be distinct. Only cache misses go to `encode`."""
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            # Evict the newest entries, since frequent words tend to be cached early.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]

        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, encode(new_words)])
        return self._ids.take(cache_indices)
