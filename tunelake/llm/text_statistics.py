"""Word, line and character-class counts for text. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tunelake.functions import ColumnOrName
from tunelake.llm.arrays import (
    apply_kernel,
    split_bytes,
    get_bytes_and_offsets,
    ascii_char_mask,
    lengths_to_offsets,
)
from tunelake.llm.corpus import sanitize_text

# These characters are all ASCII, so their bytes never occur inside a multi-byte UTF-8 character.
_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)
_REPEAT_WINDOW = 3


def compute_text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or blank text.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_repeat_words`: words in a trigram that occurs more than once, including its first occurrence.
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line.
    - `n_symbols`: characters in `#*$%&|<>`. `n_capitals`, `n_digits` and `n_punctuation` count ASCII characters only.
    """
    return apply_kernel(
        lambda: count_texts,
        sanitize_text(text),
        ", ".join(f"{name} long" for name in COUNT_FIELDS),
    )


def _count_flags_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, along with each text's offset into it."""
    in_word = ~ascii_char_mask(data, string.whitespace)
    can_start_word = np.concatenate([[True], ~in_word])
    can_start_word[offsets] = True
    is_word_start = in_word & can_start_word[:-1]
    word_data = data[in_word]
    words = split_bytes(
        word_data, np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    )
    return words, lengths_to_offsets(_count_flags_per_text(is_word_start, offsets))


def _flag_repeated_ngrams(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flag the words in any n-gram that occurs more than once within the same text."""
    codes = words.dictionary_encode().indices.to_numpy()
    text_ids = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WINDOW] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    keys = np.column_stack(
        [text_ids[starts], *(codes[starts + i] for i in range(_REPEAT_WINDOW))]
    )
    ngrams = (
        split_bytes(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(ngrams)[ngrams] > 1]
    flags = np.zeros(len(words), bool)
    flags[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return flags


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the `compute_text_statistics` counts for a non-empty array of non-null texts."""
    data, offsets = get_bytes_and_offsets(texts)
    words, word_offsets = _split_words(data, offsets)
    word_bytes = np.diff(get_bytes_and_offsets(words)[1][word_offsets])
    n_lines, n_dup_lines = zip(
        *map(_count_lines, texts.cast(pa.large_binary()).to_pylist())
    )
    counts = {
        "n_words": np.diff(word_offsets),
        "word_chars": word_bytes - _count_flags_per_text(data >> 6 == 0b10, offsets),
        "n_repeat_words": _count_flags_per_text(
            _flag_repeated_ngrams(words, word_offsets), word_offsets
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        **{
            name: _count_flags_per_text(ascii_char_mask(data, chars), offsets)
            for name, chars in _CHARACTER_COUNTS.items()
        },
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_FIELDS], COUNT_FIELDS
    )
