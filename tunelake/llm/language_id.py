"""Identify each document's language with a byte-level CNN trained on the corpus's own labels.

Each text is lowercased and split into fixed-length windows, which overlap so that every filter is applied at every
position. Window probabilities are averaged, weighted by length, so a score approximates the fraction of the text
written in that language.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
)

from tunelake.llm.arrays import (
    apply_kernel,
    get_bytes_and_offsets,
    positions_within_runs,
)
from tunelake.llm.byte_cnn import (
    FILTER_WIDTHS,
    PADDING_BYTE,
    WINDOW_BYTES,
    ByteNetwork,
    softmax,
)
from tunelake.llm.corpus import sanitize_text, unique_column_name
from tunelake.llm.sampling import sample_by_hash

UNDETERMINED = "und"

_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_EXCERPT_CHARS = 1024
_WINDOWS_PER_STEP = 128
_WINDOWS_PER_BATCH = 2**14
# Some training windows are truncated, down to this length, so that the network also handles one- or two-word texts.
_SHORTEST_WINDOW = 6


class _TextWindows:
    """Extracts padded byte windows from texts that are lowercased and given a leading and trailing space."""

    def __init__(self, texts: pa.Array):
        normalized = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        data, self._offsets = get_bytes_and_offsets(normalized)
        self._at_byte = sliding_window_view(
            np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES
        )
        self.text_bytes = np.diff(self._offsets)

    def cut(
        self, text_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        windows = self._at_byte[self._offsets[text_idx] + starts]
        windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PADDING_BYTE
        return windows


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the sorted language labels and the network that predicts them."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the `language` and `score` of each text. Texts must be non-null."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probs = self._language_shares(texts.filter(has_letter))
            class_ids[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )

    def _language_shares(self, texts: pa.Array) -> np.ndarray:
        windows = _TextWindows(texts)
        window_counts = -(-windows.text_bytes // _STRIDE)
        text_idx = np.arange(len(texts)).repeat(window_counts)
        starts = positions_within_runs(window_counts) * _STRIDE
        lengths = np.minimum(windows.text_bytes[text_idx] - starts, WINDOW_BYTES)
        weighted_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            logits = self.network.logits(
                windows.cut(text_idx[batch], starts[batch], lengths[batch])
            )
            np.add.at(
                weighted_probs, text_idx[batch], softmax(logits) * lengths[batch, None]
            )
        return weighted_probs / weighted_probs.sum(axis=1, keepdims=True)


def _sample_training_excerpts(labelled_df: DataFrame, max_texts: int) -> pa.Table:
    """Return a stratified sample with an equal quota per language and one excerpt per text."""
    counts = dict(
        labelled_df.groupBy("language").count().limit(max_texts + 1).collect()
    )
    if len(counts) > max_texts:
        raise ValueError(
            f"max_texts={max_texts} is too few for one text of each language"
        )
    fractions = [max_texts / len(counts) / count for count in counts.values()]
    fraction_map = map_from_arrays(
        lit(list(counts)).cast("array<string>"), lit(fractions).cast("array<double>")
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1) + 1
    )
    excerpts_df = labelled_df.select(
        "language", substring("text", start, _EXCERPT_CHARS).alias("text")
    )
    sample = sample_by_hash(
        excerpts_df, fraction_map[col("language")], max_texts
    ).toArrow()
    return sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))


def train_language_model(
    documents: DataFrame,
    *,
    max_texts: int = 12_000,
    steps: int = 600,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on one excerpt from each of at most `max_texts` labelled texts, for `steps` batches of random windows.

    Rows with a null language or no letters are ignored, and duplicates count once. Training is deterministic and
    independent of partitioning. If there are no usable rows, the model has no languages.
    """
    labelled_df = documents.select(
        col(language_column).alias("language"), sanitize_text(text_column).alias("text")
    )
    sample = _sample_training_excerpts(
        labelled_df.filter(col("language").isNotNull()), max_texts
    )
    languages, class_ids = np.unique(sample["language"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = LanguageModel(tuple(languages), ByteNetwork.untrained(len(languages), rng))
    if len(languages) < 2:
        return model
    windows = _TextWindows(sample["text"].combine_chunks())

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        text_idx = rng.integers(len(class_ids), size=_WINDOWS_PER_STEP)
        target_lengths = rng.integers(
            _SHORTEST_WINDOW, 2 * WINDOW_BYTES, len(text_idx)
        ).clip(max=WINDOW_BYTES)
        lengths = np.minimum(target_lengths, windows.text_bytes[text_idx])
        return (
            windows.cut(
                text_idx,
                rng.integers(windows.text_bytes[text_idx] - lengths + 1),
                lengths,
            ),
            class_ids[text_idx],
        )

    model.network.train(sample_batch, steps)
    return model


def _predict_language(text_column: str, model: LanguageModel) -> Column:
    return apply_kernel(
        lambda: model.predict,
        sanitize_text(text_column),
        "language string, score double",
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) columns, predicted from the full text without a shuffle.

    Predictions depend only on the text, so duplicate rows get the same result. Ties go to the language that sorts
    first. Null texts and texts with no letters get `und` and 0, as do all texts if the model has no languages.
    Existing columns with these names are overwritten. Empty input produces empty output.
    """
    temp_column = unique_column_name(documents, "prediction")
    return (
        documents.withColumn(temp_column, _predict_language(text_column, model))
        .withColumns(
            {
                "lang_pred": col(temp_column)["language"],
                "score": col(temp_column)["score"],
            }
        )
        .drop(temp_column)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in `wanted` and scores at least `min_score`.

    `wanted` defaults to all of the model's languages.
    """
    prediction = _predict_language(text_column, model)
    wanted = model.languages if wanted is None else wanted
    return documents.filter(
        prediction["language"].isin(list(wanted)) & (prediction["score"] >= min_score)
    )
