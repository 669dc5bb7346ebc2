"""Tests for the byte-level CNN's gradients and held-out accuracy. The two toy languages are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tunelake.llm import queries
from tunelake.llm.byte_cnn import WINDOW_BYTES, ByteNetwork, softmax
from tunelake.llm.language_id import (
    filter_by_language,
    identify_language,
    train_language_model,
)

SYLLABLES = {
    "north": ("skø", "rn", "ul", "the", "fj"),
    "south": ("ña", "lo", "mi", "the", "ce"),
}
LABELLED_ROWS = [
    (n, generate_text(n, 40, SYLLABLES[name]), name)
    for n in range(30)
    for name in SYLLABLES
]
LABELLED_ROWS += [(None, None, "empty"), (1, "123", "digits"), (2, "unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_ROWS), max_texts=60, steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.untrained(3, rng).weights)
    )
    windows = rng.integers(256, size=(6, WINDOW_BYTES), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(softmax(network.logits(windows))[np.arange(6), labels]).mean()

    for param, gradient in zip(network.weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=param.shape) * (gradient != 0)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_training_skips_invalid_rows_and_is_independent_of_partitioning(spark, model):
    retrained = train_language_model(
        documents(spark, LABELLED_ROWS[::-1]).repartition(3), max_texts=60, steps=40
    )
    assert model.languages == retrained.languages == ("north", "south")
    assert all(map(np.array_equal, model.network.weights, retrained.network.weights))


def test_predicts_majority_language_with_proportional_score(model):
    text = generate_text(100, 3000, SYLLABLES["north"]) + generate_text(
        101, 12_000, SYLLABLES["south"]
    )
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    assert prediction["language"] == "south" and 0.7 < prediction["score"] < 0.85


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (60, "12 + 34 🎵"),
        (61, generate_text(102, 9, SYLLABLES["north"]).upper(), "south"),
    ]
    corpus_df = documents(spark, rows, ["prediction", "lang_pred", "score"])
    predictions = collect_dicts(identify_language(corpus_df, model))
    assert len(predictions) == len(rows) and all(
        row["prediction"] == "theirs" for row in predictions
    )
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    filtered_df = filter_by_language(corpus_df, model, min_score=0.9, wanted=["north"])
    expected = [
        (row["doc_id"], "theirs")
        for row in predictions
        if row["lang_pred"] == "north" and row["score"] >= 0.9
    ]
    assert (61, "theirs") in expected
    assert_same_rows(filtered_df.select("doc_id", "score"), expected)


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert empty_model.predict(pa.array(["words"])).to_pylist() == [
        {"language": "und", "score": 0}
    ]
    assert identify_language(documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)
    }
    predictions = collect_dicts(queries.document_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_languages[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.97
    )
