"""End-to-end pipeline tests on the sample corpus with synthetic documents added."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    documents_table,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support.compare import collect_dicts
from tunelake.runtime.scratch import materialize


@pytest.fixture
def trained_once(spark, tiny_dir, monkeypatch):
    for name in ("corpus_language_model", "corpus_quality_rules"):
        model = getattr(corpus_pipeline, name)(spark, tiny_dir)
        monkeypatch.setattr(corpus_pipeline, name, lambda *_, model=model: model)


def test_pipeline_removes_documents_targeted_by_each_stage(spark, sample_dir, tmp_path):
    corpus = read_sample_rows(sample_dir)[:400]
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    english_texts = [
        row["text"]
        for row in corpus
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ]
    words = " ".join(english_texts).split()[:3000][::-1]

    def wrap_words(words_per_line):
        return "\n".join(
            " ".join(words[start : start + words_per_line])
            for start in range(0, len(words), words_per_line)
        )

    synthetic_docs = {
        9000: wrap_words(60),
        9001: wrap_words(60),
        9002: f"{wrap_words(67)} the",
        9003: " ".join(map(str, range(99))),
    }
    synthetic_docs |= {9004: " ".join(words[:20]), 9005: "$$$ ".join(words[:200])}
    rows = [tuple(row.values()) for row in corpus] + list(synthetic_docs.items())
    pq.write_table(documents_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )

    token_counts = {
        segment["doc_id"]: segment["doc_tokens"]
        for segment in collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    }
    assert token_counts.keys() & synthetic_docs.keys() == {9000} and token_counts[
        9000
    ] > len(words)
    assert len(token_counts) > 0.7 * len(corpus)


@pytest.mark.usefixtures("trained_once")
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir):
    conflicting_columns = [
        "score",
        "lang_pred",
        "kept",
        "n_words",
        "n_lines",
        "fingerprint",
        "component_id",
        "start",
    ]
    edge_case_df = materialize(
        documents(spark, make_edge_case_rows(), conflicting_columns)
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, edge_case_df, tiny_dir).toArrow()
        assert stage(spark, edge_case_df.limit(0), tiny_dir).collect() == []
        if name != "packing":
            assert (
                result.schema.types == edge_case_df.toArrow().schema.types
                and result.column_names == edge_case_df.columns
            )
            assert set(result["kept"].to_pylist()) <= {"theirs"}
