"""Test that chunked token counts match the tokenizer libraries' counts for the full text."""

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    hypothesis_settings,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    edge_case_text_strategy,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tunelake.llm import queries
from tunelake.llm.corpus import resolve_tokenizer_path
from tunelake.llm.token_counts import MODEL_BY_SUFFIX, ChunkingConfig, count_tokens

SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def make_reference_token_counter(file_name):
    if file_name == SENTENCEPIECE_FILE:
        processor = sentencepiece.SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(file_name))
        )
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(file_name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(
    scope="module",
    params=[SENTENCEPIECE_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"],
)
def tokenizer(request):
    path = resolve_tokenizer_path(request.param)
    return MODEL_BY_SUFFIX[path.suffix](
        path.read_bytes()
    ), make_reference_token_counter(request.param)


@hypothesis_settings
@given(
    runs=st.lists(
        st.tuples(
            edge_case_text_strategy | st.sampled_from("a =1日"), st.integers(1, 30)
        ),
        max_size=8,
    ),
    chunking=st.builds(ChunkingConfig, st.integers(40, 300), st.integers(1, 120)),
)
def test_chunked_count_matches_full_text_count(tokenizer, runs, chunking):
    model, reference_count = tokenizer
    text = "".join(run * repeats for run, repeats in runs)
    assert chunking.count(text, model) == reference_count(text)


@pytest.mark.parametrize("run", ["a", " ", "ab", "="])
def test_overlap_growth_is_bounded_for_run_without_split_point(
    tokenizer, monkeypatch, run
):
    model, reference_count = tokenizer
    text = generate_text(1, 2000) + run * (1501 // len(run)) + generate_text(2, 2000)
    chunk_lengths = []
    original_encode = model.encode
    monkeypatch.setattr(
        model,
        "encode",
        lambda chunk: chunk_lengths.append(len(chunk)) or original_encode(chunk),
    )
    assert ChunkingConfig(500, 128).count(text, model) == reference_count(text)
    assert 500 + 128 < max(chunk_lengths) < 5000


def test_counts_tokens_for_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (60, "one two")]
    reference_count = make_reference_token_counter(SENTENCEPIECE_FILE)
    result_df = count_tokens(
        documents(spark, rows, ["n_tokens", "over_limit"]),
        resolve_tokenizer_path(SENTENCEPIECE_FILE),
        limit=1,
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), reference_count(text), reference_count(text) > 1)
        for doc_id, text in texts
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(SENTENCEPIECE_FILE)
        ).collect()
        == []
    )


def test_sample_corpus_counts_match_reference(spark, tiny_dir):
    reference_count = make_reference_token_counter(SENTENCEPIECE_FILE)
    counts = [
        (row["doc_id"], len(row["text"].encode()), reference_count(row["text"]))
        for row in read_sample_rows(tiny_dir)
    ]
    assert_same_rows(
        queries.document_token_counts(spark, tiny_dir),
        [(*row, row[2] > 4096) for row in counts],
    )
