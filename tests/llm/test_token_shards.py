"""Test that token IDs round-trip losslessly through compression, storage and random access."""

import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    hypothesis_settings,
    make_edge_case_rows,
    read_sample_rows,
    edge_case_text_strategy,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tunelake.llm import queries
from tunelake.llm.corpus import resolve_tokenizer_path
from tunelake.llm.document_ids import TOKEN_DTYPE, TextEncoder, TokenizerFile
from tunelake.llm.grammar import Grammar
from tunelake.llm.token_shards import TokenStore, write_token_store

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def stored_form():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], TOKEN_DTYPE
    ).tobytes()


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return TextEncoder(TokenizerFile.read(path)), Tokenizer.from_file(str(path))


@hypothesis_settings
@given(
    texts=st.lists(
        edge_case_text_strategy | st.text(max_size=20), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    assert encoder(pa.array(texts)).to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 300, 70_000]), max_size=6),
            st.integers(1, 40),
        ),
        max_size=8,
    ),
    st.integers(0, 300),
    st.integers(0, 300),
)
def test_grammar_round_trips_any_token_range(runs, start, stop):
    tokens = [token for run, repeats in runs for token in run * repeats]
    grammar = Grammar.from_bytes(
        Grammar.compress(np.array(tokens, np.uint32)).to_bytes()
    )
    assert grammar.expand().tolist() == tokens
    assert grammar.expand(start, stop).tolist() == tokens[start:stop]


def test_encoder_is_freed_without_garbage_collection():
    encoder_ref = weakref.ref(
        TextEncoder(TokenizerFile.read(resolve_tokenizer_path(TOKENIZER_FILE)))
    )
    assert encoder_ref() is None


def test_grammar_nests_rules_and_prefers_more_frequent_overlapping_pair():
    grammar = Grammar.compress(np.array([1, 2, 3] * 4 + [4, 2, 3, 5, 2, 3]))
    assert grammar.rules[:2].tolist() == [[2, 3], [1, 6]] and grammar.rule_lengths[
        :2
    ].tolist() == [2, 3]


def test_repeated_sequence_compresses_to_near_single_copy_size():
    tokens = np.tile(np.random.default_rng(0).integers(2**22, size=1000), 700)
    grammar = Grammar.compress(tokens)
    assert len(grammar.to_bytes()) < 10 * 1000 and np.array_equal(
        grammar.expand(), tokens
    )


def test_edge_case_rows_are_stored_in_id_order_and_read_by_offset(
    spark, tmp_path, stored_form
):
    rows = make_edge_case_rows()
    path = str(tmp_path / "store")
    corpus_df = documents(spark, rows[::-1], ["part", "origin", "text_hash", "tokens"])
    write_token_store(
        corpus_df,
        path,
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=2,
        shard_tokens=20,
    )
    store = TokenStore.open(spark, path)
    stored_rows = sorted(collect_dicts(store.documents()), key=lambda row: row["start"])
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [row["start"] for row in stored_rows[1:]] == np.cumsum(
        [row["n_tokens"] for row in stored_rows[:-1]]
    ).tolist()
    expected = [(doc_id, stored_form(text)) for doc_id, text in rows]
    assert_same_rows([(row["doc_id"], row["tokens"]) for row in stored_rows], expected)

    all_token_bytes = b"".join(row["tokens"] for row in stored_rows)
    for start, stop in ((7, 3000), (5000, 10**9), (9, 9)):
        parts = sorted(store.stretch(start, stop).collect())
        assert (
            b"".join(part.tokens for part in parts)
            == all_token_bytes[4 * start : 4 * stop]
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            corpus_df, path, resolve_tokenizer_path(TOKENIZER_FILE), end_id=2
        )


def test_missing_store_raises_and_empty_store_is_readable(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    store = write_token_store(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=2,
    )
    assert store.documents().collect() == store.stretch(0).collect() == []


def test_sample_corpus_round_trips(spark, tiny_dir, stored_form):
    expected, offset = [], 0
    for row in sorted(read_sample_rows(tiny_dir), key=lambda row: row["doc_id"]):
        token_bytes = stored_form(row["text"])
        expected.append(
            (row["doc_id"], offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert_same_rows(queries.stored_token_ids(spark, tiny_dir), expected)
