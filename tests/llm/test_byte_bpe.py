"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    hypothesis_settings,
    make_edge_case_rows,
    read_sample_rows,
    edge_case_text_strategy,
)
from tests.support.compare import assert_same_rows
from tunelake.llm import queries
from tunelake.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeEncoder,
    RankedVocabulary,
    decode,
    encode,
    merge_bytes,
)
from tunelake.llm.corpus import resolve_tokenizer_path
from tunelake.llm.perfect_hash import PerfectHash
from tunelake.llm.word_cache import ID_LIST_TYPE, WordCache, encode_by_word

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return RankedVocabulary.read(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BpeEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, resolve_tokenizer_path(RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@hypothesis_settings
@given(st.lists(st.binary(max_size=4), min_size=1, max_size=60, unique=True))
def test_perfect_hash_finds_all_keys_and_rejects_unknown_keys(keys):
    lookup_keys = pa.array(
        [*keys, *(key + b"stranger" for key in keys)], pa.large_binary()
    )
    assert PerfectHash(keys).find(lookup_keys).tolist() == [*range(len(keys))] + [
        -1
    ] * len(keys)


def test_merges_apply_by_rank_then_left_to_right():
    ranks = BYTE_RANKS | {b"bc": 256, b"aa": 257, b"ab": 258}
    assert merge_bytes(b"aaabc", ranks) == [257, ord("a"), 256]


def test_whole_pre_token_matches_even_if_unreachable_by_merges():
    bpe_encoder = BpeEncoder(
        RankedVocabulary(BYTE_RANKS | {b"xyz": 900}, pattern=r"\w+|\W")
    )
    assert bpe_encoder(pa.array(["xyz xyzz"])).to_pylist() == [[900, *b" xyzz"]]


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="256 bytes"):
        RankedVocabulary({b"a": 0})


def test_word_cache_returns_correct_ids_after_eviction():
    def encode_as_bytes(words):
        return pa.array(map(list, words.to_pylist()), ID_LIST_TYPE)

    cache = WordCache(max_bytes=300)
    for start in (0, 10, 5, 30, 0):
        words = [b"w%d" % i for i in range(start, start + 20)]
        assert cache.ids_of(
            pa.array(words, pa.large_binary()), encode_as_bytes
        ).to_pylist() == list(map(list, words))


@hypothesis_settings
@given(texts=st.lists(edge_case_text_strategy, min_size=1, max_size=5))
def test_token_ids_match_tiktoken(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == list(map(library, texts))


@hypothesis_settings
@given(
    texts=st.lists(edge_case_text_strategy, min_size=1, max_size=5),
    stretch_bytes=st.integers(1, 20),
)
def test_token_ids_are_independent_of_chunk_boundaries(library, texts, stretch_bytes):
    def encode_words(words):
        return pa.array(
            [library(word.decode()) for word in words.to_pylist()], ID_LIST_TYPE
        )

    assert encode_by_word(
        pa.array(texts), encode_words, stretch_bytes=stretch_bytes
    ).to_pylist() == list(map(library, texts))


def test_edge_case_rows_round_trip_losslessly(spark, vocabulary, library):
    rows = [*make_edge_case_rows(), (60, "a" * 20_000 + " " * 5000)]
    encoded_df = documents(spark, rows, ["ids"]).withColumn(
        "ids", encode("text", vocabulary)
    )
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "ids", decode("ids", vocabulary)), expected
    )
    assert (
        documents(spark, [])
        .select(decode(encode("text", vocabulary), vocabulary))
        .collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [(0, None), (1, [97, None]), (2, [-1]), (3, [256]), (4, []), (5, [97])],
        ["row", "ids"],
    )
    decoded_df = ids_df.select("row", decode("ids", RankedVocabulary(BYTE_RANKS)))
    assert_same_rows(decoded_df, enumerate([None, None, None, None, b"", b"a"]))


def test_sample_corpus_digests_match_reference(spark, tiny_dir, library):
    expected = []
    for row in read_sample_rows(tiny_dir):
        ids = library(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trips(spark, tiny_dir), expected)
