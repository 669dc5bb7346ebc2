"""Tests that sequence packing preserves every token, minimizes padding and balances cost across sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    hypothesis_settings,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support.compare import get_physical_plan, collect_dicts
from tunelake.llm import queries
from tunelake.llm.corpus import resolve_tokenizer_path
from tunelake.llm.document_ids import TOKEN_DTYPE
from tunelake.llm.packing import SequenceSpec, pack_balanced, pack_sequences

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@hypothesis_settings
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32))
def test_packs_each_token_once_into_fewest_sequences(lengths, capacity):
    sequences = pack_balanced(lengths, SequenceSpec(capacity))
    covered = [
        (doc, start + n)
        for sequence in sequences
        for doc, start, length in sequence
        for n in range(length)
    ]
    assert sorted(covered) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert len(sequences) == -(-sum(lengths) // capacity)
    assert all(
        0 < sum(segment.length for segment in sequence) <= capacity
        for sequence in sequences
    )


def test_assigns_segment_by_lowest_cost_not_most_free_space():
    def packed_lengths(weight):
        return [
            [segment.length for segment in segments]
            for segments in pack_balanced([1, 4, 6, 3], SequenceSpec(10, weight))
        ]

    assert packed_lengths(0) == [[6, 1], [4, 3]]
    assert packed_lengths(1) == [[6], [4, 3, 1]]


def test_splits_oversized_segment_to_fill_sequence_with_most_free_space():
    assert pack_balanced([7, 6, 6], SequenceSpec(10)) == [
        [(0, 0, 7), (2, 4, 2)],
        [(1, 0, 6), (2, 0, 4)],
    ]


def test_cost_variance_is_lower_than_with_sequential_packing():
    spec = SequenceSpec()
    lengths = (
        np.random.default_rng(0).lognormal(5.3, 0.8, 3000).astype(int).clip(1, 1200)
    )
    balanced_costs = [
        sum(spec.cost(segment.length) for segment in segments)
        for segments in pack_balanced(lengths.tolist(), spec)
    ]
    boundaries = np.union1d(
        np.cumsum(lengths), np.arange(0, lengths.sum(), spec.capacity)
    )
    sequential_costs = np.bincount(
        boundaries[:-1] // spec.capacity, spec.cost(np.diff(boundaries))
    )[:-1]
    assert np.std(balanced_costs) < np.std(sequential_costs) and max(
        balanced_costs
    ) < max(sequential_costs)


def test_pads_to_capacity_unless_length_is_power_of_two():
    assert [SequenceSpec().padded_length(n) for n in (1, 3, 1024, 1025, 2048)] == [
        1,
        2048,
        1024,
        2048,
        2048,
    ]


def test_packs_edge_case_rows_independently_of_input_order(spark, ids_of):
    def pack_rows(rows):
        corpus_df = documents(spark, rows, ["part", "tokens", "sequence_id"]).coalesce(
            1
        )
        return pack_sequences(
            corpus_df,
            resolve_tokenizer_path(TOKENIZER_FILE),
            end_id=1,
            pad_id=7,
            shape=spec,
            pool_tokens=150,
        )

    rows = make_edge_case_rows()
    spec = SequenceSpec(48)
    sequences = collect_dicts(pack_rows(rows))
    packed_tokens = []
    for sequence in sequences:
        tokens = np.frombuffer(sequence["tokens"], TOKEN_DTYPE).tolist()
        n_tokens = sequence["n_tokens"]
        assert tokens[n_tokens:] == [7] * (spec.padded_length(n_tokens) - n_tokens)
        for segment in sequence["pieces"]:
            segment_tokens = tokens[segment["offset"] :][: segment["length"]]
            packed_tokens += [
                (str(segment["doc_id"]), *token)
                for token in enumerate(segment_tokens, segment["start"])
            ]
    assert sorted(packed_tokens) == sorted(
        (str(doc_id), *token)
        for doc_id, text in rows
        for token in enumerate(ids_of(text))
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert collect_dicts(
        pack_rows(rows[::-1])
    ) == sequences and "Exchange" not in get_physical_plan(pack_rows(rows))
    assert collect_dicts(pack_rows([])) == []


def test_sample_corpus_segments_are_contiguous_and_complete(spark, sample_dir, ids_of):
    tokens_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), TOKEN_DTYPE)
        for row in read_sample_rows(sample_dir)
    }
    segments = collect_dicts(queries.packed_pieces(spark, sample_dir))
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        doc_tokens = tokens_by_doc[segment["doc_id"]]
        assert (segment["start"], segment["doc_tokens"]) == (
            doc_offsets[segment["doc_id"]],
            len(doc_tokens),
        )
        assert segment["ids_crc32"] == zlib.crc32(
            doc_tokens[segment["start"] :][: segment["length"]]
        )
        doc_offsets[segment["doc_id"]] += segment["length"]
    assert doc_offsets == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
