"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    hypothesis_settings,
    reference_connected_components,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    min_non_null,
)
from tests.support.compare import assert_same_rows
from tunelake.llm import queries
from tunelake.llm.components import compute_star_edges, with_component_id
from tunelake.llm.simhash import (
    HammingSearch,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_near_duplicate_groups(fingerprints, max_distance=3):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(len(fingerprints), edges)


def build_expected_rows(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_ids = [
        min_non_null(rows[member][0] for member in group)
        for group in reference_near_duplicate_groups(fingerprints)
    ]
    return [
        (doc_id, fingerprint, group_id)
        for (doc_id, _), fingerprint, group_id in zip(rows, fingerprints, group_ids)
    ]


def signed(value):
    return value - (value >> 63 << 64)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_star_edges_preserve_connected_components(edges):
    root_by_node = dict(
        zip(*compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T))
    )
    assert [root_by_node.get(node, node) for node in range(20)] == list(
        map(min, reference_connected_components(20, edges))
    )


def test_shingles_span_chunk_boundaries_in_long_text(spark):
    gap, long_word = " " * 140_000, "x" * 70_000
    texts = [gap.join("abcde"[:count]) for count in (2, 3, 4, 5)] + [
        f"a {long_word} b c {long_word}",
        "a " * 100_000,
    ]
    result_df = near_duplicate_groups(documents(spark, list(enumerate(texts)))).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        result_df, enumerate(signed(reference_simhash(text)) for text in texts)
    )


def test_chain_across_partitions_forms_one_component(spark):
    edges_df = spark.range(39, numPartitions=3).selectExpr("id AS src", "id + 1 AS dst")
    result_df = with_component_id(
        spark.range(41).selectExpr("id AS node", "100 - id AS first_id"), edges_df, 14
    )
    assert_same_rows(
        result_df.select("node", "component_id"),
        [(node, 61) for node in range(40)] + [(40, 60)],
    )


@pytest.mark.parametrize(
    "search",
    [HammingSearch(block_rows=8), HammingSearch(6, 3), HammingSearch(3, 4)],
    ids=str,
)
def test_hamming_search_components_match_brute_force(spark, search):
    rng, fingerprints = random.Random(0), set()
    for fingerprint in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))):
        for _ in range(4):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    [0, 63, *rng.sample(range(1, 63), 8)], rng.randint(2, 7)
                )
            )
    # Create a skewed bucket: these fingerprints have identical or nearly identical upper 32 bits.
    fingerprints |= {
        (77 ^ rng.choice([0, 0, 2, 16])) << 32 | rng.getrandbits(16) for _ in range(120)
    }
    fingerprints = sorted(map(signed, fingerprints))
    edges = search.links(
        spark.createDataFrame([(value,) for value in fingerprints], "node long")
    ).collect()
    actual = reference_connected_components(
        len(fingerprints), [map(fingerprints.index, edge) for edge in edges]
    )
    assert actual == reference_near_duplicate_groups(fingerprints, search.max_distance)


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (100 + i, generate_text(9, 1500) + f" edit{i}") for i in range(8)
    ]
    return (
        make_edge_case_rows(3000)
        + near_duplicates
        + [(200 + i, generate_text(8, 40)) for i in range(30)]
        + [(None, "ONE")]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_groups_edge_case_rows_with_salted_joins(spark, rows):
    result_df = near_duplicate_groups(
        documents(spark, rows, ["id", "node", "fingerprint", "component_id"])
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, signed(fingerprint), group_id)
            for doc_id, fingerprint, group_id in build_expected_rows(rows)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    corpus_df = documents(spark, rows, ["key", "count"])
    deduplicated_df = drop_near_duplicates(corpus_df)
    groups = {
        frozenset(group)
        for group in reference_near_duplicate_groups(
            [reference_simhash(text) for _, text in rows]
        )
    }
    assert deduplicated_df.columns == corpus_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[min(group)] for group in groups]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_reference(spark, tiny_dir):
    expected = build_expected_rows(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(tiny_dir)]
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, tiny_dir), expected_hex)
