"""Tests for text statistics against a Python reference and learned rules on held-out data. Junk texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    documents,
    hypothesis_settings,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    edge_case_text_strategy,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_dicts
from tunelake.llm import queries
from tunelake.llm.decision_list import Condition, DecisionList, Rule
from tunelake.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    drop_low_quality_documents,
    learn_quality_rules,
)
from tunelake.llm.text_statistics import count_texts


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@hypothesis_settings
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=5))
def test_counts_do_not_leak_between_adjacent_texts(texts):
    actual = count_texts(pa.array(["sliced off", *texts])[1:]).to_pylist()
    assert [tuple(row[name] for name in REPORTED_COUNTS) for row in actual] == list(
        map(counts_by_hand, texts)
    )


def test_handles_edge_case_rows_and_base_check_boundaries(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(
            [f"r{n}" for n in range(num_repeated)] * 2
            + [f"w{n}" for n in range(num_unique)]
        )

    rows = make_edge_case_rows() + list(
        enumerate([make_text(0, 49), make_text(0, 50), make_text(15, 30)], 60)
    )
    rows.append((70, make_text(15, 29)))
    result_df = apply_quality_rules(
        documents(spark, rows, ["counts", "n_words", "KEPT"]), DecisionList()
    )
    expected = []
    for doc_id, text in rows:
        counts = counts_by_hand(text or "")
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, failed, not failed, "theirs"))
    assert [row[-2] for row in expected[-4:]] == [False, True, True, False]
    assert_same_rows(
        result_df.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", "counts"),
        expected,
    )


def test_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        ((features.a > 0.7) & (features.b <= 0.4)) | (features.c > 0.9)
    ).to_numpy()
    model = DecisionList.learn(
        features[:4000], (true_labels ^ (rng.random(6000) < 0.03))[:4000]
    )
    predicted = np.any([rule.holds(features[4000:]) for rule in model.rules], axis=0)
    assert (predicted == true_labels[4000:]).mean() >= 0.99
    assert (
        len(model.rules) <= 3 and max(len(rule.conditions) for rule in model.rules) <= 3
    )


def test_prefers_two_wide_margin_rules_over_one_narrow_margin_rule():
    rng = np.random.default_rng(0)
    category = np.arange(300) % 5
    features = pd.DataFrame(
        {
            "first": 9.0 * (category == 0),
            "second": 9.0 * (category == 1),
            "both": 1.0 * (category < 2),
        }
    )
    model = DecisionList.learn(features + rng.random(features.shape), category < 2)
    assert sorted(
        condition.feature for rule in model.rules for condition in rule.conditions
    ) == ["first", "second"]


def test_learns_no_rules_from_single_class_or_constant_features():
    constant_features = pd.DataFrame({"a": np.ones(40)})
    for labels in (np.zeros(40, bool), np.ones(40, bool), np.arange(40) % 2 == 0):
        assert DecisionList.learn(constant_features, labels) == DecisionList()


def test_reports_first_matching_rule_as_reason(spark):
    rules = [Rule((Condition("id", True, threshold),)) for threshold in (1.5, 0.5)]
    result_df = spark.range(3).select(
        "id", DecisionList(tuple(rules)).first_match({"id": col("id")})
    )
    assert_same_rows(result_df, [(0, None), (1, "id > 0.5"), (2, "id > 1.5")])


def test_rules_from_bounded_sample_generalize_to_unlabelled_documents(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " $$ ")]
    corpus_df = documents(
        spark,
        [(n, transforms[n % 4](generate_text(n, 60 + n))) for n in range(300)]
        + [(None, None), (0, None)],
    )
    label_rows = [(n, int(n % 4 < 2)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (1, 1),
        (999, 0),
        (5, 7),
    ]
    rules = learn_quality_rules(
        corpus_df,
        spark.createDataFrame(label_rows, "doc_id long, quality int"),
        max_examples=120,
    )
    filtered_df = drop_low_quality_documents(corpus_df, rules)
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n in range(300) if n % 4 < 2]
    )
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_learns_no_rules_from_empty_corpus(spark):
    empty_df = documents(spark, [])
    rules = learn_quality_rules(empty_df, empty_df.withColumn("quality", lit(1)))
    assert rules == DecisionList() and apply_quality_rules(empty_df, rules).isEmpty()


def test_predictions_match_quality_labels_on_sample_corpus(spark, sample_dir):
    predictions = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, sample_dir))
    }
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if not predictions[row["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["kept"] == row["quality"] for row in labels]
        )
        >= 0.99
    )
