"""Filter low-quality documents using two fixed checks and interpretable rules learned from labels.

rules = learn_quality_rules(documents, labels)
print(rules)    # 1. symbols_per_word > 0.41 ...
filtered_df = apply_quality_rules(documents, rules).where("kept")
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

from tunelake.llm.corpus import unique_column_name
from tunelake.llm.decision_list import DecisionList
from tunelake.llm.sampling import sample_by_hash
from tunelake.llm.text_statistics import compute_text_statistics

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Features available to the rules, as (numerator, denominator). Ratios generalize across document lengths.
_FEATURE_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _build_features(stats: Column) -> dict[str, Column]:
    return {
        name: stats[numerator] / greatest(stats[denominator], lit(1))
        for name, (numerator, denominator) in _FEATURE_RATIOS.items()
    }


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DecisionList:
    """Learn rules that distinguish low-quality documents (label 0) from high-quality ones (label 1).

    The rules are fitted on the text statistics of at most `max_examples` labelled documents, sampled by hash. Other
    label values, null ids and labels with no matching document are ignored. Duplicate rows count once, and a document
    with both labels counts in both classes. No rules are learned unless both classes have examples.
    """
    label = col(label_column).cast("int")
    labelled_df = labels.where(label.isin(0, 1)).select(
        col(id_column).alias("id"), (label == 0).alias("poor")
    )
    sample_df = sample_by_hash(
        labelled_df, max_examples / max(1, labelled_df.count()), max_examples
    )
    texts_df = documents.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    stats_df = texts_df.join(broadcast(sample_df), "id").select(
        "id", "poor", compute_text_statistics("text").alias("counts")
    )
    features = (
        feature.alias(name) for name, feature in _build_features(col("counts")).items()
    )
    # Duplicate document ids can fan out the join, so apply the limit again.
    limited_df = (
        stats_df.distinct().orderBy(xxhash64(*stats_df.columns)).limit(max_examples)
    )
    examples = limited_df.select("poor", *features).toArrow().to_pandas()
    return DecisionList.learn(
        examples[list(_FEATURE_RATIOS)], examples["poor"].to_numpy(bool)
    )


@dataclass(frozen=True)
class BaseChecks:
    """Thresholds for the fixed quality checks.

    A text fails if it has fewer than `min_words` words, or more than `max_repeat_percent` of them in repeated n-grams.
    """

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, stats: Column) -> Column:
        """Return whether a text fails either check, given its `compute_text_statistics` result."""
        n_words = stats["n_words"]
        return (n_words < self.min_words) | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * n_words
        )


def _build_verdict_columns(
    stats: Column, rules: DecisionList, base: BaseChecks
) -> dict[str, Column]:
    base_failed = base.failed(stats)
    broken_rule = rules.first_match(_build_features(stats))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & broken_rule.isNull(),
        "broken_rule": broken_rule,
    }


def apply_quality_rules(
    documents: DataFrame,
    rules: DecisionList,
    *,
    base: BaseChecks = BaseChecks(),
    text_column: str = "text",
) -> DataFrame:
    """Add `REPORTED_COUNTS`, `base_failed`, `kept` and `broken_rule`, computed from the full text without a shuffle.

    `broken_rule` is the first learned rule that matches, or null. `kept` is true if no rule matches and the `base`
    checks pass; null and empty texts fail those checks. Each row is evaluated on its text alone, so duplicates are not
    removed. Existing columns with these names are overwritten. Empty input produces empty output.
    """
    temp_column = unique_column_name(documents, "counts")
    stats = col(temp_column)
    return (
        documents.withColumn(temp_column, compute_text_statistics(text_column))
        .withColumns(
            {name: stats[name] for name in REPORTED_COUNTS}
            | _build_verdict_columns(stats, rules, base)
        )
        .drop(temp_column)
    )


def drop_low_quality_documents(
    documents: DataFrame,
    rules: DecisionList,
    *,
    base: BaseChecks = BaseChecks(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `apply_quality_rules` would mark as `kept`, without adding columns."""
    return documents.where(
        _build_verdict_columns(compute_text_statistics(text_column), rules, base)[
            "kept"
        ]
    )
