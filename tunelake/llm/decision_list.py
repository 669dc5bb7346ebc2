"""Ordered threshold rules, learned by sequential covering and applied as one Spark `CASE` expression.

The learner follows Cohen, "Fast Effective Rule Induction" (1995): grow a rule on two thirds of the examples, prune it
on the remaining third, remove the examples that it covers, and repeat.
"""

import functools
import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Maximum extra weight for a threshold with a wide margin. A threshold right next to the negative examples would
# misclassify unseen ones, so several wide-margin rules are preferred to one with slightly higher coverage.
_GAP_BONUS = 4
# A rule can fail because of a bad random split, so learning stops only after this many consecutive failures.
_MAX_ATTEMPTS = 4


@dataclass(frozen=True)
class Condition:
    """`feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a pandas DataFrame, or build a predicate from a mapping of Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        """Evaluate the rule on a pandas DataFrame, or build a predicate from a mapping of Spark columns."""
        return functools.reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that predict the positive class, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls, features: pd.DataFrame, labels: np.ndarray, seed: int = 0
    ) -> "DecisionList":
        """Learn rules that cover the positive examples. The list is empty unless both classes are present."""
        rng = np.random.default_rng(seed)
        rules = []
        failures = 0
        while failures < _MAX_ATTEMPTS and labels.any() and not labels.all():
            holdout = _stratified_holdout_mask(labels, rng)
            conditions = _grow_rule(features[~holdout], labels[~holdout])
            rule = (
                _prune_rule(conditions, features[holdout], labels[holdout])
                if conditions
                else None
            )
            covered = rule.holds(features).to_numpy() if rule else np.zeros_like(labels)
            if rule and _should_accept_rule(
                rule, covered, labels, holdout, 2 * features.size
            ):
                rules.append(rule)
                features = features[~covered]
                labels = labels[~covered]
                failures = 0
            else:
                failures += 1
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return a column with the text of each row's first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(
            f"{number}. {rule}" for number, rule in enumerate(self.rules, 1)
        )


def _stratified_holdout_mask(
    labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    holdout = np.zeros_like(labels)
    for class_indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
        holdout[rng.permutation(class_indices)[: len(class_indices) // 3]] = True
    return holdout


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[float, Condition]:
    """Return the highest margin-weighted FOIL gain for one feature and direction, along with its condition."""
    p05, median, p95 = np.quantile(values[~labels], [0.05, 0.5, 0.95])
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])[:-1]
    gaps = np.abs(np.diff(values))
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    margins = gaps / np.maximum(np.abs(values[:-1] - median) + p95 - p05, gaps).clip(
        np.finfo(float).tiny
    )
    gains = (
        (gaps > 0)
        * true_positives
        * np.log2(precision / labels.mean())
        * (1 + _GAP_BONUS * margins)
    )
    best_idx = gains.argmax()
    return gains[best_idx], Condition(
        feature, above, float(values[best_idx] + values[best_idx + 1]) / 2
    )


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative examples remain or no condition improves the rule."""
    conditions = []
    while not labels.all():
        splits = [
            _find_best_split(name, features[name].to_numpy(), labels, above)
            for name in features
            for above in (True, False)
        ]
        gain, condition = max(splits, key=operator.itemgetter(0))
        covered = condition.holds(features).to_numpy()
        if gain <= 0 or covered.all():
            break
        conditions.append(condition)
        features, labels = features[covered], labels[covered]
    return conditions


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, labels: np.ndarray
) -> Rule:
    """Keep the shortest prefix of `conditions` with the highest accuracy on the holdout set."""
    rules = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(
        rules, key=lambda rule: (rule.holds(features).to_numpy() == labels).sum()
    )


def _should_accept_rule(
    rule: Rule,
    covered: np.ndarray,
    labels: np.ndarray,
    holdout: np.ndarray,
    num_splits: int,
) -> bool:
    """Check that a rule is mostly correct, overall and on the holdout set, and reduces the description length."""
    covered_labels = labels[covered]
    holdout_labels = labels[covered & holdout]
    if 2 * covered_labels.sum() <= len(
        covered_labels
    ) or 2 * holdout_labels.sum() < len(holdout_labels):
        return False
    # Encoding a positive example costs at least one bit, even when positives are the majority class.
    bits_saved = covered_labels.sum() * max(
        1.0, math.log2(covered_labels.mean() / labels.mean())
    )
    return bits_saved > math.log2(num_splits) * len(rule.conditions)
