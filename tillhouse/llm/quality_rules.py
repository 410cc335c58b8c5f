"""Interpretable quality rules learned from labels: a decision list of threshold conjunctions.

Rules are learned by sequential covering with incremental reduced-error pruning (Cohen, "Fast Effective Rule Induction",
1995) on the statistics of a bounded sample. The list compiles to one ``CASE WHEN`` over built-in expressions, so
evaluating a corpus takes a single scan with no shuffle or Python UDF.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import let, text_or_empty, with_struct_fields
from tillhouse.llm.corpus import sample_labelled_texts
from tillhouse.llm.text_statistics import compute_text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Features available to rules besides the word count, as name -> (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}
FEATURES = ("n_words", *RATIOS)


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A text that meets all conditions of any rule is rejected."""

    rules: tuple[Rule, ...]

    def first_match(self, statistics: Column) -> Column:
        """Return the first matching rule as a string, or null if no rule matches."""
        case = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            matches = reduce(
                and_,
                (
                    condition.holds(_feature_column(statistics, condition.feature))
                    for condition in rule
                ),
            )
            case = case.when(matches, _format_rule(rule))
        return case

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "otherwise keep",
            ]
        )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that reject ``docs`` whose ``label`` is 0, using at most ``max_examples`` labelled documents.

    A rule is accepted if, among the examples no earlier rule covers, it covers at least ``min_support`` bad ones with a
    precision of at least ``min_precision``. The list is empty unless both classes are present. See
    ``sample_labelled_texts`` for how null and duplicate ids and labels are handled.
    """
    examples = sample_labelled_texts(docs, labels, label, max_examples)
    features = let(
        compute_text_statistics(F.col("text")),
        lambda stats: F.array(*(_feature_column(stats, name) for name in FEATURES)),
    )
    rows = sorted(
        examples.select(
            F.xxhash64("doc_id"), "good", features.alias("features")
        ).collect()
    )
    matrix = np.array([row.features for row in rows], float).reshape(-1, len(FEATURES))
    return fit_decision_list(
        dict(zip(FEATURES, matrix.T)),
        np.array([not row.good for row in rows]),
        min_precision,
        min_support,
    )


def evaluate_rules(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Add the ``compute_text_statistics`` counts and rule results to every row, including duplicates and null ids.

    ``base_failed`` flags texts with fewer than ten words or over 20% of their words in repeats, ``rule`` is the first
    matching learned rule, and ``kept`` is true if neither applies. Null or empty text has no words, so it fails. Long
    texts are not truncated. A value equal to a threshold does not count as above it. Empty input gives empty output.
    Existing columns with these names are overwritten; all others pass through.
    """
    result = let(
        compute_text_statistics(text_or_empty(text)),
        lambda stats: _with_matched_rule(stats, rules),
    )
    return with_struct_fields(docs, result)


def filter_by_rules(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_rules`` would mark as ``kept``, with their columns unchanged."""
    passes_rules = let(
        compute_text_statistics(text_or_empty(text)),
        lambda stats: _with_matched_rule(stats, rules)["kept"],
    )
    return docs.filter(passes_rules)


def fit_decision_list(
    features: dict[str, np.ndarray],
    is_bad: np.ndarray,
    min_precision: float,
    min_support: int,
) -> DecisionList:
    """Fit by sequential covering: grow a rule on two thirds of the uncovered examples, prune it on the rest, repeat."""
    rules, uncovered = [], np.arange(len(is_bad))
    while 0 < is_bad[uncovered].sum() < len(uncovered):
        sorted_by_label = uncovered[np.argsort(~is_bad[uncovered], kind="stable")]
        prune_mask = np.arange(len(sorted_by_label)) % 3 == 2
        unpruned_rule = _grow_rule(features, is_bad, sorted_by_label[~prune_mask])
        for rule in (
            _prune_rule(unpruned_rule, features, is_bad, sorted_by_label[prune_mask]),
            unpruned_rule,
        ):
            covered = _covered_examples(rule, features, uncovered)
            if rule and is_bad[covered].sum() >= max(
                min_support, min_precision * len(covered)
            ):
                break
        else:
            break
        rules.append(rule)
        uncovered = np.setdiff1d(uncovered, covered)
    return DecisionList(tuple(rules))


def _grow_rule(
    features: dict[str, np.ndarray], is_bad: np.ndarray, indices: np.ndarray
) -> Rule:
    """Greedily add the highest-gain condition until the rule covers only bad examples or no gain is positive."""
    rule = []
    while not is_bad[indices].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[indices], is_bad[indices])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        indices = _covered_examples([condition], features, indices)
    return tuple(rule)


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(gain, margin, condition)`` for the threshold with the highest FOIL gain in each direction.

    A threshold is the midpoint of two adjacent distinct values. The margin is their gap in standard deviations, and is
    used to break ties in favour of the more robust condition.
    """
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    n_below = np.bincount(level_indices).cumsum()[:-1]
    n_bad_below = np.bincount(level_indices, is_bad).cumsum()[:-1]
    splits = []
    for above, n_covered, n_bad in (
        (False, n_below, n_bad_below),
        (True, len(is_bad) - n_below, is_bad.sum() - n_bad_below),
    ):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        low, high = levels[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(feature, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    rule: Rule, features: dict[str, np.ndarray], is_bad: np.ndarray, indices: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the highest smoothed precision on the given examples."""

    def score_prefix(prefix: Rule) -> float:
        covered_labels = is_bad[_covered_examples(prefix, features, indices)]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )


def _covered_examples(
    rule: Sequence[Condition], features: dict[str, np.ndarray], indices: np.ndarray
) -> np.ndarray:
    for condition in rule:
        indices = indices[condition.holds(features[condition.feature][indices])]
    return indices


def _feature_column(statistics: Column, name: str) -> Column:
    if name not in RATIOS:
        return statistics[name].cast("double")
    numerator, denominator = RATIOS[name]
    return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))


def _with_matched_rule(statistics: Column, rules: DecisionList) -> Column:
    n_words = statistics["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    rule = rules.first_match(statistics)
    result = statistics.withField("base_failed", base_failed).withField(
        "kept", ~base_failed & rule.isNull()
    )
    return result.withField("rule", rule)


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
