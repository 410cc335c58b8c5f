"""Reference implementations of the metrics used in tests."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        current = [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous[column] + (source_char != target_char)
            current.append(
                min(current[-1] + 1, previous[column + 1] + 1, substitution_cost)
            )
        previous = current
    return previous[-1]


def roc_auc(outcomes: Iterable[tuple[bool, float]]) -> float:
    """Return the probability that a positive example scores higher than a negative one, counting ties as 0.5."""
    outcomes = list(outcomes)
    negatives = sorted(score for label, score in outcomes if not label)
    ranks = [
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2
        for label, s in outcomes
        if label
    ]
    return sum(ranks) / (len(ranks) * len(negatives))
