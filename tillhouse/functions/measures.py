"""Aggregate expressions with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(column: Column | str) -> Column:
    """Sum exact amounts before casting to double, so that the result is independent of row order."""
    return total(column).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes / trials`` (95% confidence by default)."""
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return F.greatest((successes + z * z / 2 - margin) / (trials + z * z), F.lit(0.0))
