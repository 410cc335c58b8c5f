"""Column expressions shared by the text operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Extract all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def total(values: Column, dtype: str = "long") -> Column:
    """Sum the elements of an array column."""
    return F.aggregate(values, F.lit(0).cast(dtype), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark's subexpression elimination does not apply inside lambdas, so a word array referenced in one would otherwise
    be recomputed for every word.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same names.

    The struct passes through a one-row generator, so downstream filters and projections reuse its result instead of
    inlining the expression.
    """
    temp_col = make_temp_column_name()
    exploded_df = df.select("*", F.explode(F.array(struct_expr)).alias(temp_col))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
