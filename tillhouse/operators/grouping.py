"""Grouped aggregations. Each uses partial aggregation before the shuffle, so hot keys stay cheap."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.operators.joins import Keys, to_key_list


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return rows.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union like ``union_by_name``, prepending a ``label_col`` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def distinct_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column``, including null."""
    return rows.select(column).distinct()


def count_by_key(rows: DataFrame, by: Keys, output_col: str) -> DataFrame:
    """Count rows per key, excluding rows with a null in any key column."""
    keys = to_key_list(by)
    return (
        filter_not_null(rows, *keys).groupBy(*keys).agg(F.count("*").alias(output_col))
    )


def sum_by_key(rows: DataFrame, by: Keys, **columns: str) -> DataFrame:
    """Sum each ``name=column`` per key, ignoring nulls and defaulting to 0. Rows with a null in the key are dropped."""
    keys = to_key_list(by)
    return (
        filter_not_null(rows, *keys)
        .groupBy(*keys)
        .agg(*(total(column).alias(name) for name, column in columns.items()))
    )


def get_first_values(
    rows: DataFrame, by: Keys, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return the first non-null value of each column per non-null key, sorted by ``order_by`` ascending.

    Rows with a null ``order_by`` sort last, and ties are broken by the smallest value.
    """
    keys = to_key_list(by)
    first_values = [
        F.min(
            F.when(
                F.col(name).isNotNull(),
                F.struct(F.isnull(order_by), order_by, F.col(name).alias("_value")),
            )
        )
        .getField("_value")
        .alias(name)
        for name in columns
    ]
    return filter_not_null(rows, *keys).groupBy(*keys).agg(*first_values)


def get_latest_rows(rows: DataFrame, by: Keys, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row by ``order_by`` per non-null key. Nulls sort lowest. Supports streaming DataFrames."""
    keys = to_key_list(by)
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = (
        filter_not_null(rows, *keys)
        .groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *other_cols)).alias("_row"))
    )
    return latest.select(*keys, "_row.*").select(*rows.columns)


def mode_by_key(rows: DataFrame, by: Keys, value_cols: Sequence[str]) -> DataFrame:
    """Return the most frequent combination of non-null ``value_cols`` per key, breaking ties by the smallest."""
    keys = to_key_list(by)
    counts = count_by_key(rows, [*keys, *value_cols], "_size")
    modes = counts.groupBy(*keys).agg(
        F.min(F.struct(-F.col("_size"), *value_cols)).alias("_winner")
    )
    return modes.select(
        *keys, *(F.col("_winner").getField(name).alias(name) for name in value_cols)
    )
