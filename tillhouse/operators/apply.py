"""Apply user-defined Python functions to rows or groups.

Values are transferred in Arrow batches and converted to native Python objects: integers stay exact and null is ``None``.
Built-in column functions are many times faster, so use these operators only for logic that built-ins cannot express.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.operators.grouping import filter_not_null
from tillhouse.operators.joins import Keys, to_key_list


def apply_to_rows(
    df: DataFrame,
    func: Callable[..., Any],
    columns: Sequence[str],
    output_col: str,
    result_type: str,
) -> DataFrame:
    """Add ``output_col`` by calling ``func`` with each row's values of ``columns``."""

    def apply_batch(*arrays: pa.Array) -> Iterable:
        return map(func, *map(_to_python_list, arrays))

    return df.withColumn(
        output_col, _make_arrow_udf(apply_batch, result_type)(*columns)
    )


def apply_to_groups(
    df: DataFrame,
    by: Keys,
    column: str,
    func: Callable[[list], Any],
    output_col: str,
    result_type: str,
    merge: Callable[[list], Any] | None = None,
) -> DataFrame:
    """Aggregate ``column`` per non-null key by calling ``func`` with an unordered list of the group's values.

    Values are pre-aggregated, so only distinct values and their counts are shuffled. Without ``merge``, ``func``
    receives the whole group, which must fit in one worker's memory. With it, groups may be of any size: ``func``
    is called once per group and input partition, and ``merge`` receives the list of those partial results.
    """
    keys = to_key_list(by)
    values = filter_not_null(df, *keys).select(*keys, F.col(column).alias("_value"))
    if merge is None:
        return _reduce_groups(values, keys, func, result_type).withColumnRenamed(
            "_value", output_col
        )
    with_partition_id = values.withColumn("_share", F.spark_partition_id())
    partial_results = _reduce_groups(
        with_partition_id, [*keys, "_share"], func, result_type
    )
    return _reduce_groups(partial_results, keys, merge, result_type).withColumnRenamed(
        "_value", output_col
    )


def _reduce_groups(
    values: DataFrame, keys: list[str], func: Callable[[list], Any], result_type: str
) -> DataFrame:
    def reduce_batch(distinct_values: pa.ListArray, counts: pa.ListArray) -> Iterable:
        repeats = counts.flatten().to_numpy()
        expanded_values = _to_python_list(
            distinct_values.flatten().take(np.repeat(np.arange(len(repeats)), repeats))
        )
        end_offsets = np.cumsum(repeats)[np.cumsum(counts.value_lengths()) - 1]
        return (
            func(expanded_values[start:end])
            for start, end in pairwise([0, *end_offsets.tolist()])
        )

    value_counts = values.groupBy(*keys, "_value").agg(F.count("*").alias("_count"))
    groups = value_counts.groupBy(*keys).agg(
        F.collect_list(F.struct("_value", "_count")).alias("_tally")
    )
    return groups.select(
        *keys,
        _make_arrow_udf(reduce_batch, result_type)(
            "_tally._value", "_tally._count"
        ).alias("_value")
    )


def _make_arrow_udf(
    batch_func: Callable[..., Iterable], result_type: str
) -> Callable[..., Column]:
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(batch_func(*arrays), arrow_type)

    return F.arrow_udf(evaluate_batch, spark_type)


def _to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array like ``to_pylist``, with vectorised fast paths for integers and strings."""
    if pa.types.is_integer(values.type):
        return values.to_pandas(integer_object_nulls=True).tolist()
    return (
        values.to_numpy(zero_copy_only=False).tolist()
        if pa.types.is_string(values.type)
        else values.to_pylist()
    )
