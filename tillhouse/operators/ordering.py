"""Global ranks and running aggregates that avoid moving the whole table into a single partition.

The table is sorted into range partitions of similar size. Each partition is processed independently, and only one
summary per partition is carried forward to later partitions.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import Keys, to_key_list, null_safe_join
from tillhouse.storage.scratch import materialize


class CumulativeAggregate(NamedTuple):
    """An aggregate function and a function that combines two partial results, either of which may be null."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = CumulativeAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MAX = CumulativeAggregate(F.max, F.greatest)
MIN = CumulativeAggregate(F.min, F.least)


def sort_order(directions: Mapping[str, Literal["asc", "desc"]]) -> list[Column]:
    """Build sort expressions from ``{column: direction}``, with nulls last in both directions."""
    sort_funcs = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}
    if unknown := set(directions.values()) - set(sort_funcs):
        raise ValueError(f"a direction is 'asc' or 'desc', not {sorted(unknown)}")
    return [sort_funcs[direction](column) for column, direction in directions.items()]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, a global 1-based row number ordered by ``order_by``, without gaps or ties."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    # Collects one row per range, so at most the session's number of shuffle partitions.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = rows_before + 1 - first_position
        rows_before += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return partitioned_df.select(
        *df.columns, (F.col("_place") + offset).alias(output_col)
    )


def with_running_aggregates(
    df: DataFrame,
    aggregator: CumulativeAggregate,
    values: Mapping[str, Column],
    order_by: Sequence[Column],
    restart_by: Keys = (),
) -> DataFrame:
    """For each ``name: value``, add the running aggregate ordered by ``order_by``, including the current row.

    ``restart_by`` resets the aggregate for each group. Groups may be of any size, but their number must be bounded.
    Prefer a regular window function for many small groups.
    """
    group_keys = to_key_list(restart_by)
    partition_keys = ["_range", *group_keys]
    partitioned_df = _range_partition_and_sort(df, [*group_keys, *order_by])
    prefix_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Groups are contiguous after the sort, so this has fewer rows than the number of ranges plus groups.
    prefix_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(
            *(aggregator.aggregate(value).alias(name) for name, value in values.items())
        )
        .select(
            *partition_keys,
            *(
                aggregator.aggregate(name).over(prefix_window).alias(f"_before_{name}")
                for name in values
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_df = partitioned_df.withColumns(
        {
            name: aggregator.aggregate(value).over(running_window)
            for name, value in values.items()
        }
    )
    return null_safe_join(partial_df, F.broadcast(prefix_df), partition_keys).select(
        *df.columns,
        *(
            aggregator.combine(F.col(f"_before_{name}"), F.col(name)).alias(name)
            for name in values
        ),
    )


def with_quantile_scores(
    df: DataFrame, values: Mapping[str, Column], levels: int
) -> DataFrame:
    """For each ``name: value``, add the exact score ``1 + floor(levels * lower rows / all rows)``. Ties share a score.

    Values must be numeric and non-null. Only the ``levels - 1`` quantile boundaries are collected to the driver, so
    scoring needs no join. ``df`` is read three times and should be materialized.
    """
    row_count = df.count()
    boundary_ranks = F.lit(
        [-(-level * row_count // levels) for level in range(1, levels)]
    )
    unpivoted_df = df.select(
        F.posexplode(F.array(*values.values())).alias("measure", "value")
    )
    histogram = unpivoted_df.groupBy("measure", "value").count()
    ranked_df = with_running_aggregates(
        histogram,
        SUM,
        {"last_rank": F.col("count")},
        [F.col("value")],
        restart_by="measure",
    )
    boundaries = ranked_df.withColumn("step_rank", F.explode(boundary_ranks)).filter(
        F.col("step_rank").between(
            F.col("last_rank") - F.col("count") + 1, F.col("last_rank")
        )
    )
    names = list(values)
    scores = dict.fromkeys(names, F.lit(1))
    for boundary in boundaries.collect():
        name = names[boundary.measure]
        scores[name] += (values[name] > boundary.value).cast("int")
    return df.withColumns(scores)


def top_per_group(
    df: DataFrame, group_keys: Keys, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group by ``order_by``, with a 1-based ``rank`` column.

    For limits below 1,000, Spark applies the group limit in every task before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(
        Window.partitionBy(*to_key_list(group_keys)).orderBy(*order_by)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize ``df``, adding the partition id ``_range`` and a consecutive position ``_place`` within it.

    Range boundaries come from sampling, so the result is materialized to keep repeated reads consistent. The source
    partition id is the final sort key, which lets a large number of tied rows span several ranges.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))
