"""Utilities for detecting data skew and rebalancing partitions."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

_MAX_HOT_KEYS = 10_000


def find_hot_keys(df: DataFrame, key: str, row_threshold: int) -> list:
    """Return the values of ``key``, including null, that occur in more than ``row_threshold`` rows.

    At most the 10,000 most frequent are returned; any other key accounts for less than 0.01% of the table.
    """
    key_counts = df.groupBy(key).count().filter(F.col("count") > row_threshold)
    return [
        row[key]
        for row in key_counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the cluster has cores. Use before heavy per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def cluster_within_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster the rows of each partition by ``columns``. Use before a large shuffle.

    Shuffle data is compressed in row order, so clustered low-cardinality columns take almost no disk space.
    """
    # Sorting by one hash is much faster than by several columns, and a collision only interleaves two groups.
    sorted_df = df.sortWithinPartitions(F.hash(*columns))
    # The optimizer eliminates a sort that feeds a join unless there is an observe() in between.
    return sorted_df.observe(f"in_runs_{uuid4().hex}", F.count("*"))


def repeat_rows(df: DataFrame, count_col: str, portion: int = 65_536) -> DataFrame:
    """Repeat each row the number of times given in ``count_col`` and drop that column. ``df`` is read twice.

    This is the inverse of a group-by count. Large counts are split into chunks of ``portion`` rows and repartitioned,
    so that no single task generates all the copies.
    """
    columns = [name for name in df.columns if name != count_col]

    def replicate(source_df: DataFrame, count: Column) -> DataFrame:
        return source_df.select(
            *columns, F.explode(F.array_repeat(F.lit(True), count.cast("int")))
        ).select(*columns)

    chunks_df = replicate(
        df.filter(F.col(count_col) >= portion),
        F.call_function("div", F.col(count_col), F.lit(portion)),
    )
    repartitioned_df = chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
    return replicate(df, F.col(count_col) % portion).union(
        replicate(repartitioned_df, F.lit(portion))
    )
