"""Scratch space on shared cluster storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import (
    get_initial_partitions,
    is_local_mode,
    get_shuffle_partitions,
)
from tillhouse.storage.folders import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"tillhouse-{purpose}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage, so losing an executor reruns one task instead of the whole plan. Downstream steps also get
    column pruning, and Spark knows the table's actual size when deciding whether to broadcast it.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, key: str, num_buckets: int | None = None
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that a later join on that key does not shuffle them."""
    spark = rows.sparkSession
    table = f"tillhouse_step_{uuid4().hex}"
    writer = rows.write.bucketBy(num_buckets or get_shuffle_partitions(spark), key)
    writer.saveAsTable(
        table, format="parquet", path=create_scratch_folder(spark, "step")
    )
    bucketed_df = spark.table(table)
    # The table is external, so this drops only the catalog entry; the plan above can still read its files.
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df


def materialize_by_key(
    rows: DataFrame, key: str, small_bucket_rows: int = 500_000
) -> DataFrame:
    """Like ``materialize_bucketed``, for the output of a join on ``key`` that may be skewed.

    Uses one bucket per join partition, so the write needs no extra shuffle. Spark cannot split a bucket, so if one
    exceeds both ``small_bucket_rows`` and twice the mean size, the files are read as an unbucketed table instead.
    """
    spark = rows.sparkSession
    num_buckets = max(get_initial_partitions(spark), get_shuffle_partitions(spark))
    if num_buckets > int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")):
        return materialize(rows)
    bucketed_df = materialize_bucketed(
        rows.repartition(num_buckets, key), key, num_buckets
    )
    bucket_counts_df = bucketed_df.groupBy(
        F.pmod(F.hash(key), F.lit(num_buckets))
    ).count()
    max_bucket_rows, row_count = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if row_count and max_bucket_rows > max(
        small_bucket_rows, 2 * row_count / num_buckets
    ):
        return spark.read.schema(rows.schema).parquet(*bucketed_df.inputFiles())
    return bucketed_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it finishes instead of waiting for JVM garbage collection.

    Intended for a sequence of ``materialize`` steps, whose shuffle output is never reused.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
