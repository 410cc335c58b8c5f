"""Helpers for reading corpus tables, assigning unique row keys and drawing bounded samples of labelled texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join
from tillhouse.session import apply_job_settings
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize

_SMALL_FILE_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. A single small file is repartitioned, as one task would otherwise process all of it."""
    folder = Folder(spark, data_dir)
    df = apply_job_settings(spark).read.parquet(folder.child(f"{name}.parquet"))
    file_size = folder.file_size(f"{name}.parquet")
    if file_size is not None and file_size <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a fold that is reproducible across engines: the CRC-32 of the id as a string, modulo ``n_folds``."""
    return F.crc32(F.col(id_col).cast("string")) % n_folds


def measure_text_bytes(df: DataFrame, text_col: str) -> int:
    """Return the total size of a text column in bytes, including a fixed overhead per row."""
    return (
        df.agg(
            F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8)
        ).first()[0]
        or 0
    )


def with_row_keys(df: DataFrame, id_col: str, key_col: str = "key") -> DataFrame:
    """Add ``key_col``, a unique long key that is stable across retries and increases with ``id_col``.

    Integer ids are reused if they are all non-null and unique. Otherwise surrogate keys are generated, with null ids
    last, and the result is materialized once.
    """
    if dict(df.dtypes)[id_col] in ("tinyint", "smallint", "int", "bigint"):
        id_counts_df = df.groupBy(F.col(id_col).alias("value")).count()
        if id_counts_df.filter(
            F.col("value").isNull() | (F.col("count") > 1)
        ).isEmpty():
            return df.withColumn(key_col, F.col(id_col).cast("long"))
    return materialize(
        df.orderBy(F.asc_nulls_last(id_col)).withColumn(
            key_col, F.monotonically_increasing_id()
        )
    )


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``key_col`` hash: a uniform sample independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(key_col), F.lit(1 << 62))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * (1 << 62)))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``good`` flag for up to ``max_docs`` documents whose ``label_col`` is 0 or 1.

    Null ids and other labels are ignored. Duplicate ids resolve to the minimum label and the maximum text. Null texts
    become empty strings.
    """
    valid_labels_df = (
        labels_df.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min(label_col) == 1).alias("good"))
    )
    sample_df = bounded_sample(
        semi_join(valid_labels_df, docs_df, "doc_id"), "doc_id", max_docs
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "good").agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text")
    )
