"""Streaming file sources for landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import SCHEMAS
from tillhouse.sources.stored_files import file_metadata_columns

_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    # Limit the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default, Spark skips files more than a week older than the newest file.
    "maxFileAge": "36500d",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**_STREAM_OPTIONS)
        .parquet(folder)
    )


def read_text_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files recursively from ``folder``, one row per file, with the ``text_files`` schema."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_STREAM_OPTIONS)
        .load(folder)
    )
    return files_df.select(*file_metadata_columns(), F.col("content").cast("string"))


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return a stream with the schema of ``table``: raw files for ``text_files``, Parquet rows otherwise."""
    return (
        read_text_file_stream(spark, folder)
        if table == "text_files"
        else read_parquet_stream(spark, folder, table)
    )
