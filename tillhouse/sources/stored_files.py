"""Stage delivered files in storage and scan them with Spark's native readers."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import to_utc_timestamp_ntz
from tillhouse.storage.scratch import create_scratch_folder


@dataclass(frozen=True)
class StoredFiles:
    """The files in ``folder`` that match ``patterns``.

    ``names`` has one row per delivered file, with its ``file_name``, ``modified_at`` and ``stored_name`` (the name of
    the file in ``folder`` that holds its content).
    """

    folder: str
    patterns: Sequence[str]
    names: DataFrame

    def scan(self, file_format: str, **options: object) -> DataFrame:
        """Read the files with the given Spark data source, adding the ``stored_name`` of each row's file."""
        globs = ",".join(
            re.sub(r"[?\[\]{},\\]", r"\\\g<0>", pattern) for pattern in self.patterns
        )
        df = self.names.sparkSession.read.load(
            self.folder, file_format, pathGlobFilter=f"{{{globs}}}", **options
        )
        return df.withColumn(
            "stored_name", extract_file_name(F.col("_metadata.file_name"))
        )


def stage_files(files: DataFrame) -> StoredFiles:
    """Write each row's content from the executors to its own file in the shared scratch folder.

    Spark's text writer copies the bytes unchanged and appends a newline. It also generates the file names, so staged
    files are matched to their source rows by content hash.
    """
    spark = files.sparkSession
    folder = create_scratch_folder(spark, "files")
    writer = files.select(F.col("content").cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", 1).text(folder, compression="none")
    staged_files = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("content", "_metadata.file_name")
    )
    names_by_digest = staged_files.groupBy(F.sha2("content", 256).alias("digest")).agg(
        F.min("file_name").alias("stored_name")
    )
    digest = F.sha2(F.concat("content", F.lit(b"\n")), 256).alias("digest")
    names = (
        files.select("file_name", "modified_at", digest)
        .join(names_by_digest, "digest")
        .drop("digest")
    )
    return StoredFiles(folder, ["*"], names)


def file_metadata_columns() -> list[Column]:
    """Return the ``file_name`` and ``modified_at`` columns for a scanned row's source file."""
    modified_at = to_utc_timestamp_ntz(F.col("_metadata.file_modification_time"))
    return [
        extract_file_name(F.col("_metadata.file_name")).alias("file_name"),
        modified_at.alias("modified_at"),
    ]


def extract_file_name(uri: Column) -> Column:
    """Extract and decode the file name from a percent-encoded path."""
    name = F.substring_index(uri, "/", -1)
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
