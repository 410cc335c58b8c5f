"""Access a delivery: the raw files exported by the shop's systems, stored in a folder or packed into two tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.grouping import union_by_name, union_with_labels
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.sources.formats import FileFormat, Files
from tillhouse.sources.stored_files import (
    StoredFiles,
    extract_file_name,
    file_metadata_columns,
    stage_files,
)
from tillhouse.storage.tables import Tables


class Delivery(ABC):
    """Raw files selected by ``*`` wildcard patterns. Patterns are case-sensitive and must match the full file name."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the ``source``, ``file_name`` and ``size_bytes`` of every file."""

    @abstractmethod
    def source_of(self, is_text: bool) -> str:
        """Return the ``source`` value that ``listing`` uses for text or binary files."""

    @abstractmethod
    def files(self, patterns: Sequence[str], as_text: bool) -> DataFrame:
        """Return the ``file_name``, ``modified_at`` and ``content`` of the matching files."""

    @abstractmethod
    def stored(self, patterns: Sequence[str]) -> StoredFiles:
        """Return the matching binary files in a location that Spark's native readers can scan."""

    def records(
        self, patterns: Sequence[str], file_format: FileFormat, schema: StructType
    ) -> DataFrame:
        """Read the matching files into the record layout described in ``tillhouse.sources.records``."""
        return file_format.read(self._input(patterns, file_format), schema)

    def kinds(self, patterns: Sequence[str], file_format: FileFormat) -> DataFrame:
        """Return the column names (``column_name``) and types (``kind``) found in the matching files."""
        return file_format.kinds(self._input(patterns, file_format))

    def _input(self, patterns: Sequence[str], file_format: FileFormat) -> Files:
        return (
            self.stored(patterns)
            if file_format.from_storage
            else self.files(patterns, file_format.is_text)
        )


class PackedDelivery(Delivery):
    """Files stored as table rows, which avoids listing and opening millions of small files."""

    def __init__(self, text_files: DataFrame, binary_files: DataFrame):
        self._sources = {"text_files": text_files, "binary_files": binary_files}
        self._unpacked: dict[tuple[str, ...], StoredFiles] = {}

    def listing(self) -> DataFrame:
        size = F.octet_length("content").cast("bigint").alias("size_bytes")
        return union_with_labels(
            {name: df.select("file_name", size) for name, df in self._sources.items()},
            "source",
        )

    def source_of(self, is_text: bool) -> str:
        return "text_files" if is_text else "binary_files"

    def files(self, patterns: Sequence[str], as_text: bool) -> DataFrame:
        matching_files = self._sources[self.source_of(as_text)].filter(
            name_matches(patterns)
        )
        return (
            ensure_min_parallelism(matching_files)
            if any("*" in pattern for pattern in patterns)
            else matching_files
        )

    def stored(self, patterns: Sequence[str]) -> StoredFiles:
        if tuple(patterns) not in self._unpacked:
            self._unpacked[tuple(patterns)] = stage_files(
                self.files(patterns, as_text=False)
            )
        return self._unpacked[tuple(patterns)]


class FolderDelivery(Delivery):
    """Files stored in a folder. As in any Spark scan, names starting with ``.`` or ``_`` are skipped.

    Each task holds one file in memory at a time, and Spark rejects files larger than 2 GB. Zero-byte files are still
    listed, but have a null ``modified_at``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        scan = spark.read.format("binaryFile").load(folder)
        non_empty_files = scan.select(*file_metadata_columns(), "content", "length")
        # The scan skips zero-byte files, but they still appear in inputFiles().
        paths = spark.createDataFrame(
            pa.table({"path": pa.array(scan.inputFiles(), pa.string())})
        )
        empty_files = paths.select(
            extract_file_name(F.col("path")).alias("file_name")
        ).join(non_empty_files, "file_name", "left_anti")
        self._files = union_by_name(
            [
                non_empty_files,
                empty_files.withColumns({"content": F.lit(b""), "length": F.lit(0)}),
            ]
        )
        self._folder = folder

    def listing(self) -> DataFrame:
        return self._files.select(
            F.lit(self._folder).alias("source"),
            "file_name",
            F.col("length").alias("size_bytes"),
        )

    def source_of(self, is_text: bool) -> str:
        return self._folder

    def files(self, patterns: Sequence[str], as_text: bool) -> DataFrame:
        content = F.col("content").cast("string" if as_text else "binary")
        return self._files.filter(name_matches(patterns)).select(
            "file_name", "modified_at", content
        )

    def stored(self, patterns: Sequence[str]) -> StoredFiles:
        names = (
            self.files(patterns, as_text=False)
            .drop("content")
            .withColumn("stored_name", F.col("file_name"))
        )
        return StoredFiles(self._folder, patterns, names)


def packed_delivery(spark: SparkSession, data_dir: str) -> PackedDelivery:
    """Load a delivery from the ``text_files`` and ``binary_files`` tables in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return PackedDelivery(tables["text_files"], tables["binary_files"])


def name_matches(patterns: Sequence[str]) -> Column:
    """Check whether ``file_name`` matches any pattern. A separate prefix check enables predicate pushdown."""
    file_name = F.col("file_name")

    def matches(pattern: str) -> Column:
        parts = pattern.split("*")
        return file_name.startswith(parts[0]) & file_name.rlike(
            rf"(?s)\A{'.*'.join(map(re.escape, parts))}\z"
        )

    return reduce(or_, map(matches, patterns))
