"""The record layout shared by all file readers.

A reader takes files and a schema, and returns one row per record:

- ``file_name``, ``modified_at`` and a ``record_no`` that is unique within the file (and increasing in text files).
- ``values``, a struct of the schema's columns. Nesting lets them have any name, including the names listed here.
- ``rejected``, the ``column_name``, ``value`` and ``is_text`` of each non-missing cell that was cast to null.

A file with no records produces one placeholder row with a null ``record_no``; if the file was unreadable, ``problem``
holds the error message. A single pass therefore yields both the data and the status of every file.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

METADATA_COLUMNS = ("file_name", "modified_at", "problem", "record_no")

# Field metadata key that holds the source name of an inferred (undeclared) column.
SOURCE_NAME_KEY = "delivered_as"


class Cell(NamedTuple):
    """A cell's ``value`` cast to the column type, and its raw source text (``spelling``), which is null if missing."""

    value: Column
    spelling: Column
    is_text: Column


def get_source_column_names(schema: StructType) -> list[str]:
    """Return the schema's column names as they appear in the source files."""
    return [field.metadata.get(SOURCE_NAME_KEY, field.name) for field in schema]


def build_records(
    df: DataFrame,
    schema: StructType,
    cell_exprs: Sequence[Column],
    read_cell: Callable[[Column, StructField], Cell],
) -> DataFrame:
    """Build records by applying ``read_cell`` to each of ``cell_exprs``. ``df`` must have the metadata columns."""
    # Use a separate projection so that conversions referencing a cell several times extract it only once.
    extracted = df.select(
        *METADATA_COLUMNS,
        *(expr.alias(f"cell_{index}") for index, expr in enumerate(cell_exprs)),
    )
    values, rejected = [], []
    for index, field in enumerate(schema):
        value, raw_text, is_text = read_cell(F.col(f"cell_{index}"), field)
        rejection = F.struct(
            F.lit(field.name).alias("column_name"),
            raw_text.alias("value"),
            is_text.alias("is_text"),
        )
        values.append(value.alias(field.name, metadata=field.metadata))
        rejected.append(F.when(value.isNull() & raw_text.isNotNull(), rejection))
    return extracted.withColumn("record_no", F.col("record_no").cast("bigint")).select(
        *METADATA_COLUMNS,
        F.struct(*values).alias("values"),
        F.array_compact(F.array(*rejected)).alias("rejected"),
    )


def select_data_rows(records: DataFrame, *metadata_columns: str) -> DataFrame:
    """Drop placeholder rows and select the schema's columns plus the given ``metadata_columns``."""
    return records.filter(F.col("record_no").isNotNull()).select(
        "values.*", *metadata_columns
    )


def build_file_log(records: DataFrame) -> DataFrame:
    """Return one row per file with its state (``loaded``, ``empty`` or ``unreadable``) and row count."""
    files = records.groupBy("file_name", "modified_at").agg(
        F.count("record_no").alias("row_count"), F.max("problem").alias("problem")
    )
    state = F.when(F.col("problem").isNotNull(), "unreadable").when(
        F.col("row_count") == 0, "empty"
    )
    return files.select(
        "file_name",
        "modified_at",
        state.otherwise("loaded").alias("state"),
        "row_count",
        "problem",
    )
