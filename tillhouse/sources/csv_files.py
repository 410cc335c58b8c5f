"""Read CSV files whose headers differ from file to file.

Spark's native reader matches columns by position across the files in a scan. This reader parses each file in the JVM
and resolves columns by name from that file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.conversions import cast_from_text, null_if_missing
from tillhouse.sources.records import Cell, build_records, get_source_column_names

_LINES_PER_CHUNK = 1000

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_CHUNK_PATTERN = rf"\G(?:\A\uFEFF++)?+((?:(?:\r?\n)*+(?!\z){_LINE_PATTERN}){{1,{_LINES_PER_CHUNK}}}+)"


def read_csv(files: DataFrame, schema: StructType) -> DataFrame:
    """Read CSV records using ``schema``. Missing columns and fields are null; undeclared columns are ignored."""
    positions = F.array(
        *(
            F.array_position("header", name).cast("int") - 1
            for name in get_source_column_names(schema)
        )
    )
    chunks = _pieces(files).withColumns(
        {"places": positions, "problem": F.lit(None).cast("string")}
    )
    lines = chunks.select("*", F.posexplode_outer("records").alias("line", "record"))
    numbered = lines.withColumn(
        "record_no", F.col("piece_no") * _LINES_PER_CHUNK + F.col("line")
    )
    raw_values = [
        _unquote(F.get("record", F.col("places")[index]))
        for index in range(len(schema))
    ]
    return build_records(numbered, schema, raw_values, _read_field)


def parse_csv_cells(files: DataFrame) -> DataFrame:
    """Return one row per record and header column, with ``column_name`` and the field's ``text`` (null if missing)."""
    records = _pieces(files).select(
        "header", F.explode_outer("records").alias("record")
    )
    cells = records.filter(F.col("record").isNotNull()).select(
        "record", F.posexplode("header").alias("place", "column_name")
    )
    return cells.select(
        "column_name", null_if_missing(_unquote(F.get("record", "place"))).alias("text")
    )


def _pieces(files: DataFrame) -> DataFrame:
    """Split each file into chunks of complete lines, so a large file's fields are never all in memory at once.

    Each chunk has the file's ``header`` names and its own ``records``, each an array of still-quoted fields.
    """
    chunked_files = files.select(
        "file_name",
        "modified_at",
        F.regexp_extract_all("content", F.lit(_CHUNK_PATTERN)).alias("pieces"),
    )
    header = F.transform(_fields(F.get(_lines(F.get("pieces", 0)), 0)), _unquote)
    chunks = chunked_files.withColumn("header", header).select(
        "*", F.posexplode_outer("pieces").alias("piece_no", "piece")
    )
    data_lines = F.filter(
        _lines(F.col("piece")), lambda _, index: F.col("piece_no") + index > 0
    )
    return chunks.select(
        "file_name",
        "modified_at",
        "header",
        "piece_no",
        F.transform(data_lines, _fields).alias("records"),
    )


def _lines(text: Column) -> Column:
    return F.array_remove(F.regexp_extract_all(text, F.lit(_LINE_PATTERN)), "")


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _read_field(text: Column, field: StructField) -> Cell:
    return Cell(
        cast_from_text(text, field.dataType), null_if_missing(text), F.lit(True)
    )
