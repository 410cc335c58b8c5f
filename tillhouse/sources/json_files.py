"""Parse record-oriented and column-oriented JSON files in the JVM.

A file is either an array of records or column-oriented: ``{column: {row label: value}}``. Column-oriented files
produce one record per label found in any column, and cells are aligned by label, never by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.conversions import (
    cast_from_text,
    parse_iso_timestamp,
    parse_epoch_millis,
)
from tillhouse.session import apply_job_settings
from tillhouse.sources.records import (
    SOURCE_NAME_KEY,
    Cell,
    build_records,
    get_source_column_names,
)

# Cells are stored as variants to distinguish the string "true" from a boolean and the string "7" from a number.
_CELL_MAP_TYPE = "map<string, variant>"
_ENVELOPE_SCHEMA = f"by_column array<map<string, {_CELL_MAP_TYPE}>>, by_record array<array<{_CELL_MAP_TYPE}>>, ended boolean"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json(files: DataFrame, schema: StructType) -> DataFrame:
    """Read JSON records using ``schema``. A file that is not valid JSON in either orientation produces no records."""
    labels = F.array_distinct(
        F.flatten(
            F.transform(F.map_values("by_column"), lambda cells: F.map_keys(cells))
        )
    )
    parsed = _parse_files(files).withColumn("labels", labels)
    columns = {
        f"column_{index}": _column_cells(name)
        for index, name in enumerate(get_source_column_names(schema))
    }
    records = F.arrays_zip(*(cells.alias(column) for column, cells in columns.items()))
    parsed = parsed.select(
        "file_name",
        "modified_at",
        "problem",
        F.when(F.isnull("problem"), records).alias("records"),
    )
    exploded = parsed.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    )
    return build_records(
        exploded,
        schema,
        [F.to_json(F.col("record")[column]) for column in columns],
        _read_cell,
    )


def json_cells(files: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``text`` for every cell in non-empty files. An empty column produces one null."""
    has_records = F.exists(F.map_values("by_column"), lambda cells: F.size(cells) > 0)
    columns = F.when(has_records, F.map_entries("by_column"))
    records = F.transform(
        "by_record",
        lambda cells: F.struct(F.lit(None).alias("key"), cells.alias("value")),
    )
    groups = F.when(F.isnull("problem"), F.coalesce(columns, records))
    cells = _parse_files(files).select(F.inline_outer(groups).alias("column", "cells"))
    cells = cells.select("column", F.explode_outer("cells").alias("key", "cell"))
    return cells.select(
        F.coalesce("column", "key").alias("column_name"),
        F.col("cell").cast("string").alias("text"),
    )


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``by_column`` or ``by_record`` cells, or set ``problem`` if it is invalid.

    Spark's parser stops after the first value. To detect trailing content, the file is wrapped in an envelope as the
    only element of an array, followed by a sentinel field.
    """
    apply_job_settings(files.sparkSession)
    prefix = F.when(F.col("content").rlike(r"\A\s*+\["), '{"by_record":[').otherwise(
        '{"by_column":['
    )
    document = F.from_json(
        F.concat(prefix, "content", F.lit('],"ended":true}')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    parsed = files.select(
        "file_name", "modified_at", F.inline_outer(F.array(document))
    ).withColumns(
        {
            orient: F.when(F.size(orient) == 1, F.get(orient, 0))
            for orient in ("by_column", "by_record")
        }
    )
    objects = F.coalesce(F.map_values("by_column"), "by_record")
    is_valid = F.col("ended") & F.forall(objects, lambda cells: cells.isNotNull())
    return parsed.withColumn(
        "problem", F.when(is_valid, None).otherwise("not JSON records or JSON columns")
    )


def _column_cells(name: str) -> Column:
    """Return the column's cells as an array with one element per record, ordered by ``labels``.

    Out-of-order columns are aligned with ``map_zip_with``, which hashes the keys; per-label lookups would be quadratic.
    """
    cells = F.coalesce(F.col("by_column")[name], F.create_map().cast(_CELL_MAP_TYPE))
    reordered = F.map_zip_with(
        F.map_from_arrays("labels", "labels"), cells, lambda label, _, cell: cell
    )
    by_label = F.map_values(
        F.when(F.map_keys(cells) == F.col("labels"), cells).otherwise(reordered)
    )
    return F.coalesce(by_label, F.transform("by_record", lambda record: record[name]))


def _read_cell(json: Column, field: StructField) -> Cell:
    """Cast a JSON-encoded cell to the field's type. Declared booleans are parsed more strictly than inferred ones."""
    is_text = json.startswith('"')
    unquoted = F.btrim(json, F.lit('"'))
    raw_text = F.parse_json(json).cast("string")
    if (
        isinstance(field.dataType, BooleanType)
        and SOURCE_NAME_KEY not in field.metadata
    ):
        value = F.when(json.isin("true", '"t"'), True).when(
            json.isin("false", '"f"'), False
        )
    elif isinstance(field.dataType, TimestampNTZType):
        value = F.when(is_text, parse_iso_timestamp(unquoted)).otherwise(
            parse_epoch_millis(json)
        )
    else:
        value = (
            raw_text
            if isinstance(field.dataType, StringType)
            else cast_from_text(unquoted, field.dataType)
        )
    return Cell(value, raw_text, is_text)
