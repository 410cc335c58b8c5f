"""Cell representation for typed file formats, where a column's type may differ from file to file.

A typed cell is a struct with one field (slot) per type, at most one of which is non-null. Spark casts each value to
the column type individually, so an incompatible value becomes null without dropping its row or file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tillhouse.functions.conversions import cast_from_text
from tillhouse.sources.records import Cell

# The Spark SQL type of each slot. ``other`` holds the string form of any value without a dedicated slot.
SLOT_TYPES = {
    "whole": "bigint",
    "real": "double",
    "flag": "boolean",
    "time": "timestamp_ntz",
    "text": "string",
    "other": "string",
}
TYPED_CELL_SCHEMA = f"struct<{', '.join(f'{slot}: {sql_type}' for slot, sql_type in SLOT_TYPES.items())}>"


def read_typed_cell(cell: Column, field: StructField) -> Cell:
    """Cast a typed cell to the field's type, treating NaN as missing.

    Strings are kept unchanged in string columns and parsed like CSV values in all other columns.
    """
    target_type = field.dataType
    double_value = F.when(~F.isnan(cell["real"]), cell["real"])
    non_text_values = (
        cell["whole"],
        double_value,
        cell["flag"],
        cell["time"],
        F.make_valid_utf8(cell["other"]),
    )
    raw_text = F.coalesce(
        cell["text"], *(value.cast("string") for value in non_text_values)
    )
    parsed_value = cast_from_text(F.coalesce(cell["text"], cell["other"]), target_type)

    if isinstance(target_type, IntegralType):
        double_as_long = F.when(
            (double_value % 1 == 0) & (F.abs(double_value) < 2.0**63), double_value
        ).try_cast("bigint")
        value = F.coalesce(cell["whole"], double_as_long, parsed_value).try_cast(
            target_type
        )
    elif isinstance(target_type, BooleanType):
        value = F.coalesce(cell["flag"], parsed_value)
    elif isinstance(target_type, TimestampNTZType):
        value = F.coalesce(cell["time"], parsed_value)
    elif isinstance(target_type, DoubleType):
        value = F.coalesce(double_value, cell["whole"], parsed_value)
    else:
        value = (
            raw_text
            if isinstance(target_type, StringType)
            else cast_from_text(raw_text, target_type)
        )
    return Cell(value, raw_text, cell["text"].isNotNull())
