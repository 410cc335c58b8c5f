"""Reporting on columns outside the declared schema that were loaded with ``all_columns``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.names import quoted
from tillhouse.sources.records import SOURCE_NAME_KEY

_VALUE_COLUMNS = {
    "bigint": "bigint_value",
    "double": "double_value",
    "boolean": "boolean_value",
    "timestamp_ntz": "timestamp_value",
    "string": "string_value",
}
_CELLS_SCHEMA = f"array<struct<column_name: string, {', '.join(f'{name}: {dtype}' for dtype, name in _VALUE_COLUMNS.items())}>>"


def unpivot_undeclared_columns(df: DataFrame, id_col: str) -> DataFrame:
    """Unpivot undeclared columns into one row per non-null cell, labelled with the source column name.

    Each value goes in the value column for its type, falling back to ``string_value``.
    """

    def build_cell_struct(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        source_type = field.dataType.simpleString()
        target_type = source_type if source_type in _VALUE_COLUMNS else "string"
        values = (
            (value if dtype == target_type else F.lit(None)).cast(dtype)
            for dtype in _VALUE_COLUMNS
        )
        fields = (
            expr.alias(name) for expr, name in zip(values, _VALUE_COLUMNS.values())
        )
        return F.when(
            value.isNotNull(),
            F.struct(
                F.lit(field.metadata[SOURCE_NAME_KEY]).alias("column_name"), *fields
            ),
        )

    cells = F.array(
        *(
            build_cell_struct(field)
            for field in df.schema
            if SOURCE_NAME_KEY in field.metadata
        )
    ).cast(_CELLS_SCHEMA)
    return df.select(F.col(id_col).alias("row_id"), F.inline(cells)).filter(
        F.col("column_name").isNotNull()
    )
