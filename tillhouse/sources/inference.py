"""Infer the types of undeclared columns from all delivered data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.conversions import is_number, parse_integer
from tillhouse.functions.names import make_unique_name
from tillhouse.sources.records import SOURCE_NAME_KEY

# JSON has no timestamp type, so timestamp columns are detected by name.
_TIME_COLUMN_PATTERN = r"(?:_at|_time)\z|\Atimestamp|\A(?:date|datetime|modified)\z"
_ZERO_PADDED_PATTERN = r"\A\s*+[+-]?0\d"

_SPARK_TYPES = {
    "timestamp": TimestampNTZType(),
    "date": DateType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


def with_inferred_types(
    cells: DataFrame, times_by_name: bool = False, keep_padding: bool = True
) -> DataFrame:
    """Add a ``kind`` column with the narrowest type that fits each cell (a ``column_name`` and ``text`` pair).

    With ``keep_padding``, values such as the zip code 00101 are typed as strings to preserve their leading zeros.
    """
    text = F.col("text")
    inferred_type = (
        F.when(
            F.lit(times_by_name) & F.col("column_name").rlike(_TIME_COLUMN_PATTERN),
            "timestamp",
        )
        .when(text.isNull(), None)
        .when(F.lit(keep_padding) & text.rlike(_ZERO_PADDED_PATTERN), "string")
        .when(parse_integer(text).isNotNull(), "bigint")
        .when(is_number(text), "double")
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), "boolean")
        .otherwise("string")
    )
    return cells.withColumn("kind", inferred_type)


def infer_types(cells: DataFrame, times_by_name: bool = False) -> DataFrame:
    """Return the narrowest common type and the value count for each ``column_name``. Values like 007 count as numeric.

    There is no sampling, so a single non-numeric value makes an otherwise numeric column a string.
    """
    by_column_and_type = _filter_named_columns(
        with_inferred_types(cells, times_by_name, keep_padding=False)
    ).groupBy("column_name", "kind")
    by_column = by_column_and_type.agg(F.count("text").alias("values")).groupBy(
        "column_name"
    )
    return by_column.agg(
        _common_type().alias("inferred_type"), F.sum("values").alias("value_count")
    )


def infer_schema(
    column_types: DataFrame, declared_schema: StructType = StructType()
) -> StructType:
    """Return ``declared_schema`` extended with the other named columns in ``column_types``, in alphabetical order.

    A name that differs from an earlier one only by case gets a numeric suffix, as in ``ID_2``. Each added column
    stores its source name in its metadata.
    """
    inferred_columns = (
        _filter_named_columns(column_types)
        .select("column_name", "kind")
        .distinct()
        .groupBy("column_name")
        .agg(_common_type())
        .collect()
    )
    schema = StructType(list(declared_schema))
    for name, type_name in sorted(
        inferred_columns, key=lambda column: (column[0].lower(), column[0].swapcase())
    ):
        if name not in declared_schema.names:
            schema.add(
                make_unique_name(name, schema.names),
                _SPARK_TYPES[type_name],
                metadata={SOURCE_NAME_KEY: name},
            )
    return schema


def _filter_named_columns(column_types: DataFrame) -> DataFrame:
    return column_types.filter(F.col("column_name") != "")


def _common_type() -> Column:
    distinct_types = F.sort_array(F.collect_set("kind"))
    widened_type = F.when(
        distinct_types == F.lit(["bigint", "double"]), "double"
    ).otherwise("string")
    return F.when(F.size(distinct_types) == 1, F.get(distinct_types, 0)).otherwise(
        widened_type
    )
