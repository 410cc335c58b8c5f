"""Parse raw strings into typed values. Invalid values become null and their rows are kept."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    TimestampNTZType,
)

from tillhouse.functions.times import epoch

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_PLAIN_INTEGER_PATTERN = r"\A\s*+[+-]?\d++(?:\.0*+)?\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\s*+\z"
_ISO_TIMESTAMP_NTZ_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?)?\z"
)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_EARLIEST_MILLIS = -62_135_596_800_000
_LATEST_MILLIS = 253_402_300_799_999


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and other ``MISSING_TOKENS`` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse ``7``, ``007``, ``7.0`` or ``7e0`` as 7, with full 64-bit precision. Non-integer values become null."""
    plain_integer = F.when(
        text.rlike(_PLAIN_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )
    # Spreadsheets write large doubles in scientific notation, so a double is precise enough to detect a fraction.
    is_scientific = (
        text.rlike("[eE]") & is_number(text) & (text.try_cast("double") % 1 == 0)
    )
    return plain_integer.when(
        is_scientific, text.try_cast("decimal(38,0)").try_cast("bigint")
    )


def flag(text: Column) -> Column:
    """Parse ``true``, ``t``, ``false`` and ``f`` as booleans, ignoring case."""
    lowercase_text = F.lower(text)
    return F.when(lowercase_text.isin("true", "t"), True).when(
        lowercase_text.isin("false", "f"), False
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string without a time zone as ``timestamp_ntz``."""
    return F.when(
        text.rlike(_ISO_TIMESTAMP_NTZ_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds as a ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    millis = F.when(is_number(text), text.try_cast("decimal(18,3)"))
    elapsed = F.expr("INTERVAL 1 MILLISECOND") * millis
    return F.when(millis.between(_EARLIEST_MILLIS, _LATEST_MILLIS), epoch() + elapsed)


def cast_from_text(text: Column, data_type: DataType) -> Column:
    """Convert a CSV field or a spreadsheet cell to ``data_type``."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text).try_cast(data_type)
    if isinstance(data_type, NumericType):
        return F.when(is_number(text), text.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return flag(text)
    if isinstance(data_type, TimestampNTZType):
        return parse_iso_timestamp(text)
    return null_if_missing(text).try_cast(data_type)
