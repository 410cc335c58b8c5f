"""String expressions for names, addresses and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse runs of spaces, tabs and line breaks to one space, and trim. Accents are kept."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def words(text: Column | str) -> Column:
    """Tokenize the text into distinct, case-folded words: runs of Unicode letters, marks and digits."""
    # Lowercasing and then uppercasing also maps sharp s (U+00DF) to SS.
    case_folded = F.upper(F.lower(text))
    return F.array_distinct(
        F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def format_item_label(name: Column, amount: Column) -> Column:
    """Format an order line as a display label such as ``pen(3)``, or return null if either input is null."""
    return F.concat(name, F.lit("("), amount.cast("string"), F.lit(")"))
