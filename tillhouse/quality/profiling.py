"""Profile the stored tables for missing values, duplicate ids and foreign key violations."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillhouse.functions.measures import total
from tillhouse.operators.grouping import filter_not_null
from tillhouse.operators.joins import with_match_flag


class ForeignKey(NamedTuple):
    """An expected reference from ``table.column`` to ``target.id``."""

    table: str
    column: str
    target: str


# Tables whose ids should be unique, although uniqueness is not enforced.
TABLES_WITH_IDS = (
    "customers",
    "login_attempts",
    "shop_orders",
    "products",
    "product_categories",
    "suppliers",
)

FOREIGN_KEYS = (
    ForeignKey("login_attempts", "customer_id", "customers"),
    ForeignKey("shop_orders", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "coupon_id", "coupons"),
    ForeignKey("products", "supplier_id", "suppliers"),
    ForeignKey("products", "category_id", "product_categories"),
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts for each column in a single scan."""

    def profile_field(field: StructField) -> Column:
        column = F.col(field.name)
        is_blank = (
            F.trim(column) == ""
            if isinstance(field.dataType, StringType)
            else F.lit(False)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
            F.count_distinct(column).alias("distinct_count"),
        )

    return df.agg(F.array(*map(profile_field, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each duplicated non-null ``id`` with its row count and number of distinct rows (``versions``)."""
    versions = (
        filter_not_null(df, "id").groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    id_counts = versions.groupBy("id").agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("versions")
    )
    return id_counts.filter(F.col("row_count") > 1)


def check_foreign_key(
    df: DataFrame, column: str, referenced_df: DataFrame
) -> DataFrame:
    """Return one row counting all rows, null-key rows, and the orphan rows and keys with no match in ``referenced_df``."""
    key_counts = df.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("rows"))
    is_orphan = F.col("id").isNotNull() & ~F.col("known")
    return with_match_flag(key_counts, referenced_df, "id", "known").agg(
        total("rows").alias("row_count"),
        total(F.when(F.isnull("id"), F.col("rows"))).alias("null_rows"),
        total(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
