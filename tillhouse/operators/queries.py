"""Queries that apply the generic operators to the shop's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import grouping
from tillhouse.operators.apply import apply_to_groups, apply_to_rows
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ordering import with_row_number, sort_order
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.storage.tables import Tables


def merge_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products to their category names. A null category id matches the category with a null id."""
    tables = Tables(spark, data_dir)
    products = tables["products"].select(
        F.col("id").alias("product_id"), "supplier_id", "category_id"
    )
    categories = tables["product_categories"].toDF("category_id", "category_name")
    return null_safe_join(products, categories, "category_id")


def group_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first non-null product, amount and coupon, each picked independently by line number."""
    order_items = Tables(spark, data_dir)["order_items"]
    return grouping.get_first_values(
        order_items, "order_id", "line_no", ["product_id", "amount", "coupon_id"]
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer ids with a successful login, including null."""
    attempts = Tables(spark, data_dir)["login_attempts"]
    return grouping.distinct_values(attempts.filter("login_successful"), "customer_id")


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with a global row number, ordered by customer and then from newest to oldest."""
    orders = Tables(spark, data_dir)["shop_orders"]
    order_by = sort_order(
        {"customer_id": "asc", "created_at": "desc", "id": "asc", "status": "asc"}
    )
    return with_row_number(orders, order_by, "position").select(
        "position", *orders.columns
    )


def row_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Python function to build a label such as ``pen(3)`` for each order item with a matching product."""

    def format_label(name: str | None, amount: int | None) -> str | None:
        return None if name is None or amount is None else f"{name}({amount})"

    tables = Tables(spark, data_dir)
    product_names = tables["products"].select(F.col("id").alias("product_id"), "name")
    order_items = ensure_min_parallelism(tables["order_items"].drop("coupon_id")).join(
        product_names, "product_id"
    )
    labelled_df = apply_to_rows(
        order_items, format_label, ["name", "amount"], "label", "string"
    )
    return labelled_df.select("order_id", "line_no", "product_id", "label")


def group_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Python function to build a sorted, comma-separated list of each order's product ids."""

    def format_product_list(product_ids: list[int | None]) -> str:
        return ", ".join(
            map(
                str,
                sorted(
                    product_id for product_id in product_ids if product_id is not None
                ),
            )
        )

    order_items = Tables(spark, data_dir)["order_items"]
    return apply_to_groups(
        order_items,
        "order_id",
        "product_id",
        format_product_list,
        "product_list",
        "string",
    )
