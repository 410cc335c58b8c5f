"""Entry points that build each mart and its upstream marts from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.builds import build_mart
from tillhouse.storage.tables import create_scratch_warehouse


def finished_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status is exactly FINISHED, preserving any extra source columns."""
    return build_mart(
        create_scratch_warehouse(spark, data_dir, all_columns=True), "finished_orders"
    )


def finished_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished order's product list, total, coupon discount and final value."""
    return build_mart(create_scratch_warehouse(spark, data_dir), "finished_order_value")


def successful_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful login attempts, preserving any extra source columns."""
    return build_mart(
        create_scratch_warehouse(spark, data_dir, all_columns=True), "successful_logins"
    )


def customer_login_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's details and number of successful logins."""
    return build_mart(create_scratch_warehouse(spark, data_dir), "customer_login_count")


def best_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers who logged in, ranked by login count and then by spend."""
    return build_mart(create_scratch_warehouse(spark, data_dir), "best_customers")


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product over finished orders."""
    return build_mart(create_scratch_warehouse(spark, data_dir), "best_sellers")


def best_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's most common category and total units sold."""
    return build_mart(create_scratch_warehouse(spark, data_dir), "best_suppliers")
