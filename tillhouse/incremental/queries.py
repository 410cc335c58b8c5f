"""Incremental jobs that apply a data folder's delivery and change log to its tables in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import deliveries, orders
from tillhouse.ingest.feeds import FEEDS
from tillhouse.plans.builds import build_mart
from tillhouse.sources.delivery import packed_delivery
from tillhouse.sources.records import select_data_rows
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Tables, create_scratch_warehouse


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered customers into the stored table and return the result."""
    return deliveries.upsert_customers(
        create_scratch_warehouse(spark, data_dir), packed_delivery(spark, data_dir)
    )


def append_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and append newly delivered login attempts, and return the full table."""
    return deliveries.append_login_attempts(
        create_scratch_warehouse(spark, data_dir), packed_delivery(spark, data_dir)
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each customer's addresses with their validity periods."""
    history = deliveries.build_address_history(packed_delivery(spark, data_dir))
    return create_scratch_warehouse(spark).replace("customer_address_history", history)


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that the delivered catalogue would add, remove or change."""
    incoming_df = select_data_rows(
        FEEDS["products"].records(packed_delivery(spark, data_dir))
    )
    return deliveries.diff_catalogues(Tables(spark, data_dir)["products"], incoming_df)


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each new price in the delivered catalogue would change the value of past sales."""
    tables = Tables(spark, data_dir)
    changes = product_changes(spark, data_dir)
    return deliveries.price_change_impact(
        changes, tables["order_items"], tables["shop_orders"]
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders with the change log applied."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    orders.upsert_orders(warehouse, warehouse["order_updates"])
    return warehouse["shop_orders"].drop("last_updated_at")


def incremental_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order value mart, then reprice only the orders in the change log."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_mart(warehouse, "finished_order_value")
    return orders.reprice_orders(
        warehouse, materialize(orders.get_changed_orders(warehouse["order_updates"]))
    )


def incremental_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the units sold, then apply deltas only for the orders in the change log."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return orders.update_best_sellers(
        warehouse, materialize(orders.get_changed_orders(warehouse["order_updates"]))
    )
