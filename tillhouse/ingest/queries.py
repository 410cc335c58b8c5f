"""Ingestion entry points that run against the packed delivery in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.feeds import FEEDS
from tillhouse.ingest.loading import audit_files, load
from tillhouse.ingest.rejections import quarantine_rejected_values
from tillhouse.operators.grouping import union_with_labels
from tillhouse.sources.csv_files import parse_csv_cells
from tillhouse.sources.delivery import packed_delivery
from tillhouse.sources.inference import infer_schema, infer_types
from tillhouse.sources.json_files import json_cells
from tillhouse.storage.tables import create_scratch_warehouse


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered CSV files, regardless of their headers, into the ``customers`` table."""
    return _load(spark, data_dir, "customers")


def ingest_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered JSON shards, in either layout, into the ``login_attempts`` table."""
    return _load(spark, data_dir, "login_attempts")


def ingest_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered column-oriented JSON file into the ``coupons`` table."""
    return _load(spark, data_dir, "coupons")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered Parquet files into the ``shop_orders`` table."""
    return _load(spark, data_dir, "shop_orders")


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered Avro files into the ``order_items`` table."""
    return _load(spark, data_dir, "order_items")


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered catalogue workbooks into the ``products`` table."""
    return _load(spark, data_dir, "products")


def ingest_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered category workbook into the ``product_categories`` table."""
    return _load(spark, data_dir, "product_categories")


def ingest_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered supplier workbooks into the ``suppliers`` table."""
    return _load(spark, data_dir, "suppliers")


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the target table, state and row count of every delivered file."""
    return audit_files(packed_delivery(spark, data_dir))


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine values that cannot be cast to their column's type and return per-column rejection counts."""
    return quarantine_rejected_values(
        packed_delivery(spark, data_dir), create_scratch_warehouse(spark)
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in the delivered customer CSV files and login JSON shards."""
    delivery = packed_delivery(spark, data_dir)
    csv_types_df = infer_types(parse_csv_cells(FEEDS["customers"].files(delivery)))
    json_types_df = infer_types(
        json_cells(FEEDS["login_attempts"].files(delivery)), times_by_name=True
    )
    return union_with_labels({"csv": csv_types_df, "json": json_types_df}, "source")


def ingest_customers_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every named column of the delivered CSV files using an inferred schema instead of the declared one."""
    delivery = packed_delivery(spark, data_dir)
    feed = FEEDS["customers"]
    inferred_feed = replace(
        feed, table="customers_inferred", schema=infer_schema(feed.kinds(delivery))
    )
    return load(
        inferred_feed if inferred_feed.schema.names else feed,
        delivery,
        create_scratch_warehouse(spark),
    )


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load(
        FEEDS[table], packed_delivery(spark, data_dir), create_scratch_warehouse(spark)
    )
