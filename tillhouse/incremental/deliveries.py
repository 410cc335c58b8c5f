"""Merge a delivery into the stored tables and report the differences between them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.ingest.feeds import FEEDS
from tillhouse.ingest.loading import get_log_table_name, warn_of_unreadable_files
from tillhouse.marts.sales import finished_lines
from tillhouse.operators.grouping import sum_by_key, filter_not_null, get_latest_rows
from tillhouse.operators.joins import left_join_fill_zero, null_safe_join, replace_keys
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.records import select_data_rows, build_file_log
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

# Sort key for picking the latest record: file modification time, then file name, then position in the file.
_DELIVERY_ORDER = ("modified_at", "file_name", "record_no")


def upsert_customers(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Replace all stored rows of each delivered id with its latest record, and return the merged table.

    Records with a null id are dropped. ``origin`` distinguishes delivered rows from previously stored ones.
    """
    incoming_df = select_data_rows(
        FEEDS["customers"].records(delivery), *_DELIVERY_ORDER
    )
    latest_df = get_latest_rows(incoming_df, "id", _DELIVERY_ORDER).drop(
        *_DELIVERY_ORDER
    )
    existing_df = warehouse["customers"]
    if "origin" not in existing_df.columns:
        existing_df = existing_df.withColumn("origin", F.lit("stored"))
    updates = materialize(latest_df).withColumn("origin", F.lit("delivered"))
    return warehouse.replace("customers", replace_keys(existing_df, updates, "id"))


def append_login_attempts(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Deduplicate the delivered login attempts, append those not already stored, and return the full table.

    Deduplication compares all columns. ``is_new`` marks appended rows. Files already logged in
    ``login_attempts_files`` with the same modification time are skipped. Files are logged only after their rows
    are written, so an interrupted run can safely be retried.
    """
    feed = FEEDS["login_attempts"]
    log_table = get_log_table_name("login_attempts")
    files = feed.files(delivery)
    if log_table in warehouse:
        files = null_safe_join(
            files, warehouse[log_table], ["file_name", "modified_at"], "left_anti"
        )
    records = materialize(feed.file_format.read(files, feed.schema))
    incoming_df = select_data_rows(records).distinct()
    columns = feed.schema.names
    # Semi-join first so that a small delivery can be broadcast and the stored table is scanned without a shuffle.
    existing_df = null_safe_join(
        warehouse[feed.table].select(*columns), incoming_df, columns, "left_semi"
    ).distinct()
    new_df = null_safe_join(incoming_df, existing_df, columns, "left_anti")
    warehouse.append(feed.table, new_df.withColumn("is_new", F.lit(True)))
    warn_of_unreadable_files(
        feed.table, warehouse.append(log_table, build_file_log(records))
    )
    return warehouse[feed.table].fillna({"is_new": False})


def build_address_history(delivery: Delivery) -> DataFrame:
    """Build an SCD Type 2 history of customer addresses. The current address has a null ``valid_to``.

    Each record takes its file's modification time. Records are first deduplicated by customer and modification
    time, so the window functions see at most one row per customer and delivery, however many duplicates arrive.
    """
    incoming_df = select_data_rows(
        FEEDS["customers"].records(delivery), *_DELIVERY_ORDER
    )
    addresses = incoming_df.select(
        F.col("id").alias("customer_id"), "address", "zip_code", *_DELIVERY_ORDER
    )
    addresses = get_latest_rows(
        addresses, ["customer_id", "modified_at"], ["file_name", "record_no"]
    )
    window = Window.partitionBy("customer_id").orderBy("modified_at")
    address = F.struct("address", "zip_code")
    address_changes = addresses.withColumn(
        "moved", ~address.eqNullSafe(F.lag(address).over(window))
    ).filter("moved")
    return address_changes.select(
        "customer_id",
        F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(window).alias("valid_to"),
        "address",
        "zip_code",
    )


def diff_catalogues(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the product ids that were ``added`` or ``removed``, or whose set of distinct rows ``changed``.

    Each row includes the product's maximum old and new price. Null ids are ignored.
    """
    combined_df = filter_not_null(
        old_df.withColumn("is_old", F.lit(True)).unionByName(
            new_df.withColumn("is_old", F.lit(False))
        ),
        "id",
    )
    versions = combined_df.groupBy(*old_df.columns).agg(
        F.max("is_old").alias("in_old"), (~F.min("is_old")).alias("in_new")
    )
    change_type = (
        F.when(~F.max("in_old"), "added")
        .when(~F.max("in_new"), "removed")
        .when(F.max(F.col("in_old") != F.col("in_new")), "changed")
    )
    products = versions.groupBy(F.col("id").alias("product_id")).agg(
        change_type.alias("change"),
        F.max(F.when(F.col("in_old"), F.col("price"))).alias("old_price"),
        F.max(F.when(F.col("in_new"), F.col("price"))).alias("new_price"),
    )
    return filter_not_null(products, "change")


def price_change_impact(
    changes: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute how the value of past sales would change for each repriced product from ``diff_catalogues``.

    ``units`` counts each line of a finished order once, and ``value_change`` is before coupons. Use this to spot
    mistyped prices before replacing the catalogue.
    """
    price_changes = changes.filter(F.col("old_price") != F.col("new_price")).drop(
        "change"
    )
    units_sold = sum_by_key(
        finished_lines(order_items, orders), "product_id", units="amount"
    )
    value_change = F.col("units") * (F.col("new_price") - F.col("old_price"))
    return left_join_fill_zero(price_changes, units_sold, "product_id").withColumn(
        "value_change", value_change.cast("double")
    )
