"""Round-trip queries that write a data folder's tables to each sink and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.exchange.adhoc import run_sql
from tillhouse.exchange.database import Database, get_default_database, equals_exactly
from tillhouse.exchange.exports import (
    export_csv,
    export_json_columns,
    read_csv_export,
    read_json_export,
)
from tillhouse.marts.sales import FINISHED, finished_orders
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.tables import Tables, create_scratch_warehouse


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "shop_orders_copy",
) -> DataFrame:
    """Overwrite a database table with all orders and read back the finished ones."""
    database = database or get_default_database(spark)
    database.replace(table, Tables(spark, data_dir)["shop_orders"])
    return database.read(table, split_by="id").filter(
        equals_exactly("status", FINISHED)
    )


def sink_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with all orders, then fewer rows and columns, then no rows; summarize it after each write."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    orders = warehouse["shop_orders"]
    extracts = [
        orders,
        finished_orders(orders).select("id", "customer_id"),
        orders.select("id", "status").limit(0),
    ]
    summaries = []
    for write_no, df in enumerate(extracts, start=1):
        warehouse.replace("order_extract", df)
        stored_df = warehouse["order_extract"]
        summaries.append(
            stored_df.agg(
                F.lit(write_no).alias("write_no"),
                F.lit(",".join(stored_df.columns)).alias("column_names"),
                F.count("*").alias("row_count"),
                F.count_distinct("id").alias("distinct_ids"),
            )
        )
    return union_by_name(summaries)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customers as CSV files and read them back."""
    customers = Tables(spark, data_dir)["customers"]
    folder = create_scratch_folder(spark, "export")
    export_csv(customers, folder)
    return read_csv_export(spark, folder, customers.schema)


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the login attempts as column-oriented JSON shards and read them back."""
    attempts = Tables(spark, data_dir)["login_attempts"]
    folder = create_scratch_folder(spark, "export")
    export_json_columns(ensure_min_parallelism(attempts), folder, "login_attempts")
    return read_json_export(spark, folder, "login_attempts", attempts.schema)
