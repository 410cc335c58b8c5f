"""End-to-end warehouse runs on a data directory, each returning a report on the resulting tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest.feeds import FEEDS, build_delivery_feeds
from tillhouse.ingest.loading import load
from tillhouse.ingest.undeclared import unpivot_undeclared_columns
from tillhouse.marts.catalog import MARTS
from tillhouse.marts.shared_lines import get_marts_with_shared_join
from tillhouse.operators.grouping import union_by_name, union_with_labels
from tillhouse.plans import erasure
from tillhouse.plans.builds import (
    ALL_TABLES,
    build_warehouse,
    rebuild_after_reload,
    refresh_marts,
    reload_valid_feeds,
    summarize_tables,
)
from tillhouse.plans.drill import refresh_until_crash
from tillhouse.plans.jobs import Job, run_jobs
from tillhouse.reports.customers import find_dormant_customers
from tillhouse.sources.delivery import packed_delivery
from tillhouse.storage.tables import create_scratch_warehouse
from tillhouse.storage.warehouse import Warehouse


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all fifteen tables from the delivery alone, and report their row counts and control totals."""
    warehouse = (
        Warehouse(spark, warehouse_dir)
        if warehouse_dir
        else create_scratch_warehouse(spark)
    )
    build_warehouse(packed_delivery(spark, data_dir), warehouse)
    return summarize_tables(warehouse, ALL_TABLES)


def marts_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh while it writes the fourth mart, resume it, and report which run completed each mart."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh_until_crash(warehouse, "drill", stop_at="customer_login_count")
    refresh_marts(warehouse, "drill")
    mart_summaries = union_by_name(
        summarize_tables(warehouse, [name]).withColumn(
            "built_in_run", F.lit(warehouse.notes(name)["run"])
        )
        for name in MARTS
    )
    return mart_summaries.select("table_name", "built_in_run", "row_count", "measure")


def rebuild_dependent_marts(
    spark: SparkSession, data_dir: str, reloaded: str = "coupons"
) -> DataFrame:
    """Build the marts, reload one source table from the delivery, and rebuild only the marts that depend on it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    # Share the join only for coupons: other reloads either change the joined order lines or rebuild no mart that reads them.
    marts = get_marts_with_shared_join() if reloaded == "coupons" else MARTS
    refresh_marts(warehouse, "initial", marts=marts)
    load(FEEDS[reloaded], packed_delivery(spark, data_dir), warehouse)
    is_rebuilt = F.col("table_name").isin(
        rebuild_after_reload(warehouse, reloaded, marts)
    )
    return summarize_tables(warehouse, MARTS).select(
        "table_name", is_rebuilt.alias("rebuilt"), "row_count", "measure"
    )


def ingest_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds and build the two filter marts with their undeclared columns, and return those columns unpivoted."""
    warehouse = create_scratch_warehouse(spark)
    tables = (*FEEDS, "finished_orders", "successful_logins")
    feeds = build_delivery_feeds(
        {table: feed.patterns for table, feed in FEEDS.items()}, all_columns=True
    )
    build_warehouse(packed_delivery(spark, data_dir), warehouse, tables, feeds)
    id_columns = dict.fromkeys(tables, "id") | {"order_items": "order_id"}
    return union_with_labels(
        {
            table: unpivot_undeclared_columns(warehouse[table], id_columns[table])
            for table in tables
        },
        "table_name",
    )


def guarded_reload(
    spark: SparkSession, data_dir: str, max_unreadable: int = 0
) -> DataFrame:
    """Reload the eight source tables from the delivery, keeping the existing table if its feed is missing or corrupt."""
    warehouse = _copy_warehouse(spark, data_dir, *FEEDS)
    counts_before = summarize_tables(warehouse, FEEDS).select(
        "table_name", F.col("row_count").alias("stored_rows")
    )
    reports = reload_valid_feeds(
        packed_delivery(spark, data_dir),
        warehouse,
        build_delivery_feeds().values(),
        max_unreadable,
    )
    joined = (
        spark.createDataFrame(reports)
        .join(counts_before, "table_name")
        .join(summarize_tables(warehouse, FEEDS), "table_name")
    )
    return joined.select(
        "table_name",
        "file_count",
        "unreadable_files",
        "delivered_rows",
        "stored_rows",
        "outcome",
        "row_count",
    )


def erase_customers(
    spark: SparkSession, data_dir: str, dormant_since: date = date(2024, 1, 1)
) -> DataFrame:
    """Erase dormant customers across the warehouse, and report erased rows and post-erasure statistics per table."""
    warehouse = _copy_warehouse(spark, data_dir, *FEEDS, "order_updates")
    tables = (*ALL_TABLES, "order_updates")
    refresh_marts(warehouse, "before erasure")
    orders = union_by_name(
        warehouse[table].select("customer_id", "created_at")
        for table in ("shop_orders", "order_updates")
    )
    dormant_customers = find_dormant_customers(
        warehouse["customers"], warehouse["login_attempts"], orders, dormant_since
    )
    stats_by_table: dict[str, erasure.TableStats] = {}
    erased_rows = erasure.erase_customers(
        warehouse, dormant_customers, on_checked=stats_by_table.update
    ).erased_rows

    def summarize_erasure(table: str) -> DataFrame:
        stats = stats_by_table.get(table)
        return spark.range(1, numPartitions=1).select(
            F.lit(erased_rows.get(table, 0)).cast("bigint").alias("erased_rows"),
            F.lit(stats.row_count if stats else None)
            .cast("bigint")
            .alias("checked_rows"),
            F.lit(stats.customer_count if stats else 0)
            .cast("bigint")
            .alias("customer_count"),
        )

    # Rescan a table already counted by the erasure check only if it has a measure to sum.
    tables_to_scan = [
        table
        for table in tables
        if table not in stats_by_table or (table in MARTS and MARTS[table].measure)
    ]
    report = union_with_labels(
        {table: summarize_erasure(table) for table in tables}, "table_name"
    )
    report = report.join(
        summarize_tables(warehouse, tables_to_scan), "table_name", "left"
    )
    row_count = F.coalesce("row_count", "checked_rows").alias("row_count")
    return report.select(
        "table_name", "erased_rows", row_count, "customer_count", "measure"
    )


def _copy_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_jobs(
        spark,
        [
            Job(table, (), partial(warehouse.replace, table, warehouse[table]))
            for table in tables
        ],
    )
    return Warehouse(spark, warehouse.root)
