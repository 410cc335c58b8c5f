"""Revenue reports by period and coupon, and the sales fact table for dashboards."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money, total
from tillhouse.marts.sales import Sales
from tillhouse.operators.grouping import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.storage.warehouse import Warehouse

FACT_TABLE = "sales_facts"


def sales_facts(sales: Sales) -> DataFrame:
    """Return one priced row per sale line, including its ``order_month``."""
    return sales.lines().select(
        "order_id",
        "line_no",
        "order_date",
        "customer_id",
        "product_id",
        "supplier_id",
        "category_id",
        "coupon_id",
        "amount",
        F.col("total_value").cast("double"),
        F.col("final_value").cast("double").alias("net_value"),
        "order_month",
    )


def write_sales_facts(
    warehouse: Warehouse, months: Iterable[date | None] | None = None
) -> DataFrame:
    """Write and return the fact table, partitioned by month. If ``months`` is given, overwrite only those partitions.

    A month is identified by its first day; a ``None`` entry selects orders with a null timestamp. The rebalance
    hint splits each partition into evenly sized files, regardless of its size.
    """
    facts = sales_facts(Sales.of(warehouse)).hint("rebalance", "order_month")
    if months is None:
        return warehouse.replace(FACT_TABLE, facts, partition_by="order_month")
    warehouse.replace_partitions(FACT_TABLE, facts, "order_month", months)
    return warehouse[FACT_TABLE]


def daily_revenue(sales: Sales) -> DataFrame:
    """Aggregate orders, units and revenue for each day with sales, adding trailing 7-day and cumulative revenue."""
    daily_totals = (
        filter_not_null(sales.by_order(), "order_date")
        .groupBy("order_date")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            total("units").alias("units"),
            total("final_value").alias("exact"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy(F.unix_date("order_date"))
    return daily_totals.select(
        "order_date",
        "order_count",
        "units",
        F.col("exact").cast("double").alias("revenue"),
        F.sum("exact")
        .over(date_window.rangeBetween(-6, 0))
        .cast("double")
        .alias("revenue_7d"),
        F.sum("exact").over(date_window).cast("double").alias("revenue_to_date"),
    )


def revenue_rollup(sales: Sales, suppliers: DataFrame) -> DataFrame:
    """Roll up sales by month, category and supplier country. ``depth`` is the number of columns a row is grouped by.

    A supplier with multiple countries is assigned the one that sorts first.
    """
    countries = suppliers.groupBy(F.col("id").alias("supplier_id")).agg(
        F.min("country").alias("country")
    )
    joined = lookup(
        sales.by_product(["order_month"], ["category_id", "supplier_id"]),
        countries,
        "supplier_id",
        "left",
    )
    levels = ("order_month", "category_id", "country")
    totals = joined.groupBy(*levels).agg(
        *(F.sum(name).alias(name) for name in ("line_count", "units", "final_value"))
    )
    rollup = totals.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        total("line_count").alias("line_count"),
        total("units").alias("units"),
        sum_money("final_value").alias("revenue"),
    )
    return rollup.select("depth", *levels, "line_count", "units", "revenue")


def coupon_effectiveness(sales: Sales) -> DataFrame:
    """Summarize usage, discount cost and revenue per coupon id on sale lines, including null and unknown ids."""
    return (
        sales.by_order("coupon_id")
        .groupBy("coupon_id")
        .agg(
            total("line_count").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("buyers"),
            total("units").alias("units"),
            sum_money("total_value").alias("total_value"),
            sum_money(
                F.when(F.col("final_value").isNotNull(), F.col("discount"))
            ).alias("discount"),
            sum_money("final_value").alias("revenue"),
        )
    )
