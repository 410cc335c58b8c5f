"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.sales import Sales
from tillhouse.operators.grouping import union_with_labels
from tillhouse.reports import (
    customers,
    dimensions,
    estimates,
    logins,
    orders,
    products,
    revenue,
)
from tillhouse.storage.tables import Tables, create_scratch_warehouse


def sales_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one priced row per sale line, partitioned by month, and return the stored rows."""
    return revenue.write_sales_facts(create_scratch_warehouse(spark, data_dir)).drop(
        "order_month"
    )


def dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer, product, supplier and category dimensions with one row per id, and return their union."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    dimensions.build_dimensions(warehouse)
    return union_with_labels(
        {source: warehouse[table] for source, table in dimensions.DIMENSIONS.items()},
        "dimension",
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, units and revenue, with trailing 7-day and cumulative revenue."""
    return revenue.daily_revenue(Sales.of(Tables(spark, data_dir)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, category and supplier country, with subtotals for drill-down."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_rollup(Sales.of(tables), tables["suppliers"])


def coupon_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, discount cost and revenue per coupon."""
    return revenue.coupon_effectiveness(Sales.of(Tables(spark, data_dir)))


def order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of order statuses, including misspelt ones."""
    return orders.order_status_by_month(Tables(spark, data_dir)["shop_orders"])


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of each order status transition in the change log."""
    return orders.order_status_transitions(Tables(spark, data_dir)["order_updates"])


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold in each category."""
    tables = Tables(spark, data_dir)
    return products.top_products_per_category(
        tables["order_items"],
        tables["shop_orders"],
        tables["products"],
        tables["product_categories"],
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.product_abc_classes(Sales.of(Tables(spark, data_dir)))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize catalogue size, products sold, distinct buyers and revenue share per supplier."""
    return products.supplier_scorecard(Sales.of(Tables(spark, data_dir)))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue products with no sales, which the seller mart excludes."""
    tables = Tables(spark, data_dir)
    return products.unsold_products(
        tables["products"], tables["order_items"], tables["shop_orders"]
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate, with a Wilson lower bound for ranking."""
    tables = Tables(spark, data_dir)
    return products.product_return_rates(tables["order_items"], tables["shop_orders"])


def sales_by_zip_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, buyers and revenue by zip code and gender."""
    tables = Tables(spark, data_dir)
    return customers.sales_by_zip_and_gender(Sales.of(tables), tables["customers"])


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(Sales.of(Tables(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    return customers.cohort_retention(Tables(spark, data_dir)["shop_orders"])


def revenue_by_buyer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment monthly buyers and revenue into new, retained and won-back customers."""
    return customers.revenue_by_buyer_standing(Sales.of(Tables(spark, data_dir)))


def daily_login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count login attempts per day, with exact daily and trailing 30-day active customers."""
    return logins.daily_login_activity(Tables(spark, data_dir)["login_attempts"])


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's login attempts using a 30-minute inactivity gap."""
    return logins.login_sessions(Tables(spark, data_dir)["login_attempts"])


def failed_login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more failed logins per customer, with the next successful login, if any."""
    return logins.failed_login_streaks(Tables(spark, data_dir)["login_attempts"])


def order_last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer's latest successful login at or before the order time."""
    tables = Tables(spark, data_dir)
    return logins.order_last_login(tables["shop_orders"], tables["login_attempts"])


def login_to_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful logins per day that convert to an order within an hour."""
    tables = Tables(spark, data_dir)
    return logins.login_to_order_conversion(
        tables["login_attempts"], tables["shop_orders"]
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, monthly and overall active customers."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    sketches = estimates.daily_customer_sketches(warehouse["login_attempts"])
    return estimates.active_customers(
        warehouse.replace("daily_customer_sketches", sketches)
    )


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per product."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_product_buyers(
        tables["order_items"], tables["shop_orders"]
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return estimates.estimate_order_value_quantiles(Sales.of(Tables(spark, data_dir)))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of all units sold."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_top_sellers(tables["order_items"], tables["shop_orders"])
