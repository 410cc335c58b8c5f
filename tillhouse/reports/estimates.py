"""Approximate reports built on sketches, which are bounded in size and merged map-side before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.customers import successful_logins
from tillhouse.marts.sales import Sales, finished_lines, weight_lines_by_order
from tillhouse.operators.grouping import filter_not_null
from tillhouse.operators.heavy_hitters import find_heavy_hitters

# A sketch with 2**14 registers takes at most 8 KB, and its standard error is 0.8%.
_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_customer_sketches(login_attempts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the customers who logged in on each ``login_date``."""
    logins = filter_not_null(
        successful_logins(login_attempts), "customer_id", "attempted_at"
    )
    logins_by_date = logins.groupBy(F.to_date("attempted_at").alias("login_date"))
    return logins_by_date.agg(
        F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch")
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at the ``day``, ``month`` and ``all`` grains, using only the daily sketches."""
    grain = F.lit(["day", "month", "all"])[F.bit_count(F.grouping_id())]
    daily_sketches = sketches.withColumns(
        {"month": truncate_to_month("login_date"), "day": F.col("login_date")}
    )
    period_estimates = daily_sketches.rollup("month", "day").agg(
        grain.alias("grain"),
        F.min("login_date").alias("first_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
    )
    return period_estimates.select(
        "grain",
        F.coalesce("day", "month", "first_day").alias("period_start"),
        "active_customers",
    )


def estimate_product_buyers(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the number of distinct buyers per product across finished orders."""
    purchases = filter_not_null(
        weight_lines_by_order(order_items, orders, "customer_id"),
        "product_id",
        "customer_id",
    )
    buyer_count = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", _REGISTER_BITS))
    return purchases.groupBy("product_id").agg(buyer_count.alias("buyers"))


def estimate_order_value_quantiles(sales: Sales, accuracy: int = 2_000) -> DataFrame:
    """Return each month's order count and approximate median, 90th and 99th percentile order value.

    Each estimate is an actual order value from that month, with a relative rank error of at most ``1 / accuracy``.
    """
    order_values = (
        filter_not_null(sales.by_order(), "order_date")
        .groupBy(truncate_to_month("order_date").alias("order_month"), "order_id")
        .agg(sum_money("final_value").alias("value"))
    )
    monthly_stats = order_values.groupBy("order_month").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("value", list(_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return monthly_stats.select("order_month", "order_count", *quantile_columns)


def estimate_top_sellers(
    order_items: DataFrame,
    orders: DataFrame,
    min_share: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find products with roughly ``min_share`` or more of all units sold, without computing a total for every product."""
    top_sellers = find_heavy_hitters(
        finished_lines(order_items, orders),
        "product_id",
        "amount",
        min_share,
        max_error,
    )
    return top_sellers.toDF("product_id", "estimated_units", "total_units")
