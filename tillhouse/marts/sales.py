"""Finished orders and their priced order lines.

A sale line is an order line joined to a finished order row and a product row. Null join keys never match, and
duplicate rows and keys fan out. Aggregations can avoid that fan-out: values are proportional to amounts and
prices, so duplicates are counted first and applied as weights.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.pricing import (
    VALID_COUPON_RANGE,
    coupon_discount,
    is_valid_coupon,
)
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.storage.warehouse import TableSource

FINISHED = "FINISHED"
VALUE_COLUMNS = ("total_value", "discount", "final_value")


def is_finished() -> Column:
    """Return a null-safe predicate for ``status`` being exactly FINISHED (case- and whitespace-sensitive)."""
    return F.col("status").eqNullSafe(FINISHED)


def finished_orders(orders: DataFrame) -> DataFrame:
    """Filter to finished orders, preserving all columns, duplicates and null ids."""
    return orders.filter(is_finished())


def finished_order_ids(orders: DataFrame) -> DataFrame:
    """Return the ``order_id`` of every finished order row."""
    return finished_orders(orders).select(F.col("id").alias("order_id"))


def finished_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Semi-join order lines to finished orders, so duplicate order rows do not duplicate lines."""
    return semi_join(order_items, finished_order_ids(orders), "order_id")


def select_product_columns(products: DataFrame) -> DataFrame:
    """Rename the product ``id`` and ``name`` columns for joining to order lines."""
    return products.withColumnsRenamed({"id": "product_id", "name": "product_name"})


def with_line_values(
    lines: DataFrame,
    coupons: DataFrame,
    coupon_range: tuple[int, int] = VALID_COUPON_RANGE,
) -> DataFrame:
    """Add exact ``total_value``, ``discount`` and ``final_value`` columns to lines with a ``price`` column.

    A value is null if a required input is missing, such as the price or a valid coupon's discount percentage.
    """
    rates = coupons.filter(is_valid_coupon(F.col("id"), coupon_range)).select(
        F.col("id").alias("coupon_id"), "discount_percent"
    )
    discount = coupon_discount(
        F.col("total_value"),
        F.col("coupon_id"),
        F.col("discount_percent"),
        coupon_range,
    )
    return (
        lines.join(rates, "coupon_id", "left")
        .withColumn("total_value", F.col("amount") * F.col("price"))
        .withColumn("discount", discount)
        .withColumn("final_value", F.col("total_value") - F.col("discount"))
    )


def weight_lines_by_order(
    order_items: DataFrame, orders: DataFrame, *order_cols: str
) -> DataFrame:
    """Join lines to finished orders, adding ``order_cols`` (any of ``customer_id``, ``order_date``, ``order_month``).

    ``line_count`` is the number of finished rows with the same order id and ``order_cols``. ``amount`` is scaled by it.
    """
    order_counts = (
        _placed(orders)
        .groupBy("order_id", *order_cols)
        .agg(F.count("*").alias("line_count"))
    )
    return lookup(order_items, order_counts, "order_id").withColumn(
        "amount", F.col("amount") * F.col("line_count")
    )


def weight_lines_by_product(
    lines: DataFrame, products: DataFrame, *product_cols: str
) -> DataFrame:
    """Join lines to products, adding ``product_cols`` (any of ``supplier_id``, ``category_id``).

    Product rows with the same id and ``product_cols`` are pre-aggregated: ``line_count`` and ``units`` are scaled by
    their row count, and ``price`` is the sum of their prices.
    """
    product_groups = select_product_columns(products).groupBy(
        "product_id", *product_cols
    )
    product_groups = product_groups.agg(
        F.count("*").alias("listings"), F.sum("price").alias("price")
    )
    line_count = F.col("line_count") if "line_count" in lines.columns else F.lit(1)
    weighted_cols = {
        "line_count": line_count * F.col("listings"),
        "units": F.col("amount") * F.col("listings"),
    }
    return (
        lookup(lines, product_groups, "product_id")
        .withColumns(weighted_cols)
        .drop("listings")
    )


class Sales(NamedTuple):
    """The four source tables needed to compute sale lines and their values."""

    order_items: DataFrame
    orders: DataFrame
    products: DataFrame
    coupons: DataFrame

    @classmethod
    def of(cls, tables: TableSource) -> "Sales":
        return cls(
            tables["order_items"],
            tables["shop_orders"],
            tables["products"],
            tables["coupons"],
        )

    def lines(self) -> DataFrame:
        """Return one row per sale line, with its order, product and value columns."""
        joined = self.order_items.join(_placed(self.orders), "order_id").join(
            select_product_columns(self.products), "product_id"
        )
        return with_line_values(joined, self.coupons)

    def weighted(
        self, order_cols: Sequence[str] = (), product_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return priced sale lines with the given columns, counting join duplicates in ``line_count`` and ``units``."""
        lines = weight_lines_by_order(self.order_items, self.orders, *order_cols)
        return with_line_values(
            weight_lines_by_product(lines, self.products, *product_cols), self.coupons
        )

    def by_order(self, *group_cols: str) -> DataFrame:
        """Aggregate sale lines per finished order row and ``group_cols``.

        Lines are pre-aggregated, so even a very large order contributes only one row per group to the order join.
        """
        priced_lines = with_line_values(
            weight_lines_by_product(self.order_items, self.products), self.coupons
        )
        sums = (
            F.sum(name).alias(name) for name in ("line_count", "units", *VALUE_COLUMNS)
        )
        return lookup(
            _placed(self.orders),
            priced_lines.groupBy("order_id", *group_cols).agg(*sums),
            "order_id",
        )

    def by_product(
        self, order_cols: Sequence[str] = (), product_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate sale lines by product, coupon and the given columns.

        Aggregating before pricing avoids per-line decimal arithmetic and reduces a best-selling product to a few
        rows before the product join.
        """
        line_groups = weight_lines_by_order(self.order_items, self.orders, *order_cols)
        line_groups = line_groups.groupBy("product_id", "coupon_id", *order_cols)
        line_groups = line_groups.agg(
            F.sum("amount").alias("amount"), F.sum("line_count").alias("line_count")
        )
        return with_line_values(
            weight_lines_by_product(line_groups, self.products, *product_cols),
            self.coupons,
        )


def _placed(orders: DataFrame) -> DataFrame:
    return finished_orders(orders).select(
        F.col("id").alias("order_id"),
        "customer_id",
        F.to_date("created_at").alias("order_date"),
        truncate_to_month("created_at").alias("order_month"),
    )
