"""Quarantine invalid order lines and trace their impact on the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.pricing import is_valid_coupon
from tillhouse.marts.products import best_suppliers, with_product_names
from tillhouse.marts.sales import Sales, finished_order_ids
from tillhouse.operators.grouping import filter_not_null, union_by_name
from tillhouse.operators.joins import (
    left_join_fill_zero,
    lookup,
    with_match_flag,
    semi_join,
)
from tillhouse.operators.partitions import repeat_rows
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

ACCEPTED_TABLE = "order_items_accepted"
QUARANTINE_TABLE = "order_items_quarantine"

_DEFECT_COLUMNS = ("unknown_product_lines", "unpriced_lines", "missing_coupon_lines")


def split_order_items(sales: Sales) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected lines, tagging each rejected line with the first ``reason`` that applies.

    Among exact duplicates of an otherwise valid line, one is accepted and the rest are rejected as ``repeated``.
    Duplicates are counted rather than row-numbered, so a heavily duplicated line is validated only once.
    """
    columns = sales.order_items.columns
    lines = sales.order_items.groupBy(*columns).agg(F.count("*").alias("copies"))
    for key, referenced_df in (
        ("order_id", sales.orders),
        ("product_id", sales.products),
        ("coupon_id", sales.coupons),
    ):
        lines = with_match_flag(
            lines, _select_id_as(referenced_df, key), key, f"known_{key}"
        )
    reason = (
        F.when(~F.col("known_order_id"), "unknown_order")
        .when(~F.col("known_product_id"), "unknown_product")
        .when(F.isnull("amount") | (F.col("amount") < 1), "bad_amount")
        .when(
            F.col("coupon_id").isNotNull() & ~F.col("known_coupon_id"), "unknown_coupon"
        )
    )
    checked_lines = materialize(
        lines.select(*columns, "copies", reason.alias("reason"))
    )
    is_valid = F.isnull("reason")
    rejected = checked_lines.filter(~is_valid | (F.col("copies") > 1)).withColumns(
        {
            "copies": F.col("copies") - is_valid.cast("int"),
            "reason": F.coalesce("reason", F.lit("repeated")),
        }
    )
    return checked_lines.filter(is_valid).select(*columns), repeat_rows(
        rejected, "copies"
    )


def validate_order_items(warehouse: Warehouse) -> DataFrame:
    """Write the accepted and quarantine tables, reconcile their row counts with the input, and return the quarantine."""
    sales = Sales.of(warehouse)
    accepted, rejected = split_order_items(sales)
    accepted = warehouse.replace(ACCEPTED_TABLE, accepted)
    rejected = warehouse.replace(QUARANTINE_TABLE, rejected)
    output_count = union_by_name([accepted, rejected]).count()
    input_count = sales.order_items.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} order lines were read but {output_count} were written; did the input change meanwhile?"
        )
    return rejected


def find_incomplete_orders(sales: Sales) -> DataFrame:
    """Return finished orders that have no lines or have lines that cannot be valued, with line counts by defect.

    A line is counted under its first defect: an unknown product, a missing amount or price, or a valid coupon id
    with no discount percentage. Duplicate orders and products do not inflate the counts.
    """
    price_counts = sales.products.groupBy(F.col("id").alias("product_id")).agg(
        F.count("price").alias("prices")
    )
    lines = lookup(sales.order_items, price_counts, "product_id", "left")
    lines = with_match_flag(
        lines,
        _select_id_as(filter_not_null(sales.coupons, "discount_percent"), "coupon_id"),
        "coupon_id",
        "has_rate",
    )
    defect = (
        F.when(F.isnull("prices"), "unknown_product_lines")
        .when(F.isnull("amount") | (F.col("prices") == 0), "unpriced_lines")
        .when(
            is_valid_coupon(F.col("coupon_id")) & ~F.col("has_rate"),
            "missing_coupon_lines",
        )
    )
    line_counts = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        *(F.count_if(defect == name).alias(name) for name in _DEFECT_COLUMNS),
    )
    orders = filter_not_null(finished_order_ids(sales.orders), "order_id").distinct()
    return left_join_fill_zero(orders, line_counts, "order_id").filter(
        (F.col("line_count") == 0) | (F.greatest(*_DEFECT_COLUMNS) > 0)
    )


def reconcile_units(
    sales: Sales, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Count rows and units at five stages from the raw lines to the supplier mart, scanning the lines once."""
    lines = with_match_flag(
        sales.order_items, finished_order_ids(sales.orders), "order_id", "finished"
    )
    product_totals = materialize(
        lines.groupBy("product_id", "finished").agg(
            F.count("*").alias("lines"), F.sum("amount").alias("product_purchased")
        )
    )
    finished_totals = product_totals.filter("finished")
    matched_totals = semi_join(
        finished_totals, _select_id_as(sales.products, "product_id"), "product_id"
    )
    best_sellers = with_product_names(finished_totals, sales.products)
    supplier_totals = best_suppliers(
        suppliers, sales.products, categories, best_sellers
    )

    def summarize_stage(
        name: str,
        df: DataFrame,
        row_count: Column,
        units_column: str = "product_purchased",
    ) -> DataFrame:
        return df.agg(
            F.lit(name).alias("stage"),
            row_count.alias("row_count"),
            total(units_column).alias("units"),
        )

    return union_by_name(
        [
            summarize_stage("all_lines", product_totals, total("lines")),
            summarize_stage("finished_lines", finished_totals, total("lines")),
            summarize_stage("catalogued_lines", matched_totals, total("lines")),
            summarize_stage("best_sellers", best_sellers, F.count("*")),
            summarize_stage(
                "best_suppliers",
                supplier_totals,
                F.count("*"),
                "total_product_purchased",
            ),
        ]
    )


def _select_id_as(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("id").alias(alias))
