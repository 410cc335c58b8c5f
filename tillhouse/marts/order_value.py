"""Order-level value aggregates for finished orders."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.pricing import VALID_COUPON_RANGE, is_valid_coupon
from tillhouse.functions.text import format_item_label
from tillhouse.marts.sales import (
    VALUE_COLUMNS,
    select_product_columns,
    with_line_values,
)
from tillhouse.operators.grouping import count_by_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.partitions import cluster_within_partitions

_SEPARATOR = ", "
_LINE_NO_DIGITS = 10
_LINE_DETAILS = ("coupon_id", "amount", "line_no")
_PRODUCT_DETAILS = ("product_id", "product_name", "price")


def joined_lines(
    order_items: DataFrame,
    finished: DataFrame,
    products: DataFrame,
    honoured: tuple[int, int] = VALID_COUPON_RANGE,
) -> DataFrame:
    """Join the lines of finished orders to products, returning one row per line and matching product row.

    ``copies`` is the order's row count in ``finished``. Lines without a valid coupon are all priced the same way,
    so their ``coupon_id`` is normalized to a sentinel just below the ``honoured`` range.
    """
    order_counts = count_by_key(
        finished.select(F.col("id").alias("order_id")), "order_id", "copies"
    )
    coupon_id = F.when(
        is_valid_coupon(F.col("coupon_id"), honoured), F.col("coupon_id")
    ).otherwise(honoured[0] - 1)
    # Keep columns whose values repeat across adjacent rows together to improve shuffle compression.
    items = order_items.withColumn("coupon_id", coupon_id).select(
        "product_id", "order_id", *_LINE_DETAILS
    )
    enriched = cluster_within_partitions(items, *_LINE_DETAILS).join(
        select_product_columns(products), "product_id"
    )
    return lookup(
        enriched.select(*_LINE_DETAILS, "order_id", *_PRODUCT_DETAILS),
        order_counts,
        "order_id",
    )


def finished_order_value(
    order_items: DataFrame,
    finished: DataFrame,
    products: DataFrame,
    coupons: DataFrame,
    honoured: tuple[int, int] = VALID_COUPON_RANGE,
    join_lines: Callable[..., DataFrame] = joined_lines,
) -> DataFrame:
    """Return the product list, total, discount and final value of each finished order with a known product.

    Each value column is summed independently, ignoring nulls. A line whose coupon is in the valid range but missing
    from ``coupons`` therefore counts towards the total but not the final value. Duplicate rows in ``finished``
    multiply the order's lines; this is applied as a weight instead of by duplicating them.

    Orders are joined last so that the aggregation reuses the join's partitioning and only processes lines that are
    in the result. All of an order's labels are collected in one task, because its product list is a single string.

    ``join_lines`` overrides ``joined_lines`` so that multiple builds can share a materialized join.
    """
    lines = join_lines(order_items, finished, products, honoured)
    copies = F.col("copies").cast("int")
    labels = _concat_in_line_order(
        format_item_label(F.col("product_name"), F.col("amount")),
        F.col("line_no"),
        copies,
    )
    value_aggs = (
        (total(name) * copies).cast("double").alias(name) for name in VALUE_COLUMNS
    )
    return (
        with_line_values(lines, coupons, honoured)
        .groupBy("order_id", "copies")
        .agg(labels.alias("products_ordered"), *value_aggs)
        .drop("copies")
    )


def _concat_in_line_order(label: Column, line_no: Column, copies: Column) -> Column:
    """Concatenate the non-null labels, each repeated ``copies`` times, or return null if there are none.

    Labels are sorted by line number (nulls last), then by label. Spark sorts strings much faster than structs, so
    the 32-bit line number is encoded as a fixed-width prefix on each label.
    """
    sort_prefix = F.coalesce(line_no + 4 * 10**9, F.lit(9 * 10**9)).cast("string")
    entries = F.collect_list(F.concat(sort_prefix, F.lit(_SEPARATOR), label))
    labels = F.transform(
        F.sort_array(entries),
        lambda entry: F.repeat(_drop_prefix(entry, _LINE_NO_DIGITS), copies),
    )
    return F.when(
        F.size(entries) > 0, _drop_prefix(F.array_join(labels, ""), len(_SEPARATOR))
    )


def _drop_prefix(text: Column, prefix_length: int) -> Column:
    return F.substr(text, F.lit(prefix_length + 1))
