"""Product and supplier sales reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, total, wilson_lower_bound
from tillhouse.marts.sales import (
    Sales,
    select_product_columns,
    finished_order_ids,
    is_finished,
    weight_lines_by_order,
    weight_lines_by_product,
)
from tillhouse.operators.grouping import sum_by_key, filter_not_null
from tillhouse.operators.joins import left_join_fill_zero, lookup, with_match_flag
from tillhouse.operators.ordering import SUM, with_running_aggregates, top_per_group
from tillhouse.storage.scratch import materialize


def top_products_per_category(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the top ``limit`` products by units sold in each known category, breaking ties by lowest product id."""
    units_sold = sum_by_key(
        weight_lines_by_order(order_items, orders), "product_id", amount="amount"
    )
    product_sales = weight_lines_by_product(units_sold, products, "category_id")
    ranked = top_per_group(
        product_sales, "category_id", [F.desc("units"), F.asc("product_id")], limit
    )
    names = categories.groupBy(F.col("id").alias("category_id")).agg(
        F.min("name").alias("category_name")
    )
    return lookup(ranked, names, "category_id").select(
        "category_id", "rank", "category_name", "product_id", "units"
    )


def product_abc_classes(
    sales: Sales, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue by revenue, and add their cumulative share and ABC class.

    A product is class A if higher-ranked products account for less than ``a_percent`` of total revenue, class B if
    they account for less than ``b_percent``, and class C otherwise.
    """
    revenues = materialize(
        sum_by_key(sales.by_product(), "product_id", exact="final_value").filter(
            F.col("exact") > 0
        )
    )
    running_sums = {"rank": F.lit(1), "cumulative": F.col("exact")}
    ranked = with_running_aggregates(
        revenues, SUM, running_sums, [F.desc("exact"), F.asc("product_id")]
    )
    ranked = ranked.withColumn("overall", revenues.agg(F.sum("exact")).scalar())
    prior_sum = F.col("cumulative") - F.col("exact")
    overall = F.col("overall")
    abc_class = F.when(prior_sum * 100 < overall * a_percent, "A").when(
        prior_sum * 100 < overall * b_percent, "B"
    )
    return ranked.select(
        "product_id",
        F.col("exact").cast("double").alias("revenue"),
        "rank",
        safe_divide(F.col("cumulative"), overall).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def supplier_scorecard(sales: Sales) -> DataFrame:
    """Summarize listed and sold products, buyers, units, revenue and revenue share for each catalogue supplier."""
    listings = filter_not_null(sales.products, "supplier_id").groupBy("supplier_id")
    listings = listings.agg(F.count_distinct("id").alias("listed_products"))
    supplier_sales = materialize(
        filter_not_null(sales.weighted(["customer_id"], ["supplier_id"]), "supplier_id")
        .groupBy("supplier_id")
        .agg(
            F.count_distinct("product_id").alias("sold_products"),
            F.count_distinct("customer_id").alias("buyers"),
            total("units").alias("units"),
            total("final_value").alias("revenue"),
        )
    )
    share = safe_divide(F.col("revenue"), supplier_sales.agg(F.sum("revenue")).scalar())
    return left_join_fill_zero(listings, supplier_sales, "supplier_id").withColumns(
        {"revenue": F.col("revenue").cast("double"), "revenue_share": share}
    )


def unsold_products(
    products: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return catalogue rows for products with no finished order. ``other_lines`` counts the lines referencing each."""
    line_counts = (
        with_match_flag(order_items, finished_order_ids(orders), "order_id", "sold")
        .groupBy("product_id")
        .agg(F.count_if("sold").alias("sold_lines"), F.count("*").alias("other_lines"))
    )
    catalogue = select_product_columns(filter_not_null(products, "id")).select(
        "product_id", "product_name", "price", "supplier_id"
    )
    return (
        left_join_fill_zero(catalogue, line_counts, "product_id")
        .filter(F.col("sold_lines") == 0)
        .drop("sold_lines")
    )


def product_return_rates(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each product's return rate over its distinct finished or returned orders.

    An order with any RETURNED row counts as returned. ``return_rate_at_least`` is the lower bound of the 95% Wilson
    score interval; sorting by it keeps a product with one order and one return from ranking first.
    """
    is_returned = F.col("status").eqNullSafe("RETURNED")
    closed_orders = orders.filter(is_finished() | is_returned).groupBy(
        F.col("id").alias("order_id")
    )
    lines = lookup(
        filter_not_null(order_items, "product_id"),
        closed_orders.agg(F.max(is_returned).alias("returned")),
        "order_id",
    )
    counts = (
        lines.select("order_id", "product_id", "returned")
        .distinct()
        .groupBy("product_id")
        .agg(F.count("*").alias("orders"), F.count_if("returned").alias("returns"))
    )
    return counts.withColumns(
        {
            "return_rate": safe_divide(F.col("returns"), F.col("orders")),
            "return_rate_at_least": wilson_lower_bound(
                F.col("returns"), F.col("orders")
            ),
        }
    )
