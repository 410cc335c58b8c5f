"""Units sold per product and per supplier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.sales import select_product_columns
from tillhouse.operators.grouping import count_by_key, sum_by_key, mode_by_key
from tillhouse.operators.joins import left_join_fill_zero, lookup, semi_join


def with_product_names(units_sold: DataFrame, products: DataFrame) -> DataFrame:
    """Join product names to the ``product_purchased`` totals. Rows with a duplicate id each get the full total."""
    product_names = select_product_columns(products).select(
        "product_id", "product_name"
    )
    return lookup(
        product_names,
        units_sold.select("product_id", "product_purchased"),
        "product_id",
    )


def best_sellers(
    products: DataFrame,
    order_items: DataFrame,
    order_value: DataFrame,
    per_listing: bool = False,
) -> DataFrame:
    """Return units sold per known product for the orders in ``order_value``, excluding unsold products.

    Negative amounts are included. The sum is null if all of a product's amounts are null.

    Set ``per_listing`` if the lines are already joined to ``products`` and so appear once per matching product row.
    """
    sold_lines = semi_join(order_items, order_value, "order_id", unique=True)
    if per_listing:
        return with_product_names(_units_per_listing(sold_lines, products), products)
    return with_product_names(
        sold_lines.groupBy("product_id").agg(
            F.sum("amount").alias("product_purchased")
        ),
        products,
    )


def best_suppliers(
    suppliers: DataFrame, products: DataFrame, categories: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return each supplier's most common product category (``forte``) and total units sold.

    Ties are broken by lowest category id. Suppliers with no categorised product are excluded, even if they have
    sales. For all other suppliers, uncategorised products still count towards units sold.
    """
    listings = select_product_columns(products).select(
        "product_id", "supplier_id", "category_id"
    )
    category_names = categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("forte")
    )
    top_categories = mode_by_key(
        listings.join(category_names, "category_id"),
        "supplier_id",
        ["category_id", "forte"],
    ).drop("category_id")
    product_units = lookup(
        listings,
        sum_by_key(sellers, "product_id", units="product_purchased"),
        "product_id",
    )
    supplier_units = sum_by_key(
        product_units, "supplier_id", total_product_purchased="units"
    )
    supplier_details = suppliers.select(
        F.col("id").alias("supplier_id"),
        F.col("name").alias("supplier_name"),
        F.col("country").alias("supplier_country"),
    )
    return lookup(
        supplier_details,
        left_join_fill_zero(top_categories, supplier_units, "supplier_id"),
        "supplier_id",
    )


def _units_per_listing(lines: DataFrame, products: DataFrame) -> DataFrame:
    # Sum as decimal: the total across listings can overflow 64 bits even when the per-listing total does not.
    units = lines.groupBy("product_id").agg(
        F.sum(F.col("amount").cast("decimal(19,0)")).alias("units")
    )
    listing_counts = count_by_key(
        select_product_columns(products), "product_id", "listings"
    )
    return units.join(listing_counts, "product_id").withColumn(
        "product_purchased", F.expr("units div listings")
    )
