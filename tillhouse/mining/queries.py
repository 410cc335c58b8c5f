"""Entry points for market basket analysis of the finished orders in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mining import bundles, network
from tillhouse.mining.recommendations import recommend
from tillhouse.operators.baskets import Baskets
from tillhouse.storage.tables import Tables


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three finished orders, with confidence and lift."""
    return bundles.bought_together(_load_baskets(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of two or more products as bundle candidates."""
    return bundles.frequent_sets(_load_baskets(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree and PageRank of each product in the co-purchase graph."""
    return network.centrality(_load_baskets(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the co-purchase graph and compare them with the product categories."""
    members = network.detect_communities(_load_baskets(spark, data_dir))
    return network.compare_with_categories(members, Tables(spark, data_dir)["products"])


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend up to ten unpurchased products per buyer, based on finished orders before ``cutoff_date``."""
    tables = Tables(spark, data_dir)
    return recommend(tables["order_items"], tables["shop_orders"], cutoff_date)


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    tables = Tables(spark, data_dir)
    return bundles.build_order_baskets(tables["order_items"], tables["shop_orders"])
