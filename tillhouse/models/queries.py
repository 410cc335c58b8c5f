"""Entry points that fit and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.sales import Sales
from tillhouse.models.anomalies import compute_anomaly_scores
from tillhouse.models.categories import predict_categories
from tillhouse.models.demand import forecast_demand
from tillhouse.models.propensities import (
    predict_order_completion,
    predict_repeat_purchase,
)
from tillhouse.models.segments import segment_customers
from tillhouse.reports.customers import compute_rfm
from tillhouse.storage.tables import Tables


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(compute_rfm(Sales.of(Tables(spark, data_dir))))


def order_completion_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Return the completion probability and actual outcome of each order placed on or after ``cutoff``."""
    tables = Tables(spark, data_dir)
    return predict_order_completion(
        tables["shop_orders"], tables["order_items"], tables["products"], cutoff
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    until: date = date(2024, 12, 31),
) -> DataFrame:
    """Return each existing buyer's repeat purchase probability and actual outcome from ``cutoff`` to ``until``."""
    tables = Tables(spark, data_dir)
    return predict_repeat_purchase(
        tables["shop_orders"], tables["login_attempts"], cutoff, until
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names for uncategorised products and a holdout of labelled ones."""
    tables = Tables(spark, data_dir)
    return predict_categories(tables["products"], tables["product_categories"])


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 11, 1)
) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks from ``start``."""
    tables = Tables(spark, data_dir)
    return forecast_demand(
        tables["order_items"], tables["shop_orders"], tables["products"], start
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account from its logins and orders."""
    tables = Tables(spark, data_dir)
    return compute_anomaly_scores(tables["login_attempts"], tables["shop_orders"])
