"""Propensity models for order completion and repeat purchases, trained only on data before the cutoff."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.pricing import is_valid_coupon
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.customers import successful_logins
from tillhouse.marts.sales import is_finished
from tillhouse.models.classifier import fit_probability, log_scale
from tillhouse.operators.grouping import filter_not_null, union_by_name
from tillhouse.operators.joins import left_join_fill_zero, lookup
from tillhouse.storage.scratch import materialize


def predict_order_completion(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``finished`` label and predicted ``probability`` for each order placed on or after ``cutoff``.

    Orders are deduplicated by id and dated by their earliest row. Features cover order size, value, coupon usage and
    the outcomes of the customer's orders in prior months.
    """
    first_row = F.min(F.struct("created_at", "customer_id"))
    unique_orders = materialize(
        filter_not_null(orders, "id", "created_at")
        .groupBy(F.col("id").alias("order_id"))
        .agg(
            first_row.getField("customer_id").alias("customer_id"),
            F.to_date(first_row.getField("created_at")).alias("day"),
            F.max(is_finished()).alias("finished"),
        )
    )
    is_training = F.col("day") < cutoff
    # Orders on or after the cutoff share one period, so their labels cannot leak into each other's features.
    unique_orders = unique_orders.withColumn(
        "period", F.when(is_training, truncate_to_month("day")).otherwise(F.lit(cutoff))
    )
    order_features = left_join_fill_zero(
        unique_orders, _build_order_features(order_items, products), "order_id"
    )
    order_features = materialize(
        left_join_fill_zero(
            order_features,
            _aggregate_past_outcomes(unique_orders),
            ["customer_id", "period"],
        )
    )
    features = {
        "lines": log_scale("lines"),
        "units": log_scale("units"),
        "value": log_scale("value"),
        "has_coupon": F.col("coupon_lines") > 0,
        "coupon_share": F.col("coupon_lines") / F.greatest("lines", F.lit(1)),
        "past_odds": F.log(
            (F.col("past_finished") + 3) / (F.col("past_unfinished") + 3)
        ),
        "past_orders": log_scale(F.col("past_finished") + F.col("past_unfinished")),
    }
    probability = fit_probability(
        order_features.filter(is_training), F.col("finished"), features
    )
    return order_features.filter(~is_training).select(
        "order_id", "finished", probability.alias("probability")
    )


def _build_order_features(order_items: DataFrame, products: DataFrame) -> DataFrame:
    prices = products.groupBy(F.col("id").alias("product_id")).agg(
        F.max("price").cast("double").alias("price")
    )
    return (
        lookup(order_items, prices, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("amount").cast("double")).alias("units"),
            F.sum(F.col("amount") * F.col("price")).alias("value"),
            F.count_if(is_valid_coupon(F.col("coupon_id"))).alias("coupon_lines"),
        )
    )


def _aggregate_past_outcomes(orders: DataFrame) -> DataFrame:
    """Count finished and unfinished orders in all prior periods, per customer and period.

    Orders are pre-aggregated, so each window partition has only one row per month.
    """
    period_counts = (
        filter_not_null(orders, "customer_id")
        .groupBy("customer_id", "period")
        .agg(
            F.count_if("finished").alias("finished"),
            F.count_if(~F.col("finished")).alias("unfinished"),
        )
    )
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = (
        F.sum(name).over(prior_window).alias(f"past_{name}")
        for name in ("finished", "unfinished")
    )
    return period_counts.select("customer_id", "period", *running_totals)


def predict_repeat_purchase(
    orders: DataFrame, attempts: DataFrame, cutoff: date, until: date
) -> DataFrame:
    """For each buyer before ``cutoff``, return whether they ``bought_again`` by ``until`` and the ``probability``.

    The model is trained on the equal-length period ending at the cutoff, with features as of that period's start.
    """
    horizon = until - cutoff + timedelta(days=1)
    order_events = orders.withColumns(
        {"day": F.to_date("created_at"), "is_purchase": is_finished()}
    )
    login_events = successful_logins(attempts).withColumns(
        {"day": F.to_date("attempted_at"), "is_login": F.lit(True)}
    )
    events = filter_not_null(
        union_by_name([order_events, login_events]), "customer_id", "day"
    )
    snapshots = materialize(
        _build_buyer_snapshots(events, [cutoff - horizon, cutoff], horizon)
    )

    features = {
        name: log_scale(name)
        for name in snapshots.drop("customer_id", "as_of", "bought_again").columns
    }
    features["idle_share"] = F.col("days_since_seen") / F.col("days_since_first_seen")
    is_training = F.col("as_of") < cutoff
    probability = fit_probability(
        snapshots.filter(is_training), F.col("bought_again"), features
    )
    return snapshots.filter(~is_training).select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def _build_buyer_snapshots(
    events: DataFrame, snapshot_dates: list[date], horizon: timedelta
) -> DataFrame:
    """Build point-in-time features per buyer and ``as_of`` date, labelled by whether they bought within ``horizon``."""
    age_days = F.datediff("as_of", "day")
    is_purchase = F.col("is_purchase")
    is_login = F.col("is_login")
    is_past = age_days > 0
    is_recent = age_days.between(1, horizon.days)

    def days_since(condition: Column) -> Column:
        return F.min(F.when(is_past & condition, age_days))

    snapshots = (
        events.withColumn("as_of", F.explode(F.lit(snapshot_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            (F.count_if(is_purchase & age_days.between(1 - horizon.days, 0)) > 0).alias(
                "bought_again"
            ),
            F.count_if(is_purchase & is_past).alias("purchases"),
            F.count_if(is_purchase & is_recent).alias("recent_purchases"),
            F.count_if(is_login & is_past).alias("logins"),
            F.count_if(is_login & is_recent).alias("recent_logins"),
            days_since(is_purchase).alias("days_since_purchase"),
            days_since(F.lit(True)).alias("days_since_seen"),
            F.max(age_days).alias("days_since_first_seen"),
        )
    )
    return snapshots.filter(F.col("purchases") > 0)
