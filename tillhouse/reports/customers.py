"""Customer reports on demographics, RFM scores, retention and dormancy."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money, safe_divide, total
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.customers import successful_logins
from tillhouse.marts.sales import Sales, finished_orders
from tillhouse.operators.grouping import sum_by_key, filter_not_null
from tillhouse.operators.joins import anti_join, lookup
from tillhouse.operators.ordering import with_quantile_scores
from tillhouse.storage.scratch import materialize


def sales_by_zip_and_gender(sales: Sales, customers: DataFrame) -> DataFrame:
    """Aggregate customers, buyers and revenue by zip code and gender. An id in several groups counts fully in each."""
    demographics = (
        filter_not_null(customers, "id")
        .select(F.col("id").alias("customer_id"), "zip_code", "gender")
        .distinct()
    )
    spend = sum_by_key(sales.by_order(), "customer_id", spent="final_value")
    return (
        lookup(demographics, spend, "customer_id", "left")
        .groupBy("zip_code", "gender")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("spent").alias("buyers"),
            sum_money("spent").alias("revenue"),
        )
    )


def compute_rfm(sales: Sales) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and the exact ``monetary`` value per buyer, ignoring undated orders.

    Recency is measured from the latest order date across all buyers, not from today.
    """
    buyers = materialize(
        filter_not_null(sales.by_order(), "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("frequency"),
            total("final_value").alias("monetary"),
        )
    )
    (latest_order_date,) = buyers.agg(F.max("last_order")).first()
    recency = F.datediff(F.lit(latest_order_date), "last_order")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm(sales: Sales) -> DataFrame:
    """Return each buyer's RFM metrics with exact scores from 1 to 5, based on the share of buyers ranked strictly lower."""
    score_metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scored = with_quantile_scores(compute_rfm(sales), score_metrics, levels=5)
    return scored.withColumn("monetary", F.col("monetary").cast("double"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, based on finished orders.

    Each customer is aggregated to a set of active months, whose size is bounded by the number of calendar months.
    """
    purchases = filter_not_null(finished_orders(orders), "customer_id", "created_at")
    customer_months = purchases.groupBy("customer_id").agg(
        F.collect_set(truncate_to_month("created_at")).alias("months")
    )
    cohort_activity = customer_months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    active_counts = cohort_activity.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers")
    )
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.select(
        "cohort_month",
        months_since.alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
    )


def revenue_by_buyer_standing(sales: Sales) -> DataFrame:
    """Aggregate monthly buyers and revenue by lifecycle stage (``standing``) to show where growth comes from.

    A buyer is ``new`` in their first month, ``retained`` if they also bought the month before, else ``won_back``.
    """
    monthly_spend = sum_by_key(
        sales.by_order(), ["customer_id", "order_month"], spent="final_value"
    )
    # Each customer has at most one row per month.
    previous_order_month = F.lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    lifecycle_stage = F.when(previous_order_month.isNull(), "new").when(
        previous_order_month == F.add_months("order_month", -1), "retained"
    )
    return (
        monthly_spend.withColumn("standing", lifecycle_stage.otherwise("won_back"))
        .groupBy("order_month", "standing")
        .agg(F.count("*").alias("buyers"), sum_money("spent").alias("revenue"))
    )


def find_dormant_customers(
    customers: DataFrame, login_attempts: DataFrame, orders: DataFrame, since: date
) -> DataFrame:
    """Return each ``customer_id`` with no successful login or order on or after ``since``, ignoring null timestamps."""
    recent_logins = (
        successful_logins(login_attempts)
        .filter(F.to_date("attempted_at") >= since)
        .select("customer_id")
    )
    recent_orders = orders.filter(F.to_date("created_at") >= since).select(
        "customer_id"
    )
    customer_ids = (
        filter_not_null(customers, "id")
        .select(F.col("id").alias("customer_id"))
        .distinct()
    )
    return anti_join(customer_ids, recent_logins.union(recent_orders), "customer_id")
