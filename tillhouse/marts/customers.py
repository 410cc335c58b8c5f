"""Customer login counts and customer ranking."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.pricing import MONEY_TYPE
from tillhouse.operators.grouping import count_by_key, sum_by_key
from tillhouse.operators.joins import left_join_fill_zero, lookup
from tillhouse.operators.ordering import with_row_number, sort_order

CUSTOMER_DETAILS = ("first_name", "last_name", "gender", "address", "zip_code")
CUSTOMER_RANKING = {
    "login_count": "desc",
    "total_purchase": "desc",
    "customer_id": "asc",
    "first_name": "asc",
    "last_name": "asc",
}


def successful_logins(attempts: DataFrame) -> DataFrame:
    """Return successful login attempts, keeping all columns and duplicates. The flag may also be the string ``t``."""
    return attempts.filter(F.col("login_successful") == "t")


def count_logins(logins: DataFrame) -> DataFrame:
    """Count rows per non-null customer id. Also supports streaming DataFrames."""
    return count_by_key(logins, "customer_id", "login_count")


def with_customer_details(login_counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per ``customers`` row that has a login count. Rows with duplicate ids each get the full count."""
    details = customers.select(F.col("id").alias("customer_id"), *CUSTOMER_DETAILS)
    return lookup(details, login_counts, "customer_id").select(
        "customer_id", "login_count", *CUSTOMER_DETAILS
    )


def customer_login_count(logins: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's details and successful login count, excluding customers with no logins."""
    return with_customer_details(count_logins(logins), customers)


def best_customers(
    login_count: DataFrame,
    customers: DataFrame,
    order_value: DataFrame,
    orders: DataFrame,
    ranking: Mapping[str, str] = CUSTOMER_RANKING,
) -> DataFrame:
    """Rank all customers who have logged in by login count, then by spend on finished orders. Ranks start at 1.

    Names are joined from ``customers`` again, so an id with k rows there fans out to k * k rows. An order's value is
    counted once per matching row in ``orders``, regardless of status. Spend is summed with exact arithmetic, so
    floating-point error cannot break ties.
    """
    order_totals = order_value.select("order_id", F.col("final_value").cast(MONEY_TYPE))
    purchases = order_totals.join(
        orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id"
    )
    spend = sum_by_key(purchases, "customer_id", total_purchase="final_value")
    names = customers.select(
        F.col("id").alias("customer_id"), "first_name", "last_name"
    )
    customer_logins = names.join(
        login_count.select("customer_id", "login_count"), "customer_id"
    )
    ranked = with_row_number(
        left_join_fill_zero(customer_logins, spend, "customer_id"),
        sort_order(ranking),
        "rank",
    )
    return ranked.withColumn("total_purchase", F.col("total_purchase").cast("double"))
