"""Login activity reports. A bot can heavily skew the data, so no single task processes all of a customer's attempts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, total
from tillhouse.functions.times import interval, time_bucket_index
from tillhouse.marts.customers import successful_logins
from tillhouse.marts.sales import is_finished
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.grouping import filter_not_null
from tillhouse.operators.joins import lookup


def daily_login_activity(attempts: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Count login attempts per day, with exact daily and trailing-window active customer counts.

    Each active day keeps a customer in the trailing count until their next active day or for ``trailing_days``,
    whichever ends first. The count is a running sum of entry and exit events, which avoids exploding each row
    across every day of the window.
    """
    customer_days = (
        filter_not_null(attempts, "attempted_at")
        .groupBy("customer_id", F.to_date("attempted_at").alias("login_date"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("login_successful").alias("successes"),
            F.count_if(~F.col("login_successful")).alias("failures"),
        )
    )
    is_active = F.col("customer_id").isNotNull() & (F.col("successes") > 0)
    # In both windows, each partition has at most one row per day.
    next_login_date = F.lead("login_date").over(
        Window.partitionBy("customer_id", is_active).orderBy("login_date")
    )
    exit_date = F.when(
        is_active, F.least(next_login_date, F.date_add("login_date", trailing_days))
    )
    events = customer_days.withColumn("leaves_on", exit_date).select(
        "*",
        F.posexplode(F.array_compact(F.array("login_date", "leaves_on"))).alias(
            "departs", "day"
        ),
    )
    is_entry = F.col("departs") == 0
    daily_counts = events.groupBy(F.col("day").alias("login_date")).agg(
        *(
            total(F.when(is_entry, F.col(name))).alias(name)
            for name in ("attempts", "successes", "failures")
        ),
        F.count_if(is_entry & is_active).alias("active_customers"),
        F.sum("departs").alias("departures"),
    )
    trailing_active = F.sum(F.col("active_customers") - F.col("departures")).over(
        Window.orderBy("login_date")
    )
    daily_counts = daily_counts.withColumn(
        f"active_customers_{trailing_days}d", trailing_active
    )
    return daily_counts.filter(F.col("attempts") > 0).drop("departures")


def login_sessions(
    attempts: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each customer's login attempts, starting a new session after inactivity longer than ``gap``.

    Attempts in the same time bucket of width ``gap`` always belong to one session, so they are pre-aggregated per
    bucket. This bounds each customer's row count by the time range, even for bots.
    """
    buckets = (
        filter_not_null(attempts, "customer_id", "attempted_at")
        .groupBy("customer_id", time_bucket_index(F.col("attempted_at"), gap))
        .agg(
            F.min("attempted_at").alias("started_at"),
            F.max("attempted_at").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.count_if("login_successful").alias("successes"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("started_at")
    buckets = buckets.withColumn(
        "after_silence",
        F.col("started_at") > F.lag("ended_at").over(window) + interval(gap),
    )
    return (
        buckets.withColumn("session", F.count_if("after_silence").over(window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("successes").alias("successes"),
        )
        .drop("session")
    )


def failed_login_streaks(attempts: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed logins, with the success that ended each, if any.

    Duplicate attempts count once, and a failure is ordered before a success with the same timestamp. Failures
    belong to the same streak exactly when they share the same next successful login.
    """
    valid_attempts = filter_not_null(attempts, "customer_id", "attempted_at")
    failures = valid_attempts.filter(~F.col("login_successful")).select(
        "id", "customer_id", "attempted_at"
    )
    successes = successful_logins(valid_attempts).select(
        "customer_id", F.col("attempted_at").alias("next_success_at")
    )
    joined = as_of_join(
        failures,
        successes,
        "customer_id",
        "attempted_at",
        "next_success_at",
        direction="forward",
    )
    streaks = (
        joined.distinct()
        .groupBy("customer_id", "next_success_at")
        .agg(
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
            F.count("*").alias("failures"),
        )
    )
    long_streaks = streaks.filter(F.col("failures") >= min_failures)
    return long_streaks.select(
        "customer_id", "first_at", "last_at", "failures", "next_success_at"
    )


def order_last_login(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Join each order row to the customer's latest successful login at or before the order time, if any."""
    order_times = orders.select(
        F.col("id").alias("order_id"), "customer_id", "created_at"
    )
    logins = successful_logins(attempts).select(
        "customer_id", F.col("attempted_at").alias("last_login_at")
    )
    return as_of_join(order_times, logins, "customer_id", "created_at", "last_login_at")


def login_to_order_conversion(
    attempts: DataFrame, orders: DataFrame, max_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count distinct successful logins per day and those followed by an order, or a finished one, within ``max_delay``.

    With time buckets of width ``max_delay``, only the customer's last order in the login's bucket and first order
    in the next bucket matter. Each login therefore joins to at most one row, regardless of the number of orders.
    """
    login_time = F.col("attempted_at")
    order_time = F.col("created_at")
    logins = filter_not_null(successful_logins(attempts), "customer_id", "attempted_at")
    logins = logins.select(
        "customer_id",
        login_time,
        time_bucket_index(login_time, max_delay).alias("slot"),
    ).distinct()
    exploded = filter_not_null(orders, "customer_id", "created_at").withColumn(
        "slots_ahead", F.explode(F.lit([0, 1]))
    )
    outcomes = {"converted": F.lit(True), "finished": is_finished()}
    in_same_bucket = F.col("slots_ahead") == 0
    order_bounds = exploded.groupBy(
        "customer_id",
        (time_bucket_index(order_time, max_delay) - F.col("slots_ahead")).alias("slot"),
    ).agg(
        *(
            F.max(F.when(cond & in_same_bucket, order_time)).alias(f"last_{name}")
            for name, cond in outcomes.items()
        ),
        *(
            F.min(F.when(cond & ~in_same_bucket, order_time)).alias(f"next_{name}")
            for name, cond in outcomes.items()
        ),
    )

    def has_outcome(name: str) -> Column:
        return (F.col(f"last_{name}") >= login_time) | (
            F.col(f"next_{name}") <= login_time + interval(max_delay)
        )

    daily_counts = (
        lookup(logins, order_bounds, ["customer_id", "slot"], "left")
        .groupBy(F.to_date(login_time).alias("login_date"))
        .agg(
            F.count("*").alias("logins"),
            *(F.count_if(has_outcome(name)).alias(name) for name in outcomes),
        )
    )
    return daily_counts.withColumn(
        "conversion_rate", safe_divide(F.col("converted"), F.col("logins"))
    )
