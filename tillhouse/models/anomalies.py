"""Account anomaly scoring to detect bots and account takeovers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import interval, time_bucket_index
from tillhouse.models.classifier import log_scale
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.grouping import sum_by_key, union_by_name
from tillhouse.reports.logins import failed_login_streaks
from tillhouse.storage.scratch import materialize

SIGNALS = (
    "attempts",
    "peak_hour_attempts",
    "longest_streak",
    "break_ins",
    "orders",
    "orders_after_break_in",
)

# A successful login within this window of a failure streak counts as a break-in.
# Orders within the same window after that login are attributed to the break-in.
_BREAK_IN_WINDOW = timedelta(hours=1)
# Lower bound on the scale, so a small deviation in a near-constant signal cannot inflate the score.
_MIN_SCALE = 0.5
# Interquartile range (IQR) of the standard normal distribution.
_NORMAL_IQR = 1.349


def compute_account_signals(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for every account with a login attempt or an order.

    High volume indicates a bot. A streak of five or more failures indicates a brute-force attack, and a successful
    login and orders right after it indicate a takeover. Rows with a null timestamp only count towards the totals.
    """
    hourly_counts = attempts.groupBy(
        "customer_id",
        time_bucket_index(F.col("attempted_at"), timedelta(hours=1)).alias("hour"),
    ).count()
    attempt_stats = hourly_counts.groupBy("customer_id").agg(
        F.sum("count").alias("attempts"),
        F.max(F.when(F.col("hour").isNotNull(), F.col("count"))).alias(
            "peak_hour_attempts"
        ),
    )
    streaks = materialize(failed_login_streaks(attempts))
    is_break_in = F.col("next_success_at") <= F.col("last_at") + interval(
        _BREAK_IN_WINDOW
    )
    streak_stats = streaks.groupBy("customer_id").agg(
        F.max("failures").alias("longest_streak"),
        F.count_if(is_break_in).alias("break_ins"),
    )
    orders_with_break_ins = as_of_join(
        orders,
        streaks.filter(is_break_in),
        "customer_id",
        "created_at",
        "next_success_at",
    )
    order_stats = orders_with_break_ins.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(
            F.col("created_at") <= F.col("next_success_at") + interval(_BREAK_IN_WINDOW)
        ).alias("orders_after_break_in"),
    )
    return sum_by_key(
        union_by_name([attempt_stats, streak_stats, order_stats]),
        "customer_id",
        **{name: name for name in SIGNALS}
    )


def compute_anomaly_scores(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each account's signals, anomaly ``score`` and top contributor ``main_signal`` (null if the score is 0).

    Each log-scaled signal is converted to a robust z-score and clipped below at 0. Standardising by the median and
    IQR keeps outliers from inflating the scale. The score is the Euclidean norm of these z-scores.
    """
    signals = materialize(compute_account_signals(attempts, orders))
    quartiles = signals.agg(
        *(F.percentile_approx(log_scale(name), [0.25, 0.5, 0.75]) for name in SIGNALS)
    ).first()
    z_scores = []
    for name, signal_quartiles in zip(SIGNALS, quartiles):
        q1, median, q3 = signal_quartiles or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _MIN_SCALE)
        z_scores.append(F.greatest((log_scale(name) - median) / scale, F.lit(0)))
    scored = signals.withColumn(
        "score", F.sqrt(sum(z_score * z_score for z_score in z_scores))
    )
    main_signal_index = F.array_position(
        F.array(*z_scores), F.greatest(*z_scores)
    ).cast("int")
    return scored.withColumn(
        "main_signal",
        F.when(
            F.col("score") > 0, F.element_at(F.lit(list(SIGNALS)), main_signal_index)
        ),
    )
