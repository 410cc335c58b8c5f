"""Order status distribution and transition reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.functions.times import to_epoch_millis, truncate_to_month
from tillhouse.operators.grouping import filter_not_null
from tillhouse.operators.ordering import with_row_number


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Compute each raw status value's count and share of order rows per month. Null months and statuses are kept."""
    grouped = orders.groupBy(
        truncate_to_month("created_at").alias("order_month"), "status"
    )
    share = safe_divide(
        F.col("order_count"),
        F.sum("order_count").over(Window.partitionBy("order_month")),
    )
    return grouped.agg(F.count("*").alias("order_count")).withColumn("share", share)


def order_status_transitions(updates: DataFrame) -> DataFrame:
    """Compute the count and mean duration in hours of each status transition in the change log.

    Updates are deduplicated and ordered by event time; those with a null order id or timestamp are dropped. To
    avoid skew, they are numbered globally and self-joined to the next row, so an order's updates can span tasks.
    """
    events = filter_not_null(updates, "order_id", "updated_at").select(
        "order_id", "updated_at", "update_id", "status"
    )
    numbered = with_row_number(
        events.distinct(),
        [F.col("order_id"), F.col("updated_at"), F.col("update_id")],
        "place",
    )
    millis = to_epoch_millis(F.col("updated_at"))
    from_events = numbered.select(
        "order_id", "place", F.col("status").alias("from_status"), millis.alias("began")
    )
    to_events = numbered.select(
        "order_id",
        (F.col("place") - 1).alias("place"),
        F.col("status").alias("to_status"),
        millis.alias("ended"),
    )
    hours = (F.col("ended") - F.col("began")) / (
        timedelta(hours=1) / timedelta(milliseconds=1)
    )
    return (
        from_events.join(to_events, ["order_id", "place"])
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("transitions"), F.avg(hours).alias("mean_hours"))
    )
