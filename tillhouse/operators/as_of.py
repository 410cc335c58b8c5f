"""As-of join: match each row to the nearest preceding or following event with the same key."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import MAX, MIN, with_running_aggregates
from tillhouse.operators.partitions import find_hot_keys


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    direction: Literal["backward", "forward"] = "backward",
    hot_key_threshold: int = 100_000,
) -> DataFrame:
    """Add the key's latest ``event_time`` at or before each row (backward), or its earliest at or after it (forward).

    Every input row appears exactly once. The result is null if no event matches or the row's key or time is null.

    Rows and events are unioned into one timeline per key and scanned in a single pass, avoiding a many-to-many join.
    Timelines with more than ``hot_key_threshold`` rows are range-partitioned across multiple tasks.
    """
    aggregator, time_order = {
        "backward": (MAX, F.asc_nulls_first),
        "forward": (MIN, F.desc_nulls_first),
    }[direction]
    event_times = events.select(
        key, F.col(event_time).alias("_time"), F.col(event_time).alias("_event")
    )
    event_times = event_times.filter(
        F.col(key).isNotNull() & F.col("_event").isNotNull()
    )
    timeline = df.withColumn("_time", F.col(row_time)).unionByName(
        event_times, allowMissingColumns=True
    )
    events_first_order = [time_order("_time"), F.asc_nulls_last("_event")]

    running_window = (
        Window.partitionBy(key)
        .orderBy(*events_first_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest_event = aggregator.aggregate("_event").over(running_window)
    if hot_keys := find_hot_keys(timeline, key, hot_key_threshold):
        is_hot = F.col(key).isNull() | F.col(key).isin(
            [value for value in hot_keys if value is not None]
        )
        hot_key_matches = with_running_aggregates(
            timeline.filter(is_hot),
            aggregator,
            {event_time: F.col("_event")},
            events_first_order,
            restart_by=key,
        )
        matched = (
            timeline.filter(~is_hot)
            .withColumn(event_time, nearest_event)
            .unionByName(hot_key_matches)
        )
    else:
        matched = timeline.withColumn(event_time, nearest_event)
    return matched.filter(F.col("_event").isNull()).select(*df.columns, event_time)
