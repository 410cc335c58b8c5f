"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return epoch() + F.unix_micros(timestamp) * interval(timedelta(microseconds=1))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing ``timestamp``. Bucket 0 starts at the epoch."""
    elapsed = timestamp - epoch()
    post_epoch_index = F.call_function("div", elapsed, interval(bucket_size))
    pre_epoch_index = (
        F.call_function(
            "div", elapsed + interval(timedelta(microseconds=1)), interval(bucket_size)
        )
        - 1
    )
    return F.when(timestamp >= epoch(), post_epoch_index).otherwise(pre_epoch_index)


def to_epoch_millis(timestamp: Column) -> Column:
    """Return milliseconds since the epoch, rounded down."""
    return time_bucket_index(timestamp, timedelta(milliseconds=1))
