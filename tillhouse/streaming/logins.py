"""Streaming jobs for login attempts.

Attempts can arrive weeks late and must still be counted, so these jobs set no watermark. Rows are pre-aggregated
before the shuffle, and state is stored on disk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.ingest.feeds import FEEDS
from tillhouse.ingest.loading import get_log_table_name, warn_of_unreadable_files
from tillhouse.marts.customers import (
    count_logins,
    successful_logins,
    with_customer_details,
)
from tillhouse.operators.grouping import filter_not_null
from tillhouse.sources.delivery import name_matches
from tillhouse.sources.records import select_data_rows, build_file_log
from tillhouse.storage.batches import KeyedTable, append_batch
from tillhouse.storage.scratch import cached
from tillhouse.streaming.jobs import StreamJob


class LoginFileLoader(StreamJob):
    """Loads each incoming JSON shard once, and logs every shard, readable or not, in ``<table>_files``."""

    table = "live_login_attempts"
    inputs = ("text_files",)

    def changes(self, files_df: DataFrame) -> DataFrame:
        feed = FEEDS["login_attempts"]
        return feed.file_format.read(
            files_df.filter(name_matches(feed.patterns)), feed.schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as records_df:
            super().write_batch(select_data_rows(records_df, "file_name"), batch_id)
            append_batch(
                self.warehouse,
                get_log_table_name(self.table),
                build_file_log(records_df),
                batch_id,
            )
            warn_of_unreadable_files(self.table, records_df)


class SuccessfulLogins(StreamJob):
    """Appends successful login attempts, deduplicated regardless of how often or how late they arrive."""

    table = "live_successful_logins"
    inputs = ("login_attempts",)

    def changes(self, attempts_df: DataFrame) -> DataFrame:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(
                    batch.schema.names, use_threads=False
                ).aggregate([]).to_batches()

        # Streaming dropDuplicates has no map-side combine, so all copies of a heavily duplicated row would hit one task.
        return (
            successful_logins(attempts_df)
            .mapInArrow(deduplicate_batches, attempts_df.schema)
            .dropDuplicates()
        )


class CustomerLoginCount(StreamJob):
    """Maintains a successful login count per customer. Customer details are joined at read time to stay up to date."""

    table = "live_login_counts"
    inputs = ("login_attempts",)
    key = ("customer_id",)

    def changes(self, attempts_df: DataFrame) -> DataFrame:
        return count_logins(successful_logins(attempts_df))

    def read(self) -> DataFrame:
        return with_customer_details(super().read(), self.warehouse["customers"])


@dataclass(frozen=True)
class FailedLoginAlerts(StreamJob):
    """Upserts an alert per customer and sliding window with at least ``min_failures`` failures, including late data."""

    table = "failed_login_alerts"
    inputs = ("login_attempts",)
    key = ("customer_id", "window_start", "window_end")

    min_failures: int = 5
    length: str = "10 minutes"
    slide: str = "5 minutes"
    days_per_range: int = 28

    def keyed_table(self) -> KeyedTable:
        return KeyedTable(
            self.warehouse,
            self.table,
            self.key,
            ranged_by="window_start",
            width=self.days_per_range,
        )

    def changes(self, attempts_df: DataFrame) -> DataFrame:
        is_successful = F.col("login_successful")
        window_counts_df = (
            filter_not_null(
                attempts_df, "customer_id", "attempted_at", "login_successful"
            )
            .groupBy("customer_id", F.window("attempted_at", self.length, self.slide))
            .agg(
                F.count_if(~is_successful).alias("failures"),
                F.count_if(is_successful).alias("successes"),
            )
        )
        # Failure counts never decrease, so an alert never needs to be retracted.
        alerts_df = window_counts_df.filter(F.col("failures") >= self.min_failures)
        window_bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return alerts_df.withColumns(window_bounds).drop("window")
