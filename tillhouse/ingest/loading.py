"""Full-refresh loads of source tables, with a file-level audit log."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.names import make_unique_name
from tillhouse.ingest.feeds import FEEDS, Feed
from tillhouse.operators.grouping import filter_not_null, union_by_name
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.records import build_file_log
from tillhouse.sources.workbooks import supports_legacy_workbooks
from tillhouse.storage.warehouse import Version, Warehouse

logger = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Load metrics for a feed. ``outcome`` is either ``replaced`` or the reason the table was left unchanged."""

    table_name: str
    file_count: int
    unreadable_files: int
    delivered_rows: int
    outcome: str


def get_log_table_name(table: str) -> str:
    """Return the name of the table that logs the files loaded into ``table``."""
    return f"{table}_files"


def load(feed: Feed, delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Overwrite the feed's table with the delivered records, including duplicates, and return its rows.

    Unreadable files and feeds with no matching files produce no rows and log a warning instead of failing the load.
    Every file is recorded in ``<table>_files``.
    """
    return _StagedLoad(feed, delivery, warehouse).publish()


def load_if_valid(
    feed: Feed, delivery: Delivery, warehouse: Warehouse, max_unreadable: int = 0
) -> LoadReport:
    """Like ``load``, but keep the existing table if no files match or more than ``max_unreadable`` are unreadable."""
    staged_load = _StagedLoad(feed, delivery, warehouse)
    if not staged_load.figures["file_count"]:
        outcome = "no_files"
    elif staged_load.figures["unreadable_files"] > max_unreadable:
        outcome = "unreadable"
    else:
        outcome = "replaced"
        staged_load.publish()
    return LoadReport(feed.table, outcome=outcome, **staged_load.figures)


class _StagedLoad:
    """A feed's rows and file log, staged in one pass over the files and invisible to readers until published."""

    def __init__(self, feed: Feed, delivery: Delivery, warehouse: Warehouse):
        self._table = feed.table
        self._warehouse = warehouse
        self._rows, file_log_df = self._draft_rows(feed.records(delivery))
        observation = Observation()
        metrics = dict(
            file_count=F.count("*"),
            unreadable_files=F.count("problem"),
            delivered_rows=total("row_count"),
        )
        file_log_df = file_log_df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        self._log = warehouse.draft(get_log_table_name(feed.table), file_log_df)
        self.figures = dict.fromkeys(metrics, 0) | observation.get

        if not self.figures["file_count"]:
            logger.warning(
                "%s: no delivered file is named %s",
                feed.table,
                " or ".join(feed.patterns),
            )
        if self.figures["unreadable_files"]:
            warn_of_unreadable_files(
                feed.table, warehouse.rows(get_log_table_name(feed.table), self._log)
            )

    def publish(self) -> DataFrame:
        published_df = self._warehouse.publish(self._table, self._rows)
        self._warehouse.publish(get_log_table_name(self._table), self._log)
        return published_df

    def _draft_rows(self, records_df: DataFrame) -> tuple[Version, DataFrame]:
        """Stage the records, with placeholder rows in a separate partition and file metadata in a hidden column."""
        schema = records_df.schema["values"].dataType
        file_col = make_unique_name("_file", schema.names)
        is_record_col = make_unique_name("is_record", schema.names)
        flattened_df = records_df.select(
            "values.*",
            F.struct("file_name", "modified_at", "problem").alias(file_col),
            F.col("record_no").isNotNull().cast("int").alias(is_record_col),
        )
        staged_version = self._warehouse.draft(self._table, flattened_df, is_record_col)
        staged_df = self._warehouse.rows(self._table, staged_version)
        file_log_df = build_file_log(
            staged_df.select(
                f"{file_col}.*",
                F.nullif(F.col(is_record_col), F.lit(0)).alias("record_no"),
            )
        )
        return staged_version.partition_as_table("1", schema), file_log_df


def warn_of_unreadable_files(table: str, files_df: DataFrame) -> None:
    """Log a warning for each unreadable file. ``files_df`` may contain either records or a file log."""
    for file in (
        filter_not_null(files_df, "problem")
        .select("file_name", "problem")
        .toLocalIterator()
    ):
        logger.warning("%s: %s gives no rows: %s", table, file.file_name, file.problem)


def warn_of_missing_decoder(delivery: Delivery) -> None:
    """Log a warning if the delivery has legacy workbooks but no decoder is installed, even if they match no feed."""
    xls_files_df = delivery.listing().filter(F.col("file_name").endswith(".xls"))
    if not supports_legacy_workbooks() and (count := xls_files_df.count()):
        logger.warning(
            "%d delivered .xls files have no decoder; install xlrd to read them", count
        )


def audit_files(
    delivery: Delivery, feeds: Iterable[Feed] = FEEDS.values()
) -> DataFrame:
    """Report the target table, state and row count of every delivered file without loading it.

    The state is ``ignored`` if the file matches no feed, otherwise ``unreadable``, ``empty`` or ``loaded``.
    """
    file_log_df = union_by_name(
        build_file_log(feed.records(delivery)).withColumns(
            {
                "source": F.lit(delivery.source_of(feed.file_format.is_text)),
                "target_table": F.lit(feed.table),
            }
        )
        for feed in feeds
    )
    audit_df = (
        delivery.listing()
        .join(file_log_df, ["source", "file_name"], "left")
        .fillna({"state": "ignored", "row_count": 0})
    )
    return audit_df.select(
        "source", "file_name", "target_table", "state", "row_count", "size_bytes"
    )
