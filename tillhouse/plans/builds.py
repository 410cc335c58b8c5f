"""Build warehouse tables in dependency order."""

from collections.abc import Collection, Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.functions.pricing import MONEY_TYPE
from tillhouse.ingest.feeds import FEEDS, Feed
from tillhouse.ingest.loading import LoadReport, load, load_if_valid
from tillhouse.marts.catalog import (
    MARTS,
    Mart,
    get_required_marts,
    get_downstream_marts,
)
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans.jobs import MAX_CONCURRENT_JOBS, Job, run_jobs
from tillhouse.sources.delivery import Delivery
from tillhouse.storage.warehouse import Warehouse

ALL_TABLES = (*FEEDS, *MARTS)


def build_warehouse(
    delivery: Delivery,
    warehouse: Warehouse,
    tables: Collection[str] = ALL_TABLES,
    feeds: Mapping[str, Feed] = FEEDS,
) -> None:
    """Load the eight source tables from ``delivery`` and build the seven marts, optionally limited to ``tables``.

    A failed job is retried once. If it fails again, its downstream jobs are skipped, their tables are left
    unchanged, and ``JobsFailedError`` is raised after the remaining tables have been built.
    """
    _validate_table_names(tables)
    load_jobs = [
        Job(table, (), partial(load, feed, delivery, warehouse))
        for table, feed in feeds.items()
    ]
    run_jobs(
        warehouse.spark,
        [
            job
            for job in load_jobs + _mart_jobs(warehouse, MARTS.values())
            if job.name in tables
        ],
    )


def reload_valid_feeds(
    delivery: Delivery,
    warehouse: Warehouse,
    feeds: Collection[Feed],
    max_unreadable: int = 0,
) -> list[LoadReport]:
    """Overwrite each feed's table, unless the feed has no files or more than ``max_unreadable`` unreadable files.

    Each feed is read in full before any of its rows become visible, and feeds succeed or fail independently.
    """
    reports = {}

    def reload_feed(feed: Feed) -> None:
        reports[feed.table] = load_if_valid(feed, delivery, warehouse, max_unreadable)

    run_jobs(
        warehouse.spark,
        [Job(feed.table, (), partial(reload_feed, feed)) for feed in feeds],
    )
    return [reports[feed.table] for feed in feeds]


def build_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Rebuild a mart after rebuilding its upstream marts, and return it as a DataFrame."""
    _validate_table_names([name])
    run_jobs(warehouse.spark, _mart_jobs(warehouse, get_required_marts(name)))
    return warehouse[name]


def refresh_marts(
    warehouse: Warehouse,
    refresh_id: str,
    at_once: int = MAX_CONCURRENT_JOBS,
    marts: Mapping[str, Mart] = MARTS,
) -> None:
    """Rebuild all marts. Rerunning with the same ``refresh_id`` resumes the refresh and skips completed marts.

    The refresh id and run number are stored in each mart's commit marker, so progress survives a process restart
    and a partially written mart is never recorded as complete.
    """
    metadata_by_mart = {name: warehouse.notes(name) for name in marts}
    completed = {
        name: metadata["run"]
        for name, metadata in metadata_by_mart.items()
        if metadata.get("refresh_id") == refresh_id
    }
    pending_marts = [mart for name, mart in marts.items() if name not in completed]
    run_number = max(completed.values(), default=0) + 1
    run_jobs(
        warehouse.spark,
        _mart_jobs(warehouse, pending_marts, refresh_id=refresh_id, run=run_number),
        at_once,
    )


def rebuild_after_reload(
    warehouse: Warehouse, table: str, marts: Mapping[str, Mart] = MARTS
) -> list[str]:
    """Rebuild only the marts that depend on ``table``, directly or transitively, and return their names."""
    _validate_table_names([table])
    stale_marts = [marts[mart.name] for mart in get_downstream_marts(table)]
    run_jobs(warehouse.spark, _mart_jobs(warehouse, stale_marts))
    return [mart.name for mart in stale_marts]


def summarize_tables(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Return each table's ``row_count`` and, for marts that define one, its control total as ``measure``."""

    def summarize_table(table: str) -> DataFrame:
        measure_col = MARTS[table].measure if table in MARTS else None
        measure = (
            sum_money(F.col(measure_col).cast(MONEY_TYPE))
            if measure_col
            else F.lit(None).cast("double")
        )
        return warehouse[table].agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            measure.alias("measure"),
        )

    return union_by_name(map(summarize_table, tables))


def _mart_jobs(
    warehouse: Warehouse, marts: Iterable[Mart], **metadata: Any
) -> list[Job]:
    return [
        Job(mart.name, mart.inputs, partial(mart.build, warehouse, **metadata))
        for mart in marts
    ]


def _validate_table_names(tables: Iterable[str]) -> None:
    if unknown := set(tables) - set(ALL_TABLES):
        raise ValueError(
            f"unknown tables {sorted(unknown)}; choose from {', '.join(ALL_TABLES)}"
        )
