"""Erase customers from every warehouse table while retaining their orders as anonymized sales."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.marts.catalog import MARTS
from tillhouse.operators.grouping import filter_not_null, union_with_labels
from tillhouse.plans.jobs import Job, run_jobs
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Tables that contain sales records but have no ``order_id`` column.
_ORDER_TABLES = ("shop_orders", "finished_orders")


class ErasureResult(NamedTuple):
    """Affected row counts per table, and the superseded folders that must still be deleted manually."""

    erased_rows: dict[str, int]
    left_to_remove: list[str]


class TableStats(NamedTuple):
    """Counts of a table's rows, distinct non-null customer ids, and rows with an erased id."""

    row_count: int
    customer_count: int
    erased_rows: int


def get_customer_id_column(table: str, rows: DataFrame) -> str | None:
    """Return the name of the table's customer id column, or ``None`` if it has none."""
    return (
        "id"
        if table == "customers"
        else "customer_id" if "customer_id" in rows.columns else None
    )


def erase_customers(
    warehouse: Warehouse,
    customer_ids: DataFrame,
    on_checked: Callable[[dict[str, TableStats]], object] | None = None,
) -> ErasureResult:
    """Erase the customers listed in ``customer_ids``, a single-column DataFrame of any size.

    Order rows are retained with a null ``customer_id``. The customers' other rows are deleted, and marts that
    reference them are rebuilt. Tables with no matching ids are not rewritten, so the operation is idempotent and a
    rerun completes an interrupted run.

    The stored tables are then verified to contain none of the ids. ``on_checked`` receives the verification stats for
    each non-empty table with a customer id column, so reports do not need to rescan the tables.

    Superseded versions of tables with customer ids are deleted if this process wrote them. Versions from earlier runs
    are never deleted here: the erasure is complete only once the folders in ``left_to_remove`` have been removed.
    Login streaming state under ``_streams`` is not a table and is left unchanged.
    """
    erased = materialize(
        filter_not_null(customer_ids.toDF("erased_id"), "erased_id").distinct()
    )
    id_columns = {
        table: column
        for table in warehouse.names()
        if (column := get_customer_id_column(table, warehouse[table]))
    }
    erased_rows = _affected_row_counts(
        _collect_table_stats(warehouse, id_columns, erased)
    )

    def create_job(table: str) -> Job:
        if table in MARTS:
            return Job(
                table, MARTS[table].inputs, partial(MARTS[table].build, warehouse)
            )
        return Job(
            table,
            (),
            partial(
                warehouse.rewrite,
                table,
                partial(_remove_erased_ids, erased, table, id_columns[table]),
            ),
        )

    run_jobs(warehouse.spark, [create_job(table) for table in erased_rows])
    verification_stats = _collect_table_stats(warehouse, id_columns, erased)
    if remaining := _affected_row_counts(verification_stats):
        raise RuntimeError(f"these tables still hold erased customers: {remaining}")

    left_to_remove = [
        folder for table in id_columns for folder in warehouse.discard_superseded(table)
    ]
    if left_to_remove:
        logger.warning(
            "%d folders of earlier runs may hold erased customers and must be removed",
            len(left_to_remove),
        )
    if on_checked:
        on_checked(verification_stats)
    return ErasureResult(erased_rows, left_to_remove)


def _affected_row_counts(table_stats: dict[str, TableStats]) -> dict[str, int]:
    """Return the number of rows with an erased id per table, omitting unaffected tables."""
    return {
        table: stats.erased_rows
        for table, stats in table_stats.items()
        if stats.erased_rows
    }


def _collect_table_stats(
    warehouse: Warehouse, columns: dict[str, str], erased: DataFrame
) -> dict[str, TableStats]:
    """Compute stats for each non-empty table in a single pass over its customer ids."""
    if not columns:
        return {}
    ids_by_table = {
        table: warehouse[table].select(F.col(column).try_cast("bigint"))
        for table, column in columns.items()
    }
    all_ids = union_with_labels(
        {table: df.toDF("erased_id") for table, df in ids_by_table.items()}, "table"
    )
    id_counts = all_ids.groupBy("table", "erased_id").count()
    flagged_df = id_counts.join(
        erased.withColumn("is_erased", F.lit(True)), "erased_id", "left"
    )
    stats_df = flagged_df.groupBy("table").agg(
        F.sum("count"),
        F.count("erased_id"),
        total(F.when(F.col("is_erased"), F.col("count"))),
    )
    return {table: TableStats(*counts) for table, *counts in stats_df.collect()}


def _remove_erased_ids(
    erased: DataFrame, table: str, column: str, rows: DataFrame
) -> DataFrame:
    is_erased = rows[column].try_cast("bigint") == erased["erased_id"]
    if table not in _ORDER_TABLES and (
        "order_id" not in rows.columns or table in ("customers", "login_attempts")
    ):
        return rows.join(erased, is_erased, "left_anti")
    anonymized_id = F.when(erased["erased_id"].isNull(), rows[column])
    return (
        rows.join(erased, is_erased, "left")
        .withColumn(column, anonymized_id)
        .drop(erased["erased_id"])
    )
