"""Quarantine for source values that load as null because they cannot be cast to their column's type."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.ingest.feeds import FEEDS, Feed
from tillhouse.operators.grouping import (
    filter_not_null,
    union_by_name,
    union_with_labels,
)
from tillhouse.operators.partitions import repeat_rows
from tillhouse.sources.delivery import Delivery
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_values"


def quarantine_rejected_values(
    delivery: Delivery, warehouse: Warehouse, feeds: Collection[Feed] = FEEDS.values()
) -> DataFrame:
    """Overwrite ``quarantined_values`` with all raw rejected values and return counts per table and column.

    Each record counts once per column: as loaded if its value is not null, as missing if the source had no value, and
    otherwise as rejected. ``example`` is the minimum of the rejected values that arrived as text. Unreadable files are
    excluded, and columns with no records have zero counts.
    """
    cell_counts_df = materialize(
        union_with_labels(
            {feed.table: _count_cells_by_outcome(feed, delivery) for feed in feeds},
            "table_name",
        )
    )
    rejected_df = filter_not_null(cell_counts_df, "value").select(
        "table_name", "file_name", "column_name", "value", "is_text", "cells"
    )
    staged_version = warehouse.draft(
        QUARANTINE_TABLE, repeat_rows(rejected_df, "cells")
    )

    def count_cells_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("cells")))

    declared_columns = [
        (feed.table, column) for feed in feeds for column in feed.schema.names
    ]
    all_columns_df = union_by_name(
        [
            cell_counts_df,
            warehouse.spark.createDataFrame(
                declared_columns, "table_name string, column_name string"
            ),
        ]
    )
    summary_df = all_columns_df.groupBy("table_name", "column_name").agg(
        count_cells_if(F.col("is_loaded")).alias("loaded_count"),
        count_cells_if(~F.col("is_loaded") & F.isnull("value")).alias("missing_count"),
        count_cells_if(F.isnotnull("value")).alias("rejected_count"),
        F.count_distinct("file_name").alias("affected_files"),
        F.min(F.when(F.col("is_text"), F.col("value"))).alias("example"),
    )
    (rejected_count,), quarantined_count = (
        summary_df.agg(total("rejected_count")).first(),
        warehouse.rows(QUARANTINE_TABLE, staged_version).count(),
    )
    if quarantined_count != rejected_count:
        raise RuntimeError(
            f"the quarantine holds {quarantined_count} values, but {rejected_count} were rejected"
        )
    warehouse.publish(QUARANTINE_TABLE, staged_version)
    return summary_df


def _count_cells_by_outcome(feed: Feed, delivery: Delivery) -> DataFrame:
    """Count loaded, missing and rejected ``cells`` per column, with rejections broken down by value and file.

    Records with identical outcomes are pre-aggregated before being exploded into cells.
    """
    loaded_flags = F.array(
        *(F.col("values")[name].isNotNull() for name in feed.schema.names)
    ).alias("loaded")
    file_name = F.when(F.size("rejected") > 0, F.col("file_name")).alias("file_name")
    outcome_counts_df = (
        filter_not_null(feed.records(delivery), "record_no")
        .groupBy(loaded_flags, "rejected", file_name)
        .count()
    )
    loaded_by_column = F.map_from_arrays(F.lit(feed.schema.names), "loaded")
    cells_df = outcome_counts_df.select(
        "*", F.explode(loaded_by_column).alias("name", "is_loaded")
    )
    rejection = F.get(
        F.filter("rejected", lambda entry: entry["column_name"] == F.col("name")), 0
    )
    return cells_df.select(
        F.col("name").alias("column_name"),
        "is_loaded",
        F.when(rejection.isNotNull(), F.col("file_name")).alias("file_name"),
        rejection["value"].alias("value"),
        rejection["is_text"].alias("is_text"),
        F.col("count").alias("cells"),
    )
