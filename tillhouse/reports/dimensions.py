"""Dimension tables with one row per id, so dashboards can join them to facts without dropping or duplicating rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import filter_not_null, union_by_name
from tillhouse.plans.jobs import Job, run_jobs
from tillhouse.quality.profiling import FOREIGN_KEYS
from tillhouse.schemas import SOURCE_SCHEMAS
from tillhouse.storage.warehouse import Warehouse

# Source table name -> dimension table name.
DIMENSIONS = {
    source: f"dim_{source}"
    for source in ("customers", "products", "suppliers", "product_categories")
}


def dimension(source_df: DataFrame, foreign_key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return one row per non-null ``id`` found in ``source_df`` or any of the single-column ``foreign_key_dfs``.

    Each id's ``source_rows`` are deduplicated by keeping the whole row with the fewest nulls; ties are broken column
    by column, ascending with nulls last. An id found only as a foreign key gets a placeholder with null attributes.
    """
    attributes = [name for name in source_df.columns if name != "id"]
    null_count = sum(F.isnull(name).cast("int") for name in attributes)
    sort_key = F.struct(
        null_count,
        *(expr for name in attributes for expr in (F.isnull(name), F.col(name))),
    )
    candidates = union_by_name(
        [
            source_df.select("id", sort_key.alias("ranked")),
            *(keys.toDF("id").distinct() for keys in foreign_key_dfs),
        ]
    )
    deduplicated = (
        filter_not_null(candidates, "id")
        .groupBy("id")
        .agg(F.min("ranked").alias("best"), F.count("ranked").alias("source_rows"))
    )
    return deduplicated.select(
        "id", "source_rows", *(F.col("best")[name].alias(name) for name in attributes)
    )


def build_dimensions(warehouse: Warehouse) -> None:
    """Rebuild the four ``DIMENSIONS``, checking each for duplicate ids before publishing it."""

    def build_and_publish(source: str, table: str) -> None:
        foreign_key_dfs = [
            warehouse[key.table].select(key.column)
            for key in FOREIGN_KEYS
            if key.target == source
        ]
        draft = warehouse.draft(
            table,
            dimension(
                warehouse[source].select(SOURCE_SCHEMAS[source].names), foreign_key_dfs
            ),
        )
        if (
            not warehouse.rows(table, draft)
            .groupBy("id")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            raise RuntimeError(f"an id stands twice in {table}")
        warehouse.publish(table, draft)

    run_jobs(
        warehouse.spark,
        [
            Job(table, (), partial(build_and_publish, source, table))
            for source, table in DIMENSIONS.items()
        ],
    )
