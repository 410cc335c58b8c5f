"""Ad hoc SQL over the warehouse."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.storage.warehouse import Warehouse


def run_sql(
    warehouse: Warehouse, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register every warehouse table as a temporary view and run ``sql``, binding ``:name`` parameters."""
    for table in warehouse.names():
        warehouse[table].createOrReplaceTempView(table)
    return warehouse.spark.sql(sql, dict(parameters or {}))
