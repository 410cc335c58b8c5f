"""Read the shop's source tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import SCHEMAS
from tillhouse.session import scale_partitions_for_scan
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.warehouse import Warehouse


class Tables:
    """Read-only access to the shop's tables by name.

    ``data_dir`` contains one ``<table>.parquet`` file or dataset per table, or is a warehouse root. Tables are read
    with their declared schemas, avoiding a schema inference job per table; ``all_columns`` also keeps extra columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str, all_columns: bool = False):
        self._spark = spark
        self._folder = Folder(spark, data_dir)
        self._warehouse = Warehouse(spark, data_dir)
        self._all_columns = all_columns

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(
                f"{table} has not been built, and is not one of the shop's stored tables"
            )
        if not self._folder.holds(f"{table}.parquet"):
            return self._warehouse[table].select(
                "*" if self._all_columns else SCHEMAS[table].names
            )
        reader = (
            self._spark.read
            if self._all_columns
            else self._spark.read.schema(SCHEMAS[table])
        )
        return scale_partitions_for_scan(
            reader.parquet(self._folder.child(f"{table}.parquet"))
        )

    def names(self) -> list[str]:
        """Return the names of the shop's tables that exist in the data directory."""
        return [
            table
            for table in SCHEMAS
            if self._folder.holds(f"{table}.parquet") or table in self._warehouse
        ]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None, all_columns: bool = False
) -> Warehouse:
    """Create a warehouse that is deleted when the application exits, with base tables from ``data_dir`` if given."""
    base = Tables(spark, data_dir, all_columns) if data_dir else None
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"), base)
