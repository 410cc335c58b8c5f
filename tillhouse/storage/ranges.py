"""Tables partitioned by key range, so that a small update reads and writes only the affected ranges."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.joins import replace_keys
from tillhouse.storage.warehouse import Warehouse

RANGE_WIDTH_CONF = "spark.tillhouse.idsPerRange"
RANGE_PARTITIONS_CONF = "spark.tillhouse.rangePartitions"


@dataclass(frozen=True)
class RangePartitionedTable:
    """The warehouse table ``name``, partitioned into ranges of ``width`` consecutive ids or days of ``key``.

    Ranges are assigned round-robin to ``spark.tillhouse.rangePartitions`` partitions (4,096), which caps the partition
    count even for sparse keys. ``width`` defaults to ``spark.tillhouse.idsPerRange`` (1,048,576). A table written
    with a different layout, e.g. by a full build, is repartitioned the first time this layout is needed.
    """

    warehouse: Warehouse
    name: str
    key: str
    width: int | None = None

    def around(self, rows: DataFrame, column: str | None = None) -> DataFrame:
        """Read the range partitions that cover the values of ``column`` (the key by default) in ``rows``."""
        if not self._is_laid_out():
            self.replace(self.warehouse[self.name], **self.warehouse.notes(self.name))
        return self.warehouse.partitions(
            self.name, self._ranges_of(rows, column or self.key)
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        self.warehouse.replace(
            self.name, self._placed(rows), self._partition_column, **notes
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self.warehouse.append(
            self.name, self._placed(rows), self._partition_column, **notes
        )

    def replace_keys(self, rows: DataFrame, keys_df: DataFrame, **notes: Any) -> None:
        """Replace all existing rows for the keys in ``keys_df`` with ``rows``. Keys with no new rows are deleted."""
        self.change_around(
            keys_df,
            lambda existing_df: replace_keys(existing_df, rows, self.key, keys_df),
            **notes
        )

    def change_around(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        **notes: Any
    ) -> None:
        """Rewrite the ranges that cover ``keys_df`` using ``transform``, which must leave other keys unchanged."""
        if self._is_laid_out():
            self.change_ranges(self._ranges_of(keys_df, self.key), transform, **notes)
        else:
            self.replace(transform(self.warehouse[self.name]), **notes)

    def change_ranges(
        self,
        ranges: Collection[object],
        transform: Callable[[DataFrame], DataFrame],
        **notes: Any
    ) -> None:
        updated_df = self._placed(
            transform(self.warehouse.partitions(self.name, ranges))
        )
        self.warehouse.replace_partitions(
            self.name, updated_df, self._partition_column, ranges, **notes
        )

    def _is_laid_out(self) -> bool:
        version = self.warehouse.current(self.name)
        return version is not None and version.partition_by == self._partition_column

    def _ranges_of(self, rows: DataFrame, column: str) -> list[int]:
        return [
            range_id
            for (range_id,) in rows.select(self._range(rows, column))
            .distinct()
            .collect()
        ]

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, which limits files per range but lets Spark split skewed ranges."""
        column = self._partition_column
        return rows.withColumn(column, self._range(rows, self.key)).hint(
            "rebalance", column
        )

    def _range(self, rows: DataFrame, column: str) -> Column:
        width, num_partitions = self._shape
        is_integral = isinstance(rows.schema[column].dataType, IntegralType)
        numeric_key = F.col(column) if is_integral else F.unix_date(F.to_date(column))
        return F.pmod(
            F.call_function("div", F.coalesce(numeric_key, F.lit(0)), F.lit(width)),
            F.lit(num_partitions),
        )

    @property
    def _partition_column(self) -> str:
        return "_range_{}_{}".format(*self._shape)

    @property
    def _shape(self) -> tuple[int, int]:
        conf = self.warehouse.spark.conf
        return self.width or int(conf.get(RANGE_WIDTH_CONF, str(2**20))), int(
            conf.get(RANGE_PARTITIONS_CONF, "4096")
        )
