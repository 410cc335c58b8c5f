"""Exactly-once batch writes to warehouse tables, at a cost that does not grow with table history."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join
from tillhouse.storage.ranges import RangePartitionedTable
from tillhouse.storage.warehouse import Warehouse

BATCH_ID_COLUMN = "_batch"


def append_batch(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    batch_id: int,
    compact_every: int = 64,
) -> None:
    """Append ``df`` with a ``_batch`` column, unless already written. The batch id commits atomically with the rows.

    Each group of ``compact_every`` batches is compacted once, into a single folder, when the next group starts.
    """
    _append_idempotent(
        RangePartitionedTable(warehouse, table, BATCH_ID_COLUMN, compact_every),
        df,
        batch_id,
        compact_every,
        lambda x: x,
    )


def newest(column: str) -> Column:
    return F.max_by(column, BATCH_ID_COLUMN)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, updated by batch upserts.

    It is partitioned into ranges of ``width`` ids or days of the key column ``ranged_by`` (the first by default).

    Each batch appends only its changed rows. Reads aggregate the rows of each key with ``merge``: the default takes
    the latest value, while ``F.sum`` accumulates increments. A range is compacted to its merged rows after
    ``compact_every`` batches have appended to it; untouched ranges are never reread or rewritten.
    """

    warehouse: Warehouse
    name: str
    key: tuple[str, ...]
    merge: Callable[[str], Column] = newest
    compact_every: int = 32
    ranged_by: str | None = None
    width: int | None = None

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping it if it is already committed."""
        _append_idempotent(self._ranges, df, batch_id, self.compact_every, self._folded)

    def restart(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a single batch."""
        self._ranges.replace(_with_batch_id(df, batch_id), batch=batch_id)

    def last_batch_id(self) -> int:
        """Return the latest batch id, or -1 if no batch has been committed."""
        return self.warehouse.notes(self.name).get("batch", -1)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the key are pushed down to the file scan."""
        return self._folded(self.warehouse[self.name]).drop(BATCH_ID_COLUMN)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose range key appears in ``keys_df``."""
        return self._folded(
            semi_join(self._ranges.around(keys_df), keys_df, self._ranges.key)
        ).drop(BATCH_ID_COLUMN)

    def last_batch(self) -> DataFrame:
        """Return the rows of the latest batch as written, without merging."""
        return (
            self._last_ranges()
            .filter(F.col(BATCH_ID_COLUMN) == self.last_batch_id())
            .drop(BATCH_ID_COLUMN)
        )

    def last_touched(self) -> DataFrame:
        """Return the current rows whose range key appears in the latest batch."""
        return self._folded(
            semi_join(self._last_ranges(), self.last_batch(), self._ranges.key)
        ).drop(BATCH_ID_COLUMN)

    @property
    def _ranges(self) -> RangePartitionedTable:
        return RangePartitionedTable(
            self.warehouse, self.name, self.ranged_by or self.key[0], self.width
        )

    def _last_ranges(self) -> DataFrame:
        return self.warehouse.partitions(
            self.name, self.warehouse.current(self.name).written_partitions()
        )

    def _folded(self, changes_df: DataFrame) -> DataFrame:
        aggs = [
            self.merge(name).alias(name)
            for name in changes_df.columns
            if name not in (*self.key, BATCH_ID_COLUMN)
        ]
        merged_df = changes_df.groupBy(*self.key).agg(
            *aggs, F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        )
        return merged_df.select(
            *(
                F.col(name).cast(changes_df.schema[name].dataType)
                for name in merged_df.columns
            )
        )


def _append_idempotent(
    table: RangePartitionedTable,
    df: DataFrame,
    batch_id: int,
    compact_every: int,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch once. Compaction runs first so that the latest write identifies the ranges the batch touched."""
    version = table.warehouse.current(table.name)
    last_batch_id = version.notes.get("batch", -1) if version else -1
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.name} holds batch {last_batch_id} but is given {batch_id}; was a stream's progress lost?"
        )
    if last_batch_id == batch_id:
        # A stateful stream commits its state only when the batch is evaluated.
        df.write.format("noop").mode("append").save()
        return
    if to_compact := version and [
        name for name, folders in version.parts.items() if len(folders) >= compact_every
    ]:
        table.change_ranges(to_compact, compact, batch=last_batch_id)
    table.append(_with_batch_id(df, batch_id), batch=batch_id)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
