"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.storage.batches import BATCH_ID_COLUMN, KeyedTable, append_batch
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob(ABC):
    """Updates the warehouse's ``table`` from streams with the same schemas as the source tables in ``inputs``.

    Each micro-batch is upserted if ``key`` is set and appended otherwise. The checkpoint is stored alongside the
    warehouse's tables, so a restarted job resumes where it stopped.
    """

    table: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]
    key: ClassVar[tuple[str, ...]] = ()

    warehouse: Warehouse

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of new and updated rows."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's writer for ``streams``, ready for a trigger and ``start()``."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        return writer.option(
            "checkpointLocation", f"{self.warehouse.root}/_streams/{self.table}"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.key:
            self.keyed_table().upsert(batch_df, batch_id)
        else:
            append_batch(self.warehouse, self.table, batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return (
            self.keyed_table().read()
            if self.key
            else self.warehouse[self.table].drop(BATCH_ID_COLUMN)
        )

    def keyed_table(self) -> KeyedTable:
        """Return the upsert target for a job with a ``key``."""
        return KeyedTable(self.warehouse, self.table, self.key)
