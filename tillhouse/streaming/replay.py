"""Replay stored rows through a streaming job to backfill its table or test the job."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.streaming.jobs import StreamJob
from tillhouse.streaming.landing import read_parquet_stream

_RANGES_PER_BATCH = 16


def replay(job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Stream all rows of the job's input tables through it, unchanged, and return its final output table.

    Ranges of consecutive rows are assigned round-robin to ``num_batches`` batches, so that many rows arrive late.
    Each batch is delivered once the job has processed the previous one. The job is stopped after the first batch and
    resumes from its checkpoint for the rest.
    """
    folders = {
        table: _stage_batches(job.warehouse[table], num_batches) for table in job.inputs
    }
    _replay_batches(job, folders, [0])
    _replay_batches(job, folders, range(1, num_batches))
    return job.read()


def _stage_batches(df: DataFrame, num_batches: int) -> Folder:
    folder = Folder(df.sparkSession, create_scratch_folder(df.sparkSession, "replay"))
    rows_per_range = max(df.count() // (num_batches * _RANGES_PER_BATCH), 1)
    batch_index = (
        F.floor(F.monotonically_increasing_id() / rows_per_range) % num_batches
    )
    df.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
        folder.child("waiting")
    )
    if not folder.holds("waiting/wave=0"):
        # An empty file still triggers a first micro-batch, so that the job creates its table.
        df.limit(0).write.parquet(folder.child("waiting/wave=0"))
    folder.make_temporary("landed")
    return folder


def _replay_batches(
    job: StreamJob, folders: Mapping[str, Folder], batch_indices: Iterable[int]
) -> None:
    streams = (
        read_parquet_stream(job.warehouse.spark, folder.child("landed"), table)
        for table, folder in folders.items()
    )
    query = job.writer(*streams).start()
    try:
        for batch_index in batch_indices:
            for folder in folders.values():
                if folder.holds(f"waiting/wave={batch_index}"):
                    folder.move(f"waiting/wave={batch_index}", f"landed/{batch_index}")
            query.processAllAvailable()
    finally:
        query.stop()
