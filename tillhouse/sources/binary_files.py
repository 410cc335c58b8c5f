"""Decode binary files into Arrow columns on the executors, one file at a time.

Spark's native Parquet reader only accepts paths, applies one physical schema to the whole scan, and either fails on a
corrupt file or reads it partially. Decoding files individually lets types vary and makes each file's read atomic.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillhouse.sources.records import Cell, build_records, get_source_column_names

# Takes a file's content and yields all its records in batches of bounded size.
Decoder = Callable[..., Iterator[pa.RecordBatch]]

BATCH_ROWS = 50_000

_METADATA_SCHEMA = (
    "file_name string, modified_at timestamp_ntz, problem string, record_no bigint"
)


class UnreadableFileError(Exception):
    """Raised when a file cannot be decoded. Only this error skips the file; any other error fails the load."""


@contextmanager
def damage_on(*errors: type[Exception]) -> Iterator[None]:
    """Treat the given errors from a format library as file corruption and re-raise them as ``UnreadableFileError``."""
    try:
        yield
    except errors as error:
        raise UnreadableFileError(f"{type(error).__name__}: {error}") from error


def decode_records(
    files: DataFrame,
    schema: StructType,
    decoder: Decoder,
    cell_type: str,
    read_cell: Callable[[Column, StructField], Cell],
) -> DataFrame:
    """Decode files into records. ``decoder(content, columns)`` must produce one ``cell_type`` column per name."""
    cell_columns = [f"cell_{index}" for index in range(len(schema))]
    decoder = partial(decoder, columns=get_source_column_names(schema))
    decoded = decode_files(
        files, decoder, [f"{name} {cell_type}" for name in cell_columns]
    )
    return build_records(
        decoded, schema, [F.col(name) for name in cell_columns], read_cell
    )


def decode_files(
    files: DataFrame, decoder: Decoder, columns: Sequence[str]
) -> DataFrame:
    """Apply ``decoder`` to each file and return the metadata columns followed by ``columns`` (DDL definitions)."""
    schema = StructType.fromDDL(", ".join([_METADATA_SCHEMA, *columns]))
    arrow_schema = to_arrow_schema(schema)

    def decode_file(
        file_name: pa.Scalar, modified_at: pa.Scalar, content: pa.Scalar
    ) -> Iterator[pa.Table]:
        def build_table(num_rows: int, **arrays: object) -> pa.Table:
            arrays |= {
                "file_name": pa.repeat(file_name, num_rows),
                "modified_at": pa.repeat(modified_at, num_rows),
            }
            null_arrays = {
                field.name: pa.nulls(num_rows, field.type)
                for field in arrow_schema
                if field.name not in arrays
            }
            return pa.table(arrays | null_arrays, schema=arrow_schema)

        record_count, error_message = 0, None
        try:
            for batch in _decode_atomically(partial(decoder, content.as_buffer())):
                cells = dict(zip(arrow_schema.names[-len(columns) :], batch.columns))
                yield build_table(
                    len(batch),
                    record_no=np.arange(record_count, record_count + len(batch)),
                    **cells,
                )
                record_count += len(batch)
        except UnreadableFileError as error:
            error_message = str(error)
        if not record_count:
            yield build_table(1, problem=[error_message])

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for table in (
            table
            for batch in batches
            for file in zip(*batch.columns)
            for table in decode_file(*file)
        ):
            buffer.append(table)
            buffered_rows += len(table)
            if buffered_rows >= BATCH_ROWS:
                yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                buffer, buffered_rows = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    return files.select("file_name", "modified_at", "content").mapInArrow(
        decode_partition, schema
    )


def _decode_atomically(
    decode: Callable[[], Iterator[pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    """Decode the whole file before returning any batch. Large files are decoded twice rather than held in memory."""
    batches = decode()
    first_batches = list(islice(batches, 4))
    return decode() if sum(1 for _ in batches) else iter(first_batches)
