"""Parquet files whose columns and physical types differ from file to file."""

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.sources.binary_files import (
    BATCH_ROWS,
    damage_on,
    decode_files,
    decode_records,
)
from tillhouse.sources.typed_cells import SLOTS, TYPED_CELL, read_typed_cell

_SLOT_TYPES = dict(
    zip(
        SLOTS,
        (
            pa.int64(),
            pa.float64(),
            pa.bool_(),
            pa.timestamp("us"),
            pa.string(),
            pa.string(),
        ),
    )
)
_TEXTS = (pa.string(), pa.large_string(), pa.string_view())
_DAMAGE = (pa.ArrowInvalid, OSError)

# The kind of column that each family of Arrow types gives; any other type gives text.
_KINDS = (
    (pa.types.is_null, None),
    (pa.types.is_integer, "bigint"),
    (pa.types.is_floating, "double"),
    (pa.types.is_decimal, "double"),
    (pa.types.is_boolean, "boolean"),
    (pa.types.is_timestamp, "timestamp"),
    (pa.types.is_date, "date"),
)


def read_parquet(files: DataFrame, schema: StructType) -> DataFrame:
    """The files' records under ``schema``. Ids stored as doubles become whole numbers, and NaN becomes null."""
    return decode_records(files, schema, _decode, TYPED_CELL, read_typed_cell)


def parquet_kinds(files: DataFrame) -> DataFrame:
    """``column_name`` and ``kind`` of each column of each readable file that has records."""
    return decode_files(files, _describe, ["column_name string", "kind string"]).select(
        "column_name", "kind"
    )


def _decode(content: pa.Buffer, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in _batches(content, columns):
        found = dict(zip(reversed(batch.schema.names), reversed(batch.columns)))
        yield pa.record_batch(
            [_typed_cells(found.get(name, pa.nulls(len(batch)))) for name in columns],
            names=columns,
        )


def _describe(content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    types = {
        field.name: field.type
        for batch in _batches(content, None)
        for field in batch.schema
    }
    kinds = [
        _kind(stored.value_type if pa.types.is_dictionary(stored) else stored)
        for stored in types.values()
    ]
    yield pa.record_batch(
        {
            "column_name": pa.array(list(types), pa.string()),
            "kind": pa.array(kinds, pa.string()),
        }
    )


def _kind(stored: pa.DataType) -> str | None:
    return next((kind for is_family, kind in _KINDS if is_family(stored)), "string")


def _batches(
    content: pa.Buffer, columns: Sequence[str] | None
) -> Iterator[pa.RecordBatch]:
    with damage_on(*_DAMAGE):
        file = pq.ParquetFile(
            pa.BufferReader(content), coerce_int96_timestamp_unit="us"
        )
        present = [
            name
            for name in file.schema_arrow.names
            if columns is None or name in columns
        ]
        yield from file.iter_batches(BATCH_ROWS, columns=present, use_threads=False)


def _typed_cells(values: pa.Array) -> pa.StructArray:
    slot, filled = _in_slot(
        values.dictionary_decode() if pa.types.is_dictionary(values.type) else values
    )
    slots = {name: pa.nulls(len(values), kind) for name, kind in _SLOT_TYPES.items()}
    slots[slot] = filled.cast(_SLOT_TYPES[slot], safe=False)
    return pa.StructArray.from_arrays(list(slots.values()), list(slots))


def _in_slot(values: pa.Array) -> tuple[str, pa.Array]:
    """The slot that holds every value of this type without loss."""
    stored = values.type
    if pa.types.is_integer(stored) and stored != pa.uint64():
        return "whole", values
    if pa.types.is_floating(stored):
        return "real", values
    if pa.types.is_boolean(stored):
        return "flag", values
    if pa.types.is_timestamp(stored):
        return "time", pc.local_timestamp(values)
    if pa.types.is_nested(stored):
        as_json = [
            None if each is None else json.dumps(each, default=str)
            for each in values.to_pylist()
        ]
        return "other", pa.array(as_json)
    return "text" if stored in _TEXTS else "other", values
