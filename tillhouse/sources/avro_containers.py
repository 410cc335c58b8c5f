"""Parse Avro container framing to get the header schema and the record count declared by the blocks.

Spark's reader treats a truncated file as a valid, shorter one. Walking the block boundaries detects truncation
without decoding any blocks.
"""

import json
from typing import NamedTuple

import pyarrow as pa

from tillhouse.sources.binary_files import UnreadableFileError, damage_on

_MAGIC = b"Obj\x01"
_SYNC_SIZE = 16


class ContainerInfo(NamedTuple):
    """Avro file metadata. ``schema`` is a JSON string; if ``problem`` is set, there is no schema and the count is 0."""

    schema: str | None
    record_count: int
    problem: str | None


def inspect_container(content: pa.Buffer) -> ContainerInfo:
    """Validate the header and each block's sync marker. A trailing newline after the last block is allowed."""
    reader, record_count = pa.BufferReader(content), 0
    try:
        if reader.read(len(_MAGIC)) != _MAGIC:
            raise UnreadableFileError("not an Avro container")
        schema = _read_header(reader).get(b"avro.schema", b"")
        sync_marker = _take(reader, _SYNC_SIZE)
        while reader.read_at(2, reader.tell()) not in (b"", b"\n"):
            record_count += _read_varint(reader)
            _take(reader, _read_varint(reader))
            if _take(reader, _SYNC_SIZE) != sync_marker:
                raise UnreadableFileError(
                    "a block does not end in the file's sync marker"
                )
        return ContainerInfo(_normalize_schema(schema), record_count, None)
    except UnreadableFileError as error:
        return ContainerInfo(None, 0, str(error))


def _read_header(reader: pa.BufferReader) -> dict[bytes, bytes]:
    metadata = {}
    while count := _read_varint(reader):
        if count < 0:
            _read_varint(reader)
        for _ in range(abs(count)):
            key = _take(reader, _read_varint(reader)).to_pybytes()
            metadata[key] = _take(reader, _read_varint(reader)).to_pybytes()
    return metadata


def _normalize_schema(schema_json: bytes) -> str:
    """Reduce the schema to names and types, dropping attributes such as ``doc`` that may differ between files."""
    with damage_on(ValueError):
        schema = json.loads(schema_json)
    match schema:
        case {"type": "record", "name": str(name), "fields": list(fields)}:
            if all(
                isinstance(field, dict) and {"name", "type"} <= field.keys()
                for field in fields
            ):
                normalized_fields = [
                    {"name": field["name"], "type": field["type"]} for field in fields
                ]
                return json.dumps(
                    {
                        "name": name,
                        "namespace": schema.get("namespace"),
                        "fields": normalized_fields,
                    }
                )
    raise UnreadableFileError("the header describes no records")


def _read_varint(reader: pa.BufferReader) -> int:
    """Read a zigzag-encoded count or size of at most 48 bits."""
    zigzag = 0
    for shift in range(0, 49, 7):
        (byte,) = _take(reader, 1).to_pybytes()
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise UnreadableFileError("a count or size is out of range")


def _take(reader: pa.BufferReader, size: int) -> pa.Buffer:
    if not 0 <= size <= reader.size() - reader.tell():
        raise UnreadableFileError("the file is cut off")
    return reader.read_buffer(size)
