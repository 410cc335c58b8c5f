"""Slow, simple reference readers for checking the delivery loaders. They share no parsing code with the library."""

import csv
import json
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fnmatch import fnmatchcase
from io import BytesIO, StringIO
from pathlib import Path
from typing import NamedTuple
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.made_up import stored_rows
from tillhouse.functions.conversions import MISSING_TOKENS
from tillhouse.ingest.feeds import FEEDS
from tillhouse.sources.avro_files import AVRO_READER


class DeliveredFile(NamedTuple):
    """A delivered file. ``table`` is ``None`` if it matches no feed, and ``rows`` is ``None`` if it cannot be read."""

    source: str
    name: str
    modified_at: datetime
    size: int
    table: str | None
    rows: list[tuple] | None


def read_delivery(
    spark: SparkSession, data_dir: str, temp_dir: Path
) -> Iterator[DeliveredFile]:
    avro_records = _read_avro_records(spark, data_dir, temp_dir)
    for source in ("text_files", "binary_files"):
        for name, modified_at, content in stored_rows(data_dir, source):
            feed = next(
                (
                    f
                    for f in FEEDS.values()
                    if any(fnmatchcase(name, p) for p in f.patterns)
                ),
                None,
            )
            size = len(content.encode() if source == "text_files" else content)
            rows = None
            if feed:
                records = (
                    avro_records.get(name)
                    if name.endswith(".avro")
                    else _parse_records(name, content)
                )
                if records is not None:
                    rows = [
                        tuple(
                            _cast_value(r.get(f.name), f.dataType.typeName())
                            for f in feed.schema
                        )
                        for r in records
                    ]
            yield DeliveredFile(
                source, name, modified_at, size, feed and feed.table, rows
            )


def get_table_rows(files: list[DeliveredFile], table: str) -> list[tuple]:
    return [row for file in files if file.table == table for row in file.rows or ()]


def _read_avro_records(
    spark: SparkSession, data_dir: str, temp_dir: Path
) -> dict[str, list[dict]]:
    """Read each Avro container with the Java Avro implementation and return the records by file name."""
    records = {}
    for name, _, content in stored_rows(data_dir, "binary_files"):
        if name.endswith(".avro") and content.startswith(b"Obj"):
            (temp_dir / name).write_bytes(content)
            records[name] = []
    avro_df = (
        spark.read.format(AVRO_READER)
        .schema(FEEDS["order_items"].schema)
        .load(str(temp_dir))
    )
    for row in avro_df.select("*", "_metadata.file_name").collect():
        records[row.file_name].append(row.asDict())
    return records


def _parse_records(name: str, content: str | bytes) -> list[dict] | None:
    try:
        if name.endswith(".csv"):
            text = StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
            lines = [line for line in csv.reader(text) if line]
            return [_drop_missing_cells(zip(lines[0], line)) for line in lines[1:]]
        if name.endswith(".parquet"):
            return pq.read_table(BytesIO(content)).to_pylist()
        if name.endswith(".xlsx"):
            return _read_sheet_records(ZipFile(BytesIO(content)))
        document = json.loads(content)
    except (ValueError, BadZipFile):
        return None
    if isinstance(document, list):
        return document
    row_labels = {label for cells in document.values() for label in cells}
    return [
        {column: cells.get(label) for column, cells in document.items()}
        for label in row_labels
    ]


def _read_sheet_records(archive: ZipFile) -> list[dict]:
    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        part_exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(node: minidom.Node) -> str:
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    def get_cell_text(cell: minidom.Element) -> str:
        return (
            shared_strings[int(get_text(cell))]
            if cell.getAttribute("t") == "s"
            else get_text(cell)
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    header, *rows = (
        {cell.getAttribute("r")[0]: get_cell_text(cell) for cell in row.childNodes}
        for row in find_elements(
            targets_by_id[
                find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
            ],
            "row",
        )
    )
    return [
        _drop_missing_cells((header.get(letter), row[letter]) for letter in row)
        for row in rows
        if any(row.values())
    ]


def _drop_missing_cells(cells: Iterable[tuple[str, str]]) -> dict[str, str]:
    return {column: text for column, text in cells if text not in MISSING_TOKENS}


def _cast_value(value: object, type_name: str) -> object:
    if type_name == "string":
        return value
    if type_name == "boolean":
        return value if isinstance(value, bool) else {"t": True, "f": False}.get(value)
    try:
        if type_name == "timestamp_ntz":
            if isinstance(value, int):
                return datetime(1970, 1, 1) + timedelta(milliseconds=value)
            return datetime.fromisoformat(str(value))
        number = Decimal(str(value))
        if type_name == "decimal":
            return (
                number.quantize(Decimal("0.01"), ROUND_HALF_UP)
                if number.is_finite()
                else None
            )
        return int(number) if number == int(number) else None
    except (ValueError, InvalidOperation):
        return None
