"""Read the first sheet of Excel workbooks, using the first row as the header.

``.xlsx`` is zipped XML and needs no extra dependency. Legacy ``.xls`` is supported when ``xlrd`` is installed.
Python only extracts the cell text; Spark handles type conversion.
"""

import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from importlib import import_module
from importlib.util import find_spec
from io import BytesIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, ParseError
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.conversions import cast_from_text, null_if_missing
from tillhouse.sources.binary_files import (
    UnreadableFileError,
    damage_on,
    decode_files,
    decode_records,
)
from tillhouse.sources.records import Cell

# A row's non-empty cells: 1-based column index -> (cell text, whether the cell has a string type).
SheetRow = dict[int, tuple[str, bool]]

_LEGACY_MAGIC = b"\xd0\xcf\x11\xe0"
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_FRACTION = re.compile(r"-?\d+\.0*[1-9]\d*")
_FORMULA_ERROR = "#N/A"
_CORRUPT_ZIP_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    EOFError,
    KeyError,
    ValueError,
)


def supports_legacy_workbooks() -> bool:
    return find_spec("xlrd") is not None


def read_workbooks(files: DataFrame, schema: StructType) -> DataFrame:
    """Return one record per non-empty row below the header, matching columns by exact header name."""

    def read_cell(cell: Column, field: StructField) -> Cell:
        return Cell(
            cast_from_text(cell["text"], field.dataType),
            null_if_missing(cell["text"]),
            cell["is_text"],
        )

    return decode_records(
        files,
        schema,
        decode_workbook,
        "struct<text: string, is_text: boolean>",
        read_cell,
    )


def workbook_cells(files: DataFrame) -> DataFrame:
    """Return one row per record and header column, with ``column_name`` and the cell ``text`` (null if missing)."""

    def decode_cells(content: pa.Buffer) -> Iterator[pa.RecordBatch]:
        header, rows = _read_first_sheet(content)
        for name, col_idx in header.items():
            texts = pa.array(
                [row[col_idx][0] if col_idx in row else None for row in rows],
                pa.string(),
            )
            yield pa.record_batch(
                {"column_name": pa.repeat(name, len(rows)), "text": texts}
            )

    cells_df = decode_files(files, decode_cells, ["column_name string", "text string"])
    return cells_df.select("column_name", null_if_missing(F.col("text")).alias("text"))


def decode_workbook(
    content: pa.Buffer, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the given columns of the first sheet as one batch, since a sheet has at most about a million rows."""
    (header, rows), cell_type = _read_first_sheet(content), pa.struct(
        {"text": pa.string(), "is_text": pa.bool_()}
    )
    yield pa.record_batch(
        {
            name: pa.array([row.get(header.get(name)) for row in rows], cell_type)
            for name in columns
        }
    )


def _read_first_sheet(content: pa.Buffer) -> tuple[dict[str, int], list[SheetRow]]:
    """Return a mapping of header names to column indexes, and the non-empty data rows."""
    data = bytes(content)
    rows = _read_legacy_rows(data) if data.startswith(_LEGACY_MAGIC) else _rows(data)
    sparse_rows = ({idx: cell for idx, cell in row.items() if cell[0]} for row in rows)
    return {name: idx for idx, (name, _) in reversed(next(sparse_rows, {}).items())}, [
        row for row in sparse_rows if row
    ]


def _rows(content: bytes) -> Iterator[SheetRow]:
    with damage_on(*_CORRUPT_ZIP_ERRORS):
        archive = ZipFile(BytesIO(content))
    sheet_part, shared_strings_part = _find_parts(archive)
    string_items = (
        _iter_elements(archive, shared_strings_part, "si")
        if shared_strings_part
        else ()
    )
    shared_strings = {
        str(idx): _rich_text(item) for idx, item in enumerate(string_items)
    }
    for row in _iter_elements(archive, sheet_part, "row"):
        cells, col_idx = {}, 0
        for cell in row:
            col_idx = _column_number(cell.get("r", "")) or col_idx + 1
            cells[col_idx] = _cell_text(cell, shared_strings), cell.get("t") in (
                "s",
                "inlineStr",
                "str",
            )
        yield cells


def _find_parts(archive: ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (in workbook order) and the shared strings table."""
    parts, shared_strings_part = {}, None
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        parts[rel.get("Id")] = part = posixpath.normpath(
            posixpath.join("/xl", rel.get("Target", ""))
        )[1:]
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared_strings_part = part
    sheets = _iter_elements(archive, "xl/workbook.xml", "sheet")
    rel_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    if not rel_ids or rel_ids[0] not in parts:
        raise UnreadableFileError("the workbook has no first sheet")
    return parts[rel_ids[0]], shared_strings_part


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements named ``tag`` from an XML part, clearing each after use to free memory."""
    with damage_on(*_CORRUPT_ZIP_ERRORS), archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if _local_name(element) == tag:
                yield element
                element.clear()


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_text(cell: Element, shared_strings: dict[str, str]) -> str:
    children = {_local_name(child): child for child in cell}
    if "is" in children:
        return _rich_text(children["is"])
    value = children["v"].text if "v" in children else None
    if not value:
        return ""
    match cell.get("t"):
        case "s" if value.strip() in shared_strings:
            return shared_strings[value.strip()]
        case "s":
            raise UnreadableFileError(
                "a cell refers to a string that the workbook lacks"
            )
        case "b":
            return str(value == "1")
        case "e":
            return _FORMULA_ERROR
        case "n" | None if _FRACTION.fullmatch(value):
            # A value entered as 2.675 is stored as 2.6749999999999998, which would round down instead of up.
            return repr(float(value))
    return value


def _rich_text(item: Element) -> str:
    """Concatenate a string's plain and formatted text runs, skipping phonetic runs."""
    runs = (
        run
        for child in item
        if _local_name(child) != "rPh"
        for run in child.iter()
        if _local_name(run) == "t"
    )
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(run.text or "" for run in runs)
    )


def _read_legacy_rows(content: bytes) -> Iterator[SheetRow]:
    try:
        xlrd = import_module("xlrd")
    except ImportError as error:
        raise UnreadableFileError(
            "there is no decoder for legacy workbooks; install xlrd"
        ) from error
    try:
        sheet = xlrd.open_workbook(
            file_contents=content, on_demand=True
        ).sheet_by_index(0)
    except (xlrd.XLRDError, xlrd.compdoc.CompDocError) as error:
        raise UnreadableFileError(str(error)) from error
    formatters = {
        xlrd.XL_CELL_BOOLEAN: lambda value: str(bool(value)),
        xlrd.XL_CELL_ERROR: lambda _: _FORMULA_ERROR,
    }
    for row in sheet.get_rows():
        cells = (
            (formatters.get(cell.ctype, str)(cell.value), isinstance(cell.value, str))
            for cell in row
        )
        yield dict(enumerate(cells, start=1))
