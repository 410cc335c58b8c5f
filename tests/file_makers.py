"""Helpers for building small Parquet, Avro and XLSX test files."""

import json
import struct
import zlib
from io import BytesIO
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a workbook cell: the attributes and content between the cell reference and the closing tag."""


def make_parquet_file(**columns: pa.Array | list) -> bytes:
    buffer = BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_avro_file(
    fields: dict[str, object], blocks: list[list[tuple]], codec: str = "null"
) -> bytes:
    schema = {
        "type": "record",
        "name": "line",
        "fields": [{"name": n, "type": t} for n, t in fields.items()],
    }
    sync_marker = bytes(range(16))
    header = {"avro.schema": json.dumps(schema), "avro.codec": codec}
    content = (
        b"Obj\x01"
        + _encode_avro_value({"type": "map", "values": "string"}, header)
        + sync_marker
    )
    for records in blocks:
        data = b"".join(_encode_avro_value(schema, record) for record in records)
        if codec == "deflate":
            data = zlib.compress(data, wbits=-zlib.MAX_WBITS)
        elif codec == "snappy":
            data = pa.compress(data, "snappy", asbytes=True) + struct.pack(
                ">I", zlib.crc32(data)
            )
        content += (
            _encode_avro_long(len(records))
            + _encode_avro_long(len(data))
            + data
            + sync_marker
        )
    return content


def workbook(rows: list[list], shared_strings: bool = True) -> bytes:
    """Build an XLSX file with ``rows`` in its first sheet, stored in the archive after a sheet readers must ignore."""
    strings: list[str] = []

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f' t="inlineStr"><is>{text}</is>'
        strings.append(f"<si>{text}</si>")
        return f' t="s"><v>{len(strings) - 1}</v>'

    def render_sheet(sheet_rows: list[list]) -> str:
        body = ""
        for row_num, row in enumerate(sheet_rows, start=1):
            cells = (
                f'<c r="{col}{row_num}"{render_cell(v)}</c>'
                for col, v in zip("ABCDEFGH", row)
                if v is not None
            )
            body += f'<row r="{row_num}">{"".join(cells)}</row>'
        return f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>'

    rels = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    parts = {
        "worksheets/sheet1.xml": render_sheet([["id"], [999]]),
        "worksheets/sheet2.xml": render_sheet(rows),
    }
    if shared_strings:
        rels["c"] = ("sharedStrings", "sharedStrings.xml")
        parts["sharedStrings.xml"] = (
            f'<sst xmlns="{_SHEET_NAMESPACE}">{"".join(strings)}</sst>'
        )
    parts["workbook.xml"] = (
        f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = "<Relationships>{}</Relationships>".format(
        "".join(
            f'<Relationship Id="{i}" Type="{_RELATIONSHIPS_NAMESPACE}/{k}" Target="{t}"/>'
            for i, (k, t) in rels.items()
        )
    )
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def _encode_avro_long(value: int) -> bytes:
    remaining = (value << 1) ^ (value >> 63)
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def _encode_avro_value(schema: object, value: object) -> bytes:
    match schema:
        case "null":
            return b""
        case "int" | "long":
            return _encode_avro_long(value)
        case "boolean":
            return bytes([value])
        case "double":
            return struct.pack("<d", value)
        case "string":
            return _encode_avro_long(len(value.encode())) + value.encode()
        case list(branches):
            index = max(
                i
                for i, branch in enumerate(branches)
                if (branch == "null") == (value is None)
            )
            return _encode_avro_long(index) + _encode_avro_value(branches[index], value)
        case {"type": "record", "fields": fields}:
            return b"".join(
                _encode_avro_value(field["type"], item)
                for field, item in zip(fields, value, strict=True)
            )
        case {"type": "enum", "symbols": symbols}:
            return _encode_avro_long(symbols.index(value))
        case {"type": "array", "items": item_schema}:
            return (
                b"".join(
                    b"\x02" + _encode_avro_value(item_schema, item) for item in value
                )
                + b"\0"
            )
        case {"type": "map", "values": item_schema}:
            entries = (
                b"\x02"
                + _encode_avro_value("string", key)
                + _encode_avro_value(item_schema, item)
                for key, item in value.items()
            )
            return b"".join(entries) + b"\0"
    raise ValueError(schema)
