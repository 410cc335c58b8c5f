"""Tests for the file readers on small edge-case files. All data, including the corrupt files, is synthetic."""

import csv
import json
import re
import sys
from datetime import datetime
from decimal import Decimal
from io import BytesIO, StringIO
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.file_makers import RawCell, make_avro_file, make_parquet_file, workbook
from tests.made_up import HUGE_ID
from tillhouse.functions.conversions import MISSING_TOKENS, parse_integer
from tillhouse.ingest.feeds import FEEDS
from tillhouse.ingest.loading import audit_files
from tillhouse.sources.binary_files import decode_files
from tillhouse.sources.delivery import FolderDelivery, name_matches
from tillhouse.sources.records import select_data_rows, build_file_log
from tillhouse.sources.workbooks import decode_workbook

NOON = datetime(2025, 1, 1, 12)
NULLABLE_LONG = ["null", "long"]


@pytest.fixture
def read(packed):
    """Return a function that reads ``{file name: content}`` as a table's feed and returns rows and file states."""
    return lambda table_name, files: collect_rows_and_file_states(
        FEEDS[table_name].records(packed(files))
    )


@pytest.fixture(params=["packed", "in a folder"])
def deliver(request, spark, packed, tmp_path):
    """Return a factory that builds a packed or folder delivery from ``{file name: content}``."""

    def make_folder_delivery(files):
        for name, content in files.items():
            (tmp_path / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return FolderDelivery(spark, str(tmp_path))

    return packed if request.param == "packed" else make_folder_delivery


def collect_rows_and_file_states(records):
    rows = sorted(
        collect_rows(select_data_rows(records, "file_name", "record_no")),
        key=lambda row: row[-2:],
    )
    return [row[:-2] for row in rows], dict(
        collect_rows(build_file_log(records).select("file_name", "state"))
    )


def test_parse_integer(spark):
    expected = {
        "7": 7,
        "007": 7,
        "-7.00": -7,
        "+7.": 7,
        " 7 ": 7,
        "1.5E3": 1500,
        f"{HUGE_ID}.0": HUGE_ID,
        str(2**63): None,
        "7.5": None,
        "7.00000000000000000000001": None,
        "1e-30": None,
        "1e400": None,
        "seven": None,
        "NaN": None,
        "7d": None,
        ".": None,
        "": None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(collect_rows(df.select("text", parse_integer(F.col("text"))))) == expected
    )


def test_glob_patterns_match_full_name_case_sensitively(spark):
    names = [
        "a_1.json",
        "a_.json",
        "a_x\ny.json",
        "ax1.json",
        "A_1.json",
        "old_a_1.json",
        "a_1.json\n",
        "a_1xjson",
    ]
    files_df = spark.createDataFrame([(name,) for name in names], "file_name string")
    assert [
        row.file_name for row in files_df.filter(name_matches(["a_*.json"])).collect()
    ] == names[:3]


def test_csv_columns_are_resolved_from_each_file_header(read):
    rows, states = read(
        "customers",
        {
            "a.csv": "\N{BYTE ORDER MARK}\nzip_code,id,points\r\n00101,1.0,5\r\n\r\n00102,two\r\n00103",
            "b.csv": ',"id","first_name",ID, gender\n0,3,Ana,9,F,surplus\n,,\n',
            "header.csv": "id,first_name\n",
            "nothing.csv": "",
            "c.CSV": "id\n4\n",
        },
    )
    nulls = (None,) * 4
    assert_same_rows(
        rows,
        [
            (1, *nulls, "00101"),
            (None, *nulls, "00102"),
            (None, *nulls, "00103"),
            (3, "Ana", *nulls),
            (None,) * 6,
        ],
    )
    assert states == {
        "a.csv": "loaded",
        "b.csv": "loaded",
        "header.csv": "empty",
        "nothing.csv": "empty",
    }


def test_csv_preserves_field_text(read):
    values = [
        " a ",
        "a,b",
        'say "hi"',
        '"',
        "a\r\n\nb",
        "back\\",
        "\\n",
        "na",
        " NA",
        "ザミ\U0001f381",
        'x",\n' * 50_000,
    ]
    quoted = [
        '"' + value.replace('"', '""') + '"' for value in (*values, *MISSING_TOKENS)
    ]
    rows, _ = read(
        "customers",
        {
            "a.csv": "address,id\n"
            + "".join(f"{field},1\n" for field in [*quoted, '12" pan'])
        },
    )
    assert [row[4] for row in rows] == [
        *values,
        *[None] * len(MISSING_TOKENS),
        '12" pan',
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reads_stdlib_writer_output(read, line_end):
    values = [
        "".join(characters)
        for size in (1, 2, 3)
        for characters in product('a",\\# \r\n\0', repeat=size)
    ]
    content = StringIO()
    csv.writer(content, lineterminator=line_end).writerows(
        [("address", "zip_code"), *zip(values, values)]
    )
    rows, _ = read("customers", {"a.csv": content.getvalue()})
    assert [row[4:] for row in rows] == list(zip(values, values))


def test_json_columns_align_by_index_label_within_each_file(read):
    rows, _ = read(
        "login_attempts",
        {
            "login_attempts_1.json": '{"id": {"0": 1, "1": 2}, "customer_id": {"2": 30, "0": 10}, "device": {"9": 1}}',
            "login_attempts_2.json": '{"id": {"0": "4"}, "ID": {"0": 5}, "customer_id": {"0": 40.0}}',
            "login_attempts_3.json": f' [{{"id": {HUGE_ID}, "customer_id": [1]}}, {{"id": true}}, {{"id": 1.5}}] ',
        },
    )
    rows_with_ids = [(1, 10), (2, None), (None, 30), (4, 40), (HUGE_ID, None)]
    assert_same_rows([row[:2] for row in rows], rows_with_ids + [(None, None)] * 3)


def test_json_parses_booleans_and_timestamps(read):
    cases = [
        (True, True, 1710037800123, datetime(2024, 3, 10, 2, 30, 0, 123000)),
        (
            False,
            False,
            "2024-03-10T02:30:00.000001",
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
        ("t", True, -1.0, datetime(1969, 12, 31, 23, 59, 59, 999000)),
        ("f", False, "2024-02-29", datetime(2024, 2, 29)),
        ("true", None, "1710037800123", None),
        ("T", None, "2024-03-10T02:30:00Z", None),
        (1, None, "2023-02-29T00:00:00", None),
        (None, None, 9e14, None),
        ([True], None, "now", None),
    ]
    records = [
        {"login_successful": flag, "attempted_at": timestamp}
        for flag, _, timestamp, _ in cases
    ]
    rows, _ = read("login_attempts", {"login_attempts_1.json": json.dumps(records)})
    assert [row[2:] for row in rows] == [
        (flag, timestamp) for _, flag, _, timestamp in cases
    ]


def test_malformed_or_empty_json_yields_no_rows(read):
    malformed = [
        "",
        "null",
        "7",
        "export failed",
        '[{"id": 1}, {"id": ',
        '[{"id": 1}] [{"id": 2}]',
        '[{"id": 1}], "more": 1',
        '[{"id": 1}, 2]',
        '[{"id": 1}, null]',
        '{"id": 1}',
        '{"id": [1]}',
        '{"id": {"0": 1}, "customer_id": null}',
        "{'id': {'0': 1}}",
    ]
    cases = dict.fromkeys(malformed, "unreadable") | dict.fromkeys(
        ["[]", "{}", '{"id": {}}'], "empty"
    )
    rows, states = read(
        "login_attempts",
        {f"login_attempts_{content}.json": content for content in cases},
    )
    assert rows == []
    assert states == {
        f"login_attempts_{content}.json": state for content, state in cases.items()
    }


def test_parquet_types_may_vary_between_files(read):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    timestamps_ns = pa.array([dst_gap_timestamp, None], pa.timestamp("ns"))
    valid = make_parquet_file(
        status=["", "NA"], id=[HUGE_ID, None], created_at=timestamps_ns
    )
    doubles = [2.0**60, float("nan"), 1.5, 1e30]
    rows, states = read(
        "shop_orders",
        {
            "order-1.parquet": valid,
            "order-2.parquet": make_parquet_file(
                id=pa.array([1, 2, 3, 4], pa.int32()), customer_id=doubles
            ),
            "order-3.parquet": make_parquet_file(channel=["web"], ID=[5]),
            "order-4.parquet": make_parquet_file(
                created_at=pa.array([NOON], pa.timestamp("ms", "UTC"))
            ),
            "order-none.parquet": make_parquet_file(id=pa.array([], pa.int64())),
            "order-cut.parquet": valid[:-9],
            "order-zero.parquet": b"",
        },
    )
    expected = [
        (HUGE_ID, None, "", dst_gap_timestamp),
        (None, None, "NA", None),
        (1, 2**60, None, None),
        (None, None, None, NOON),
    ]
    assert_same_rows(
        rows, expected + [(order_id, None, None, None) for order_id in (2, 3, 4, None)]
    )
    assert states["order-none.parquet"] == "empty"
    assert states["order-cut.parquet"] == states["order-zero.parquet"] == "unreadable"


@pytest.mark.parametrize("codec", ["null", "deflate", "snappy"])
def test_avro_is_read_with_writer_schema(read, codec):
    fields = {
        "tags": {
            "type": "array",
            "items": {"type": "enum", "name": "tag", "symbols": ["GIFT", "SALE"]},
        },
        "amount": ["long", "null"],
        "wrap": {
            "type": "record",
            "name": "wrap",
            "fields": [
                {"name": "note", "type": "string"},
                {"name": "bow", "type": "boolean"},
            ],
        },
        "order_id": "long",
        "coupon_id": ["null", "double"],
    }
    blocks = [
        [(["SALE", "GIFT"], -2, ("für dich", True), HUGE_ID, 3.0)],
        [([], None, ("", False), 7, float("nan"))] * 2,
    ]
    rows, _ = read(
        "order_items", {"order_item-1.avro": make_avro_file(fields, blocks, codec)}
    )
    assert rows == [
        (HUGE_ID, None, None, -2, 3),
        (7, None, None, None, None),
        (7, None, None, None, None),
    ]


def test_corrupt_avro_yields_no_rows(read):
    valid = make_avro_file(
        {"order_id": NULLABLE_LONG}, [[(1,)], [(2,), (None,)]], "snappy"
    )
    files = {
        "cut": valid[:-20],
        "checksum": valid[:-17] + bytes([valid[-17] ^ 1]) + valid[-16:],
        "message": b"export failed",
        "zero": b"",
        "none": make_avro_file({"order_id": NULLABLE_LONG}, []),
        "other": make_avro_file({"note": "string"}, [[("x",)]]),
    }
    rows, states = read(
        "order_items",
        {f"order_item-{name}.avro": content for name, content in files.items()},
    )
    assert rows == [(None,) * 5]
    assert [states[f"order_item-{name}.avro"] for name in files] == [
        "unreadable"
    ] * 4 + ["empty", "loaded"]


@pytest.mark.parametrize("shared_strings", [True, False])
def test_workbook_cell_parsing(read, shared_strings):
    rich_text = RawCell(
        ' t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>b</t></r><rPh><t>guide</t></rPh></is>'
    )
    sheet = [
        [None, "price", "id", "name", "colour"],
        [0, "6.9900000000000002", 1.0, " <pen> & ink "],
        [],
        [None, "", None, ""],
        [1, RawCell("><v>2.6749999999999998</v>"), "2", "N/A"],
        [2, "free", 2.5, rich_text],
        [
            None,
            1e11,
            RawCell(' t="b"><v>1</v>'),
            RawCell(' t="e"><f>1/0</f><v>#DIV/0!</v>'),
        ],
        [None, None, None, None, "red"],
    ]
    valid = workbook(sheet, shared_strings)
    files = {
        "product-1.xlsx": valid,
        "product-2.xlsx": valid[:200],
        "product-3.xlsx": workbook([]),
    }
    rows, states = read("products", files)
    populated_rows = [
        (1, " <pen> & ink ", Decimal("6.99")),
        (2, None, Decimal("2.68")),
        (None, "a\rb", None),
    ]
    assert [row[:3] for row in rows] == populated_rows + [(None, None, None)] * 2
    assert states == {
        "product-1.xlsx": "loaded",
        "product-2.xlsx": "unreadable",
        "product-3.xlsx": "empty",
    }


def test_legacy_workbooks_are_decoded_with_xlrd(monkeypatch):
    # Stub xlrd, since it is an optional dependency.
    rows = [
        [SimpleNamespace(ctype=cell_type, value=value)]
        for cell_type, value in ((1, "id"), (2, 7.0), (0, ""))
    ]
    book = SimpleNamespace(
        sheet_by_index=lambda index: SimpleNamespace(get_rows=lambda: rows)
    )
    xlrd_stub = SimpleNamespace(
        open_workbook=lambda **kwargs: book, XL_CELL_BOOLEAN=4, XL_CELL_ERROR=5
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd_stub)
    (cells,) = decode_workbook(pa.py_buffer(b"\xd0\xcf\x11\xe0"), ["id", "name"])
    assert cells.to_pylist() == [
        {"id": {"text": "7.0", "is_text": False}, "name": None}
    ]


def test_packed_and_folder_deliveries_yield_same_rows(deliver):
    files = {
        "new [1]+ 5%.csv": 'id,address\r\n1.0,"a,\nb"\r\n2,NA\r\n',
        "b.csv": "address,id\n x\\,3\n",
        "order-1.parquet": make_parquet_file(
            id=[1], customer_id=[2], created_at=[NOON]
        ),
        "order-2.parquet": make_parquet_file(
            customer_id=[3.0, float("nan"), 0.5], status=["", "NA", None]
        ),
        "order-3.parquet": b"export failed",
        "order_item-[1]+ 5%.avro": make_avro_file(
            {"amount": "long", "order_id": NULLABLE_LONG}, [[(2, 1)]], "deflate"
        ),
    }
    delivery = deliver(files)
    customers, orders, lines = (
        FEEDS[name].records(delivery)
        for name in ("customers", "shop_orders", "order_items")
    )

    assert_same_rows(
        select_data_rows(customers, "file_name").select("id", "address", "file_name"),
        [
            (1, "a,\nb", "new [1]+ 5%.csv"),
            (2, None, "new [1]+ 5%.csv"),
            (3, " x\\", "b.csv"),
        ],
    )
    assert_same_rows(
        select_data_rows(orders),
        [
            (1, 2, None, NOON),
            (None, 3, "", None),
            (None, None, "NA", None),
            (None, None, None, None),
        ],
    )
    assert_same_rows(
        build_file_log(orders).select("state", "row_count"),
        [("loaded", 1), ("loaded", 3), ("unreadable", 0)],
    )
    assert_same_rows(select_data_rows(lines), [(1, None, None, 2, None)])


def test_non_matching_files_are_not_opened(spark, tmp_path, settings):
    (tmp_path / "a.csv").write_text("id\n1\n")
    (tmp_path / "backup.tar").write_bytes(bytes(5000))
    # Opening a file larger than this limit raises an error.
    settings({"spark.sql.sources.binaryFile.maxLength": 1000})
    assert (
        select_data_rows(
            FEEDS["customers"].records(FolderDelivery(spark, str(tmp_path)))
        )
        .first()
        .id
        == 1
    )


def test_csv_handles_mixed_line_endings_and_headers_differing_only_in_case(deliver):
    files = {
        "1.csv": "id,first_name\r\n1,Ana\n2,Bo\r\n3,Cy\n",
        "2.csv": "id,first_name\n4,Ana\r\n5,Bo\n",
        "3.csv": 'id,first_name\r\n6,"a\r\nb"\r\n',
        "4.csv": "id,ID,first_name\n7,9,Ana\n",
    }
    df = select_data_rows(FEEDS["customers"].records(deliver(files))).select(
        "id", "first_name"
    )
    assert_same_rows(
        df, enumerate(["Ana", "Bo", "Cy", "Ana", "Bo", "a\r\nb", "Ana"], start=1)
    )


def test_large_csv_preserves_multiline_records_and_order(deliver):
    content = (
        "\n" * 2000
        + "id,address\n"
        + "".join(f'{row_id},"a\n\n{row_id}"\r\n\n' for row_id in range(3500))
    )
    df = select_data_rows(
        FEEDS["customers"].records(deliver({"a.csv": content})), "record_no"
    ).orderBy("record_no")
    assert collect_rows(df.select("id", "address")) == [
        (row_id, f"a\n\n{row_id}") for row_id in range(3500)
    ]


def test_failed_cast_does_not_reject_row_or_file(deliver):
    delivery = deliver(
        {
            "order-1.parquet": make_parquet_file(
                id=["1", "2", "x"], status=[7, None, 8], created_at=[[1], [], None]
            ),
            "order-2.parquet": make_parquet_file(
                id=pa.array([3, 2**63], pa.uint64()),
                created_at=["2025-01-01T12:00", "?"],
            ),
            "order_item-1.avro": make_avro_file(
                {"order_id": "int", "line_no": "long"}, [[(1, 2**40), (2, 5)]]
            ),
            "order_item-2.avro": make_avro_file(
                {"order_id": "double", "coupon_id": "string"}, [[(3.0, ""), (0.5, "4")]]
            ),
        }
    )
    orders, order_file_states = collect_rows_and_file_states(
        FEEDS["shop_orders"].records(delivery)
    )
    lines, line_file_states = collect_rows_and_file_states(
        FEEDS["order_items"].records(delivery)
    )
    assert_same_rows(
        [(order_id, status, created_at) for order_id, _, status, created_at in orders],
        [
            (1, "7", None),
            (2, None, None),
            (None, "8", None),
            (3, None, NOON),
            (None, None, None),
        ],
    )
    assert_same_rows(
        [
            (order_id, line_no, coupon_id)
            for order_id, line_no, _, _, coupon_id in lines
        ],
        [(1, None, None), (2, 5, None), (3, None, None), (None, None, 4)],
    )
    assert {*order_file_states.values(), *line_file_states.values()} == {"loaded"}


def test_audit_reports_corrupt_and_zero_byte_files(deliver):
    valid = make_avro_file(
        {"order_id": NULLABLE_LONG}, [[(1,)], [(2,), (None,)]], "snappy"
    )
    uncompressed = make_avro_file({"order_id": NULLABLE_LONG}, [[(1,)], [(2,)]])
    files = {
        "order_item-whole.avro": (valid, "loaded", 3),
        "order_item-copy.avro": (valid, "loaded", 3),
        "order_item-cut.avro": (valid[:-20], "unreadable", 0),
        "order_item-checksum.avro": (
            valid[:-17] + bytes([valid[-17] ^ 1]) + valid[-16:],
            "unreadable",
            0,
        ),
        "order_item-branch.avro": (
            uncompressed[:-18] + b"\x08" + uncompressed[-17:],
            "unreadable",
            0,
        ),
        "order_item-schema.avro": (
            uncompressed.replace(b'"long"', b'"lung"'),
            "unreadable",
            0,
        ),
        "order_item-zero.avro": (b"", "unreadable", 0),
        "order-zero.parquet": (b"", "unreadable", 0),
        "product-zero.xlsx": (b"", "unreadable", 0),
        "coupons.json": ("", "unreadable", 0),
        "zero.csv": ("", "empty", 0),
        "zero.txt": ("", "ignored", 0),
    }
    audit_df = audit_files(
        deliver({name: content for name, (content, _, _) in files.items()})
    )
    expected = [
        (name, state, row_count, len(content))
        for name, (content, state, row_count) in files.items()
    ]
    assert_same_rows(
        audit_df.select("file_name", "state", "row_count", "size_bytes"), expected
    )


def test_multi_batch_parquet_file_loads_atomically(packed):
    buffer = BytesIO()
    pq.write_table(
        pa.table({"id": range(300_000)}),
        buffer,
        row_group_size=50_000,
        use_dictionary=False,
    )
    valid = buffer.getvalue()
    page_offset = pq.read_metadata(buffer).row_group(5).column(0).data_page_offset
    files = {
        "order-1.parquet": valid,
        "order-2.parquet": valid[:page_offset] + bytes(40) + valid[page_offset + 40 :],
    }
    file_log = build_file_log(FEEDS["shop_orders"].records(packed(files)))
    assert_same_rows(
        file_log.select("state", "row_count"), [("loaded", 300_000), ("unreadable", 0)]
    )


def test_avro_fields_may_have_any_type_and_differ_only_in_case(read):
    wide_union = [
        *({"type": "fixed", "name": f"f{size}", "size": size} for size in range(1, 70)),
        "long",
    ]
    enum_type = {"type": "enum", "name": "digit", "symbols": ["one"]}
    files = {
        "order_item-1.avro": make_avro_file({"order_id": wide_union}, [[(1,)]]),
        "order_item-2.avro": make_avro_file(
            {"ORDER_ID": "long", "order_id": "long"}, [[(9, 2)]]
        ),
        "order_item-3.avro": make_avro_file(
            {"order_id": "long", "amount": enum_type}, [[(3, "one")]]
        ),
    }
    assert_same_rows(
        read("order_items", files)[0],
        [(order_id, None, None, None, None) for order_id in (1, 2, 3)],
    )


def test_duplicate_key_in_nested_json_does_not_reject_file(read):
    rows, _ = read(
        "login_attempts",
        {"login_attempts_1.json": '[{"id": 1, "device": {"os": 1, "os": 2}}]'},
    )
    assert rows == [(1, None, None, None)]


def test_decoder_bug_is_not_treated_as_file_corruption(table):
    def buggy_decoder(content):
        yield {}["batch"]

    with pytest.raises(PythonException, match="KeyError"):
        decode_files(
            table("binary_files", [("a", NOON, b"")]), buggy_decoder, ["id bigint"]
        ).collect()


def test_avro_records_are_not_broadcast(deliver, capsys):
    files = {"order_item-1.avro": make_avro_file({"order_id": "long"}, [[(1,)] * 1000])}
    records = FEEDS["order_items"].records(deliver(files))
    file_log = build_file_log(records).select("state", "row_count")
    file_log.explain("formatted")
    assert not re.search(
        r"BroadcastExchange\nInput.*record_no", capsys.readouterr().out
    )
    assert collect_rows(file_log) == [("loaded", 1000)]
