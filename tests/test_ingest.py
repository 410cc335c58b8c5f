"""Tests for ingesting the delivered files, comparing the loaders against reference readers."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows
from tests.file_makers import make_avro_file, make_parquet_file, workbook
from tests.plain_readers import get_table_rows
from tillhouse.ingest import queries
from tillhouse.ingest.feeds import FEEDS, build_delivery_feeds
from tillhouse.ingest.loading import load
from tillhouse.ingest.rejections import QUARANTINE_TABLE, quarantine_rejected_values
from tillhouse.ingest.undeclared import unpivot_undeclared_columns
from tillhouse.schemas import SCHEMAS
from tillhouse.sources.csv_files import parse_csv_cells, read_csv
from tillhouse.sources.delivery import packed_delivery
from tillhouse.sources.inference import infer_schema, infer_types, with_inferred_types
from tillhouse.sources.json_files import json_cells, read_json
from tillhouse.sources.records import select_data_rows

LOADERS = {
    "customers": queries.ingest_customers,
    "login_attempts": queries.ingest_login_attempts,
    "coupons": queries.ingest_coupons,
    "shop_orders": queries.ingest_orders,
    "order_items": queries.ingest_order_items,
    "products": queries.ingest_products,
    "product_categories": queries.ingest_product_categories,
    "suppliers": queries.ingest_suppliers,
}


@pytest.fixture
def files(table):
    return lambda *contents: table(
        "text_files",
        [(str(i), datetime(2025, 1, 1), c) for i, c in enumerate(contents)],
    )


@pytest.mark.parametrize("target", LOADERS)
def test_loader_returns_delivered_rows(spark, medium_dir, delivered, target):
    loaded = LOADERS[target](spark, medium_dir)
    assert loaded.schema == SCHEMAS[target]
    assert_same_rows(loaded, get_table_rows(delivered, target))


def test_load_is_idempotent_for_rows_and_file_report(
    spark, medium_dir, delivered, warehouse, caplog
):
    for _ in range(2):
        load(FEEDS["shop_orders"], packed_delivery(spark, medium_dir), warehouse)
    (corrupt_file,) = (
        file.name
        for file in delivered
        if file.table == "shop_orders" and file.rows is None
    )
    assert_same_rows(warehouse["shop_orders"], get_table_rows(delivered, "shop_orders"))
    assert_same_rows(
        warehouse["shop_orders_files"]
        .filter("state = 'unreadable'")
        .select("file_name"),
        [(corrupt_file,)],
    )
    assert corrupt_file in caplog.text


def test_audit_accounts_for_every_file(spark, medium_dir, delivered):
    def get_load_state(file):
        if file.table is None:
            return "ignored"
        return "unreadable" if file.rows is None else "loaded" if file.rows else "empty"

    expected = [
        (f.source, f.name, f.table, get_load_state(f), len(f.rows or ()), f.size)
        for f in delivered
    ]
    assert {row[3] for row in expected} == {"ignored", "unreadable", "empty", "loaded"}
    assert_same_rows(queries.file_load_audit(spark, medium_dir), expected)


def test_infers_types_of_delivered_columns(spark, medium_dir, delivered):
    inferred = {
        (row.source, row.column_name): row[2:]
        for row in queries.coerce_types(spark, medium_dir).collect()
    }
    address_count = sum(
        row[4] is not None for row in get_table_rows(delivered, "customers")
    )
    attempt_id_count = sum(
        row[0] is not None for row in get_table_rows(delivered, "login_attempts")
    )
    assert inferred["csv", "address"] == ("string", address_count)
    assert inferred["json", "id"] == ("bigint", attempt_id_count)
    assert [
        inferred["csv", name][0] for name in ("points", "credit", "newsletter")
    ] == ["bigint", "double", "boolean"]
    assert [
        inferred["json", name][0] for name in ("attempted_at", "login_successful")
    ] == ["timestamp", "string"]


def test_load_with_inferred_schema_preserves_undeclared_columns(
    spark, medium_dir, delivered
):
    loaded = queries.ingest_customers_inferred(spark, medium_dir)
    assert {
        ("points", "bigint"),
        ("credit", "double"),
        ("newsletter", "boolean"),
    } <= set(loaded.dtypes)
    assert not loaded.dropna(subset=["points", "credit", "newsletter"]).isEmpty()
    details = loaded.select("first_name", "last_name", "gender", "address")
    assert_same_rows(
        details, [row[1:5] for row in get_table_rows(delivered, "customers")]
    )


def test_csv_type_inference_scans_all_values_in_all_files(files):
    contents = [
        ",whole,real,flag,mixed,made_at,absent\n0,7.0,1,TRUE,1,5\n1,007,NA,false,true",
        "real\n.5\n",
        "unused\n",
    ]
    assert_same_rows(
        infer_types(parse_csv_cells(files(*contents))),
        [
            ("whole", "bigint", 2),
            ("real", "double", 2),
            ("flag", "boolean", 2),
            ("mixed", "string", 2),
            ("made_at", "bigint", 1),
            ("absent", "string", 0),
        ],
    )


def test_json_type_inference_detects_timestamps_by_column_name(files):
    contents = [
        '{"id": {"0": "7", "1": null}, "made_at": {"0": "soon"}, "hollow": {}, "": {"0": 1}}',
        '[{"id": 8.0, "flag": true, "date": null, "Date": 1, "note": "NA"}, {"flag": "False"}, {}]',
        '{"unused": {}}',
        '[{"broken": 1}, null]',
    ]
    assert_same_rows(
        infer_types(json_cells(files(*contents)), times_by_name=True),
        [
            ("id", "bigint", 2),
            ("made_at", "timestamp", 1),
            ("hollow", "string", 0),
            ("flag", "boolean", 2),
            ("date", "timestamp", 0),
            ("Date", "bigint", 1),
            ("note", "string", 1),
        ],
    )


def test_inferred_schema_loads_all_columns(files):
    csv_files = files("id,credit\n1,0.5\n", "vip,id,e.mail\nTrue,2.0,x\n")
    schema = infer_schema(with_inferred_types(parse_csv_cells(csv_files)))
    assert (
        schema.simpleString()
        == "struct<credit:double,e.mail:string,id:bigint,vip:boolean>"
    )
    assert_same_rows(
        select_data_rows(read_csv(csv_files, schema)),
        [(0.5, None, 1, None), (None, "x", 2, True)],
    )


def test_inference_allows_internal_column_names_and_preserves_leading_zeros(
    shop, spark, tmp_path
):
    contents = [
        "id,modified_at,problem,zip\n1,noon,2,00101\n",
        "ID,_file,is_record,values,zip\n3,4,5,6,20202\n",
    ]
    shop(
        text_files=[
            (f"{i}.csv", datetime(2025, 1, 1), content)
            for i, content in enumerate(contents)
        ]
    )
    loaded = queries.ingest_customers_inferred(spark, str(tmp_path))
    assert loaded.columns == [
        "_file",
        "id",
        "ID_2",
        "is_record",
        "modified_at",
        "problem",
        "values",
        "zip",
    ]
    assert_same_rows(
        loaded,
        [
            (None, 1, None, None, "noon", 2, None, "00101"),
            (4, None, 3, 5, None, None, 6, "20202"),
        ],
    )


def test_schema_inference_has_no_column_limit(files):
    content = ",".join(f"c{i}" for i in range(2500)) + "\n1\n"
    assert (
        len(infer_schema(with_inferred_types(parse_csv_cells(files(content))))) == 2500
    )


def test_inferred_json_schema_preserves_strings_and_timestamps(files):
    json_files = files(
        '{"note": {"0": "\\"a\\"\\n", "1": null}, "made_at": {"1": 0}}',
        '[{"note": 7, "rate": 0.5}]',
    )
    schema = infer_schema(
        with_inferred_types(json_cells(json_files), times_by_name=True)
    )
    assert_same_rows(
        select_data_rows(read_json(json_files, schema)),
        [(None, '"a"\n', None), (datetime(1970, 1, 1), None, None), (None, "7", 0.5)],
    )


# Per table: synthetic files with undeclared columns, and the expected (row key, column, value) of each cell.
UNDECLARED_COLUMN_CASES = {
    "customers": (
        {
            "1.csv": "id,ID,code,a.`b`\n1,9,007,NA\n",
            "2.csv": "code,id,a.`b`\n8,2,0.5\n",
        },
        [(1, "ID", 9), (1, "code", "007"), (2, "code", "8"), (2, "a.`b`", 0.5)],
    ),
    "login_attempts": (
        {
            "login_attempts_1.json": '[{"id": 1, "vpn": "True", "seen_at": 0}, {"id": 2, "vpn": false, "note": ""}]'
        },
        [
            (1, "vpn", True),
            (1, "seen_at", datetime(1970, 1, 1)),
            (2, "vpn", False),
            (2, "note", ""),
        ],
    ),
    "shop_orders": (
        {
            "order-1.parquet": make_parquet_file(
                id=[1], weight=[2], mixed=[3], due=[date(2025, 1, 2)], note=["NA"]
            ),
            "order-2.parquet": make_parquet_file(
                id=[2, 3], weight=[0.5, float("nan")], mixed=["x", None]
            ),
        },
        [
            (1, "weight", 2.0),
            (1, "mixed", "3"),
            (1, "due", "2025-01-02"),
            (1, "note", "NA"),
        ]
        + [(2, "weight", 0.5), (2, "mixed", "x")],
    ),
    "order_items": (
        {
            "order_item-1.avro": make_avro_file(
                {"order_id": "long", "gift": "boolean", "bin": "int"}, [[(1, True, 4)]]
            ),
            "order_item-2.avro": make_avro_file(
                {"tags": {"type": "array", "items": "long"}}, [[([5, 6],)]]
            ),
        },
        [(1, "gift", True), (1, "bin", 4), (None, "tags", "[5,6]")],
    ),
    "products": (
        {"product-1.xlsx": workbook([["id", "stock", None], [1, 7.0, 8], [2, "n/a"]])},
        [(1, "stock", 7)],
    ),
}


@pytest.mark.parametrize("target", UNDECLARED_COLUMN_CASES)
def test_undeclared_columns_are_loaded_with_inferred_types(packed, warehouse, target):
    contents, expected = UNDECLARED_COLUMN_CASES[target]
    load(build_delivery_feeds(all_columns=True)[target], packed(contents), warehouse)
    value_types = (int, float, bool, datetime, str)
    assert_same_rows(
        unpivot_undeclared_columns(warehouse[target], SCHEMAS[target].names[0]),
        [
            (key, column, *(value if type(value) is t else None for t in value_types))
            for key, column, value in expected
        ],
    )


def test_quarantine_distinguishes_rejected_from_missing_values(packed, warehouse):
    contents = {
        "1.csv": "id\n1\npending\nNA\npending\n",
        "2.csv": "id\n 1.5\n",
        "login_attempts_1.json": '[{"id": "NA"}, {"id": 0.5}, {"id": null}, {}]',
        "login_attempts_2.json": '[{"id": "cut off"}',
        "order-1.parquet": make_parquet_file(id=[1.0, 2.5, float("nan")]),
        "order_item-1.avro": make_avro_file(
            {"line_no": "long", "amount": "string"}, [[(2**40, "")]]
        ),
        "product-1.xlsx": workbook([["price"], ["on request"], [1e11], ["N/A"], [2]]),
    }
    rejection_report = quarantine_rejected_values(packed(contents), warehouse)
    assert_same_rows(
        rejection_report.filter("rejected_count > 0"),
        [
            ("customers", "id", 1, 1, 3, 2, " 1.5"),
            ("login_attempts", "id", 0, 2, 2, 1, "NA"),
            ("shop_orders", "id", 1, 1, 1, 1, None),
            ("order_items", "line_no", 0, 0, 1, 1, None),
            ("order_items", "amount", 0, 0, 1, 1, ""),
            ("products", "price", 1, 1, 2, 1, "on request"),
        ],
    )
    assert_same_rows(
        warehouse[QUARANTINE_TABLE]
        .filter("table_name in ('customers', 'shop_orders')")
        .select("file_name", "value"),
        [
            ("1.csv", "pending"),
            ("1.csv", "pending"),
            ("2.csv", " 1.5"),
            ("order-1.parquet", "2.5"),
        ],
    )


def test_value_counts_reconcile_with_delivered_rows(spark, medium_dir, delivered):
    for row in queries.rejected_values(spark, medium_dir).collect():
        column_index = SCHEMAS[row.table_name].names.index(row.column_name)
        values = [
            record[column_index] for record in get_table_rows(delivered, row.table_name)
        ]
        assert row.loaded_count == len(values) - values.count(None)
        assert row.missing_count + row.rejected_count == values.count(None)
