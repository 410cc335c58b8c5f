"""Tests for erasing customers from a warehouse. All customer data is synthetic."""

import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import write_shop_tables
from tillhouse.plans import queries
from tillhouse.plans.builds import refresh_marts
from tillhouse.plans.erasure import erase_customers
from tillhouse.storage.batches import KeyedTable
from tillhouse.storage.warehouse import Warehouse

ANA, BO = 7001, 7002


@pytest.fixture
def ids(spark):
    return spark.createDataFrame([(ANA,), (ANA,), (None,), (1,)], "anything long")


def find_files_with_customer(root, customer_id):
    tables = {
        file: pq.ParquetFile(file).read().to_pydict()
        for file in Path(root).rglob("*.parquet")
    }
    return [
        file
        for file, columns in tables.items()
        if any(customer_id in values for values in columns.values())
    ]


def test_erasure_removes_customer_from_all_files_and_is_idempotent(shop, ids):
    warehouse = shop(
        customers=[
            (ANA, "Ana", None, None, None, None),
            (BO, "Bo", None, None, None, None),
            (None,) * 6,
        ],
        login_attempts=[
            (1, ANA, True, None),
            (2, ANA, True, None),
            (3, BO, True, None),
        ],
        shop_orders=[(1, ANA, "FINISHED", None), (2, BO, "FINISHED", None)],
        order_items=[(1, 1, 1, 2, None), (2, 1, 1, 3, None)],
        products=[(1, "pen", Decimal(10), None, None)],
    )
    for refresh_id in ("monday", "tuesday"):
        refresh_marts(warehouse, refresh_id)
    live_counts = KeyedTable(warehouse, "live_login_counts", ("customer_id",))
    live_counts.upsert(
        warehouse["customer_login_count"].select("customer_id", "login_count"), 0
    )
    best_sellers_version = warehouse.current("best_sellers")

    result = erase_customers(warehouse, ids)
    assert (result.erased_rows["login_attempts"], result.left_to_remove) == (2, [])
    assert not find_files_with_customer(
        warehouse.root, ANA
    ) and find_files_with_customer(warehouse.root, BO)
    assert_same_rows(
        warehouse["finished_orders"].select("id", "customer_id"), [(1, None), (2, BO)]
    )
    assert_same_rows(
        warehouse["best_customers"].select("customer_id", "rank"), [(BO, 1)]
    )
    assert_same_rows(warehouse["customers"].select("id"), [(BO,), (None,)])
    assert_same_rows(live_counts.read(), [(BO, 1)])
    assert (
        warehouse.current("best_sellers") == best_sellers_version
        and live_counts.last_batch_id() == 0
    )

    versions = [warehouse.current(table_name) for table_name in warehouse.names()]
    assert erase_customers(warehouse, ids) == ({}, [])
    assert [
        warehouse.current(table_name) for table_name in warehouse.names()
    ] == versions


def test_directories_from_previous_run_are_reported_but_not_deleted(
    spark, warehouse, table, ids, tmp_path
):
    warehouse.replace(
        "customers", table("customers", [(ANA, "Ana", None, None, None, None)])
    )
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "inherited"))
    )
    (stale_dir,) = erase_customers(warehouse_copy, ids).left_to_remove
    assert warehouse_copy["customers"].isEmpty()
    assert {
        str(file.parent) for file in find_files_with_customer(warehouse_copy.root, ANA)
    } == {stale_dir}


def test_report_reuses_verification_counts_without_rescanning_tables(
    spark, tmp_path, capsys
):
    data_dir = write_shop_tables(
        tmp_path,
        customers=[
            (ANA, "Ana", None, None, None, None),
            (BO, "Bo", None, None, None, None),
            (None,) * 6,
        ]
        * 2,
        login_attempts=[
            (1, ANA, True, None),
            (2, BO, True, datetime(2025, 1, 1)),
            (3, None, True, None),
        ]
        * 2,
        shop_orders=[
            (1, ANA, "FINISHED", None),
            (2, None, "FINISHED", None),
            (3, BO, "OPEN", None),
        ],
        order_items=[(1, 1, 1, 2, None)],
        products=[(1, "pen", Decimal(10), None, None)],
    )
    report = queries.erase_customers(spark, data_dir)
    expected_from_verification = [
        ("customers", 2, 4, 1, None),
        ("login_attempts", 2, 4, 1, None),
        ("successful_logins", 2, 4, 1, None),
        ("shop_orders", 1, 3, 1, None),
        ("finished_orders", 1, 2, 0, None),
    ]
    expected_from_scans = [
        *(
            (name, 0, 0, 0, None)
            for name in ("order_updates", "product_categories", "suppliers", "coupons")
        ),
        ("order_items", 0, 1, 0, None),
        ("products", 0, 1, 0, None),
        ("finished_order_value", 0, 1, 0, 20.0),
        ("customer_login_count", 2, 2, 1, 4.0),
        ("best_customers", 4, 4, 1, 0.0),
        ("best_sellers", 0, 1, 0, 2.0),
        ("best_suppliers", 0, 0, 0, 0.0),
    ]
    report.explain()
    assert_same_rows(report, expected_from_verification + expected_from_scans)
    assert capsys.readouterr().out.count("FileScan") == len(expected_from_scans)


def test_verification_fails_if_erased_id_remains_in_table(
    warehouse, table, ids, monkeypatch
):
    warehouse.replace(
        "customers", table("customers", [(ANA, "Ana", None, None, None, None)] * 2)
    )
    monkeypatch.setattr(warehouse, "rewrite", lambda name, transform: None)
    with pytest.raises(RuntimeError, match="'customers': 2"):
        erase_customers(warehouse, ids)
