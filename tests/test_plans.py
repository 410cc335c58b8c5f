"""Tests for multi-table pipelines: dependency order, retries, restarts and rebuilds."""

from datetime import datetime
from io import BytesIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.file_makers import make_avro_file, make_parquet_file
from tests.made_up import stored_rows, write_shop_tables
from tests.plain_readers import get_table_rows
from tillhouse.ingest.feeds import FEEDS
from tillhouse.marts.catalog import MARTS, get_required_marts, get_downstream_marts
from tillhouse.plans import queries
from tillhouse.plans.builds import build_mart, refresh_marts
from tillhouse.plans.drill import refresh_until_crash
from tillhouse.plans.jobs import Job, JobsFailedError, run_jobs
from tillhouse.plans.sql import MARTS_REFRESH_RESTART_SQL
from tillhouse.storage.tables import Tables
from tillhouse.storage.warehouse import Warehouse


def compute_expected_mart_metrics(data_dir, tables):
    """Return each mart's name, row count and control total by running the reference SQL on the source rows."""
    metrics = run_duckdb_query(
        MARTS_REFRESH_RESTART_SQL, write_shop_tables(data_dir, **tables)
    )
    return [(name, row_count, measure) for name, _, row_count, measure in metrics]


def job(calls, name, *inputs, failures=0):
    def run():
        calls.append(name)
        if calls.count(name) <= failures:
            raise OSError(f"{name} broke")

    return Job(name, inputs, run)


def test_jobs_run_in_dependency_order_and_retry_once(spark):
    calls = []
    run_jobs(
        spark,
        [
            job(calls, "c", "b", "a"),
            job(calls, "b", "a", failures=1),
            job(calls, "a", "stored"),
        ],
    )
    assert calls == ["a", "b", "b", "c"]


def test_job_failure_skips_only_downstream_jobs(spark):
    calls = []
    with pytest.raises(JobsFailedError) as exc_info:
        run_jobs(
            spark,
            [
                job(calls, "a", failures=2),
                job(calls, "b", "a"),
                job(calls, "c", "b"),
                job(calls, "d"),
            ],
        )
    assert (list(exc_info.value.failed), exc_info.value.skipped, sorted(calls)) == (
        ["a"],
        ["b", "c"],
        ["a", "a", "d"],
    )


def test_run_jobs_rejects_circular_dependencies(spark):
    with pytest.raises(ValueError, match="wait for each other"):
        run_jobs(spark, [job([], "a", "b"), job([], "b", "a")])


def test_build_mart_rejects_unknown_table(warehouse):
    with pytest.raises(ValueError, match="worst_sellers"):
        build_mart(warehouse, "worst_sellers")


def test_lineage():
    assert [mart.name for mart in get_downstream_marts("customers")] == [
        "customer_login_count",
        "best_customers",
    ]
    assert [mart.name for mart in get_downstream_marts("suppliers")] == [
        "best_suppliers"
    ]
    required_marts = [
        "finished_orders",
        "finished_order_value",
        "best_sellers",
        "best_suppliers",
    ]
    assert [
        mart.name for mart in get_required_marts("best_suppliers")
    ] == required_marts


def test_builds_full_warehouse_from_delivered_files(
    spark, medium_dir, delivered, tmp_path
):
    sources = {table: get_table_rows(delivered, table) for table in FEEDS}
    expected = [
        (table, len(rows), None) for table, rows in sources.items()
    ] + compute_expected_mart_metrics(tmp_path, sources)
    assert_same_rows(queries.warehouse_build(spark, medium_dir), expected)


def test_rebuild_after_coupon_reload_matches_full_build(
    spark, medium_dir, delivered, tmp_path
):
    sources = {table: stored_rows(medium_dir, table) for table in FEEDS} | {
        "coupons": get_table_rows(delivered, "coupons")
    }
    unaffected = ("finished_orders", "successful_logins", "customer_login_count")
    expected = [
        (name, name not in unaffected, *metrics)
        for name, *metrics in compute_expected_mart_metrics(tmp_path, sources)
    ]
    assert_same_rows(queries.rebuild_dependent_marts(spark, medium_dir), expected)


def test_resumed_refresh_writes_only_missing_marts(spark, small_dir, tmp_path):
    def open_warehouse():
        return Warehouse(spark, str(tmp_path), Tables(spark, small_dir))

    def count_versions():
        return [len(list(Path(tmp_path, name).glob("v*"))) for name in MARTS]

    refresh_until_crash(open_warehouse(), "monday", stop_at="customer_login_count")
    assert count_versions() == [1, 1, 1, 1, 0, 0, 0]
    assert "customer_login_count" not in open_warehouse()
    for _ in range(2):
        refresh_marts(open_warehouse(), "monday")
        assert count_versions() == [1, 1, 1, 2, 1, 1, 1]
    refresh_until_crash(open_warehouse(), "tuesday", stop_at="finished_order_value")
    assert count_versions() == [2, 2, 1, 2, 1, 1, 1]
    assert open_warehouse().notes("finished_order_value")["refresh_id"] == "monday"


def test_guarded_reload_preserves_tables_with_missing_or_corrupt_feeds(
    spark, tmp_path, caplog
):
    # All input files, including the corrupt ones, are synthetic.
    noon = datetime(2025, 1, 1, 12)
    avro_bytes = make_avro_file({"order_id": "long"}, [[(1,)]])
    binary_files = {
        "order.parquet": make_parquet_file(id=[1, 2]),
        "order_item.avro": avro_bytes,
        "order_item-2.avro": avro_bytes[:-1],
        "supplier.xls": b"\xd0\xcf\x11\xe0",
    }
    data_dir = write_shop_tables(
        tmp_path,
        binary_files=[(name, noon, content) for name, content in binary_files.items()],
        text_files=[("a.csv", noon, "id\n")],
        **{table: [(None,) * len(feed.schema)] * 3 for table, feed in FEEDS.items()},
    )
    expected = {table: (0, 0, 0, 3, "no_files", 3) for table in FEEDS} | {
        "customers": (1, 0, 0, 3, "replaced", 0),
        "shop_orders": (1, 0, 2, 3, "replaced", 2),
        "order_items": (2, 1, 1, 3, "unreadable", 3),
        "suppliers": (1, 1, 0, 3, "unreadable", 3),
    }
    assert_same_rows(
        queries.guarded_reload(spark, data_dir),
        [(table, *row) for table, row in expected.items()],
    )
    assert all(
        substring in caplog.text
        for substring in ("order_item-2.avro", "supplier.xls", "named coupons.json")
    )


def test_undeclared_columns_propagate_to_filter_marts(spark, medium_dir):
    expected = []
    for name, _, content in stored_rows(medium_dir, "binary_files"):
        if name.endswith(".parquet") and content.endswith(b"PAR1"):
            for order in pq.read_table(BytesIO(content)).to_pylist():
                tables = ("shop_orders", "finished_orders")[
                    : 1 + (order["status"] == "FINISHED")
                ]
                extra = [
                    cell
                    for cell in order.items()
                    if cell[0] not in FEEDS["shop_orders"].schema.names
                ]
                expected += [
                    (table, order["id"], *cell)
                    for table in tables
                    for cell in extra
                    if cell[1] is not None
                ]
    cells = queries.ingest_all_columns(spark, medium_dir).filter(
        "table_name like '%_orders'"
    )
    assert expected
    assert_same_rows(
        cells.select("table_name", "row_id", "column_name", "string_value"), expected
    )
