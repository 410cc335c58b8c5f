"""End-to-end CLI tests, from a folder of raw files to marts, reports, exports and a database."""

from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.file_makers import make_avro_file, make_parquet_file
from tests.made_up import stored_rows
from tillhouse.cli import main
from tillhouse.exchange.database import URL_SETTING, get_default_database
from tillhouse.ingest.queries import ingest_orders
from tillhouse.plans.builds import ALL_TABLES
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def delivery_dir(small_dir, tmp_path_factory):
    """Write the small delivery to disk, giving the order files non-default names."""
    folder = tmp_path_factory.mktemp("delivery")
    for name, _, content in stored_rows(small_dir, "text_files") + stored_rows(
        small_dir, "binary_files"
    ):
        raw_bytes = content.encode() if isinstance(content, str) else content
        Path(folder, name.replace("order-", "sale-")).write_bytes(raw_bytes)
    return str(folder)


@pytest.fixture(scope="module")
def built(spark, delivery_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    main(
        [
            "build",
            "--delivery",
            delivery_dir,
            "--warehouse",
            root,
            "--files",
            "shop_orders",
            "sale-*.parquet",
        ]
    )
    return Warehouse(spark, root)


def run(warehouse, *args):
    main([*args, "--warehouse", warehouse.root])


def test_build_writes_every_table(spark, small_dir, built):
    assert all(not built[table].isEmpty() for table in ALL_TABLES)
    assert_same_rows(built["shop_orders"], ingest_orders(spark, small_dir))


def test_single_job_build_and_reload_rewrite_only_affected_tables(built, delivery_dir):
    run(built, "build", "--only", "finished_orders", "--delivery", delivery_dir)
    run(built, "reload", "suppliers", "--delivery", delivery_dir)
    rewritten_tables = [table for table in ALL_TABLES if built.superseded(table)]
    assert rewritten_tables == ["suppliers", "finished_orders", "best_suppliers"]


def test_query_sql_and_audit(built, delivery_dir, capsys):
    run(built, "query", "order_status_by_month")
    run(built, "audit", "--delivery", delivery_dir)
    run(
        built,
        "sql",
        "SELECT concat('orders: ', sum(order_count)) FROM order_status_by_month",
    )
    assert f"orders: {built['shop_orders'].count()}" in capsys.readouterr().out
    assert (
        built["file_load_audit"].filter("file_name LIKE 'sale-%'").first().state
        == "ignored"
    )


def test_export_and_publish(spark, built, tmp_path, settings, capsys):
    run(built, "export", "best_sellers", str(tmp_path))
    assert list(Path(capsys.readouterr().out.strip()).glob("*.csv"))
    database = get_default_database(spark)
    settings({URL_SETTING: database.url})
    run(built, "publish", "best_sellers")
    assert_same_rows(database.read("best_sellers", "product_id"), built["best_sellers"])
    run(
        built,
        "fetch",
        "fetched",
        "SELECT * FROM best_sellers",
        "--split-by",
        "product_id",
    )
    assert_same_rows(built["fetched"], built["best_sellers"])


def test_refresh_update_and_stream_on_stored_tables(
    spark, small_dir, warehouse, tmp_path
):
    update_log_dir = str(tmp_path / "log")
    spark.read.parquet(f"{small_dir}/order_updates.parquet").write.parquet(
        update_log_dir
    )
    run(warehouse, "refresh", "monday", "--data", small_dir)
    run(warehouse, "update", update_log_dir, "--data", small_dir)
    run(warehouse, "stream", "live_orders", update_log_dir)
    updated_orders = warehouse["shop_orders"].select("id", "last_update_id").dropna()
    assert_same_rows(
        warehouse["live_orders"].select("order_id", "update_id"), updated_orders
    )


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "best_sellers: Units sold per product" in capsys.readouterr().out


def test_build_finds_single_files_by_default_and_can_keep_extra_columns(
    warehouse, tmp_path, caplog
):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "order.parquet").write_bytes(
        make_parquet_file(
            id=[1, 2], status=["FINISHED", "OPEN"], channel=["web", "app"]
        )
    )
    (folder / "order_item.avro").write_bytes(
        make_avro_file({"order_id": "long"}, [[(1,)]])
    )
    # Stub a legacy Excel workbook with just its magic bytes.
    (folder / "product.xls").write_bytes(b"\xd0\xcf\x11\xe0")
    run(warehouse, "build", "--delivery", str(folder), "--all-columns")

    assert_same_rows(warehouse["finished_orders"].select("id", "channel"), [(1, "web")])
    assert_same_rows(warehouse["order_items"].select("order_id"), [(1,)])
    assert (
        "product.xls gives no rows" in caplog.text
        and "no delivered file is named *.csv" in caplog.text
    )
    with pytest.raises(SystemExit, match="left as it was"):
        run(warehouse, "reload", "products", "--delivery", str(folder))
