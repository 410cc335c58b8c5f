"""Tests that builds differing only in coupons reuse one materialized order line join. All shop data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import make_edge_case_tables, write_shop_tables
from tillhouse.marts import sql
from tillhouse.marts.shared_lines import get_marts_with_shared_join
from tillhouse.plans import queries
from tillhouse.plans.builds import rebuild_after_reload, refresh_marts
from tillhouse.storage.scratch import materialize_by_key
from tillhouse.storage.tables import create_scratch_warehouse
from tillhouse.storage.warehouse import Warehouse

PEN = (1, "pen", Decimal(2), 1, 1)
ORDER = (1, 1, "FINISHED", None)
LINE = (1, 1, 1, 3, None)


def build_best_sellers(warehouse, marts, *upstream_marts):
    for name in (*upstream_marts, "finished_order_value", "best_sellers"):
        marts[name].build(warehouse)
    return warehouse["best_sellers"]


def test_build_and_rebuild_of_both_marts_reuse_materialized_join(
    spark, tmp_path, monkeypatch
):
    input_files, original_draft = [], Warehouse.draft

    def spy_on_draft(self, table, rows, partition_by=None):
        if table in ("finished_order_value", "best_sellers"):
            input_files.append(
                {
                    file
                    for file in rows.inputFiles()
                    if "order_items" in file or "tillhouse-step" in file
                }
            )
        return original_draft(self, table, rows, partition_by)

    monkeypatch.setattr(Warehouse, "draft", spy_on_draft)
    delivery = [
        ("coupons.json", datetime(2025, 1, 1), '[{"id": 1, "discount_percent": 5}]')
    ]
    data_dir = write_shop_tables(
        tmp_path,
        shop_orders=[ORDER],
        order_items=[LINE],
        products=[PEN],
        text_files=delivery,
    )
    queries.rebuild_dependent_marts(spark, data_dir)
    assert input_files == [input_files[0]] * 4 and input_files[0]
    assert not any("order_items" in file for file in input_files[0])


def test_coupon_rebuild_matches_full_build_with_nulls_and_duplicates(
    spark, awkward_dir, table, tmp_path
):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    marts = get_marts_with_shared_join()
    coupons = [(0, 9), (2, 7), (5, 50)]
    refresh_marts(warehouse, "first", marts=marts)
    warehouse.replace("coupons", table("coupons", coupons))
    rebuilt = rebuild_after_reload(warehouse, "coupons", marts)
    reloaded_dir = write_shop_tables(
        tmp_path, **make_edge_case_tables(seed=1) | {"coupons": coupons}
    )
    assert len(rebuilt) == 4
    for name in rebuilt:
        assert_matches_sql(
            warehouse[name], getattr(sql, f"{name.upper()}_SQL"), reloaded_dir
        )


def test_join_is_recomputed_when_lines_products_or_orders_change(shop, table):
    warehouse = shop(shop_orders=[ORDER], order_items=[LINE], products=[PEN])
    marts = get_marts_with_shared_join()
    assert_same_rows(
        build_best_sellers(warehouse, marts, "finished_orders"), [(1, "pen", 3)]
    )
    warehouse.replace("order_items", table("order_items", [LINE] * 2))
    assert_same_rows(build_best_sellers(warehouse, marts), [(1, "pen", 6)])
    warehouse.replace("products", table("products", [PEN] * 2))
    assert_same_rows(build_best_sellers(warehouse, marts), [(1, "pen", 6)] * 2)
    warehouse.replace("shop_orders", table("shop_orders", [(1, 1, "OPEN", None)]))
    assert_same_rows(build_best_sellers(warehouse, marts, "finished_orders"), [])


def test_duplicate_products_do_not_inflate_or_overflow_units(shop):
    warehouse = shop(
        shop_orders=[ORDER] * 2,
        order_items=[
            (1, 1, 1, 2**62 + 1, None),
            (1, 2, 2, None, None),
            (1, 3, 3, -7, None),
            (1, 4, None, 1, None),
        ],
        products=[
            PEN,
            PEN,
            (1, None, None, None, None),
            *[(2, "ink", None, 1, 1), (3, "pad", None, 1, 1)] * 2,
        ],
    )
    expected = [
        (1, None, 2**62 + 1),
        *[(1, "pen", 2**62 + 1), (2, "ink", None), (3, "pad", -7)] * 2,
    ]
    assert_same_rows(
        build_best_sellers(warehouse, get_marts_with_shared_join(), "finished_orders"),
        expected,
    )


@pytest.mark.parametrize("hot_rows", [0, 800])
def test_materialized_rows_are_reshuffled_only_if_a_bucket_is_oversized(
    spark, capsys, hot_rows
):
    df = spark.range(1000).select(
        F.when(F.col("id") >= hot_rows, F.col("id")).alias("key")
    )
    materialized = materialize_by_key(df, "key", small_bucket_rows=500)
    materialized.groupBy("key").count().explain()
    assert ("Exchange" in capsys.readouterr().out) == bool(hot_rows)
    assert_same_rows(materialized, df)


@pytest.mark.parametrize(("initial", "usual"), [(7, 4), (3, 7)])
def test_bucket_count_matches_session_partitions_with_one_file_per_bucket(
    spark, settings, initial, usual
):
    settings({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": initial})
    settings({"spark.sql.shuffle.partitions": usual})
    assert len(materialize_by_key(spark.range(1000), "id").inputFiles()) == 7
