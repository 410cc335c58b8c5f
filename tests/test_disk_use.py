"""Tests that building the marts keeps shuffle writes and output tables small."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_edge_case_tables
from tillhouse.marts.order_value import finished_order_value
from tillhouse.marts.products import best_sellers
from tillhouse.operators import partitions
from tillhouse.operators.joins import semi_join


def measure_shuffle_bytes(df, key):
    """Execute ``df`` and return the total shuffle bytes written by exchanges partitioned on ``key``."""

    def sum_shuffle_bytes(node):
        child_bytes = sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )
        if (
            node.nodeName() == "Exchange"
            and key in node.outputPartitioning().toString()
        ):
            return child_bytes + node.metrics().apply("shuffleBytesWritten").value()
        return child_bytes

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def get_compression_codecs(warehouse, table_name):
    files = Path(warehouse.root, table_name).rglob("*.parquet")
    return {pq.read_metadata(file).row_group(0).column(0).compression for file in files}


def test_product_join_shuffles_fewer_bytes_than_plain_repartition(table, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rng = random.Random(1)
    coupon_ids = [None] * 12 + [1, 2, 3, 4]
    rows = [
        (
            order_id,
            line_no,
            rng.randrange(100_000),
            rng.randint(1, 5),
            rng.choice(coupon_ids),
        )
        for order_id in range(10_000)
        for line_no in range(rng.randint(1, 8))
    ]
    order_items = table("order_items", rows)
    orders = table("shop_orders", [(1, 1, "FINISHED", None)])
    products = table("products", [(1, "pen", Decimal(1), 1, 1)])
    order_values = finished_order_value(
        order_items, orders, products, table("coupons", [(1, 5)])
    )
    baseline_bytes = measure_shuffle_bytes(
        order_items.repartition("product_id"), "product_id"
    )
    assert 0 < measure_shuffle_bytes(order_values, "product_id") < 0.8 * baseline_bytes


def test_ineligible_coupons_do_not_increase_shuffle_size(table, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    orders = table("shop_orders", [(1, 1, "FINISHED", None)])
    products = table("products", [(1, "pen", Decimal(1), 1, 1)])

    def measure_shuffles(coupon_ids):
        rng = random.Random(1)
        order_items = table(
            "order_items",
            [(order_id, 1, 1, 1, rng.choice(coupon_ids)) for order_id in range(5000)],
        )
        order_values = finished_order_value(
            order_items, orders, products, table("coupons", [(1, 5)])
        )
        return [
            measure_shuffle_bytes(order_values, key)
            for key in ("product_id", "order_id")
        ]

    assert measure_shuffles([None, *range(11, 500)]) == measure_shuffles([None])


@pytest.mark.parametrize(
    ("honoured", "discount", "final"), [((1, 10), 1.0, 39.0), ((0, 1), 6.0, 44.0)]
)
def test_null_and_ineligible_coupons_give_no_discount(table, honoured, discount, final):
    order_values = finished_order_value(
        table(
            "order_items",
            [(1, None, 1, 1, coupon_id) for coupon_id in (None, -1, 0, 1, 2)],
        ),
        table("shop_orders", [(1, 1, "FINISHED", None)]),
        table("products", [(1, None, Decimal(10), 1, 1)]),
        table("coupons", [(-1, 100), (0, 50), (1, 10)]),
        honoured,
    )
    assert_same_rows(order_values, [(1, None, 50.0, discount, final)])


def test_best_sellers_shuffles_order_values_once(spark, table, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    products, order_items = (
        table(name, make_edge_case_tables(seed=1)[name])
        for name in ("products", "order_items")
    )
    best_sellers(products, order_items, spark.range(50).toDF("order_id")).explain()
    # One exchange for the order items and one for the orders.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(order_id") == 2


def test_semi_join_with_unique_hint_tolerates_duplicate_keys(table):
    items = table("order_items", make_edge_case_tables(seed=1)["order_items"])
    orders = table(
        "shop_orders", make_edge_case_tables(seed=1)["shop_orders"]
    ).withColumnRenamed("id", "order_id")
    assert_same_rows(
        semi_join(items, orders, "order_id", unique=True),
        semi_join(items, orders, "order_id"),
    )


def test_cluster_within_partitions_preserves_nulls_and_duplicates(table):
    rows = make_edge_case_tables(seed=1)["order_items"]
    assert_same_rows(
        partitions.cluster_within_partitions(
            table("order_items", rows), "line_no", "amount", "coupon_id"
        ),
        rows,
    )


def test_tables_use_zstd_unless_codec_is_configured(spark, warehouse, settings):
    warehouse.replace("usual", spark.range(100))
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    warehouse.replace("chosen", spark.range(100))
    assert (
        get_compression_codecs(warehouse, "usual"),
        get_compression_codecs(warehouse, "chosen"),
    ) == ({"ZSTD"}, {"SNAPPY"})
