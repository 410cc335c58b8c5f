"""Tests that the task count scales with table size while the data per task stays bounded."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.made_up import write_shop_tables
from tillhouse.cli import discover_queries
from tillhouse.storage.tables import Tables

N_ORDER_LINES = 2_000_000
QUERIES = [
    "revenue_by_buyer_standing",
    "product_return_rates",
    "daily_revenue",
    "sales_by_zip_and_gender",
    "approx_order_value_quantiles",
    "buyers_without_login",
    "coupon_effectiveness",
    "customer_rfm",
    "customer_segments",
    "best_persons",
    "finished_order_value",
    "row_apply",
    "group_first",
]


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write a shop dataset with over 48 MB of order lines, using random IDs so that the data does not compress."""
    data_dir = write_shop_tables(tmp_path_factory.mktemp("bulky"))
    rng = np.random.default_rng(1)
    ids = {
        name: rng.integers(0, 2**63, N_ORDER_LINES)
        for name in ("order_id", "product_id", "coupon_id")
    }
    lines = pa.table(
        ids
        | {
            "line_no": np.ones(N_ORDER_LINES, np.int32),
            "amount": np.ones(N_ORDER_LINES, np.int64),
        }
    )
    pq.write_table(
        lines,
        Path(data_dir, "order_items.parquet"),
        row_group_size=20_000,
        use_dictionary=False,
    )
    return data_dir


def test_large_table_is_split_into_small_partitions(spark, bulky_dir):
    lines = Tables(spark.newSession(), bulky_dir)["order_items"]
    for df in (lines, lines.distinct()):
        partition_sizes = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] < N_ORDER_LINES / 5


def test_user_partition_settings_are_preserved(spark, bulky_dir):
    session = spark.newSession()
    conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "99",
    }
    for name, value in conf.items():
        session.conf.set(name, value)
    assert Tables(session, bulky_dir)["order_items"].count() == N_ORDER_LINES
    assert {name: session.conf.get(name) for name in conf} == conf


@pytest.mark.parametrize("query", QUERIES)
def test_query_scales_scan_and_shuffle_partitions_with_input_size(
    spark, bulky_dir, capsys, query
):
    session = spark.newSession()
    discover_queries()[query](session, bulky_dir)
    lines = session.read.parquet(f"{bulky_dir}/order_items.parquet")
    lines.groupBy("order_id").count().explain()
    assert (
        int(
            re.search(r"hashpartitioning\(order_id\S+ (\d+)", capsys.readouterr().out)[
                1
            ]
        )
        > 20
    )
    assert lines.rdd.getNumPartitions() >= 6
