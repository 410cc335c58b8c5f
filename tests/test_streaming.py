"""Tests that streaming jobs neither lose nor duplicate records when interrupted mid-batch."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.spoiling import only_readable
from tillhouse.marts.sql import CUSTOMER_LOGIN_COUNT_SQL
from tillhouse.storage.batches import KeyedTable, append_batch, newest
from tillhouse.storage.ranges import RANGE_WIDTH_CONF
from tillhouse.storage.tables import create_scratch_warehouse
from tillhouse.streaming import queries, sql
from tillhouse.streaming.landing import read_table_stream
from tillhouse.streaming.logins import (
    CustomerLoginCount,
    LoginFileLoader,
    SuccessfulLogins,
)
from tillhouse.streaming.orders import BestSellerLeaderboard, FinishedOrderValue


def run_available_now(job, source_dir):
    stream = read_table_stream(job.warehouse.spark, str(source_dir), job.inputs[0])
    job.writer(stream).trigger(availableNow=True).start().awaitTermination()


def test_streamed_logins_match_delivered_files(spark, medium_dir, delivered):
    expected = [
        (*row, file.name)
        for file in delivered
        if file.table == "login_attempts"
        for row in file.rows or ()
    ]
    assert_same_rows(queries.stream_ingest_login_files(spark, medium_dir), expected)


def test_raw_files_are_loaded_exactly_once_regardless_of_age(
    warehouse, tmp_path, caplog
):
    job = LoginFileLoader(warehouse)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "login_attempts_1.json").write_text('[{"id": 1}]')
    (landing_dir / "notes.json").write_text('[{"id": 9}]')
    run_available_now(job, landing_dir)
    # Simulate a truncated file.
    (landing_dir / "login_attempts_2.json").write_text('[{"id": 2}, {"id"')
    (landing_dir / "login_attempts_3.json").write_text('{"id": {"0": 3}}')
    os.utime(landing_dir / "login_attempts_3.json", (1, 1))
    run_available_now(job, landing_dir)

    assert_same_rows(job.read().select("id"), [(1,), (3,)])
    assert_same_rows(
        warehouse[f"{job.table}_files"].select("state"),
        [("loaded",), ("loaded",), ("unreadable",)],
    )
    assert "login_attempts_2.json" in caplog.text


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (SuccessfulLogins, sql.DISTINCT_SUCCESSFUL_LOGINS_SQL),
        (CustomerLoginCount, CUSTOMER_LOGIN_COUNT_SQL),
        (BestSellerLeaderboard, sql.BEST_SELLER_BOARD_SQL),
    ],
    ids=["appending", "upserting", "adding up"],
)
def test_recovers_from_crash_before_checkpoint_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job_type, expected
):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    job = job_type(warehouse)
    original_append = warehouse.append
    first_batch, second_batch, third_batch = warehouse[job.inputs[0]].randomSplit(
        [1.0, 1.0, 1.0], seed=1
    )

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise InterruptedError

    first_batch.write.mode("append").parquet(str(tmp_path))
    run_available_now(job, tmp_path)
    second_batch.write.mode("append").parquet(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse, "append", append_then_fail)
        run_available_now(job, tmp_path)
    third_batch.write.mode("append").parquet(str(tmp_path))
    run_available_now(job, tmp_path)

    assert warehouse.notes(job.table)["batch"] == 2
    assert_matches_sql(job.read(), expected, awkward_dir)


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(newest, [(1, None), (2, 7), (3, 1)]), (F.sum, [(1, 11), (2, 9), (3, 1)])],
)
def test_keyed_table_compaction_preserves_rows(warehouse, table, merge, expected):
    keyed_table = KeyedTable(warehouse, "rates", ("id",), merge, compact_every=2)
    for batch_id, rows in enumerate(
        [[(1, 5), (2, 2)], [(1, 6), (3, 1)], [(1, None), (2, 7)]]
    ):
        for _ in range(2):
            keyed_table.upsert(table("coupons", rows), batch_id)
        assert_same_rows(
            keyed_table.last_touched().select("id"), [row[:1] for row in rows]
        )
    assert_same_rows(keyed_table.read(), expected)
    assert warehouse["rates"].count() == 5


def test_append_batch_fails_after_checkpoint_loss(spark, warehouse):
    append_batch(warehouse, "numbers", spark.range(1), 5)
    with pytest.raises(RuntimeError, match="progress"):
        append_batch(warehouse, "numbers", spark.range(1), 0)


def test_batch_with_old_and_new_keys_reads_only_affected_partitions(
    shop, table, settings
):
    settings({RANGE_WIDTH_CONF: 10})
    orders = [
        (order_id, 1, "FINISHED", datetime(1970, 1, 1) + timedelta(days=order_id))
        for order_id in range(50)
    ]
    warehouse = shop(shop_orders=orders, products=[(1, "pen", Decimal(2), None, None)])
    value_job = FinishedOrderValue(warehouse)
    leaderboard_job = BestSellerLeaderboard(warehouse, days_per_range=10)

    def process_batch(batch_id, new_orders, line_order_ids):
        lines = table(
            "order_items", [(order_id, 1, 1, 1, None) for order_id in line_order_ids]
        )
        value_job.write_batch(
            value_job.changes(table("shop_orders", new_orders), lines), batch_id
        )
        leaderboard_job.write_batch(leaderboard_job.changes(lines), batch_id)

    process_batch(0, orders, range(50))
    with only_readable(warehouse, ranges=(0, 4)):
        process_batch(1, [], [0, 49])
    assert_same_rows(
        value_job.read().filter("final_value != 2").select("order_id", "final_value"),
        [(0, 4), (49, 4)],
    )
    assert_same_rows(leaderboard_job.read().groupBy("units").count(), [(1, 48), (2, 2)])


def test_only_fragmented_partitions_are_compacted(warehouse, table):
    keyed_table = KeyedTable(
        warehouse, "rates", ("id",), F.sum, compact_every=2, width=10
    )
    keyed_table.upsert(table("coupons", [(1, 1), (11, 1)]), 0)
    with only_readable(warehouse, ranges=(1,)):
        for batch_id in (1, 2, 3):
            keyed_table.upsert(table("coupons", [(11, 1)]), batch_id)
    assert_same_rows(keyed_table.read(), [(1, 1), (11, 4)])
    assert warehouse["rates"].count() == 3


def test_appended_batches_are_compacted_incrementally(spark, warehouse):
    for batch_id in range(7):
        append_batch(
            warehouse,
            "numbers",
            spark.range(batch_id, batch_id + 1),
            batch_id,
            compact_every=3,
        )
    assert_same_rows(warehouse["numbers"], zip(range(7), range(7)))
    assert len(warehouse["numbers"].inputFiles()) == 3
