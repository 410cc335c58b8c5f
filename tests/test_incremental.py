"""Tests that incremental jobs are idempotent and match a full recomputation regardless of batching."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, run_duckdb_query
from tests.file_makers import make_parquet_file
from tests.made_up import stored_rows
from tests.plain_readers import get_table_rows
from tests.spoiling import only_readable
from tillhouse.incremental import deliveries, orders, queries, sql
from tillhouse.ingest.feeds import build_delivery_feeds
from tillhouse.ingest.loading import load
from tillhouse.marts.catalog import MARTS
from tillhouse.marts.sql import BEST_SELLERS_SQL
from tillhouse.plans.builds import build_mart, refresh_marts
from tillhouse.sources.delivery import PackedDelivery, packed_delivery
from tillhouse.storage.ranges import RANGE_WIDTH_CONF
from tillhouse.storage.tables import create_scratch_warehouse


def get_ranked_customer_records(delivered):
    """Return (file modification time, row) for delivered customers with a non-null ID, lowest precedence first."""
    files = sorted(
        (file for file in delivered if file.table == "customers"),
        key=lambda f: (f.modified_at, f.name),
    )
    return [
        (file.modified_at, row)
        for file in files
        for row in file.rows
        if row[0] is not None
    ]


def test_upsert_customers(spark, medium_dir, delivered):
    latest_by_id = {row[0]: row for _, row in get_ranked_customer_records(delivered)}
    expected = [
        (*row, "stored")
        for row in stored_rows(medium_dir, "customers")
        if row[0] not in latest_by_id
    ]
    expected += [(*row, "delivered") for row in latest_by_id.values()]
    assert_same_rows(queries.upsert_customers(spark, medium_dir), expected)


def test_append_login_attempts(spark, medium_dir, delivered):
    existing = stored_rows(medium_dir, "login_attempts")
    incoming = set(get_table_rows(delivered, "login_attempts"))
    assert incoming & set(existing)
    expected = [(*row, False) for row in existing] + [
        (*row, True) for row in incoming - set(existing)
    ]
    assert_same_rows(queries.append_login_attempts(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "merge", [deliveries.upsert_customers, deliveries.append_login_attempts]
)
def test_delivery_merge_is_idempotent(spark, small_dir, merge):
    warehouse = create_scratch_warehouse(spark, small_dir)
    delivery = packed_delivery(spark, small_dir)
    assert_same_rows(merge(warehouse, delivery), merge(warehouse, delivery))


def test_append_deduplicates_attempts_with_nulls_and_logs_each_file_once(shop, table):
    warehouse = shop(login_attempts=[(1, None, None, None)] * 2)
    files = [
        (f"login_attempts_{name}.json", datetime(2025, 1, 1), '[{"id": 1}, {}, {}]')
        for name in "ab"
    ]
    for file_count in (1, 2):
        delivery = PackedDelivery(
            table("text_files", files[:file_count]), table("binary_files", [])
        )
        merged = deliveries.append_login_attempts(warehouse, delivery)
        assert_same_rows(
            merged.select("id", "is_new"), [(1, False), (1, False), (None, True)]
        )
        assert warehouse["login_attempts_files"].count() == file_count


def test_address_history(spark, medium_dir, delivered):
    addresses_by_customer = defaultdict(dict)
    for timestamp, row in get_ranked_customer_records(delivered):
        addresses_by_customer[row[0]][timestamp] = row[4:]
    expected = []
    for customer_id, address_by_time in addresses_by_customer.items():
        snapshots = list(address_by_time.items())
        changes = [
            snapshot
            for i, snapshot in enumerate(snapshots)
            if i == 0 or snapshot[1] != snapshots[i - 1][1]
        ]
        end_times = [timestamp for timestamp, _ in changes[1:]] + [None]
        expected += [
            (customer_id, start, end, *address)
            for (start, address), end in zip(changes, end_times)
        ]
    assert_same_rows(queries.customer_address_history(spark, medium_dir), expected)


def test_null_and_reverted_addresses_create_history_versions(table):
    days = [datetime(2025, 1, day) for day in range(1, 6)]
    files = [
        (f"{day.day}.csv", day, f"id,address\n1,{addr}")
        for day, addr in zip(days, ["", "NA", "a", "b", "a"])
    ]
    history = deliveries.build_address_history(
        PackedDelivery(table("text_files", files), table("binary_files", []))
    )
    assert_same_rows(
        history.select("valid_from", "valid_to", "address"),
        [
            (days[0], days[2], None),
            (days[2], days[3], "a"),
            (days[3], days[4], "b"),
            (days[4], None, "a"),
        ],
    )


def test_product_changes(spark, medium_dir, delivered):
    old, new = defaultdict(set), defaultdict(set)
    for snapshot, rows in (
        (old, stored_rows(medium_dir, "products")),
        (new, get_table_rows(delivered, "products")),
    ):
        for row in rows:
            snapshot[row[0]].add(row)

    def get_max_price(rows):
        return max((row[2] for row in rows if row[2] is not None), default=None)

    change_types = {
        (True, True): "changed",
        (False, True): "added",
        (True, False): "removed",
    }
    expected = [
        (
            key,
            change_types[bool(old[key]), bool(new[key])],
            get_max_price(old[key]),
            get_max_price(new[key]),
        )
        for key in {*old, *new} - {None}
        if old[key] != new[key]
    ]
    assert_same_rows(queries.product_changes(spark, medium_dir), expected)


def test_price_change_impact(spark, medium_dir):
    units_sold = {
        product_id: units
        for product_id, _, units in run_duckdb_query(BEST_SELLERS_SQL, medium_dir)
        if units
    }
    expected = [
        (
            product_id,
            old,
            new,
            units_sold.get(product_id, 0),
            float(units_sold.get(product_id, 0) * (new - old)),
        )
        for product_id, _, old, new in queries.product_changes(
            spark, medium_dir
        ).collect()
        if None not in (old, new) and old != new
    ]
    assert expected
    assert_same_rows(queries.price_change_impact(spark, medium_dir), expected)


def test_order_updates_handle_overlapping_and_out_of_order_batches(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    refresh_marts(warehouse, "before")
    for batch_filter in (
        F.col("update_id") >= 40,
        F.col("update_id") < 50,
        F.col("update_id") >= 40,
    ):
        orders.apply_order_updates(
            warehouse, warehouse["order_updates"].filter(batch_filter)
        )
    assert_matches_sql(
        warehouse["shop_orders"].drop("last_updated_at"),
        sql.UPDATED_ORDERS_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        warehouse["finished_order_value"], sql.UPDATED_ORDER_VALUE_SQL, awkward_dir
    )
    assert_matches_sql(
        warehouse["best_sellers"], sql.UPDATED_BEST_SELLERS_SQL, awkward_dir
    )

    updated_marts = {name: warehouse[name] for name in MARTS}
    refresh_marts(warehouse, "after")
    for name, df in updated_marts.items():
        assert_same_rows(df, warehouse[name].select(*df.columns))


def test_retracting_order_items_distinguishes_zero_null_and_unsold(
    shop, table, monkeypatch
):
    warehouse = shop(
        shop_orders=[
            (1, 1, "FINISHED", None),
            (2, 1, "FINISHED", None),
            (2, 1, "FINISHED", None),
        ],
        order_items=[
            (1, 1, 1, 0, None),
            (1, 2, 2, None, None),
            *((2, 1, product, 5, None) for product in (1, 2, 3)),
        ],
        products=[(product, "pen", None, None, None) for product in (1, 2, 3)],
    )
    returned = table("shop_orders", [(2, 1, "RETURNED", None)])
    assert_same_rows(
        orders.update_best_sellers(warehouse, returned.limit(0)),
        [(p, "pen", 5) for p in (1, 2, 3)],
    )

    def interrupt_write(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace_partitions", interrupt_write)
        orders.update_best_sellers(warehouse, returned)
    assert_same_rows(
        orders.update_best_sellers(warehouse, returned),
        [(1, "pen", 0), (2, "pen", None)],
    )


def test_full_build_resets_incremental_state(shop, table):
    warehouse = shop(
        shop_orders=[(1, 1, "FINISHED", None)], products=[(1, "pen", None, None, None)]
    )
    no_changes = table("shop_orders", [])
    assert orders.update_best_sellers(warehouse, no_changes).isEmpty()
    warehouse.replace("order_items", table("order_items", [(1, 1, 1, 4, None)]))
    build_mart(warehouse, "best_sellers")
    assert_same_rows(orders.update_best_sellers(warehouse, no_changes), [(1, "pen", 4)])


def test_update_reads_and_writes_only_affected_range_partition(shop, table, settings):
    settings({RANGE_WIDTH_CONF: 10})
    warehouse = shop(
        shop_orders=[(i, 1, "FINISHED", None) for i in range(30)],
        order_items=[(i, 1, i, 2, None) for i in range(30)],
        products=[(i, "pen", Decimal(1), None, None) for i in range(30)],
    )
    build_mart(warehouse, "best_sellers")

    def apply_return(order_id):
        changed = orders.upsert_orders(
            warehouse,
            table("order_updates", [(order_id, order_id, 1, "RETURNED", None, None)]),
        )
        return orders.reprice_orders(warehouse, changed), orders.update_best_sellers(
            warehouse, changed
        )

    apply_return(5)
    with only_readable(warehouse, ranges=(1,)):
        order_values, best_sellers = apply_return(15)
    assert_same_rows(best_sellers, build_mart(warehouse, "best_sellers"))
    assert_same_rows(order_values, warehouse["finished_order_value"])
    assert order_values.count() == 28


def test_upserts_preserve_undeclared_columns_of_unchanged_rows(shop, packed, table):
    warehouse = shop()
    feeds = build_delivery_feeds(all_columns=True)
    orders_file = make_parquet_file(**{"id": [1, 2], "sales.channel": ["web", "app"]})
    for name in ("customers", "shop_orders"):
        load(
            feeds[name],
            packed({"a.csv": "id,e.mail\n1,a\n2,b\n", "order.parquet": orders_file}),
            warehouse,
        )

    customers = deliveries.upsert_customers(warehouse, packed({"b.csv": "id\n2\n"}))
    orders.upsert_orders(
        warehouse, table("order_updates", [(1, 2, None, "OPEN", None, None)])
    )
    assert_same_rows(customers.select("id", "`e.mail`"), [(1, "a"), (2, None)])
    assert_same_rows(
        warehouse["shop_orders"].select("id", "`sales.channel`"),
        [(1, "web"), (2, None)],
    )
