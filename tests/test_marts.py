"""Tests for the seven marts on a small synthetic dataset with hand-calculated expected results."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import write_shop_tables
from tillhouse.marts import queries
from tillhouse.marts.order_value import finished_order_value
from tillhouse.plans.builds import refresh_marts
from tillhouse.storage.tables import create_scratch_warehouse

ATTEMPTS = {
    1: [True, True, False],
    2: [True, True],
    3: [True, None],
    4: [False],
    9: [True],
    None: [True],
}
SHOP_TABLES = {
    "customers": [
        (1, "Ana", "Ito", "F", "1 Oak St", "00101"),
        (2, "Bo", "Lee", "M", "2 Elm St", "00102"),
        (3, "Cy", None, "F", "3 Fir St", "00103"),
        (4, "Di", "Roy", "F", "4 Ash St", "00104"),
    ],
    "login_attempts": [
        (None, customer_id, flag, None)
        for customer_id, flags in ATTEMPTS.items()
        for flag in flags
    ],
    "shop_orders": [
        (100, 1, "FINISHED", None),
        (101, 2, "FINISHED", None),
        (102, 2, "FINISHED", None),
        (103, 3, "OPEN", None),
        (104, 4, "FINISHED", None),
        (105, 1, "FINISHED", None),
        (106, 1, "finished", None),
    ],
    "order_items": [
        (100, 1, 10, 3, None),
        (100, 2, 11, 2, 1),
        (101, 1, 12, 2, 11),
        (101, 2, 10, 1, 10),
        (102, 1, 11, 4, 5),
        (103, 1, 13, 9, None),
        (104, 1, 14, 1, None),
        (104, 2, 77, 5, None),
        (106, 1, 10, 7, None),
    ],
    "products": [
        (10, "pen", Decimal(2), 1, 1),
        (11, "ink", Decimal(5), 1, 2),
        (12, "pad", Decimal(10), 1, None),
        (13, "cup", Decimal(4), 2, 2),
        (14, "mug", Decimal(6), 3, 99),
    ],
    "product_categories": [(1, "Writing"), (2, "Art")],
    "suppliers": [(1, "S1", "ID"), (2, "S2", "SG"), (3, "S3", "MY"), (4, "S4", "TH")],
    "coupons": [(1, 10), (10, 100), (11, 50)],
}


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    warehouse = create_scratch_warehouse(
        spark, write_shop_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)
    )
    refresh_marts(warehouse, "test")
    return warehouse


def test_finished_orders_requires_exact_status_match(marts):
    assert_same_rows(
        marts["finished_orders"].select("id"), [(100,), (101,), (102,), (104,), (105,)]
    )


def test_order_values(marts):
    assert_same_rows(
        marts["finished_order_value"],
        [
            (100, "pen(3), ink(2)", 16.0, 1.0, 15.0),
            # Coupon 11 is ineligible, and coupon 10 discounts its order item by 100%.
            (101, "pad(2), pen(1)", 22.0, 2.0, 20.0),
            # Coupon 5 is eligible but missing from the coupons table, so the order item has no final value.
            (102, "ink(4)", 20.0, 0.0, 0.0),
            (104, "mug(1)", 6.0, 0.0, 6.0),
        ],
    )


def test_eligible_coupon_range_is_configurable(marts):
    tables = (
        marts[name]
        for name in ("order_items", "finished_orders", "products", "coupons")
    )
    order_values = finished_order_value(*tables, honoured=(11, 11))
    assert_same_rows(
        order_values.select("order_id", "discount"),
        [(100, 0.0), (101, 10.0), (102, 0.0), (104, 0.0)],
    )


def test_values_beyond_64_bits_do_not_overflow(table):
    order_values = finished_order_value(
        table("order_items", [(1, 1, 1, 2**62, 1)]),
        table("shop_orders", [(1, 1, "FINISHED", None)] * 2),
        table("products", [(1, "yacht", Decimal("9999999999.99"), 1, 1)]),
        table("coupons", [(1, 50)]),
    )
    total = 2**63 * 9999999999.99
    assert_same_rows(
        order_values,
        [(1, f"yacht({2**62}), yacht({2**62})", total, total / 2, total / 2)],
    )


def test_login_counts(marts):
    assert marts["successful_logins"].count() == 7
    assert_same_rows(
        marts["customer_login_count"].select("customer_id", "login_count"),
        [(1, 2), (2, 2), (3, 1)],
    )


def test_best_customers_breaks_ties_by_spend_and_excludes_customers_without_logins(
    marts,
):
    expected = [
        (2, "Bo", "Lee", 2, 20.0, 1),
        (1, "Ana", "Ito", 2, 15.0, 2),
        (3, "Cy", None, 1, 0.0, 3),
    ]
    assert_same_rows(marts["best_customers"], expected)


def test_best_sellers_excludes_unsold_and_unknown_products(marts):
    assert_same_rows(
        marts["best_sellers"],
        [(10, "pen", 4), (11, "ink", 6), (12, "pad", 2), (14, "mug", 1)],
    )


def test_best_suppliers_requires_categorised_product(marts):
    assert_same_rows(
        marts["best_suppliers"],
        [(1, "S1", "ID", "Writing", 12), (2, "S2", "SG", "Art", 0)],
    )


def test_filters_preserve_extra_columns(spark, tmp_path):
    orders = pa.table({"status": ["FINISHED", "OPEN"], "channel": ["web", "app"]})
    pq.write_table(orders, tmp_path / "shop_orders.parquet")
    pq.write_table(
        pa.table({"login_successful": ["t", "f"], "device": [1, 2]}),
        tmp_path / "login_attempts.parquet",
    )
    assert_same_rows(
        queries.finished_orders(spark, str(tmp_path)), [("FINISHED", "web")]
    )
    assert_same_rows(queries.successful_logins(spark, str(tmp_path)), [("t", 1)])
