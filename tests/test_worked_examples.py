"""Tests for query edge cases, using small synthetic datasets and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import write_shop_tables
from tillhouse.operators import queries as operators
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on shop tables containing only the given rows."""
    return lambda query, **tables: query(spark, write_shop_tables(tmp_path, **tables))


def at(minutes=0, microseconds=0, days=0):
    return datetime(2024, 1, 1) + timedelta(
        days, minutes=minutes, microseconds=microseconds
    )


def order(order_id, customer=1, time=at(), status="FINISHED"):
    return order_id, customer, status, time


def line(order_id, product_id=1, amount=1, coupon=None):
    return order_id, 1, product_id, amount, coupon


def product(product_id, price=10, supplier=None, category=None):
    return (
        product_id,
        "pen",
        None if price is None else Decimal(price),
        supplier,
        category,
    )


def test_merge_matches_null_keys_and_fans_out_on_duplicates(run):
    products = [product(1, supplier=7), product(2, category=5), product(3, category=6)]
    merged = run(
        operators.merge_inner,
        products=products,
        product_categories=[(None, "a"), (None, "a"), (5, None)],
    )
    assert_same_rows(merged, [(1, 7, None, "a"), (1, 7, None, "a"), (2, None, 5, None)])


def test_group_first_takes_first_non_null_value_per_column(run):
    lines = [
        (1, None, 1, 1, 4),
        (1, 2, 9, None, None),
        (1, 2, 8, None, None),
        (1, 3, 7, 6, None),
    ]
    first_values = run(
        operators.group_first,
        order_items=[*lines, (2, 1, None, None, None), (None, 1, 1, 1, 1)],
    )
    assert_same_rows(first_values, [(1, 8, 6, 4), (2, None, None, None)])


def test_profile_treats_only_spaces_as_blank_and_is_case_sensitive(run):
    categories = [(1, ""), (1, "  "), (None, "\t"), (2, "Art"), (2, "art"), (2, None)]
    profile = (
        run(quality.source_profile, product_categories=categories)
        .filter("row_count > 0")
        .drop("table_name")
    )
    assert_same_rows(profile, [("id", 6, 1, 0, 2), ("name", 6, 1, 2, 5)])


def test_distinguishes_exact_duplicates_from_conflicting_versions(run):
    categories = [
        (1, None),
        (1, None),
        (2, "a"),
        (2, "a"),
        (2, "a "),
        (3, "b"),
        (None, "c"),
        (None, "c"),
    ]
    duplicates = run(quality.duplicate_keys, product_categories=categories)
    assert_same_rows(
        duplicates, [("product_categories", 1, 2, 1), ("product_categories", 2, 3, 2)]
    )


def test_null_parent_key_does_not_mask_orphan_references(run):
    products = [product(1, supplier=supplier_id) for supplier_id in (1, 2, 2, 3, None)]
    suppliers = [(1, "a", None), (1, "b", None), (None, "c", None)]
    references = run(
        quality.orphan_references, products=products, suppliers=suppliers
    ).filter("row_count > 0")
    assert_same_rows(
        references,
        [("products.supplier_id", 5, 1, 3, 2), ("products.category_id", 5, 5, 0, 0)],
    )


def test_invalid_line_is_counted_only_under_first_failed_check(run):
    invalid_lines = [
        line(1, 9, None, 2),
        line(1, None),
        line(1, 2, coupon=2),
        line(1, 1, None),
        line(1, coupon=10),
    ]
    incomplete_orders = run(
        quality.incomplete_order_values,
        shop_orders=[order(1), order(1), order(2), order(3), order(4, status="OPEN")],
        order_items=[*invalid_lines, line(1, coupon=11), line(3, coupon=1)],
        products=[product(1), product(1, None), product(2, None)],
        coupons=[(1, 10), (10, None)],
    )
    assert_same_rows(incomplete_orders, [(1, 6, 2, 2, 1), (2, 0, 0, 0, 0)])


def test_reconciliation_shows_filtered_units_and_duplicate_product_fan_out(run):
    stages = run(
        quality.units_reconciliation,
        shop_orders=[order(1), order(1), order(2, status="finished")],
        order_items=[line(1, 1, 5), line(1, 1, -2), line(1, 9, 10), line(2, 1, 100)],
        products=[product(1, supplier=1, category=1)] * 2,
        suppliers=[(1, "a", None)],
        product_categories=[(1, "Art")],
    )
    line_stages = [
        ("all_lines", 4, 113),
        ("finished_lines", 3, 13),
        ("catalogued_lines", 2, 3),
    ]
    assert_same_rows(
        stages, [*line_stages, ("best_sellers", 2, 6), ("best_suppliers", 1, 12)]
    )


def test_trailing_week_uses_calendar_days(run):
    orders = [
        order(1),
        order(2, time=at(days=7, microseconds=-1)),
        order(3, time=at(days=7)),
        order(4, time=None),
    ]
    lines = [
        line(1),
        line(1, amount=None),
        line(2, amount=2),
        line(3, amount=4),
        line(4, amount=8),
    ]
    assert_same_rows(
        run(
            reports.daily_revenue,
            shop_orders=orders,
            order_items=lines,
            products=[product(1)],
        ),
        [
            (JANUARY, 1, 1, 10, 10, 10),
            (date(2024, 1, 7), 1, 2, 20, 30, 30),
            (date(2024, 1, 8), 1, 4, 40, 60, 70),
        ],
    )


def test_rollup_distinguishes_null_group_from_subtotal(run):
    rollup = run(
        reports.revenue_rollup,
        shop_orders=[order(1)],
        order_items=[line(1, 1, 1), line(1, 2, 2)],
        products=[product(1), product(2, supplier=1)],
        suppliers=[(1, "a", "id"), (1, "a", "SG"), (1, "a", None)],
    )
    subtotals = [
        (depth, JANUARY if depth else None, None, None, 2, 3, 30) for depth in range(3)
    ]
    assert_same_rows(
        rollup,
        [
            *subtotals,
            (3, JANUARY, None, None, 1, 1, 10),
            (3, JANUARY, None, "SG", 1, 2, 20),
        ],
    )


def test_discount_applies_only_to_known_coupons_with_ids_1_to_10(run):
    coupon_stats = run(
        reports.coupon_effectiveness,
        shop_orders=[order(1), order(2, customer=None)],
        order_items=[
            line(1, coupon=10),
            line(2, amount=3, coupon=10),
            line(1, coupon=11),
            line(1, coupon=5),
            line(2),
        ],
        products=[product(1)],
        coupons=[(10, 25), (11, 50)],
    )
    undiscounted = [
        (11, 1, 1, 1, 1, 10, 0, 10),
        (5, 1, 1, 1, 1, 10, 0, 0),
        (None, 1, 1, 0, 1, 10, 0, 10),
    ]
    assert_same_rows(coupon_stats, [(10, 2, 2, 1, 4, 40, 10, 30), *undiscounted])


def test_abc_class_boundaries_are_80_and_95_percent(run):
    units = {1: 40, 2: 40, 3: 15, 4: 5, 5: 0, 6: -1}
    classes = run(
        reports.product_abc_classes,
        shop_orders=[order(1)],
        order_items=[
            line(1, product_id, amount) for product_id, amount in units.items()
        ],
        products=[product(product_id, 1) for product_id in units],
    )
    assert_same_rows(
        classes,
        [
            (1, 40, 1, 0.4, "A"),
            (2, 40, 2, 0.8, "A"),
            (3, 15, 3, 0.95, "B"),
            (4, 5, 4, 1.0, "C"),
        ],
    )


def test_cohort_retention_uses_calendar_months(run):
    first_orders = [
        order(1, 1, at(days=31, microseconds=-1)),
        order(2, 2),
        order(3, 3, status="OPEN"),
    ]
    later_orders = [
        order(4, 1, at(days=31)),
        order(5, 1, at(days=40)),
        order(6, 3, at(days=31)),
        order(7, None),
    ]
    cohorts = run(reports.cohort_retention, shop_orders=first_orders + later_orders)
    assert_same_rows(
        cohorts,
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 1, 1, 2, 0.5), (FEBRUARY, 0, 1, 1, 1.0)],
    )


def test_session_continues_after_gap_of_exactly_30_minutes(run):
    attempts = [
        (1, 1, True, at()),
        (1, 1, True, at()),
        (2, 1, None, at(30)),
        (3, 1, False, at(60, 1)),
        (4, 1, True, None),
    ]
    sessions = run(reports.login_sessions, login_attempts=attempts)
    assert_same_rows(
        sessions, [(1, at(), at(30), 3, 2), (1, at(60, 1), at(60, 1), 1, 0)]
    )


def test_failed_login_sorts_before_success_on_timestamp_tie(run):
    closed_streak = [(minute, 1, False, at(minute)) for minute in range(5)] + [
        (0, 1, True, at(4)),
        (9, 1, False, at(5)),
    ]
    streak_with_duplicate = [(None, 2, False, at(minute)) for minute in (0, 1, 2, 3, 3)]
    open_streak = [(day, 3, False, at(days=100 * day)) for day in range(5)]
    streaks = run(
        reports.failed_login_streaks,
        login_attempts=closed_streak + streak_with_duplicate + open_streak,
    )
    assert_same_rows(
        streaks, [(1, at(), at(4), 5, at(4)), (3, at(), at(days=400), 5, None)]
    )


def test_login_conversion_window_is_60_minutes_inclusive(run):
    attempts = [
        (customer_id, customer_id, True, at(1400)) for customer_id in (1, 1, 2, 3, 4)
    ]
    orders = [
        order(1, 1, at(1460)),
        order(2, 2, at(1400), "OPEN"),
        order(3, 3, at(1460, 1)),
        order(4, 4, at(1400, -1)),
    ]
    conversion = run(
        reports.login_to_order_conversion, login_attempts=attempts, shop_orders=orders
    )
    assert_same_rows(conversion, [(JANUARY, 4, 2, 1, 0.5)])


def test_alert_window_includes_start_and_excludes_end(run):
    in_window = [(1, 1, False, at())] * 4 + [
        (2, 1, False, at(10, -1)),
        (3, 1, True, at(1)),
        (4, 1, None, at(1)),
    ]
    on_boundary = [(5, 2, False, at())] * 4 + [(6, 2, False, at(10))]
    alerts = run(
        streaming.stream_failed_login_alerts, login_attempts=in_window + on_boundary
    )
    assert_same_rows(alerts, [(1, at(), at(10), 5, 1)])


def test_person_ranking_combines_matched_accounts(run):
    accounts = [
        (1, "Ana", "Ito", None, "1 Oak St", None),
        (2, "ANA", " ito", None, "1  oak st", None),
    ]
    persons = run(
        quality.best_persons,
        customers=[*accounts, (3, "Bo", "Lee", None, "1 Oak St", None)],
        login_attempts=[(1, 1, True, at()), (2, 2, True, at()), (3, 3, False, at())],
        shop_orders=[order(customer_id, customer_id) for customer_id in (1, 2, 3)],
        order_items=[line(1, amount=2), line(2, amount=2), line(3, amount=3)],
        products=[product(1)],
    )
    assert_same_rows(persons, [(1, 2, 2, 40, 1), (3, 1, 0, 30, 2)])


def test_status_transitions_are_ordered_by_event_time_not_log_position(run):
    log = [
        (1, 1, "SHIPPED", at(60)),
        (2, 1, "OPEN", at()),
        (2, 1, "OPEN", at()),
        (3, 1, "FINISHED", None),
    ]
    log += [(4, 2, "OPEN", at()), (5, 2, "SHIPPED", at(120)), (6, 2, None, at(120))]
    updates = [
        (seq_no, order_id, None, status, None, event_time)
        for seq_no, order_id, status, event_time in log
    ]
    transitions = run(reports.order_status_transitions, order_updates=updates)
    assert_same_rows(
        transitions, [("OPEN", "SHIPPED", 2, 1.5), ("SHIPPED", None, 1, 0.0)]
    )


def test_order_with_any_returned_row_counts_as_one_return(run):
    orders = [order(1), order(1, status="RETURNED"), order(2), order(3, status="OPEN")]
    (rate,) = run(
        reports.product_return_rates,
        shop_orders=orders,
        order_items=map(line, (1, 1, 2, 3)),
    ).collect()
    assert rate == (1, 2, 1, 0.5, pytest.approx(0.0945, abs=1e-4))


def test_buyer_returning_after_inactive_month_is_won_back(run):
    orders = [
        order(1),
        order(2, time=at(days=59)),
        order(3, time=at(days=91)),
        order(4, 2, at(days=31)),
    ]
    lines = [line(order_id, amount=order_id) for order_id in (1, 2, 3, 4)]
    assert_same_rows(
        run(
            reports.revenue_by_buyer_standing,
            shop_orders=orders,
            order_items=lines,
            products=[product(1)],
        ),
        [
            (JANUARY, "new", 1, 10),
            (FEBRUARY, "retained", 1, 20),
            (FEBRUARY, "new", 1, 40),
            (APRIL, "won_back", 1, 30),
        ],
    )


def test_dimensions_keep_most_complete_row_and_add_placeholder_for_unknown_id(run):
    suppliers = [
        (1, "a", None),
        (1, "b", ""),
        (1, "B", "z"),
        (2, None, "a"),
        (2, "z", None),
        (None, "x", "y"),
    ]
    dimensions = run(
        reports.dimension_tables,
        suppliers=suppliers,
        products=[product(None, supplier=3)],
    )
    expected = [
        ("suppliers", 1, 3, "B", "z"),
        ("suppliers", 2, 2, "z", None),
        ("suppliers", 3, 0, None, None),
    ]
    assert_same_rows(
        dimensions.select("dimension", "id", "source_rows", "name", "country"), expected
    )
