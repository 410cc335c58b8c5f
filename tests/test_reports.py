"""Tests for the fact table's monthly partitions and for approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, run_duckdb_query
from tillhouse.marts.sql import FINISHED_LINES_SQL, SALE_LINES_SQL
from tillhouse.reports import queries
from tillhouse.reports.revenue import write_sales_facts
from tillhouse.storage.tables import create_scratch_warehouse


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimates, exact, rel_tol, abs_tol):
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(rel_tol * count, abs_tol) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_overwriting_one_month_preserves_other_fact_partitions(spark, small_dir):
    warehouse = create_scratch_warehouse(spark, small_dir)
    march = date(2024, 3, 1)
    in_march = F.col("order_month").eqNullSafe(march)
    before = write_sales_facts(warehouse)
    warehouse.replace(
        "order_items",
        warehouse["order_items"].withColumn("amount", F.lit(0).cast("bigint")),
    )
    after = write_sales_facts(warehouse, [march])

    assert_same_rows(after.filter(~in_march), before.filter(~in_march))
    assert collect_rows(after.filter(in_march).groupBy("amount").count()) == [
        (0, before.filter(in_march).count())
    ]
    assert all(
        "order_month=2024-03-01" in file
        for file in set(after.inputFiles()) - set(before.inputFiles())
    )


def test_active_customers(spark, data_dir):
    logins_sql = "login_attempts WHERE login_successful AND customer_id IS NOT NULL AND attempted_at IS NOT NULL"
    exact = run_duckdb_query(
        f"""SELECT grain, date_trunc(grain, attempted_at)::DATE, count(DISTINCT customer_id)
            FROM (SELECT *, unnest(['day', 'month']) AS grain FROM {logins_sql}) GROUP BY ALL
            UNION ALL SELECT 'all', min(attempted_at)::DATE, count(DISTINCT customer_id) FROM {logins_sql}""",
        data_dir,
    )
    estimates = collect_rows(queries.approx_active_customers(spark, data_dir))
    assert len(estimates) == len(exact)
    assert_counts_close(
        {row[:2]: row[2] for row in estimates},
        {row[:2]: row[2] for row in exact},
        0.10,
        3,
    )


def test_product_buyers(spark, data_dir):
    exact = run_duckdb_query(
        """SELECT product_id, count(DISTINCT customer_id) FROM order_items JOIN shop_orders ON id = order_id
           WHERE status = 'FINISHED' AND product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    assert_counts_close(
        dict(collect_rows(queries.approx_product_buyers(spark, data_dir))),
        dict(exact),
        0.15,
        5,
    )


def test_order_value_quantiles(spark, data_dir):
    values_by_month = run_duckdb_query(
        f"""SELECT order_month, list(worth ORDER BY worth) FROM (
                SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(sum(net), 0) AS worth
                FROM ({SALE_LINES_SQL}) WHERE order_date IS NOT NULL GROUP BY order_month, order_id
            ) GROUP BY ALL ORDER BY 1""",
        data_dir,
    )
    actual = sorted(collect_rows(queries.approx_order_value_quantiles(spark, data_dir)))
    for (month, exact), (actual_month, count, *estimates) in zip(
        values_by_month, actual, strict=True
    ):
        values = list(map(float, exact))
        assert (actual_month, count, estimates) == (
            month,
            len(values),
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_top_sellers(spark, data_dir):
    sales_sql = (
        f"FROM ({FINISHED_LINES_SQL}) WHERE product_id IS NOT NULL AND amount > 0"
    )
    units = dict(
        run_duckdb_query(
            f"SELECT product_id, sum(amount) {sales_sql} GROUP BY ALL", data_dir
        )
    )
    exact_total = sum(units.values())
    actual = collect_rows(queries.approx_top_sellers(spark, data_dir))
    assert {product for product in units if units[product] >= 0.005 * exact_total} <= {
        row[0] for row in actual
    }
    for product, estimate, total in actual:
        assert (
            total == exact_total
            and units[product] >= 0.004 * exact_total
            and abs(estimate - units[product]) <= 0.001 * exact_total
        )
