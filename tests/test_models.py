"""Tests for model accuracy on holdout data and for data leakage from the prediction period."""

from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import roc_auc
from tests.comparing import assert_same_rows, collect_rows, run_duckdb_query
from tillhouse.marts.sql import SALE_LINES_SQL
from tillhouse.models import queries
from tillhouse.models.anomalies import compute_anomaly_scores
from tillhouse.models.categories import predict_categories
from tillhouse.models.demand import forecast_demand, forecast_series
from tillhouse.models.propensities import (
    predict_order_completion,
    predict_repeat_purchase,
)
from tillhouse.models.segments import segment_customers
from tillhouse.reports.sql import CUSTOMER_RFM_SQL
from tillhouse.storage.tables import Tables

CUTOFF = date(2024, 10, 1)
OUTCOMES_SQL = {
    queries.order_completion_model: f"""
        SELECT id, bool_or(status IS NOT DISTINCT FROM 'FINISHED') FROM shop_orders
        WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id HAVING min(created_at) >= '{CUTOFF}'""",
    queries.repeat_purchase_model: f"""
        SELECT customer_id, bool_or(created_at::DATE BETWEEN '{CUTOFF}' AND '2024-12-31') FROM shop_orders
        WHERE status = 'FINISHED' AND customer_id IS NOT NULL GROUP BY 1 HAVING min(created_at) < '{CUTOFF}'""",
}


@pytest.mark.parametrize(
    ("model", "least_area"),
    [(queries.order_completion_model, 0.6), (queries.repeat_purchase_model, 0.75)],
)
def test_probabilities_meet_auc_and_calibration_thresholds(
    spark, medium_dir, model, least_area
):
    rows = collect_rows(model(spark, medium_dir))
    assert_same_rows(
        [row[:2] for row in rows], run_duckdb_query(OUTCOMES_SQL[model], medium_dir)
    )
    assert roc_auc(row[1:] for row in rows) >= least_area
    assert abs(fmean(row[2] - row[1] for row in rows)) <= 0.08


@pytest.mark.parametrize("model", OUTCOMES_SQL)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, model):
    rows = collect_rows(model(spark, awkward_dir))
    assert_same_rows(
        [row[:2] for row in rows], run_duckdb_query(OUTCOMES_SQL[model], awkward_dir)
    )
    assert all(0 <= row[2] <= 1 for row in rows)


def test_post_cutoff_events_do_not_leak_into_probabilities(spark, small_dir):
    tables = Tables(spark, small_dir)
    is_post_cutoff = F.to_date("created_at") >= CUTOFF
    orders = tables["shop_orders"]
    attempts = tables["login_attempts"]
    cancelled = orders.withColumn(
        "status", F.when(is_post_cutoff, "CANCELLED").otherwise(F.col("status"))
    )
    pre_cutoff_attempts = attempts.filter(F.to_date("attempted_at") < CUTOFF)

    def predict_completion(orders_df):
        return predict_order_completion(
            orders_df, tables["order_items"], tables["products"], CUTOFF
        ).drop("finished")

    def predict_repeat(orders_df, attempts_df):
        return predict_repeat_purchase(
            orders_df, attempts_df, CUTOFF, date(2024, 12, 31)
        ).drop("bought_again")

    assert_same_rows(predict_completion(cancelled), predict_completion(orders))
    assert_same_rows(
        predict_repeat(orders.filter(~is_post_cutoff), pre_cutoff_attempts),
        predict_repeat(orders, attempts),
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(queries.customer_segments(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [row[:4] for row in run_duckdb_query(CUSTOMER_RFM_SQL, data_dir)],
    )
    features, segments = np.log1p(np.maximum([row[1:4] for row in rows], 0)), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_identical_customers_share_a_segment(spark):
    columns = ["customer_id", "recency_days", "frequency", "monetary"]
    rfm_df = spark.createDataFrame(
        [(customer_id, 3, 1, -5.0) for customer_id in range(4)], columns
    )
    assert [row.segment for row in segment_customers(rfm_df).collect()] == [0] * 4


@pytest.mark.parametrize(
    ("folder", "least_accuracy"), [("medium_dir", 0.25), ("large_dir", 0.7)]
)
def test_category_prediction_accuracy_on_holdout(
    spark, request, folder, least_accuracy
):
    data_dir = request.getfixturevalue(folder)
    rows = queries.product_category_prediction(spark, data_dir).collect()
    expected_sql = """SELECT DISTINCT id, name, category_id,
                      if(category_id IN (SELECT id FROM product_categories), 'holdout', 'uncategorised') AS role
               FROM products WHERE id IS NOT NULL AND name IS NOT NULL AND (id % 5 = 0 OR role = 'uncategorised')"""
    assert_same_rows(
        [row[:4] for row in rows], run_duckdb_query(expected_sql, data_dir)
    )
    holdout = [row for row in rows if row.role == "holdout"]
    assert (
        fmean(row.predicted_category_id == row.category_id for row in holdout)
        >= least_accuracy
    )


def test_category_prediction_ignores_case_and_falls_back_to_majority_class(table):
    rows = [(1, "blue pen", 1), (2, "red mug", 2), (3, "big mug", 2)]
    rows += [(5, "PEN", 2), (6, "Pen!", None), (7, "", 9), (8, "kite", 9)]
    products = table(
        "products",
        [
            (product_id, name, None, None, category_id)
            for product_id, name, category_id in rows
        ],
    )
    predicted = predict_categories(
        products, table("product_categories", [(1, "Writing"), (2, "Kitchen")])
    )
    assert_same_rows(
        predicted.select("product_id", "predicted_category_id"),
        [(5, 1), (6, 1), (7, 2), (8, 2)],
    )


@pytest.mark.parametrize(
    ("folder", "most_error"), [("medium_dir", 1.1), ("large_dir", 0.85)]
)
def test_forecast_error_relative_to_trailing_mean_baseline(
    spark, request, folder, most_error
):
    data_dir = request.getfixturevalue(folder)
    start = date(2024, 11, 1)
    daily_units_sql = f"SELECT category_id, order_date, coalesce(sum(amount), 0) FROM ({SALE_LINES_SQL}) GROUP BY ALL"
    units = {
        row[:2]: row[2]
        for row in run_duckdb_query(daily_units_sql, data_dir)
        if None not in row
    }
    lookback_days = [start - timedelta(n + 1) for n in range(28)]
    known_categories = {category for category, day in units if day < start}
    baseline = {
        category: fmean(units.get((category, day), 0) for day in lookback_days)
        for category in known_categories
    }
    days = [start + timedelta(n) for n in range(28)]

    rows = collect_rows(queries.category_demand_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(c, day, units.get((c, day), 0)) for c in baseline for day in days],
    )
    assert all(row[3] >= 0 for row in rows)
    assert sum(abs(row[3] - row[2]) for row in rows) <= most_error * sum(
        abs(baseline[row[0]] - row[2]) for row in rows
    )


def test_post_cutoff_sales_do_not_leak_into_forecast(spark, small_dir):
    tables = Tables(spark, small_dir)
    full_forecast, pre_cutoff_forecast = (
        forecast_demand(tables["order_items"], orders, tables["products"], CUTOFF).drop(
            "actual_units"
        )
        for orders in (
            tables["shop_orders"],
            tables["shop_orders"].filter(F.to_date("created_at") < CUTOFF),
        )
    )
    assert_same_rows(pre_cutoff_forecast, full_forecast)


def test_forecast_captures_weekly_seasonality():
    days = [CUTOFF + timedelta(offset) for offset in range(-70, 7)]
    units = {day: 10 * day.weekday() for day in days}
    forecast = forecast_series({day: units[day] for day in days[:70]}, CUTOFF, 7)
    assert forecast == pytest.approx([units[day] for day in days[70:]])
    assert (
        forecast_series({days[0]: -4}, CUTOFF, 2)
        == forecast_series({}, CUTOFF, 2)
        == [0, 0]
    )


def test_bot_and_account_takeover_get_highest_anomaly_scores(table):
    # Synthetic accounts: 50 normal ones with occasional failed logins, a bot, and one whose password is brute-forced.
    start = datetime(2024, 1, 1)
    bot_id = 100
    victim_id = 7
    attempts = [
        (0, c, day != c % 9, start + timedelta(day))
        for c in range(50)
        for day in range(5 + c % 10)
    ]
    attempts += [
        (0, bot_id, True, start + timedelta(minutes=minute)) for minute in range(3000)
    ]
    attempts += [
        (0, victim_id, second == 12, start + timedelta(30, second))
        for second in range(13)
    ]
    orders = [(c, c, "OPEN", start + timedelta(30, 60)) for c in range(51)]
    scores = compute_anomaly_scores(
        table("login_attempts", attempts), table("shop_orders", orders)
    )
    ranked = scores.orderBy(F.desc("score")).collect()
    assert len(ranked) == 52
    assert [(row.customer_id, row.orders_after_break_in) for row in ranked[:2]] == [
        (bot_id, 0),
        (victim_id, 1),
    ]
    assert ranked[1].score > 3 * ranked[2].score
    assert (ranked[-1].score, ranked[-1].main_signal) == (0, None)
