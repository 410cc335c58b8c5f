"""Tests for physical plan properties that affect cluster performance but not query results."""

import re

import pytest
from pyspark.sql import functions as F

from tillhouse.marts.order_value import finished_order_value
from tillhouse.marts.sales import Sales, finished_orders
from tillhouse.operators.joins import anti_join, lookup, with_match_flag, semi_join
from tillhouse.operators.ordering import top_per_group
from tillhouse.reports import logins, revenue
from tillhouse.storage.tables import Tables


@pytest.fixture
def plan_of(capsys, settings):
    """Disable auto-broadcast joins and provide a function that executes a DataFrame and returns its final AQE plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def get_final_plan(df):
        df.collect()
        df.explain()
        plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
        assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python", plan)
        return plan

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(150_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: lookup(df, keys_df.groupBy("key").count(), "key"),
        lambda df, keys_df: semi_join(df, keys_df, "key"),
        lambda df, keys_df: semi_join(df, keys_df, "key", unique=True),
        lambda df, keys_df: anti_join(df, keys_df, "key"),
        lambda df, keys_df: with_match_flag(df, keys_df, "key", "known"),
    ],
    ids=["lookup", "semi", "semi on unique keys", "anti", "mark"],
)
def test_hot_key_triggers_skew_join_optimization(spark, plan_of, skewed, join):
    joined = join(skewed, spark.range(500).toDF("key"))
    assert "skew=true" in plan_of(
        joined.groupBy("key").agg(*map(F.max, joined.columns))
    )


def test_top_per_group_applies_partial_limit_before_shuffle(plan_of, skewed):
    plan = plan_of(top_per_group(skewed, "key", [F.col("value")], 3))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_order_value_does_not_force_broadcast_and_shuffles_lines_by_order_once(
    spark, small_dir, plan_of, settings
):
    order_items, orders, products, coupons = Sales.of(Tables(spark, small_dir))
    assert "Broadcast" not in plan_of(
        finished_order_value(order_items, finished_orders(orders), products, coupons)
    )
    # Only the small coupons table fits under this broadcast threshold.
    settings({"spark.sql.autoBroadcastJoinThreshold": 1000})
    plan = plan_of(
        finished_order_value(order_items, finished_orders(orders), products, coupons)
    )
    plan_above_items_scan = plan[: plan.index("FileScan parquet [order_id")]
    assert plan.count("BroadcastHashJoin") == 1
    assert re.findall(r"Exchange \w+\((\w+)", plan_above_items_scan) == [
        "order_id",
        "product_id",
    ]


def test_reports_push_down_filters_and_prune_columns(spark, small_dir, plan_of):
    plan = plan_of(revenue.daily_revenue(Sales.of(Tables(spark, small_dir))))
    assert re.search(r"PushedFilters: \[[^]]*\(status,FINISHED\)", plan)
    assert "ReadSchema: struct<id:bigint,price:decimal(12,2)>" in plan
    assert (
        "ReadSchema: struct<id:bigint,status:string,created_at:timestamp_ntz>" in plan
    )


@pytest.mark.parametrize("report", [logins.login_sessions, logins.daily_login_activity])
def test_login_attempts_are_partially_aggregated_before_first_shuffle(
    spark, small_dir, plan_of, report
):
    plan = plan_of(report(Tables(spark, small_dir)["login_attempts"]))
    assert plan.count("FileScan") == 1
    assert "partial_count" in plan.split("Exchange")[-1]


def test_duplicate_rows_are_weighted_to_avoid_join_explosion(spark, table):
    def make_duplicates(name, row):
        return (
            table(name, [row])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100_000))))
            .drop("copy")
        )

    sales = Sales(
        make_duplicates("order_items", (1, 1, 1, 2, None)),
        make_duplicates("shop_orders", (1, 1, "FINISHED", None)),
        make_duplicates("products", (1, "pen", 3, 1, 1)),
        table("coupons", []),
    )
    for lines in (sales.by_order(), sales.by_product(), sales.weighted()):
        totals = lines.agg(
            F.sum("line_count"), F.sum("units"), F.sum("final_value")
        ).first()
        assert totals == (10**15, 2 * 10**15, 6 * 10**15)
