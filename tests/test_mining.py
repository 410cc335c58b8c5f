"""Tests for market basket analysis using oversized baskets, planted communities, and held-out purchases."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
)
from tillhouse.marts.sales import finished_lines
from tillhouse.mining import bundles, network, queries, sql
from tillhouse.mining.recommendations import get_top_recommendations, recommend
from tillhouse.operators.baskets import Baskets
from tillhouse.storage.tables import Tables


@pytest.mark.parametrize(
    ("analysis", "expected"),
    [
        (bundles.bought_together, sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
        (bundles.frequent_sets, sql.FREQUENT_BASKETS_SQL),
        (network.centrality, sql.PRODUCT_CENTRALITY_SQL),
    ],
    ids=["pairs", "sets", "centrality"],
)
def test_results_are_exact_with_many_oversized_baskets(
    spark, small_dir, analysis, expected
):
    tables = Tables(spark, small_dir)
    order_items = finished_lines(tables["order_items"], tables["shop_orders"])
    baskets = Baskets.of(order_items, "order_id", "product_id", ordinary_lines=4)
    assert baskets.oversized is not None
    assert_matches_sql(analysis(baskets), expected, small_dir)


def test_oversized_basket_is_counted_without_materialising_all_pairs(spark):
    size = 100_000
    oversized_basket = spark.range(size).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_baskets = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 6), (2, -1)])
    baskets = Baskets.of(oversized_basket.union(small_baskets), "basket", "item")
    assert collect_rows(baskets.pair_counts(3)) == [(5, 6, 3)]
    centrality = network.centrality(baskets, iterations=1)
    assert_same_rows(
        centrality.groupBy("neighbours").count(),
        [(2, 1), (size - 1, size - 2), (size, 2)],
    )
    assert_same_rows(centrality.agg(F.sum("score")), [(1.0,)])


def test_detects_planted_communities_despite_hub_product(spark):
    rng, hub = random.Random(3), 999
    rows = [
        (basket, product)
        for basket in range(400)
        for product in (
            hub,
            *rng.sample(range(basket % 4 * 10, basket % 4 * 10 + 10), 3),
        )
    ]
    rows += [(-1, product) for product in range(40)] + [(-2, 500)]
    baskets = Baskets.of(
        spark.createDataFrame(rows, ["basket", "item"]),
        "basket",
        "item",
        ordinary_lines=20,
    )
    members = defaultdict(set)
    for product, community in collect_rows(network.detect_communities(baskets)):
        members[community].add(product)
    communities = sorted(
        sorted(products - {hub}) for products in members.values() if products != {hub}
    )
    assert communities == [
        *(list(range(start, start + 10)) for start in range(0, 40, 10)),
        [500],
    ]


def test_communities_align_with_product_categories(spark, medium_dir):
    rows = queries.product_communities(spark, medium_dir).collect()
    sizes = Counter(row.community_id for row in rows)
    main_category_counts = Counter(
        row.community_id for row in rows if row.category_id == row.main_category_id
    )
    assert len({row.product_id for row in rows}) == len(rows) > 10 * len(sizes)
    assert main_category_counts.total() > 0.75 * len(rows)
    for row in rows:
        assert row.community_size == sizes[row.community_id]
        assert (
            row.main_category_id is None
            or row.main_category_share
            == main_category_counts[row.community_id] / row.community_size
        )


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = """SELECT customer_id, product_id, created_at < '2024-10-01' FROM order_items JOIN shop_orders
                   ON id = order_id AND status = 'FINISHED'"""
    for customer, product, is_train in run_duckdb_query(purchases_sql, medium_dir):
        if None not in (customer, product, is_train):
            (train if is_train else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, medium_dir).collect()):
        recommendations[row.customer_id].append(row)

    assert recommendations.keys() == train.keys()
    hits = baseline_hits = 0
    for customer, rows in recommendations.items():
        products, scores = {row.product_id for row in rows}, [row.score for row in rows]
        assert [row.rank for row in rows] == list(range(1, 11)) and scores == sorted(
            scores, reverse=True
        )
        assert len(products) == 10 and products <= buyer_counts.keys() - train[customer]
        hits += len(products & holdout[customer])
        baseline_hits += len(
            set(islice((p for p in by_popularity if p not in train[customer]), 10))
            & holdout[customer]
        )
    assert hits > 1.2 * baseline_hits


def test_recommends_all_unpurchased_products_in_small_catalogue(table):
    purchases = {1: [10, 11, 12], 2: [12], 3: [11, 12]}
    orders = [
        (customer, customer, "FINISHED", datetime(2024, 1, 1)) for customer in purchases
    ]
    order_items = [
        (customer, 1, product, 1, None)
        for customer, products in purchases.items()
        for product in products
    ]
    recommendations = recommend(
        table("order_items", order_items),
        table("shop_orders", orders),
        date(2024, 1, 2),
    )
    assert_same_rows(
        recommendations.drop("score"), [(2, 1, 11), (2, 2, 10), (3, 1, 10)]
    )


def test_communities_are_independent_of_basket_size_threshold_and_duplicate_rows(spark):
    rng = random.Random(1)
    clusters = [range(start, start + 14) for start in range(0, 60, 10)]
    rows = [
        (basket, item)
        for basket in range(90)
        for item in rng.sample(clusters[basket % 6], rng.randint(1, 6))
    ]
    rows += [
        (basket, item) for basket in (90, 91) for item in rng.sample(range(70), 12)
    ]

    def get_communities(basket_rows, size_threshold):
        df = spark.createDataFrame(basket_rows, ["basket", "item"])
        return dict(
            collect_rows(
                network.detect_communities(
                    Baskets.of(df, "basket", "item", ordinary_lines=size_threshold)
                )
            )
        )

    baseline = get_communities(rows, 512)
    assert (
        2 < len(set(baseline.values())) < 12
        and set(baseline.values()) <= baseline.keys()
    )
    assert get_communities(rows + [rows[-1]] * 520, 512) == baseline
    assert get_communities(rows, 3) == baseline


def test_recommendations_shuffle_once_unless_customer_exceeds_product_threshold(
    spark, capsys
):
    purchases = spark.createDataFrame(
        [(1, 10), (1, 11), (1, 14), (2, 10), (3, 15)], ["customer_id", "product_id"]
    )
    rules = [
        (10, 11, 0.5),
        (10, 12, 0.25),
        (10, 14, 0.125),
        (11, 12, 0.25),
        (11, 13, 0.375),
    ]
    rules = spark.createDataFrame(rules, ["item", "partner", "confidence"])
    expected = [(1, 12, 0.5, 1), (1, 13, 0.375, 2), (2, 11, 0.5, 1), (2, 12, 0.25, 2)]
    recommendations = get_top_recommendations(purchases, rules, 2)
    recommendations.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(customer_id") == 1
    assert_same_rows(recommendations, expected)
    assert_same_rows(
        get_top_recommendations(purchases, rules, 2, ordinary_products=2), expected
    )
