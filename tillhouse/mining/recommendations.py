"""Product recommendations based on association rules and each customer's purchase history."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.sales import weight_lines_by_order
from tillhouse.operators.baskets import Baskets, symmetrize_pairs
from tillhouse.operators.grouping import count_by_key, filter_not_null, union_by_name
from tillhouse.operators.joins import left_join_fill_zero, lookup
from tillhouse.operators.ordering import with_row_number, top_per_group
from tillhouse.operators.partitions import find_hot_keys
from tillhouse.storage.scratch import materialize

_PURCHASE_KEY = ["customer_id", "product_id"]


@dataclass(frozen=True)
class RuleThresholds:
    """Minimum support (``min_baskets``) and confidence (``min_confidence``) for an association rule.

    ``doubt`` is a smoothing term added to the confidence denominator, so that a rule seen in two out of two baskets
    is not treated as certain.
    """

    min_baskets: int = 2
    min_confidence: float = 0.02
    doubt: int = 20


def recommend(
    order_items: DataFrame,
    orders: DataFrame,
    cutoff_date: date,
    top_n: int = 10,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Recommend up to ``top_n`` unpurchased products to each customer with a purchase before ``cutoff_date``.

    A product's ``score`` is the summed confidence of the rules that lead to it from the customer's purchases.
    If the rules yield too few products, the list is backfilled with those that have the most buyers, scored 0.
    """
    history = weight_lines_by_order(
        order_items, orders.filter(F.to_date("created_at") < cutoff_date), "customer_id"
    )
    lines = materialize(
        filter_not_null(history, *_PURCHASE_KEY).select("order_id", *_PURCHASE_KEY)
    )
    rules = materialize(
        mine_association_rules(Baskets.of(lines, "order_id", "product_id"), thresholds)
    )
    purchases = materialize(lines.select(*_PURCHASE_KEY).distinct())

    rule_recs = materialize(get_top_recommendations(purchases, rules, top_n))
    all_recs = rule_recs.unionByName(
        _backfill_with_popular(purchases, rule_recs, top_n).withColumn(
            "score", F.lit(0)
        )
    )
    return all_recs.select(
        "customer_id", "rank", "product_id", F.col("score").cast("double")
    )


def mine_association_rules(
    baskets: Baskets, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return all ``item`` -> ``partner`` rules that meet the support and ``confidence`` thresholds.

    An item's confidences sum to less than the mean size of its baskets, so even a best seller has few rules.
    Confidences are decimals so that scores do not depend on summation order.
    """
    pairs = symmetrize_pairs(baskets.pair_counts(thresholds.min_baskets))
    rules = lookup(pairs, baskets.item_counts().toDF("item", "with_item"), "item")
    confidence = (F.col("baskets") / (F.col("with_item") + thresholds.doubt)).cast(
        "decimal(8,7)"
    )
    return rules.filter(confidence >= thresholds.min_confidence).select(
        "item", "partner", confidence.alias("confidence")
    )


def get_top_recommendations(
    purchases: DataFrame, rules: DataFrame, top_n: int, ordinary_products: int = 10_000
) -> DataFrame:
    """Apply ``rules`` to ``purchases`` and return each customer's ``top_n`` products with their ``rank``.

    Each purchase is shuffled by customer as a single row holding all its rules, so scoring and ranking run within
    the partition. Customers with more than ``ordinary_products`` products are hot keys, and their candidates are
    distributed across all partitions instead to avoid skew.
    """
    product_rules = rules.groupBy("item").agg(
        F.collect_list(F.struct("partner", "confidence")).alias("rules")
    )
    product_rules = product_rules.select(
        F.col("item").alias("product_id"), "rules.partner", "rules.confidence"
    )
    hot_keys = find_hot_keys(purchases, "customer_id", ordinary_products)
    is_hot_key = F.col("customer_id").isin(hot_keys)
    purchase_dfs = [
        lookup(
            purchases.filter(~is_hot_key), product_rules, "product_id", "left"
        ).repartition("customer_id")
    ]
    if hot_keys:
        purchase_dfs.append(
            lookup(purchases.filter(is_hot_key), product_rules, "product_id", "left")
        )
    sort_order = [F.desc("score"), F.asc("product_id")]
    return union_by_name(
        top_per_group(_score_candidates(df), "customer_id", sort_order, top_n)
        for df in purchase_dfs
    )


def _score_candidates(purchases: DataFrame) -> DataFrame:
    """Score each customer's candidate products, excluding purchased ones via a null-confidence marker row."""
    marker = F.array(
        F.struct(F.col("product_id").alias("partner"), F.lit(None).alias("confidence"))
    )
    entries = F.coalesce(
        F.concat(F.arrays_zip("partner", "confidence"), marker), marker
    )
    return (
        purchases.select(
            "customer_id", F.inline(entries).alias("product_id", "confidence")
        )
        .groupBy(*_PURCHASE_KEY)
        .agg(
            F.sum("confidence").alias("score"),
            F.max(F.isnull("confidence")).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        .drop("is_owned")
    )


def _backfill_with_popular(
    purchases: DataFrame, rule_recs: DataFrame, top_n: int
) -> DataFrame:
    """Return popular fallback products for customers with fewer than ``top_n`` recommendations.

    Fallbacks exclude purchased and already recommended products, and are ranked after ``rule_recs``. For a customer
    who has bought n products, only the ``n + top_n`` most popular products need to be considered.
    """
    popularity = with_row_number(
        count_by_key(purchases, "product_id", "buyers"),
        [F.desc("buyers"), F.asc("product_id")],
        "place",
    )
    purchase_counts = count_by_key(purchases, "customer_id", "owns")
    rec_counts = count_by_key(rule_recs, "customer_id", "listed")
    candidates = (
        left_join_fill_zero(purchase_counts, rec_counts, "customer_id")
        .filter(F.col("listed") < top_n)
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("owns") + top_n)))
        .join(popularity, "place")
        .join(
            purchases.union(rule_recs.select(*_PURCHASE_KEY)),
            _PURCHASE_KEY,
            "left_anti",
        )
    )
    fallback_recs = top_per_group(candidates, "customer_id", [F.col("place")], top_n)
    fallback_recs = fallback_recs.select(
        *_PURCHASE_KEY, (F.col("listed") + F.col("rank")).cast("int").alias("rank")
    )
    return fallback_recs.filter(F.col("rank") <= top_n)
