"""Frequent pair and itemset mining for products bought in the same order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.marts.sales import finished_order_ids
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize


def build_order_baskets(order_items: DataFrame, orders: DataFrame) -> Baskets:
    """Build a basket of distinct products per finished order, including products missing from the catalogue."""
    return Baskets.of(
        order_items, "order_id", "product_id", among=finished_order_ids(orders)
    )


def bought_together(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets.

    Confidence is the fraction of one product's baskets that also contain the other. Lift is the ratio of observed
    co-occurrences to those expected if the products were independent.
    """
    pairs = baskets.pair_counts(min_baskets).toDF("product_a", "product_b", "baskets")
    item_counts = materialize(baskets.item_counts())
    for side in ("a", "b"):
        pairs = pairs.join(
            item_counts.toDF(f"product_{side}", f"with_{side}"), f"product_{side}"
        )
    pair_count, count_a, count_b = (
        F.col(name).cast("double") for name in ("baskets", "with_a", "with_b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        safe_divide(pair_count, count_a).alias("confidence_a"),
        safe_divide(pair_count, count_b).alias("confidence_b"),
        safe_divide(pair_count * baskets.count(), count_a * count_b).alias("lift"),
    )


def frequent_sets(
    baskets: Baskets, min_baskets: int = 10, min_share: float = 0.0005
) -> DataFrame:
    """Return all itemsets of two or more products whose support meets both ``min_baskets`` and ``min_share``.

    Itemsets grow by one product per iteration. For each basket containing a prefix (``stem``), only the suffix
    (``tail``) of higher product ids that could still extend it is kept, and identical suffixes are merged.
    No task has to hold all of an itemset's baskets.
    """
    min_support = max(
        min_baskets, math.ceil(Fraction(str(min_share)) * baskets.count())
    )
    baskets = baskets.without_rare_items(min_support)
    pairs = materialize(baskets.pair_counts(min_support))
    levels = [
        pairs.select(
            F.array("item").alias("stem"), F.col("partner").alias("item"), "baskets"
        )
    ]
    suffixes = _initial_suffixes(baskets)
    while not levels[-1].isEmpty():
        suffixes = materialize(
            _prune_infrequent(_extend_prefixes(suffixes), levels[-1])
        )
        candidates = _extend_prefixes(suffixes).select(
            "stem", F.explode("tail").alias("item"), "baskets"
        )
        support_counts = candidates.groupBy("stem", "item").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("baskets") >= min_support))
        )
    itemset = F.array_append("stem", F.col("item"))
    product_ids = F.array_join(itemset.cast("array<string>"), ",")
    return union_by_name(levels).select(
        product_ids.alias("product_ids"), F.size(itemset).alias("set_size"), "baskets"
    )


def _initial_suffixes(baskets: Baskets) -> DataFrame:
    """Represent each basket as a suffix of the empty prefix.

    With rare items removed, even oversized baskets are bounded in size: the number of frequent products cannot
    exceed the mean basket size divided by the minimum relative support.
    """
    basket_items = baskets.ordinary
    if baskets.oversized is not None:
        basket_items = basket_items.union(
            baskets.oversized.groupBy("basket").agg(
                F.sort_array(F.collect_list("item"))
            )
        )
    empty_prefix = F.slice("items", 1, 0)
    return basket_items.select(
        empty_prefix.alias("stem"),
        F.col("items").alias("tail"),
        F.lit(1).alias("baskets"),
    )


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Emit one row per suffix item, appending it to the prefix and keeping the items after it as the new suffix."""
    exploded = suffixes.select("*", F.posexplode("tail").alias("place", "item"))
    new_suffix = F.slice("tail", F.col("place") + 2, F.size("tail"))
    return exploded.select(
        F.array_append("stem", F.col("item")).alias("stem"),
        new_suffix.alias("tail"),
        "baskets",
    )


def _prune_infrequent(suffixes: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep only the suffix items that form a frequent itemset with their prefix, then merge identical suffixes."""
    is_extendable = F.size("tail") > 1
    extensions = frequent_itemsets.groupBy("stem").agg(
        F.collect_list("item").alias("extensions")
    )
    matched = lookup(
        suffixes.filter(is_extendable),
        extensions.filter(F.size("extensions") > 1),
        "stem",
    )
    pruned = matched.withColumn(
        "tail", F.sort_array(F.array_intersect("extensions", "tail"))
    )
    return (
        pruned.filter(is_extendable)
        .groupBy("stem", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )
