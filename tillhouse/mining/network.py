"""Algorithms on the co-purchase graph, where an edge's weight is the number of baskets containing both products.

Edges from ordinary baskets are materialized once, so each iteration only shuffles node states. Edges from oversized
baskets are never enumerated: messages are summed per basket, and each member receives that sum minus its own
contribution. The result is equivalent, at a cost linear in the number of order lines.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.grouping import count_by_key, sum_by_key, union_by_name
from tillhouse.operators.joins import (
    anti_join,
    left_join_fill_zero,
    lookup,
    with_match_flag,
    tiled_join,
)
from tillhouse.operators.links import LinkBlock, Links, find_run_starts
from tillhouse.operators.ordering import top_per_group
from tillhouse.storage.scratch import materialize

_CANDIDATE_COLUMNS = ("item", "strength", "current", "community", "volume")


def centrality(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each non-isolated product's degree (``neighbours``) and weighted PageRank ``score``. Scores sum to 1."""
    strengths = _compute_node_strengths(baskets)
    links = Links.of(baskets)
    uniform_score = 1 / max(strengths.count(), 1)
    scores = strengths.withColumn("score", F.lit(uniform_score))
    for _ in range(iterations):
        shares = scores.select(
            "item", (F.col("score") / F.col("strength")).alias("share")
        )
        contributions = union_by_name(
            [strengths, _propagate_shares(baskets, links, shares)]
        )
        score = (1 - damping) * uniform_score + damping * F.sum("received")
        scores = materialize(
            contributions.groupBy("item").agg(
                F.max("strength").alias("strength"), score.alias("score")
            )
        )
    scored = baskets.partner_counts().join(scores, "item")
    return scored.select("item", "partners", "score").toDF(
        "product_id", "neighbours", "score"
    )


def detect_communities(baskets: Baskets, tolerance: float = 0.01) -> DataFrame:
    """Assign a ``community_id`` to every ``product_id`` in a basket using modularity-based label propagation.

    Each product starts in its own community. In each iteration it moves to the neighbouring community with the
    highest modularity gain (Barber and Clark, 2009), which stops best sellers from merging everything into one
    community. Neighbours can oscillate by swapping labels, so the first iteration, and any that follows one without
    improvement, only allows moves to lower ids. The loop stops once the relative modularity improvement over two
    consecutive iterations is at most ``tolerance``, and the best assignment is returned.

    Each basket adds the same weight to all its product pairs, regardless of basket size or duplicate lines.
    """
    nodes = _compute_node_strengths(baskets).withColumn("community", F.col("item"))
    links = Links.of(baskets)
    (total_strength,) = nodes.agg(F.sum("strength")).first()
    primary_baskets = (
        None
        if baskets.oversized is None
        else baskets.largest_oversized(1).select("basket", "item")
    )

    states, modularities = [], []

    def has_plateaued(iterations: int) -> bool:
        best = max(modularities)
        return len(modularities) > iterations and best - max(
            modularities[:-iterations]
        ) <= tolerance * abs(best)

    while total_strength:
        community_weights = _compute_community_weights(
            baskets, links, primary_baskets, nodes, total_strength
        )
        assignments = _select_best_communities(community_weights, total_strength)
        metrics = Observation()
        assignments = materialize(
            assignments.observe(
                metrics, *(F.sum(name).alias(name) for name in ("inside", "by_chance"))
            )
        )
        states.append(nodes)
        modularities.append(
            metrics.get["inside"] / total_strength
            - int(metrics.get["by_chance"]) / total_strength**2
        )
        if has_plateaued(2):
            nodes = states[modularities.index(max(modularities))]
            break
        next_community = (
            F.least("best", "current")
            if len(states) == 1 or has_plateaued(1)
            else F.col("best")
        )
        nodes = assignments.select(
            "item", "strength", next_community.alias("community")
        )

    products = baskets.item_counts().join(nodes, "item", "left")
    return products.select(
        F.col("item").alias("product_id"),
        F.coalesce("community", "item").alias("community_id"),
    )


def _compute_node_strengths(baskets: Baskets) -> DataFrame:
    """Compute the strength (total edge weight) of each non-isolated ``item``."""
    return materialize(
        sum_by_key(_filter_linked_members(baskets.members()), "item", strength="links")
    )


def _filter_linked_members(members: DataFrame) -> DataFrame:
    """Keep the members of multi-item baskets, with their edge count within the basket as ``links``."""
    return members.filter(F.col("size") > 1).select(
        "basket", "item", (F.col("size") - 1).alias("links")
    )


def _propagate_shares(baskets: Baskets, links: Links, shares: DataFrame) -> DataFrame:
    """Send each node's ``share`` along its edges, returning one or more partial ``received`` sums per ``item``."""
    ordinary = links.visit(
        shares,
        _propagate_shares_in_block,
        f"item {dict(shares.dtypes)['item']}, received double",
    )
    if baskets.oversized is None:
        return ordinary
    oversized = _filter_linked_members(baskets.oversized).join(shares, "item")
    with_basket_totals = lookup(
        oversized, sum_by_key(oversized, "basket", pool="share"), "basket"
    )
    return ordinary.union(
        with_basket_totals.select("item", F.col("pool") - F.col("share"))
    )


def _propagate_shares_in_block(block: LinkBlock) -> pa.Table:
    starts = find_run_starts(block.item)
    received = np.add.reduceat(
        block.weight * block.states["share"].to_numpy()[block.partner], starts
    )
    return pa.table(
        {"item": block.states["item"].take(block.item[starts]), "received": received}
    )


def _compute_community_weights(
    baskets: Baskets,
    links: Links,
    primary_baskets: DataFrame | None,
    nodes: DataFrame,
    total_strength: int,
) -> DataFrame:
    """Compute the total edge weight (``pull``) from each ``item`` to other members of each candidate ``community``.

    Rows also include the item's ``strength`` and ``current`` community, and the candidate community's ``volume``.

    An item's primary basket (its largest oversized basket) may span too many communities to evaluate them all.
    Among communities with the same member count in that basket, only the one with the lowest volume can be optimal,
    or the second lowest if the first is the item's own. The primary basket generates only these candidates, but its
    weight is added to every candidate regardless of source.
    """
    states = lookup(nodes, _compute_community_volumes(nodes), "community")
    id_type = dict(nodes.dtypes)["item"]
    block_fn = partial(
        _compute_community_weights_in_block, total_strength=total_strength
    )
    schema = f"item {id_type}, strength bigint, current {id_type}, community {id_type}, volume bigint, pull bigint"
    if primary_baskets is None:
        partial_weights = links.visit(
            states.withColumn("has_home", F.lit(False)), block_fn, schema
        )
        return sum_by_key(partial_weights, _CANDIDATE_COLUMNS, pull="pull")

    candidate_dfs = [
        links.visit(
            with_match_flag(states, primary_baskets, "item", "has_home"),
            block_fn,
            schema,
        )
    ]
    oversized_members = _filter_linked_members(baskets.oversized).join(nodes, "item")
    candidate_dfs.append(oversized_members.withColumn("pull", F.lit(-1)))
    member_counts = materialize(
        count_by_key(oversized_members, ["basket", "community"], "pull")
    )
    with_volumes = lookup(member_counts, _compute_community_volumes(nodes), "community")
    lowest_volume = top_per_group(
        with_volumes, ["basket", "pull"], [F.asc("volume"), F.desc("community")], 2
    )
    candidate_dfs.append(
        lookup(primary_baskets, lowest_volume.select("basket", "community"), "basket")
    )
    candidate_dfs.append(
        tiled_join(
            anti_join(
                baskets.oversized.drop("size"), primary_baskets, ["basket", "item"]
            ),
            member_counts,
            "basket",
        )
    )
    candidates = sum_by_key(
        union_by_name(candidate_dfs), ["item", "community"], elsewhere="pull"
    ).join(primary_baskets, "item", "left")
    with_primary_counts = left_join_fill_zero(
        candidates, member_counts, ["basket", "community"]
    )
    weights = with_primary_counts.select(
        "item", "community", (F.col("elsewhere") + F.col("pull")).alias("pull")
    )
    return lookup(weights, _compute_community_volumes(nodes), "community").join(
        nodes.withColumnRenamed("community", "current"), "item"
    )


def _compute_community_weights_in_block(
    block: LinkBlock, total_strength: int
) -> pa.Table:
    """Sum the edge weights in one block by item and candidate community.

    For items with no edges outside the block, only the current and highest-gain communities are kept.
    """
    states = block.states
    communities = (
        states["community"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    candidate_keys = block.item * len(states) + communities[block.partner]
    sort_order = np.argsort(candidate_keys, kind="stable")
    starts = find_run_starts(candidate_keys[sort_order])
    weight = np.add.reduceat(block.weight[sort_order], starts, dtype=np.int64)
    item = block.item[starts]
    neighbour = block.partner[sort_order[starts]]

    is_current = communities[item] == communities[neighbour]
    strength = states["strength"].to_numpy()[item]
    gain = weight - strength * (
        (states["volume"].to_numpy()[neighbour] - is_current * strength)
        / total_strength
    )
    max_gain = np.full(len(states), -np.inf)
    np.maximum.at(max_gain, item, gain)
    has_external_edges = block.divided | states["has_home"].to_numpy()
    keep_mask = is_current | (gain == max_gain[item]) | has_external_edges[item]
    item_states = states.select(["item", "strength", "community"]).take(item[keep_mask])
    candidates = states.select(["community", "volume"]).take(neighbour[keep_mask])
    return pa.table(
        [*item_states.columns, *candidates.columns, weight[keep_mask]],
        names=[*_CANDIDATE_COLUMNS, "pull"],
    )


def _select_best_communities(
    community_weights: DataFrame, total_strength: int
) -> DataFrame:
    """Return each item's ``current`` and highest-gain (``best``) community.

    ``inside`` and ``by_chance`` are the unnormalized observed and expected modularity terms for the current one.
    """
    is_current = F.col("community") == F.col("current")
    volume_without_item = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    gain = F.col("pull") - F.col("strength") * (volume_without_item / total_strength)
    return community_weights.groupBy("item", "strength", "current").agg(
        F.max(F.struct(gain, is_current, -F.col("volume"), "community"))
        .getField("community")
        .alias("best"),
        F.sum(F.when(is_current, F.col("pull"))).alias("inside"),
        F.sum(
            F.when(is_current, F.col("strength").cast("decimal(18)") * F.col("volume"))
        ).alias("by_chance"),
    )


def _compute_community_volumes(nodes: DataFrame) -> DataFrame:
    return sum_by_key(nodes, "community", volume="strength")


def compare_with_categories(members: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's ``category_id``, and its community's size, main category and that category's share."""
    categories = products.groupBy(F.col("id").alias("product_id")).agg(
        F.min("category_id").alias("category_id")
    )
    members = materialize(members.join(categories, "product_id", "left"))
    main_category = F.min(
        F.when(
            F.col("category_id").isNotNull(),
            F.struct(-F.col("count"), "category_id", "count"),
        )
    )
    profiles = (
        members.groupBy("community_id", "category_id")
        .count()
        .groupBy("community_id")
        .agg(
            F.sum("count").alias("community_size"),
            main_category.getField("category_id").alias("main_category_id"),
            safe_divide(main_category.getField("count"), F.sum("count")).alias(
                "main_category_share"
            ),
        )
    )
    return lookup(members, profiles, "community_id").select(
        *members.columns, *profiles.columns[1:]
    )
