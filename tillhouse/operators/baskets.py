"""Item co-occurrence counts for baskets of any size.

An ordinary basket is a short array whose pairs are generated locally and partially aggregated before the shuffle,
so the work stays proportional to the number of lines. An oversized basket is never collected into one task. It is
stored as one row per item, and only the pairs needed for an exact result are generated, using a tiled join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import count_by_key, filter_not_null, union_by_name
from tillhouse.operators.joins import anti_join, lookup, semi_join, tiled_join
from tillhouse.operators.ordering import top_per_group
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items, split by size.

    ``ordinary`` has a row per ``basket`` with its sorted ``items``. ``oversized`` has a row per ``basket`` and
    ``item`` with the basket's ``size``, and is ``None`` if there are no such baskets.
    """

    ordinary: DataFrame
    oversized: DataFrame | None

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        basket_col: str,
        item_col: str,
        among: DataFrame | None = None,
        ordinary_lines: int = 512,
    ) -> "Baskets":
        """Group ``lines`` into baskets, keeping only those listed in ``among`` if it is given.

        Lines are counted first, and a basket with more than ``ordinary_lines`` lines is treated as oversized.
        """

        def filter_baskets(df: DataFrame) -> DataFrame:
            return (
                df
                if among is None
                else semi_join(
                    df, among.select(F.col(basket_col).alias("basket")), "basket"
                )
            )

        lines = (
            filter_not_null(lines, basket_col, item_col)
            .select(basket_col, item_col)
            .toDF("basket", "item")
        )
        oversized_ids = materialize(
            lines.groupBy("basket")
            .count()
            .filter(F.col("count") > ordinary_lines)
            .select("basket")
        )
        oversized = None
        if not oversized_ids.isEmpty():
            oversized = materialize(
                _with_basket_sizes(
                    filter_baskets(
                        lines.join(oversized_ids, "basket", "left_semi")
                    ).distinct()
                )
            )
            lines = lines.join(oversized_ids, "basket", "left_anti")
        return cls(materialize(filter_baskets(_collect_basket_items(lines))), oversized)

    def without_rare_items(self, min_support: int) -> "Baskets":
        """Drop items that appear in fewer than ``min_support`` baskets, and any baskets left empty."""
        frequent_items = materialize(
            self.item_counts().filter(F.col("baskets") >= min_support)
        )
        basket_items = self.ordinary.select("basket", F.explode("items").alias("item"))
        ordinary = materialize(
            _collect_basket_items(
                basket_items.join(frequent_items, "item", "left_semi")
            )
        )
        if self.oversized is None:
            return Baskets(ordinary, None)
        oversized = _with_basket_sizes(
            self.oversized.drop("size").join(frequent_items, "item", "left_semi")
        )
        return Baskets(ordinary, materialize(oversized))

    def count(self) -> int:
        """Return the number of baskets."""
        oversized_count = (
            0
            if self.oversized is None
            else self.oversized.select("basket").distinct().count()
        )
        return self.ordinary.count() + oversized_count

    def members(self) -> DataFrame:
        """Return one row per ``basket`` and ``item``, with the basket's ``size``."""
        basket_items = self.ordinary_members()
        return (
            basket_items
            if self.oversized is None
            else basket_items.unionByName(self.oversized)
        )

    def ordinary_members(self) -> DataFrame:
        """Return the ``members`` of the ordinary baskets only."""
        return self.ordinary.select(
            "basket", F.size("items").alias("size"), F.explode("items").alias("item")
        )

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return count_by_key(self.members(), "item", "baskets")

    def pair_counts(self, min_support: int) -> DataFrame:
        """Return pairs (``item`` < ``partner``) that share at least ``min_support`` ``baskets``, with exact counts.

        This uses prefix filtering: the smallest basket a frequent pair shares cannot be among either item's
        ``min_support - 1`` largest. Each item's largest oversized baskets are therefore skipped during pair generation
        and only probed for candidate pairs found elsewhere. A single very large basket thus contributes to the counts
        without generating any pairs.
        """
        pairs = self.ordinary_pairs()
        if self.oversized is not None:
            unpaired = self.largest_oversized(min_support - 1)
            to_pair = materialize(
                anti_join(self.oversized, unpaired, ["basket", "item"])
            )
            oversized_pairs = _generate_item_pairs(to_pair, to_pair).filter(
                F.col("item") < F.col("partner")
            )
            candidates = materialize(_merge_pair_counts(pairs, oversized_pairs))
            pairs = _merge_pair_counts(
                candidates, self._shared_but_unpaired(candidates, unpaired)
            )
        return pairs.filter(F.col("baskets") >= min_support)

    def ordinary_pairs(self) -> DataFrame:
        """Count the ordinary ``baskets`` shared by each pair, where ``item`` < ``partner``."""
        exploded = self.ordinary.select(
            "items", F.posexplode("items").alias("place", "item")
        )
        following_items = F.slice("items", F.col("place") + 2, F.size("items"))
        pairs = exploded.select("item", F.explode(following_items).alias("partner"))
        return pairs.groupBy("item", "partner").agg(F.count("*").alias("baskets"))

    def partner_counts(self) -> DataFrame:
        """Count the distinct ``partners`` that co-occur with each ``item``, omitting items with none.

        Partners in an item's largest oversized basket are counted from its size; only the others are enumerated.
        """
        pairs = symmetrize_pairs(self.ordinary_pairs()).select("item", "partner")
        if self.oversized is None:
            return count_by_key(pairs, "item", "partners")
        largest_baskets = self.largest_oversized(1)
        pairs = pairs.union(
            _generate_item_pairs(
                anti_join(self.oversized, largest_baskets, ["basket", "item"]),
                self.oversized,
            )
        ).distinct()
        oversized_partners = self.oversized.withColumnRenamed("item", "partner")
        remaining_pairs = anti_join(
            pairs.join(largest_baskets, "item", "left"),
            oversized_partners,
            ["basket", "partner"],
        )
        partial_counts = remaining_pairs.select(
            "item", F.lit(1).alias("partners")
        ).union(largest_baskets.select("item", F.col("size") - 1))
        return (
            partial_counts.groupBy("item")
            .agg(F.sum("partners").alias("partners"))
            .filter(F.col("partners") > 0)
        )

    def largest_oversized(self, top_n: int) -> DataFrame:
        """Return the rows of ``oversized`` for each item's ``top_n`` largest baskets."""
        return materialize(
            top_per_group(
                self.oversized, "item", [F.desc("size"), F.col("basket")], top_n
            )
        )

    def _shared_but_unpaired(self, pairs: DataFrame, unpaired: DataFrame) -> DataFrame:
        """Return one row per pair and shared basket in which either item was skipped during pair generation."""

        def find_shared_baskets(unpaired_col: str, other_col: str) -> DataFrame:
            candidates = pairs.select(unpaired_col, other_col).join(
                unpaired.select(F.col("item").alias(unpaired_col), "basket"),
                unpaired_col,
            )
            return semi_join(
                candidates,
                self.oversized.select("basket", F.col("item").alias(other_col)),
                ["basket", other_col],
            )

        return union_by_name(
            [
                find_shared_baskets("item", "partner"),
                find_shared_baskets("partner", "item"),
            ]
        ).distinct()


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row twice: once unchanged and once with ``item`` and ``partner`` swapped."""
    swapped = F.struct(F.col("partner").alias("item"), F.col("item").alias("partner"))
    other_cols = [name for name in pairs.columns if name not in ("item", "partner")]
    return pairs.select(
        F.inline(F.array(F.struct("item", "partner"), swapped)), *other_cols
    )


def _collect_basket_items(lines: DataFrame) -> DataFrame:
    return lines.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def _with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return lookup(basket_items, count_by_key(basket_items, "basket", "size"), "basket")


def _generate_item_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    partners = right.select("basket", F.col("item").alias("partner"))
    pairs = tiled_join(left.select("basket", "item"), partners, "basket")
    return pairs.filter(F.col("item") != F.col("partner")).select("item", "partner")


def _merge_pair_counts(pair_counts: DataFrame, occurrences: DataFrame) -> DataFrame:
    combined = pair_counts.unionByName(
        occurrences.select("item", "partner", F.lit(1).alias("baskets"))
    )
    return combined.groupBy("item", "partner").agg(F.sum("baskets").alias("baskets"))
