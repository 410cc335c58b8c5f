"""A shared order-line join for runs that rebuild the marts with different coupons."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.marts.catalog import MARTS, Mart
from tillhouse.marts.order_value import finished_order_value, joined_lines
from tillhouse.marts.products import best_sellers
from tillhouse.storage.scratch import materialize_by_key, releasing_shuffles


def get_marts_with_shared_join() -> dict[str, Mart]:
    """Return a copy of ``MARTS`` in which builds from the same lines, orders and products reuse one join.

    Materializing the join costs more than it saves in a single build, so use this only for two or more builds.
    """
    join_cache = _SharedJoinCache()
    overrides = {
        "finished_order_value": partial(
            finished_order_value, join_lines=join_cache.joined
        ),
        "best_sellers": join_cache.best_sellers,
    }
    return {
        name: replace(mart, derive=overrides.get(name, mart.derive))
        for name, mart in MARTS.items()
    }


class _SharedJoinCache:
    """Caches the joined lines in a scratch table and tracks the source DataFrames they were built from."""

    def __init__(self):
        self._sources: dict[str, DataFrame] = {}
        self._lines: DataFrame | None = None

    def joined(
        self,
        order_items: DataFrame,
        finished: DataFrame,
        products: DataFrame,
        coupon_range: tuple[int, int],
    ) -> DataFrame:
        sources = {
            "order_items": order_items,
            "finished": finished,
            "products": products,
        }
        if not self._joined_from(**sources):
            with releasing_shuffles(order_items.sparkSession):
                self._lines = materialize_by_key(
                    joined_lines(**sources, honoured=coupon_range), "order_id"
                )
            self._sources = sources
        return self._lines

    def best_sellers(
        self, products: DataFrame, order_items: DataFrame, order_value: DataFrame
    ) -> DataFrame:
        if self._joined_from(order_items=order_items, products=products):
            return best_sellers(products, self._lines, order_value, per_listing=True)
        return best_sellers(products, order_items, order_value)

    def _joined_from(self, **tables: DataFrame) -> bool:
        # Each table write goes to a new directory, so semantically equal scans read the same data.
        return bool(self._sources) and all(
            df.sameSemantics(self._sources[name]) for name, df in tables.items()
        )
