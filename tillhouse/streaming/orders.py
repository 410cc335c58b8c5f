"""Streaming jobs for orders, order updates and order lines, all of which may arrive late or out of order.

Lines are joined to the static tables within each micro-batch, where Spark can split a skewed product or order key
across tasks, which it cannot do in a stateful stream. Orders and running totals are range-partitioned, and each
batch reads only the partitions that it has rows for.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.orders import get_latest_updates
from tillhouse.marts.sales import (
    VALUE_COLUMNS,
    finished_order_ids,
    weight_lines_by_order,
    weight_lines_by_product,
    with_line_values,
)
from tillhouse.operators.grouping import sum_by_key, union_by_name
from tillhouse.operators.ordering import top_per_group
from tillhouse.storage.batches import KeyedTable
from tillhouse.storage.ranges import RangePartitionedTable
from tillhouse.streaming.jobs import StreamJob


class OrderStatus(StreamJob):
    """Maintains the latest state of every order. A late-arriving older update never overwrites a newer one."""

    table = "live_orders"
    inputs = ("order_updates",)
    key = ("order_id",)

    def changes(self, updates: DataFrame) -> DataFrame:
        return get_latest_updates(updates)


class FinishedOrderValue(StreamJob):
    """Computes the value of finished orders from separate order and order line streams.

    An order's value is the sum of its lines times the number of its finished rows. Both are running totals, so only
    one small row is stored per order, whereas a stream-stream join would keep every line in state indefinitely.
    """

    table = "live_order_value"
    inputs = ("shop_orders", "order_items")
    key = ("order_id",)

    def changes(self, orders: DataFrame, order_items: DataFrame) -> DataFrame:
        return union_by_name(
            [
                finished_order_ids(orders).withColumn("copies", F.lit(1)),
                order_items.drop("line_no"),
            ]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_line = F.isnull("copies")
        lines = weight_lines_by_product(
            batch_df.filter(is_line), self.warehouse["products"]
        )
        lines = with_line_values(lines, self.warehouse["coupons"])
        measures = {name: name for name in ("copies", "line_count", *VALUE_COLUMNS)}
        totals_table = KeyedTable(
            self.warehouse, f"{self.table}_sums", self.key, merge=F.sum
        )
        totals_table.upsert(
            sum_by_key(
                union_by_name([batch_df.filter(~is_line), lines]),
                "order_id",
                **measures,
            ),
            batch_id,
        )

        finished_orders = totals_table.last_touched().filter(
            (F.col("copies") > 0) & (F.col("line_count") > 0)
        )
        value_columns = (
            (F.col(name) * F.col("copies")).cast("double").alias(name)
            for name in VALUE_COLUMNS
        )
        super().write_batch(
            finished_orders.select("order_id", *value_columns), batch_id
        )


@dataclass(frozen=True)
class BestSellerLeaderboard(StreamJob):
    """Maintains each day's top ``places`` products by units sold as order lines arrive.

    Returns can drop a product from the leaderboard, so unit totals are stored for all products. Each batch adds to
    the totals and re-ranks only the affected days.
    """

    table = "best_seller_board"
    inputs = ("order_items",)
    key = ("order_date", "rank")

    places: int = 10
    days_per_range: int = 28

    def changes(self, order_items: DataFrame) -> DataFrame:
        return order_items.select("order_id", "product_id", "amount")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = RangePartitionedTable(self.warehouse, "shop_orders", "id").around(
            batch_df, "order_id"
        )
        sale_lines = weight_lines_by_product(
            weight_lines_by_order(batch_df, orders, "order_date"),
            self.warehouse["products"],
        )
        group_keys = ("order_date", "product_id")
        units_table = KeyedTable(
            self.warehouse,
            f"{self.table}_units",
            group_keys,
            merge=F.sum,
            width=self.days_per_range,
        )
        units_table.upsert(sum_by_key(sale_lines, group_keys, units="units"), batch_id)

        leaderboard = top_per_group(
            units_table.last_touched(),
            "order_date",
            [F.desc("units"), F.asc("product_id")],
            self.places,
        )
        super().write_batch(leaderboard, batch_id)
