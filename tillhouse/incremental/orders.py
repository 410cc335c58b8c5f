"""Apply the order change log to the orders table and its downstream marts.

Orders, order items and marts are range-partitioned by id, so a batch of changes reads and writes only the affected
partitions. The first batch after a full build converts the tables to that layout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.catalog import MARTS
from tillhouse.marts.order_value import finished_order_value
from tillhouse.marts.products import with_product_names
from tillhouse.marts.sales import finished_order_ids, finished_orders, is_finished
from tillhouse.operators.grouping import (
    sum_by_key,
    filter_not_null,
    get_latest_rows,
    union_by_name,
)
from tillhouse.operators.joins import left_join_fill_zero, replace_keys, semi_join
from tillhouse.storage.batches import KeyedTable
from tillhouse.storage.ranges import RangePartitionedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each order's latest update by ``updated_at`` (nulls are earliest), then by highest ``update_id``."""
    return get_latest_rows(updates, "order_id", ["updated_at", "update_id"])


def get_changed_orders(updates: DataFrame) -> DataFrame:
    """Return the latest updates as rows of the orders table, with ``last_update_id`` and ``last_updated_at``."""
    column_mapping = {
        "order_id": "id",
        "update_id": "last_update_id",
        "updated_at": "last_updated_at",
    }
    return get_latest_updates(updates).withColumnsRenamed(column_mapping)


def upsert_orders(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Replace all stored rows of each updated order with its latest update, and return those orders' rows.

    Each order stores its update id and timestamp, so a late-arriving update never overwrites a newer one.
    """
    orders_table = RangePartitionedTable(warehouse, "shop_orders", "id")
    incoming_df = materialize(get_changed_orders(updates))

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        existing_df = union_by_name([existing_df, incoming_df.limit(0)])
        applied_updates = semi_join(
            filter_not_null(existing_df, "last_update_id").select(*incoming_df.columns),
            incoming_df,
            "id",
        )
        latest_df = get_latest_rows(
            union_by_name([applied_updates, incoming_df]),
            "id",
            ["last_updated_at", "last_update_id"],
        )
        return replace_keys(existing_df, latest_df, "id", incoming_df)

    orders_table.change_around(incoming_df, merge_updates)
    return semi_join(orders_table.around(incoming_df), incoming_df, "id")


def reprice_orders(warehouse: Warehouse, changed_orders: DataFrame) -> DataFrame:
    """Incrementally update ``finished_order_value`` from the current rows in ``changed_orders``, and return it.

    Only those orders' lines are repriced. Newly finished orders are added, and orders no longer finished are removed.
    """
    order_ids = changed_orders.select(F.col("id").alias("order_id"))
    order_items = semi_join(
        _read_order_items_in_range(warehouse, order_ids), order_ids, "order_id"
    )
    order_values = finished_order_value(
        order_items,
        finished_orders(changed_orders),
        warehouse["products"],
        warehouse["coupons"],
    )
    RangePartitionedTable(warehouse, "finished_order_value", "order_id").replace_keys(
        order_values, order_ids
    )
    return warehouse["finished_order_value"]


def update_best_sellers(warehouse: Warehouse, changed_orders: DataFrame) -> DataFrame:
    """Incrementally update ``best_sellers`` from the current rows in ``changed_orders``, and return it.

    The first call, and the first after each full build, initializes the totals from the stored orders. Later calls
    only add the lines of newly finished orders and subtract those of orders that are no longer finished. An order's
    lines must not change while it is included in the totals.
    """
    ledger = _SalesLedger(warehouse)
    if "batch" in warehouse.notes("best_sellers"):
        ledger.post()
    else:
        ledger.open()
    ledger.enter(changed_orders)
    ledger.post()
    return warehouse["best_sellers"]


def apply_order_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply a change log batch to the orders and all downstream marts of an existing warehouse.

    The two marts that compare all customers or suppliers are fully rebuilt from the others. Applying a batch is
    idempotent, so an interrupted run can be completed by rerunning it.
    """
    changed_orders = materialize(upsert_orders(warehouse, updates))
    finished_df = finished_orders(changed_orders).to(
        warehouse["finished_orders"].schema
    )
    RangePartitionedTable(warehouse, "finished_orders", "id").replace_keys(
        finished_df, changed_orders
    )
    reprice_orders(warehouse, changed_orders)
    update_best_sellers(warehouse, changed_orders)
    for name in ("best_customers", "best_suppliers"):
        MARTS[name].build(warehouse)


class _SalesLedger:
    """Track which orders count as sold and maintain running totals per product.

    An entry's ``step`` is +1 when its order becomes finished and -1 when it stops being finished. The entries, totals
    and mart each record their last batch id, so the next run can recover from a failure between their writes.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._entries = KeyedTable(
            warehouse, "counted_orders", ("order_id",), merge=F.sum
        )
        self._totals = KeyedTable(warehouse, "units_sold", ("product_id",), merge=F.sum)
        self._mart = RangePartitionedTable(warehouse, "best_sellers", "product_id")

    def open(self) -> None:
        """Initialize the entries, totals and mart from the currently finished orders."""
        finished_ids = finished_order_ids(self._warehouse["shop_orders"]).distinct()
        self._entries.restart(finished_ids.withColumn("step", F.lit(1)), 0)
        self._totals.restart(self._last_entries_per_product(), 0)
        self._mart.replace(self._sellers(self._totals.read()), batch=0)

    def enter(self, orders: DataFrame) -> None:
        """Record a delta for each order whose finished state differs from the ledger's. This is idempotent."""
        by_order = filter_not_null(orders, "id").groupBy(F.col("id").alias("order_id"))
        target_state = by_order.agg(F.max(is_finished()).cast("int").alias("finished"))
        joined_df = left_join_fill_zero(
            target_state, self._entries.read_keys(target_state), "order_id"
        )
        deltas = joined_df.select(
            "order_id", (F.col("finished") - F.col("step")).alias("step")
        ).filter("step != 0")
        self._entries.upsert(deltas, self._entries.last_batch_id() + 1)

    def post(self) -> None:
        """Apply the latest batch of entries to the totals and the mart, unless it has already been applied."""
        batch_id = self._entries.last_batch_id()
        if self._warehouse.notes("best_sellers")["batch"] < batch_id:
            self._totals.upsert(self._last_entries_per_product(), batch_id)
            self._mart.replace_keys(
                self._sellers(self._totals.last_touched()),
                self._totals.last_batch(),
                batch=batch_id,
            )

    def _last_entries_per_product(self) -> DataFrame:
        """Aggregate the latest batch of entries into deltas per product.

        Lines and non-null amounts are also counted, to distinguish a zero sum from all-null amounts and from no lines.
        """
        entries = self._entries.last_batch()
        step = F.col("step")
        amount = F.col("amount")
        delta_columns = {
            "units": step * amount,
            "amounts": F.when(amount.isNotNull(), step),
            "lines": step,
        }
        order_items = _read_order_items_in_range(self._warehouse, entries).select(
            "order_id", "product_id", "amount"
        )
        item_deltas = order_items.join(entries, "order_id").withColumns(delta_columns)
        return sum_by_key(
            item_deltas, "product_id", **{name: name for name in delta_columns}
        )

    def _sellers(self, totals: DataFrame) -> DataFrame:
        sold_products = totals.filter("lines > 0").withColumn(
            "product_purchased", F.when(F.col("amounts") > 0, F.col("units"))
        )
        return with_product_names(sold_products, self._warehouse["products"])


def _read_order_items_in_range(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    return RangePartitionedTable(warehouse, "order_items", "order_id").around(orders)
