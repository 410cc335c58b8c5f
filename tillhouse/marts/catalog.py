"""Registry of data marts and their input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.marts.customers import (
    best_customers,
    customer_login_count,
    successful_logins,
)
from tillhouse.marts.order_value import finished_order_value
from tillhouse.marts.products import best_sellers, best_suppliers
from tillhouse.marts.sales import finished_orders
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A mart definition. ``derive`` takes the tables named in ``inputs``; ``measure`` is summed as a control total."""

    name: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    measure: str | None = None

    def build(self, warehouse: Warehouse, **metadata: Any) -> DataFrame:
        """Build the mart from its inputs in ``warehouse``, overwrite its table there and return the result."""
        return warehouse.replace(
            self.name,
            self.derive(*(warehouse[table] for table in self.inputs)),
            **metadata
        )


# Listed in topological order: each mart follows its dependencies.
MARTS = {
    mart.name: mart
    for mart in (
        Mart("finished_orders", finished_orders, ("shop_orders",)),
        Mart(
            "finished_order_value",
            finished_order_value,
            ("order_items", "finished_orders", "products", "coupons"),
            measure="final_value",
        ),
        Mart("successful_logins", successful_logins, ("login_attempts",)),
        Mart(
            "customer_login_count",
            customer_login_count,
            ("successful_logins", "customers"),
            measure="login_count",
        ),
        Mart(
            "best_customers",
            best_customers,
            (
                "customer_login_count",
                "customers",
                "finished_order_value",
                "shop_orders",
            ),
            measure="total_purchase",
        ),
        Mart(
            "best_sellers",
            best_sellers,
            ("products", "order_items", "finished_order_value"),
            measure="product_purchased",
        ),
        Mart(
            "best_suppliers",
            best_suppliers,
            ("suppliers", "products", "product_categories", "best_sellers"),
            measure="total_product_purchased",
        ),
    )
}


def get_required_marts(name: str) -> list[Mart]:
    """Return the named mart and all marts it depends on, directly or transitively, in build order."""
    required = {name}
    for mart in reversed(MARTS.values()):
        if mart.name in required:
            required.update(mart.inputs)
    return [mart for mart in MARTS.values() if mart.name in required]


def get_downstream_marts(table: str) -> list[Mart]:
    """Return all marts that depend on ``table``, directly or transitively."""
    downstream: dict[str, Mart] = {}
    for mart in MARTS.values():
        if any(source == table or source in downstream for source in mart.inputs):
            downstream[mart.name] = mart
    return list(downstream.values())
