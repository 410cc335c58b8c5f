"""Plain SQL (DuckDB dialect) that fully recomputes the tables with the change log applied."""

from tillhouse.marts.sql import BEST_SELLERS_SQL, FINISHED_ORDER_VALUE_SQL

LATEST_UPDATES_SQL = """
SELECT order_id, update_id, customer_id, status, created_at, updated_at
FROM order_updates WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
"""

UPDATED_ORDERS_SQL = f"""
SELECT id, customer_id, status, created_at, NULL::BIGINT AS last_update_id
FROM shop_orders WHERE NOT EXISTS (FROM order_updates WHERE order_id = id)
UNION ALL
SELECT order_id, customer_id, status, created_at, update_id FROM ({LATEST_UPDATES_SQL})
"""

_UPDATED_ORDERS_SQL_TEMPLATE = f"WITH updated AS ({UPDATED_ORDERS_SQL}) FROM (WITH shop_orders AS (FROM updated) FROM ({{}}))"

UPDATED_ORDER_VALUE_SQL = _UPDATED_ORDERS_SQL_TEMPLATE.format(FINISHED_ORDER_VALUE_SQL)

UPDATED_BEST_SELLERS_SQL = _UPDATED_ORDERS_SQL_TEMPLATE.format(BEST_SELLERS_SQL)
