"""Reference SQL (DuckDB dialect) for the resumed-refresh and erasure reports."""

from tillhouse.marts import sql as marts

MARTS_REFRESH_RESTART_SQL = f"""
SELECT 'finished_orders' AS table_name, 1 AS built_in_run, count(*) AS row_count, NULL::DOUBLE AS measure
FROM ({marts.FINISHED_ORDERS_SQL})
UNION ALL
SELECT 'finished_order_value', 1, count(*), coalesce(sum(final_value), 0) FROM ({marts.FINISHED_ORDER_VALUE_SQL})
UNION ALL
SELECT 'successful_logins', 1, count(*), NULL FROM ({marts.SUCCESSFUL_LOGINS_SQL})
UNION ALL
SELECT 'customer_login_count', 2, count(*), coalesce(sum(login_count), 0) FROM ({marts.CUSTOMER_LOGIN_COUNT_SQL})
UNION ALL
SELECT 'best_customers', 2, count(*), coalesce(sum(total_purchase), 0) FROM ({marts.BEST_CUSTOMERS_SQL})
UNION ALL
SELECT 'best_sellers', 2, count(*), coalesce(sum(product_purchased), 0) FROM ({marts.BEST_SELLERS_SQL})
UNION ALL
SELECT 'best_suppliers', 2, count(*), coalesce(sum(total_product_purchased), 0) FROM ({marts.BEST_SUPPLIERS_SQL})
"""

_DORMANT_CUSTOMERS_SQL = """
SELECT id FROM customers WHERE id IS NOT NULL
EXCEPT SELECT customer_id FROM login_attempts WHERE login_successful AND attempted_at >= '2024-01-01'
EXCEPT SELECT customer_id FROM shop_orders WHERE created_at >= '2024-01-01'
EXCEPT SELECT customer_id FROM order_updates WHERE created_at >= '2024-01-01'
"""

# Table name -> (source query, customer id column, control total column).
_ERASABLE_TABLES = {
    "customers": ("FROM customers", "id", None),
    "login_attempts": ("FROM login_attempts", "customer_id", None),
    "shop_orders": ("FROM shop_orders", "customer_id", None),
    "order_updates": ("FROM order_updates", "customer_id", None),
    "order_items": ("FROM order_items", None, None),
    "products": ("FROM products", None, None),
    "product_categories": ("FROM product_categories", None, None),
    "suppliers": ("FROM suppliers", None, None),
    "coupons": ("FROM coupons", None, None),
    "finished_orders": (marts.FINISHED_ORDERS_SQL, "customer_id", None),
    "finished_order_value": (marts.FINISHED_ORDER_VALUE_SQL, None, "final_value"),
    "successful_logins": (marts.SUCCESSFUL_LOGINS_SQL, "customer_id", None),
    "customer_login_count": (
        marts.CUSTOMER_LOGIN_COUNT_SQL,
        "customer_id",
        "login_count",
    ),
    "best_customers": (marts.BEST_CUSTOMERS_SQL, "customer_id", "total_purchase"),
    "best_sellers": (marts.BEST_SELLERS_SQL, None, "product_purchased"),
    "best_suppliers": (marts.BEST_SUPPLIERS_SQL, None, "total_product_purchased"),
}

_TABLE_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER ({customer_column or "NULL"} IN (FROM erased)) AS erased_rows,
               count(*) AS row_count, count(DISTINCT {customer_column or "NULL"}) AS customer_count,
               {f"coalesce(sum({measure_column}), 0)" if measure_column else "NULL"}::DOUBLE AS measure
        FROM ({query})"""
    for table, (query, customer_column, measure_column) in _ERASABLE_TABLES.items()
)

ERASURE_REPORT_SQL = f"""
WITH erased AS MATERIALIZED ({_DORMANT_CUSTOMERS_SQL}),
kept_customers AS (FROM customers ANTI JOIN erased USING (id)),
kept_attempts AS (FROM login_attempts ANTI JOIN erased ON customer_id = erased.id),
kept_orders AS (SELECT * REPLACE (if(customer_id IN (FROM erased), NULL, customer_id) AS customer_id) FROM shop_orders),
kept_updates AS (SELECT if(customer_id IN (FROM erased), NULL, customer_id) AS customer_id FROM order_updates)
SELECT table_name, earlier.erased_rows, later.row_count, later.customer_count, later.measure
FROM ({_TABLE_STATS_SQL}) earlier
JOIN (
    WITH customers AS (FROM kept_customers), login_attempts AS (FROM kept_attempts),
         shop_orders AS (FROM kept_orders), order_updates AS (FROM kept_updates)
    FROM ({_TABLE_STATS_SQL})
) later USING (table_name)
"""
