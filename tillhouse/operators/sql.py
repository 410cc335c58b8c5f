"""Reference SQL for the operator queries (DuckDB dialect)."""

MERGE_INNER_SQL = """
SELECT p.id AS product_id, p.supplier_id, p.category_id, c.name AS category_name
FROM products p JOIN product_categories c ON p.category_id IS NOT DISTINCT FROM c.id
"""

GROUP_FIRST_SQL = """
SELECT order_id,
       first(product_id ORDER BY line_no NULLS LAST, product_id) FILTER (product_id IS NOT NULL) AS product_id,
       first(amount ORDER BY line_no NULLS LAST, amount) FILTER (amount IS NOT NULL) AS amount,
       first(coupon_id ORDER BY line_no NULLS LAST, coupon_id) FILTER (coupon_id IS NOT NULL) AS coupon_id
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""

DISTINCT_VALUES_SQL = (
    "SELECT DISTINCT customer_id FROM login_attempts WHERE login_successful"
)

SORT_MULTI_KEY_SQL = """
SELECT row_number() OVER (
           ORDER BY customer_id NULLS LAST, created_at DESC NULLS LAST, id NULLS LAST, status NULLS LAST
       ) AS "position", id, customer_id, status, created_at
FROM shop_orders
"""

ROW_APPLY_SQL = """
SELECT i.order_id, i.line_no, i.product_id, p.name || '(' || i.amount || ')' AS label
FROM order_items i JOIN products p ON p.id = i.product_id
"""

GROUP_APPLY_SQL = """
SELECT order_id, coalesce(string_agg(product_id::VARCHAR, ', ' ORDER BY product_id), '') AS product_list
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""
