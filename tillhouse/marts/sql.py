"""Reference SQL (DuckDB dialect) that defines each mart in terms of the source tables."""

FINISHED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'FINISHED'"

FINISHED_LINES_SQL = f"SELECT * FROM order_items WHERE order_id IN (SELECT id FROM ({FINISHED_ORDERS_SQL}))"

SALE_LINES_SQL = f"""
SELECT *, total_value - discount AS net
FROM (
    SELECT line.*, sale.customer_id, sale.created_at::DATE AS order_date,
           item.name, item.supplier_id, item.category_id,
           line.amount * item.price::DECIMAL(30, 2) AS total_value,
           CASE WHEN line.coupon_id BETWEEN 1 AND 10
                THEN total_value * (SELECT discount_percent FROM coupons WHERE id = line.coupon_id) * 0.01
                ELSE 0 END AS discount
    FROM ({FINISHED_ORDERS_SQL}) sale
    JOIN order_items line ON line.order_id = sale.id
    JOIN products item ON item.id = line.product_id
)
"""

FINISHED_ORDER_VALUE_SQL = f"""
SELECT order_id,
       string_agg(label, ', ' ORDER BY line_no NULLS LAST, label) AS products_ordered,
       coalesce(sum(total_value), 0)::DOUBLE AS total_value,
       coalesce(sum(discount), 0)::DOUBLE AS discount,
       coalesce(sum(net), 0)::DOUBLE AS final_value
FROM (SELECT *, name || '(' || amount || ')' AS label FROM ({SALE_LINES_SQL}))
GROUP BY order_id
"""

SUCCESSFUL_LOGINS_SQL = "SELECT * FROM login_attempts WHERE login_successful"

CUSTOMER_LOGIN_COUNT_SQL = f"""
SELECT counts.*, customers.* EXCLUDE (id)
FROM (SELECT customer_id, count(*) AS login_count FROM ({SUCCESSFUL_LOGINS_SQL}) GROUP BY customer_id) counts
JOIN customers ON customers.id = counts.customer_id
"""

BEST_CUSTOMERS_SQL = f"""
WITH spend AS (
    SELECT shop_orders.customer_id, sum(net) AS spent
    FROM ({SALE_LINES_SQL}) line JOIN shop_orders ON shop_orders.id = line.order_id
    GROUP BY ALL
)
SELECT c.id AS customer_id, c.first_name, c.last_name, login_count, coalesce(spent, 0)::DOUBLE AS total_purchase,
       row_number() OVER (
           ORDER BY login_count DESC, coalesce(spent, 0) DESC, c.id, c.first_name NULLS LAST, c.last_name NULLS LAST
       ) AS rank
FROM ({CUSTOMER_LOGIN_COUNT_SQL}) counts
JOIN customers c ON c.id = counts.customer_id
LEFT JOIN spend ON spend.customer_id = c.id
"""

BEST_SELLERS_SQL = f"""
SELECT product_id, name AS product_name, product_purchased
FROM (SELECT product_id, sum(amount)::BIGINT AS product_purchased FROM ({FINISHED_LINES_SQL}) GROUP BY ALL) sold
JOIN products ON products.id = sold.product_id
"""

BEST_SUPPLIERS_SQL = f"""
WITH fortes AS (
    SELECT p.supplier_id, c.name AS forte
    FROM products p JOIN product_categories c ON c.id = p.category_id AND c.name IS NOT NULL
    GROUP BY p.supplier_id, c.id, c.name
    QUALIFY row_number() OVER (PARTITION BY p.supplier_id ORDER BY count(*) DESC, c.id, c.name) = 1
), sold AS (
    SELECT supplier_id, sum(product_purchased) AS units
    FROM ({BEST_SELLERS_SQL}) JOIN products ON id = product_id GROUP BY ALL
)
SELECT s.id AS supplier_id, s.name AS supplier_name, s.country AS supplier_country, forte,
       coalesce(units, 0)::BIGINT AS total_product_purchased
FROM suppliers s JOIN fortes ON fortes.supplier_id = s.id LEFT JOIN sold ON sold.supplier_id = s.id
"""
