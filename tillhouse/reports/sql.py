"""Reference SQL (DuckDB dialect) for the exact reports."""

from tillhouse.marts.sql import FINISHED_LINES_SQL, SALE_LINES_SQL

SALES_FACTS_SQL = f"""
SELECT order_id, line_no, order_date, customer_id, product_id, supplier_id, category_id, coupon_id, amount,
       total_value::DOUBLE AS total_value, net::DOUBLE AS net_value
FROM ({SALE_LINES_SQL})
"""

# Maps each dimension to its attribute columns and a query for the foreign keys that reference it.
_DIMENSIONS = {
    "customers": (
        ("first_name", "last_name", "gender", "address", "zip_code"),
        "SELECT customer_id FROM login_attempts UNION SELECT customer_id FROM shop_orders",
    ),
    "products": (
        ("name", "price", "supplier_id", "category_id"),
        "SELECT product_id FROM order_items",
    ),
    "suppliers": (("name", "country"), "SELECT supplier_id FROM products"),
    "product_categories": (("name",), "SELECT category_id FROM products"),
}

DIMENSION_ROWS_SQL = " UNION ALL BY NAME ".join(
    f"""(SELECT '{source}' AS dimension, ids.id, count(own.id) OVER (PARTITION BY ids.id) AS source_rows,
                {", ".join(attributes)}
         FROM (SELECT id FROM {source} UNION {foreign_keys_sql}) ids LEFT JOIN {source} own ON own.id = ids.id
         WHERE ids.id IS NOT NULL
         QUALIFY 1 = row_number() OVER (
             PARTITION BY ids.id
             ORDER BY {" + ".join(f"({name} IS NULL)::INT" for name in attributes)}, {", ".join(attributes)}
         ))"""
    for source, (attributes, foreign_keys_sql) in _DIMENSIONS.items()
)

DAILY_REVENUE_SQL = f"""
WITH days AS (
    SELECT order_date, count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0)::BIGINT AS units,
           coalesce(sum(net), 0) AS net
    FROM ({SALE_LINES_SQL}) WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT order_date, order_count, units, net::DOUBLE AS revenue,
       (SELECT sum(net) FROM days WHERE order_date BETWEEN d.order_date - 6 AND d.order_date)::DOUBLE AS revenue_7d,
       (SELECT sum(net) FROM days WHERE order_date <= d.order_date)::DOUBLE AS revenue_to_date
FROM days d
"""

REVENUE_ROLLUP_SQL = f"""
SELECT (3 - grouping(order_month) - grouping(category_id) - grouping(country))::INTEGER AS depth,
       order_month, category_id, country, count(*) AS line_count,
       coalesce(sum(amount), 0)::BIGINT AS units, coalesce(sum(net), 0)::DOUBLE AS revenue
FROM (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
           (SELECT min(country) FROM suppliers WHERE id = supplier_id) AS country
    FROM ({SALE_LINES_SQL})
)
GROUP BY ROLLUP (order_month, category_id, country) HAVING count(*) > 0
"""

COUPON_EFFECTIVENESS_SQL = f"""
SELECT coupon_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS buyers, coalesce(sum(amount), 0)::BIGINT AS units,
       coalesce(sum(line.total_value), 0)::DOUBLE AS total_value,
       coalesce(sum(line.total_value - net), 0)::DOUBLE AS discount, coalesce(sum(net), 0)::DOUBLE AS revenue
FROM ({SALE_LINES_SQL}) line GROUP BY coupon_id
"""

ORDER_STATUS_BY_MONTH_SQL = """
SELECT order_month, status, count(*) AS order_count, count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS share
FROM (SELECT date_trunc('month', created_at)::DATE AS order_month, status FROM shop_orders)
GROUP BY order_month, status
"""

ORDER_STATUS_TRANSITIONS_SQL = """
SELECT status AS from_status, to_status, count(*) AS transitions, avg(millis) / 3600000 AS mean_hours
FROM (
    SELECT status, lead(status) OVER entries AS to_status, lead(logged) OVER entries - logged AS millis
    FROM (SELECT DISTINCT *, epoch_ms(date_trunc('millisecond', updated_at)) AS logged FROM order_updates)
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    WINDOW entries AS (PARTITION BY order_id ORDER BY updated_at, update_id)
)
WHERE millis IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id)::INTEGER AS rank,
       category_name, product_id, units
FROM (SELECT category_id, product_id, coalesce(sum(amount), 0)::BIGINT AS units FROM ({SALE_LINES_SQL}) GROUP BY ALL)
JOIN (SELECT id AS category_id, min(name) AS category_name FROM product_categories GROUP BY id) USING (category_id)
QUALIFY rank <= 10
"""

PRODUCT_ABC_CLASSES_SQL = f"""
SELECT product_id, earned::DOUBLE AS revenue, rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - earned) * 5 < overall * 4 THEN 'A'
            WHEN (so_far - earned) * 20 < overall * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best AS rank, sum(earned) OVER best AS so_far, sum(earned) OVER () AS overall
    FROM (SELECT product_id, sum(net) AS earned FROM ({SALE_LINES_SQL}) GROUP BY product_id HAVING earned > 0)
    WINDOW best AS (ORDER BY earned DESC, product_id)
)
"""

SUPPLIER_SCORECARD_SQL = f"""
SELECT supplier_id, listed_products, count(DISTINCT product_id) AS sold_products, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(amount), 0)::BIGINT AS units, coalesce(sum(net), 0)::DOUBLE AS revenue,
       revenue / nullif(sum(sum(net)) OVER (), 0)::DOUBLE AS revenue_share
FROM (SELECT supplier_id, count(DISTINCT id) AS listed_products FROM products WHERE supplier_id IS NOT NULL GROUP BY 1)
LEFT JOIN ({SALE_LINES_SQL}) USING (supplier_id)
GROUP BY supplier_id, listed_products
"""

UNSOLD_PRODUCTS_SQL = f"""
SELECT id AS product_id, name AS product_name, price, supplier_id,
       (SELECT count(*) FROM order_items line WHERE line.product_id = products.id) AS other_lines
FROM products
WHERE id IS NOT NULL AND NOT EXISTS (FROM ({FINISHED_LINES_SQL}) line WHERE line.product_id = products.id)
"""

PRODUCT_RETURN_RATES_SQL = """
SELECT product_id, n AS orders, returned AS "returns", p AS return_rate,
       greatest((p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n), 0)
           AS return_rate_at_least
FROM (
    SELECT product_id, count(DISTINCT id) AS n, count(DISTINCT id) FILTER (status = 'RETURNED') AS returned,
           returned / n AS p, 1.96::DOUBLE AS z
    FROM order_items JOIN shop_orders ON id = order_id
    WHERE status IN ('FINISHED', 'RETURNED') AND product_id IS NOT NULL GROUP BY product_id
)
"""

SALES_BY_ZIP_AND_GENDER_SQL = f"""
SELECT zip_code, gender, count(DISTINCT id) AS customer_count, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(net), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT id, zip_code, gender FROM customers WHERE id IS NOT NULL)
LEFT JOIN ({SALE_LINES_SQL}) ON customer_id = id
GROUP BY zip_code, gender
"""

CUSTOMER_RFM_SQL = f"""
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS frequency, coalesce(sum(net), 0) AS spent
    FROM ({SALE_LINES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
"""

COHORT_RETENTION_SQL = """
WITH visits AS (
    SELECT customer_id, created_at,
           date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM shop_orders WHERE status = 'FINISHED' AND customer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM visits JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY 1)
     USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

REVENUE_BY_BUYER_STANDING_SQL = f"""
WITH months AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month, sum(net) AS spent
    FROM ({SALE_LINES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT order_month, CASE WHEN gap IS NULL THEN 'new' WHEN gap = 1 THEN 'retained' ELSE 'won_back' END AS standing,
       count(*) AS buyers, coalesce(sum(spent), 0)::DOUBLE AS revenue
FROM (
    SELECT *, (SELECT min(date_diff('month', order_month, m.order_month)) FROM months
               WHERE customer_id = m.customer_id AND order_month < m.order_month) AS gap
    FROM months m
)
GROUP BY ALL
"""

DAILY_LOGIN_ACTIVITY_SQL = """
WITH active AS (SELECT DISTINCT customer_id, attempted_at::DATE AS seen FROM login_attempts WHERE login_successful)
SELECT *, (SELECT count(DISTINCT customer_id) FROM active WHERE seen BETWEEN login_date - 29 AND login_date)
              AS active_customers_30d
FROM (
    SELECT attempted_at::DATE AS login_date, count(*) AS attempts, count(*) FILTER (login_successful) AS successes,
           count(*) FILTER (NOT login_successful) AS failures,
           count(DISTINCT customer_id) FILTER (login_successful) AS active_customers
    FROM login_attempts WHERE attempted_at IS NOT NULL GROUP BY login_date
)
"""

LOGIN_SESSIONS_SQL = """
SELECT customer_id, min(attempted_at) AS started_at, max(attempted_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (login_successful) AS successes
FROM (
    SELECT *, count(*) FILTER (attempted_at > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY attempted_at) AS visit
    FROM (
        SELECT *, lag(attempted_at) OVER (PARTITION BY customer_id ORDER BY attempted_at) AS previous
        FROM login_attempts WHERE customer_id IS NOT NULL AND attempted_at IS NOT NULL
    )
)
GROUP BY customer_id, visit
"""

FAILED_LOGIN_STREAKS_SQL = """
SELECT customer_id, min(attempted_at) AS first_at, max(attempted_at) FILTER (NOT login_successful) AS last_at,
       count(*) FILTER (NOT login_successful) AS failures,
       min(attempted_at) FILTER (login_successful) AS next_success_at
FROM (
    SELECT *, count(*) FILTER (login_successful) OVER (
        PARTITION BY customer_id ORDER BY attempted_at, login_successful
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_successes
    FROM (SELECT DISTINCT * FROM login_attempts)
    WHERE customer_id IS NOT NULL AND attempted_at IS NOT NULL AND login_successful IS NOT NULL
)
GROUP BY customer_id, earlier_successes HAVING failures >= 5
"""

ORDER_LAST_LOGIN_SQL = """
SELECT o.id AS order_id, o.customer_id, o.created_at, a.attempted_at AS last_login_at
FROM shop_orders o
ASOF LEFT JOIN (SELECT * FROM login_attempts WHERE login_successful AND attempted_at IS NOT NULL) a
     ON a.customer_id = o.customer_id AND a.attempted_at <= o.created_at
"""

LOGIN_TO_ORDER_CONVERSION_SQL = """
SELECT attempted_at::DATE AS login_date, count(*) AS logins, count(*) FILTER (orders > 0) AS converted,
       count(*) FILTER (any_finished) AS finished, converted / logins AS conversion_rate
FROM (
    SELECT a.customer_id, attempted_at, count(created_at) AS orders, bool_or(status = 'FINISHED') AS any_finished
    FROM login_attempts a
    LEFT JOIN shop_orders o
         ON o.customer_id = a.customer_id AND created_at BETWEEN attempted_at AND attempted_at + INTERVAL 60 MINUTE
    WHERE login_successful AND a.customer_id IS NOT NULL AND attempted_at IS NOT NULL
    GROUP BY a.customer_id, attempted_at
)
GROUP BY login_date
"""
