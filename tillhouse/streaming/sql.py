"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables, computed over their full input."""

from tillhouse.marts.sql import FINISHED_ORDER_VALUE_SQL, SALE_LINES_SQL

DISTINCT_SUCCESSFUL_LOGINS_SQL = (
    "SELECT DISTINCT * FROM login_attempts WHERE login_successful"
)

FAILED_LOGIN_ALERTS_SQL = """
SELECT customer_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) FILTER (NOT login_successful) AS failures, count(*) FILTER (login_successful) AS successes
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, attempted_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM login_attempts WHERE customer_id IS NOT NULL AND attempted_at IS NOT NULL
)
GROUP BY customer_id, window_start HAVING failures >= 5
"""

ORDER_TOTALS_SQL = (
    f"SELECT * EXCLUDE (products_ordered) FROM ({FINISHED_ORDER_VALUE_SQL})"
)

BEST_SELLER_BOARD_SQL = f"""
SELECT order_date, row_number() OVER (PARTITION BY order_date ORDER BY units DESC, product_id)::INTEGER AS rank,
       product_id, units
FROM (
    SELECT order_date, product_id, coalesce(sum(amount), 0)::BIGINT AS units
    FROM ({SALE_LINES_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
"""
