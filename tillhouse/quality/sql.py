"""Reference SQL (DuckDB dialect) for the data quality checks."""

from pyspark.sql.types import StringType

from tillhouse.marts.sql import (
    BEST_SELLERS_SQL,
    BEST_SUPPLIERS_SQL,
    FINISHED_LINES_SQL,
    SALE_LINES_SQL,
)
from tillhouse.quality.profiling import FOREIGN_KEYS, TABLES_WITH_IDS
from tillhouse.schemas import SOURCE_SCHEMAS

_NORMALIZE_SQL_TEMPLATE = (
    r"trim(regexp_replace(lower({}), '[ \t\r\n]+', ' ', 'g'), ' ')"
)

SOURCE_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({field.name} IS NULL) AS null_count,
           count(*) FILTER ({field.dataType == StringType()} AND trim({field.name}::VARCHAR, ' ') = '') AS blank_count,
           count(DISTINCT {field.name}) AS distinct_count
    FROM {table}
    """ for table, schema in SOURCE_SCHEMAS.items() for field in schema)

DUPLICATE_KEYS_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, id, count(*) AS row_count, count(DISTINCT whole_row) AS versions
    FROM {table} whole_row WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    """ for table in TABLES_WITH_IDS)

ORPHAN_REFERENCES_SQL = "UNION ALL".join(f"""
    SELECT '{table}.{column}' AS reference, count(*) AS row_count, count(*) FILTER (held IS NULL) AS null_rows,
           count(held) FILTER (NOT known) AS orphan_rows, count(DISTINCT held) FILTER (NOT known) AS orphan_keys
    FROM (SELECT {column} AS held, EXISTS (FROM {target} WHERE {target}.id = {table}.{column}) AS known FROM {table})
    """ for table, column, target in FOREIGN_KEYS)

QUARANTINED_ORDER_ITEMS_SQL = """
SELECT * FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM shop_orders WHERE id = order_id) THEN 'unknown_order'
        WHEN NOT EXISTS (FROM products WHERE id = product_id) THEN 'unknown_product'
        WHEN amount IS NULL OR amount < 1 THEN 'bad_amount'
        WHEN coupon_id IS NOT NULL AND NOT EXISTS (FROM coupons WHERE id = coupon_id) THEN 'unknown_coupon'
        WHEN row_number() OVER (PARTITION BY order_id, line_no, product_id, amount, coupon_id) > 1 THEN 'repeated'
    END AS reason
    FROM order_items
) WHERE reason IS NOT NULL
"""

INCOMPLETE_ORDER_VALUES_SQL = """
WITH checked AS (
    SELECT order_id, CASE
        WHEN NOT EXISTS (FROM products WHERE id = product_id) THEN 'product'
        WHEN amount IS NULL OR NOT EXISTS (FROM products WHERE id = product_id AND price IS NOT NULL) THEN 'price'
        WHEN coupon_id BETWEEN 1 AND 10
             AND NOT EXISTS (FROM coupons WHERE id = coupon_id AND discount_percent IS NOT NULL) THEN 'coupon'
    END AS fault
    FROM order_items
)
SELECT id AS order_id, count(checked.order_id) AS line_count,
       count(*) FILTER (fault = 'product') AS unknown_product_lines,
       count(*) FILTER (fault = 'price') AS unpriced_lines,
       count(*) FILTER (fault = 'coupon') AS missing_coupon_lines
FROM (SELECT DISTINCT id FROM shop_orders WHERE status = 'FINISHED' AND id IS NOT NULL)
LEFT JOIN checked ON checked.order_id = id
GROUP BY id HAVING line_count = 0 OR count(fault) > 0
"""

UNITS_RECONCILIATION_SQL = "UNION ALL".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, coalesce(sum({units_column}), 0)::BIGINT AS units FROM ({query})
    """
    for stage, units_column, query in (
        ("all_lines", "amount", "FROM order_items"),
        ("finished_lines", "amount", FINISHED_LINES_SQL),
        (
            "catalogued_lines",
            "amount",
            f"FROM ({FINISHED_LINES_SQL}) WHERE product_id IN (SELECT id FROM products)",
        ),
        ("best_sellers", "product_purchased", BEST_SELLERS_SQL),
        ("best_suppliers", "total_product_purchased", BEST_SUPPLIERS_SQL),
    )
)

BUYERS_WITHOUT_LOGIN_SQL = f"""
SELECT buyer.*,
       (SELECT count(*) FROM login_attempts a WHERE a.customer_id = buyer.customer_id AND NOT login_successful)
           AS failed_attempts,
       EXISTS (FROM customers WHERE id = buyer.customer_id) AS known
FROM (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, coalesce(sum(net), 0)::DOUBLE AS revenue
    FROM ({SALE_LINES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
) buyer
WHERE NOT EXISTS (FROM login_attempts a WHERE a.customer_id = buyer.customer_id AND login_successful)
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE identities AS (
    SELECT DISTINCT id, {_NORMALIZE_SQL_TEMPLATE.format("first_name")} AS given, {_NORMALIZE_SQL_TEMPLATE.format("last_name")} AS surname,
           {_NORMALIZE_SQL_TEMPLATE.format("address")} AS home
    FROM customers WHERE id IS NOT NULL
), links AS (
    SELECT a.id, b.id AS other FROM identities a JOIN identities b USING (given, surname, home)
    WHERE given <> '' AND surname <> '' AND home <> ''
), reached AS (
    SELECT id, id AS other FROM identities
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id AS customer_id, min(other) AS person_id, count(DISTINCT other) AS account_count FROM reached GROUP BY id
"""

BEST_PERSONS_SQL = f"""
SELECT person_id, count(*) AS account_count, coalesce(sum(logins), 0)::BIGINT AS login_count,
       coalesce(sum(spent), 0)::DOUBLE AS revenue,
       row_number() OVER (ORDER BY coalesce(sum(spent), 0) DESC, person_id) AS rank
FROM ({CUSTOMER_IDENTITY_CLUSTERS_SQL})
LEFT JOIN (SELECT customer_id, sum(net) AS spent FROM ({SALE_LINES_SQL}) GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS logins FROM login_attempts WHERE login_successful GROUP BY ALL)
     USING (customer_id)
GROUP BY person_id
"""
