"""Brute-force reference SQL (DuckDB dialect) for the exact basket analyses. Suitable for small tables only."""

from tillhouse.marts.sql import FINISHED_LINES_SQL

_MEMBERS_SQL = f"SELECT DISTINCT order_id, product_id FROM ({FINISHED_LINES_SQL}) WHERE product_id IS NOT NULL"

_LINKS_SQL = """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH members AS ({_MEMBERS_SQL}), singles AS (SELECT product_id, count(*) AS n FROM members GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / a.n AS confidence_a, baskets / b.n AS confidence_b,
       baskets * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM ({_LINKS_SQL}) JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
WHERE product_a < product_b AND baskets >= 3
"""

FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE members AS ({_MEMBERS_SQL}),
needed AS (SELECT greatest(10, count(DISTINCT order_id) * 0.0005) AS baskets FROM members),
held AS (
    SELECT order_id, [product_id] AS ids, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
    UNION ALL
    SELECT order_id, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id)
    FROM held JOIN members USING (order_id) WHERE product_id > ids[-1] AND baskets >= (FROM needed)
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, baskets
FROM held WHERE len(ids) > 1 AND baskets >= (FROM needed)
"""

PRODUCT_CENTRALITY_SQL = f"""
WITH RECURSIVE members AS ({_MEMBERS_SQL}), links AS ({_LINKS_SQL}),
nodes AS (SELECT product_a AS product_id, count(*) AS neighbours, sum(baskets) AS strength FROM links GROUP BY 1),
scores AS (
    SELECT 0 AS step, product_id, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * baskets / strength)
    FROM scores JOIN nodes USING (product_id) JOIN links ON product_a = product_id
    WHERE step < 10 GROUP BY step, product_b
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 10
"""
