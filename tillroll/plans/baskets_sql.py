"""DuckDB SQL stating what is returned by ``tillroll.plans.baskets``."""

from tillroll.plans.shared_sql import CURRENT_ITEMS, CURRENT_ORDERS, DAYS, SALES, with_ctes

BASKET_PAIRS = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, DAYS, SALES) + """,
items AS (SELECT DISTINCT order_id, product_id FROM sales WHERE product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT p.product_a, p.product_b, p.together, ca.n AS orders_a, cb.n AS orders_b,
       CAST(p.together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs p JOIN per_product ca ON ca.product_id = p.product_a
JOIN per_product cb ON cb.product_id = p.product_b"""
