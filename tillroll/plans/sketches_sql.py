"""DuckDB SQL stating what is returned by the exact parts of ``tillroll.plans.sketches``."""

from tillroll.plans.shared_sql import CURRENT_ITEMS, CURRENT_ORDERS, DAYS, SALES, with_ctes

# Line counts are exact, so the heavy hitters are exactly the products on at
# least 1% of the sales lines that name a product.
HEAVY_HITTER_PRODUCTS = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, DAYS, SALES) + """,
counts AS (SELECT product_id, count(*) AS est_lines FROM sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, est_lines FROM counts
WHERE est_lines >= 0.01 * (SELECT sum(est_lines) FROM counts)"""
