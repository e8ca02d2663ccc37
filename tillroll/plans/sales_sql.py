"""DuckDB SQL stating what is returned by the sales-analytics jobs in ``tillroll.plans.sales``."""

from tillroll.plans.shared_sql import (CURRENT_ITEMS, CURRENT_ORDERS, DAYS, REP_CATEGORIES,
                                       REP_PRODUCTS, SALES, valid_day_sql, with_ctes)

_BASE = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, DAYS, SALES)

# Category of each product: its category when that id is in categories, else null.
_PRODUCT_CATEGORIES = """,
product_categories AS (
  SELECT p.product_id, c.category_id, c.category_name
  FROM rep_products p LEFT JOIN rep_categories c ON c.category_id = p.category_id
)"""

_WITH_CATEGORY = "," + REP_PRODUCTS + "," + REP_CATEGORIES + _PRODUCT_CATEGORIES + """,
cat_sales AS (
  SELECT s.*, pc.category_id, pc.category_name
  FROM sales s LEFT JOIN product_categories pc ON pc.product_id = s.product_id
)"""

CUSTOMER_MONTHLY_SPEND = _BASE + """
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month,
       count(DISTINCT order_id) AS n_orders, CAST(sum(quantity) AS BIGINT) AS n_items,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS spend
FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL"""

CATEGORY_MONTHLY_REVENUE = _BASE + _WITH_CATEGORY + """
SELECT category_id, CAST(date_trunc('month', day) AS DATE) AS month, any_value(category_name) AS category_name,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS n_orders
FROM cat_sales GROUP BY 1, 2"""

WEEKLY_CATEGORY_REVENUE = _BASE + _WITH_CATEGORY + """
SELECT category_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM cat_sales GROUP BY 1, 2"""

DAILY_REVENUE = _BASE + """
SELECT day, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY day"""

TOP_PRODUCTS_BY_CATEGORY = _BASE + "," + REP_PRODUCTS + "," + REP_CATEGORIES + _PRODUCT_CATEGORIES + """,
names AS (
  SELECT product_id, product_name FROM (SELECT product_id, product_name, row_number() OVER (
    PARTITION BY product_id ORDER BY product_name ASC NULLS FIRST) AS rn_ FROM products
    WHERE product_id IS NOT NULL) WHERE rn_ = 1
),
per_product AS (
  SELECT product_id, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
  FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
),
ranked AS (
  SELECT pc.category_id, CAST(row_number() OVER (PARTITION BY pc.category_id
           ORDER BY p.revenue DESC NULLS LAST, p.product_id ASC) AS INTEGER) AS rank,
         p.product_id, n.product_name, p.revenue, p.units
  FROM per_product p JOIN product_categories pc ON pc.product_id = p.product_id
  JOIN names n ON n.product_id = p.product_id
  WHERE pc.category_id IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5"""

CUSTOMER_RFM = _BASE + """,
base AS (
  SELECT customer_id, CAST(date_diff('day', max(day), DATE '2026-01-01') AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency, CAST(sum(amount) AS DECIMAL(22,2)) AS monetary
  FROM sales WHERE customer_id IS NOT NULL AND day <= DATE '2026-01-01' GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM base)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency ASC, customer_id) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) - 1) / n) AS INTEGER) AS m_score
FROM base, n"""

_ACTIVE = """,
active AS (
  SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(amount) AS revenue
  FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)"""

COHORT_RETENTION = _BASE + _ACTIVE + """,
counts AS (
  SELECT f.first_month AS cohort, CAST(date_diff('month', f.first_month, a.month) AS INTEGER) AS months_since,
         count(*) AS active
  FROM active a JOIN firsts f USING (customer_id) GROUP BY ALL
),
sizes AS (SELECT cohort, active AS cohort_size FROM counts WHERE months_since = 0),
grid AS (
  SELECT cohort, cohort_size, CAST(m AS INTEGER) AS months_since
  FROM sizes, range(0, 1000) AS r(m)
  WHERE m <= date_diff('month', cohort, (SELECT max(month) FROM active))
)
SELECT g.cohort, g.months_since, g.cohort_size, CAST(coalesce(c.active, 0) AS BIGINT) AS active,
       CAST(coalesce(c.active, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN counts c USING (cohort, months_since)"""

REPEAT_CUSTOMERS = _BASE + """,
days AS (SELECT DISTINCT customer_id, day FROM sales WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(day) AS first_day FROM days GROUP BY customer_id),
flags AS (
  SELECT f.customer_id, f.first_day,
         bool_or(d.day > f.first_day AND d.day <= f.first_day + 90) AS again
  FROM firsts f JOIN days d USING (customer_id) GROUP BY ALL
)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, count(*) AS new_customers,
       count(*) FILTER (WHERE again) AS repeaters,
       CAST(count(*) FILTER (WHERE again) AS DOUBLE) / count(*) AS repeat_rate
FROM flags GROUP BY 1"""

NEW_VS_RETURNING_MONTHLY = _BASE + _ACTIVE + """
SELECT a.month, count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE a.month > f.first_month) AS returning_customers,
       CAST(coalesce(sum(a.revenue) FILTER (WHERE a.month = f.first_month), 0) AS DECIMAL(22,2)) AS new_revenue,
       CAST(coalesce(sum(a.revenue) FILTER (WHERE a.month > f.first_month), 0) AS DECIMAL(22,2)) AS returning_revenue
FROM active a JOIN firsts f USING (customer_id) GROUP BY a.month"""

SPEND_SHARE_BY_CATEGORY = _BASE + _WITH_CATEGORY + """,
per_cat AS (
  SELECT customer_id, category_id, sum(amount) AS spent
  FROM cat_sales WHERE customer_id IS NOT NULL GROUP BY ALL
),
totals AS (SELECT customer_id, sum(spent) AS total FROM per_cat GROUP BY customer_id)
SELECT p.customer_id, p.category_id, CAST(coalesce(p.spent, 0) AS DECIMAL(22,2)) AS spend,
       CAST(coalesce(p.spent, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM per_cat p JOIN totals t USING (customer_id) WHERE t.total > 0"""

CUSTOMER_SPEND_RANK = _BASE + """,
spend AS (
  SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS spend
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, spend, CAST(rank() OVER (ORDER BY spend DESC) AS BIGINT) AS rank,
       CASE WHEN count(*) OVER () > 1
            THEN CAST(rank() OVER (ORDER BY spend DESC) - 1 AS DOUBLE) / (count(*) OVER () - 1)
            ELSE 0.0 END AS percent_rank
FROM spend"""

_KNOWN = "TIMESTAMP '2025-07-02 00:00:00'"
TRAILING_SPEND_AS_OF = with_ctes(
    CURRENT_ORDERS.replace("FROM order_headers WHERE", f"FROM order_headers WHERE received_at < {_KNOWN} AND"),
    CURRENT_ITEMS.replace("FROM order_items WHERE", f"FROM order_items WHERE received_at < {_KNOWN} AND"),
    DAYS, SALES) + """
SELECT customer_id, count(DISTINCT order_id) AS n_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS spend
FROM sales WHERE customer_id IS NOT NULL AND day BETWEEN DATE '2024-07-01' AND DATE '2025-07-01'
GROUP BY customer_id"""

CURRENT_ORDER_ITEMS = with_ctes(CURRENT_ITEMS) + "SELECT * FROM cur_items"
CURRENT_ORDER_HEADERS = with_ctes(CURRENT_ORDERS) + "SELECT * FROM cur_orders"

__all__ = ["valid_day_sql"]

CUSTOMER_LIFETIME_SPEND = _BASE + """
SELECT customer_id, count(DISTINCT order_id) AS n_orders, CAST(sum(quantity) AS BIGINT) AS n_items,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS spend, max(day) AS last_day
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""
