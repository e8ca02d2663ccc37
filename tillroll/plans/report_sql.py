"""DuckDB SQL stating what is returned by the top-customer report and its parts.

Each constant states, for the default parameters (as_of 2026-01-01, 12
months, so the cutoff is 2025-01-01, and n = 10), what the matching job in
``tillroll.plans.report`` returns.  Tests run both and compare.
"""

from tillroll.plans.shared_sql import (CURRENT_ITEMS, CURRENT_ORDERS, DAYS, REP_CATEGORIES,
                                       REP_CUSTOMERS, REP_PRODUCTS, with_ctes)

# 2026-01-01 less 12 months.
CUTOFF = "DATE '2025-01-01'"

_RECENT = f"""
recent AS (
  SELECT order_id, customer_id, day AS order_date, total_amount, received_at
  FROM cur_days WHERE day >= {CUTOFF}
)"""

_SPENDER_LINES = """
spender_lines AS (
  SELECT r.order_id, r.customer_id, r.order_date AS day, i.product_id, i.quantity,
         CAST(i.quantity AS DECIMAL(20,0)) * i.unit_price AS amount
  FROM recent r JOIN cur_items i ON i.order_id = r.order_id
  WHERE r.customer_id IN (SELECT customer_id FROM customers)
)"""

_TOTALS = """
totals AS (
  SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_items,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_spent,
         max(day) AS last_order_date
  FROM spender_lines GROUP BY customer_id
)"""

_CAT_SPEND = """
cat_spend AS (
  SELECT l.customer_id, c.category_id, c.category_name,
         CAST(sum(l.amount) AS DECIMAL(22,2)) AS cat_spent
  FROM spender_lines l JOIN rep_products p ON p.product_id = l.product_id
  JOIN rep_categories c ON c.category_id = p.category_id
  GROUP BY l.customer_id, c.category_id, c.category_name
)"""

_RANKED = """
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id
    ORDER BY cat_spent DESC NULLS LAST, category_id ASC) AS INTEGER) AS rn
  FROM cat_spend
)"""

_FAVORITE = """
favorite AS (SELECT customer_id, category_id, category_name FROM ranked WHERE rn = 1)"""

_REPORT = """
report AS (
  SELECT t.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email,
         t.total_orders, t.total_items, t.total_spent, t.last_order_date,
         coalesce(f.category_name, 'Unknown') AS favorite_category
  FROM totals t JOIN rep_customers c ON c.customer_id = t.customer_id
  LEFT JOIN favorite f ON f.customer_id = t.customer_id
)"""

_BASE = (CURRENT_ORDERS, CURRENT_ITEMS, DAYS, _RECENT, _SPENDER_LINES)
_FULL = (*_BASE, _TOTALS, REP_PRODUCTS, REP_CATEGORIES, REP_CUSTOMERS, _CAT_SPEND, _RANKED,
         _FAVORITE, _REPORT)

RECENT_ORDERS = with_ctes(CURRENT_ORDERS, DAYS, _RECENT) + "SELECT * FROM recent"

REPORT_COLUMNS = with_ctes(*_FULL) + "SELECT * FROM report"

TOP_CUSTOMERS = (with_ctes(*_FULL) +
                 "SELECT * FROM report ORDER BY total_spent DESC, customer_id ASC LIMIT 10")

CUSTOMER_SPEND = (with_ctes(*_BASE, _TOTALS, REP_CUSTOMERS) + """
SELECT t.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, t.total_orders,
       t.total_items, t.total_spent, t.last_order_date
FROM totals t JOIN rep_customers c ON c.customer_id = t.customer_id""")

CUSTOMER_CATEGORY_SPEND = (with_ctes(*_BASE, REP_PRODUCTS, REP_CATEGORIES, _CAT_SPEND) +
                           "SELECT * FROM cat_spend")

RANK_CATEGORIES = (with_ctes(*_BASE, REP_PRODUCTS, REP_CATEGORIES, _CAT_SPEND, _RANKED) +
                   "SELECT * FROM ranked")

FAVORITE_CATEGORY = (with_ctes(*_BASE, REP_PRODUCTS, REP_CATEGORIES, _CAT_SPEND, _RANKED,
                               _FAVORITE) + "SELECT * FROM favorite")

LEFT_JOIN_FAVORITE = (with_ctes(*_BASE, _TOTALS, REP_PRODUCTS, REP_CATEGORIES, _CAT_SPEND,
                                _RANKED, _FAVORITE) + """
SELECT t.customer_id, t.total_spent, f.category_name AS favorite_name
FROM totals t LEFT JOIN favorite f ON f.customer_id = t.customer_id""")

TOTAL_ORDERS = with_ctes(*_BASE, _TOTALS) + "SELECT customer_id, total_orders FROM totals"
TOTAL_ITEMS = with_ctes(*_BASE, _TOTALS) + "SELECT customer_id, total_items FROM totals"
TOTAL_SPENT = with_ctes(*_BASE, _TOTALS) + "SELECT customer_id, total_spent FROM totals"
LAST_ORDER_DATE = with_ctes(*_BASE, _TOTALS) + "SELECT customer_id, last_order_date FROM totals"

TOP_BY_SPEND = with_ctes(*_BASE, _TOTALS) + """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, total_spent
FROM totals ORDER BY total_spent DESC, customer_id ASC LIMIT 10"""

_JCO = """
jco AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, r.order_id, r.order_date
  FROM customers c JOIN recent r ON r.customer_id = c.customer_id
)"""
_JOI = """
joi AS (
  SELECT j.customer_id, j.order_id, j.order_date, i.order_item_id, i.product_id, i.quantity,
         i.unit_price
  FROM jco j JOIN cur_items i ON i.order_id = j.order_id
)"""
_JP = """
jp AS (
  SELECT j.customer_id, j.order_id, j.order_item_id, j.product_id, j.quantity, j.unit_price,
         p.category_id
  FROM joi j JOIN products p ON p.product_id = j.product_id
)"""

JOIN_CUSTOMER_ORDERS = with_ctes(CURRENT_ORDERS, DAYS, _RECENT, _JCO) + "SELECT * FROM jco"
JOIN_ORDER_ITEMS = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, DAYS, _RECENT, _JCO, _JOI) + \
    "SELECT * FROM joi"
JOIN_PRODUCTS = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, DAYS, _RECENT, _JCO, _JOI, _JP) + \
    "SELECT * FROM jp"
JOIN_CATEGORIES = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, DAYS, _RECENT, _JCO, _JOI, _JP) + """
SELECT j.customer_id, j.order_id, j.order_item_id, j.quantity, j.unit_price, c.category_id,
       c.category_name
FROM jp j JOIN categories c ON c.category_id = j.category_id"""

# The report as of the first day of each month from 2024-02-01 to 2026-01-01.
TOP_CUSTOMERS_MONTHLY = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, DAYS, REP_PRODUCTS, REP_CATEGORIES) + """,
runs AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2024-02-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
),
lines AS (
  SELECT o.order_id, o.customer_id, o.day, i.product_id, i.quantity,
         CAST(i.quantity AS DECIMAL(20,0)) * i.unit_price AS amount
  FROM cur_days o JOIN cur_items i ON i.order_id = o.order_id
  WHERE o.day IS NOT NULL AND o.customer_id IN (SELECT customer_id FROM customers)
),
run_lines AS (
  SELECT r.as_of, l.* FROM runs r JOIN lines l ON l.day >= CAST(r.as_of - INTERVAL 12 MONTH AS DATE)
),
totals AS (
  SELECT as_of, customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_items,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_spent, max(day) AS last_order_date
  FROM run_lines GROUP BY as_of, customer_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank
  FROM totals
),
cat AS (
  SELECT l.as_of, l.customer_id, c.category_id, c.category_name, sum(l.amount) AS cat_spent
  FROM run_lines l JOIN rep_products p ON p.product_id = l.product_id
  JOIN rep_categories c ON c.category_id = p.category_id GROUP BY ALL
),
fav AS (
  SELECT as_of, customer_id, category_name FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, customer_id ORDER BY cat_spent DESC NULLS LAST, category_id) AS rn
    FROM cat) WHERE rn = 1
)
SELECT r.as_of, r.rank, r.customer_id, r.total_orders, r.total_items, r.total_spent, r.last_order_date,
       coalesce(f.category_name, 'Unknown') AS favorite_category
FROM ranked r LEFT JOIN fav f ON f.as_of = r.as_of AND f.customer_id = r.customer_id
WHERE r.rank <= 10"""
