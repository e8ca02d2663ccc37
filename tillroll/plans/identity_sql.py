"""DuckDB SQL stating what is returned by ``tillroll.plans.identity``: components by recursive reachability."""

from tillroll.plans.shared_sql import CURRENT_ITEMS, CURRENT_ORDERS, DAYS, SALES, valid_day_sql

_TRIM = r"'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'"

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE rows_ AS (
  SELECT customer_id, lower(regexp_replace(email, {_TRIM}, '', 'g')) AS e,
         lower(regexp_replace(first_name, {_TRIM}, '', 'g')) AS f,
         lower(regexp_replace(last_name, {_TRIM}, '', 'g')) AS l,
         {valid_day_sql('created_at')} AS d
  FROM customers WHERE customer_id IS NOT NULL
),
links AS (
  SELECT a.customer_id AS src, b.customer_id AS dst FROM rows_ a JOIN rows_ b
    ON a.e = b.e AND a.customer_id <> b.customer_id
  UNION
  SELECT a.customer_id, b.customer_id FROM rows_ a JOIN rows_ b
    ON a.f = b.f AND a.l = b.l AND a.d = b.d AND a.customer_id <> b.customer_id
  WHERE a.f <> '' AND a.l <> ''
),
reach(v, r) AS (
  SELECT DISTINCT src, src FROM links
  UNION
  SELECT reach.v, links.dst FROM reach JOIN links ON links.src = reach.r
),
groups AS (SELECT v AS customer_id, min(r) AS group_id FROM reach GROUP BY v)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""

MERGE_DUPLICATE_CUSTOMERS = LINKED_CUSTOMER_GROUPS.rsplit("SELECT", 1)[0].rstrip() + "," + ",".join([CURRENT_ORDERS, CURRENT_ITEMS, DAYS, SALES]) + """,
persons AS (
  SELECT DISTINCT c.customer_id AS id, coalesce(g.group_id, c.customer_id) AS customer_id
  FROM customers c LEFT JOIN groups g USING (customer_id) WHERE c.customer_id IS NOT NULL
)
SELECT p.customer_id, count(DISTINCT p.id) AS n_records, count(DISTINCT s.order_id) AS n_orders,
       coalesce(sum(s.amount), 0)::DECIMAL(22,2) AS spend
FROM persons p LEFT JOIN sales s ON s.customer_id = p.id GROUP BY p.customer_id"""
