"""DuckDB SQL stating what is returned by the data-quality jobs in ``tillroll.plans.integrity``."""

from tillroll.plans.shared_sql import CURRENT_ITEMS, CURRENT_ORDERS, valid_day_sql, with_ctes

_KEYS = (("categories", "category_id", "category_id, category_name"),
         ("customers", "customer_id", "customer_id, first_name, last_name, email, created_at"),
         ("products", "product_id", "product_id, product_name, category_id, price, sku"),
         ("order_headers", "order_id", "order_id, customer_id, order_date, total_amount, received_at"),
         ("order_items", "order_item_id",
          "order_item_id, order_id, product_id, quantity, unit_price, received_at"))

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(sum(c) AS BIGINT) AS n_rows,
       count(*) AS n_versions
FROM (SELECT {cols}, count(*) AS c FROM {t} WHERE {k} IS NOT NULL GROUP BY ALL)
GROUP BY {k} HAVING sum(c) > 1""" for t, k, cols in _KEYS)

_REFS = (("products", "category_id", "categories", "category_id"),
         ("order_headers", "customer_id", "customers", "customer_id"),
         ("order_items", "order_id", "order_headers", "order_id"),
         ("order_items", "product_id", "products", "product_id"))

FOREIGN_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{c}' AS relation, CAST({c} AS BIGINT) AS key_value, count(*) AS n_rows
FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)
GROUP BY {c}""" for t, c, p, pk in _REFS)

ASSIGN_MISSING_KEYS = """
SELECT CAST(coalesce((SELECT max(order_item_id) FROM order_items), 0) + row_number() OVER (
         ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
         unit_price NULLS FIRST, received_at NULLS FIRST) AS BIGINT) AS order_item_id,
       order_id, product_id, quantity, unit_price, received_at
FROM order_items WHERE order_item_id IS NULL"""


def _orphans(table: str) -> str:
    refs = [(c, p, pk) for t, c, p, pk in _REFS if t == table]
    if not refs:
        return "0"
    cond = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))"
                       for c, p, pk in refs)
    return f"(SELECT count(*) FROM {table} WHERE {cond})"


_DATES = {"customers": "created_at", "order_headers": "order_date"}


def _bad_dates(table: str) -> str:
    col = _DATES.get(table)
    if not col:
        return "0"
    return f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {valid_day_sql(col)} IS NULL)"


INTEGRITY_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
  CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM {t} WHERE {k} IS NULL) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
  CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT {cols} FROM {t} GROUP BY ALL)) AS BIGINT) AS exact_repeats,
  CAST({_orphans(t)} AS BIGINT) AS orphan_rows,
  CAST({_bad_dates(t)} AS BIGINT) AS bad_dates""" for t, k, cols in _KEYS)

QUARANTINE_BAD_ROWS = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY received_at DESC,
    order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
    unit_price DESC NULLS LAST) AS rn_
  FROM order_items
)
SELECT order_item_id, order_id, product_id, quantity, unit_price, received_at,
  CASE WHEN order_item_id IS NULL THEN 'null_key'
       WHEN rn_ > 1 THEN 'superseded'
       WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) THEN 'orphan_order'
       WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'orphan_product'
       WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
       WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
  END AS reason
FROM ranked"""

_UNICODE_TRIM = r"'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'"

EMAIL_COLLISIONS = f"""
SELECT email_norm, count(*) AS n_customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM (SELECT DISTINCT lower(regexp_replace(email, {_UNICODE_TRIM}, '', 'g')) AS email_norm, customer_id
      FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL)
GROUP BY email_norm HAVING count(*) > 1"""

SKU_COLLISIONS = f"""
SELECT sku_norm, count(*) AS n_products, list(product_id ORDER BY product_id) AS product_ids
FROM (SELECT DISTINCT upper(regexp_replace(sku, {_UNICODE_TRIM}, '', 'g')) AS sku_norm, product_id
      FROM products WHERE product_id IS NOT NULL AND sku IS NOT NULL)
GROUP BY sku_norm HAVING count(*) > 1"""

UNIT_PRICE_OUT_OF_BAND = with_ctes(CURRENT_ITEMS) + """,
rep AS (
  SELECT product_id, price FROM (SELECT product_id, price, row_number() OVER (
    PARTITION BY product_id ORDER BY price ASC NULLS FIRST) AS rn_ FROM products
    WHERE product_id IS NOT NULL) WHERE rn_ = 1 AND price IS NOT NULL
),
bands AS (
  SELECT product_id, CAST(round(price * 0.90, 2) AS DECIMAL(12,2)) AS band_low,
         CAST(round(price * 1.05, 2) AS DECIMAL(12,2)) AS band_high FROM rep
)
SELECT i.order_item_id, i.product_id, i.unit_price, b.band_low, b.band_high
FROM cur_items i JOIN bands b ON b.product_id = i.product_id
WHERE i.unit_price IS NOT NULL AND (i.unit_price < b.band_low OR i.unit_price > b.band_high)"""

LATE_ORDERS = f"""
WITH first_rows AS (
  SELECT order_id, customer_id, order_date, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at ASC,
      customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST) AS rn_
    FROM order_headers WHERE order_id IS NOT NULL) WHERE rn_ = 1
), days AS (
  SELECT order_id, customer_id, {valid_day_sql('order_date')} AS day, received_at FROM first_rows
)
SELECT order_id, customer_id, day, received_at,
       CAST(date_diff('day', day, CAST(received_at AS DATE)) AS INTEGER) AS days_late
FROM days WHERE day IS NOT NULL AND date_diff('day', day, CAST(received_at AS DATE)) > 7"""

_LINE_TOTALS = """
line_totals AS (
  SELECT order_id, count(*) AS n_lines,
         sum(CAST(quantity AS DECIMAL(20,0)) * unit_price) AS line_sum,
         bool_or(quantity IS NULL OR unit_price IS NULL) AS incomplete
  FROM cur_items WHERE order_id IS NOT NULL GROUP BY order_id
)"""

LINES_PER_ORDER_HISTOGRAM = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, _LINE_TOTALS) + """,
per_order AS (
  SELECT CAST(coalesce(t.n_lines, 0) AS BIGINT) AS n_lines
  FROM cur_orders o LEFT JOIN line_totals t ON t.order_id = o.order_id
)
SELECT n_lines, count(*) AS n_orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM per_order) AS share
FROM per_order GROUP BY n_lines"""

ORDER_TOTALS = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, _LINE_TOTALS) + """
SELECT o.order_id, CAST(coalesce(t.line_sum, 0) AS DECIMAL(22,2)) AS computed_total
FROM cur_orders o LEFT JOIN line_totals t ON t.order_id = o.order_id"""

ORDER_TOTAL_MISMATCH = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, _LINE_TOTALS) + """,
joined AS (
  SELECT o.order_id, o.total_amount, CAST(coalesce(t.line_sum, 0) AS DECIMAL(22,2)) AS computed_total,
         coalesce(t.incomplete, false) AS has_incomplete_lines
  FROM cur_orders o LEFT JOIN line_totals t ON t.order_id = o.order_id
)
SELECT order_id, total_amount, computed_total,
       CAST(total_amount - computed_total AS DECIMAL(23,2)) AS difference, has_incomplete_lines
FROM joined WHERE total_amount IS NULL OR total_amount <> computed_total"""
