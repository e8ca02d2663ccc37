"""DuckDB SQL stating what is returned by the jobs in ``tillroll.plans.store`` and ``tillroll.plans.restatements``."""

from tillroll.plans.shared_sql import CURRENT_ITEMS, CURRENT_ORDERS, DAYS, REP_CATEGORIES, SALES, valid_day_sql, with_ctes

WIDE_SALES_TABLE = with_ctes(CURRENT_ORDERS, CURRENT_ITEMS, DAYS, SALES, REP_CATEGORIES) + """
SELECT s.order_item_id, s.order_id, s.customer_id, s.product_id, s.day, s.quantity, s.unit_price, s.amount,
       c.full_name, c.email, p.product_name, p.category_id, g.category_name
FROM sales s
LEFT JOIN (SELECT customer_id, first_name || ' ' || last_name AS full_name, email FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY full_name NULLS FIRST, email NULLS FIRST) = 1) c
  USING (customer_id)
LEFT JOIN (SELECT product_id, product_name, category_id FROM products
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS FIRST, category_id NULLS FIRST) = 1) p
  USING (product_id)
LEFT JOIN rep_categories g ON g.category_id = p.category_id"""


def _current(table: str, key: str, order: str) -> str:
    """Rows of ``table`` with the version that counts per non-null key; keyless rows all count."""
    return (f"cur_{table} AS (SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) = 1 UNION ALL SELECT * FROM {table} WHERE {key} IS NULL)")


def _judged(table: str, *references: tuple[str, str]) -> str:
    """Current rows with ``ok``: every non-null reference is the key of a kept parent row."""
    holds = " AND ".join(f"({c} IS NULL OR {c} IN (SELECT {c} FROM judged_{parent} WHERE ok AND {c} IS NOT NULL))"
                         for c, parent in references) or "true"
    return f"judged_{table} AS (SELECT *, {holds} AS ok FROM cur_{table})"


def _account(table: str, key: str, date: str | None = None) -> str:
    nulled = f"count(*) FILTER (ok AND {date} IS NOT NULL AND {valid_day_sql(date)} IS NULL)" if date else "0"
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, "
            f"(SELECT count(*) FROM {table}) - count(*) AS superseded, count(*) FILTER (NOT ok) AS orphans, "
            f"count(*) FILTER (ok) AS kept, count(*) FILTER (ok AND {key} IS NULL) AS new_keys, {nulled} AS nulled_dates FROM judged_{table}")


CLEAN_STORE = with_ctes(
    _current("customers", "customer_id", "first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, created_at DESC NULLS LAST"),
    _current("categories", "category_id", "category_name DESC NULLS LAST"),
    _current("products", "product_id", "product_name DESC NULLS LAST, category_id DESC NULLS LAST"),
    _current("order_headers", "order_id", "received_at DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST"),
    _current("order_items", "order_item_id", "received_at DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST"),
    _judged("customers"), _judged("categories"), _judged("products", ("category_id", "categories")),
    _judged("order_headers", ("customer_id", "customers")),
    _judged("order_items", ("order_id", "order_headers"), ("product_id", "products"))) + " UNION ALL ".join([
        _account("customers", "customer_id", "created_at"), _account("categories", "category_id"), _account("products", "product_id"),
        _account("order_headers", "order_id", "order_date"), _account("order_items", "order_item_id")])

# The tables as known at each month end, computed afresh for every one of them.
MONTHLY_REVENUE_RESTATEMENTS = f"""
WITH ends AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS known_month
  FROM (SELECT date_trunc('month', min(received_at)) AS lo, date_trunc('month', max(received_at)) AS hi
        FROM (SELECT received_at FROM order_headers UNION ALL SELECT received_at FROM order_items))
),
orders AS (
  SELECT known_month, order_id, date_trunc('month', {valid_day_sql('order_date')})::DATE AS month
  FROM order_headers JOIN ends ON received_at < known_month + INTERVAL 1 MONTH WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY known_month, order_id ORDER BY received_at DESC, month DESC NULLS LAST) = 1
),
seen AS (
  SELECT known_month, order_item_id, order_id, received_at, CAST(quantity AS DECIMAL(20,0)) * unit_price AS amount
  FROM order_items JOIN ends ON received_at < known_month + INTERVAL 1 MONTH
),
lines AS (
  SELECT * FROM seen WHERE order_item_id IS NULL
  UNION ALL
  SELECT * FROM seen WHERE order_item_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY known_month, order_item_id ORDER BY received_at DESC, order_id DESC NULLS LAST, amount DESC NULLS LAST) = 1
),
known AS (
  SELECT month, known_month, count(DISTINCT order_id) AS n_orders, coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue
  FROM orders JOIN lines USING (known_month, order_id) WHERE month IS NOT NULL GROUP BY ALL
),
filled AS (
  SELECT month, known_month, coalesce(n_orders, 0) AS n_orders, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT month FROM known) CROSS JOIN ends LEFT JOIN known USING (month, known_month)
),
compared AS (
  SELECT *, coalesce(lag(n_orders) OVER w, 0) AS n_before, coalesce(lag(revenue) OVER w, 0) AS r_before
  FROM filled WINDOW w AS (PARTITION BY month ORDER BY known_month)
)
SELECT month, known_month, n_orders, revenue, revenue - r_before AS change
FROM compared WHERE n_orders <> n_before OR revenue <> r_before"""
