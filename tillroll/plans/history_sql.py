"""DuckDB SQL stating what is returned by the jobs in ``tillroll.plans.history`` and ``tillroll.plans.profile``."""

ORDER_HISTORY = """
WITH arrived AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER w = 1 OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
         OR order_date IS DISTINCT FROM lag(order_date) OVER w OR total_amount IS DISTINCT FROM lag(total_amount) OVER w AS fresh
  FROM arrived
  WINDOW w AS (PARTITION BY order_id ORDER BY received_at, customer_id NULLS FIRST, order_date NULLS FIRST, total_amount NULLS FIRST)
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_id, order_date, total_amount,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM compared WHERE fresh
WINDOW w AS (PARTITION BY order_id ORDER BY received_at, customer_id NULLS FIRST, order_date NULLS FIRST, total_amount NULLS FIRST)
UNION ALL
SELECT order_id, 1, customer_id, order_date, total_amount, received_at, NULL FROM order_headers WHERE order_id IS NULL"""

_COLUMNS = {
    "categories": {"category_id": "number", "category_name": "text"},
    "customers": {"customer_id": "number", "first_name": "text", "last_name": "text", "email": "text", "created_at": "text"},
    "products": {"product_id": "number", "product_name": "text", "category_id": "number", "price": "number", "sku": "text"},
    "order_headers": {"order_id": "number", "customer_id": "number", "order_date": "text", "total_amount": "number", "received_at": "time"},
    "order_items": {"order_item_id": "number", "order_id": "number", "product_id": "number", "quantity": "number",
                    "unit_price": "number", "received_at": "time"},
}


def _profile(table: str, column: str, kind: str) -> str:
    def shown(value: str) -> str:
        return f"strftime({value}, '%Y-%m-%d %H:%M:%S.%f')" if kind == "time" else f"CAST({value} AS VARCHAR)"

    blank = rf"count(*) FILTER (regexp_full_match({column}, '[\s\p{{Z}}]*'))" if kind == "text" else "0"
    top = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
       CAST({blank} AS BIGINT) AS n_blank, count(DISTINCT {column}) AS n_distinct,
       {shown(f'min({column})')} AS min_value, {shown(f'max({column})')} AS max_value,
       (SELECT {shown(column)} {top}) AS top_value, coalesce((SELECT count(*) {top}), 0) AS top_count
FROM {table}"""


COLUMN_PROFILE = "\nUNION ALL".join(_profile(t, c, kind) for t, columns in _COLUMNS.items() for c, kind in columns.items())
