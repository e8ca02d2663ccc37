"""SQL building blocks (DuckDB dialect) that state the shop's common rules.

They are used by the SQL statements that tests compare the Spark jobs
with: current versions of order headers and lines, the valid day of an
order, and the sales lines built from them.
"""

# Current order headers: the latest received row per order id; ties go to the
# greatest remaining values (nulls least), the same rule the Spark job uses.
CURRENT_ORDERS = """
cur_orders AS (
  SELECT order_id, customer_id, order_date, total_amount, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC,
      customer_id DESC NULLS LAST, order_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn_
    FROM order_headers WHERE order_id IS NOT NULL) WHERE rn_ = 1
  UNION ALL
  SELECT order_id, customer_id, order_date, total_amount, received_at
  FROM order_headers WHERE order_id IS NULL
)"""

# Current order lines: the latest received row per line id; keyless lines all count.
CURRENT_ITEMS = """
cur_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY received_at DESC,
      order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_price DESC NULLS LAST) AS rn_
    FROM order_items WHERE order_item_id IS NOT NULL) WHERE rn_ = 1
  UNION ALL
  SELECT order_item_id, order_id, product_id, quantity, unit_price, received_at
  FROM order_items WHERE order_item_id IS NULL
)"""


def valid_day_sql(text: str) -> str:
    """Leading YYYY-MM-DD of ``text`` when it is a real date followed by nothing, T or space."""
    return (f"(CASE WHEN regexp_full_match(substr({text}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND (length({text}) = 10 OR substr({text}, 11, 1) IN ('T', ' ')) "
            f"THEN try_strptime(substr({text}, 1, 10), '%Y-%m-%d')::DATE END)")


# Current orders with their valid day.
DAYS = f"""
cur_days AS (
  SELECT *, {valid_day_sql('order_date')} AS day FROM cur_orders
)"""

# Sales lines: current lines of current orders that have a valid day.
SALES = f"""
sales AS (
  SELECT o.order_id, o.customer_id, o.day, i.order_item_id, i.product_id, i.quantity,
         i.unit_price, CAST(i.quantity AS DECIMAL(20,0)) * i.unit_price AS amount
  FROM cur_days o JOIN cur_items i ON i.order_id = o.order_id
  WHERE o.day IS NOT NULL
)"""

# Representative rows for keys that may repeat: least values first, nulls first.
REP_PRODUCTS = """
rep_products AS (
  SELECT product_id, category_id FROM (
    SELECT product_id, category_id, row_number() OVER (PARTITION BY product_id
      ORDER BY category_id ASC NULLS FIRST) AS rn_
    FROM products WHERE product_id IS NOT NULL) WHERE rn_ = 1
)"""

REP_CATEGORIES = """
rep_categories AS (
  SELECT category_id, category_name FROM (
    SELECT category_id, category_name, row_number() OVER (PARTITION BY category_id
      ORDER BY category_name ASC NULLS FIRST) AS rn_
    FROM categories WHERE category_id IS NOT NULL) WHERE rn_ = 1
)"""

REP_CUSTOMERS = """
rep_customers AS (
  SELECT customer_id, email, first_name, last_name FROM (
    SELECT customer_id, email, first_name, last_name, row_number() OVER (
      PARTITION BY customer_id ORDER BY email ASC NULLS FIRST, first_name ASC NULLS FIRST,
      last_name ASC NULLS FIRST) AS rn_
    FROM customers WHERE customer_id IS NOT NULL) WHERE rn_ = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
