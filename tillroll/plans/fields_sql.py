"""DuckDB SQL stating what is returned by the column-function jobs in ``tillroll.plans.fields``."""

from tillroll.plans.shared_sql import valid_day_sql

FULL_NAME = "SELECT customer_id, first_name || ' ' || last_name AS full_name FROM customers"

EMAIL_ADDRESS = """
SELECT customer_id, lower(first_name || '.' || last_name || CAST(customer_id % 9999 + 1 AS VARCHAR)
       || '@example.com') AS email_address
FROM customers"""

SKU_CODE = "SELECT product_id, 'SKU' || lpad(CAST(product_id AS VARCHAR), CAST(greatest(5, length(CAST(product_id AS VARCHAR))) AS INTEGER), '0') AS sku_code FROM products"

ISO_DATE = f"SELECT order_id, order_date, {valid_day_sql('order_date')} AS order_day FROM order_headers"

MONTHS_BEFORE = f"""
WITH d AS (SELECT DISTINCT {valid_day_sql('order_date')} AS day FROM order_headers)
SELECT day,
  CAST(date_trunc('month', day) - INTERVAL 1 MONTH + (day(day) - 1) * INTERVAL 1 DAY AS DATE) AS minus_1,
  CAST(date_trunc('month', day) - INTERVAL 12 MONTH + (day(day) - 1) * INTERVAL 1 DAY AS DATE) AS minus_12
FROM d WHERE day IS NOT NULL"""

LINE_AMOUNT = """
SELECT order_item_id, CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(22,2)) AS line_amount
FROM order_items"""

ROUND_MONEY = """
SELECT product_id, CAST(round(price * 0.90, 2) AS DECIMAL(12,2)) AS band_low,
       CAST(round(price * 1.05, 2) AS DECIMAL(12,2)) AS band_high
FROM products"""

FORMAT_VALUES = f"""
SELECT order_id, CAST(total_amount AS VARCHAR) AS total_text,
       strftime({valid_day_sql('order_date')}, '%Y-%m-%d') AS day_text
FROM order_headers"""

DEFAULT_IF_NULL = """
SELECT order_item_id, coalesce(quantity, 0) AS quantity_or_zero,
       CAST(coalesce(CAST(quantity AS DECIMAL(20,0)) * unit_price, 0) AS DECIMAL(22,2)) AS amount_or_zero
FROM order_items"""

TABLE_SCAN = "SELECT * FROM order_items"
