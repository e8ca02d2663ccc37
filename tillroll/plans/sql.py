"""Run caller-supplied Spark SQL over the five shop tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import read_table

SHOP_VIEWS = ("customers", "categories", "products", "order_headers", "order_items")

# A default statement for the entry point: spend per customer over every
# current line, written in plain SQL against the registered views.
DEFAULT_STATEMENT = """
WITH cur_items AS (
  SELECT latest.* FROM (
    SELECT max_by(struct(order_id, quantity, unit_price), received_at) AS latest
    FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id)
  UNION ALL
  SELECT order_id, quantity, unit_price FROM order_items WHERE order_item_id IS NULL
), cur_orders AS (
  SELECT order_id, max_by(customer_id, received_at) AS customer_id
  FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.customer_id, count(DISTINCT o.order_id) AS n_orders,
       sum(i.quantity * i.unit_price) AS spend
FROM cur_orders o JOIN cur_items i ON i.order_id = o.order_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
"""


def register_views(spark: SparkSession, data_dir: str, views=SHOP_VIEWS) -> None:
    """Expose the stored tables to SQL under their names (session-scoped temporary views)."""
    for name in views:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def run_statement(spark: SparkSession, data_dir: str, statement: str | None = None,
                  path: str | None = None, args: dict | None = None) -> DataFrame:
    """Run one statement, given as text or read from a file, over the shop tables.

    Named parameters (``:name``) are bound from ``args``.  An empty result is
    an ordinary (empty) DataFrame, not an error.
    """
    if path is not None:
        statement = Path(path).read_text(encoding="utf-8")
    register_views(spark, data_dir)
    return spark.sql(statement or DEFAULT_STATEMENT, args=args)


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_statement(spark, data_dir)
