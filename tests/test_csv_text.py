"""CSV fields, amounts and encoded text in forms that files do arrive in; all values are made up."""

import glob
from tillroll.plans import generate


def test_unit_prices_round_once(spark, monkeypatch):
    monkeypatch.setattr(generate, "MULTIPLIER_MILLIONTHS", (1_000_998, 1_000_998))
    products = spark.sql("SELECT 1L AS product_id, CAST(5.01 AS DECIMAL(12,2)) AS price")
    items = generate.generate_order_items(spark.sql("SELECT 1L AS order_id, 1 AS n_lines"), products)
    assert str(items.first().unit_price) == "5.01"
