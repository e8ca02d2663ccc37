"""Small hand-made shop tables with one row per rule worth checking.

All names, addresses and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from tillroll.sources.tables import ShopTables

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)

CUSTOMERS = [
    (1, "Ada", "Stone", "c1@example.com", "2024-01-01"),
    (2, "Ada", "Stone", "c2@example.com", "2024-01-01"),
    (3, "Bo", None, "c3@example.com", "2024-01-01"),
    (4, "Cy", "Reed", "c4@example.com", "2024-01-01"),
    (5, "Di", "Vale", "c5@example.com", "2024-01-01"),
    (6, "Ed", "Wren", "c6@example.com", "2024-01-01"),
    (7, "Flo", "Yates", "c7@example.com", "2024-01-01"),
    (8, "Gil", "Zane", "c8@example.com", "2024-01-01"),
    (9, "Hal", "Quist", "c9@example.com", "2024-01-01"),
]
CATEGORIES = [(1, "Audio"), (2, "Camping"), (3, None), (4, "Audio")]
PRODUCTS = [
    (10, "Radio", 1, D("10.00"), "SKU00010"),
    (20, "Tent", 2, D("50.00"), "SKU00020"),
    (30, "Crate", 3, D("10.00"), "SKU00030"),
    (40, "Voucher", None, D("15.00"), "SKU00040"),
    (50, "Cable", 4, D("30.00"), "SKU00050"),
]
ORDERS = [
    (100, 1, "2024-06-15", D("70.00")),
    (101, 1, "2025-01-10", D("9999.00")),
    (102, 1, "2024-06-14", D("500.00")),
    (103, 1, "2025-06-01", D("0.00")),
    (104, 2, "2025-02-01", D("100.00")),
    (105, 3, "2025-03-01", D("201.25")),
    (106, 4, "2026-01-01", D("20.00")),
    (107, 5, "2025-04-01", None),
    (108, 6, "2025-05-01", D("40.00")),
    (109, 7, "not-a-date", D("999.00")),
    (110, 8, "2025-05-20", D("100.00")),
    (111, None, "2025-05-21", D("777.00")),
]
ITEMS = [
    (1, 100, 10, 2, D("10.00")), (2, 100, 20, 1, D("50.00")), (3, 101, 10, 1, D("5.50")),
    (4, 102, 10, 5, D("100.00")), (5, 104, 20, 1, D("50.00")), (6, 104, 10, 2, D("25.00")),
    (7, 105, 40, 1, D("200.00")), (8, 105, 20, 1, D("1.25")), (9, 106, 40, 1, D("15.00")),
    (10, 106, None, 1, D("5.00")), (11, 107, 10, None, D("9.99")), (12, 108, 30, 3, D("10.00")),
    (13, 108, 10, 1, D("10.00")), (14, 109, 10, 1, D("999.00")), (15, 110, 10, 1, D("30.00")),
    (16, 110, 50, 1, D("30.00")), (17, 110, 20, 1, D("40.00")), (18, 111, 10, 1, D("777.00")),
]

# Report as of 2025-06-15 (cutoff 2024-06-15), in rank order.
EXPECTED_REPORT = [
    (3, None, "c3@example.com", 1, 2, D("201.25"), dt.date(2025, 3, 1), "Camping"),
    (2, "Ada Stone", "c2@example.com", 1, 3, D("100.00"), dt.date(2025, 2, 1), "Audio"),
    (8, "Gil Zane", "c8@example.com", 1, 3, D("100.00"), dt.date(2025, 5, 20), "Camping"),
    (1, "Ada Stone", "c1@example.com", 2, 4, D("75.50"), dt.date(2025, 1, 10), "Camping"),
    (6, "Ed Wren", "c6@example.com", 1, 4, D("40.00"), dt.date(2025, 5, 1), "Unknown"),
    (4, "Cy Reed", "c4@example.com", 1, 2, D("20.00"), dt.date(2026, 1, 1), "Unknown"),
    (5, "Di Vale", "c5@example.com", 1, 0, D("0.00"), dt.date(2025, 4, 1), "Audio"),
]


def shop_tables(spark, orders=ORDERS, items=ITEMS, extra_orders=(), extra_items=()) -> ShopTables:
    """Shop tables from plain rows; arrival times are added in row order."""
    customers = spark.createDataFrame(CUSTOMERS, "customer_id bigint, first_name string, last_name string, "
                                                 "email string, created_at string")
    categories = spark.createDataFrame(CATEGORIES, "category_id bigint, category_name string")
    products = spark.createDataFrame(PRODUCTS, "product_id bigint, product_name string, category_id bigint, "
                                               "price decimal(12,2), sku string")
    order_rows = [(*r, T0 + dt.timedelta(minutes=i)) for i, r in enumerate(orders)] + list(extra_orders)
    item_rows = [(*r, T0 + dt.timedelta(minutes=i)) for i, r in enumerate(items)] + list(extra_items)
    headers = spark.createDataFrame(order_rows, "order_id bigint, customer_id bigint, order_date string, "
                                                "total_amount decimal(12,2), received_at timestamp")
    lines = spark.createDataFrame(item_rows, "order_item_id bigint, order_id bigint, product_id bigint, "
                                             "quantity bigint, unit_price decimal(12,2), received_at timestamp")
    return ShopTables(customers, categories, products, headers, lines)
