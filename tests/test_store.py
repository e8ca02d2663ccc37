"""The clean store and its parts on tables made up for these tests."""

import datetime as dt
from collections import Counter

from tillroll.operators.joins import hot_keys, look_up
from tillroll.plans import identity, store
from tillroll.sources.tables import ShopTables

T = dt.datetime(2025, 1, 1)


def _tables(spark) -> ShopTables:
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    return ShopTables(
        frame([(1, "Ada", "Stone", "a@x.com", "2024-01-01T09:00"), (4, "Ada", "Stone", "A@x.com ", "2024-05-01"), (None, "Bo", "Ray", None, "soon")],
              "customer_id long, first_name string, last_name string, email string, created_at string"),
        frame([(1, "Audio")], "category_id long, category_name string"),
        frame([(10, "Radio", 1, None, "a"), (11, "Lamp", 7, None, "b"), (12, "Sofa", None, None, "c")],
              "product_id long, product_name string, category_id long, price decimal(12,2), sku string"),
        frame([(5, 99, "2025-01-01", None, T), (5, 1, "2025-01-02", None, T + dt.timedelta(1)), (6, 99, "2025-01-03", None, T), (7, 4, "2025-01-03", None, T)],
              "order_id long, customer_id long, order_date string, total_amount decimal(12,2), received_at timestamp"),
        frame([(1, 5, 10, 2, None, T), (2, 5, 11, 1, None, T), (3, 6, 10, 1, None, T), (4, 6, 11, 1, None, T), (None, 5, None, 1, None, T), (9, 7, 12, 1, None, T)],
              "order_item_id long, order_id long, product_id long, quantity long, unit_price decimal(12,2), received_at timestamp"))


def test_orphans_take_their_children_with_them(spark, scratch):
    out = f"{scratch}/clean-store"
    accounts = {r[0]: tuple(r)[1:] for r in store.clean_store(_tables(spark), out).collect()}
    assert accounts == {"customers": (3, 0, 0, 3, 1, 1), "categories": (1, 0, 0, 1, 0, 0), "products": (3, 0, 1, 2, 0, 0),
                        "order_headers": (4, 1, 1, 2, 0, 0), "order_items": (6, 0, 3, 3, 1, 0)}
    orphans = {r.order_item_id: r.failed_references for r in spark.read.parquet(f"{out}/orphans/order_items").collect()}
    assert orphans == {2: "product_id", 3: "order_id", 4: "order_id,product_id"}
    assert {r.order_item_id for r in spark.read.parquet(f"{out}/order_items").collect()} == {1, 9, 10}
    customers = {r.customer_id: r.created_at for r in spark.read.parquet(f"{out}/customers").collect()}
    assert customers == {1: dt.date(2024, 1, 1), 4: dt.date(2024, 5, 1), 5: None}


def test_merged_orders_are_neither_lost_nor_doubled(spark, scratch):
    found = identity.merge_duplicate_customers(_tables(spark), f"{scratch}/merged").collect()
    assert [(r.customer_id, r.n_records, r.n_orders) for r in found] == [(1, 2, 2)]
    orders = {r.order_id: r.customer_id for r in spark.read.parquet(f"{scratch}/merged/orders").collect()}
    assert orders == {5: 1, 6: 99, 7: 1}


def test_look_up_equals_a_left_join(spark):
    keys = [7] * 3000 + [None] * 3000 + list(range(1200))
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    table = spark.createDataFrame([(k, None if k % 3 else str(k)) for k in range(0, 1000)], "k long, v string")
    hot = hot_keys(rows, "k", 0.1)
    assert [r.k for r in hot.collect()] == [7]
    assert Counter(look_up(rows, table, "k", hot).collect()) == Counter(rows.join(table, "k", "left").collect())
