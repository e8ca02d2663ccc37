import itertools
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.plans import baskets, identity, sketches
from tillroll.plans.sales import product_categories, sales_lines
from tillroll.sources.tables import ShopTables, read_table


def _tables(spark):
    return ShopTables.read(spark, os.path.join(data_root(), "sf0.01"))


def test_distinct_buyers_within_bounds(spark):
    tables = _tables(spark)
    est = {(r.category_id, r.month): r.n_buyers for r in sketches.approx_distinct_buyers(tables).collect()}
    lines = sales_lines(tables).where(F.col("customer_id").isNotNull())
    exact = (lines.join(product_categories(tables), "product_id", "left")
             .groupBy("category_id", F.trunc("day", "MM").alias("month"))
             .agg(F.countDistinct("customer_id").alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.category_id, r.month)] - r.n) <= max(0.05 * r.n, 2)


def test_quantiles_within_rank_error(spark):
    tables = _tables(spark)
    got = {r.month: r for r in sketches.approx_spend_quantiles(tables).collect()}
    orders = (sales_lines(tables).groupBy("order_id", F.trunc("day", "MM").alias("month"))
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("v")).collect())
    by_month = {}
    for r in orders:
        by_month.setdefault(r.month, []).append(r.v)
    assert set(by_month) == set(got)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].n_orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[month], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_frequent_itemsets_match_brute_force(spark):
    tables = _tables(spark)
    got = {tuple(r.items): r.n_baskets for r in baskets.frequent_itemsets(tables, 0.002).collect()}
    rows = baskets.basket_items(tables).collect()
    per_order = {}
    for r in rows:
        per_order.setdefault(r.order_id, set()).add(r.product_id)
    need = 0.002 * len(per_order)
    want = {}
    for size in range(1, 4):
        counts = Counter(c for items in per_order.values() for c in itertools.combinations(sorted(items), size))
        frequent = {k: v for k, v in counts.items() if v >= need}
        if not frequent:
            break
        want.update(frequent)
    assert got == want


def test_heavy_hitters_include_best_seller(spark):
    got = {r.product_id for r in sketches.heavy_hitter_products(_tables(spark)).collect()}
    assert 17 in got


def test_linked_groups_follow_links_transitively(spark):
    # Made-up customer records: 1-2 share an email, 2-3 share name and signup
    # day, 4 shares an email with nobody, 5-6 share an email differing in case.
    rows = [(1, "A", "B", "x@e.com", "2024-01-01"), (2, "C", "D", " X@E.com", "2024-02-02"),
            (3, "c", "d ", "y@e.com", "2024-02-02T10:00"), (4, "E", "F", "z@e.com", "2024-01-01"),
            (5, "G", "H", "Q@e.com", None), (6, "I", "J", "q@e.com", None), (None, "A", "B", "x@e.com", None)]
    customers = spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, "
                                            "email string, created_at string")
    got = sorted(tuple(r) for r in identity.linked_customer_groups(customers).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2)]
