import datetime as dt
from decimal import Decimal as D

from tests.shop_fixtures import EXPECTED_REPORT, T0, shop_tables
from tillroll.plans import report

AS_OF = dt.date(2025, 6, 15)


def test_report_rules(spark):
    rows = [tuple(r) for r in report.top_customers(shop_tables(spark), AS_OF, 12, 10).collect()]
    assert rows == EXPECTED_REPORT


def test_limit_and_empty_window(spark):
    tables = shop_tables(spark)
    assert [r.customer_id for r in report.top_customers(tables, AS_OF, 12, 2).collect()] == [3, 2]
    empty = report.top_customers(tables, dt.date(2030, 1, 1), 12, 10)
    assert empty.count() == 0
    assert empty.columns == report.REPORT_COLUMNS


def test_latest_version_counts(spark):
    # A re-send of order 104 arriving later moves it to customer 9; a correction of
    # line 16 doubles its quantity.  Only the latest versions count.
    later = T0 + dt.timedelta(days=3)
    tables = shop_tables(spark,
                         extra_orders=[(104, 9, "2025-02-01", D("100.00"), later)],
                         extra_items=[(16, 110, 50, 2, D("30.00"), later)])
    rows = {r.customer_id: r for r in report.report_columns(tables, AS_OF, 12).collect()}
    assert 2 not in rows
    assert rows[9].total_spent == D("100.00") and rows[9].full_name == "Hal Quist"
    assert rows[8].total_spent == D("130.00") and rows[8].favorite_category == "Audio"


def test_rank_and_top_by_spend(spark):
    tables = shop_tables(spark)
    ranked = report.rank_categories(report.customer_category_spend(tables, AS_OF, 12)).collect()
    per_customer = {}
    for r in ranked:
        per_customer.setdefault(r.customer_id, []).append(r.rn)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_customer.values())
    top = [tuple(r) for r in report.top_by_spend(tables, AS_OF, 12, 3).collect()]
    assert top == [(1, 3, D("201.25")), (2, 2, D("100.00")), (3, 8, D("100.00"))]


def test_monthly_runs_match_single_runs(spark):
    tables = shop_tables(spark)
    dates = [dt.date(2025, 3, 1), dt.date(2025, 6, 1)]
    monthly = report.top_customers_monthly(tables, dates, 12, 10).collect()
    for as_of in dates:
        want = [(r.customer_id, r.total_orders, r.total_items, r.total_spent, r.last_order_date,
                 r.favorite_category) for r in report.top_customers(tables, as_of, 12, 10).collect()]
        got = sorted((r for r in monthly if r.as_of == as_of), key=lambda r: r["rank"])
        assert [(r.customer_id, r.total_orders, r.total_items, r.total_spent, r.last_order_date,
                 r.favorite_category) for r in got] == want


def test_few_totals_are_ranked(spark):
    # Two runs; the best spends of the first are tied, and the second has fewer customers than wanted.
    rows = spark.range(5000).selectExpr("DATE'2025-01-01' AS as_of", "id AS customer_id",
                                        "CAST(least(id, 4990) AS decimal(22,2)) AS total_spent")
    rows = rows.union(spark.sql("SELECT DATE'2025-02-01', 7L, CAST(0 AS decimal(22,2))"))
    left = [(r.as_of.month, r.customer_id) for r in report.within_reach(rows, 3).collect()]
    assert {c for month, c in left if month == 1} >= set(range(4990, 5000))
    assert (2, 7) in left and len(left) < 50
