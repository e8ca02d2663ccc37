"""Order histories, disguised copies and free SQL on tables made up for these tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.shop_fixtures import shop_tables
from tillroll.plans import disguise, history, integrity, profile, report, sql
from tillroll.sources.tables import ShopTables, table_scan

T = dt.datetime(2025, 1, 1)


def test_states_follow_each_other_without_gaps(spark):
    def at(day):
        return T + dt.timedelta(days=day)

    rows = [(1, "a", 5, at(0)), (1, "a", 5, at(1)), (1, "b", 5, at(2)), (1, "b", 5, at(2)), (1, "a", 5, at(3)), (1, "a", None, at(4)),
            (1, "a", None, at(5)), (2, None, None, at(9)), (None, "x", 1, at(1)), (None, "x", 1, at(1))]
    found = history.version_history(spark.createDataFrame(rows, "order_id long, order_date string, n int, received_at timestamp_ntz"), "order_id")
    assert found.columns == ["order_id", "version", "order_date", "n", "valid_from", "valid_to"]
    keyless = (None, 1, "x", 1, at(1), None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 1, "a", 5, at(0), at(2)), (1, 2, "b", 5, at(2), at(3)), (1, 3, "a", 5, at(3), at(4)), (1, 4, "a", None, at(4), None),
        (2, 1, None, None, at(9), None), keyless, keyless], key=str)


def test_profile_sorts_small_numbers_by_value(spark):
    row = profile.column_profile(spark.createDataFrame([(1e-8,), (3e-9,)], "x double"), "t").first()
    assert (row.min_value, row.max_value, row.top_value) == ("3.0E-9", "1.0E-8", "3.0E-9")


def test_profile_of_odd_columns(spark):
    rows = [(10, "b"), (9, "B"), (9, "  "), (None, ""), (10, None), (100, "b")]
    table = spark.createDataFrame(rows, "k long, t string")
    assert [tuple(r) for r in profile.column_profile(table, "x").orderBy("column_name").collect()] == [
        ("x", "k", 6, 1, 0, 3, "9", "100", "9", 2), ("x", "t", 6, 1, 2, 4, "", "b", "b", 2)]
    empty = profile.column_profile(table.where("false"), "x").orderBy("column_name").collect()
    assert [tuple(r) for r in empty] == [("x", c, 0, 0, 0, 0, None, None, None, 0) for c in "kt"]


def test_disguised_ids_never_meet(spark):
    ids = spark.range(-2000, 2000).union(spark.range(2**63 - 1000, 2**63 - 1)).union(spark.range(2**40, 2**40 + 1000))
    one, other = (disguise.disguised_id(F.col("id"), s) for s in ("one", "other"))
    assert ids.select(one).distinct().count() == ids.count() == 5999
    assert ids.where((one == other) | (one == F.col("id"))).isEmpty()


@pytest.mark.parametrize("source", ["made up", "stored"])
def test_reports_over_a_disguised_copy_are_the_same(spark, scratch, odd_dir, source):
    tables = shop_tables(spark) if source == "made up" else ShopTables.read(spark, odd_dir)
    out = f"{scratch}/disguise-{source[:4]}"
    people = disguise.shareable_copy(tables, "some secret", out)
    assert people.columns == ["customer_id", "new_id", "first_name", "last_name", "email", "created_at"]
    assert people.count() == tables.customers.count()
    copy = ShopTables.read(spark, f"{out}/copy")

    def shared(customers):
        return sorted(r.n_customers for r in integrity.email_collisions(customers).collect())

    def top(shop):
        rows = report.report_columns(shop, dt.date(2025, 6, 15), 12).select("total_orders", "total_items", "total_spent", "last_order_date")
        return sorted(map(str, rows.collect()))

    assert shared(copy.customers.where("email <> ''")) == shared(tables.customers.where(F.trim("email") != ""))
    assert top(copy) == top(tables) != []
    originals = tables.customers.select("email").union(tables.customers.select("last_name")).where("email <> ''").distinct()
    assert copy.customers.join(originals, (F.lower(originals.email) == copy.customers.email) | (originals.email == copy.customers.last_name)).isEmpty()
    known = {r.customer_id: r.new_id for r in spark.read.parquet(f"{out}/id_map").collect()}
    moved = tables.order_headers.where("customer_id IS NOT NULL").select("customer_id").distinct().collect()
    assert {known[r.customer_id] for r in moved} == {r[0] for r in copy.order_headers.select("customer_id").distinct().collect()} - {None}


def test_statements_run_over_the_stored_tables(spark, data_dir, tmp_path):
    n = table_scan(spark, data_dir, "order_headers").count()
    stated = "SELECT count(*) AS n FROM order_headers WHERE order_id > :least"
    assert sql.run_statement(spark, data_dir, stated, args={"least": -1}).first().n == n > 0
    path = os.path.join(tmp_path, "one.sql")
    with open(path, "w", encoding="utf-8") as file:
        file.write("SELECT * FROM customers WHERE false")
    assert sql.run_statement(spark, data_dir, path=path).collect() == []
    lifetime = {r.customer_id: (r.n_orders, r.spend) for r in sql.run_sql(spark, data_dir).collect()}
    assert lifetime and all(orders > 0 for orders, _ in lifetime.values())


def test_a_table_is_read_as_stored(spark, odd_dir):
    for name in ("order_items", "customers"):
        stored = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        found = table_scan(spark, odd_dir, name)
        assert found.schema == stored.schema and found.exceptAll(stored).isEmpty() and found.count() == stored.count()
