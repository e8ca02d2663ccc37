import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.row_loader import ingest_drops
from tillroll.plans import ingest
from tillroll.sources.tables import read_table


def _landing_rows(spark, data_dir):
    files = [r.asDict() for r in read_table(spark, data_dir, "landing_files").collect()]
    lines = [tuple(r) for r in read_table(spark, data_dir, "landing_lines").collect()]
    return files, lines


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_row_by_row_loader(spark, scratch, table_set):
    data = os.path.join(data_root(), table_set)
    got = sorted(tuple(r) for r in ingest.run_ingest_dataset(
        spark, data, os.path.join(scratch, f"ingest-{table_set}")).collect())
    want = sorted(ingest_drops(*_landing_rows(spark, data)))
    assert got == want


# Made-up drops for the load rules; each text is one file of drop 1 unless noted.
T = dt.datetime(2025, 1, 1)
BASE = {
    "customers.csv": ["customer_id,first_name,last_name,email,created_at", "1,Ada,Stone,a@x.com,2024-01-01",
                      "2,Bo,,b@x.com,2024-02-30"],
    "categories.csv": ["category_id,category_name", "1,Audio"],
    "products.csv": ["product_id,product_name,category_id,price,sku", "10,Radio,1,10.00,SKU00010"],
    "orders.csv": ["order_id,customer_id,order_date,total_amount", "100,1,2025-01-10,20.00"],
    "order_items.csv": ["order_item_id,order_id,product_id,quantity,unit_price", "1,100,10,2,10.00"],
}


def _drop(spark, files: dict[str, list | None]):
    rows, lines, fid = [], [], 0
    for name, text in files.items():
        fid += 1
        rows.append((fid, 1, name, "csv", "utf-8", T + dt.timedelta(seconds=fid)))
        for i, line in enumerate(text or [], start=1):
            lines.append((fid, i, line))
    lf = spark.createDataFrame(rows, "file_id bigint, drop_id bigint, file_name string, kind string, "
                                     "encoding string, received_at timestamp")
    ll = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    return lf, ll


def _status(spark, scratch, files, tag):
    out = ingest.ingest_dataset(spark, *_drop(spark, files), os.path.join(scratch, tag))
    return {r.table_name: (r.status, r.rows_inserted, r.values_nulled) for r in out.collect()}


def test_load_rules(spark, scratch):
    assert _status(spark, scratch, BASE, "base") == {
        "customers": ("loaded", 2, 1), "categories": ("loaded", 1, 0), "products": ("loaded", 1, 0),
        "orders": ("loaded", 1, 0), "order_items": ("loaded", 1, 0)}
    no_items = {k: v for k, v in BASE.items() if k != "order_items.csv"}
    assert _status(spark, scratch, no_items, "missing")["order_items"] == ("missing", 0, 0)
    extra = dict(BASE, **{"customers.csv": ["customer_id,first_name,note", "1,Ada,x"]})
    got = _status(spark, scratch, extra, "extra")
    assert got["customers"] == ("rejected", 0, 0) and got["orders"][0] == "rejected"
    assert got["order_items"][0] == "rejected" and got["products"][0] == "loaded"
    twice = dict(BASE, **{"customers.csv": BASE["customers.csv"] + ["1,Ada,Again,c@x.com,2024-01-01"]})
    assert _status(spark, scratch, twice, "twice")["customers"] == ("rejected", 0, 0)
    reordered = dict(BASE, **{"products.csv": ["sku,price,product_id,category_id", "SKU00010,10.00,10,1"]})
    assert _status(spark, scratch, reordered, "reordered")["products"] == ("loaded", 1, 0)
    keyless = dict(BASE, **{"categories.csv": ["category_id,category_name", "1,Audio", ",Camping", "4,Books"]})
    assert _status(spark, scratch, keyless, "keyless")["categories"] == ("loaded", 3, 0)
    orphan = dict(BASE, **{"order_items.csv": BASE["order_items.csv"] + ["2,100,99,1,1.00"]})
    assert _status(spark, scratch, orphan, "orphan")["order_items"] == ("rejected", 0, 0)
    empty = dict(BASE, **{"orders.csv": [], "categories.csv": ["", "  "],
                          "customers.csv": [BASE["customers.csv"][0]]})
    got = _status(spark, scratch, empty, "empty")
    assert got["orders"] == ("empty", 0, 0) and got["categories"] == ("empty", 0, 0)
    assert got["customers"] == ("loaded", 0, 0)
    broken = dict(BASE, **{"orders.csv": BASE["orders.csv"] + [None]})
    assert _status(spark, scratch, broken, "broken")["orders"] == ("read_error", 0, 0)


def test_keyless_rows_get_keys_above_the_largest(spark, scratch):
    files = dict(BASE, **{"categories.csv": ["category_id,category_name", ",A", "7,B", ",C"]})
    ingest.ingest_dataset(spark, *_drop(spark, files), os.path.join(scratch, "keys"))
    stored = spark.read.parquet(os.path.join(scratch, "keys", "categories"))
    assert sorted((r.category_id, r.category_name) for r in stored.collect()) == [(7, "B"), (8, "A"), (9, "C")]


def test_csv_scan_and_append(spark, scratch):
    files = {"orders.csv": ["﻿customer_id,order_id,total_amount,order_date,note",
                            "3,1,10.005,2025-01-02T10:00:00", '4,2,"1,5",n/a', "", "5,,7,2025-02-30\r"]}
    lf, ll = _drop(spark, files)
    rows = [tuple(r) for r in ingest.csv_scan(lf, ll).orderBy("row_no").collect()]
    assert [r[1:4] for r in rows] == [(1, 1, 3), (2, 2, 4), (3, None, 5)]
    assert str(rows[0][5]) == "10.01" and rows[1][5] is None and rows[0][4] == dt.date(2025, 1, 2)
    status = ingest.append_by_name(spark, lf, ll, os.path.join(scratch, "append")).collect()
    assert [(r.status, r.rows_appended) for r in status] == [("rejected", 0)]
    ok = {"orders.csv": ["order_id,customer_id", "5,1", ",2"]}
    status = ingest.append_by_name(spark, *_drop(spark, ok), os.path.join(scratch, "append2")).collect()
    assert [(r.status, r.rows_appended) for r in status] == [("appended", 2)]
    stored = spark.read.parquet(os.path.join(scratch, "append2", "orders"))
    assert sorted(r.order_id for r in stored.collect()) == [5, 6]
    again = ingest.append_by_name(spark, *_drop(spark, ok), os.path.join(scratch, "append2")).collect()
    assert [(r.status, r.rows_appended) for r in again] == [("rejected", 0)]
    assert spark.read.parquet(os.path.join(scratch, "append2", "orders")).count() == 2


def test_create_tables_registers_stored_tables_and_adds_the_rest(spark, scratch):
    data = os.path.join(scratch, "some-tables")
    spark.createDataFrame([(1, "Audio")], "category_id bigint, category_name string").write.parquet(f"{data}/categories.parquet")
    schema = ingest.run_create_tables(spark, data, os.path.join(scratch, "declared"))
    assert schema.count() == 21 and schema.where("is_key").count() == 5
    assert [tuple(r) for r in spark.table("tillroll_shop.categories").collect()] == [(1, "Audio")]
    assert spark.table("tillroll_shop.orders").count() == 0
    spark.sql("INSERT INTO tillroll_shop.customers VALUES (1, 'Ada', 'Stone', 'a@x.com', DATE'2024-01-01')")
    ingest.run_create_tables(spark, data, os.path.join(scratch, "declared"))
    assert spark.table("tillroll_shop.customers").count() == 1
