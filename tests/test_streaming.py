import datetime as dt
import shutil
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.shop_fixtures import shop_tables
from tillroll.operators.versions import current_order_headers
from tillroll.plans import ingest, report, sales
from tillroll.streaming import orders


def _stage(df, folder, cuts, first=0):
    """Write rows as arrival slices, one folder per slice of received_at."""
    bounds = [None, *cuts, None]
    for k in range(len(bounds) - 1):
        part = df
        if bounds[k] is not None:
            part = part.where(F.col("received_at") >= F.lit(bounds[k]))
        if bounds[k + 1] is not None:
            part = part.where(F.col("received_at") < F.lit(bounds[k + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{first + k:04d}")


@pytest.fixture(scope="module")
def arrivals(spark, scratch):
    """Shop tables, and folders of their order rows: those of the first day, and all of them."""
    # Corrections, an order that moves to another day and customer, and a line arriving before its order, all made up.
    t = dt.datetime(2025, 6, 1, 12)
    later = t + dt.timedelta(days=5)
    tables = shop_tables(
        spark,
        extra_orders=[(104, 9, "2025-02-01", None, later), (200, 8, "2025-05-30", None, later)],
        extra_items=[(16, 110, 50, 3, D("30.00"), t + dt.timedelta(days=4)), (99, 200, 20, 1, D("40.00"), t)])
    root = f"{scratch}/stream-sources"
    cut = t + dt.timedelta(days=1)
    for name, df in (("h", tables.order_headers), ("i", tables.order_items)):
        df = df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
        early = df.where(F.col("received_at") < F.lit(cut))
        _stage(early, f"{root}/early/{name}", [dt.datetime(2025, 6, 1, 12, 5)])
        _stage(df.where(F.col("received_at") >= F.lit(cut)), f"{root}/late/{name}", [], first=2)
    return tables, root


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def _in_two_runs(job, root: str, scratch: str, name: str):
    """The job's result after a run over the early arrivals, and a second run once the late ones are there."""
    src = f"{scratch}/{name}"
    shutil.copytree(f"{root}/early", f"{src}/src")
    job(f"{src}/src", f"{src}/job")
    shutil.copytree(f"{root}/late", f"{src}/src", dirs_exist_ok=True)
    first = _rows(job(f"{src}/src", f"{src}/job"))
    assert _rows(job(f"{src}/src", f"{src}/job")) == first  # nothing new has arrived
    return first


def test_customer_spend_survives_restart_and_late_rows(spark, scratch, arrivals):
    tables, root = arrivals
    got = _in_two_runs(lambda src, out: orders.streaming_customer_spend(spark, f"{src}/h", f"{src}/i", out),
                       root, scratch, "stream-spend")
    assert got == _rows(sales.customer_lifetime_spend(tables))
    # The late arrivals name orders 104, 110 and 200: only customers who ever had one of them are written again.
    log = spark.read.parquet(f"{scratch}/stream-spend/job/results")
    last = log.where(F.col("batch_id") == log.agg(F.max("batch_id")).first()[0])
    had = tables.order_headers.where("order_id IN (104, 110, 200)").select("customer_id").distinct()
    assert _rows(last.select("customer_id")) == _rows(had)
    assert had.count() < len(got)


def test_daily_revenue_follows_orders_to_other_days(spark, scratch, arrivals):
    tables, root = arrivals
    got = _in_two_runs(lambda src, out: orders.streaming_daily_revenue(spark, f"{src}/h", f"{src}/i", out),
                       root, scratch, "stream-days")
    assert got == _rows(sales.daily_revenue(tables))


def test_current_orders_hold_the_last_version(spark, scratch, arrivals):
    tables, root = arrivals
    got = _in_two_runs(lambda src, out: orders.streaming_order_ingest(spark, f"{src}/h", out), root, scratch, "stream-orders")
    assert got == _rows(current_order_headers(tables.order_headers, keep_null_keys=False))


def test_top_customers_stay_current(spark, scratch, arrivals):
    tables, root = arrivals
    as_of = dt.date(2025, 6, 30)
    got = _in_two_runs(lambda src, out: orders.streaming_top_customers(
        spark, f"{src}/h", f"{src}/i", out, tables.customers, tables.categories, tables.products, as_of, n=3),
        root, scratch, "stream-top")
    want = report.top_customers(tables, as_of, n=3)
    assert got and [r[1:] for r in got] == [tuple(r) for r in want.collect()]


def test_lateness_limit_closes_each_day_once(spark, scratch):
    # Made-up arrivals: in time, too late, sent twice, and dated far ahead of their arrival.
    def at(day, month=1):
        return dt.datetime(2025, month, day, 12)
    slices = [
        ([(1, 7, "2025-01-01", None, at(1)), (2, 7, "2062-01-01", None, at(2))],
         [(10, 1, 50, 2, D("3.00"), at(1)), (20, 2, 50, 1, D("9.00"), at(2))]),
        ([(1, 7, "2025-01-01", None, at(3)), (3, 8, "2025-01-02", None, at(4)), (4, 8, "2025-01-01", None, at(20))],
         [(10, 1, 50, 2, D("3.00"), at(3)), (11, 1, 50, 1, D("1.50"), at(4)), (30, 3, 50, 1, D("5.00"), at(4)),
          (40, 4, 50, 1, D("7.00"), at(20))]),
        ([(5, 9, "2025-03-01", None, at(1, 3))], [(50, 5, 50, 1, D("1.00"), at(1, 3))]),
        ([(6, 9, "2025-04-01", None, at(1, 4))], [(60, 6, 50, 1, D("1.00"), at(1, 4))])]
    root = f"{scratch}/stream-lateness"
    for k, (headers, lines) in enumerate(slices):
        spark.createDataFrame(headers, orders.HEADERS).coalesce(1).write.parquet(f"{root}/h/{k}")
        spark.createDataFrame(lines, orders.ITEMS).coalesce(1).write.parquet(f"{root}/i/{k}")
    got = orders.watermarked_daily_revenue(spark, f"{root}/h", f"{root}/i", f"{root}/job")
    assert sorted(map(tuple, got.collect()))[:2] == [
        (dt.date(2025, 1, 1), 2, 3, D("7.50")), (dt.date(2025, 1, 2), 1, 1, D("5.00"))]


def test_resent_file_replaces_its_drop(spark, scratch):
    # Made-up drop whose customers file comes again without the customer that an order names.
    texts = [("customers.csv", ["customer_id,first_name", "1,Ada", "2,Bo"]),
             ("orders.csv", ["order_id,customer_id", "100,2"]),
             ("customers.csv", ["customer_id,first_name", "1,Ada"])]
    lines = spark.createDataFrame([(i, n, line) for i, (_, text) in enumerate(texts) for n, line in enumerate(text)],
                                  "file_id bigint, line_no bigint, line string")
    files = [(i, 1, name, "csv", "utf-8", dt.datetime(2025, 1, 1 + i)) for i, (name, _) in enumerate(texts)]
    root = f"{scratch}/stream-drops"
    spark.createDataFrame(files[:2], orders.FILES).coalesce(1).write.parquet(f"{root}/src/0")
    first = orders.incremental_drop_ingest(spark, f"{root}/src", lines, f"{root}/job")
    assert {r.table_name: r.status for r in first.collect()}["orders"] == "loaded"
    spark.createDataFrame(files[2:], orders.FILES).coalesce(1).write.parquet(f"{root}/src/1")
    got = orders.incremental_drop_ingest(spark, f"{root}/src", lines, f"{root}/job")
    want = ingest.ingest_dataset(spark, spark.createDataFrame(files, orders.FILES), lines, f"{root}/batch")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    for table in ("customers", "orders"):
        now = ingest.current_load(spark, f"{root}/job/tables", table)
        assert sorted(map(tuple, now.collect())) == sorted(map(tuple, spark.read.parquet(f"{root}/batch/{table}").collect()))
