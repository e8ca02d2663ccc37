"""Streaming jobs over arriving order headers, order lines and landed files.

Each job reads its sources as file streams (one arrival slice per micro-batch)
and maintains its result with ``tillroll.streaming.incremental``: arrivals go
to logs, results are recomputed for the touched keys only, using the batch
plans over the log rows of those keys, and only these results are written.

The touched keys are found from *every* logged version of a touched order or
line, so a correction that moves an order to another day or customer updates
both the old and the new group, and a line that arrives before its order is
counted once the order arrives.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tillroll.functions.dates import valid_day
from tillroll.functions.money import line_amount
from tillroll.operators.versions import current_order_headers
from tillroll.plans import report
from tillroll.plans.ingest import STATUS_TABLE, current_load, drop_batches, load_units
from tillroll.plans.sales import customer_lifetime_spend, daily_revenue
from tillroll.sources.tables import ShopTables
from tillroll.streaming.incremental import (KeyedLog, append_log, current_result, distinct_keys, few_state_parts, file_stream,
                                            publish, read_log, run_stream)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


_L, _S, _D, _T, _M, _SUM = LongType(), StringType(), DateType(), TimestampNTZType(), DecimalType(12, 2), DecimalType(22, 2)

HEADERS = _schema(("order_id", _L), ("customer_id", _L), ("order_date", _S), ("total_amount", _M),
                  ("received_at", _T))
ITEMS = _schema(("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _L),
                ("unit_price", _M), ("received_at", _T))
FILES = _schema(("file_id", _L), ("drop_id", _L), ("file_name", _S), ("kind", _S), ("encoding", _S),
                ("received_at", _T))
TAG = "_source"


class Layout:
    """Folders of one streaming job under its root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.results = f"{self.root}/results"
        self.files_log = f"{self.root}/log/landing_files"
        self.tables = f"{self.root}/tables"


def _tagged(spark: SparkSession, headers_src: str, items_src: str, files_per_batch: int) -> DataFrame:
    """One stream of both sources, each row tagged with its source."""
    return (file_stream(spark, headers_src, HEADERS, files_per_batch).withColumn(TAG, F.lit("h"))
            .unionByName(file_stream(spark, items_src, ITEMS, files_per_batch).withColumn(TAG, F.lit("i")),
                         allowMissingColumns=True))


class ArrivalLogs:
    """All versions of orders and lines that have arrived, found by order, line or result group.

    Lines are logged twice, by line id and by order id.  ``groups`` says which
    orders ever belonged to a result group, such as a day or a customer.
    """

    def __init__(self, spark: SparkSession, root: str, group: str, group_of: Column):
        kind = HEADERS[group].dataType if group in HEADERS.fieldNames() else _D
        self.group, self.group_of = group, group_of.alias(group)
        self.headers = KeyedLog(spark, f"{root}/log/order_headers", HEADERS, "order_id")
        self.lines = KeyedLog(spark, f"{root}/log/lines_by_id", ITEMS, "order_item_id")
        self.order_lines = KeyedLog(spark, f"{root}/log/lines_by_order", ITEMS, "order_id")
        self.groups = KeyedLog(spark, f"{root}/log/groups", _schema((group, kind), ("order_id", _L)), group)

    def append(self, headers: DataFrame, items: DataFrame, batch_id: int) -> None:
        self.headers.append(headers, batch_id)
        self.groups.append(headers.select(self.group_of, "order_id"), batch_id)
        self.lines.append(items, batch_id)
        self.order_lines.append(items, batch_id)

    def touched_groups(self, headers: DataFrame, items: DataFrame) -> DataFrame:
        """Groups of every version of the orders that a batch names, or that its lines ever pointed to."""
        earlier = self.lines.rows_of(distinct_keys(items, "order_item_id"))
        named = headers.select("order_id").union(items.select("order_id")).union(earlier.select("order_id"))
        versions = self.headers.rows_of(distinct_keys(named, "order_id"))
        return distinct_keys(versions.select(self.group_of), self.group)

    def members(self, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All versions of the orders of ``groups``, and of every line that ever pointed to them."""
        orders = distinct_keys(self.groups.rows_of(groups), "order_id")
        touching = self.order_lines.rows_of(orders)
        items = self.lines.rows_of(distinct_keys(touching, "order_item_id"))
        return self.headers.rows_of(orders), items.unionByName(touching.where(F.col("order_item_id").isNull()))


def _empty_dims(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (spark.createDataFrame([], "customer_id bigint, first_name string, last_name string, "
                                      "email string, created_at string"),
            spark.createDataFrame([], "category_id bigint, category_name string"),
            spark.createDataFrame([], "product_id bigint, product_name string, category_id bigint, "
                                      "price decimal(12,2), sku string"))


# Current orders, upserted by order id.

def streaming_order_ingest(spark: SparkSession, headers_src: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Merge arriving order headers into a current-orders table (latest received_at per order)."""
    paths = Layout(root)
    log = KeyedLog(spark, f"{paths.root}/log/order_headers", HEADERS, "order_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        touched = distinct_keys(batch, "order_id")
        publish(current_order_headers(log.rows_of(touched)), touched, "order_id", paths.results, batch_id)

    run_stream(file_stream(spark, headers_src, HEADERS, files_per_batch), paths.checkpoint, on_batch)
    return current_result(spark, paths.results, HEADERS, "order_id")


# Group results recomputed for touched groups.

def _maintain(spark: SparkSession, headers_src: str, items_src: str, root: str, files_per_batch: int, schema: StructType,
              group: str, group_of: Column, compute: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Keep ``compute`` (headers, items), one row per ``group``, up to date while both sources arrive."""
    paths = Layout(root)
    logs = ArrivalLogs(spark, paths.root, group, group_of)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        headers = batch.where(F.col(TAG) == "h").select(*HEADERS.fieldNames())
        items = batch.where(F.col(TAG) == "i").select(*ITEMS.fieldNames())
        logs.append(headers, items, batch_id)
        groups = logs.touched_groups(headers, items)
        publish(compute(*logs.members(groups)), groups, group, paths.results, batch_id)

    run_stream(_tagged(spark, headers_src, items_src, files_per_batch), paths.checkpoint, on_batch)
    return current_result(spark, paths.results, schema, group)


DAILY = _schema(("day", _D), ("n_orders", _L), ("n_lines", _L), ("units", _L), ("revenue", _SUM))
CUSTOMER_SPEND = _schema(("customer_id", _L), ("n_orders", _L), ("n_items", _L), ("spend", _SUM),
                         ("last_day", _D))


def streaming_daily_revenue(spark: SparkSession, headers_src: str, items_src: str, root: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Revenue per order day, every late row counted however late it arrives."""
    def compute(sub_h, sub_i):
        return daily_revenue(ShopTables(*_empty_dims(spark), sub_h, sub_i))
    return _maintain(spark, headers_src, items_src, root, files_per_batch, DAILY, "day", valid_day("order_date"), compute)


def streaming_customer_spend(spark: SparkSession, headers_src: str, items_src: str, root: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Lifetime spend per customer, corrections replacing earlier versions."""
    def compute(sub_h, sub_i):
        return customer_lifetime_spend(ShopTables(*_empty_dims(spark), sub_h, sub_i))
    return _maintain(spark, headers_src, items_src, root, files_per_batch, CUSTOMER_SPEND, "customer_id",
                     F.col("customer_id"), compute)


REPORT_ROW = _schema(("customer_id", _L), ("full_name", _S), ("email", _S), ("total_orders", _L),
                     ("total_items", _L), ("total_spent", _SUM), ("last_order_date", _D),
                     ("favorite_category", _S))


def streaming_top_customers(spark: SparkSession, headers_src: str, items_src: str, root: str,
                            customers: DataFrame, categories: DataFrame, products: DataFrame,
                            as_of: dt.date = report.DEFAULT_AS_OF, months: int = report.DEFAULT_MONTHS,
                            n: int = report.DEFAULT_TOP_N, files_per_batch: int = 1) -> DataFrame:
    """The flagship report kept current: per-customer report rows are maintained
    for touched customers, and the top ``n`` is taken from them."""
    def compute(sub_h, sub_i):
        return report.report_columns(ShopTables(customers, categories, products, sub_h, sub_i), as_of, months)
    rows = _maintain(spark, headers_src, items_src, root, files_per_batch, REPORT_ROW, "customer_id",
                     F.col("customer_id"), compute)
    top = rows.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()))
    return top.select(rank.alias("rank"), *REPORT_ROW.fieldNames())


# Daily revenue with a lateness limit: Spark's watermarked aggregation.

def watermarked_daily_revenue(spark: SparkSession, headers_src: str, items_src: str, root: str,
                              lateness_days: int = 7) -> DataFrame:
    """Per order day: order lines, units and revenue, from lines joined to their orders as both arrive.

    An order counts if it arrives at most ``lateness_days`` after its day, and a
    line if it arrives at most that long after its order's day.  A day is
    emitted once, when the watermark (that long behind the latest arrival in
    both streams) has passed all its possible lines.  Re-sent orders and lines
    count once, by their first arrival.  An order dated after its arrival is
    set aside.  Days still open when the input ends are not emitted.
    """
    paths = Layout(root)
    lateness = f"INTERVAL {lateness_days} DAYS"
    in_time = F.expr(f"day_start <= received_at AND received_at < day_start + INTERVAL 1 DAY + {lateness}")
    headers = (file_stream(spark, headers_src, HEADERS)
               .select("order_id", F.col("received_at").cast("timestamp").alias("received_at"),
                       F.to_timestamp(valid_day("order_date")).alias("day_start"))
               .where(in_time & F.col("order_id").isNotNull())
               .withWatermark("day_start", f"{lateness_days + 1} days")
               .dropDuplicatesWithinWatermark(["order_id"])
               .select("order_id", "day_start"))
    items = (file_stream(spark, items_src, ITEMS)
             .select("order_item_id", F.col("order_id").alias("line_order"), "quantity", line_amount().alias("amount"),
                     F.col("received_at").cast("timestamp").alias("received_at"))
             .where("line_order IS NOT NULL AND order_item_id IS NOT NULL")
             .withWatermark("received_at", f"{lateness_days + 1} days")
             .dropDuplicatesWithinWatermark(["order_item_id"]))
    days = (headers.join(items, (F.col("order_id") == F.col("line_order")) & in_time)
            .select("day_start", "quantity", "amount")
            .groupBy(F.window("day_start", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
            .select(F.to_date(F.col("w.start")).alias("day"), "n_lines", "units", "revenue"))

    with few_state_parts(spark):
        query = (days.writeStream.outputMode("append")
                 .foreachBatch(lambda batch, batch_id: append_log(batch, paths.results, batch_id))
                 .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_log(spark, paths.results, _schema(("day", _D), ("n_lines", _L), ("units", _L), ("revenue", _SUM)))


# Drops loaded as their files land.

def incremental_drop_ingest(spark: SparkSession, files_src: str, landing_lines: DataFrame,
                            root: str) -> DataFrame:
    """Load CSV drops as their files land; each batch reloads the drops it touches.

    A drop's load depends only on its own files (the latest per name), so a
    touched drop is loaded afresh from every logged file of it.  Each batch
    writes only its own load; ``current_load`` reads the tables as they stand.
    """
    paths = Layout(root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_log(batch, paths.files_log, batch_id)
        touched = batch.where(F.col("kind") == "csv").select(F.col("drop_id").alias("unit_id")).distinct()
        files = read_log(spark, paths.files_log, FILES).join(
            touched.withColumnRenamed("unit_id", "drop_id"), "drop_id", "left_semi")
        units, batches, lines = drop_batches(files, landing_lines)
        load_units(spark, units, batches, lines, paths.tables, load=batch_id)

    run_stream(file_stream(spark, files_src, FILES), paths.checkpoint, on_batch)
    return current_load(spark, paths.tables, STATUS_TABLE).withColumnRenamed("unit_id", "drop_id")
