"""How the revenue of each order month changed while late rows and corrections arrived.

Every version of an order or line is in force from the end of the month in which
it arrived until the month of the next version.  Where an order's and a line's
spans overlap, the line adds to its order month at the start and is taken off
again at the end, so all months are restated in one pass over the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, valid_day
from tillroll.functions.money import MONEY_SUM, line_amount
from tillroll.session import run_folder, write_table
from tillroll.sources.tables import read_table


def monthly_versions(rows: DataFrame, key: str) -> DataFrame:
    """The last version of each non-null ``key`` per month of arrival, with the months from ``since`` to before ``until``.

    ``until`` is null for a version that still counts.  A key's window partition
    holds one row per month.
    """
    values = [c for c in rows.columns if c not in (key, "received_at")]
    latest = (rows.where(F.col(key).isNotNull())
              .groupBy(key, F.trunc("received_at", "MM").alias("since"))
              .agg(F.max(F.struct("received_at", *values)).alias("_v")))
    until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return latest.select(key, "since", until.alias("until"), *[F.col(f"_v.{c}").alias(c) for c in values])


def monthly_revenue_restatements(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order month and month end at which its orders or revenue differ from a month earlier.

    Columns: month, known_month, n_orders and revenue as known at the end of
    known_month, and change, the revenue's difference from a month earlier.
    """
    orders = monthly_versions(order_headers.select("order_id", month_start(valid_day("order_date")).alias("month"), "received_at"), "order_id")
    items = order_items.select("order_item_id", "order_id", line_amount().alias("amount"), "received_at")
    keyless = items.where("order_item_id IS NULL").select(
        "order_item_id", F.trunc("received_at", "MM").alias("since"), F.lit(None).cast("date").alias("until"), "order_id", "amount")
    # Lines with equal spans are summed first, so an order of very many lines is a few rows in the join.
    lines = (monthly_versions(items, "order_item_id").unionByName(keyless).where("order_id IS NOT NULL")
             .groupBy("order_id", "since", "until").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    both = (orders.where("month IS NOT NULL").withColumnsRenamed({"since": "o_since", "until": "o_until"}).join(lines, "order_id")
            .select("order_id", "month", "n", F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("amount"),
                    F.greatest("o_since", "since").alias("start"), F.least("o_until", "until").alias("stop"))
            .where("stop IS NULL OR start < stop"))
    steps = both.select("order_id", "month", F.explode(F.array(
        F.struct(F.col("start").alias("known_month"), "n", "amount"),
        F.struct(F.col("stop").alias("known_month"), (-F.col("n")).alias("n"), (-F.col("amount")).cast(MONEY_SUM).alias("amount")))).alias("_s"))
    per_order = (steps.select("order_id", "month", "_s.*").where("known_month IS NOT NULL")
                 .groupBy("order_id", "month", "known_month").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("order_id", "month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    lines_now = F.sum("n").over(so_far)
    counted = per_order.withColumn("_now", lines_now).withColumn(
        "orders", (F.col("_now") > 0).cast("int") - (F.col("_now") - F.col("n") > 0).cast("int"))
    changes = (counted.groupBy("month", "known_month").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("change"))
               .where("orders <> 0 OR change <> 0"))
    known = Window.partitionBy("month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("month", "known_month", F.sum("orders").over(known).cast("bigint").alias("n_orders"),
                          F.sum("change").over(known).cast(MONEY_SUM).alias("revenue"), F.col("change").cast(MONEY_SUM).alias("change"))


def run_monthly_revenue_restatements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the restatements and return them."""
    found = monthly_revenue_restatements(read_table(spark, data_dir, "order_headers"), read_table(spark, data_dir, "order_items"))
    return write_table(found, out_dir or run_folder(spark, "monthly_revenue_restatements"))
