"""Sales analytics over current orders and lines.

Every job starts from the *sales lines*: current order lines (latest received
version per line id; keyless lines all count) whose order is a current order
header with a valid day.  A line's amount is quantity times unit price, null
when either is null; sums skip nulls.

Plans aggregate early: lines are rolled up per order (reusing the order-id
partitioning left by the join) or per (customer, product) before they meet a
dimension table, and windows only run over partitions whose size is bounded
by the calendar or the category list, never by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_date, month_start, python_months_before, valid_day
from tillroll.functions.money import MONEY_SUM, line_amount, zero_money
from tillroll.operators.joins import hot_keys, look_up
from tillroll.operators.ordering import global_positions
from tillroll.operators.versions import current_order_headers, current_order_items, representative
from tillroll.session import cut_lineage, run_folder, write_table
from tillroll.sources.tables import ShopTables, read_table

RFM_AS_OF = dt.date(2026, 1, 1)
TRAILING_AS_OF = dt.date(2025, 7, 1)
REPEAT_WINDOW_DAYS = 90
TOP_PRODUCTS_K = 5


def sales_lines(tables: ShopTables, known_before: dt.datetime | None = None) -> DataFrame:
    """Current lines of current orders with a valid day.

    Columns: order_id, customer_id, day, order_item_id, product_id, quantity,
    unit_price, amount.  With ``known_before``, only rows received before that
    instant exist (the tables as the store knew them then).
    """
    headers, items = tables.order_headers, tables.order_items
    if known_before is not None:
        # Arrival times carry no zone; compare with a zone-less instant.
        cut = F.lit(known_before.isoformat(sep=" ")).cast("timestamp_ntz")
        headers = headers.where(F.col("received_at") < cut)
        items = items.where(F.col("received_at") < cut)
    orders = (current_order_headers(headers, keep=["customer_id", "order_date"], keep_null_keys=False)
              .select("order_id", "customer_id", valid_day("order_date").alias("day"))
              .where(F.col("day").isNotNull()))
    lines = (current_order_items(items)
             .select("order_id", "order_item_id", "product_id", "quantity", "unit_price",
                     line_amount().alias("amount")))
    return orders.join(lines, "order_id")


def product_categories(tables: ShopTables) -> DataFrame:
    """product_id, category_id (null unless in categories), category_name."""
    products = representative(tables.products.select("product_id", "category_id"), "product_id")
    categories = (representative(tables.categories.select("category_id", "category_name"),
                                 "category_id")
                  .withColumn("_known", F.lit(True)))
    return (products.join(categories, "category_id", "left")
            .select("product_id",
                    F.when(F.col("_known"), F.col("category_id")).alias("category_id"),
                    F.when(F.col("_known"), F.col("category_name")).alias("category_name")))


def _with_category(lines: DataFrame, tables: ShopTables) -> DataFrame:
    mapping = product_categories(tables)
    return lines.join(mapping, "product_id", "left")


def customer_monthly_spend(tables: ShopTables) -> DataFrame:
    per_order = (sales_lines(tables).where(F.col("customer_id").isNotNull())
                 .groupBy("order_id", "customer_id", "day")
                 .agg(F.sum("quantity").alias("items"), F.sum("amount").alias("spent")))
    return (per_order.groupBy("customer_id", month_start("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("items").cast("bigint").alias("n_items"),
                 F.coalesce(F.sum("spent"), zero_money()).cast(MONEY_SUM).alias("spend")))


def customer_lifetime_spend(tables: ShopTables) -> DataFrame:
    """Per customer over all sales lines: distinct orders, items, spend and last order day."""
    per_order = (sales_lines(tables).where(F.col("customer_id").isNotNull())
                 .groupBy("order_id", "customer_id", "day")
                 .agg(F.sum("quantity").alias("items"), F.sum("amount").alias("spent")))
    return (per_order.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("items").cast("bigint").alias("n_items"),
                 F.coalesce(F.sum("spent"), zero_money()).cast(MONEY_SUM).alias("spend"),
                 F.max("day").alias("last_day")))


def category_monthly_revenue(tables: ShopTables) -> DataFrame:
    """Revenue, units and distinct orders per category (or the uncategorised group) and month."""
    per_order_product = (sales_lines(tables)
                         .groupBy("order_id", month_start("day").alias("month"), "product_id")
                         .agg(F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")))
    per_order_category = (_with_category(per_order_product, tables)
                          .groupBy("category_id", "month", "order_id")
                          .agg(F.first("category_name", ignorenulls=True).alias("category_name"),
                               F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))
    return (per_order_category.groupBy("category_id", "month")
            .agg(F.first("category_name", ignorenulls=True).alias("category_name"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("n_orders"))
            .select("category_id", "month", "category_name", "revenue", "units", "n_orders"))


def weekly_category_revenue(tables: ShopTables) -> DataFrame:
    """Revenue and units per category (or the uncategorised group) and week, which starts on Monday."""
    week = F.to_date(F.date_trunc("week", "day")).alias("week_start")
    per_product = (sales_lines(tables).groupBy("product_id", week)
                   .agg(F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")))
    return (_with_category(per_product, tables).groupBy("category_id", "week_start")
            .agg(F.coalesce(F.sum("revenue"), zero_money()).cast(MONEY_SUM).alias("revenue"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")))


def daily_revenue(tables: ShopTables) -> DataFrame:
    per_order = (sales_lines(tables).groupBy("order_id", "day")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                      F.sum("amount").alias("revenue")))
    return (per_order.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("lines").cast("bigint").alias("n_lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.coalesce(F.sum("revenue"), zero_money()).cast(MONEY_SUM).alias("revenue")))


def top_products_by_category(tables: ShopTables, k: int = TOP_PRODUCTS_K) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category, ties to lower product id."""
    per_product = (sales_lines(tables).where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"),
                        F.sum("quantity").cast("bigint").alias("units")))
    names = representative(tables.products.select("product_id", "product_name"), "product_id")
    mapping = product_categories(tables).where(F.col("category_id").isNotNull())
    rank = F.row_number().over(Window.partitionBy("category_id").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()))
    return (per_product.join(mapping, "product_id").join(names, "product_id")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("category_id", "rank", "product_id", "product_name", "revenue", "units"))


def customer_rfm(tables: ShopTables, as_of=RFM_AS_OF) -> DataFrame:
    """Recency, frequency and spend per customer, each scored 1-5 by position."""
    as_of = as_date(as_of)
    per_order = (sales_lines(tables)
                 .where(F.col("customer_id").isNotNull() & (F.col("day") <= F.lit(as_of)))
                 .groupBy("order_id", "customer_id", "day").agg(F.sum("amount").alias("spent")))
    base = (per_order.groupBy("customer_id")
            .agg(F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("spent").cast(MONEY_SUM).alias("monetary"))
            .transform(cut_lineage))
    n = base.count()

    def score(pos: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(pos) - 1) / F.lit(n))).cast("int")

    cid = F.col("customer_id").asc()
    ranked = global_positions(base, [F.col("recency_days").desc(), cid], "_r")
    ranked = global_positions(ranked, [F.col("frequency").asc(), cid], "_f")
    ranked = global_positions(ranked, [F.col("monetary").asc_nulls_first(), cid], "_m")
    return ranked.select("customer_id", "recency_days", "frequency", "monetary",
                         score("_r").alias("r_score"), score("_f").alias("f_score"),
                         score("_m").alias("m_score"))


def _active_months(tables: ShopTables) -> DataFrame:
    """Distinct (customer_id, month) pairs with revenue, plus each customer's first month.

    A customer's window partition holds one row per active month, so its size
    is bounded by the calendar however many orders the customer placed.
    """
    pairs = (sales_lines(tables).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", month_start("day").alias("month"))
             .agg(F.sum("amount").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return pairs.withColumn("first_month", first)


def cohort_retention(tables: ShopTables) -> DataFrame:
    active = _active_months(tables).withColumn(
        "months_since", F.months_between("month", "first_month").cast("int"))
    # One row per cohort and month, stored so that the sales lines are computed once.
    counts = cut_lineage(active.groupBy(F.col("first_month").alias("cohort"), "months_since")
                         .agg(F.count(F.lit(1)).alias("active")))
    last_month = counts.agg(F.max(F.add_months("cohort", F.col("months_since")))).first()[0]
    if last_month is None:
        spark = tables.order_headers.sparkSession
        return spark.createDataFrame([], "cohort date, months_since int, cohort_size bigint, "
                                         "active bigint, retention double")
    sizes = counts.where(F.col("months_since") == 0).select("cohort", F.col("active").alias("cohort_size"))
    # One row per cohort and month up to the last active month: cohorts x months.
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(last_month), F.col("cohort")).cast("int"))).alias("months_since"))
    return (grid.join(counts, ["cohort", "months_since"], "left")
            .select("cohort", "months_since", "cohort_size",
                    F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active"),
                    (F.coalesce(F.col("active"), F.lit(0)) / F.col("cohort_size")).cast("double")
                    .alias("retention")))


def repeat_customers(tables: ShopTables, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per first-purchase month: new customers and those ordering again within the window.

    Works on distinct (customer, day) pairs: a customer's window partition is
    bounded by the number of calendar days.
    """
    days = (sales_lines(tables).where(F.col("customer_id").isNotNull())
            .select("customer_id", "day").distinct())
    first = F.min("day").over(Window.partitionBy("customer_id"))
    flagged = (days.withColumn("first_day", first)
               .withColumn("again", (F.col("day") > F.col("first_day")) &
                           (F.col("day") <= F.date_add(F.col("first_day"), window_days))))
    per_customer = flagged.groupBy("customer_id", "first_day").agg(F.max("again").alias("again"))
    return (per_customer.groupBy(month_start("first_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers"),
                 F.count(F.when(F.col("again"), 1)).alias("repeaters"))
            .withColumn("repeat_rate", (F.col("repeaters") / F.col("new_customers")).cast("double")))


def new_vs_returning_monthly(tables: ShopTables) -> DataFrame:
    active = _active_months(tables).withColumn("is_new", F.col("month") == F.col("first_month"))
    return (active.groupBy("month")
            .agg(F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
                 F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
                 F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), zero_money())
                 .cast(MONEY_SUM).alias("new_revenue"),
                 F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), zero_money())
                 .cast(MONEY_SUM).alias("returning_revenue")))


def spend_share_by_category(tables: ShopTables) -> DataFrame:
    per_product = (sales_lines(tables).where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", "product_id").agg(F.sum("amount").alias("spent")))
    per_category = (_with_category(per_product, tables)
                    .groupBy("customer_id", "category_id").agg(F.sum("spent").alias("spent")))
    # At most one row per category group per customer in each window partition.
    total = F.sum("spent").over(Window.partitionBy("customer_id"))
    return (per_category.withColumn("_total", total).where(F.col("_total") > 0)
            .select("customer_id", "category_id",
                    F.coalesce(F.col("spent"), zero_money()).cast(MONEY_SUM).alias("spend"),
                    (F.coalesce(F.col("spent"), zero_money()).cast("double") /
                     F.col("_total").cast("double")).alias("share")))


def customer_spend_rank(tables: ShopTables) -> DataFrame:
    """Lifetime spend per customer with its rank (ties share, gaps follow) and percent rank."""
    spend = (sales_lines(tables).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.coalesce(F.sum("amount"), zero_money()).cast(MONEY_SUM).alias("spend")))
    positioned = global_positions(spend, [F.col("spend").desc(), F.col("customer_id").asc()], "_pos")
    n = positioned.count()
    # A spend value's rank is the first position holding it.
    first_pos = positioned.groupBy("spend").agg(F.min("_pos").alias("rank"))
    # Many customers may share a spend, such as 0.
    ranked = look_up(positioned, first_pos, "spend", hot_keys(positioned, "spend"))
    denominator = F.lit(max(n - 1, 1))
    return (ranked
            .select("customer_id", "spend", F.col("rank").cast("bigint").alias("rank"),
                    (F.when(F.lit(n) > 1, (F.col("rank") - 1) / denominator).otherwise(F.lit(0.0)))
                    .cast("double").alias("percent_rank")))


def trailing_spend_as_of(tables: ShopTables, as_of=TRAILING_AS_OF, months: int = 12) -> DataFrame:
    """Spend in the ``months`` up to ``as_of`` over the rows received by the end of that day."""
    as_of = as_date(as_of)
    known_before = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    start = python_months_before(as_of, months)
    per_order = (sales_lines(tables, known_before)
                 .where(F.col("customer_id").isNotNull() & F.col("day").between(F.lit(start), F.lit(as_of)))
                 .groupBy("order_id", "customer_id").agg(F.sum("amount").alias("spent")))
    return (per_order.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.coalesce(F.sum("spent"), zero_money()).cast(MONEY_SUM).alias("spend")))


# Entry points over a folder of stored tables.

def run_customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_monthly_spend(ShopTables.read(spark, data_dir))


def run_customer_lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lifetime_spend(ShopTables.read(spark, data_dir))


def run_category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_monthly_revenue(ShopTables.read(spark, data_dir))


def run_weekly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_category_revenue(ShopTables.read(spark, data_dir))


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(ShopTables.read(spark, data_dir))


def run_top_products_by_category(spark: SparkSession, data_dir: str, k: int = TOP_PRODUCTS_K) -> DataFrame:
    return top_products_by_category(ShopTables.read(spark, data_dir), k)


def run_customer_rfm(spark: SparkSession, data_dir: str, as_of=RFM_AS_OF) -> DataFrame:
    return customer_rfm(ShopTables.read(spark, data_dir), as_of)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(ShopTables.read(spark, data_dir))


def run_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customers(ShopTables.read(spark, data_dir))


def run_new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_returning_monthly(ShopTables.read(spark, data_dir))


def run_spend_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_share_by_category(ShopTables.read(spark, data_dir))


def run_customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_rank(ShopTables.read(spark, data_dir))


def run_trailing_spend_as_of(spark: SparkSession, data_dir: str, as_of=TRAILING_AS_OF) -> DataFrame:
    return trailing_spend_as_of(ShopTables.read(spark, data_dir), as_of)


def run_current_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current order lines as a table and return it."""
    out_dir = out_dir or run_folder(spark, "current_order_items")
    return write_table(current_order_items(read_table(spark, data_dir, "order_items")), out_dir)


def run_current_order_headers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current order headers as a table and return it."""
    out_dir = out_dir or run_folder(spark, "current_order_headers")
    return write_table(current_order_headers(read_table(spark, data_dir, "order_headers")), out_dir)
