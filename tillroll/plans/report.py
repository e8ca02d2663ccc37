"""Top-customer report over a trailing period, and each of its parts.

The report ranks customers by what they spent since a cutoff (``as_of`` less
``months`` months, a missing day rolling forward, no upper bound) and shows
for each their order count, items, spend, last order day and favourite
category.  Only the latest received version of each order and order line
counts.  Spend always comes from order lines, never from stored order totals
or list prices.

Plan shape: order headers are reduced to their current version by order id and
joined to current lines on order id; that join leaves the rows partitioned by
order id, so the per-order roll-up runs without another shuffle.  The two
branches (per-customer totals and per-customer category spend) pre-aggregate
before they meet the customers, products and categories tables, so a hot
customer or best-selling product never sends its raw lines through a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_date, months_before, python_months_before, valid_day
from tillroll.functions.money import MONEY_SUM, line_amount, zero_money
from tillroll.functions.text import full_name
from tillroll.operators.versions import (current_order_headers, current_order_items,
                                         representative)
from tillroll.session import cut_lineage
from tillroll.sources.tables import ShopTables

DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_MONTHS = 12
DEFAULT_TOP_N = 10
UNKNOWN_CATEGORY = "Unknown"

REPORT_COLUMNS = ["customer_id", "full_name", "email", "total_orders", "total_items",
                  "total_spent", "last_order_date", "favorite_category"]


def cutoff_day(as_of: dt.date | str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> dt.date:
    """First day counted by the report."""
    return python_months_before(as_of_date(as_of), months)


def as_of_date(as_of: dt.date | str | None) -> dt.date:
    """The report date; callers pin it, the default is the data's end."""
    return DEFAULT_AS_OF if as_of is None else as_date(as_of)


def recent_orders(order_headers: DataFrame, as_of=DEFAULT_AS_OF,
                  months: int = DEFAULT_MONTHS, scope: tuple[str, ...] = ()) -> DataFrame:
    """Current orders whose day is on or after the cutoff, order_date as a day."""
    cutoff = cutoff_day(as_of, months)
    return (current_order_headers(order_headers, scope)
            .withColumn("order_date", valid_day("order_date"))
            .where(F.col("order_date") >= F.lit(cutoff)))


def _customer_ids(customers: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    return customers.select(*scope, "customer_id").where(F.col("customer_id").isNotNull())


def spender_lines(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS,
                  scope: tuple[str, ...] = ()) -> DataFrame:
    """Counted lines of recent orders that name a customer.

    Columns: scope, order_id, customer_id, day, product_id, quantity, amount.
    Whether the customer exists is checked on the per-customer aggregates:
    an inner join with the distinct customer ids there shuffles only the
    small side, where filtering the orders would shuffle them once more.
    ``scope`` names columns that split the data into independent data sets
    (for example one per loaded drop); every key is then unique only within
    its scope.
    """
    cutoff = cutoff_day(as_of, months)
    orders = (current_order_headers(tables.order_headers, scope, ["customer_id", "order_date"],
                                    keep_null_keys=False)
              .select(*scope, "order_id", "customer_id", valid_day("order_date").alias("day"))
              .where(F.col("customer_id").isNotNull() & (F.col("day") >= F.lit(cutoff))))
    lines = (current_order_items(tables.order_items, scope, ["order_id", "product_id", "quantity", "unit_price"])
             .select(*scope, "order_id", "product_id", "quantity", line_amount().alias("amount")))
    return orders.join(lines, [*scope, "order_id"])


def order_product_rollup(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS,
                         scope: tuple[str, ...] = ()) -> DataFrame:
    """Spender lines summed per (customer, order, day, product).

    Both report branches start from this one frame.  Its grouping keys
    include order_id, so it runs in the join's stage without a shuffle, and
    because both branches share the identical subtree Spark computes the
    joins' exchanges once and reuses them.
    """
    return (spender_lines(tables, as_of, months, scope)
            .groupBy(*scope, "customer_id", "order_id", "day", "product_id")
            .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")))


def order_rollup(lines: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per order with lines: customer, day, items and spend.

    Grouping keys include order_id, so this reuses the join's partitioning.
    """
    return (lines.groupBy(*scope, "order_id", "customer_id", "day")
            .agg(F.sum("quantity").alias("items"), F.sum("amount").alias("spent")))


def spend_totals(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS,
                 scope: tuple[str, ...] = ()) -> DataFrame:
    """Per spender (customer id present in customers): orders, items, spend, last day."""
    per_customer = (order_rollup(order_product_rollup(tables, as_of, months, scope), scope)
                    .groupBy(*scope, "customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("total_items"),
                         F.coalesce(F.sum("spent"), zero_money()).cast(MONEY_SUM).alias("total_spent"),
                         F.max("day").alias("last_order_date")))
    return per_customer.join(_customer_ids(tables.customers, scope).distinct(), [*scope, "customer_id"])


def customer_spend(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS,
                   scope: tuple[str, ...] = ()) -> DataFrame:
    """Per spender: name, email, order count, items, spend and last order day."""
    people = representative(tables.customers.select(*scope, "customer_id", "email", "first_name",
                                                    "last_name"), [*scope, "customer_id"])
    return (spend_totals(tables, as_of, months, scope)
            .join(people, [*scope, "customer_id"])
            .select(*scope, "customer_id", full_name().alias("full_name"), "email", "total_orders",
                    "total_items", "total_spent", "last_order_date"))


def customer_category_spend(tables: ShopTables, as_of=DEFAULT_AS_OF,
                            months: int = DEFAULT_MONTHS, scope: tuple[str, ...] = ()) -> DataFrame:
    """Spend per spender and category over lines with a known product and category.

    Lines are first summed per (customer, product), so the best-selling
    product reaches the product join once per customer, not once per line.
    """
    per_product = (order_product_rollup(tables, as_of, months, scope)
                   .groupBy(*scope, "customer_id", "product_id")
                   .agg(F.sum("amount").alias("spent")))
    products = representative(tables.products.select(*scope, "product_id", "category_id"),
                              [*scope, "product_id"])
    categories = representative(tables.categories.select(*scope, "category_id", "category_name"),
                                [*scope, "category_id"])
    spend = (per_product.join(products, [*scope, "product_id"])
             .join(categories, [*scope, "category_id"])
             .groupBy(*scope, "customer_id", "category_id", "category_name")
             .agg(F.sum("spent").cast(MONEY_SUM).alias("cat_spent")))
    return spend.join(_customer_ids(tables.customers, scope).distinct(), [*scope, "customer_id"])


def rank_categories(category_spend: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Number each customer's categories by falling spend, null last, ties to lower id.

    A customer has at most one row per category, so each window partition is
    bounded by the number of categories however hot the customer.
    """
    order = Window.partitionBy(*scope, "customer_id").orderBy(F.col("cat_spent").desc_nulls_last(),
                                                              F.col("category_id").asc())
    return category_spend.withColumn("rn", F.row_number().over(order))


def favorite_category(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS,
                      scope: tuple[str, ...] = ()) -> DataFrame:
    """Each spender's top-spend category (one per customer with any category)."""
    ranked = rank_categories(customer_category_spend(tables, as_of, months, scope), scope)
    return ranked.where(F.col("rn") == 1).select(*scope, "customer_id", "category_id", "category_name")


def left_join_favorite(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Every spender's total with its favourite's name, null when there is none."""
    favorite = favorite_category(tables, as_of, months)
    return (spend_totals(tables, as_of, months)
            .join(favorite, "customer_id", "left")
            .select("customer_id", "total_spent", F.col("category_name").alias("favorite_name")))


def report_columns(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS,
                   scope: tuple[str, ...] = ()) -> DataFrame:
    """The report's eight columns for every spender, before ranking and the limit."""
    favorite = favorite_category(tables, as_of, months, scope)
    return (customer_spend(tables, as_of, months, scope)
            .join(favorite, [*scope, "customer_id"], "left")
            .withColumn("favorite_category",
                        F.coalesce(F.col("category_name"), F.lit(UNKNOWN_CATEGORY)))
            .select(*scope, *REPORT_COLUMNS))


def _spend_order():
    return [F.col("total_spent").desc(), F.col("customer_id").asc()]


def top_customers(tables: ShopTables, as_of=None, months: int = DEFAULT_MONTHS,
                  n: int = DEFAULT_TOP_N) -> DataFrame:
    """The flagship report: the ``n`` highest spenders in rank order.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by a merge of
    at most ``n`` rows per task, so the sort never gathers all spenders.
    """
    as_of = as_of_date(as_of)
    return report_columns(tables, as_of, months).orderBy(*_spend_order()).limit(n)


def top_customers_by(tables: ShopTables, scope: tuple[str, ...], as_of=None,
                     months: int = DEFAULT_MONTHS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The report for every scope value (for example per loaded drop), with its rank.

    The ranked filter is planned as a per-task top-n before the shuffle.
    """
    as_of = as_of_date(as_of)
    rank = F.row_number().over(Window.partitionBy(*scope).orderBy(*_spend_order()))
    return (report_columns(tables, as_of, months, scope)
            .withColumn("rank", rank).where(F.col("rank") <= n)
            .select(*scope, F.col("rank").cast("int").alias("rank"), *REPORT_COLUMNS))


def top_by_spend(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS,
                 n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` highest spenders with rank 1 for the highest."""
    top = spend_totals(tables, as_of, months).orderBy(*_spend_order()).limit(n)
    # The window runs over at most n rows, after the limit.
    rank = F.row_number().over(Window.orderBy(*_spend_order()))
    return top.select(rank.alias("rank"), "customer_id", "total_spent").orderBy("rank")


def total_orders(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    return spend_totals(tables, as_of, months).select("customer_id", "total_orders")


def total_items(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    return spend_totals(tables, as_of, months).select("customer_id", "total_items")


def total_spent(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    return spend_totals(tables, as_of, months).select("customer_id", "total_spent")


def last_order_date(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    return spend_totals(tables, as_of, months).select("customer_id", "last_order_date")


# The five-table chain, join by join, with repeated rows joining as they are.

def join_customer_orders(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Customers paired with their recent orders (inner join on customer id)."""
    orders = recent_orders(tables.order_headers, as_of, months).select(
        "order_id", "customer_id", "order_date")
    return (tables.customers.select("customer_id", "first_name", "last_name", "email")
            .join(orders, "customer_id")
            .select("customer_id", "first_name", "last_name", "email", "order_id", "order_date"))


def join_order_items(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Customer-order pairs extended with their current lines."""
    lines = current_order_items(tables.order_items).select(
        "order_id", "order_item_id", "product_id", "quantity", "unit_price")
    return (join_customer_orders(tables, as_of, months)
            .select("customer_id", "order_id", "order_date")
            .join(lines, "order_id")
            .select("customer_id", "order_id", "order_date", "order_item_id", "product_id",
                    "quantity", "unit_price"))


def join_products(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Recent customer lines attached to their product rows."""
    products = tables.products.select("product_id", "category_id")
    return (join_order_items(tables, as_of, months)
            .join(products, "product_id")
            .select("customer_id", "order_id", "order_item_id", "product_id", "quantity",
                    "unit_price", "category_id"))


def join_categories(tables: ShopTables, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Product lines attached to their category rows."""
    categories = tables.categories.select("category_id", "category_name")
    return (join_products(tables, as_of, months)
            .join(categories, "category_id")
            .select("customer_id", "order_id", "order_item_id", "quantity", "unit_price",
                    "category_id", "category_name"))


# Entry points over a folder of stored tables.

def _tables(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables.read(spark, data_dir)


def run_top_customers(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, n=DEFAULT_TOP_N):
    return top_customers(_tables(spark, data_dir), as_of, months, n)


def run_report_columns(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return report_columns(_tables(spark, data_dir), as_of, months)


def run_recent_orders(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return recent_orders(_tables(spark, data_dir).order_headers, as_of, months)


def run_favorite_category(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return favorite_category(_tables(spark, data_dir), as_of, months)


def run_join_customer_orders(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return join_customer_orders(_tables(spark, data_dir), as_of, months)


def run_join_order_items(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return join_order_items(_tables(spark, data_dir), as_of, months)


def run_join_products(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return join_products(_tables(spark, data_dir), as_of, months)


def run_join_categories(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return join_categories(_tables(spark, data_dir), as_of, months)


def run_left_join_favorite(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return left_join_favorite(_tables(spark, data_dir), as_of, months)


def run_customer_spend(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return customer_spend(_tables(spark, data_dir), as_of, months)


def run_customer_category_spend(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return customer_category_spend(_tables(spark, data_dir), as_of, months)


def run_total_orders(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return total_orders(_tables(spark, data_dir), as_of, months)


def run_total_items(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return total_items(_tables(spark, data_dir), as_of, months)


def run_total_spent(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return total_spent(_tables(spark, data_dir), as_of, months)


def run_last_order_date(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return last_order_date(_tables(spark, data_dir), as_of, months)


def run_rank_categories(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return rank_categories(customer_category_spend(_tables(spark, data_dir), as_of, months))


def run_top_by_spend(spark, data_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, n=DEFAULT_TOP_N):
    return top_by_spend(_tables(spark, data_dir), as_of, months, n)


# The report re-run as of the first day of every month, for trend and audit.

MONTHLY_FIRST_AS_OF = dt.date(2024, 2, 1)
MONTHLY_LAST_AS_OF = dt.date(2026, 1, 1)


def month_firsts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last``, both included."""
    out, year, month = [], first.year, first.month
    while dt.date(year, month, 1) <= last:
        out.append(dt.date(year, month, 1))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


# Customers are dealt into so many groups per wanted row to find a spend that the top list needs.
GROUPS_PER_ROW = 100


def within_reach(totals: DataFrame, n: int) -> DataFrame:
    """The rows of ``totals`` (as_of, customer_id, total_spent, ...) that can be among the top ``n`` of their as_of.

    Customers are dealt into groups.  The ``n``-th highest of the groups' best
    spends is reached by ``n`` customers, so nobody below it is needed, and few
    rows are left to be sorted.
    """
    group = F.pmod(F.xxhash64("customer_id"), F.lit(GROUPS_PER_ROW * n)).alias("group")
    best = totals.groupBy("as_of", group).agg(F.max("total_spent").alias("best"))
    place = F.row_number().over(Window.partitionBy("as_of").orderBy(F.col("best").desc()))
    least = best.withColumn("place", place).where(F.col("place") == n).select("as_of", F.col("best").alias("least"))
    return (totals.join(F.broadcast(least), "as_of", "left")
            .where(F.col("least").isNull() | (F.col("total_spent") >= F.col("least"))).drop("least"))


def top_customers_monthly(tables: ShopTables, as_of_dates: list[dt.date] | None = None,
                          months: int = DEFAULT_MONTHS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The flagship report for each as_of date, in one pass over the data.

    A day counts for all runs up to the last one whose cutoff it passes.  Lines
    are summed per customer and number of such runs, and running sums of these
    give each customer's totals for whole spans of runs.  Only totals that can
    reach a top list are ranked, and favourites are computed only for the
    customers that made one.
    """
    dates = sorted(as_of_dates or month_firsts(MONTHLY_FIRST_AS_OF, MONTHLY_LAST_AS_OF))
    runs = F.array(*[F.lit(d) for d in dates])

    def n_runs(day):
        return F.size(F.filter(runs, lambda a: months_before(a, months) <= day))

    def as_of():
        return F.explode(F.slice(runs, 1, F.col("n_runs"))).alias("as_of")

    earliest = min(python_months_before(d, months) for d in dates)
    orders = (current_order_headers(tables.order_headers, keep=["customer_id", "order_date"],
                                    keep_null_keys=False)
              .select("order_id", "customer_id", valid_day("order_date").alias("day"))
              .where(F.col("customer_id").isNotNull() & (F.col("day") >= F.lit(earliest))))
    lines = (current_order_items(tables.order_items, keep=["order_id", "product_id", "quantity", "unit_price"])
             .select("order_id", "product_id", "quantity", line_amount().alias("amount")))
    spender = orders.join(lines, "order_id")
    ids = _customer_ids(tables.customers).distinct()

    spans = (order_rollup(spender).groupBy("customer_id", n_runs(F.col("day")).alias("n_runs"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
                  F.sum("spent").alias("spent"), F.max("day").alias("day"))
             .where("n_runs > 0").join(ids, "customer_id"))
    # The totals of a run are the sums over all spans that reach it; they hold back to the next shorter span.
    falling = Window.partitionBy("customer_id").orderBy(F.col("n_runs").desc())
    reaching = falling.rowsBetween(Window.unboundedPreceding, 0)
    shorter = F.coalesce(F.lead("n_runs").over(falling), F.lit(0))
    totals = cut_lineage(spans.select(
        "customer_id", (shorter + 1).alias("first_run"), (F.col("n_runs") - shorter).alias("runs"),
        F.sum("orders").over(reaching).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("items").over(reaching), F.lit(0)).cast("bigint").alias("total_items"),
        F.coalesce(F.sum("spent").over(reaching), zero_money()).cast(MONEY_SUM).alias("total_spent"),
        F.max("day").over(reaching).alias("last_order_date")))
    totals = totals.select(F.explode(F.slice(runs, F.col("first_run"), F.col("runs"))).alias("as_of"),
                           *[c for c in totals.columns if c not in ("first_run", "runs")])
    rank = F.row_number().over(Window.partitionBy("as_of").orderBy(*_spend_order()))
    top = within_reach(totals, n).withColumn("rank", rank).where(F.col("rank") <= n).transform(cut_lineage)

    # Favourites only for customers on some top list (at most n per run).
    listed = top.select("customer_id").distinct()
    products = representative(tables.products.select("product_id", "category_id"), "product_id")
    categories = representative(tables.categories.select("category_id", "category_name"), "category_id")
    cat_spans = (spender.join(F.broadcast(listed), "customer_id", "left_semi")
                 .groupBy("customer_id", "product_id", n_runs(F.col("day")).alias("n_runs")).agg(F.sum("amount").alias("spent"))
                 .join(products, "product_id").join(categories, "category_id")
                 .groupBy("customer_id", "category_id", "category_name", "n_runs")
                 .agg(F.sum("spent").alias("spent")))
    cat_runs = (cat_spans.select("*", as_of())
                .join(F.broadcast(top.select("as_of", "customer_id")), ["as_of", "customer_id"], "left_semi")
                .groupBy("as_of", "customer_id", "category_id", "category_name")
                .agg(F.sum("spent").alias("cat_spent")))
    pick = Window.partitionBy("as_of", "customer_id").orderBy(F.col("cat_spent").desc_nulls_last(),
                                                              F.col("category_id").asc())
    favorite = (cat_runs.withColumn("rn", F.row_number().over(pick)).where(F.col("rn") == 1)
                .select("as_of", "customer_id", "category_name"))
    return (top.join(favorite, ["as_of", "customer_id"], "left")
            .select("as_of", F.col("rank").cast("int").alias("rank"), "customer_id", "total_orders",
                    "total_items", "total_spent", "last_order_date",
                    F.coalesce(F.col("category_name"), F.lit(UNKNOWN_CATEGORY)).alias("favorite_category")))


def run_top_customers_monthly(spark, data_dir, months=DEFAULT_MONTHS, n=DEFAULT_TOP_N):
    return top_customers_monthly(_tables(spark, data_dir), None, months, n)
