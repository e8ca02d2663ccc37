"""Data-quality jobs over the stored shop tables.

They find repeated keys, orphaned references, keyless rows, unreadable dates,
colliding emails and SKUs, off-band prices and late arrivals, and reconcile
stored order totals with their lines.  Each job pre-aggregates before it
shuffles or joins, so a hot key (a best-selling product, a business customer,
a flood of identical re-sends) collapses inside the tasks that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import valid_day
from tillroll.functions.money import MONEY_SUM, line_amount
from tillroll.functions.text import normal_email, strip_unicode
from tillroll.operators.keys import assign_missing_keys, orphaned_values, repeated_keys
from tillroll.operators.versions import (current_order_headers, current_order_items,
                                         earliest_version, representative)
from tillroll.plans.fields import price_band
from tillroll.session import cut_lineage, run_folder, write_table
from tillroll.sources.tables import ShopTables, read_table

# Primary key of each stored table, in report order.
PRIMARY_KEYS = (("categories", "category_id"), ("customers", "customer_id"),
                ("products", "product_id"), ("order_headers", "order_id"),
                ("order_items", "order_item_id"))

# References between stored tables: (child table, column, parent table, parent key).
REFERENCES = (("products", "category_id", "categories", "category_id"),
              ("order_headers", "customer_id", "customers", "customer_id"),
              ("order_items", "order_id", "order_headers", "order_id"),
              ("order_items", "product_id", "products", "product_id"))

# Text date columns checked for a valid leading day.
DATE_TEXT = {"customers": "created_at", "order_headers": "order_date"}

LATE_THRESHOLD_DAYS = 7


def _table(tables: ShopTables, name: str) -> DataFrame:
    return getattr(tables, name)


def primary_key_violations(tables: ShopTables) -> DataFrame:
    parts = [repeated_keys(_table(tables, name), key).select(F.lit(name).alias("table_name"), "*")
             for name, key in PRIMARY_KEYS]
    return _union(parts)


def foreign_key_violations(tables: ShopTables) -> DataFrame:
    parts = [orphaned_values(_table(tables, child), column, _table(tables, parent), pkey)
             .select(F.lit(f"{child}.{column}").alias("relation"), "*")
             for child, column, parent, pkey in REFERENCES]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _orphan_rows(tables: ShopTables, name: str) -> DataFrame:
    """Rows of ``name`` with at least one non-null reference missing from its parent.

    Child rows are collapsed to their distinct reference tuples with a count,
    each reference is flagged by a left join against the parent's distinct
    keys, and the counts of flagged tuples are summed.
    """
    refs = [(c, p, k) for t, c, p, k in REFERENCES if t == name]
    child = _table(tables, name)
    if not refs:
        return child.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("orphan_rows"))
    tuples = child.groupBy(*[c for c, _, _ in refs]).agg(F.count(F.lit(1)).alias("_c"))
    flags = []
    for column, parent, pkey in refs:
        keys = (_table(tables, parent).select(F.col(pkey).alias(column))
                .where(F.col(column).isNotNull()).distinct()
                .withColumn(f"_has_{column}", F.lit(True)))
        tuples = tuples.join(keys, column, "left")
        flags.append(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull())
    orphan = flags[0]
    for flag in flags[1:]:
        orphan = orphan | flag
    return tuples.agg(F.coalesce(F.sum(F.when(orphan, F.col("_c"))), F.lit(0))
                      .cast("bigint").alias("orphan_rows"))


def integrity_report(tables: ShopTables) -> DataFrame:
    """Per table: rows, null keys, repeated keys, exact repeats, orphan rows, bad dates.

    Each figure comes from its own aggregate; the one-row results are stacked
    and summed rather than joined.
    """
    measures = ("n_rows", "null_keys", "n_distinct", "repeated_keys", "orphan_rows", "bad_dates")

    def one_row(df: DataFrame, **values) -> DataFrame:
        return df.select(*[values.get(m, F.lit(0)).cast("bigint").alias(m) for m in measures])

    parts = []
    for name, key in PRIMARY_KEYS:
        df = _table(tables, name)
        date_col = DATE_TEXT.get(name)
        bad_date = (F.col(date_col).isNotNull() & valid_day(date_col).isNull()) if date_col else F.lit(False)
        # Distinct rows with their number serve all figures that look at single rows.
        basic = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.sum("_n").alias("a"), F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("b"),
            F.sum(F.when(bad_date, F.col("_n"))).alias("c"), F.count(F.lit(1)).alias("d"))
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                    .agg(F.count(F.when(F.col("count") > 1, 1)).alias("e")))
        stacked = (one_row(basic, n_rows=F.coalesce("a", F.lit(0)), null_keys=F.coalesce("b", F.lit(0)),
                           bad_dates=F.coalesce("c", F.lit(0)), n_distinct=F.col("d"))
                   .unionByName(one_row(repeated, repeated_keys=F.col("e")))
                   .unionByName(one_row(_orphan_rows(tables, name), orphan_rows=F.col("orphan_rows"))))
        totals = stacked.agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "n_rows", "null_keys", "repeated_keys",
            (F.col("n_rows") - F.col("n_distinct")).alias("exact_repeats"),
            "orphan_rows", "bad_dates"))
    return _union(parts)


def quarantine_bad_rows(tables: ShopTables) -> DataFrame:
    """Every order line with the first rule it breaks, null for clean lines.

    Rules in order: null_key, superseded, orphan_order, orphan_product,
    bad_quantity, bad_price.  Each line is compared with the winning version
    of its id (one row per id, a partial aggregate); of several identical
    copies of the winner, the one with the smallest row number stays and the
    others count as superseded.  Parent keys are distinct key lists joined
    once per line.  Lines without an id take part in no join.
    """
    items = tables.order_items
    cols = items.columns
    keyless = items.where("order_item_id IS NULL").withColumn("reason", F.lit("null_key"))
    rows = items.where("order_item_id IS NOT NULL").withColumn("_row", F.monotonically_increasing_id())
    winners = (current_order_items(items).where(F.col("order_item_id").isNotNull())
               .select("order_item_id", F.struct(*cols).alias("_winner")))
    flagged = (rows.join(winners, "order_item_id", "left")
               .withColumn("_is_winner", F.coalesce(F.col("_winner") == F.struct(*cols), F.lit(False))))
    chosen = (flagged.where(F.col("_is_winner")).groupBy("order_item_id")
              .agg(F.min("_row").alias("_chosen")))
    order_keys = (tables.order_headers.select("order_id").where(F.col("order_id").isNotNull())
                  .distinct().withColumn("_has_order", F.lit(True)))
    product_keys = (tables.products.select("product_id").where(F.col("product_id").isNotNull())
                    .distinct().withColumn("_has_product", F.lit(True)))
    checked = (flagged.join(chosen, "order_item_id", "left")
               .join(order_keys, "order_id", "left")
               .join(product_keys, "product_id", "left"))
    reason = (F.when(F.col("_chosen").isNull() | (F.col("_row") != F.col("_chosen")), "superseded")
              .when(F.col("order_id").isNull() | F.col("_has_order").isNull(), "orphan_order")
              .when(F.col("product_id").isNull() | F.col("_has_product").isNull(), "orphan_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
              .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), "bad_price"))
    return checked.select(*cols, reason.alias("reason")).union(keyless)


def email_collisions(customers: DataFrame) -> DataFrame:
    """Normal emails held by two or more distinct customer ids."""
    pairs = (customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
             .select(normal_email("email").alias("email_norm"), "customer_id").distinct())
    return _collisions(pairs, "email_norm", "customer_id", "n_customers", "customer_ids")


def sku_collisions(products: DataFrame) -> DataFrame:
    """Normal SKUs (trimmed, upper-cased) used by two or more distinct product ids."""
    pairs = (products.where(F.col("product_id").isNotNull() & F.col("sku").isNotNull())
             .select(F.upper(strip_unicode("sku")).alias("sku_norm"), "product_id").distinct())
    return _collisions(pairs, "sku_norm", "product_id", "n_products", "product_ids")


def _collisions(pairs: DataFrame, norm: str, id_col: str, count_name: str, list_name: str) -> DataFrame:
    # The id list is the output itself; pairs are distinct before grouping.
    return (pairs.groupBy(norm)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.sort_array(F.collect_list(id_col)).alias(list_name))
            .where(F.col(count_name) > 1))


def unit_price_out_of_band(tables: ShopTables) -> DataFrame:
    """Current lines priced outside 0.90-1.05 times their product's list price."""
    products = representative(tables.products.select("product_id", "price"), "product_id")
    low, high = price_band(F.col("price"))
    bands = products.where(F.col("price").isNotNull()).select(
        "product_id", low.alias("band_low"), high.alias("band_high"))
    lines = (current_order_items(tables.order_items)
             .where(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull())
             .select("order_item_id", "product_id", "unit_price"))
    return (lines.join(bands, "product_id")
            .where((F.col("unit_price") < F.col("band_low")) | (F.col("unit_price") > F.col("band_high")))
            .select("order_item_id", "product_id", "unit_price", "band_low", "band_high"))


def late_orders(order_headers: DataFrame, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """First arrivals that reached the store more than ``threshold`` days after their day."""
    first = earliest_version(order_headers.select("order_id", "customer_id", "order_date",
                                                  "received_at"), "order_id")
    return (first.select("order_id", "customer_id", valid_day("order_date").alias("day"), "received_at")
            .where(F.col("day").isNotNull())
            .withColumn("days_late", F.datediff(F.to_date("received_at"), F.col("day")))
            .where(F.col("days_late") > threshold))


def _line_totals(order_items: DataFrame) -> DataFrame:
    return (current_order_items(order_items).where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(line_amount()).alias("line_sum"),
                 F.max(F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("incomplete")))


def lines_per_order_histogram(tables: ShopTables) -> DataFrame:
    orders = current_order_headers(tables.order_headers).select("order_id")
    per_order = (orders.join(_line_totals(tables.order_items), "order_id", "left")
                 .select(F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")))
    hist = per_order.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_orders"))
    # The histogram has one row per distinct line count, so the total is a
    # window over a handful of rows.
    total = F.sum("n_orders").over(Window.partitionBy())
    return hist.select("n_lines", "n_orders", (F.col("n_orders") / total).cast("double").alias("share"))


def order_totals(tables: ShopTables) -> DataFrame:
    orders = current_order_headers(tables.order_headers).select("order_id")
    return (orders.join(_line_totals(tables.order_items), "order_id", "left")
            .select("order_id", F.coalesce(F.col("line_sum"), F.lit(0)).cast(MONEY_SUM)
                    .alias("computed_total")))


def order_total_mismatch(tables: ShopTables) -> DataFrame:
    orders = current_order_headers(tables.order_headers).select("order_id", "total_amount")
    joined = orders.join(_line_totals(tables.order_items), "order_id", "left").select(
        "order_id", "total_amount",
        F.coalesce(F.col("line_sum"), F.lit(0)).cast(MONEY_SUM).alias("computed_total"),
        F.coalesce(F.col("incomplete"), F.lit(False)).alias("has_incomplete_lines"))
    return (joined.where(F.col("total_amount").isNull() |
                         (F.col("total_amount") != F.col("computed_total")))
            .select("order_id", "total_amount", "computed_total",
                    (F.col("total_amount") - F.col("computed_total")).cast("decimal(23,2)")
                    .alias("difference"), "has_incomplete_lines"))


# Entry points over a folder of stored tables.

def run_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_key_violations(ShopTables.read(spark, data_dir))


def run_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return foreign_key_violations(ShopTables.read(spark, data_dir))


def run_assign_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_missing_keys(read_table(spark, data_dir, "order_items"), "order_item_id")


def run_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity_report(ShopTables.read(spark, data_dir))


def run_quarantine_bad_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean lines and quarantined lines to two tables; return both, with reasons."""
    out_dir = out_dir or run_folder(spark, "quarantine_bad_rows")
    checked = quarantine_bad_rows(ShopTables.read(spark, data_dir))
    checked = cut_lineage(checked)
    clean = write_table(checked.where("reason IS NULL"), f"{out_dir}/clean")
    return clean.union(write_table(checked.where("reason IS NOT NULL"), f"{out_dir}/quarantined"))


def run_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_collisions(read_table(spark, data_dir, "customers"))


def run_sku_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_collisions(read_table(spark, data_dir, "products"))


def run_unit_price_out_of_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_price_out_of_band(ShopTables.read(spark, data_dir))


def run_late_orders(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    return late_orders(read_table(spark, data_dir, "order_headers"), threshold)


def run_lines_per_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_per_order_histogram(ShopTables.read(spark, data_dir))


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(ShopTables.read(spark, data_dir))


def run_order_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_total_mismatch(ShopTables.read(spark, data_dir))
