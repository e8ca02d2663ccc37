"""The shop's raw tables turned into a store that reports can rely on.

:func:`clean_store` reduces the five tables to one version per key and keeps
only rows whose references hold, down to the children of rows that were left
out.  :func:`wide_sales_table` puts each sales line beside its order, customer,
product and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import valid_day
from tillroll.functions.text import full_name
from tillroll.operators.joins import hot_keys, look_up
from tillroll.operators.keys import assign_missing_keys
from tillroll.operators.versions import latest_version, representative
from tillroll.plans.sales import sales_lines
from tillroll.session import cut_lineage, run_folder, write_table
from tillroll.sources.tables import SPEC_BY_NAME, ShopTables

# Raw table of each table of the store, where the names differ.
RAW_NAMES = {"orders": "order_headers"}
ACCOUNT = ("table_name string, n_rows bigint, superseded bigint, orphans bigint, kept bigint, new_keys bigint, "
           "nulled_dates bigint")


def current_rows(table: DataFrame, key: str) -> DataFrame:
    """One row per key, the last received where the table tells; rows without a key all stay."""
    return latest_version(table, key, "received_at" if "received_at" in table.columns else table.columns[1])


def failed_references(rows: DataFrame, references: tuple[tuple[str, str, str], ...], kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with failed_references, the comma-joined columns that point to no kept row.

    Values are checked once each, so a parent of very many rows is one row in the check.
    """
    for column, parent, key in references:
        wanted = rows.where(F.col(column).isNotNull()).select(column).distinct()
        missing = (wanted.join(kept[parent].select(F.col(key).alias(column)), column, "left_anti")
                   .withColumn(f"_no_{column}", F.lit(column)))
        rows = look_up(rows, missing, column, hot_keys(rows, column))
    flags = [f"_no_{column}" for column, *_ in references]
    return rows.withColumn("failed_references", F.concat_ws(",", *flags)).drop(*flags)


def clean_store(tables: ShopTables, out_dir: str) -> DataFrame:
    """Write the five typed tables and the rows left out, and account for every raw row.

    Kept rows go to ``out_dir/<table>``, typed and with new keys above all
    existing ones where they had none; orphans go to ``out_dir/orphans/<table>``
    with the references that fail.  Returns one row per raw table with its
    numbers of rows, superseded versions, orphans, kept rows, keys given and
    dates that were no dates.
    """
    spark = tables.customers.sparkSession
    stored, accounts = {}, []
    for name in ("customers", "categories", "products", "orders", "order_items"):
        spec, raw_name = SPEC_BY_NAME[name], RAW_NAMES.get(name, name)
        raw, key = getattr(tables, raw_name), spec.primary_key
        judged = cut_lineage(failed_references(cut_lineage(current_rows(raw, key)), spec.references, stored))
        orphans = judged.where("failed_references <> ''")
        write_table(orphans, f"{out_dir}/orphans/{name}")
        kept = judged.where("failed_references = ''").drop("failed_references")
        stored[name] = kept.where(F.col(key).isNotNull()).select(key)

        dates = [c for c, type_name in spec.columns if type_name == "date"]
        lost = F.lit(0)
        for date in dates:
            lost = lost + F.count(F.when(F.col(date).isNotNull() & valid_day(date).isNull(), 1))
        n_rows, largest = raw.agg(F.count(F.lit(1)), F.max(key)).first()
        n_kept, new_keys, nulled = kept.agg(F.count(F.lit(1)), F.count(F.when(F.col(key).isNull(), 1)), lost).first()
        n_orphans = orphans.count()
        accounts.append((raw_name, n_rows, n_rows - n_kept - n_orphans, n_orphans, n_kept, new_keys, nulled))

        if new_keys:
            kept = kept.where(F.col(key).isNotNull()).unionByName(assign_missing_keys(kept, key, largest or 0))
        types = dict(spec.columns)
        write_table(kept.select(*[valid_day(c).alias(c) if c in dates else F.col(c).cast(types[c]) if c in types else F.col(c)
                                  for c in kept.columns]), f"{out_dir}/{name}")
    return spark.createDataFrame(accounts, ACCOUNT)


def wide_sales_table(tables: ShopTables) -> DataFrame:
    """Every sales line with its order, customer, product and category; what has no match is null.

    Keyless lines and those of unknown customers or products stay, and a key that
    repeats in a table never doubles a line, so sums per day equal the daily revenue.
    """
    customers = representative(tables.customers.select("customer_id", full_name().alias("full_name"), "email"), "customer_id")
    products = representative(tables.products.select("product_id", "product_name", "category_id"), "product_id")
    categories = representative(tables.categories.select("category_id", "category_name"), "category_id")
    products = look_up(products, categories, "category_id", hot_keys(products, "category_id"))
    lines = look_up(sales_lines(tables), products, "product_id", hot_keys(tables.order_items, "product_id"))
    return (look_up(lines, customers, "customer_id", hot_keys(tables.order_headers, "customer_id"))
            .select("order_item_id", "order_id", "customer_id", "product_id", "day", "quantity", "unit_price", "amount",
                    "full_name", "email", "product_name", "category_id", "category_name"))


# Entry points over a folder of stored tables.

def run_clean_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return clean_store(ShopTables.read(spark, data_dir), out_dir or run_folder(spark, "clean_store"))


def run_wide_sales_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide table and return it."""
    return write_table(wide_sales_table(ShopTables.read(spark, data_dir)), out_dir or run_folder(spark, "wide_sales_table"))
