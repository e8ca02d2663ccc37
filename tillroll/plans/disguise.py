"""A copy of the shop tables that outsiders may see: customers' ids, names and emails are disguised.

Disguises depend on a secret alone, not on the rows around them, so every task
disguises its own rows and equal originals stay equal across tables.  Reports
over the copy come out as over the original.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import normal_email
from tillroll.session import run_folder, write_table
from tillroll.sources.tables import ShopTables

_HALF = 0xFFFFFFFF
_ROUNDS = 4


def disguised_id(key: Column, secret: str) -> Column:
    """Another 64-bit id for each id; no two ids share one.

    The id's halves are mixed in turns by a keyed hash (a Feistel network).
    Each turn can be undone with the secret, which is why no two ids can meet.
    """
    left, right = F.shiftrightunsigned(key, 32), key.bitwiseAND(F.lit(_HALF))
    for turn in range(_ROUNDS):
        digest = F.sha2(F.concat(F.lit(f"{secret}:id:{turn}:"), right.cast("string")), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def disguised_text(column: str, secret: str, ending: str = "") -> Column:
    """The same disguise for texts that differ only in case and edge white space; blank text becomes empty, null stays null."""
    plain = normal_email(column)
    digest = F.substring(F.sha2(F.concat(F.lit(f"{secret}:{column}:"), plain), 256), 1, 32)
    return F.when(plain == "", F.lit("")).otherwise(F.concat(F.lit("x"), digest, F.lit(ending)))


def shareable_copy(tables: ShopTables, secret: str, out_dir: str) -> DataFrame:
    """Write the disguised tables under ``out_dir/copy`` and the map of customer ids to ``out_dir/id_map``.

    Returns one row per stored customer row: the original customer_id, then
    new_id, first_name, last_name, email and created_at as in the copy.  Only the
    map and this result hold original ids; neither belongs into other hands.
    """
    new_id = disguised_id(F.col("customer_id"), secret)
    people = tables.customers.select(
        "customer_id", new_id.alias("new_id"), disguised_text("first_name", secret).alias("first_name"),
        disguised_text("last_name", secret).alias("last_name"), disguised_text("email", secret, "@example.com").alias("email"), "created_at")
    write_table(people.drop("customer_id").withColumnRenamed("new_id", "customer_id"), f"{out_dir}/copy/customers.parquet")
    write_table(tables.order_headers.withColumn("customer_id", new_id), f"{out_dir}/copy/order_headers.parquet")
    for name in ("categories", "products", "order_items"):
        write_table(getattr(tables, name), f"{out_dir}/copy/{name}.parquet")
    ids = tables.customers.select("customer_id").union(tables.order_headers.select("customer_id")).where("customer_id IS NOT NULL").distinct()
    write_table(ids.select("customer_id", new_id.alias("new_id")), f"{out_dir}/id_map")
    return people


def run_shareable_copy(spark: SparkSession, data_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Disguise the stored shop tables; without a ``secret``, a new one is drawn and nobody can repeat the disguise."""
    return shareable_copy(ShopTables.read(spark, data_dir), secret or secrets.token_hex(16), out_dir or run_folder(spark, "shareable_copy"))
