"""Every state that orders and order lines went through, with the time in which the store held it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import run_folder, write_table
from tillroll.sources.tables import read_table


def version_history(rows: DataFrame, key: str) -> DataFrame:
    """The states of each ``key`` in the order in which they arrived: key, version, the values, valid_from, valid_to.

    A row equal to the one before it is a re-send and starts no state; going
    back to an earlier state starts a new one.  ``valid_to`` is null for the
    state that still holds.  A row without a key can't be corrected later, so
    it is a history of its own.  Rows that arrived at the same instant follow
    each other by their values.

    One window partition holds the differing rows of one key, and Spark spills
    it to disk if it is large; keyless rows take no part in it.
    """
    values = [c for c in rows.columns if c not in (key, "received_at")]
    by_key = Window.partitionBy(key).orderBy("received_at", *values)
    state = F.struct(*values)
    arrived = rows.where(F.col(key).isNotNull()).distinct().withColumn("_before", F.lag(state).over(by_key))
    states = arrived.where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
    keyed = states.select(key, F.row_number().over(by_key).alias("version"), *values, F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(by_key).alias("valid_to"))
    keyless = rows.where(F.col(key).isNull()).select(
        key, F.lit(1).alias("version"), *values, F.col("received_at").alias("valid_from"),
        F.lit(None).cast(rows.schema["received_at"].dataType).alias("valid_to"))
    return keyed.unionByName(keyless)


def run_order_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the histories of orders and of order lines under ``out_dir``; return that of the orders."""
    out_dir = out_dir or run_folder(spark, "order_history")
    write_table(version_history(read_table(spark, data_dir, "order_items"), "order_item_id"), f"{out_dir}/order_items")
    return write_table(version_history(read_table(spark, data_dir, "order_headers"), "order_id"), f"{out_dir}/orders")
