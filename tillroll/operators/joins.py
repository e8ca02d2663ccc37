"""Joins on keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key on more than this share of all rows is hot; there are at most as many as its inverse.
HOT_SHARE = 0.001
# Rows without a partner to look for are spread over this many keys.
SPREAD = 4096


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """The non-null keys on more than ``share`` of all ``rows``: at most 1 / ``share`` of them, whatever the size."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    least = rows.count() * share
    return counts.where(F.col("_n") > least).select(key)


def look_up(rows: DataFrame, table: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has each key at most once; null where nothing matches.

    The partners of ``hot`` keys (see :func:`hot_keys`) are few and go to every
    task; only the other rows are matched by shuffling, and neither hot nor
    missing keys gather in one task there.
    """
    others = [c for c in table.columns if c != key]
    partners = table.join(F.broadcast(hot), key, "left_semi").withColumn("_hot", F.lit(True))
    near = rows.join(F.broadcast(partners.select(key, "_hot", *[F.col(c).alias(f"_hot_{c}") for c in others])), key, "left")
    settled = F.coalesce("_hot", F.col(key).isNull())
    spread = F.when(settled, F.abs(F.xxhash64(*rows.columns) % SPREAD) + 1).otherwise(0)
    # One key of two parts: with two keys, Spark may deal the rows by the first alone, which gathers the settled ones.
    rest = table.where(F.col(key).isNotNull()).select(
        F.struct(F.col(key).alias("key"), F.lit(0).cast("long").alias("spread")).alias("_key"), *others)
    own = F.struct(F.when(~settled, F.col(key)).alias("key"), spread.cast("long").alias("spread"))
    return (near.withColumn("_key", own).join(rest, "_key", "left")
            .select(*rows.columns, *[F.when(F.col("_hot"), F.col(f"_hot_{c}")).otherwise(F.col(c)).alias(c) for c in others]))
