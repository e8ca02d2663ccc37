"""Key checks: repeated primary keys, orphaned references, new keys for keyless rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import global_positions


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys held by two or more rows: key_value, n_rows, n_versions.

    Rows are first collapsed to distinct full rows with their multiplicity
    (identical rows merge inside each task before the shuffle), then counted
    per key; a key repeated millions of times is thus spread over its distinct
    versions rather than sent to one task.
    """
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (versions.groupBy(key)
            .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .select(F.col(key).cast("bigint").alias("key_value"), "n_rows", "n_versions"))


def orphaned_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null child values with no parent row: key_value, n_rows (child rows holding it).

    The child is counted per value before the anti-join, so a value on a tenth
    of all rows is one row in the join.
    """
    counts = (child.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return (counts.join(parents.distinct(), column, "left_anti")
            .select(F.col(column).cast("bigint").alias("key_value"), "n_rows"))


def assign_missing_keys(df: DataFrame, key: str, largest: int | None = None) -> DataFrame:
    """Rows whose key is null, given new keys ``m+1 .. m+k`` above the largest key ``m`` (of ``df``, unless given).

    The keyless rows are numbered in the order of all their columns with
    distributed global positions (a range-partitioned sort plus
    per-partition offsets).  Identical rows get interchangeable keys, so the
    same input gives the same rows on every run; a tie column taken at the
    scan lets the sort spread a flood of identical rows over many tasks.
    """
    others = [c for c in df.columns if c != key]
    if largest is None:
        largest = df.agg(F.max(key)).first()[0] or 0
    keyless = (df.where(F.col(key).isNull()).select(*others)
               .withColumn("_tie", F.monotonically_increasing_id()))
    numbered = global_positions(keyless, [*[F.col(c).asc_nulls_first() for c in others], F.col("_tie")], "_n")
    return numbered.select((F.lit(largest) + F.col("_n")).cast("bigint").alias(key), *others).select(*df.columns)
