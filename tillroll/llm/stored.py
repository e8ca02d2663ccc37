"""Intermediate tables of the text jobs, and connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_folder, write_table


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    Later steps read the table instead of repeating the work, and nothing is
    lost with an executor.
    """
    return write_table(df, run_folder(df.sparkSession, job))


def held_out(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the fold kept from learning; a row without a key counts as key ''."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def components(links: DataFrame, job: str) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b): its smallest reachable node.

    In each round every node takes the smallest label around it, then the
    label of that label.  Rounds go on until none changes, and each is stored.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), job)
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), job)
    while True:
        around = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("around")))
        lower = labels.join(around, "node").select("node", F.least("component", "around").alias("near"),
                                                   F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("further"))
        moved = keep(lower.join(jump, "near", "left")
                     .select("node", F.least("near", F.coalesce("further", "near")).alias("component"), "old"), job)
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
