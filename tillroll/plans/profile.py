"""What each column of the shop tables holds: missing, blank and distinct values, range and most frequent value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField, TimestampNTZType, TimestampType

from tillroll.functions.text import strip_unicode
from tillroll.sources.tables import read_table

PROFILED_TABLES = ("categories", "customers", "products", "order_headers", "order_items")


def _kind(field: StructField) -> DataType:
    """The type in which a column's values are counted and sorted: numbers, times and text as stored, others as text."""
    return field.dataType if isinstance(field.dataType, (NumericType, TimestampType, TimestampNTZType)) else StringType()


def _text(value: Column, kind: DataType) -> Column:
    is_time = isinstance(kind, (TimestampType, TimestampNTZType))
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if is_time else value.cast("string")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, which is read once.

    Every task counts the values it sees before anything is shuffled, so a value
    that most rows share costs no more than a rare one.  Values keep their types
    until then, and only those shown are turned into text.
    """
    fields = table.schema.fields
    kinds = {f"as_{n}": kind for n, kind in enumerate(dict.fromkeys(map(_kind, fields)))}

    def entry(number: int, field: StructField) -> Column:
        return F.struct(F.lit(number).alias("column_no"), *[
            (F.col(f"`{field.name}`") if kind == _kind(field) else F.lit(None)).cast(kind).alias(slot) for slot, kind in kinds.items()])

    counts = (table.select(F.inline(F.array(*[entry(n, f) for n, f in enumerate(fields)])))
              .groupBy("column_no", *kinds).agg(F.count(F.lit(1)).alias("n")))
    known = reduce(Column.__or__, [F.col(slot).isNotNull() for slot in kinds])
    value = F.when(known, F.struct(*kinds))
    texts = [strip_unicode(slot) == "" for slot, kind in kinds.items() if isinstance(kind, StringType)]
    blank = reduce(Column.__or__, texts, F.lit(False))
    # The least (-n, value) is the most frequent value, ties to the lowest.
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), value.alias("value"))))
    found = counts.groupBy("column_no").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(~known, F.col("n"))).alias("n_null"), F.sum(F.when(blank, F.col("n"))).alias("n_blank"),
        F.count(value).alias("n_distinct"), F.min(value).alias("least"), F.max(value).alias("most"), top.alias("top"))
    columns = table.sparkSession.createDataFrame([(n, f.name) for n, f in enumerate(fields)], "column_no int, column_name string")

    def count(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("bigint")

    def shown(path: str) -> Column:
        return F.coalesce(*[_text(F.col(f"{path}.{slot}"), kind) for slot, kind in kinds.items()])

    # A table without rows still has its columns.
    return columns.join(found, "column_no", "left").select(
        F.lit(name).alias("table_name"), "column_name", *[count(c).alias(c) for c in ("n_rows", "n_null", "n_blank", "n_distinct")],
        shown("least").alias("min_value"), shown("most").alias("max_value"), shown("top.value").alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0)).cast("bigint").alias("top_count"))


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of all five shop tables."""
    return reduce(DataFrame.unionByName, [column_profile(read_table(spark, data_dir, t), t) for t in PROFILED_TABLES])
