"""What is wrong with each landed CSV drop: values lost to bad types, and every reason for a rejection.

The loader keeps one verdict per file.  Here every finding of every file is
counted per column, so that the sender can mend all of them at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.csv_load import parse_text, typed_rows
from tillroll.plans.ingest import drop_batches, load_units
from tillroll.session import cut_lineage, run_folder, write_table
from tillroll.sources.tables import SPECS, TableSpec, read_table

FINDINGS = ["unit_id", "table_name", "finding", "column_name", "n"]


def _finding(rows: DataFrame, finding: str, column: str | Column) -> DataFrame:
    """Number of ``rows`` per file and column as one finding."""
    column = F.lit(column) if isinstance(column, str) else column
    return rows.groupBy("unit_id", "table_name", F.lit(finding).alias("finding"), column.alias("column_name")).agg(F.count(F.lit(1)).alias("n"))


def table_findings(headers: DataFrame, rows: DataFrame, spec: TableSpec, loaded: dict[str, DataFrame]) -> list[DataFrame]:
    """All findings in one table's readable files; ``headers`` and ``rows`` as from typed_rows."""
    key = spec.primary_key
    names = headers.select("unit_id", "table_name", F.posexplode("names").alias("at", "name"), "names")
    # A known name counts as unknown where it comes again: its values would have no column.
    again = F.array_position("names", F.col("name")) <= F.col("at")
    unknown = names.where(~F.coalesce(F.col("name").isin(*spec.column_names), F.lit(False)) | again)
    lost = rows.select("unit_id", "table_name", F.explode("_failed").alias("column"))
    keys = rows.where(F.col(key).isNotNull()).groupBy("unit_id", "table_name", key).count().where("count > 1")
    found = [_finding(unknown, "unknown_column", F.coalesce("name", F.lit(""))),
             _finding(lost.where(F.col("column") != key), "nulled", F.col("column")),
             _finding(lost.where(F.col("column") == key), "bad_key", key),
             _finding(keys, "repeated_key", key)]
    for column, parent, parent_key in spec.references:
        known = loaded[parent].select("unit_id", F.col(parent_key).alias(column)).distinct()
        found.append(_finding(rows.where(F.col(column).isNotNull()).join(known, ["unit_id", column], "left_anti"), "orphan", column))
    return found


def drop_quality_report(spark: SparkSession, landing_files: DataFrame, landing_lines: DataFrame, out_dir: str) -> DataFrame:
    """One row per drop, table, finding and column, with its count; a file loads unless it has others than 'nulled'.

    The drops are loaded to ``out_dir``, as references are checked against the
    rows that their parents' files really brought.
    """
    units, batches, lines = drop_batches(landing_files, landing_lines)
    parsed = tuple(map(cut_lineage, parse_text(lines)))
    status, loaded = load_units(spark, units, batches, lines, out_dir, parsed=parsed)
    unread = status.where(F.col("status").isin("missing", "empty", "read_error"))
    findings = [unread.select("unit_id", "table_name", F.col("status").alias("finding"), F.lit("").alias("column_name"),
                              F.lit(1).cast("bigint").alias("n"))]
    scope = ["unit_id", "table_name"]
    for spec in SPECS:
        headers, rows = (part.join(unread, scope, "left_anti") for part in typed_rows(*parsed, spec))
        findings += table_findings(headers, rows, spec, loaded)
    report = reduce(DataFrame.unionByName, [f.select(FINDINGS) for f in findings])
    return write_table(report.withColumnRenamed("unit_id", "drop_id"), f"{out_dir}/findings")


def run_drop_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return drop_quality_report(spark, read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "landing_lines"),
                               out_dir or run_folder(spark, "drop_quality_report"))
