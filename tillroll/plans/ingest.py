"""Load landed CSV drops and bundles into the five typed, key-checked shop tables.

Each drop (or bundle) is one independent data set loaded into five empty
tables, parents before children (customers, categories, products, orders,
order_items).  A table's batch is loaded whole or not at all; a failed table
does not stop the ones after it, but children whose references then find no
parent are rejected in turn.  One status row per data set and table reports
the outcome: missing, empty, read_error, rejected or loaded.

All data sets are loaded together, one Spark plan per table; each loaded table
is written, with its data set in the column unit_id, before its children are
checked against it, which also cuts the lineage between stages.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.csv_load import (STATUS_COLUMNS, load_table, missing_status,
                                         parse_batches, parse_text)
from tillroll.operators.ordering import dense_positions
from tillroll.plans.bundle import bundle_lines, section_ranges, _assign, write_sections
from tillroll.plans.report import DEFAULT_AS_OF, DEFAULT_MONTHS, DEFAULT_TOP_N, top_customers_by
from tillroll.session import cut_lineage, read_or_empty, run_folder, write_table
from tillroll.sources.landing import clean_csv_line, files_with_null_lines, safe_section
from tillroll.sources.tables import (LOAD_ORDER, SPEC_BY_NAME, SPECS, ShopTables, TableSpec, read_table,
                                     table_path)

FILE_NAMES = {name: f"{name}.csv" for name in LOAD_ORDER}
STATUS_TABLE = "load_status"
LOAD = "load"


def create_tables(spark: SparkSession, root: str, database: str = "tillroll_shop",
                  existing: dict[str, str] | None = None) -> DataFrame:
    """Declare the five typed tables in ``database``, those that are absent under ``root``.

    ``existing`` maps table names to the paths of stored tables, which are
    registered as they are.  A table that the database already has is left
    untouched.  Keys and references are recorded as table properties, since
    Parquet tables take no constraints.  Returns the declared schema, one row
    per table and column.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}.db'")
    for spec in SPECS:
        refs = ";".join(f"{c}->{p}.{k}" for c, p, k in spec.references)
        path = (existing or {}).get(spec.name)
        columns = spark.read.parquet(path).schema.toDDL() if path else spec.ddl
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{spec.name} ({columns}) USING parquet "
                  f"LOCATION '{path or f'{root}/{spec.name}'}' "
                  f"TBLPROPERTIES ('primary_key' = '{spec.primary_key}', 'references' = '{refs}')")
    return declared_schema(spark)


def declared_schema(spark: SparkSession) -> DataFrame:
    rows = []
    for spec in SPECS:
        parents = {c: f"{p}.{k}" for c, p, k in spec.references}
        for position, (column, type_name) in enumerate(spec.columns, start=1):
            rows.append((spec.name, position, column, type_name, column == spec.primary_key,
                         parents.get(column)))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                       "data_type string, is_key boolean, parent string")


def drop_batches(landing_files: DataFrame, landing_lines: DataFrame):
    """(units, batches, lines) of the CSV drops.

    Of a file name sent more than once in a drop, the latest received (ties:
    higher file_id) is the batch.
    """
    csv = landing_files.where(F.col("kind") == "csv")
    names = F.create_map(*[x for name, file in FILE_NAMES.items() for x in (F.lit(file), F.lit(name))])
    chosen = (csv.where(F.col("file_name").isin(*FILE_NAMES.values()))
              .groupBy("drop_id", "file_name")
              .agg(F.max(F.struct("received_at", "file_id")).alias("_f"))
              .select(F.col("drop_id").alias("unit_id"), names[F.col("file_name")].alias("table_name"),
                      F.col("_f.file_id").alias("file_id")))
    broken = files_with_null_lines(landing_lines).withColumn("_bad", F.lit(True))
    batches = (chosen.join(broken, "file_id", "left")
               .select("unit_id", "table_name", "file_id",
                       F.coalesce(F.col("_bad"), F.lit(False)).alias("read_error")))
    lines = (landing_lines.join(chosen, "file_id")
             .select("unit_id", "table_name", "line_no", clean_csv_line(F.col("line")).alias("line")))
    units = csv.select(F.col("drop_id").alias("unit_id")).distinct()
    return units, batches, lines


def bundle_batches(landing_files: DataFrame, landing_lines: DataFrame):
    """(units, batches, lines) of the bundles: their safe, counted sections of the five names."""
    kept = bundle_lines(landing_files, landing_lines)
    ranges = section_ranges(kept).where(F.col("last") & safe_section(F.col("section")))
    names = F.create_map(*[x for name, file in FILE_NAMES.items() for x in (F.lit(file), F.lit(name))])
    present = (ranges.where(F.col("section").isin(*FILE_NAMES.values()))
               .select(F.col("file_id").alias("unit_id"), names[F.col("section")].alias("table_name"),
                       F.lit(False).alias("read_error")))
    bundles = landing_files.where(F.col("kind") == "bundle").select(F.col("file_id").alias("unit_id"))
    broken = (files_with_null_lines(landing_lines).withColumnRenamed("file_id", "unit_id")
              .join(bundles, "unit_id", "left_semi")
              .select("unit_id", F.explode(F.array(*[F.lit(t) for t in LOAD_ORDER])).alias("table_name"),
                      F.lit(True).alias("read_error")))
    lines = (_assign(kept, ranges.where(F.col("section").isin(*FILE_NAMES.values())))
             .select(F.col("file_id").alias("unit_id"), names[F.col("section")].alias("table_name"),
                     F.col("pos").alias("line_no"), "line"))
    return bundles, present.unionByName(broken), lines


def load_in_order(load: Callable[[TableSpec, dict[str, DataFrame]], tuple[DataFrame, DataFrame]],
                  specs: tuple[TableSpec, ...] = SPECS) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the tables by ``load(spec, loaded)``, parents before children; returns all statuses and the loaded tables.

    Tables that need no other waiting table are loaded side by side.
    """
    statuses, loaded, waiting = [], {}, list(specs)
    with ThreadPoolExecutor(len(waiting)) as pool:
        while waiting:
            ready = [s for s in waiting if all(parent in loaded for _, parent, _ in s.references)]
            for spec, (status, rows) in zip(ready, list(pool.map(load, ready, [dict(loaded)] * len(ready)))):
                statuses.append(status)
                loaded[spec.name] = rows
            waiting = [s for s in waiting if s not in ready]
    return reduce(DataFrame.unionByName, statuses), loaded


def load_units(spark: SparkSession, units: DataFrame, batches: DataFrame, lines: DataFrame,
               out_dir: str, load: int | None = None, check_references: bool = True,
               parsed: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load every unit's five tables in order; write them; return statuses and tables.

    A numbered ``load`` is stored beside earlier ones, and :func:`current_load`
    tells which rows count; otherwise the tables are written afresh.
    """
    part = "" if load is None else f"/{LOAD}={load}"
    # Every table asks for the batches, so they are found once.  The CSV text of
    # all tables is parsed once and materialised; each table then only binds and
    # casts its own fields.
    batches = cut_lineage(batches)
    parsed = parsed or tuple(map(cut_lineage, parse_text(cut_lineage(lines))))
    specs = SPECS if check_references else tuple(dataclasses.replace(spec, references=()) for spec in SPECS)

    def load_one(spec: TableSpec, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
        status, rows = load_table(batches, None, spec, parents, parsed)
        return status, write_table(rows, f"{out_dir}/{spec.name}{part}")

    status, loaded = load_in_order(load_one, specs)
    status = status.unionByName(missing_status(units, batches, list(LOAD_ORDER)))
    return write_table(status, f"{out_dir}/{STATUS_TABLE}{part}"), loaded


def current_load(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows of a table filled by numbered loads: those of each unit's latest load.

    ``table`` is one of the five tables or ``STATUS_TABLE``.  A unit that was
    loaded again keeps nothing of its earlier loads, even if the new one is empty.
    """
    status_type = "unit_id bigint, table_name string, status string, rows_inserted bigint, values_nulled bigint"
    types = status_type if table == STATUS_TABLE else f"unit_id bigint, {SPEC_BY_NAME[table].ddl}"
    latest = (read_or_empty(spark, f"{out_dir}/{STATUS_TABLE}", f"{status_type}, {LOAD} bigint")
              .groupBy("unit_id").agg(F.max(LOAD).alias(LOAD)))
    rows = read_or_empty(spark, f"{out_dir}/{table}", f"{types}, {LOAD} bigint")
    return rows.join(latest, ["unit_id", LOAD], "left_semi").drop(LOAD)


def ingest_dataset(spark: SparkSession, landing_files: DataFrame, landing_lines: DataFrame,
                   out_dir: str) -> DataFrame:
    units, batches, lines = drop_batches(landing_files, landing_lines)
    status, _ = load_units(spark, units, batches, lines, out_dir)
    return status.select(F.col("unit_id").alias("drop_id"), *STATUS_COLUMNS[1:])


def ingest_bundles(spark: SparkSession, landing_files: DataFrame, landing_lines: DataFrame,
                   out_dir: str) -> DataFrame:
    units, batches, lines = bundle_batches(landing_files, landing_lines)
    sections = dense_positions(lines, ["unit_id", "table_name"], "line_no", "_n")
    write_sections(sections.select(F.col("unit_id").alias("file_id"),
                                   F.concat(F.col("table_name"), F.lit(".csv")).alias("section"),
                                   F.col("_n").alias("line_no"), "line"), f"{out_dir}/sections")
    status, _ = load_units(spark, units, batches, lines, f"{out_dir}/tables")
    return status.select(F.col("unit_id").alias("file_id"), *STATUS_COLUMNS[1:])


def loaded_as_shop_tables(loaded: dict[str, DataFrame], scope: str) -> ShopTables:
    """View loaded tables as shop tables: one version per key, dates as day text."""
    def unit(df):
        return df.withColumnRenamed("unit_id", scope)
    no_time = F.lit(None).cast("timestamp").alias("received_at")
    orders = unit(loaded["orders"]).select(scope, "order_id", "customer_id",
                                           F.col("order_date").cast("string").alias("order_date"),
                                           "total_amount", no_time)
    items = unit(loaded["order_items"]).select("*", no_time)
    return ShopTables(unit(loaded["customers"]), unit(loaded["categories"]), unit(loaded["products"]),
                      orders, items)


def load_and_report(spark: SparkSession, landing_files: DataFrame, landing_lines: DataFrame,
                    out_dir: str, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS,
                    n: int = DEFAULT_TOP_N) -> DataFrame:
    """Load every CSV drop, then report the top customers of each drop's loaded tables.

    Drops whose orders or order lines did not load report nothing (their
    tables are empty).
    """
    units, batches, lines = drop_batches(landing_files, landing_lines)
    _, loaded = load_units(spark, units, batches, lines, f"{out_dir}/tables")
    report = top_customers_by(loaded_as_shop_tables(loaded, "drop_id"), ("drop_id",), as_of, months, n)
    return write_table(report, f"{out_dir}/report").select(
        F.col("drop_id").cast("bigint").alias("drop_id"), "rank", "customer_id", "full_name", "email",
        "total_orders", "total_items", "total_spent", "last_order_date", "favorite_category")


def order_files(landing_files: DataFrame, landing_lines: DataFrame):
    """Every landed orders.csv file as its own unit: (units, batches, lines)."""
    files = landing_files.where((F.col("kind") == "csv") & (F.col("file_name") == FILE_NAMES["orders"]))
    broken = files_with_null_lines(landing_lines).withColumn("_bad", F.lit(True))
    batches = (files.join(broken, "file_id", "left")
               .select(F.col("file_id").alias("unit_id"), F.lit("orders").alias("table_name"),
                       F.coalesce(F.col("_bad"), F.lit(False)).alias("read_error")))
    lines = (landing_lines.join(files.select("file_id"), "file_id")
             .select(F.col("file_id").alias("unit_id"), F.lit("orders").alias("table_name"), "line_no",
                     clean_csv_line(F.col("line")).alias("line")))
    return files.select(F.col("file_id").alias("unit_id")), batches, lines


def csv_scan(landing_files: DataFrame, landing_lines: DataFrame) -> DataFrame:
    """Typed rows of every landed orders.csv, bound by header name (unknown columns ignored)."""
    _, batches, lines = order_files(landing_files, landing_lines)
    readable = batches.where(~F.col("read_error")).select("unit_id", "table_name")
    _, rows = parse_batches(lines.join(readable, ["unit_id", "table_name"], "left_semi"), SPEC_BY_NAME["orders"])
    numbered = dense_positions(rows, ["unit_id"], "line_no", "row_no")
    return numbered.select(F.col("unit_id").alias("file_id"), "row_no", "order_id", "customer_id",
                           "order_date", "total_amount")


def append_by_name(spark: SparkSession, landing_files: DataFrame, landing_lines: DataFrame,
                   out_dir: str) -> DataFrame:
    """Append each readable, non-empty orders.csv to its drop's orders, all or nothing.

    A batch is also rejected if one of its keys, given or assigned, is stored
    for its drop from an earlier run, so appending a file twice adds nothing.
    """
    _, batches, lines = order_files(landing_files, landing_lines)
    spec = dataclasses.replace(SPEC_BY_NAME["orders"], references=())
    status, rows = load_table(batches.where(~F.col("read_error")), lines, spec, {}, extra_fields=True)
    status = status.where(F.col("status") != "empty")
    drops = landing_files.select(F.col("file_id").alias("unit_id"), "drop_id")
    rows = cut_lineage(rows.join(drops, "unit_id"))
    stored = read_or_empty(spark, f"{out_dir}/orders", rows.schema).select("drop_id", "order_id")
    repeated = cut_lineage(rows.join(stored, ["drop_id", "order_id"], "left_semi").select("unit_id").distinct())
    rows.join(repeated, "unit_id", "left_anti").write.mode("append").parquet(f"{out_dir}/orders")
    appended = (F.col("status") == "loaded") & F.col("repeated").isNull()
    return (status.join(repeated.withColumn("repeated", F.lit(True)), "unit_id", "left")
            .select(F.col("unit_id").alias("file_id"), F.when(appended, "appended").otherwise("rejected").alias("status"),
                    F.when(appended, F.col("rows_inserted")).otherwise(0).cast("bigint").alias("rows_appended")))


# Entry points over a folder of stored tables.

def _landing(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "landing_lines")


def run_create_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the stored tables under ``data_dir`` and create those that it lacks."""
    existing = {}
    for spec in SPECS:
        path = table_path(data_dir, "order_headers" if spec.name == "orders" else spec.name)
        if read_or_empty(spark, path, spec.ddl).inputFiles():
            existing[spec.name] = path
    return create_tables(spark, out_dir or run_folder(spark, "create_tables"), existing=existing)


def run_ingest_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_dataset(spark, *_landing(spark, data_dir), out_dir or run_folder(spark, "ingest_dataset"))


def run_ingest_bundles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest_bundles(spark, *_landing(spark, data_dir), out_dir or run_folder(spark, "ingest_bundles"))


def run_load_and_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_and_report(spark, *_landing(spark, data_dir), out_dir or run_folder(spark, "load_and_report"))


def run_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_scan(*_landing(spark, data_dir))


def run_append_by_name(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return append_by_name(spark, *_landing(spark, data_dir), out_dir or run_folder(spark, "append_by_name"))
