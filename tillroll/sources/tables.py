"""The shop's stored tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Stored (raw) tables as the shop's jobs receive them.
RAW_TABLES = ("categories", "customers", "products", "order_headers", "order_items",
              "landing_files", "landing_lines")


@dataclass(frozen=True)
class TableSpec:
    """A declared table: typed columns, primary key and references."""

    name: str
    columns: tuple[tuple[str, str], ...]
    primary_key: str
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


# The five loaded tables, parents before children.
SPECS = (
    TableSpec("customers", (("customer_id", "bigint"), ("first_name", "string"),
                            ("last_name", "string"), ("email", "string"), ("created_at", "date")),
              "customer_id"),
    TableSpec("categories", (("category_id", "bigint"), ("category_name", "string")), "category_id"),
    TableSpec("products", (("product_id", "bigint"), ("product_name", "string"),
                           ("category_id", "bigint"), ("price", "decimal(12,2)"), ("sku", "string")),
              "product_id", (("category_id", "categories", "category_id"),)),
    TableSpec("orders", (("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
                         ("total_amount", "decimal(12,2)")),
              "order_id", (("customer_id", "customers", "customer_id"),)),
    TableSpec("order_items", (("order_item_id", "bigint"), ("order_id", "bigint"),
                              ("product_id", "bigint"), ("quantity", "bigint"),
                              ("unit_price", "decimal(12,2)")),
              "order_item_id", (("order_id", "orders", "order_id"),
                                ("product_id", "products", "product_id"))),
)
SPEC_BY_NAME = {s.name: s for s in SPECS}
LOAD_ORDER = tuple(s.name for s in SPECS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (one Parquet file or folder) by name."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class ShopTables:
    """The five raw shop tables, as stored."""

    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    order_headers: DataFrame
    order_items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ShopTables":
        return cls(*(read_table(spark, data_dir, n) for n in
                     ("customers", "categories", "products", "order_headers", "order_items")))


def table_scan(spark: SparkSession, data_dir: str, name: str = "order_items") -> DataFrame:
    """A stored table by name, rows and types exactly as stored."""
    return read_table(spark, data_dir, name)
