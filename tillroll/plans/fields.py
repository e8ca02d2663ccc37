"""Column functions applied to the stored tables, one output row per input row.

These jobs expose the shop's scalar rules (names, addresses, codes, days,
month arithmetic, money arithmetic and rendering) as table outputs, so each
rule can be inspected and checked on real rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import months_before, valid_day
from tillroll.functions.money import MONEY, MONEY_SUM, line_amount, money_text, round_money
from tillroll.functions.text import email_address, full_name, sku_code
from tillroll.sources.tables import read_table

EMAIL_NUMBER_MODULUS = 9999
# Allowed unit-price band around a product's list price.
BAND_LOW, BAND_HIGH = "0.90", "1.05"


def full_names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", full_name().alias("full_name"))


def email_addresses(customers: DataFrame) -> DataFrame:
    number = F.col("customer_id") % EMAIL_NUMBER_MODULUS + 1
    return customers.select("customer_id",
                            email_address("first_name", "last_name", number).alias("email_address"))


def sku_codes(products: DataFrame) -> DataFrame:
    return products.select("product_id", sku_code().alias("sku_code"))


def iso_dates(order_headers: DataFrame) -> DataFrame:
    return order_headers.select("order_id", "order_date", valid_day("order_date").alias("order_day"))


def month_steps(order_headers: DataFrame) -> DataFrame:
    days = order_headers.select(valid_day("order_date").alias("day")).where(F.col("day").isNotNull())
    return days.distinct().select("day", months_before("day", 1).alias("minus_1"),
                                  months_before("day", 12).alias("minus_12"))


def line_amounts(order_items: DataFrame) -> DataFrame:
    return order_items.select("order_item_id", line_amount().alias("line_amount"))


def price_band(price) -> tuple:
    """Half-up rounded 0.90 and 1.05 multiples of a list price."""
    low = round_money(price * F.lit(BAND_LOW).cast(DecimalType(3, 2))).cast(MONEY)
    high = round_money(price * F.lit(BAND_HIGH).cast(DecimalType(3, 2))).cast(MONEY)
    return low, high


def price_bands(products: DataFrame) -> DataFrame:
    low, high = price_band(F.col("price"))
    return products.select("product_id", low.alias("band_low"), high.alias("band_high"))


def formatted_values(order_headers: DataFrame) -> DataFrame:
    return order_headers.select(
        "order_id", money_text("total_amount").alias("total_text"),
        F.date_format(valid_day("order_date"), "yyyy-MM-dd").alias("day_text"))


def defaults_if_null(order_items: DataFrame) -> DataFrame:
    return order_items.select(
        "order_item_id",
        F.coalesce(F.col("quantity"), F.lit(0).cast("bigint")).alias("quantity_or_zero"),
        F.coalesce(line_amount(), F.lit(0).cast(MONEY_SUM)).alias("amount_or_zero"))


def run_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_names(read_table(spark, data_dir, "customers"))


def run_email_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_addresses(read_table(spark, data_dir, "customers"))


def run_sku_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_codes(read_table(spark, data_dir, "products"))


def run_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return iso_dates(read_table(spark, data_dir, "order_headers"))


def run_months_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_steps(read_table(spark, data_dir, "order_headers"))


def run_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_amounts(read_table(spark, data_dir, "order_items"))


def run_round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_bands(read_table(spark, data_dir, "products"))


def run_format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return formatted_values(read_table(spark, data_dir, "order_headers"))


def run_default_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return defaults_if_null(read_table(spark, data_dir, "order_items"))
