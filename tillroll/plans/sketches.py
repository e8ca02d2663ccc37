"""Approximate answers that stay cheap at any scale.

Distinct buyers use HyperLogLog sketches and quantiles use Spark's
Greenwald-Khanna summaries; both are partial aggregates merged across tasks,
so neither ever holds a group's raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import MONEY_SUM, zero_money
from tillroll.plans.sales import product_categories, sales_lines
from tillroll.session import cut_lineage
from tillroll.sources.tables import ShopTables

# A distinct-count sketch has 2**DISTINCT_BITS cells.  Its standard error is
# then 0.8%, which keeps a 5% error bound at six standard deviations.
DISTINCT_BITS = 14
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_buyers(tables: ShopTables, bits: int = DISTINCT_BITS) -> DataFrame:
    """Estimated distinct buying customers per category group and month.

    Buyers are sketched per product and month, so products meet their
    categories with one row a month, however often they sell.
    """
    lines = (sales_lines(tables).where(F.col("customer_id").isNotNull())
             .select("customer_id", "product_id", month_start("day").alias("month")))
    mapping = product_categories(tables).select("product_id", "category_id")
    per_product = lines.groupBy("product_id", "month").agg(F.hll_sketch_agg("customer_id", bits).alias("buyers"))
    return (per_product.join(mapping, "product_id", "left")
            .groupBy("category_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("bigint").alias("n_buyers")))


def approx_spend_quantiles(tables: ShopTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month, with exact order counts."""
    orders = (sales_lines(tables).groupBy("order_id", "day")
              .agg(F.coalesce(F.sum("amount"), zero_money()).cast(MONEY_SUM).alias("value")))
    q = F.percentile_approx("value", list(QUANTILES), accuracy)
    return (orders.groupBy(month_start("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
            .select("month", "n_orders",
                    *[F.col("_q")[i].cast(MONEY_SUM).alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))]))


def heavy_hitter_products(tables: ShopTables, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products on at least ``share`` of all sales lines, with their line counts.

    Counting per product is a partial aggregate (each task keeps one counter
    per product it sees), so the counts are exact at the cost of a sketch; the
    best seller collapses to one row per task before the shuffle.
    """
    counts = (sales_lines(tables).where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
              .transform(cut_lineage))
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(share * total))


def run_approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_buyers(ShopTables.read(spark, data_dir))


def run_approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_spend_quantiles(ShopTables.read(spark, data_dir))


def run_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_products(ShopTables.read(spark, data_dir))
