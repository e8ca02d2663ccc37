"""Market-basket analysis: product pairs and frequent product sets.

A basket is the set of distinct non-null products on an order's sales lines.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.sales import sales_lines
from tillroll.session import cut_lineage
from tillroll.sources.tables import ShopTables

MIN_PAIR_ORDERS = 3
MIN_SUPPORT = 0.001


def basket_items(tables: ShopTables) -> DataFrame:
    """Distinct (order_id, product_id) pairs of the sales lines."""
    return (sales_lines(tables).where(F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def basket_pairs(tables: ShopTables, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with lift.

    A pair cannot be in more baskets than either product, so only products in
    at least ``min_orders`` baskets are paired (the a-priori cut), which
    removes the long tail before the self-join on order id.
    """
    items = basket_items(tables).transform(cut_lineage)
    n_baskets = items.select("order_id").distinct().count()
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_product.where(F.col("n") >= min_orders)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    left = kept.select("order_id", F.col("product_id").alias("product_a"))
    right = kept.select("order_id", F.col("product_id").alias("product_b"))
    together = (left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
                .where(F.col("together") >= min_orders))
    counts_a = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    counts_b = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    return (together.join(counts_a, "product_a").join(counts_b, "product_b")
            .select("product_a", "product_b", "together", "orders_a", "orders_b",
                    (F.col("together").cast("double") * F.lit(float(n_baskets)) /
                     (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
                    .alias("lift")))


def frequent_itemsets(tables: ShopTables, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the non-empty baskets.

    Uses Spark's parallel FP-growth: baskets are grouped per order, then
    conditional FP-trees are grown per item group across the cluster.
    """
    baskets = (basket_items(tables).groupBy("order_id")
               .agg(F.collect_list("product_id").alias("items"))
               .transform(cut_lineage))
    n_baskets = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return (model.freqItemsets
            .select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                    F.col("freq").cast("bigint").alias("n_baskets"),
                    (F.col("freq") / F.lit(float(max(n_baskets, 1)))).cast("double").alias("support")))


def run_basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    return basket_pairs(ShopTables.read(spark, data_dir), min_orders)


def run_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return frequent_itemsets(ShopTables.read(spark, data_dir), min_support)
