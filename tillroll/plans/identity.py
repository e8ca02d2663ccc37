"""Customer records that probably describe one person.

Two customer ids are linked when a row of each has the same normal email, or
the same normal first and last name together with the same signup day.
Groups are the connected components of those links.  Each round merges every
vertex into one of its neighbours and goes on with the links between merged
vertices, until none is left.  So each round has much less to do than the one
before, also when most customers are linked to each other in the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import valid_day
from tillroll.functions.money import MONEY_SUM, zero_money
from tillroll.functions.text import normal_email, strip_unicode
from tillroll.operators.joins import hot_keys, look_up
from tillroll.operators.versions import current_order_headers
from tillroll.plans.sales import sales_lines
from tillroll.session import cut_lineage, run_folder, write_table
from tillroll.sources.tables import ShopTables, read_table


def _star_edges(members: DataFrame, key: list[str]) -> DataFrame:
    """Link every id of a key group to the group's smallest id.

    A star per group gives the same components as linking all pairs, with one
    edge per member instead of one per pair.
    """
    # Most keys belong to one customer and link nothing, so their rows need no partner.
    centers = (members.groupBy(*key).agg(F.min("customer_id").alias("center"), F.max("customer_id").alias("_last"))
               .where("center < _last").drop("_last"))
    return (members.join(centers, key)
            .where(F.col("customer_id") != F.col("center"))
            .select(F.col("customer_id").alias("src"), F.col("center").alias("dst")))


def customer_links(customers: DataFrame) -> DataFrame:
    """Distinct link edges (src, dst), each from the larger id to the smaller."""
    # Stored, since the normal forms cost more than all else here and are read several times.
    rows = cut_lineage(customers.where(F.col("customer_id").isNotNull())
                       .select("customer_id", normal_email("email").alias("email_norm"), F.lower(strip_unicode("first_name")).alias("f"),
                               F.lower(strip_unicode("last_name")).alias("l"), valid_day("created_at").alias("d")))
    by_email = _star_edges(rows.where(F.col("email_norm").isNotNull()), ["email_norm"])
    named = rows.where(F.col("f").isNotNull() & (F.col("f") != "") & F.col("l").isNotNull() & (F.col("l") != "") & F.col("d").isNotNull())
    by_name = _star_edges(named, ["f", "l", "d"])
    return by_email.unionByName(by_name).distinct()


def _merge_neighbours(links: DataFrame, order: Callable[[str], Column]) -> tuple[DataFrame, DataFrame]:
    """Merge each vertex of ``links`` (v, to) into the first by ``order`` among itself and its neighbours.

    Returns where each vertex went (v, at), and the links left between different merged vertices.
    """
    both = links.union(links.select("to", "v"))
    near = both.groupBy("v").agg(F.min(order("to")).alias("first"), F.min_by("to", order("to")).alias("to"))
    moves = cut_lineage(near.select("v", F.when(order("v") < F.col("first"), F.col("v")).otherwise(F.col("to")).alias("at")))
    ends = moves.select(F.col("v").alias("to"), F.col("at").alias("to_at"))
    left = links.join(moves, "v").join(ends, "to").where("at != to_at")
    return moves, cut_lineage(left.select(F.greatest("at", "to_at").alias("v"), F.least("at", "to_at").alias("to")).distinct())


def _follow(moves: DataFrame, later: DataFrame) -> DataFrame:
    """Where the vertices of ``moves`` are after the ``later`` moves too; a vertex without links by then stays."""
    later = later.select(F.col("v").alias("at"), F.col("at").alias("_next"))
    return moves.join(later, "at", "left").select("v", F.coalesce("_next", "at").alias("at"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, label) where label is the smallest vertex of v's component."""
    links = cut_lineage(edges.select(F.col("src").alias("v"), F.col("dst").alias("to")))
    # At first vertices go to smaller ones, so the smallest of each component is among those that remain.
    first, links = _merge_neighbours(links, F.col)
    remaining = first.select(F.col("at").alias("v"), "at").distinct()
    rounds = []
    while not links.isEmpty():
        # An order drawn anew in each round also shortens chains of rising ids by a constant share.
        moves, links = _merge_neighbours(links, lambda c, n=len(rounds): F.xxhash64(F.col(c), F.lit(n)))
        rounds.append(moves)
    if rounds:
        ends = cut_lineage(_follow(remaining, reduce(lambda later, moves: _follow(moves, later), reversed(rounds))))
        labels = ends.groupBy("at").agg(F.min("v").alias("label"))
        first = _follow(first, ends.join(labels, "at").select("v", F.col("label").alias("at")))
    return first.withColumnRenamed("at", "label")


def linked_customer_groups(customers: DataFrame) -> DataFrame:
    labels = connected_components(customer_links(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias("customer_id"), F.col("label").alias("group_id"), "group_size"))


def merge_duplicate_customers(tables: ShopTables, out_dir: str) -> DataFrame:
    """Make the linked records of one person one customer, the one with the smallest id.

    Writes ``out_dir/customer_map`` (customer_id, merged_id) for every known id
    and ``out_dir/orders``, the current orders under merged ids; an order of an
    unknown customer keeps its id.  Returns per person the number of ids merged,
    of orders with sales lines, and their spend.
    """
    groups = linked_customer_groups(tables.customers).select("customer_id", "group_id")
    ids = tables.customers.where("customer_id IS NOT NULL").select("customer_id").distinct()
    merged = write_table(ids.join(groups, "customer_id", "left")
                         .select("customer_id", F.coalesce("group_id", "customer_id").alias("merged_id")), f"{out_dir}/customer_map")
    orders = current_order_headers(tables.order_headers)
    moved = look_up(orders, merged, "customer_id", hot_keys(tables.order_headers, "customer_id"))
    write_table(moved.withColumn("customer_id", F.coalesce("merged_id", "customer_id")).drop("merged_id"), f"{out_dir}/orders")

    # Sums per stored customer come first, so the map meets one row per customer.
    per_order = (sales_lines(tables).where("customer_id IS NOT NULL").groupBy("order_id", "customer_id")
                 .agg(F.sum("amount").alias("spend")))
    per_customer = per_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("spend").alias("spend"))
    return (merged.join(per_customer, "customer_id", "left").groupBy(F.col("merged_id").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
                 F.coalesce(F.sum("spend"), zero_money()).cast(MONEY_SUM).alias("spend")))


def run_merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return merge_duplicate_customers(ShopTables.read(spark, data_dir), out_dir or run_folder(spark, "merge_duplicate_customers"))


def run_linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked_customer_groups(read_table(spark, data_dir, "customers"))
