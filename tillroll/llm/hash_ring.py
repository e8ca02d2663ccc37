"""Shards of near equal bytes from a consistent-hash ring with bounded loads.

Each shard owns many points of a ring, and a document belongs to the next
point clockwise from its hash.  A shard takes no more than its share of all
bytes; what would overflow it goes on clockwise to the next shard with room.

The ring is cut into a fixed number of cells, so the walk works on one total
per cell, whatever the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
import pandas as pd
import xxhash

from tillroll.llm.stored import keep
from tillroll.sources.tables import read_table

SHARDS = 16
POINTS_PER_SHARD = 128
CELLS = 1 << 16
# Room above the mean; smaller keeps shards closer in size, larger moves fewer documents.
SLACK = 0.001


def ring_points(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}:{i}") % CELLS, shard) for shard in range(shards) for i in range(points))


def place_cells(loads: dict[int, int], shards: int = SHARDS, slack: float = SLACK) -> dict[int, int]:
    """Shard of each cell: the first one clockwise that still has room, the largest cells first.

    Where no shard has room for a cell, which only happens when single cells
    are large against a shard, the emptiest shard takes it.
    """
    ring = ring_points(shards)
    cells = [cell for cell, _ in ring]
    limit = (1 + slack) * sum(loads.values()) / shards
    filled, home = [0] * shards, {}
    for cell, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        at = bisect_right(cells, cell)
        open_shards = (ring[(at + i) % len(ring)][1] for i in range(len(ring)))
        home[cell] = next((s for s in open_shards if filled[s] + load <= limit), None)
        if home[cell] is None:
            home[cell] = min(range(shards), key=lambda s: (filled[s], s))
        filled[home[cell]] += load
    return home


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` (key, size, ...) with shard and slot, the row's place in its shard from 0.

    Only the totals of CELLS cells come to the driver and go back out.
    """
    docs = docs.withColumn("cell", F.pmod("key", F.lit(CELLS)))
    totals = docs.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    home = place_cells(dict(zip(totals["cell"].tolist(), totals["size"].tolist())), shards)
    totals = totals.assign(shard=totals["cell"].map(home)).sort_values(["shard", "cell"])
    totals["offset"] = totals.groupby("shard")["rows"].cumsum() - totals["rows"]
    cells = docs.sparkSession.createDataFrame(
        pd.DataFrame(totals[["cell", "shard", "offset"]]), "cell long, shard int, offset long")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("key"))
    return (docs.withColumn("place", place).join(F.broadcast(cells), "cell")
            .withColumn("slot", F.col("offset") + F.col("place") - 1).drop("cell", "place", "offset"))


def run_hash_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law
    ('bytes': shards are near equal in bytes), shard, slot and grown_shard,
    which is null since a document's shard depends on the others' sizes.
    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = keep(read_table(spark, data_dir, "documents").select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "document_sizes")
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
