"""Mixing sources to target weights by repeating documents.

Each source gets a share of all words in proportion to its weight, but at most
``most`` times its own words; what it cannot take is shared among the others.
target / words is the source's repetition rate: every document is emitted
floor(rate) times, and once more when its hash, read as a number between 0 and
1, falls below the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import keep
from tillroll.operators.ordering import global_positions
from tillroll.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
# Seeds tried for each source; the one whose draws come closest to the target is used.
SEEDS = 64


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size); the weights repeat over the sources in order, null last.

    The words that full sources leave are reshared until no target is above
    its limit; each round is one sum over the table of sources.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = global_positions(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("pos") - 1, F.lit(len(weights))) + 1).cast("int"))
    shares = keep(placed.select("source", "source_size", weight.alias("weight"),
                                (most * F.col("source_size")).cast("double").alias("limit")), "source_weights")
    level = 0.0
    while True:
        full = F.col("limit") <= level * F.col("weight")
        left = shares.agg(F.sum("source_size") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
                          F.sum(F.when(~full, F.col("weight")))).first()
        raised = left[0] / left[1] if left[1] else level
        if raised <= level:
            break
        level = raised
    return shares.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _draw(seed: int | Column) -> Column:
    """A number in [0, 1) for each document and seed."""
    return F.shiftrightunsigned(F.xxhash64("key", F.lit(seed) if isinstance(seed, int) else seed), 11) / float(1 << 53)


def copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sized`` (key, source, size, ...) with source_size, target and copies, the times each row is emitted."""
    targets = source_targets(sized, weights, most)
    # A source without a word has nothing to repeat.
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rated = targets.withColumns({"whole": F.floor(rate), "part": rate - F.floor(rate)})
    # The table of sources has a row for each source, however many documents there are.
    joined = sized.join(rated.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    extra = [F.sum(F.when(_draw(s) < F.col("part"), F.col("size")).otherwise(0)).alias(f"s{s}") for s in range(SEEDS)]
    miss = [F.struct(F.abs(F.col(f"s{s}") - F.col("part") * F.col("source_size")).alias("miss"), F.lit(s).alias("seed"))
            for s in range(SEEDS)]
    seeds = (joined.groupBy("_source", "part", "source_size").agg(*extra)
             .select(F.col("_source").alias("_seeded"), F.least(*miss)["seed"].alias("seed")))
    once_more = (_draw(F.col("seed")) < F.col("part")).cast("int")
    return (joined.join(seeds, F.col("_source").eqNullSafe(F.col("_seeded")))
            .withColumn("copies", (F.col("whole") + once_more).cast("int"))
            .drop("_source", "_seeded", "seed", "whole", "part"))


def document_key() -> Column:
    """What a document's draw depends on: its id and its text."""
    return F.xxhash64("doc_id", "text")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    row = F.struct(*docs.columns).alias("row")
    mixed = copies(docs.select(document_key().alias("key"), "source", word_count().alias("size"), row))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("n")).where("copies > 0").select("row.*")


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, size, source_size, target (both of its source) and taken,
    the document's words times its copies.  Rows without a source form a
    source of their own; a null text has size 0.
    """
    docs = read_table(spark, data_dir, "documents")
    sized = keep(docs.select("doc_id", document_key().alias("key"), "source", word_count().alias("size")), "sized_documents")
    return copies(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
