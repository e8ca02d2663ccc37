"""Benchmark passages in documents, found by winnowed fingerprints.

A match is a run of ten words that a document shares with a benchmark item
(or a whole item, where the item is shorter).  Both sides keep the smallest
hash of five words in every window of ten, so any shared run of ten has a
fingerprint in common.  Documents and items are joined on fingerprints, and
each hit is extended over the words around it, which come along as hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.stored import keep
from tillroll.llm.text_batches import ALPHANUMERIC, LOWER, gram_hashes, signed, slices, utf8, words
from tillroll.sources.tables import read_table

MATCH_WORDS = 10
GRAM_WORDS = 5
REACH = MATCH_WORDS - GRAM_WORDS
# The benchmark's fingerprints set bits in a table of this fixed size, whatever their number.
# Document fingerprints without their bit match nothing and stay out of the join.
FILTER_BITS = 1 << 23

_MARKS = "row long, n_words long, gram long, size int, place int, before array<long>, after array<long>"


def _winnowed(grams: np.ndarray) -> np.ndarray:
    """Whether each hash is the smallest of some window of hashes that spans MATCH_WORDS words."""
    windows = np.lib.stride_tricks.sliding_window_view
    width = REACH + 1
    least = windows(np.pad(grams, width - 1, constant_values=np.uint64(2**64 - 1)), width).min(axis=1)
    return windows(least, width).max(axis=1) == grams


def _around(hashes: np.ndarray, text: np.ndarray, at: np.ndarray, steps: range, edge: int) -> pa.Array:
    """Hashes of the words ``steps`` away, nearest first; ``edge`` beyond the text."""
    to = at[:, None] + np.array(steps)
    inside = np.clip(to, 0, len(hashes) - 1)
    near = np.where((to == inside) & (text[inside] == text[at][:, None]), signed(hashes)[inside], edge)
    return pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * len(steps), near.ravel())


def fingerprints(rows: DataFrame, short_sizes: list[int] | None = None, bits: np.ndarray | None = None) -> DataFrame:
    """One line per text of ``rows`` (row, text) with its word count, and one per fingerprint.

    Without ``short_sizes`` the texts are benchmark items, and an item shorter
    than a match is its own fingerprint.  With them the texts are documents,
    where each run of one of those sizes counts; ``bits`` then tells which
    fingerprints the benchmark may have.
    """
    items = short_sizes is None
    sizes = [*(range(1, MATCH_WORDS) if items else short_sizes), MATCH_WORDS]
    names = [f.split()[0] for f in _MARKS.split(", ")]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, bounds = utf8(part.column("text"))
            found = words(LOWER[data], bounds, ALPHANUMERIC)
            row, counts = part.column("row").to_numpy(), np.diff(found.first)
            empty = [pa.nulls(len(row), t) for t in (pa.int64(), pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 2)]
            yield pa.RecordBatch.from_arrays([row, counts, *empty], names)
            for size in sizes:
                length = min(size, GRAM_WORDS) if size == MATCH_WORDS else size
                grams = gram_hashes(found.hash, length)
                if not len(grams):
                    continue
                text = found.text[:len(grams)]
                chosen = text == found.text[length - 1:]
                if size == MATCH_WORDS:
                    # A hash across two texts never wins a window, so each text is winnowed on its own.
                    chosen &= _winnowed(np.where(chosen, grams, np.uint64(2**64 - 1))) & (counts[text] >= size)
                elif items:
                    chosen &= counts[text] == size
                if bits is not None:
                    chosen &= bits[grams >> np.uint64(3) & np.uint64(FILTER_BITS // 8 - 1)] >> (
                        grams & np.uint64(7)).astype(np.uint8) & 1 > 0
                at = np.flatnonzero(chosen)
                edge = int(items)
                yield pa.RecordBatch.from_arrays(
                    [row[text[at]], counts[text[at]], signed(grams[at]), np.full(len(at), size, np.int32),
                     (at - found.first[text[at]]).astype(np.int32),
                     _around(found.hash, found.text, at, range(-1, -REACH - 1, -1), edge),
                     _around(found.hash, found.text, at, range(GRAM_WORDS, MATCH_WORDS), edge)], names)

    return rows.select("row", "text").mapInArrow(mark, _MARKS)


def _filter_bits(marks: DataFrame) -> np.ndarray:
    """The benchmark's fingerprints as a bit table of FILTER_BITS, whatever their number."""
    byte = F.shiftright("gram", 3).bitwiseAND(FILTER_BITS // 8 - 1)
    table = (marks.groupBy(byte.alias("byte"))
             .agg(F.bit_or(F.expr("shiftleft(1, CAST(gram & 7 AS INT))")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[table["byte"].to_numpy(int)] = table["bits"]
    return bits


def _agreeing(side: str) -> F.Column:
    """How many words next to a shared fingerprint agree on one side before the first that differs."""
    a, b = F.col(f"d.{side}"), F.col(f"i.{side}")
    return F.coalesce(*[F.when(F.get(a, F.lit(i)) != F.get(b, F.lit(i)), i) for i in range(REACH)], F.lit(REACH))


def matches(doc_marks: DataFrame, item_marks: DataFrame) -> DataFrame:
    """(row, item, first, last): document words first to last - 1 that an item's matches cover."""
    pairs = doc_marks.alias("d").join(item_marks.alias("i"), ["gram", "size"])
    long = F.col("size") == MATCH_WORDS
    left = F.when(long, _agreeing("before")).otherwise(0)
    right = F.when(long, _agreeing("after") + GRAM_WORDS).otherwise(F.col("size"))
    return (pairs.select(F.col("d.row").alias("row"), F.col("i.row").alias("item"), "size",
                         (F.col("d.place") - left).alias("first"), (F.col("d.place") + right).alias("last"))
            .where("last - first >= size").drop("size").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts (row, n_words) of ``docs`` (row, text), and their matches with ``benchmark`` (row, text)."""
    item_marks = keep(fingerprints(benchmark), "benchmark_marks").where("gram IS NOT NULL").drop("n_words")
    short = sorted(r["size"] for r in item_marks.where(F.col("size") < MATCH_WORDS).select("size").distinct().collect())
    marks = keep(fingerprints(docs, short, _filter_bits(item_marks)), "document_marks")
    return (marks.where("gram IS NULL").select("row", "n_words"),
            matches(marks.where("gram IS NOT NULL").drop("n_words"), item_marks))


def covered_words(found: DataFrame) -> DataFrame:
    """(row, n_hit): words of each document inside any match, each counted once."""
    spans = found.select("row", "first", "last").distinct()
    seen = F.max("last").over(Window.partitionBy("row").orderBy("first", "last")
                              .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest("first", F.coalesce(seen, F.lit(0))))
    return spans.withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark match."""
    rows = docs.select(F.xxhash64("text").alias("row"), "text")
    _, found = find_leaks(rows, benchmark.select(F.col("item_id").alias("row"), "text"))
    leaked = found.select("row").distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["row"], "left_anti")


def run_winnowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark.

    Returns doc_id, n_words, n_hit (words inside matches), n_items (items that
    match), items_sha256 (SHA-256 of their sorted ids, comma-joined) and
    contaminated.  A null text has no words; an item without an id still
    counts its words, but names no item.
    """
    docs = keep(read_table(spark, data_dir, "documents").select("doc_id", F.monotonically_increasing_id().alias("row"),
                                                                "text"), "documents")
    benchmark = read_table(spark, data_dir, "benchmark").select(F.col("item_id").alias("row"), "text")
    counts, found = find_leaks(docs, benchmark)
    found = keep(found, "benchmark_matches")
    items = found.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    items = items.select("row", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (docs.select("doc_id", "row").join(counts, "row")
            .join(covered_words(found).join(items, "row"), "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated")))
