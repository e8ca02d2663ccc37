"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it holds the vectors that point far enough its way.
Directions come from a product code: a code word for each half of the
(randomly turned) vector, so a vector finds all its filters among many by
combining the best words of two short lists.  Vectors in a common filter are
compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import components, keep
from tillroll.sources.tables import read_table

LEAST_COSINE = 0.93
# Each code has CODE_WORDS squared filters, each passed by one vector in 30,000.  A vector may have
# few filters in one code, so several independent codes are used; together they give it about 90.
CODES = 8
CODE_WORDS = 600
LEAST_SCORE = 4.0
SEED = 7


def _code(size: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the code words of both halves, the same in every task."""
    random = np.random.default_rng([SEED, size, number])
    turn, _ = np.linalg.qr(random.standard_normal((size, size)))
    half = (size + 1) // 2
    return turn, random.standard_normal((half, CODE_WORDS)), random.standard_normal((size - half, CODE_WORDS))


def filters_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(vector number, filter) for every filter whose direction a vector exceeds."""
    rows, found = [], []
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for number in range(CODES):
        turn, left, right = _code(vectors.shape[1], number)
        turned = unit @ turn
        for i, (x, y) in enumerate(zip(turned[:, :len(left)] @ left, turned[:, len(left):] @ right)):
            # Only words that can reach the score with the other half's best word matter.
            p, q = np.flatnonzero(x >= LEAST_SCORE - y.max()), np.flatnonzero(y >= LEAST_SCORE - x.max())
            u, v = np.nonzero(x[p][:, None] + y[q] >= LEAST_SCORE)
            rows.append(np.full(len(u), i))
            found.append((number * CODE_WORDS + p[u]) * CODE_WORDS + q[v])
    return np.concatenate(rows), np.concatenate(found)


def _by_size(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) of the vectors of each length."""
    sizes = column.value_lengths().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, column.take(pa.array(at)).flatten().to_numpy().astype(np.float64).reshape(len(at), size)


def _filter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, vectors in _by_size(batch.column("embedding")) if batch.num_rows else ():
            row, found = filters_of(vectors)
            own = batch.take(pa.array(at[row]))
            yield pa.RecordBatch.from_arrays([own.column("key"), own.column("label"), np.full(len(row), vectors.shape[1]), found],
                                             ["key", "label", "dims", "filter"])


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        close = np.zeros(batch.num_rows, bool)
        for (at, a), (_, b) in zip(_by_size(batch.column("va")), _by_size(batch.column("vb"))):
            length = np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
            close[at] = np.einsum("ij,ij->i", a, b) / length >= LEAST_COSINE
        yield batch.select(["a", "b"]).filter(pa.array(close))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Links between different vectors (key, label, embedding): pairs (a, b) of keys, a below b."""
    marks = keep(vectors.mapInArrow(_filter_rows, "key long, label int, dims long, filter long"), "vector_filters")
    other = marks.withColumnRenamed("key", "b")
    pairs = (marks.withColumnRenamed("key", "a").join(other, ["label", "dims", "filter"]).where("a < b")
             .select("a", "b").distinct())
    return (pairs.join(vectors.select(F.col("key").alias("a"), F.col("embedding").alias("va")), "a")
            .join(vectors.select(F.col("key").alias("b"), F.col("embedding").alias("vb")), "b")
            .select("a", "b", "va", "vb").mapInArrow(_close_pairs, "a long, b long"))


def group_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per row of ``embeddings`` (vec_id, label, embedding): vec_id, n_links, component_id, kept.

    Equal vectors of a label are compared once and counted as often as they
    occur.  A vector that is null, zero or has a null or non-finite component,
    or lacks a label, links with nothing and is its own component.
    """
    number = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists(number, lambda x: x != 0))
    rows = embeddings.select("vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("key"))
    distinct = keep(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("first_id"), F.count("*").alias("n")), "distinct_vectors")
    links = keep(link_vectors(distinct.select("key", "label", "embedding")), "vector_links")
    groups = components(links, "vector_groups").withColumnRenamed("node", "key")
    sizes = distinct.select(F.col("key").alias("b"), "n")
    beside = (links.union(links.select("b", "a")).join(sizes, "b").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("beside")))
    placed = distinct.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    facts = placed.join(smallest, "component").join(beside, "key", "left").select(
        "key", (F.col("n") - 1 + F.coalesce("beside", F.lit(0))).alias("n_links"), "component_id")
    alone = rows.where("key IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = rows.select("vec_id", "key").join(facts, "key").select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def run_cap_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, from a cosine of 0.93."""
    return group_vectors(read_table(spark, data_dir, "embeddings"))
