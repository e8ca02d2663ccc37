"""Documents drawn so that their words are distributed like those of a target text.

Every run of one or two consecutive words is hashed into one of a fixed number
of buckets.  A bucket's gain is the log ratio of its share in the target and in
the documents, a document's weight the mean gain of its features.  Gumbel noise
hashed from the document's id turns "take the highest scores" into drawing
without replacement in proportion to the weights' exponential.

Features are counted on batches of texts: the texts are joined with a separator,
one regular expression finds the words of all of them, and pairs that span two
texts are masked by the texts' offsets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import keep
from tillroll.llm.text_batches import slices
from tillroll.operators.ordering import global_positions
from tillroll.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Gains, weights and noise are whole thousandths of a natural logarithm.
SCALE = 1000

WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
SEPARATOR = b"\0"  # no word holds it


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of a batch, the text number of each, and the number of words per text."""
    raw = [(text or "").encode() for text in texts.to_pylist()]
    offsets = np.cumsum([0] + [len(text) + 1 for text in raw])
    found = list(WORD.finditer(SEPARATOR.join(raw).lower()))
    text = np.searchsorted(offsets, np.fromiter((m.start() for m in found), np.int64, len(found)), side="right") - 1
    words = [m.group() for m in found]
    single = list(map(crc32, words))
    # The checksum of "first second" goes on from that of "first ".
    pair = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), np.int64, max(0, len(words) - 1))
    within = text[1:] == text[:-1]
    bucket = np.concatenate([np.array(single, np.int64), pair[within]]) % BUCKETS
    return bucket, np.concatenate([text, text[1:][within]]), np.bincount(text, minlength=len(raw))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            total += np.bincount(features(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums["bucket"].to_numpy(int)] = sums["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the source, every count raised by one."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of ``docs`` with n_words, n_features and weight, the mean gain of the text's features."""
    added = ["n_words", "n_features", "weight"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, f"{len(keys)}"):
            bucket, text, n_words = features(part.columns[-1])
            n_features = np.bincount(text, minlength=len(n_words))
            # Sums of whole numbers below 2**53 are exact in doubles.
            total = np.bincount(text, weights=gains[bucket], minlength=len(n_words)).astype(np.int64)
            weight = total // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, (n_words, n_features, weight))], [*keys, *added])

    # Columns are numbered on the way in, so no name of theirs can clash.
    schema = docs.select(*keys).withColumns({c: F.lit(0).cast("long") for c in added}).schema
    return docs.select(*keys, "text").toDF(*map(str, range(len(keys) + 1))).mapInArrow(score, schema)


def gumbel_noise(seed: int = SEED) -> F.Column:
    """Noise of a document, decided by its id and the seed alone; a missing id counts as ''."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def rank_draws(weighed: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` (doc_id, n_words, weight, ...) with score and rank, null for documents that aren't drawn.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are
    drawn, those with the highest scores; ties go to the smaller id.
    """
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(seed))
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    order = [long_enough.desc(), F.desc("score"), F.asc("doc_id")]
    return (global_positions(scored, order, "rank")
            .withColumn("rank", F.when(long_enough & (F.col("rank") <= drawn), F.col("rank"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """The drawn rows of ``docs`` (doc_id, text, ...) with all their columns, weight, score and rank.

    Columns of ``docs`` named n_words, n_features, weight, score or rank are replaced.
    """
    keys = [c for c in docs.columns if c.lower() not in ("n_words", "n_features", "weight", "score", "rank")]
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = keep(weigh(docs, gains, keys), "importance_weights")
    return rank_draws(weighed, percent, least_words, seed).where("rank IS NOT NULL").drop("n_words", "n_features")


def run_importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when the benchmark's texts are the target.

    Returns doc_id, n_features, weight, score and rank (null for documents that
    aren't drawn).  Null and empty texts have no features, weigh 0 and are
    never drawn.  Repeated rows are ranked each; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_table(spark, data_dir, "benchmark")))
    weighed = keep(weigh(docs, gains, ["doc_id"]), "importance_weights")
    return rank_draws(weighed).select("doc_id", "n_features", "weight", "score", "rank")
