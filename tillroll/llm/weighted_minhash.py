"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

A text is a bag of five-word shingles, each weighted by its count times its
inverse document frequency.  Improved consistent weighted sampling draws the
same sample from two texts with a probability equal to their weighted Jaccard
similarity.  Texts that agree in a band of samples are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import components, keep
from tillroll.llm.text_batches import ALPHANUMERIC, LOWER, gram_hashes, mix, signed, slices, utf8, words
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 10, 3
# Pairs whose samples agree less often than this are not read again: at a
# similarity of 0.8, one pair in 100,000 falls below it.
LEAST_AGREEMENT = 0.47
# All texts of a bucket are compared once that takes no more pairs than this for each text in them,
# or once a turn of comparing with one text leaves more than LEAST_PROGRESS of the pairs.
PAIRS_PER_TEXT = 1000
# Larger buckets are compared in pairs of blocks of about so many bytes, counting TEXT_BYTES more for each text.
SMALL_BUCKET = 32
BLOCK_BYTES = 1 << 19
TEXT_BYTES = 1000
FEATURES_AT_ONCE = 4096
LEAST_PROGRESS = 0.8
# Size of the table that tells which texts may be involved at all: 16 MB in chunks of 4 KB.
FILTER_CHUNKS = 1 << 12
CHUNK_BITS = 1 << 15
# Document frequencies are counted in a table of fixed size.  A rare shingle shares its slot
# with others, which bounds its weight; frequent shingles stand out and weigh less.
SLOTS = 1 << 18


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle hash, count), ordered; a text of fewer than five words is one shingle."""
    data, bounds = utf8(texts)
    found = words(LOWER[data], bounds, ALPHANUMERIC)
    hashes = gram_hashes(found.hash, SHINGLE_WORDS)
    text = found.text[:len(hashes)]
    whole = text == found.text[SHINGLE_WORDS - 1:]
    text, hashes = text[whole], hashes[whole]
    counts = np.diff(found.first)
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        text = np.append(text, short)
        hashes = np.append(hashes, gram_hashes(found.hash, size)[found.first[short]] if len(short) else short.astype(np.uint64))
    # The text number takes the place of the hash's upper 16 bits.
    keys = np.sort(text.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return (keys[new] >> np.uint64(48)).astype(np.int64), keys[new] & np.uint64((1 << 48) - 1), np.diff(np.append(new, len(keys)))


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """ln(texts / texts with a shingle of the slot) + 1 for each of SLOTS slots, over all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SLOTS, np.int64), 0
        for part in slices(batches):
            _, shingle, _ = weighted_shingles(part.column("text"))
            total += np.bincount((shingle % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
            rows += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([np.append(used, -1), np.append(total[used], rows)], ["slot", "n"])

    counts = (texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
              .toPandas().set_index("slot")["n"])
    n = max(1, int(counts.get(-1, 0)))
    frequency = np.ones(SLOTS)
    counts = counts.drop(-1, errors="ignore")
    frequency[counts.index.to_numpy(int)] = counts.to_numpy()
    return (np.log(np.maximum(n / frequency, 1)) + 1).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the sampling's random numbers: r and ln(c) with r, c ~ Gamma(2, 1), and b ~ Uniform(0, 1)."""
    random = np.random.default_rng(11)
    r, c, b = random.gamma(2, size=1 << 16), random.gamma(2, size=1 << 16), random.random(1 << 16)
    factors = random.integers(0, 1 << 32, (BANDS * ROWS, 4), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    return np.maximum(r, 1e-3).astype(np.float32), np.log(c).astype(np.float32), b.astype(np.float32), factors


def samples(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text numbers that have shingles, and BANDS * ROWS samples of each.

    For every shingle and sample, t = floor(ln(weight) / r + b) and the
    shingle with the smallest c / exp(r (t - b + 1)) is drawn along with t.
    """
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])[:len(text)])
    sizes = np.diff(np.append(starts, len(text)))
    r_table, c_table, b_table, factors = _draws()
    low, high = shingle.astype(np.uint32), (shingle >> np.uint64(16)).astype(np.uint32)
    log_weight = np.log(weight).astype(np.float32)
    drawn = np.empty((len(starts), len(factors)), np.uint32)
    half = np.uint32(16)
    for i, (f, g, h, seed) in enumerate(factors):
        r = r_table[(low * f ^ seed) * g >> half]
        b = b_table[(high * g ^ seed) * h >> half]
        t = np.floor(log_weight / r + b)
        cost = c_table[((low ^ high) * h ^ seed) * f >> half] - r * (t - b + 1)
        least = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, starts), sizes))
        at = least[np.searchsorted(least, starts)]
        drawn[:, i] = (low[at] ^ t[at].astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B) + high[at]
    return text[starts], drawn


def sign_texts(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """(key, samples, bands) of every text of ``texts`` (key, text) that has a word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, shingle, count = weighted_shingles(part.column("text"))
            if not len(text):
                continue
            row, drawn = samples(text, shingle, count * idf[(shingle % np.uint64(SLOTS)).astype(np.int64)])
            wide = drawn.astype(np.uint64).reshape(len(row), BANDS, ROWS)
            band = mix(np.arange(BANDS, dtype=np.uint64))[None, :]
            for i in range(ROWS):
                band = mix(band + wide[:, :, i])
            lists = [pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * x.shape[1], x.ravel())
                     for x in (drawn.view(np.int32), signed(band))]
            yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(row)), *lists], ["key", "samples", "bands"])

    return texts.select("key", "text").mapInArrow(sign, "key long, samples array<int>, bands array<long>")


def similarities(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in the same places."""
    sides = [weighted_shingles(side) for side in (left, right)]
    key = np.concatenate([t.astype(np.uint64) << np.uint64(48) | s for t, s, _ in sides])
    weight = np.concatenate([n * idf[(s % np.uint64(SLOTS)).astype(np.int64)] for _, s, n in sides])
    order = np.argsort(key, kind="stable")
    key, weight = key[order], weight[order]
    twice = np.flatnonzero(key[1:] == key[:-1])
    shared = np.bincount((key[twice] >> np.uint64(48)).astype(np.int64), np.minimum(weight[twice], weight[twice + 1]), len(left))
    total = np.bincount((key >> np.uint64(48)).astype(np.int64), weight, len(left))
    return shared / np.maximum(total - shared, 1e-12)


def all_similar(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Whether each two of ``texts`` are similar enough, as a square table.

    The n-th occurrence of a shingle in a text is a feature of its own, so the
    weight that two texts share is a product of their rows of features.
    """
    text, shingle, count = weighted_shingles(texts)
    first = np.repeat(np.cumsum(count) - count, count)
    text, shingle = np.repeat(text, count), np.repeat(shingle, count)
    weight = idf[(shingle % np.uint64(SLOTS)).astype(np.int64)]
    total = np.bincount(text, weight, len(texts))
    _, feature, used = np.unique(mix(shingle + mix(np.arange(len(text)) - first)), return_inverse=True, return_counts=True)
    common = np.flatnonzero(used[feature] > 1)
    common = common[np.argsort(feature[common], kind="stable")]
    _, feature = np.unique(feature[common], return_inverse=True)
    shared = np.zeros((len(texts), len(texts)))
    for low in range(0, int(feature[-1]) + 1 if len(feature) else 0, FEATURES_AT_ONCE):
        part = slice(*np.searchsorted(feature, [low, low + FEATURES_AT_ONCE]))
        rows = np.zeros((len(texts), FEATURES_AT_ONCE), np.float32)
        rows[text[common[part]], feature[part] - low] = np.sqrt(weight[common[part]])
        shared += rows @ rows.T
    return shared >= LEAST_SIMILARITY * np.maximum(total[:, None] + total[None, :] - shared, 1e-12)


@dataclass
class Candidates:
    """Signed texts and what is needed to compare two of them."""

    signed: DataFrame  # key, samples, bands
    texts: DataFrame  # key, text; each key once
    idf: np.ndarray

    def likely(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose samples agree often enough to read the texts again."""
        left, right = (self.signed.select(F.col("key").alias(k), F.col("samples").alias(f"s{k}")) for k in "ab")
        agree = _agreement("sa", "sb") >= LEAST_AGREEMENT
        return pairs.join(left, "a").join(right, "b").where(agree).select("a", "b")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        idf = self.idf

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "ta"):
                close = similarities(part.column("ta"), part.column("tb"), idf) >= LEAST_SIMILARITY
                yield part.select(["a", "b"]).filter(pa.array(close))

        left, right = (self.texts.select(F.col("key").alias(k), F.col("text").alias(f"t{k}")) for k in "ab")
        return pairs.join(left, "a").join(right, "b").select("a", "b", "ta", "tb").mapInArrow(compare, "a long, b long")


    def linked_in_blocks(self, members: DataFrame) -> DataFrame:
        """Links (a, b) that join all similar texts which share a bucket of ``members`` (bucket, key)."""
        idf = self.idf

        def link(block: pa.Table) -> pa.Table:
            near = all_similar(block.column("text").combine_chunks(), idf)
            np.fill_diagonal(near, True)
            label, old = np.arange(len(near)), None
            while old is None or (label != old).any():
                old, label = label, np.where(near, label, len(near)).min(axis=1)
            linked = np.flatnonzero(label != np.arange(len(near)))
            key = block.column("key").to_numpy()
            return pa.table({"a": key[label[linked]], "b": key[linked]})

        sized = members.select("bucket", "key").join(self.texts.select("key", F.octet_length("text").alias("bytes")), "key")
        blocks = sized.groupBy("bucket").agg(F.ceil(F.sum(F.coalesce("bytes", F.lit(0)) + TEXT_BYTES) / BLOCK_BYTES).alias("blocks"))
        own = F.pmod(F.xxhash64("key", F.lit("block")), "blocks")
        placed = (members.select("bucket", "key").join(blocks, "bucket")
                  .select("bucket", "key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
                  .select("bucket", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
        return (placed.join(self.texts, "key").groupBy("bucket", "i", "j").applyInArrow(link, "a long, b long").distinct())


def _agreement(a: str, b: str) -> F.Column:
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)
    return F.size(same) / (BANDS * ROWS)


def possibly_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` (key, ...) without nearly all of those whose key is not in ``keys``, found before any row is moved.

    The keys set bits in a table of FILTER_CHUNKS * CHUNK_BITS bits, whatever
    their number, which every task gets.  No row of a known key is lost; the more
    keys, the more others stay.
    """
    slot = F.pmod(F.col("key"), F.lit(FILTER_CHUNKS * CHUNK_BITS))
    chunk, bit = F.floor(slot / CHUNK_BITS).alias("chunk"), slot % CHUNK_BITS
    bits = keys.select(chunk, bit.alias("bit")).groupBy("chunk").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.withColumn("chunk", chunk).join(F.broadcast(bits), "chunk").where(is_set).select(*rows.columns)


def group_texts(texts: DataFrame) -> DataFrame:
    """(key, component) of every text of ``texts`` (key, text) that is similar to another; equal keys are equal texts.

    Texts that agree in a band share a bucket.  While many pairs of a bucket lie
    in different groups, all its texts are compared with a central one, another one
    each time, which joins large groups without comparing all their pairs.
    Once few pairs are left, or that no longer helps, the texts outside a bucket's
    largest group are compared with all others: by pairs in small buckets, by
    blocks in large ones.  So every pair is compared or already in one group.
    """
    idf = inverse_frequencies(texts)
    signs = keep(sign_texts(texts, idf).dropDuplicates(["key"]), "text_samples")
    members = signs.select("key", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = members.join(shared, "bucket")
    # The least changed text of a group of copies has most company in its buckets.
    involved = keep(buckets.groupBy("key").agg(F.sum("n").alias("company"), F.collect_list("bucket").alias("buckets")), "text_buckets")
    buckets = involved.select("key", "company", F.explode("buckets").alias("bucket"))
    some = keep(possibly_among(texts, involved).dropDuplicates(["key"]).join(involved, "key", "left_semi"), "similar_texts")
    compared = Candidates(signs, some, idf)
    few = PAIRS_PER_TEXT * some.count()

    links = texts.sparkSession.createDataFrame([], "a long, b long")
    groups, turn, before = links.toDF("key", "component"), 0, float("inf")
    while True:
        mixed = _mixed_buckets(buckets, groups, turn)
        pairs = mixed.agg(F.sum(F.when(F.col("component") != F.col("largest"), F.col("n")))).first()[0] or 0
        if pairs <= few or pairs > LEAST_PROGRESS * before:
            break
        stars = mixed.where("component <> pivot.component").select(F.col("pivot.key").alias("a"), F.col("key").alias("b"))
        new = keep(compared.verified(compared.likely(stars.distinct())), "text_links")
        links, turn, before = links.union(new), turn + 1, pairs
        groups = components(links, "text_groups").withColumnRenamed("node", "key")

    blocks = keep(compared.linked_in_blocks(mixed.where(F.col("n") > SMALL_BUCKET)), "text_links")
    left = mixed.where(F.col("n") <= SMALL_BUCKET).select("bucket", "key", "component", "largest").join(signs.select("key", "samples"), "key")
    left = keep(left, "mixed_buckets")
    a, b = (left.select("bucket", *(F.col(c).alias(f"{c}_{k}") for c in ("key", "component", "largest", "samples"))) for k in "ab")
    a, in_largest = a.where("component_a <> largest_a"), F.col("component_b") == F.col("largest_b")
    rest = (a.join(b, (a["bucket"] == b["bucket"]) & (in_largest | (F.col("key_a") < F.col("key_b")))
                   & (F.col("component_a") != F.col("component_b")) & (_agreement("samples_a", "samples_b") >= LEAST_AGREEMENT))
            .select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct())
    more = keep(compared.verified(rest).union(blocks), "text_links")
    if more.isEmpty():
        return groups
    return components(links.union(more), "text_groups").withColumnRenamed("node", "key")


def _mixed_buckets(buckets: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """The texts of the buckets that hold several groups.

    Rows (bucket, key, component, n, largest, pivot): n texts in the bucket, its
    largest group, and the text with most company.  After the first turn, only a
    share of the texts can be the pivot, another share each time.
    """
    placed = buckets.join(groups, "key", "left").select("bucket", "key", "company", F.coalesce("component", "key").alias("component"))
    chosen = (F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(turn + 1)) == 0).alias("chosen")
    pivot = F.max(F.struct(chosen, "company", "key", "component")).alias("pivot")
    several = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), pivot)
               .groupBy("bucket").agg(F.sum("n").alias("n"), F.count("*").alias("groups"), F.max("pivot").alias("pivot"),
                                      F.max(F.struct("n", "component"))["component"].alias("largest"))
               .where("groups > 1").drop("groups"))
    return keep(placed.drop("company").join(several, "bucket"), "mixed_buckets")


def text_key() -> F.Column:
    """Equal for equal texts; a null text counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def label_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` (row, doc_id, key) with group_id, the group's smallest doc_id, and kept, true for that row alone."""
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    texts = rows.groupBy("key").agg(best.alias("own")).join(groups, "key", "left")
    texts = texts.withColumn("component", F.coalesce("component", "key"))
    leaders = texts.groupBy("component").agg(F.min("own").alias("leader"))
    led = texts.join(leaders, "component").select("key", "leader")
    return rows.join(led, "key").select("row", "doc_id", F.col("leader.doc_id").alias("group_id"),
                                        (F.col("row") == F.col("leader.row")).alias("kept"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row of each group of equal or similar texts: that of the smallest doc_id."""
    numbered = keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "documents")
    texts = numbered.select("row", "doc.doc_id", "doc.text").withColumn("key", text_key())
    spare = label_groups(texts.select("row", "doc_id", "key"), group_texts(texts.select("key", "text"))).where("NOT kept")
    return numbered.join(spare.select("row"), "row", "left_anti").select("doc.*")


def run_weighted_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal or similar texts among all documents.

    Returns doc_id, group_id (the smallest doc_id of the group) and kept, true
    for one document of each group.  A null text counts as empty, and texts
    without words group only with equal ones.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("key", text_key())
    rows = keep(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "key"), "document_keys")
    return label_groups(rows, group_texts(docs.select("key", "text"))).drop("row")
