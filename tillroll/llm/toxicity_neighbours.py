"""Toxicity of a text from its nearest labelled examples.

Texts are compared by the TF-IDF cosine of telltale terms: words and word
beginnings that labelled toxic texts have far more often than others.  A text
without any is compared by all its words with the examples that have none
either, so a copy of a toxic text is found however rare its insults are.

In both cases the examples lie in an inverted index cut into blocks, each with
the largest weight of every term.  A search visits blocks in order of the score
they could reach and stops when none can improve its result, so results are
exact.  Terms are weighted by the number of all documents that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import held_out, keep
from tillroll.llm.text_batches import LOWER, ByteHashes, signed, slices, utf8, words
from tillroll.sources.tables import read_table

# Learning uses at most this many examples of each label, chosen by the hash of their id.
EXAMPLES_PER_LABEL = 4000
BEGINNINGS = (4, 5, 6)  # bytes of a word's beginning that count as terms, beside the whole word
MOST_TERMS = 1024
# A term is telltale when toxic examples have it this many times as often, beyond chance.
LEAST_LIFT = 3.0
LEAST_CHI_SQUARE = 30.0
NEIGHBOURS = 25
BLOCK = 64
# Texts compared by all their words are neighbours from this cosine.
LEAST_COSINE = 0.8

_LETTERS = np.zeros(256, bool)
_LETTERS[0x61:0x7B] = _LETTERS[0x80:] = True


def terms(texts: pa.Array, beginnings: tuple[int, ...] = BEGINNINGS) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term hash) of every word and word beginning; words are runs of letters, lower-cased."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    found = words(data, bounds, _LETTERS)
    hashes = ByteHashes.of(data)
    text, term = [found.text], [found.hash]
    for size in beginnings:
        longer = found.end - found.start > size
        text.append(found.text[longer])
        term.append(hashes.ranges(found.start[longer], found.start[longer] + size))
    return np.concatenate(text), signed(np.concatenate(term))


def places(term: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Where each term stands in ``chosen`` (sorted hashes); -1 if nowhere."""
    if not len(chosen):
        return np.full(len(term), -1)
    place = np.minimum(np.searchsorted(chosen, term), len(chosen) - 1)
    return np.where(chosen[place] == term, place, -1)


def term_counts(texts: pa.Array, chosen: np.ndarray | None = None,
                beginnings: tuple[int, ...] = BEGINNINGS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term, count); with ``chosen`` (sorted hashes) only those, as their places."""
    text, term = terms(texts, beginnings)
    if chosen is not None:
        place = places(term, chosen)
        text, term = text[place >= 0], place[place >= 0]
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))[:len(term)])
    return text[new], term[new], np.diff(np.append(new, len(term)))


def inverse_frequency(texts: int, having: np.ndarray | int) -> np.ndarray:
    """Weight of a term that ``having`` of ``texts`` texts have."""
    return np.log((1 + texts) / (1 + having)) + 1


@dataclass
class WordIndex:
    """Examples by all their words, in blocks of BLOCK examples."""

    words: np.ndarray  # sorted hashes
    idf: np.ndarray
    unseen_idf: float  # of a word that no example has: it weighs like one that a single document has
    labels: np.ndarray
    ids: np.ndarray
    tops: np.ndarray  # words x blocks: the largest weight in each block, in 255ths, rounded up
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # word, example within the block, weight

    @classmethod
    def of(cls, found: pd.DataFrame, words: np.ndarray, idf: np.ndarray, unseen_idf: float) -> "WordIndex":
        """``found`` has doc_id, toxic, term and n, the number of times that the example has the word."""
        examples = found[["doc_id", "toxic"]].drop_duplicates().sort_values("doc_id")
        example = np.searchsorted(examples["doc_id"], found["doc_id"])
        word = np.searchsorted(words, found["term"])
        weight = (1 + np.log(found["n"].to_numpy(float))) * idf[word]
        weight /= np.sqrt(np.bincount(example, weight**2))[example]
        order = np.argsort(example, kind="stable")
        example, word, weight = example[order], word[order], weight[order]
        tops = np.zeros((len(words), -(-len(examples) // BLOCK)), np.uint8)
        np.maximum.at(tops, (word, example // BLOCK), np.ceil(np.minimum(weight, 1) * 255).astype(np.uint8))
        cuts = np.searchsorted(example, np.arange(0, len(examples) + BLOCK, BLOCK))
        word, example, weight = word.astype(np.int32), (example % BLOCK).astype(np.uint8), weight.astype(np.float32)
        blocks = [(word[a:b], example[a:b], weight[a:b]) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
        return cls(words, idf, unseen_idf, examples["toxic"].to_numpy(int), examples["doc_id"].to_numpy(np.int64), tops, blocks)

    def near(self, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with a cosine of LEAST_COSINE or more to a text of these words, nearest first, and the cosines."""
        place = places(word, self.words)
        known = place >= 0
        query = (1 + np.log(count)) * np.where(known, self.idf[place] if len(self.idf) else 0, self.unseen_idf)
        query /= np.linalg.norm(query)
        place, query = place[known], query[known]
        best, score = [np.zeros(0, int)], [np.zeros(0)]
        if query @ query >= LEAST_COSINE**2:
            reach = query @ self.tops[place] / 255
            weights = np.zeros(len(self.words))
            weights[place] = query
            for block in np.flatnonzero(reach >= LEAST_COSINE - 1e-6):
                own, example, weight = self.blocks[block]
                cosine = np.bincount(example, weights[own] * weight)
                close = np.flatnonzero(cosine >= LEAST_COSINE)
                best.append(close + block * BLOCK)
                score.append(np.minimum(cosine[close], 1))
        best, score = np.concatenate(best), np.concatenate(score)
        order = np.lexsort((best, -score))
        return best[order], score[order]


@dataclass
class ExampleIndex:
    """Labelled examples by telltale term, in blocks of BLOCK examples."""

    terms: np.ndarray  # sorted hashes
    idf: np.ndarray
    labels: np.ndarray  # of the examples in the index
    ids: np.ndarray
    weights: np.ndarray  # terms x examples, each example of length 1
    tops: np.ndarray  # terms x blocks: the largest weight in each block
    toxic_share: float  # of all labelled texts
    plain_score: float  # share of toxic texts among those without a telltale term
    plain: WordIndex  # the examples without a telltale term
    seen: dict = field(default_factory=dict)

    def nearest(self, term: np.ndarray, count: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above 0 with a text of these term counts, and the cosines."""
        query = (1 + np.log(count)) * self.idf[term]
        query /= np.linalg.norm(query)
        reach = query @ self.tops[term]
        best, score = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-reach, kind="stable"):
            if reach[block] <= (score[k - 1] if len(score) >= k else 0):
                break
            own = slice(block * BLOCK, (block + 1) * BLOCK)
            score = np.append(score, query @ self.weights[term, own])
            best = np.append(best, np.arange(len(self.labels))[own])
            order = np.lexsort((best, -score))[:k]
            best, score = best[order], score[order]
        return best[score > 0], score[score > 0]

    def vote(self, term: np.ndarray, count: np.ndarray) -> tuple[float, list[int]]:
        """Toxicity (0 to 1) by the neighbours' labels, weighted by cosine, and the nearest examples' ids.

        The labels were learned from equal numbers, so votes are scaled back to
        their true shares; one vote of the plain score steadies small sums.
        """
        key = (term.tobytes(), count.tobytes())
        if key not in self.seen:
            if len(self.seen) > 100_000:
                self.seen.clear()
            best, cosine = self.nearest(term, count)
            self.seen[key] = self._share(cosine, self.labels[best] == 1), self.ids[best[:3]].tolist()
        return self.seen[key]

    def plain_vote(self, word: np.ndarray, count: np.ndarray) -> tuple[float, list[int]]:
        """As ``vote``, for a text without telltale terms; votes are weighted by the inverse distance, so copies decide."""
        best, cosine = self.plain.near(word, count)
        return self._share(1 / (1.01 - cosine), self.plain.labels[best] == 1), self.plain.ids[best[:3]].tolist()

    def _share(self, votes: np.ndarray, toxic: np.ndarray) -> float:
        yes = votes[toxic].sum() * self.toxic_share
        no = votes[~toxic].sum() * (1 - self.toxic_share)
        few = self.toxic_share
        return (yes + few * self.plain_score) / (yes + no + few) if few else 0.0


def texts_having(docs: DataFrame, chosen: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of ``docs``, and for each of the ``chosen`` terms (sorted hashes) how many of them have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, having = 0, np.zeros(len(chosen), np.int64)
        for part in slices(batches):
            total += part.num_rows
            having += np.bincount(term_counts(part.column("text"), chosen)[1], minlength=len(chosen))
        place = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, place)), pa.array(np.append(total, having[place]))], ["place", "n"])

    counts = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    having = np.zeros(len(chosen) + 1, np.int64)
    having[counts["place"]] = counts["n"]
    return int(having[-1]), having[:-1]


def learn_examples(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> ExampleIndex:
    """An index over labelled texts; ``labels`` has doc_id and toxic, and a text labelled twice counts as toxic if once.

    Shares of labels and document frequencies come from all rows.  Terms and
    examples come from at most ``per_label`` texts of each label, so the number
    of examples has a fixed bound.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    sample = known.where("toxic = 1").orderBy(*order).limit(per_label).union(
        known.where("toxic = 0").orderBy(*order).limit(per_label))
    texts = keep(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity_examples")
    share = totals.get(1, 0) / max(1, sum(totals.values()))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, term, _ = term_counts(part.column("text"))
            toxic = part.column("toxic").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([term, toxic.astype(np.int64)], ["term", "toxic"])

    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    pos, neg = sizes.get(1, 0), sizes.get(0, 0)
    counts = texts.mapInArrow(distinct, "term long, toxic long").groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    expected = (F.col("a") + F.col("b")) * pos / max(1, pos + neg)
    spread = expected * neg / max(1, pos + neg)
    chosen = (counts.withColumn("chi", F.pow(F.col("a") - expected, 2) / F.greatest(spread, F.lit(1e-9)))
              .where((F.col("a") * max(neg, 1) > LEAST_LIFT * F.col("b") * max(pos, 1)) & (F.col("chi") >= LEAST_CHI_SQUARE))
              .orderBy(F.desc("chi"), "term").limit(MOST_TERMS).toArrow().to_pandas().sort_values("term"))
    term_hashes = chosen["term"].to_numpy(np.int64)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, place, count = term_counts(part.column("text"), term_hashes)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), part.column("toxic").take(pa.array(text)),
                                              place, count], ["doc_id", "toxic", "place", "n"])

    found = texts.mapInArrow(vectors, "doc_id long, toxic int, place long, n long").groupBy("doc_id", "toxic", "place").agg(
        F.sum("n").alias("n")).toArrow().to_pandas()

    def plain_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            telling = np.unique(term_counts(part.column("text"), term_hashes)[0])
            part = part.take(pa.array(np.setdiff1d(np.arange(part.num_rows), telling)))
            text, term, count = term_counts(part.column("text"), beginnings=())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), part.column("toxic").take(pa.array(text)),
                                              term, count], ["doc_id", "toxic", "term", "n"])

    plain = texts.dropDuplicates(["doc_id"]).mapInArrow(plain_words, "doc_id long, toxic int, term long, n long").toArrow().to_pandas()
    word_hashes = np.unique(plain["term"].to_numpy(np.int64))
    every = np.union1d(term_hashes, word_hashes)
    total, having = texts_having(docs, every)
    idf = inverse_frequency(total, having)
    words_only = WordIndex.of(plain, word_hashes, idf[np.searchsorted(every, word_hashes)], float(inverse_frequency(total, 1)))
    return _index(found, term_hashes, idf[np.searchsorted(every, term_hashes)], share, pos, neg, words_only)


def _index(found, term_hashes: np.ndarray, idf: np.ndarray, share: float, pos: int, neg: int, words_only: WordIndex) -> ExampleIndex:
    examples = found[["doc_id", "toxic"]].drop_duplicates().sort_values("doc_id").reset_index(drop=True)
    weights = np.zeros((len(term_hashes), len(examples)), np.float32)
    column = np.searchsorted(examples["doc_id"], found["doc_id"])
    place = found["place"].to_numpy(int)
    weights[place, column] = (1 + np.log(found["n"])) * idf[place]
    weights /= np.maximum(np.linalg.norm(weights, axis=0), 1e-12)
    # Examples with the same leading term share blocks, which keeps the other terms' block maxima low.
    order = np.argsort(weights.argmax(axis=0), kind="stable") if len(term_hashes) else np.zeros(0, int)
    weights, examples = weights[:, order], examples.iloc[order]
    starts = np.arange(0, len(examples), BLOCK)
    tops = np.maximum.reduceat(weights, starts, axis=1) if len(starts) else np.zeros((len(term_hashes), 0))
    plain = [(n - (examples["toxic"] == label).sum()) / max(1, n) for label, n in ((1, pos), (0, neg))]
    yes, no = plain[0] * share, plain[1] * (1 - share)
    return ExampleIndex(term_hashes, idf, examples["toxic"].to_numpy(int), examples["doc_id"].to_numpy(np.int64), weights,
                        tops, share, float(yes / (yes + no)) if yes + no else share, words_only)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) place of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return zip(starts, np.append(starts[1:], len(values)))


def score_toxicity(docs: DataFrame, index: ExampleIndex, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of ``docs`` with score (0 to 1) and evidence, the ids of up to three nearest examples.

    A text that has neither a telltale term nor a near example, like an empty or
    null one, gets the share of toxic texts among those without telltale terms.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            texts = part.column("_text")
            scores, evidence = np.full(part.num_rows, index.plain_score), [[]] * part.num_rows
            text, term, count = term_counts(texts, index.terms)
            for a, b in _runs(text):
                scores[text[a]], evidence[text[a]] = index.vote(term[a:b], count[a:b])
            rest = np.setdiff1d(np.arange(part.num_rows), text)
            text, word, count = term_counts(texts.take(pa.array(rest)), beginnings=())
            for a, b in _runs(text):
                scores[rest[text[a]]], evidence[rest[text[a]]] = index.plain_vote(word[a:b], count[a:b])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                                             [*keys, "score", "evidence"])

    rows = docs.select(*keys, F.col("text").alias("_text"))
    schema = rows.drop("_text").withColumns({"score": F.lit(0.0), "evidence": F.array(F.lit(0).cast("long"))}).schema
    return rows.mapInArrow(score, schema)


def run_toxicity_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out (not learned from), score, predicted (1 from a
    score of 0.5) and evidence.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    labels = read_table(spark, data_dir, "labels").where(~held_out(5, 0))
    scored = score_toxicity(docs, learn_examples(docs, labels), ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
