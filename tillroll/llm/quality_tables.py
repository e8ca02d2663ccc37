"""Quality of a text from lookup tables over its measures, learned as a generalised additive model.

A text is described by a few measures such as word length, shares of capitals
and symbols, and repetition.  Each measure is cut into bins, and boosted shallow
trees, one measure after the other in turns, add up to one table per measure.
Tables over pairs of measures then learn what single ones leave over.  The score
of a text is the sum of its entries, so each measure's part in it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import held_out
from tillroll.llm.text_batches import LOWER, NOT_SPACE, Words, slices, utf8, words
from tillroll.sources.tables import read_table

# Learning uses at most this many labelled texts, chosen by the hash of their id.
EXAMPLES = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 400
PATIENCE = 30  # rounds without progress on the examples kept for checking
RATE = 0.1
SMOOTHING = 5.0  # weight of "no change" in every leaf, in examples
KEEP_SCORE = 0.3

MEASURES = ("words", "word_length", "longest_word", "short_words", "capitals", "capital_words", "digits", "non_ascii", "stops",
            "marks", "symbols", "symbol_words", "words_per_stop", "distinct_words", "commonest_word", "line_length", "distinct_lines")


def _bytes(*values: int | range) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for value in values:
        chosen[value if isinstance(value, int) else slice(value.start, value.stop)] = True
    return chosen


_CAPITAL = _bytes(range(0x41, 0x5B))
_SMALL = _bytes(range(0x61, 0x7B))
_DIGIT = _bytes(range(0x30, 0x3A))
_HIGH = _bytes(range(0x80, 0x100))
_STOP = _bytes(*b".!?")
_MARK = _bytes(*b"!?,;:'\"()-")
_SYMBOL = _bytes(*b"#$%&*+/<=>@[\\]^_`{|}~")
_NOT_BREAK = ~_bytes(0x0A, 0x0D)


def _repetition(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the share of distinct words and that of the commonest one; 1 without words."""
    order = np.lexsort((found.hash, found.text))
    text, value = found.text[order], found.hash[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[:len(text)])
    total = np.maximum(np.diff(found.first), 1)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text[new], np.diff(np.append(new, len(text))))
    distinct = np.bincount(text[new], minlength=n)
    none = np.diff(found.first) == 0
    return np.where(none, 1.0, distinct / total), np.where(none, 1.0, most / total)


def measure(texts: pa.Array) -> np.ndarray:
    """The MEASURES of each text, one row per text; a null text is an empty one."""
    data, bounds = utf8(texts)
    n = len(bounds) - 1
    found, lines = words(LOWER[data], bounds, NOT_SPACE), words(data, bounds, _NOT_BREAK)

    def count(chosen: np.ndarray) -> np.ndarray:
        """How many bytes up to each place are in ``chosen``."""
        return np.concatenate([[0], np.cumsum(chosen[data])])

    def per_text(totals: np.ndarray) -> np.ndarray:
        return totals[bounds[1:]] - totals[bounds[:-1]]

    def words_with(totals: np.ndarray, least: int) -> np.ndarray:
        return np.bincount(found.text[totals[found.end] - totals[found.start] >= least], minlength=n)

    capitals, symbols, small = count(_CAPITAL), count(_SYMBOL), count(_SMALL)
    n_words, n_lines = np.diff(found.first), np.diff(lines.first)
    length = found.end - found.start
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, found.text, length)
    size, all_words = np.maximum(np.diff(bounds), 1), np.maximum(n_words, 1)
    letters = np.maximum(per_text(capitals) + per_text(small), 1)
    stops = per_text(count(_STOP))
    shouted = np.bincount(found.text[(capitals[found.end] - capitals[found.start] >= 2) & (small[found.end] == small[found.start])], minlength=n)
    distinct, commonest = _repetition(found, n)
    return np.column_stack([
        n_words, np.bincount(found.text, weights=length, minlength=n) / all_words, longest,
        np.bincount(found.text[length == 1], minlength=n) / all_words, per_text(capitals) / letters, shouted / all_words,
        per_text(count(_DIGIT)) / size, per_text(count(_HIGH)) / size, stops / all_words, per_text(count(_MARK)) / all_words,
        per_text(symbols) / size, words_with(symbols, 1) / all_words, n_words / (stops + 1), distinct, commonest,
        size / np.maximum(n_lines, 1), _repetition(lines, n)[0]]).astype(float)


def _best_cut(g: np.ndarray, h: np.ndarray) -> int:
    """Where to cut bins in two so that both parts fit best; 0 if no cut helps."""
    def fit(gs, hs):
        return gs * gs / (hs + SMOOTHING)

    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0
    gain = fit(left_g, left_h) + fit(g.sum() - left_g, h.sum() - left_h) - fit(g.sum(), h.sum())
    best = int(gain.argmax())
    return best + 1 if gain[best] > 1e-9 else 0


def _line_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The steps of a shallow tree over one measure's bins, from their summed gradients and weights."""
    cut = _best_cut(g, h) if depth else 0
    if not cut:
        return np.full(len(g), g.sum() / (h.sum() + SMOOTHING))
    return np.concatenate([_line_tree(g[:cut], h[:cut], depth - 1), _line_tree(g[cut:], h[cut:], depth - 1)])


def _grid_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The steps of the best tree that cuts each of two measures once, and how much it fits."""
    def quarters(a: np.ndarray) -> np.ndarray:
        low = a.cumsum(0).cumsum(1)
        top, side = low[:, -1:], low[-1:, :]
        return np.stack([low, top - low, side - low, low[-1, -1] - top - side + low])[:, :-1, :-1]

    gs, hs = quarters(g), quarters(h)
    fit = (gs * gs / (hs + SMOOTHING)).sum(0)
    a, b = np.unravel_index(fit.argmax(), fit.shape)
    step = gs[:, a, b] / (hs[:, a, b] + SMOOTHING)
    low_a, low_b = np.arange(len(g))[:, None] <= a, np.arange(g.shape[1])[None, :] <= b
    return np.where(low_a, np.where(low_b, step[0], step[1]), np.where(low_b, step[2], step[3])), float(fit.max())


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _loss(total: np.ndarray, label: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(label == 1, -total, total)).mean())


@dataclass
class QualityTables:
    """Bin edges and what each bin adds to the log odds of good quality."""

    start: float
    edges: list[np.ndarray]  # per measure
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]  # per measure, coarser
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, measures: np.ndarray) -> np.ndarray:
        total = np.full(len(measures), self.start)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, measures[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_edges[k], measures[:, k], side="right") for k in (i, j))]
        return _chance(total)


def fit_tables(measures: np.ndarray, label: np.ndarray) -> QualityTables:
    """Learn from rows in random order; every fifth one only tells when to stop."""
    def edges(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0) for column in measures.T]

    start = float(np.log((label.sum() + 0.5) / ((1 - label).sum() + 0.5)))
    fine, coarse = edges(BINS), edges(PAIR_BINS)
    model = QualityTables(start, fine, [np.zeros(len(e) + 1) for e in fine], coarse, {})
    learn = np.arange(len(label)) % 5 != 0
    if not 0 < label[learn].sum() < learn.sum():
        return model
    total = np.full(len(label), start)

    def sums(cell: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = _chance(total[learn])
        return np.bincount(cell[learn], label[learn] - p, n), np.bincount(cell[learn], p * (1 - p), n)

    def boost(cells: list[np.ndarray], tables: list[np.ndarray], tree) -> None:
        """Improve the tables in turns; those of the best round stay."""
        nonlocal total
        best, best_total, kept, since = _loss(total[~learn], label[~learn]), total.copy(), [t.copy() for t in tables], 0
        for _ in range(ROUNDS):
            for cell, table in zip(cells, tables):
                g, h = sums(cell, table.size)
                step = RATE * tree(g.reshape(table.shape), h.reshape(table.shape))
                table += step
                total += step.ravel()[cell]
            loss, since = _loss(total[~learn], label[~learn]), since + 1
            if loss < best - 1e-6:
                best, best_total, kept, since = loss, total.copy(), [t.copy() for t in tables], 0
            if since > PATIENCE:
                break
        total = best_total
        for table, good in zip(tables, kept):
            table[...] = good

    boost([np.searchsorted(e, column, side="right") for e, column in zip(fine, measures.T)], model.tables, _line_tree)
    place = [np.searchsorted(e, column, side="right") for e, column in zip(coarse, measures.T)]
    found = []
    for i, j in combinations(range(len(coarse)), 2):
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        if min(shape) > 1:
            cell = place[i] * shape[1] + place[j]
            g, h = sums(cell, shape[0] * shape[1])
            found.append((_grid_tree(g.reshape(shape), h.reshape(shape))[1], (i, j), cell, np.zeros(shape)))
    found = sorted(found, key=lambda f: -f[0])[:PAIRS]
    boost([f[2] for f in found], [f[3] for f in found], lambda g, h: _grid_tree(g, h)[0])
    model.pairs = {f[1]: f[3] for f in found}
    return model


def _measured(docs: DataFrame, keys: list[str], answer, names: list[str]) -> DataFrame:
    """The ``keys`` columns of ``docs`` with columns ``names`` that ``answer`` gives for the texts' measures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, f"{len(keys)}"):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, answer(measure(part.columns[-1])))], [*keys, *names])

    # Columns are numbered on the way in, so no name of theirs can clash.
    schema = docs.select(*keys).withColumns({name: F.lit(0.0) for name in names}).schema
    return docs.select(*keys, "text").toDF(*map(str, range(len(keys) + 1))).mapInArrow(run, schema)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> QualityTables:
    """Tables from the labelled rows of ``docs`` (doc_id, text); ``labels`` has doc_id and quality (0 or 1).

    A text labelled twice counts as bad if it is once.  At most ``most``
    labelled texts are used, chosen by the hash of their id.  Without labels of
    both kinds every text gets the share of good labels.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("order", F.xxhash64("doc_id"))
    found = _measured(texts, ["order", "_label"], lambda m: list(m.T), list(MEASURES)).toPandas()
    found = found.sort_values(["order", *MEASURES])
    return fit_tables(found[list(MEASURES)].to_numpy(float), found["_label"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityTables, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of ``docs`` with score, the chance of good quality (0 to 1)."""
    return _measured(docs, keys, lambda m: [model.score(m)], ["score"])


def run_quality_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out (not learned from), score and predicted (1 from a
    score of 0.3).  Null and empty texts are scored as texts without words;
    repeated rows get equal scores; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    labels = read_table(spark, data_dir, "labels").where(~held_out(5, 0))
    scored = score_quality(docs, learn_quality(docs, labels), ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
