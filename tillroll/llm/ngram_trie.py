"""Log probability of whole texts under a word-pair model of the corpus.

The model is a trie: words, and under each word the words that follow it.  It
is cut into parts by the hash of its n-grams, so it grows with the corpus and no
machine holds it whole.  Each part keeps its levels as monotone sequences in
Elias-Fano code: the contexts, where each context's successors begin, and the
successors relative to their context.  Probabilities are quantised to one byte.

Documents are read once, in blocks.  A block sends every distinct n-gram once
to the part that owns it, with its count in training texts, and gets the
model's value back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import held_out, keep
from tillroll.llm.text_batches import LOWER, NOT_SPACE, mix, slices, utf8, words
from tillroll.sources.tables import read_table

BLOCK_TOKENS = 1 << 20
PART_TOKENS = 1 << 21
# Share of a word pair's own frequency in the smoothed probability; the rest is the word's.
PAIR_SHARE = 0.4
# Steps of the quantised logarithm (base 10) of a frequency.
STEPS = 20
START, END = (np.uint64(x) for x in (1, 2))  # stand for words before the first and after the last

_BLOCK = "block long, doc_ids array<long>, held_out array<boolean>, counts array<int>, words binary, codes binary"
_GRAMS = "part int, block long, size int, grams binary, counts binary"
_VALUES = "part int, block long, size int, found binary, types long, singles long, doubles long, tokens long"
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
           "score double")


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


@dataclass
class MonotoneSequence:
    """Rising integers in Elias-Fano code: low bits packed, high bits as gaps in a bit string."""

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "MonotoneSequence":
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        wide = np.frombuffer(values.astype(">u8").tobytes(), np.uint8).reshape(-1, 8)
        low = np.packbits(np.unpackbits(wide, axis=1)[:, 64 - bits:])
        marks = np.zeros((top >> bits) + len(values) + 1, bool)
        marks[(values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))] = True
        return cls(len(values), bits, low, np.packbits(marks))

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high))[:self.size] - np.arange(self.size)
        low = np.zeros((self.size, 64), np.uint8)
        low[:, 64 - self.low_bits:] = np.unpackbits(self.low)[:self.size * self.low_bits].reshape(self.size, self.low_bits)
        return high.astype(np.uint64) << np.uint64(self.low_bits) | np.packbits(low, axis=1).view(">u8").ravel().astype(np.uint64)


@dataclass
class PairTrie:
    """Contexts and their successors (32-bit word hashes) with a quantised frequency for each pair."""

    contexts: MonotoneSequence
    pointers: MonotoneSequence
    successors: MonotoneSequence
    frequencies: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> "PairTrie":
        """From sorted distinct pairs, context in the upper half, and their counts."""
        context, successor = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.append(True, context[1:] != context[:-1])[:len(pairs)])
        rank = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(pairs))))
        return cls(MonotoneSequence.of(context[first]), MonotoneSequence.of(np.append(first, len(pairs))),
                   MonotoneSequence.of(rank << np.uint64(32) | successor), (np.log10(counts) * STEPS + 1.5).astype(np.uint8))

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The quantised frequency of each sorted pair, 0 where the model lacks it."""
        found = np.zeros(len(pairs), np.uint8)
        contexts, pointers, successors = self.contexts.decode(), self.pointers.decode(), self.successors.decode()
        if not len(contexts):
            return found
        context = pairs >> np.uint64(32)
        rank = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        # Successors are searched relative to their context, within the range its pointers give.
        place = np.searchsorted(successors, rank.astype(np.uint64) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF))
        inside = (contexts[rank] == context) & (place < pointers[rank + 1])
        place = np.minimum(place, len(successors) - 1)
        inside &= successors[place] & np.uint64(0xFFFFFFFF) == pairs & np.uint64(0xFFFFFFFF)
        found[inside] = self.frequencies[place[inside]]
        return found


def read_blocks(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (doc_id, held_out, text) as blocks of word codes; each text ends with END."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, tokens = TaskContext.get().partitionId() << 32, [], 0
        for part in slices(batches):
            data, bounds = utf8(part.column("text"))
            found = words(LOWER[data], bounds, NOT_SPACE)
            waiting.append((part.column("doc_id").to_pylist(), part.column("held_out").to_pylist(), np.diff(found.first) + 1,
                            np.insert(np.maximum(found.hash, 3), found.first[1:], END)))
            tokens += len(waiting[-1][3])
            if tokens >= BLOCK_TOKENS // 2:
                yield pack(number, waiting)
                number, waiting, tokens = number + 1, [], 0
        if waiting:
            yield pack(number, waiting)

    def pack(number: int, waiting: list[tuple]) -> pa.RecordBatch:
        ids, held, counts, hashes = zip(*waiting)
        coded = pa.array(np.concatenate(hashes)).dictionary_encode()
        values = [number, sum(ids, []), sum(held, []), np.concatenate(counts), coded.dictionary.to_numpy().tobytes(),
                  coded.indices.to_numpy().astype(np.uint32).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], _names(_BLOCK))

    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return docs.select("doc_id", "held_out", "text").mapInArrow(block, _BLOCK)


@dataclass
class BlockGrams:
    """A block's distinct words and pairs, ordered by the part of the model that owns them."""

    counts: np.ndarray
    train: np.ndarray  # of each token
    word: np.ndarray  # number of each token's word among the distinct words
    before: np.ndarray  # the same for the word before it; -1 at the start of a text
    pair: np.ndarray  # number of each token's pair among the distinct pairs
    grams: dict[int, np.ndarray]
    parts: dict[int, np.ndarray]

    @classmethod
    def of(cls, row: dict, parts: int) -> "BlockGrams":
        hashes, codes = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["codes"], np.uint32).astype(np.int64)
        counts = np.array(row["counts"])
        order, owner = _by_part(hashes, np.arange(len(hashes)), parts)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        word = place[codes]
        before = np.append(-1, word[:-1])
        before[np.cumsum(counts) - counts] = -1
        distinct, pair = np.unique((before + 1) * (len(hashes) + 1) + word, return_inverse=True)
        ordered = np.append(START, hashes[order])
        context, successor = ordered[distinct // (len(hashes) + 1)], ordered[distinct % (len(hashes) + 1) + 1]
        pairs = mix(context) & np.uint64(0xFFFFFFFF00000000) | mix(successor) >> np.uint64(32)
        pair_order, pair_owner = _by_part(pairs, np.argsort(pairs), parts)
        place = np.empty(len(pairs), np.int64)
        place[pair_order] = np.arange(len(pairs))
        return cls(counts, np.repeat(~np.array(row["held_out"]), counts), word, before, place[pair],
                   {1: hashes[order], 2: pairs[pair_order]}, {1: owner, 2: pair_owner})


def _by_part(grams: np.ndarray, order: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """``order`` rearranged so that the grams of each part are together, and the part of each."""
    owner = (mix(grams[order]) % np.uint64(parts)).astype(np.int32)
    again = np.argsort(owner, kind="stable")
    return order[again], owner[again]


def send_grams(blocks: DataFrame, parts: int) -> DataFrame:
    """One row per block, part and n-gram size: the block's distinct n-grams and their counts in training texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = BlockGrams.of(row, parts)
                rows = []
                for size, numbers in ((1, own.word), (2, own.pair)):
                    grams, owner = own.grams[size], own.parts[size]
                    counts = np.bincount(numbers[own.train], minlength=len(grams)).astype(np.uint32)
                    cuts = np.searchsorted(owner, np.arange(parts + 1))
                    rows += [(p, row["block"], size, grams[a:b].tobytes(), counts[a:b].tobytes())
                             for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], _names(_GRAMS))

    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return blocks.mapInArrow(send, _GRAMS)


def answer_grams(table: pa.Table) -> pa.Table:
    """Build one part's levels for one n-gram size from all blocks' counts, and look every block's n-grams up.

    Words get their exact counts, pairs their quantised frequencies.  The first
    row carries the part's totals: distinct words, words seen once and twice, and tokens.
    """
    grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    new = np.flatnonzero(np.append(True, every[order][1:] != every[order][:-1]))
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
    totals = np.add.reduceat(counts[order].astype(np.int64), new)
    known = totals > 0
    distinct, totals = every[order][new][known], totals[known]
    sums = [0, 0, 0, 0]
    if table["size"][0].as_py() == 1:
        found = np.zeros(len(every), np.int64)
        number = np.cumsum(known) - 1
        spread = np.repeat(np.where(known, number, -1), np.diff(np.append(new, len(every))))
        found[order] = np.append(totals, 0)[spread]
        answers = np.split(found, np.cumsum([len(g) for g in grams])[:-1])
        sums = [len(totals), int((totals == 1).sum()), int((totals == 2).sum()), int(totals.sum())]
    else:
        trie = PairTrie.of(distinct, totals)
        flat = np.empty(len(every), np.uint8)
        flat[order] = trie.look_up(every[order])
        answers = np.split(flat, np.cumsum([len(g) for g in grams])[:-1])
    first = [[s] + [0] * (len(grams) - 1) for s in sums]
    return pa.table([table["part"], table["block"], table["size"], pa.array([a.tobytes() for a in answers], pa.binary()),
                     *(pa.array(f, pa.int64()) for f in first)], names=_names(_VALUES))


def unseen_words(singles: int, doubles: int, tokens: int) -> tuple[float, float]:
    """The probability of meeting any word never seen, and the estimated number of words that share it.

    The number is Chao's estimate from the words seen once and twice, but at
    least so high that no unseen word is likelier than a word seen once.
    """
    first = max(singles, 1)
    estimate = singles * (singles - 1) / (2 * (doubles + 1))
    return first / (tokens + 1), max(estimate, first * tokens / max(tokens + 1 - first, 1), 1.0)


def _score_block(row: dict, answers: pa.Table, parts: int, types: int, singles: int, doubles: int, tokens: int) -> pa.Table:
    own = BlockGrams.of(row, parts)
    answers = answers.sort_by("part")
    values = {size: np.frombuffer(b"".join(b for s, b in zip(answers["size"].to_pylist(), answers["found"].to_pylist())
                                           if s == size), kind) for size, kind in ((1, np.int64), (2, np.uint8))}
    count = values[1][own.word].astype(float)
    starts = np.cumsum(own.counts) - own.counts
    unseen, number = unseen_words(singles, doubles, tokens)
    single = np.where(count > 0, (1 - unseen) * count / max(tokens, 1), unseen / number)
    quantised = values[2][own.pair]
    together = np.where(quantised > 0, 10 ** ((quantised.astype(float) - 1) / STEPS), 0)
    ahead = np.where(own.before < 0, 0, values[1][own.before]).astype(float)
    share = np.where(ahead > 0, PAIR_SHARE, 0)
    probability = share * np.minimum(together / np.maximum(ahead, 1), 1) + (1 - share) * single
    base = np.log10((count + 1) / (tokens + types + 1))
    held = pa.array(row["held_out"], pa.bool_())
    return pa.table([pa.array(row["doc_ids"], pa.int64()), held, own.counts.astype(np.int64),
                     np.add.reduceat((count > 0).astype(np.int64), starts), np.full(len(starts), tokens),
                     np.add.reduceat(base, starts), np.add.reduceat(np.log10(probability), starts)], names=_names(_SCORES))


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` (doc_id, held_out, text) by a model of those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    (single words, add-one) and score (word pairs), both log10.
    """
    blocks = keep(read_blocks(docs), "word_blocks")
    tokens = blocks.agg(F.sum(F.octet_length("codes"))).first()[0] or 0
    parts = tokens // 4 // PART_TOKENS + 1
    answers = keep(send_grams(blocks, parts).groupBy("part", "size").applyInArrow(answer_grams, _VALUES), "model_values")
    sums = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "singles", "doubles", "tokens"))).first()

    def score(block: pa.Table, values: pa.Table) -> pa.Table:
        return _score_block(block.to_pylist()[0], values, parts, *sums)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, _SCORES)


def run_ngram_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them; a null text is empty."""
    return score_texts(read_table(spark, data_dir, "documents").withColumn("held_out", held_out(7, 2)))
