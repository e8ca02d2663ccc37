"""Token ids of documents, stored as small grammars.

A block of documents becomes one long run of token ids.  Frequent neighbouring
pairs are replaced by new symbols, again and again (Re-Pair), which leaves a
short sequence and a list of rules.  Each symbol's expansion length is stored,
so a single document can be found and decoded without its neighbours.

The file format is a Parquet table with one row per block: shard and block
number, the documents' ids and token counts, and the grammar's arrays.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_batches import LOWER, NOT_SPACE, ByteHashes, slices, utf8
from tillroll.session import run_folder
from tillroll.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_BYTES = 2 << 20
# A pair becomes a rule while it occurs this often; each pass adds up to so many rules.
LEAST_COUNT = 16
RULES_PER_PASS = 2048
PASSES = 8
SYMBOLS = 1 << 16
# Encoded words that a worker remembers between blocks and tasks.
REMEMBERED_WORDS = 900_000
# New words are encoded in lines of so many, with this word between them.
LINE_WORDS = 64
BETWEEN = "~"

BLOCK_FORMAT = ("shard int, block int, doc_ids array<bigint>, doc_tokens array<int>, n_tokens bigint, first_rule int, "
                "passes array<int>, rules binary, lengths binary, sequence binary")


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> "WordEncoder":
    """The worker's encoder, with the words it remembers from earlier tasks."""
    return WordEncoder(tokenizer_file)


class WordEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    The tokenizer never joins characters across white space, nor ASCII letters,
    digits and marks with each other, so texts are cut there.  An apostrophe may
    belong to the letters after it, and any other character to its neighbours.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.first_free = self.tokenizer.get_vocab_size()
        self.known: dict[int, bytes] = {}  # by the word's hash
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ignores_case = self._ids("Ab") == self._ids("ab")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, new: dict[int, str]) -> None:
        """Encode new words (by hash) and remember them; those that hold the separator are encoded alone."""
        plain, other = ([(h, w) for h, w in new.items() if (BETWEEN in w) == alone] for alone in (False, True))
        cuts = range(0, len(plain), LINE_WORDS)
        lines = [f" {BETWEEN} ".join([w for _, w in plain[i:i + LINE_WORDS]]) for i in cuts]
        encoded = self.tokenizer.encode_batch_fast(lines + [w for _, w in other], add_special_tokens=False)
        (mark,) = self._ids(BETWEEN)
        for i, line in zip(cuts, encoded):
            ids = np.array(line.ids, np.uint32)
            raw, start = ids.tobytes(), 0
            for (word, _), end in zip(plain[i:i + LINE_WORDS], [*np.flatnonzero(ids == mark).tolist(), len(ids)]):
                self.known[word] = raw[4 * start:4 * end]
                start = end + 1
        for (word, _), found in zip(other, encoded[len(lines):]):
            self.known[word] = array("I", found.ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and the number of ids per text."""
        data, bounds = utf8(texts)
        lower = LOWER[data]
        plain = not any(s in lower.tobytes() for s in self.special)  # in special tokens, case and marks matter
        if self.ignores_case and plain:
            data = lower
        kind = _KINDS[data]
        cuts = np.zeros(len(data), bool)
        cuts[1:] = (_CUTS if plain else _SPACE_CUTS)[kind[:-1] * np.uint8(8) + kind[1:]]
        cuts[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cuts)
        solid = kind[starts] > 0
        starts, ends = starts[solid], np.append(starts[1:], len(data))[solid]
        coded = pa.array(ByteHashes.of(data).ranges(starts, ends)).dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        # The dictionary is in order of first appearance, which is where the codes reach a new height.
        places = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        raw = data.tobytes()
        self._learn({h: raw[a:b].decode() for h, a, b in zip(distinct, starts[places].tolist(), ends[places].tolist())
                     if h not in self.known})
        stored = [*map(self.known.__getitem__, distinct), array("I", [end_id]).tobytes()]
        sizes = np.fromiter(map(len, stored), np.int64, len(stored)) // 4
        flat = np.frombuffer(b"".join(stored), np.uint32)
        first = np.searchsorted(starts, bounds)
        code = np.insert(codes, first[1:], len(distinct))
        count = sizes[code]
        total = np.cumsum(count)
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[code] - total + count, count) + np.arange(total[-1])]
        return ids, np.diff(np.append(0, total[first[1:] + np.arange(len(texts))]))


# Kinds of bytes: 0 white space, 1 letters, 2 digits, 3 marks, 4 the apostrophe, 5 all others.
_KINDS = np.full(256, 5, np.uint8)
_KINDS[0x21:0x7F] = 3
_KINDS[0x30:0x3A] = 2
_KINDS[0x41:0x5B] = _KINDS[0x61:0x7B] = 1
_KINDS[0x27] = 4
_KINDS[~NOT_SPACE] = 0
# Whether a piece or a run of white space ends between two kinds, by 8 * first + second.
_SPACE_CUTS = np.zeros(64, bool)
_SPACE_CUTS[1:6] = _SPACE_CUTS[8:48:8] = True
_CUTS = _SPACE_CUTS.copy()
for _first, _second in ((1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4), (3, 1), (3, 2), (4, 2)):
    _CUTS[8 * _first + _second] = True


@dataclass
class Grammar:
    """A sequence of symbols; symbol first_rule + i stands for the pair rules[i], lengths[i] ids long."""

    first_rule: int
    passes: list[int]  # rules made by each pass; a pass only refers to earlier ones
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, sequence: np.ndarray | None = None) -> np.ndarray:
        """The token ids of the whole sequence, or of a part of it."""
        out = (self.sequence if sequence is None else sequence).astype(np.uint32)
        top = self.first_rule + len(self.rules)
        for made in reversed(self.passes):
            low = top - made
            is_rule = (out >= low) & (out < top)
            at = np.arange(len(out)) + np.cumsum(is_rule) - is_rule
            longer = np.empty(len(out) + int(is_rule.sum()), np.uint32)
            longer[at] = out
            pairs = self.rules[out[is_rule] - self.first_rule]
            longer[at[is_rule]], longer[at[is_rule] + 1] = pairs[:, 0], pairs[:, 1]
            out, top = longer, low
        return out

    def slice(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start``, decoding only the symbols that hold them."""
        sizes = np.where(self.sequence < self.first_rule, 1,
                         np.append(self.lengths, 1)[np.maximum(self.sequence.astype(np.int64) - self.first_rule, -1)])
        ends = np.cumsum(sizes)
        low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, start + count)
        return self.expand(self.sequence[low:high + 1])[start - (ends[low] - sizes[low]):][:count]


def build_grammar(ids: np.ndarray, doc_ends: np.ndarray, first_rule: int) -> Grammar:
    """Replace frequent pairs in ``ids``; no pair spans the end of a document (``doc_ends``: last positions).

    Each pass counts all pairs and takes the most frequent ones that cannot
    overlap: no symbol is the left part of one and the right part of another.
    """
    sequence, rules, passes = ids.astype(np.uint32), [], []
    lengths = np.ones(max(SYMBOLS, first_rule), np.int64)
    closed = np.zeros(len(ids), bool)
    closed[doc_ends] = True
    while len(passes) < PASSES and first_rule < SYMBOLS:
        pairs = sequence[:-1] << np.uint32(16) | sequence[1:]
        ordered = np.sort(pairs[~closed[:-1]])
        new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        counts = np.diff(np.append(new, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")][:RULES_PER_PASS]
        lefts, rights, chosen = set(), set(), []
        for pair in ordered[new[often]].tolist():
            left, right = pair >> 16, pair & 0xFFFF
            if left != right and left not in rights and right not in lefts:
                lefts.add(left)
                rights.add(right)
                chosen.append(pair)
        chosen = np.sort(np.array(chosen[:SYMBOLS - first_rule - len(rules)], np.uint32))
        if not len(chosen):
            break
        is_left, is_right = np.zeros((2, SYMBOLS), bool)
        is_left[chosen >> np.uint32(16)] = is_right[chosen & np.uint32(0xFFFF)] = True
        at = np.flatnonzero(is_left[sequence[:-1]] & is_right[sequence[1:]] & ~closed[:-1])
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        at, rule = (x[chosen[rule] == pairs[at]] for x in (at, rule))
        symbols = first_rule + len(rules) + np.arange(len(chosen))
        lengths[symbols] = lengths[chosen >> np.uint32(16)] + lengths[chosen & np.uint32(0xFFFF)]
        sequence[at], closed[at] = symbols[rule], closed[at + 1]
        kept = np.ones(len(sequence), bool)
        kept[at + 1] = False
        sequence, closed = sequence[kept], closed[kept]
        rules += np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], 1).tolist()
        passes.append(len(chosen))
    return Grammar(first_rule, passes, np.array(rules, np.uint32).reshape(-1, 2),
                   lengths[first_rule:first_rule + len(rules)].astype(np.int32), sequence)


def _stored(grammar: Grammar) -> list:
    width = np.uint16 if grammar.first_rule + len(grammar.rules) <= SYMBOLS else np.uint32
    return [grammar.first_rule, grammar.passes, grammar.rules.astype("<u4").tobytes(),
            grammar.lengths.astype("<i4").tobytes(), grammar.sequence.astype(np.dtype(width).newbyteorder("<")).tobytes()]


def read_grammar(row: dict) -> Grammar:
    """The grammar of one row of the file format."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    width = "<u2" if row["first_rule"] + len(rules) <= SYMBOLS else "<u4"
    return Grammar(row["first_rule"], row["passes"], rules, np.frombuffer(row["lengths"], "<i4"),
                   np.frombuffer(row["sequence"], width))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into grammar blocks at ``path``.

    Equal ids are ordered by text; a null id comes first, and a null text is empty.
    """
    order = ["doc_id", F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        shard = TaskContext.get().partitionId()
        for block, part in enumerate(slices(batches, limit=BLOCK_BYTES)):
            ids, counts = encoder.encode(part.column("text"))
            grammar = build_grammar(ids, np.cumsum(counts) - 1, encoder.first_free)
            values = [shard, block, part.column("doc_id").to_pylist(), counts.tolist(), len(ids), *_stored(grammar)]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _ARROW)], _NAMES)

    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, BLOCK_FORMAT).write.parquet(path))
    return docs.sparkSession.read.schema(BLOCK_FORMAT).parquet(path)


_NAMES = [f.split()[0] for f in BLOCK_FORMAT.split(", ")]
_ARROW = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int32(),
          pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]


def with_starts(blocks: DataFrame) -> DataFrame:
    """``blocks`` with start: the ids in all blocks before each one.

    Running sums go over one row per shard, then over one row per block of a shard.
    """
    before = (Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shards = shards.select("shard", F.sum("ids").over(Window.orderBy("shard").rowsBetween(*before)).alias("shard_start"))
    own = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block").rowsBetween(*before))
    starts = blocks.select("shard", "block", own.alias("own")).join(shards, "shard")
    starts = starts.select("shard", "block", (F.coalesce("own", F.lit(0)) + F.coalesce("shard_start", F.lit(0))).alias("start"))
    return blocks.join(starts, ["shard", "block"])


def token_digests(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files, from its decoded ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                raw = memoryview(read_grammar(row).expand().astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), row["start"] + ends - counts, counts, pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return with_starts(blocks).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_pair_grammar(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and report what they hold.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32, all read back from the files.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, data_dir, "documents")
    return token_digests(write_tokens(docs, run_folder(spark, "tokens"), tokenizer_file))
