"""Passages that occur more than once, found with run-length compressed text indexes.

A window is any stretch of WINDOW bytes of a text.  Its smallest hash of
GRAM bytes is its mark, so equal windows have equal marks.  Neighbouring windows
with one mark form a segment.  Segments with a mark of their own cannot repeat;
equal segments repeat as a whole.  The others are gathered by mark and indexed:

* sort all suffixes of the gathered segments (the Burrows-Wheeler order),
* keep only the ends of runs of equal preceding bytes, with the length of the
  match between the two suffixes that meet there,
* stream over the text: from one sampled position to the next, a match gets
  shorter by one byte per byte, which gives each position its longest match.

Windows whose longest match reaches WINDOW bytes repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.stored import keep
from tillroll.llm.text_batches import ByteHashes, signed, slices, utf8
from tillroll.sources.tables import read_table

WINDOW = 400
GRAM = 200
# An index covers at most this many bytes; a mark with more is resolved window by window.
INDEX_BYTES = (1 << 20) - 1
# Segments that one task indexes, in bytes on average.
TASK_BYTES = 8 << 20
# A window on more than this share of all counted windows is hot.
HOT_SHARE = 0.001

_SEGMENTS = "key long, mark long, segment long, start long, windows long, again boolean"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def segments_of(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(text number, mark, hash, start, windows, again) of every segment.

    ``again`` tells that the text has the mark's bytes twice close together,
    so that the segment may repeat within itself.
    """
    data, bounds = utf8(texts)
    width = WINDOW - GRAM + 1
    count = len(data) - WINDOW + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (int, np.uint64, np.uint64, int, int, bool))
    hashes = ByteHashes.of(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.ranges(at, at + GRAM)
    least = _sliding(grams, width, np.minimum)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:count] == text[WINDOW - 1:]
    edge = np.append(True, (least[1:] != least[:-1]) | (text[1:count] != text[:count - 1]) | (inside[1:] != inside[:-1]))
    start = np.flatnonzero(edge)
    end = np.append(start[1:], count)
    start, end = start[inside[start]], end[inside[start]]
    marked = grams[np.flatnonzero(_sliding(np.pad(least, width - 1), width, np.maximum) == grams)]
    twice = np.unique(marked[1:][marked[1:] == marked[:-1]])
    return (text[start], least[start], hashes.ranges(start, end + WINDOW - 1), start - bounds[text[start]], end - start,
            np.isin(least[start], twice))


def cut_segments(texts: DataFrame) -> DataFrame:
    """The segments of ``texts`` (key, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, mark, segment, *rest = segments_of(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text)), signed(mark), signed(segment), *rest],
                                             ["key", "mark", "segment", "start", "windows", "again"])

    return texts.select("key", "text").mapInArrow(cut, _SEGMENTS)


def suffix_order(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; a suffix ends with its string, and no two are equal.

    ``data`` has one spare byte after each string, at ``bounds[1:] - 1``.
    Ranks by 1, 2, 4, ... bytes come from sorting (rank, next rank, position)
    packed into one integer.
    """
    at = np.arange(len(data), dtype=np.uint64)
    rank = data.astype(np.uint64) + np.uint64(len(bounds))
    rank[bounds[1:] - 1] = np.arange(len(bounds) - 1)
    reach = 1
    while True:
        following = np.zeros(len(data), np.uint64)
        following[:-reach] = rank[reach:] + np.uint64(1)
        packed = np.sort(rank << np.uint64(42) | following << np.uint64(21) | at)
        order = (packed & np.uint64((1 << 21) - 1)).astype(np.int64)
        packed >>= np.uint64(21)
        fresh = np.append(False, packed[1:] != packed[:-1])
        rank[order] = np.cumsum(fresh)
        reach *= 2
        if fresh[1:].all() or reach >= len(data):
            return order


def longest_matches(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each position, the length of its longest match that starts anywhere else, within the strings."""
    order = suffix_order(data, bounds)
    left = np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(len(data))
    before = np.append(-1, data[:-1].astype(np.int64))
    before[bounds[:-1]] = -1 - np.arange(len(bounds) - 1)  # the start of a string continues no run
    runs = np.flatnonzero(before[order[1:]] != before[order[:-1]])
    upper, lower = order[runs], order[runs + 1]
    hashes = ByteHashes.of(data)
    low, high = np.zeros(len(runs), np.int64), np.minimum(left[upper], left[lower])
    while (low < high).any():
        half = (low + high + 1) // 2
        same = hashes.ranges(upper, upper + half) == hashes.ranges(lower, lower + half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    longest = np.zeros(len(data), np.int64)
    for sampled in (upper, lower):
        known = np.full(len(data), -1)
        known[sampled] = low
        last = np.maximum.accumulate(np.where(known >= 0, np.arange(len(data)), 0))
        longest = np.maximum(longest, known[last] - (np.arange(len(data)) - last))
    return longest


def _spans(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) of each run of consecutive window starts."""
    breaks = np.flatnonzero(np.diff(windows) != 1)
    return windows[np.append(0, breaks + 1)], windows[np.append(breaks, len(windows) - 1)] + 1


def _index_segments(table: pa.Table) -> pa.Table:
    """(mark, segment, first, last): runs of repeated windows of the gathered segments, mark by mark."""
    table = table.sort_by([("mark", "ascending"), ("segment", "ascending")]).combine_chunks()
    mark, size = table["mark"].to_numpy(), table["bytes"].to_numpy() + 1
    groups = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
    ends = np.append(0, np.cumsum(size))
    cuts = [0]
    for a, b in zip(groups, np.append(groups[1:], len(mark))):
        if ends[b] - ends[cuts[-1]] > INDEX_BYTES and a > cuts[-1]:
            cuts.append(a)
    found = [[], [], []]
    for a, b in zip(cuts, [*cuts[1:], len(mark)]):
        own = size[a:b]
        bounds = np.append(0, np.cumsum(own))
        data = np.frombuffer(b"\0".join(table["body"][a:b].to_pylist()) + b"\0", np.uint8)
        windows = np.flatnonzero(longest_matches(data, bounds) >= WINDOW)
        if len(windows):
            first, last = _spans(windows)
            at = np.searchsorted(bounds, first, side="right") - 1
            for values, new in zip(found, (at + a, first - bounds[at], last - bounds[at])):
                values.append(new)
    at, first, last = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in found)
    rows = table.select(["mark", "segment"]).take(pa.array(at))
    return rows.append_column("first", pa.array(first)).append_column("last", pa.array(last))


def _read_segments(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (key, mark, segment, start, windows) with body, the segment's bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, bounds = utf8(part.column("text"))
            raw, rows = data.tobytes(), []
            for base, pieces in zip(bounds.tolist(), part.column("pieces").to_pylist()):
                rows += [{"mark": p["mark"], "segment": p["segment"], "bytes": p["windows"] + WINDOW - 1,
                          "body": raw[base + p["start"]:base + p["start"] + p["windows"] + WINDOW - 1]} for p in pieces]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("mark", pa.int64()), ("segment", pa.int64()), ("bytes", pa.int64()), ("body", pa.binary())])
    pieces = wanted.groupBy("key").agg(F.collect_list(F.struct("mark", "segment", "start", "windows")).alias("pieces"))
    pieces = keep(pieces, "repeat_pieces")
    some = texts.join(pieces.select("key"), "key", "left_semi").dropDuplicates(["key"])
    return some.join(pieces, "key").select("text", "pieces").mapInArrow(read, "mark long, segment long, bytes long, body binary")


def _count_windows(segments: DataFrame) -> DataFrame:
    """Repeated windows of segments whose mark is too common for one index: each window's hash is counted."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "body"):
            data, bounds = utf8(part.column("body"))
            counts = np.diff(bounds) - WINDOW + 1
            row = np.repeat(np.arange(part.num_rows), counts)
            first = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            start = bounds[row] + first
            own = part.select(["mark", "segment"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*own.columns, first, signed(ByteHashes.of(data).ranges(start, start + WINDOW))],
                                             ["mark", "segment", "first", "window"])

    windows = keep(segments.mapInArrow(hash_windows, "mark long, segment long, first long, window long"), "common_windows")
    twice = keep(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1"), "repeated_hashes")
    # Windows on more than this many rows are at most 1 / HOT_SHARE; they go to every task, so none gathers their rows.
    many = F.col("n") > windows.count() * HOT_SHARE
    hot = F.broadcast(twice.where(many).select("window"))
    repeated = windows.join(hot, "window").unionByName(
        windows.join(hot, "window", "left_anti").join(twice.where(~many).select("window"), "window"))
    # Consecutive windows of a segment keep the same distance from their row number.
    number = F.row_number().over(Window.partitionBy("mark", "segment").orderBy("first"))
    return (repeated.withColumn("run", F.col("first") - number).groupBy("mark", "segment", "run")
            .agg(F.min("first").alias("first"), (F.max("first") + 1).alias("last")).drop("run"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(key, first, last): byte ranges of ``texts`` (key, text) that are covered by repeated windows; they may overlap.

    Equal keys stand for equal texts, and each row of ``texts`` counts as an occurrence.
    """
    segments = keep(cut_segments(texts), "text_segments")
    place = F.min(F.struct("key", "start", "windows")).alias("place")
    distinct = segments.groupBy("mark", "segment").agg(F.count("*").alias("n"), place, F.max("again").alias("again"))
    distinct = keep(distinct.select("mark", "segment", "n", "place.*", "again"), "distinct_segments")
    size = F.col("windows") + WINDOW
    marks = (distinct.groupBy("mark").agg(F.count("*").alias("segments"), F.max("again").alias("inner"), F.sum(size).alias("total"))
             .where("segments > 1 OR inner"))
    marks = keep(marks.select("mark", (F.col("total") > INDEX_BYTES).alias("common"), "total"), "shared_marks")
    wanted = distinct.join(marks, "mark").select("key", "mark", "segment", "start", "windows")
    bodies = keep(_read_segments(texts, wanted).join(marks.select("mark", "common"), "mark"), "segment_texts")
    total = marks.where("NOT common").agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    tasks = total // TASK_BYTES + 1
    task = F.pmod(F.xxhash64("mark"), F.lit(tasks)).alias("task")
    # With a stated number of partitions, Spark doesn't merge small ones into a long task.
    indexed = (bodies.where("NOT common").select(task, "mark", "segment", "bytes", "body").repartition(tasks, "task").groupBy("task")
               .applyInArrow(_index_segments, "mark long, segment long, first long, last long"))
    whole = distinct.where("n > 1").select("mark", "segment", F.lit(0).cast("long").alias("first"), F.col("windows").alias("last"))
    found = keep(whole.union(indexed).union(_count_windows(bodies.where("common"))), "repeated_windows")
    return (segments.select("key", "mark", "segment", "start").distinct().join(found, ["mark", "segment"])
            .select("key", (F.col("start") + F.col("first")).alias("first"),
                    (F.col("start") + F.col("last") + WINDOW - 1).alias("last")).distinct())


def remove_repeats(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (doc_id, key, text) as doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, bounds = utf8(part.column("text"))
            raw, columns = data.tobytes(), ([], [], [])
            for a, b, spans in zip(bounds[:-1].tolist(), bounds[1:].tolist(), part.column("spans").to_pylist()):
                kept, at, runs = [], 0, 0
                for span in sorted(spans or (), key=lambda s: (s["first"], s["last"])):
                    if span["first"] > at or not runs:
                        runs += 1
                        kept.append(raw[a + at:a + span["first"]])
                    at = max(at, span["last"])
                kept = b"".join([*kept, raw[a + at:b]])
                for column, value in zip(columns, (b - a - len(kept), runs, kept)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), np.diff(bounds), *map(pa.array, columns[:2]),
                                              pa.array(columns[2], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    lists = spans.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.join(lists, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the bytes of any repeated stretch of 400 bytes.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the remaining bytes).  A null text is empty.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("key"))
    left = remove_repeats(docs, repeated_spans(docs.select("key", "text")))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
