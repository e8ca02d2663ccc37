"""The tree of all conversation openings: which conversations share their first turns, and for how long.

A node stands for a distinct sequence of first turns.  Sequences are named by
chained hashes, so a sequence of any length has a name of 16 bytes.  The
distinct conversations are sorted by their turns, which puts each node's members
next to each other.  Every task then builds z-fast tries over its stretch:
nodes with one way on are compacted into edges, each edge is found by the hash
of its prefix at the depth in it that is divisible by the highest power of two,
and a binary search over such depths finds where a conversation leaves the trie.
A batch of conversations is searched first and inserted then.  Expanded edges of
all tasks are merged by name, so turns that many conversations share are counted
in every task before they are shuffled.

Sums over a node's subtree are differences of running totals over the sorted
conversations, whatever the depth of the tree.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.stored import keep
from tillroll.operators.ordering import POSITION_BLOCK, global_positions

# A task starts a new trie after this many turns, which bounds its memory.
TURNS_PER_TRIE = 1 << 18
# Ids of a node's conversations are hashed in texts of this many.
IDS_PER_TEXT = 4096
# Parents with more than this share of all nodes as children: at most its inverse, so they fit every task.
MANY_CHILDREN = 0.001

ROOT = b""


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high >> (low ^ high).bit_length() - 1 << (low ^ high).bit_length() - 1


@dataclass
class Conversation:
    path: list[bytes]  # name of the sequence of the first 1, 2, ... turns
    sizes: list[int]  # code points of each turn
    n: int  # how many conversations are equal to this one
    first: int  # smallest id among them
    place: int  # place among all sorted distinct conversations


@dataclass(eq=False)
class Edge:
    """A compacted node: the depths above ``start`` up to ``end`` of a conversation, with one way on in between."""

    start: int
    end: int
    sample: Conversation | None  # any conversation that runs through the edge
    ending: Conversation | None = None
    children: dict[bytes, "Edge"] = field(default_factory=dict)


class ZFastTrie:
    """Edges by the name of their prefix at the two-fattest depth."""

    def __init__(self) -> None:
        self.root = Edge(0, 0, None)
        self.handles: dict[bytes, Edge] = {}
        self.turns = 0

    def _handle(self, edge: Edge) -> bytes:
        return edge.sample.path[two_fattest(edge.start, edge.end) - 1]

    def exit_edge(self, path: list[bytes]) -> Edge:
        """An edge that ``path`` runs through, the last one or the one before it."""
        edge, low, high = self.root, 0, len(path)
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(path[depth - 1])
            if found is None:
                high = depth - 1
                continue
            edge, low = found, found.end
            if low > len(path) or path[low - 1] != found.sample.path[low - 1]:
                break
        return edge

    def insert(self, batch: list[Conversation]) -> None:
        """Add distinct conversations that the trie doesn't hold yet."""
        for edge, new in zip([self.exit_edge(c.path) for c in batch], batch):
            self._hang(edge, new)
            self.turns += len(new.path) + 1

    def _hang(self, edge: Edge, new: Conversation) -> None:
        path = new.path
        while True:
            # Names are chained, so two paths agree up to some depth and differ from there on.
            last = min(edge.end, len(path))
            shared = bisect_left(range(last), True, lo=min(edge.start, last),
                                 key=lambda i: path[i] != edge.sample.path[i]) if last else 0
            if shared < edge.end:
                self._split(edge, shared)
            if len(path) == edge.end:
                edge.ending = new
                return
            child = edge.children.get(path[edge.end])
            if child is None:
                edge.children[path[edge.end]] = leaf = Edge(edge.end, len(path), new, new)
                self.handles[self._handle(leaf)] = leaf
                return
            edge = child

    def _split(self, edge: Edge, depth: int) -> None:
        """Cut an edge in two; the object stays the upper part, so earlier searches that ended in it still hold."""
        del self.handles[self._handle(edge)]
        lower = Edge(depth, edge.end, edge.sample, edge.ending, edge.children)
        edge.end, edge.ending, edge.children = depth, None, {edge.sample.path[depth]: lower}
        for part in (edge, lower):
            self.handles[self._handle(part)] = part

    def expand(self) -> Iterator[tuple]:
        """One row per depth of every edge: depth, node, parent, n_convs, conv_id, n_chars, lo, hi."""
        order = [self.root]
        for edge in order:
            order.extend(edge.children.values())
        totals: dict[int, tuple[int, int, int, int]] = {}
        for edge in reversed(order):
            parts = [totals.pop(id(child)) for child in edge.children.values()]
            if edge.ending:
                parts.append((edge.ending.n, edge.ending.first, edge.ending.place, edge.ending.place))
            if not parts:
                return  # a trie without conversations
            n, first, low, high = zip(*parts)
            total = totals[id(edge)] = sum(n), min(first), min(low), max(high)
            if edge is self.root:
                yield 0, ROOT, None, *total[:2], 0, *total[2:]
            for depth in range(edge.start + 1, edge.end + 1):
                path = edge.sample.path
                yield depth, path[depth - 1], path[depth - 2] if depth > 1 else ROOT, *total[:2], edge.sample.sizes[depth - 1], *total[2:]


def name_openings(convs: DataFrame) -> DataFrame:
    """conv_id, ending (name of the whole conversation), path and sizes of ``convs`` (conv_id, turns)."""
    names = ["conv_id", "ending", "path", "sizes"]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for turns in batch.column("turns").to_pylist():
                path, last = [], ROOT
                for turn in turns or []:
                    role, text = ((turn or {}).get(part) or "" for part in ("role", "text"))
                    role_bytes = role.encode()
                    last = hashlib.blake2b(b"%b%d:%b%b" % (last, len(role_bytes), role_bytes, text.encode()), digest_size=16).digest()
                    path.append(last)
                paths.append(path)
                sizes.append([len((turn or {}).get("text") or "") for turn in turns or []])
            ends = [path[-1] if path else ROOT for path in paths]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(ends, pa.binary()), pa.array(paths, pa.list_(pa.binary())),
                                              pa.array(sizes, pa.list_(pa.int64()))], names)

    return (convs.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turns")
            .mapInArrow(name, "conv_id long, ending binary, path array<binary>, sizes array<long>"))


_NODES = {"depth": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "n_convs": pa.int64(), "conv_id": pa.int64(),
          "n_chars": pa.int64(), "lo": pa.int64(), "hi": pa.int64()}


def _partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*trie.expand()))
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NODES.values())], list(_NODES))

    trie = ZFastTrie()
    for batch in batches:
        trie.insert([Conversation(**row) for row in batch.to_pylist()])
        if trie.turns > TURNS_PER_TRIE:
            yield from rows(trie)
            trie = ZFastTrie()
    yield from rows(trie)


def trie_nodes(named: DataFrame) -> DataFrame:
    """All nodes over conversations named by :func:`name_openings`, with the places of their first and last member.

    Equal conversations are one member here; ``n_convs`` counts them all.
    """
    distinct = named.groupBy("ending").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"),
                                           F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes"))
    placed = global_positions(distinct.drop("ending"), [F.col("path")], "place")
    schema = "depth long, node binary, parent binary, n_convs long, conv_id long, n_chars long, lo long, hi long"
    parts = placed.select("path", "sizes", "n", "first", "place").mapInArrow(_partial_nodes, schema)
    return parts.groupBy("node").agg(
        *[F.any_value(c).alias(c) for c in ("depth", "parent", "n_chars")], F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def ending_ids_hash(named: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the comma-joined ids, ascending, of the conversations that end at each node.

    Ids are joined into texts by all tasks and only those texts are hashed one
    after another, so a node with very many copies costs few rows and no memory.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("ending").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [i for i in range(len(ids)) if not i or nodes[i] != nodes[i - 1] or i % IDS_PER_TEXT == 0]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:] + [len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in cuts], pa.binary()), pa.array([ids[i] for i in cuts], pa.int64()),
                                              pa.array(texts, pa.string())], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

        node = state = None
        for batch in batches:
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own != node:
                    if state:
                        yield row()
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if state:
            yield row()

    ordered = named.select("ending", "conv_id").repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id")
    texts = ordered.mapInArrow(join, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def _before(totals: DataFrame, columns: list[str]) -> DataFrame:
    """``totals`` (place, columns) with before_<column>, the sum over all lower places, in blocks of places."""
    blocked = totals.withColumn("block", F.floor(F.col("place") / POSITION_BLOCK))
    lower = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("block").agg(*[F.sum(c).alias(c) for c in columns]).select(
        "block", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"block_{c}") for c in columns])
    within = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return blocked.join(blocks, "block").select("place", *columns, *[
        (F.col(f"block_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"before_{c}") for c in columns])


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id; the few parents with very many children are sent to every task."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = nodes.count() * MANY_CHILDREN
    large = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    other = parents.where(F.col("n_children") <= many).select("parent", F.col("parent_conv_id").alias("other_id"))
    near = nodes.join(large, "parent", "left")
    # Rows that have their parent's id already are spread over all tasks by a key of their own.
    key = F.when(F.col("parent_conv_id").isNull(), F.col("parent")).otherwise(F.concat(F.lit(b"own"), "node"))
    return (near.withColumn("key", key).join(other.withColumnRenamed("parent", "key"), "key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "other_id")).drop("key", "other_id"))


def conversation_trie(convs: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns of ``convs`` (conv_id, turns: array of role and text).

    Returns per node its smallest conversation (conv_id), depth, the smallest
    conversation of its parent, n_convs, n_children, n_leaves (childless nodes
    in its subtree), saved_tokens (code points of turns in its subtree that are
    stored once instead of once per conversation) and ends_sha256 (hash of the
    ids of conversations that end there).  A null role, text or turn counts as
    empty, a null list as no turns; equal conversations count each.  Rows without conv_id
    are left out, and no conversations give no nodes.
    """
    named = keep(name_openings(convs), "conversation_openings")
    nodes = keep(trie_nodes(named), "conversation_nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = keep(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("n_chars")}), "conversation_nodes")

    # A subtree is a stretch of places, less the nodes above it that start at the same place.
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)
    totals = keep(_before(nodes.groupBy(F.col("lo").alias("place")).agg(F.sum("saved").alias("saved"), F.sum(leaf).alias("leaves")),
                          ["saved", "leaves"]), "conversation_totals")
    starts = totals.select(F.col("place").alias("lo"), F.col("before_saved").alias("lo_saved"), F.col("before_leaves").alias("lo_leaves"))
    ends = totals.select(F.col("place").alias("hi"), (F.col("before_saved") + F.col("saved")).alias("hi_saved"),
                         (F.col("before_leaves") + F.col("leaves")).alias("hi_leaves"))
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("lo").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    summed = nodes.withColumn("above", above).join(starts, "lo").join(ends, "hi").join(ending_ids_hash(named), "node", "left")
    return _with_parent_ids(summed).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("hi_leaves") - F.col("lo_leaves")).alias("n_leaves"),
        (F.col("hi_saved") - F.col("lo_saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
