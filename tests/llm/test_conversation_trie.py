"""The tree of conversation openings against a plain recount; all chat turns are made up for these tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tillroll.llm import conversation_trie as ct

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def _wanted(convs: dict[int, list[tuple]]) -> Counter:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved, out = {}, {}, []
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(out)


def _random_convs(seed: int, n: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    convs = {}
    for conv_id in rng.sample(range(10 * n), n):
        start = rng.choice(list(convs.values()))[:rng.choice([0, 1, 2, 7, 30])] if convs and rng.random() < 0.8 else []
        convs[conv_id] = start + [(rng.choice(["user", "bot"]), rng.choice(["hi", "é", "why?", ""])) for _ in range(rng.choice([0, 0, 1, 5, 40]))]
    return convs


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_a_recount(spark, monkeypatch, seed):
    monkeypatch.setattr(ct, "IDS_PER_TEXT", 4)
    convs = _random_convs(seed, 300)
    convs |= {10_000 + i: [("user", "same"), ("bot", "answer")] for i in range(50)}
    rows = [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in convs.items()]
    found = ct.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert Counter(map(tuple, found)) == _wanted(convs)


def test_nulls_count_as_empty_and_no_rows_give_no_nodes(spark):
    odd = [(1, None), (2, []), (3, [{"role": None, "text": None}]), (4, [{"role": "", "text": ""}]), (5, [None]), (None, [])]
    found = ct.conversation_trie(spark.createDataFrame(odd, SCHEMA).selectExpr("*", "1 AS node", "2 AS path")).collect()
    assert Counter(map(tuple, found)) == _wanted({1: [], 2: [], 3: [("", "")], 4: [("", "")], 5: [("", "")]})
    assert ct.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_search_finds_where_a_path_leaves_the_trie():
    """The fat binary search ends in the last edge of a path, or in the one that it hangs from."""
    rng, trie, seen = random.Random(3), ct.ZFastTrie(), set()
    def named(turns):
        return [hashlib.md5(repr(turns[:i + 1]).encode()).digest() for i in range(len(turns))]
    for _ in range(40):
        batch = {tuple(rng.choices("ab", k=rng.choice([1, 3, 9, 20]))) for _ in range(8)} - seen
        seen |= batch
        trie.insert([ct.Conversation(named(t), [1] * len(t), 1, 0, 0) for t in batch])
    for turns in list(seen) + [tuple(rng.choices("ab", k=15)) for _ in range(200)]:
        path, edge = named(turns), trie.root
        while edge.end < len(path) and path[edge.end] in edge.children and edge.sample is not None or edge is trie.root:
            below = edge.children.get(path[edge.end]) if edge.end < len(path) else None
            if below is None or (edge.end and path[edge.end - 1] != edge.sample.path[edge.end - 1]):
                break
            above, edge = edge, below
        found = trie.exit_edge(path)
        assert found is edge or edge in found.children.values()


def test_two_fattest_depth():
    for low in range(40):
        for high in range(low + 1, 70):
            assert ct.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda i: i & -i)
