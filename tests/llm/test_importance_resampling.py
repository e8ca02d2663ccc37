"""Importance resampling against a feature-by-feature recount on invented texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tillroll.llm import importance_resampling as ir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in found]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    wanted, other = "alpha beta gamma delta É été".split(), "Red, green blue-ish x9 ÉTÉ yellow".split()
    texts = [" ".join(rng.choices(rng.choice([wanted, other]), k=rng.choice([3, 19, 20, 45, 400]))) for _ in range(120)]
    texts += [texts[3], texts[3], "", None, "?! ...", "long " * 300_000, " ".join(wanted * 5)]
    return list(enumerate(texts)) + [(3, texts[3])]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("resampling"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{path}/documents.parquet")
    items = [(1, "alpha beta gamma delta"), (2, None), (3, "Été gamma"), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_weights_and_ranks_equal_a_recount(spark, folder, rows):
    source, target = Counter(), Counter()
    for _, text in rows:
        source.update(_features(text)[1])
    for text in ("alpha beta gamma delta", "Été gamma"):
        target.update(_features(text)[1])
    s_all, t_all = source.total() + 10_000, target.total() + 10_000
    gains = [math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(10_000)]
    wanted = []
    for doc_id, text in rows:
        n_words, found = _features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        wanted.append((doc_id, len(found), weight, weight + noise, n_words))
    eligible = sorted((w for w in wanted if w[4] >= 20), key=lambda w: (-w[3], w[0]))
    n = 25 * len(eligible) // 100
    ranks = [(*w[:4], i + 1 if i < n else None) for i, w in enumerate(eligible)]
    ranks += [(*w[:4], None) for w in wanted if w[4] < 20]
    assert Counter(map(tuple, ir.run_importance_resampling(spark, folder).collect())) == Counter(ranks)


def test_drawn_rows_keep_their_columns_and_favour_the_target(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id % 2 AS weight", "'x' AS `_text`", "text AS copy")
    target = spark.createDataFrame([("alpha beta gamma delta été",)], "text string")
    drawn = ir.resample(docs, target, percent=30).collect()
    texts = dict(rows)
    assert set(drawn[0].asDict()) == {"doc_id", "text", "copy", "_text", "weight", "score", "rank"}
    assert all(r.text == r["copy"] == texts[r.doc_id] for r in drawn)
    share = sum("gamma" in r.text for r in drawn) / len(drawn)
    assert share > sum("gamma" in (t or "") and len(t.split()) >= 20 for t in texts.values()) / len(texts)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b c d " * 10), (1, None)] * 3, "doc_id long, text string")
    assert ir.resample(none, some).collect() == []
    assert len(ir.resample(some, none, percent=100).collect()) == 3
