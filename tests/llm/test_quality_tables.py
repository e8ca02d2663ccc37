"""The quality classifier on invented texts: accuracy on texts it has not seen, and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import quality_tables as qt


def _text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefghiklmnorstuvé", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 120))]
    if good:
        return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, len(words), 9)) + "."
    return rng.choice([lambda: " ".join(w.upper() + "!!" for w in words), lambda: " ".join(w + "$$" for w in words),
                       lambda: " ".join(words[:3] * 20)])()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng, path = random.Random(4), str(tmp_path_factory.mktemp("quality"))
    good = [rng.random() < 0.7 for _ in range(900)]
    rows = [(i, _text(rng, g)) for i, g in enumerate(good)] + [(900, None), (901, ""), (902, "x" * 2_000_000), (None, "No id."), (5, "Again.")]
    labels = [(i, int(g), 0) for i, g in enumerate(good)] + [(900, 0, 0), (3, None, 1), (None, 1, 1), (4, int(good[4]), 1)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_unseen_texts_are_told_apart(spark, folder):
    found = qt.run_quality_tables(spark, folder).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL").collect()}
    unseen = [(r.score, r.predicted, labels[r.doc_id]) for r in found if r.held_out and r.doc_id in range(900) and r.doc_id in labels]
    good, bad = ([s for s, _, label in unseen if label == wanted] for wanted in (1, 0))
    assert len(found) == 905 and len(good) > 50 and len(bad) > 20
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([p == label for _, p, label in unseen]) > 0.93
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


def test_scores_without_labels_are_the_known_share(spark):
    docs = spark.createDataFrame([(1, "One text."), (2, None)], "doc_id long, text string").selectExpr("*", "0 AS score", "'a' AS words")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = qt.score_quality(docs, qt.learn_quality(docs, labels), ["doc_id", "words"]).collect()
    assert [(r.doc_id, r.words, r.score) for r in sorted(scored)] == [(1, "a", 0.5), (2, "a", 0.5)]


def test_measures_of_one_text():
    text = "One two TWO two.\nab 1% of\nab 1% of"
    own = dict(zip(qt.MEASURES, qt.measure(pa.array([None, text, ""]))[1]))
    assert own["words"] == 10 and own["longest_word"] == 4 and own["digits"] == 2 / len(text)
    assert own["capitals"] == 4 / 20 and own["capital_words"] == 1 / 10 and own["symbol_words"] == 2 / 10
    assert own["distinct_lines"] == 2 / 3 and own["distinct_words"] == 6 / 10 and own["commonest_word"] == 2 / 10


def test_pairs_learn_what_single_measures_cannot():
    rng = np.random.default_rng(2)
    measures = rng.random((4000, 3))
    label = ((measures[:, 0] > 0.5) ^ (measures[:, 1] > 0.5)).astype(float)
    model = qt.fit_tables(measures, label)
    assert ((model.score(measures) > 0.5) == (label == 1)).mean() > 0.9
    assert (0, 1) in model.pairs
