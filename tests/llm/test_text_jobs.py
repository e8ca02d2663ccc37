"""The text jobs against plain recomputations on small rows made up for these tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from tillroll.llm import (cap_filters, hash_ring, language_profiles, mixing, ngram_trie, pair_grammar, repeat_index,
                          toxicity_neighbours, weighted_minhash, winnowing)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ba ke lo mi nu ra so ti".split(), "bb": "schu gren pfal dorn wirk falz".split()}


def _prose(rng: random.Random, n: int, lang: str = "aa") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, repeated words, and odd rows."""
    rng = random.Random(5)
    texts = [(_prose(rng, rng.choice([3, 40, 150, 300]), lang), lang) for _ in range(60) for lang in ("aa", "bb")]
    passage = _prose(rng, 120)
    base = _prose(rng, 300).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (10, 150, 290)]
    texts += [(f"{_prose(rng, 30)} {passage} {_prose(rng, 20)}", "aa") for _ in range(5)]
    texts += [(t, "aa") for t in near] + [(" ".join(base), "aa")] * 3
    texts += [("Lyre " * 300, "aa"), ("", "aa"), (None, None), ("... 123 !", "bb"), ("É" * 700, None), ("One, two. THREE~x <|endoftext|>", "aa")]
    out = [(i, text, lang, rng.choice(["web", "web", "web", "books", None]), 0) for i, (text, lang) in enumerate(texts)]
    return out + [out[3], (None, "no id here", "aa", "web", 0)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    """The invented documents as stored tables, with a benchmark, labels and vectors."""
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    words = rows[1][1].split() + rows[5][1].split()
    items = [(1, " ".join(words[:25])), (2, rows[0][1][:10]), (10, " ".join(words[5:40])), (3, ""), (4, None), (5, "ba ke lo")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("documents", DOCS), ("benchmark", "item_id long, text string"),
                         ("labels", "doc_id long, quality int, toxic int"),
                         ("embeddings", "vec_id long, embedding array<float>, label int")):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", [
    language_profiles.run_language_profiles, winnowing.run_winnowing, mixing.run_mixing, hash_ring.run_hash_ring,
    weighted_minhash.run_weighted_minhash, cap_filters.run_cap_filters, pair_grammar.run_pair_grammar,
    ngram_trie.run_ngram_trie, toxicity_neighbours.run_toxicity_neighbours, repeat_index.run_repeat_index])
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def _same(found, wanted) -> None:
    assert Counter(map(tuple, found)) == Counter(map(tuple, wanted))


def test_languages_of_unseen_texts(spark, folder, rows):
    found = language_profiles.run_language_profiles(spark, folder).collect()
    lang = {r[0]: r[2] if r[1] and re.search(r"[^\W\d_]", r[1]) else "und" for r in rows}
    assert len(found) == len(rows)
    assert all(r.lang_pred == lang[r.doc_id] for r in found if r.held_out and lang[r.doc_id] and len(rows[r.doc_id or 0][1] or "") > 60)
    assert all((r.lang_pred == "und") == (lang[r.doc_id] == "und") and 0 <= r.score <= 1 for r in found)


def test_missing_languages_are_filled_and_lose_no_text(spark, rows):
    lettered = {r[0] for r in rows if r[1] and re.search(r"[^\W\d_]", r[1])}
    some = spark.createDataFrame([(*r[:2], r[2] if i % 4 else None, *r[3:]) for i, r in enumerate(rows)], DOCS)
    none = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], DOCS)
    filled = corpus_pipeline.keep_texts_with_a_language(spark, some, "").collect()
    bare = corpus_pipeline.keep_texts_with_a_language(spark, none, "").collect()
    assert {r.doc_id for r in filled} == {r.doc_id for r in bare} == lettered
    assert all(r.lang is None for r in bare)
    assert all(r.lang == rows[r.doc_id][2] for r in filled if r.doc_id is not None and r.doc_id < 120 and len(r.text) > 60)


def test_benchmark_matches_equal_a_word_by_word_search(spark, folder, rows):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = [(r.item_id, w[i:i + 10]) for r in winnowing.read_table(spark, folder, "benchmark").collect()
               for w in [words(r.text)] if w for i in range(max(1, len(w) - 9))]
    wanted = []
    for doc_id, text, *_ in rows:
        own, hit, items = words(text), set(), set()
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        wanted.append((doc_id, len(own), len(hit), len(items), digest, bool(hit)))
    assert any(w[5] for w in wanted)
    _same(winnowing.run_winnowing(spark, folder).collect(), wanted)


def test_mix_reaches_its_targets_and_repeats_itself(spark, folder, rows):
    found = mixing.run_mixing(spark, folder).collect()
    _same(found, mixing.run_mixing(spark, folder).collect())
    assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6 for r in found)
    targets = {(r.source_size, r.target) for r in found}
    assert math.isclose(sum(t for _, t in targets), sum(r.size for r in found), rel_tol=1e-9)
    for size, target in targets:
        assert abs(sum(r.taken for r in found if r.source_size == size) - target) < 0.1 * target + 300


def test_a_source_without_words_leaves_the_mix_of_the_others_alone(spark):
    # The sizes equal the weights of the sources, so each text with words is taken once.
    docs = [(1, "ba", None, "books", 0), (2, None, None, "scans", 0), (3, "", None, "scans", 0),
            (4, " \t\n", None, "scans", 0), (5, "ke mi nu", None, "web", 0)]
    mixed = mixing.mix_sources(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted(r.doc_id for r in mixed) == [1, 5]


def test_filter_loses_no_known_key(spark):
    rows = spark.range(-3000, 3000).selectExpr("xxhash64(id) AS key", "id")
    known = rows.where("id % 10 = 0")
    found = {r.id for r in weighted_minhash.possibly_among(rows, known.select("key")).collect()}
    assert found >= set(range(-3000, 3000, 10)) and len(found) < 620
    assert weighted_minhash.possibly_among(rows, known.where("id > 5000")).isEmpty()


def test_near_copies_share_a_group_and_others_do_not(spark, folder, rows):
    found = weighted_minhash.run_weighted_minhash(spark, folder).collect()
    group = {r.doc_id: r.group_id for r in found}
    near = [r[0] for r in rows if r[1] and r[1].startswith(rows[125][1][:20])]
    assert len(near) == 6 and len({group[i] for i in near}) == 1
    assert len({group[i] for i in range(120)}) == len({r[1] for r in rows[:120]})
    assert all(n == 1 for n in Counter(r.group_id for r in found if r.kept).values())


def test_large_buckets_give_the_same_groups(spark, folder, monkeypatch):
    wanted = weighted_minhash.run_weighted_minhash(spark, folder).collect()
    monkeypatch.setattr(weighted_minhash, "SMALL_BUCKET", 1)
    monkeypatch.setattr(weighted_minhash, "PAIRS_PER_TEXT", 0)
    monkeypatch.setattr(weighted_minhash, "BLOCK_BYTES", 5000)
    _same(weighted_minhash.run_weighted_minhash(spark, folder).collect(), wanted)


def test_a_block_of_texts_compares_like_single_pairs():
    rng = random.Random(9)
    base = _prose(rng, 150).split()
    texts = [None, "", "ba ke"]
    for changes in range(40):
        copy = base + base[:changes % 7 * 5]
        for _ in range(changes % 9):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    idf = np.linspace(1, 9, weighted_minhash.SLOTS).astype(np.float32)
    i, j = np.triu_indices(len(texts), 1)
    single = weighted_minhash.similarities(pa.array([texts[x] for x in i]), pa.array([texts[x] for x in j]), idf)
    near = weighted_minhash.all_similar(pa.array(texts), idf)[i, j]
    assert (near == (single >= weighted_minhash.LEAST_SIMILARITY)).all() and 0 < near.sum() < len(near)


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    near = base[:20] + 0.12 * rng.standard_normal((20, 16))
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:5]]).astype(np.float32)]
    rows = [(i, v, i % 2 if i % 9 else None) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None, 1.0], 1), (104, [], 1)]
    found = cap_filters.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows[:len(vectors)] if label is not None}
    links = {i: [j for j in unit if j != i and (i - j) % 2 == 0 and unit[i] @ unit[j] >= 0.93] for i in unit}
    assert {r.vec_id: r.n_links for r in found} == {i: len(links.get(i, ())) for i, *_ in rows}
    assert sum(map(len, links.values())) > 10
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_shards_are_even_and_slots_gapless(spark, folder, rows):
    found = hash_ring.run_hash_ring(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    for shard in range(16):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_ring_moves_little_and_balances():
    loads = {cell: 1 + cell % 7 for cell in range(0, hash_ring.CELLS, 5)}
    before, after = hash_ring.place_cells(loads, 16), hash_ring.place_cells(loads, 17)
    filled = Counter()
    for cell, shard in before.items():
        filled[shard] += loads[cell]
    assert max(filled.values()) < 1.01 * min(filled.values()) * 1.02
    assert sum(before[c] != after[c] for c in loads) < 0.5 * len(loads)


def test_token_files_hold_what_the_tokenizer_gives(spark, folder, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], pair_grammar.TOKENIZER_FILE))
    found = sorted(pair_grammar.run_pair_grammar(spark, folder).collect(), key=lambda r: r.start)
    ids = [(-1 if r.doc_id is None else r.doc_id) for r in found]
    assert ids == sorted(ids) and len(ids) == len(rows)
    text, start = {r[0]: r[1] for r in rows}, 0
    for r in found:
        wanted = np.array(tokenizer.encode(text[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(wanted), zlib.crc32(wanted.tobytes()))
        start += len(wanted)


def test_grammar_decodes_whole_and_in_part():
    rng = np.random.default_rng(1)
    ids = np.tile(rng.integers(0, 50, 400), 30).astype(np.uint32)
    ends = np.arange(99, len(ids), 100)
    grammar = pair_grammar.build_grammar(ids, ends, 100)
    assert len(grammar.sequence) < len(ids) / 4
    assert (grammar.expand() == ids).all()
    assert all((grammar.slice(s, 100) == ids[s:s + 100]).all() for s in range(0, len(ids), 700))


def test_word_scores_count_as_defined(spark, folder, rows):
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]

    def held(doc_id):
        return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2

    counts = Counter(w for doc_id, text, *_ in rows if not held(doc_id) for w in tokens(text))
    total = sum(counts.values())
    wanted = [(i, held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
               round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 6)) for i, t, *_ in rows]
    found = ngram_trie.run_ngram_trie(spark, folder).collect()
    _same([(*r[:5], round(r.base_score, 6)) for r in found], wanted)
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_random_words_score_below_prose(spark):
    rng = random.Random(12)
    docs = [(i, i >= 200, _prose(rng, 100)) for i in range(220)]
    # Garbled words invented for this test.
    docs += [(i, True, " ".join("".join(rng.choices("qxzvwj", k=8)) for _ in range(100))) for i in range(220, 240)]
    found = ngram_trie.score_texts(spark.createDataFrame(docs, "doc_id long, held_out boolean, text string")).collect()
    score = {r.doc_id: r.score for r in found}
    assert max(score[i] for i in range(220, 240)) < min(score[i] for i in range(200, 220))


def test_unseen_words_are_no_likelier_than_words_seen_once():
    for singles, doubles, tokens in ((0, 0, 5), (5, 0, 5), (3, 9, 50), (5000, 1500, 100_000)):
        mass, number = ngram_trie.unseen_words(singles, doubles, tokens)
        assert 0 < mass < 1 <= number and mass / number <= (1 - mass) / tokens * (1 + 1e-9)


def test_monotone_sequences_and_trie_return_their_values():
    rng = np.random.default_rng(2)
    for values in (np.zeros(0), np.array([0]), np.sort(rng.integers(0, 1 << 40, 500)), np.arange(100), np.array([5, 5, 5])):
        assert (ngram_trie.MonotoneSequence.of(values.astype(np.uint64)).decode() == values).all()
    pairs = np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64) & np.uint64(0x0000000F0000FFFF))
    trie = ngram_trie.PairTrie.of(pairs[::2], np.arange(1, len(pairs[::2]) + 1))
    found = trie.look_up(pairs)
    assert (found[::2] > 0).all() and (found[1::2] == 0).all()


def test_toxic_words_are_learned_and_clean_texts_left_alone(spark, tmp_path):
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = _prose(rng, 60).split()
        if toxic:  # an invented insult and its forms
            text[rng.randrange(60)] = rng.choice(["grumbolt", "grumbolts", "Grumbolting"])
        docs.append((i, " ".join(text) if i % 50 else None, None, None, 0))
        labels.append((i, None, int(toxic and i % 50 != 0)))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = toxicity_neighbours.run_toxicity_neighbours(spark, str(tmp_path)).collect()
    truth = {i: toxic for i, _, toxic in labels}
    assert len(found) == 600 and all(r.predicted == truth[r.doc_id] and 0 <= r.score <= 1 for r in found)


def test_a_copy_of_a_toxic_text_is_found_by_an_insult_that_occurs_once(spark):
    # Invented texts; "grolk" is a made-up insult that only one labelled text has.
    rng = random.Random(12)
    texts = [_prose(rng, 40) for _ in range(200)]
    rare = f"{_prose(rng, 20)} grolk {_prose(rng, 20)}"
    examples = [(i, t, int(i < 40)) for i, t in enumerate(f"{t} zindel zindel" if i < 40 else t for i, t in enumerate(texts))]
    examples.append((900, rare, 1))
    unseen = [(1000, rare), (1001, rare.replace("grolk", "GROLK!")), (1002, texts[70]), (1003, _prose(rng, 40)), (1004, None), (1005, "grolk")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in examples] + unseen, "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in examples], "doc_id long, toxic int")
    index = toxicity_neighbours.learn_examples(docs, labels)
    found = {r.doc_id: r for r in toxicity_neighbours.score_toxicity(docs, index, ["doc_id"]).collect()}
    assert all(found[i].score >= 0.5 and found[i].evidence[0] == 900 for i in (1000, 1001))
    assert found[1002].score < 0.1 and found[1002].evidence[0] == 70
    assert all(found[i].score < 0.5 and not found[i].evidence for i in (1003, 1004, 1005))


def test_search_by_all_words_equals_a_comparison_with_every_example():
    rng = np.random.default_rng(8)
    counts = rng.integers(1, 4, (300, 60)) * (rng.random((300, 60)) < 0.3)
    counts[150:] = np.maximum(counts[:150] + (rng.random((150, 60)) < 0.08), 0)
    example, word = np.nonzero(counts)
    idf = 1 + rng.random(60)
    found = pd.DataFrame({"doc_id": example, "toxic": 0, "term": word, "n": counts[example, word]})
    index = toxicity_neighbours.WordIndex.of(found, np.arange(60), idf, 2.0)
    weights = np.where(counts > 0, (1 + np.log(np.maximum(counts, 1))) * idf, 0)
    weights /= np.linalg.norm(weights, axis=1)[:, None]
    cosines = weights @ weights.T
    assert ((cosines >= 0.8).sum(axis=1) > 1).any()
    for i in range(0, 300, 7):
        own = np.flatnonzero(counts[i])
        best, cosine = index.near(own, counts[i, own])
        assert set(best) == set(np.flatnonzero(cosines[i] >= 0.8)) and np.allclose(cosine, cosines[i, best])


def test_block_search_finds_the_true_nearest_examples():
    rng = np.random.default_rng(4)
    weights = rng.random((30, 500)) * (rng.random((30, 500)) < 0.2)
    weights /= np.maximum(np.linalg.norm(weights, axis=0), 1e-9)
    tops = np.maximum.reduceat(weights, np.arange(0, 500, toxicity_neighbours.BLOCK), axis=1)
    index = toxicity_neighbours.ExampleIndex(np.arange(30), np.ones(30), np.zeros(500), np.arange(500), weights, tops, 0.1, 0.1, None)
    for _ in range(20):
        term = np.sort(rng.choice(30, 4, replace=False))
        _, cosine = index.nearest(term, np.ones(4))
        assert np.allclose(cosine, np.sort(np.full(4, 0.5) @ weights[term])[::-1][:len(cosine)])


def test_repeated_passages_equal_a_window_by_window_count(spark, folder, rows):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    size = repeat_index.WINDOW
    windows = Counter(t[s:s + size] for _, t in texts for s in range(len(t) - size + 1))
    wanted = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for s in range(len(t) - size + 1):
            if windows[t[s:s + size]] > 1:
                gone[s:s + size] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        wanted.append((i, len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    assert any(w[2] for w in wanted)
    _same(repeat_index.run_repeat_index(spark, folder).collect(), wanted)


def test_common_marks_give_the_same_windows_as_an_index(spark, folder, monkeypatch):
    wanted = repeat_index.run_repeat_index(spark, folder).collect()
    monkeypatch.setattr(repeat_index, "INDEX_BYTES", 600)
    _same(repeat_index.run_repeat_index(spark, folder).collect(), wanted)


def test_longest_matches_equal_a_direct_search():
    rng = random.Random(6)
    strings = ["".join(rng.choices("ab", k=n)) for n in (30, 50, 30)] + ["ab" * 20]
    data = np.frombuffer("".join(s + "\0" for s in strings).encode(), np.uint8)
    bounds = np.append(0, np.cumsum([len(s) + 1 for s in strings]))
    suffixes = {int(b) + i: s[i:] for b, s in zip(bounds, strings) for i in range(len(s))}
    longest = repeat_index.longest_matches(data, bounds)
    for i, s in suffixes.items():
        assert longest[i] == max(len(os.path.commonprefix([s, t])) for j, t in suffixes.items() if j != i)


def test_words_stop_at_text_ends():
    from tillroll.llm import text_batches as tb

    data, bounds = tb.utf8(pa.array(["ab cd", None, "", "cd", " é "]))
    found = tb.words(data, bounds, tb.NOT_SPACE)
    assert found.text.tolist() == [0, 0, 3, 4] and found.hash[1] == found.hash[2] != found.hash[0]
