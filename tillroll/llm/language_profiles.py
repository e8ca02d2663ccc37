"""Language of a text by rank-order profiles of character n-grams.

The most frequent n-grams (one to three letters, word edges included) of all
labelled texts of a language, in order of frequency, are its profile.  A text
gets the language whose profile ranks the text's own most frequent n-grams
with the smallest total displacement ("out of place" distance); an n-gram that
a profile lacks counts as the full profile length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.stored import held_out
from tillroll.llm.text_batches import slices
from tillroll.sources.tables import read_table

PROFILE_SIZE = 300
UNDETERMINED = "und"
# How sharply a difference in distance turns into confidence.
SHARPNESS = 30.0


@dataclass
class Profiles:
    """languages[i] ranks grams[j] at place ranks[i, j]; PROFILE_SIZE stands for a missing n-gram."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, n-gram, count), ordered by text and n-gram.

    An n-gram packs up to three 16-bit character codes; 1 stands for a word edge.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    at = np.flatnonzero(letter)
    char = np.where(letter, np.maximum(codes & 0xFFFF, 2), 1).astype(np.int64)
    before, this, after = np.append(1, char)[at], char[at], char[at + 1]
    text = np.repeat(np.arange(len(texts), dtype=np.int64) << 48, [len(t) + 1 for t in texts])[at]
    opens = before == 1
    keys = np.concatenate([
        text | this << 32,
        text | this << 32 | after << 16,
        text | before << 32 | this << 16 | after,
        text[opens] | 1 << 32 | this[opens] << 16,
    ])
    keys.sort()
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new] >> 48, keys[new] & (1 << 48) - 1, np.diff(np.append(new, len(keys)))


def learn_profiles(texts: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from a table of (text, lang); rows without a language teach nothing.

    All texts are counted.  Only the ``size`` leading n-grams of each language
    come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names, lang = np.unique(part.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
            for i, name in enumerate(names):
                own = part.column("text").filter(pa.array(lang == i)).fill_null("").to_pylist()
                _, grams, counts = gram_counts([" ".join(own)])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), grams, counts],
                                                 ["lang", "gram", "n"])

    counts = (texts.where("lang IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", "place").toPandas()
    languages = sorted(top["lang"].unique())
    grams, column = np.unique(top["gram"].to_numpy(np.int64), return_inverse=True)
    ranks = np.full((len(languages), len(grams)), size)
    ranks[np.searchsorted(languages, top["lang"].to_numpy(str)) if languages else [], column] = top["place"] - 1
    return Profiles(languages, grams, ranks)


def identify(texts: list[str], profiles: Profiles, size: int = PROFILE_SIZE) -> tuple[list[str], np.ndarray]:
    """Language and confidence (0 to 1) of each text; UNDETERMINED and 0 for a text without letters or if there are no profiles."""
    text, gram, count = gram_counts(texts)
    if not len(text) or not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    # Each text's n-grams by falling count, ties by code; `order` packs (text, count, place in the arrays).
    order = np.sort(text << 48 | (1 << 22) - np.minimum(count, 1 << 22) << 25 | np.arange(len(text)))
    gram, text = gram[order & (1 << 25) - 1], order >> 48
    place = np.arange(len(text)) - np.searchsorted(text, np.arange(len(texts)))[text]
    text, gram, place = (x[place < size] for x in (text, gram, place))
    column = np.minimum(np.searchsorted(profiles.grams, gram), len(profiles.grams) - 1)
    known = profiles.grams[column] == gram
    used = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    distance = np.array([
        np.bincount(text, np.where(known & (rank[column] < size), np.abs(rank[column] - place), size), len(texts))
        for rank in profiles.ranks]) / (used * size)
    weight = np.exp(-SHARPNESS * (distance - distance.min(axis=0)))
    best = distance.argmin(axis=0)
    lettered = np.bincount(text, minlength=len(texts)) > 0
    names = [profiles.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
    return names, np.where(lettered, 1 / weight.sum(axis=0), 0.0)


def detect_languages(docs: DataFrame, profiles: Profiles, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` columns of every row with lang_pred and score, judged by ``text`` alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            names, score = identify(part.column("_text").fill_null("").to_pylist(), profiles)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(names, pa.string()), pa.array(score)],
                                             [*keys, "lang_pred", "score"])

    rows = docs.select(*keys, F.col(text).alias("_text"))
    schema = rows.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(predict, schema)


def keep_lettered(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The rows of ``docs`` whose text has a letter; a null ``lang`` becomes the language of the text.

    Without profiles the same rows stay, and null languages stay null.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            part = part.filter(pa.array([any(map(str.isalpha, t or "")) for t in part.column("text").to_pylist()], pa.bool_()))
            if profiles.languages:
                names, _ = identify(part.column("text").to_pylist(), profiles)
                lang = part.column("lang")
                part = part.set_column(part.schema.get_field_index("lang"), "lang", pc.coalesce(lang, pa.array(names, lang.type)))
            yield part

    return docs.mapInArrow(choose, docs.schema)


def run_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out (not learned from), lang_pred and score.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    return detect_languages(docs, learn_profiles(docs.where("NOT held_out")), ["doc_id", "held_out"])
