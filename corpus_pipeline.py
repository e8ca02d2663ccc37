"""From raw documents to token files: the corpus stages in order.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import language_profiles, mixing, pair_grammar, weighted_minhash, winnowing
from tillroll.llm.stored import keep
from tillroll.session import run_folder
from tillroll.sources.tables import read_table


def keep_texts_with_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text has no letters; those without a language get one learned from the others."""
    return language_profiles.keep_lettered(docs, language_profiles.learn_profiles(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal or similar texts."""
    return weighted_minhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return winnowing.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], pair_grammar.TOKENIZER_FILE)
    return pair_grammar.token_digests(pair_grammar.write_tokens(docs, run_folder(spark, "tokens"), tokenizer_file))


STAGES = [
    ("language", keep_texts_with_a_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; the result of the last one."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
