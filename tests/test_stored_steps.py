"""Steps that several later ones read are computed once."""

import random

from pyspark.sql import functions as F

from tillroll.operators.ordering import global_positions
from tillroll.plans import identity
from tillroll.plans.identity import connected_components
from tillroll.plans.ingest import load_units


def test_loading_computes_batches_and_lines_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(text):
        seen.add(1)
        return text

    counted = F.udf(count, "string").asNondeterministic()
    units = spark.createDataFrame([(1,)], "unit_id bigint")
    batches = (spark.createDataFrame([(1, "categories", False)], "unit_id bigint, table_name string, read_error boolean")
               .withColumn("table_name", counted("table_name")))
    lines = (spark.createDataFrame([(1, "categories", 1, "category_id,category_name"), (1, "categories", 2, "7,Tea")],
                                   "unit_id bigint, table_name string, line_no bigint, line string")
             .withColumn("line", counted("line")))
    _, loaded = load_units(spark, units, batches, lines, str(tmp_path))
    assert [tuple(r) for r in loaded["categories"].collect()] == [(1, 7, "Tea")]
    assert seen.value == 3


def test_positions_are_kept_in_a_compressed_table(spark):
    numbered = global_positions(spark.range(100).select((99 - F.col("id")).alias("id")), [F.col("id")])
    assert all(name.endswith(".parquet") for name in numbered.inputFiles()) and numbered.inputFiles()
    assert sorted(map(tuple, numbered.collect())) == [(i, i + 1) for i in range(100)]


def test_components_of_a_long_chain(spark):
    order = [i * 37 % 101 for i in range(101)]
    chain = [(max(pair), min(pair)) for pair in zip(order, order[1:])]
    edges = spark.createDataFrame([*chain, (205, 201), (205, 203)], "src bigint, dst bigint")
    labels = sorted(map(tuple, connected_components(edges).collect()))
    assert labels == [(i, 0) for i in range(101)] + [(201, 201), (203, 201), (205, 201)]


def test_linked_vertices_are_merged_and_not_carried_along(spark, monkeypatch):
    stored, store = [], identity.cut_lineage
    monkeypatch.setattr(identity, "cut_lineage", lambda df: stored.append(store(df)) or stored[-1])
    draw = random.Random(5)
    pairs = {(max(p), min(p)) for p in (draw.sample(range(1500), 2) for _ in range(3000))}
    labels = connected_components(spark.createDataFrame(sorted(pairs), "src bigint, dst bigint"))
    assert labels.where("label = 0").count() > 1400
    assert sum(table.count() for table in stored) < 4 * len(pairs)
