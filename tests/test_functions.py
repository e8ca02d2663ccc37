import datetime as dt
import decimal

from pyspark.sql import functions as F

from tillroll.functions.dates import months_before, python_months_before, valid_day
from tillroll.functions.draws import hash_draw, uniform_int, weighted_choice
from tillroll.functions.money import line_amount, round_money
from tillroll.functions.text import csv_field, full_name, normal_email, sku_code


def test_valid_day(spark):
    cases = {
        "2025-03-04": dt.date(2025, 3, 4),
        "2025-03-04 10:00:00": dt.date(2025, 3, 4),
        "2025-03-04T10:00:00+02:00": dt.date(2025, 3, 4),
        "2024-02-29": dt.date(2024, 2, 29),
        "2025-02-30": None,
        "2025/03/04": None,
        "04.03.2025": None,
        "n/a": None,
        "": None,
        " 2025-03-04": None,
        "2025-03-04x": None,
        "2025-03-04\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", valid_day("s").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_months_before_rolls_forward(spark):
    cases = [(dt.date(2024, 2, 29), 12, dt.date(2023, 3, 1)),
             (dt.date(2025, 3, 31), 1, dt.date(2025, 3, 3)),
             (dt.date(2024, 3, 30), 1, dt.date(2024, 3, 1)),
             (dt.date(2026, 1, 1), 12, dt.date(2025, 1, 1)),
             (dt.date(2025, 5, 15), 0, dt.date(2025, 5, 15))]
    df = spark.createDataFrame([(d, n) for d, n, _ in cases], "d date, n int")
    got = [r[0] for r in df.select(months_before(F.col("d"), F.col("n"))).collect()]
    assert got == [want for _, _, want in cases]
    assert [python_months_before(d, n) for d, n, _ in cases] == [want for _, _, want in cases]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [(17, "Ada", "Stone"), (123456, "Bo", None), (5, "Ø", " "), (1, "", "")],
        "id bigint, first string, last string")
    rows = df.select(sku_code("id").alias("sku"), full_name("first", "last").alias("name")).collect()
    assert [r.sku for r in rows] == ["SKU00017", "SKU123456", "SKU00005", "SKU00001"]
    assert [r.name for r in rows] == ["Ada Stone", None, "Ø  ", " "]
    emails = spark.createDataFrame([("  Ada.Stone@Example.COM ",), ("ØLE@x.dk",)], "e string")
    assert [r[0] for r in emails.select(normal_email("e")).collect()] == ["ada.stone@example.com", "øle@x.dk"]


def test_money_rules(spark):
    df = spark.createDataFrame([(3, decimal.Decimal("1.25"), decimal.Decimal("1.005")),
                                (None, decimal.Decimal("2.00"), decimal.Decimal("-1.005")),
                                (0, decimal.Decimal("9.99"), decimal.Decimal("2.675"))],
                               "q bigint, p decimal(12,2), x decimal(12,3)")
    rows = df.select(line_amount("q", "p").alias("a"), round_money("x").alias("r")).collect()
    assert [r.a for r in rows] == [decimal.Decimal("3.75"), None, decimal.Decimal("0.00")]
    assert [r.r for r in rows] == [decimal.Decimal("1.01"), decimal.Decimal("-1.01"), decimal.Decimal("2.68")]


def test_csv_field_quoting(spark):
    values = ["plain", " edge ", "a,b", 'say "hi"', "two\nlines", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(csv_field(F.col("v"))).collect()]
    assert got == ["plain", " edge ", '"a,b"', '"say ""hi"""', '"two\nlines"', "", ""]


def test_draws_are_pure_and_in_range(spark):
    keys = spark.range(1, 4).select(F.col("id").alias("k"))
    assert [r[0] for r in keys.select(hash_draw(42, "qty", F.col("k"))).collect()] == [
        1262668310, 3295541663, 232248043]
    a = spark.range(0, 20000, numPartitions=1).select(uniform_int(7, "t", F.col("id"), 1, 5).alias("v"))
    b = spark.range(0, 20000, numPartitions=13).select(uniform_int(7, "t", F.col("id"), 1, 5).alias("v"))
    counts = {r.v: r["count"] for r in a.groupBy("v").count().collect()}
    assert sorted(counts) == [1, 2, 3, 4, 5]
    assert all(abs(c - 4000) < 5 * 60 for c in counts.values())
    assert sorted(r.v for r in a.collect()) == sorted(r.v for r in b.collect())
    w = spark.range(0, 20000).select(weighted_choice(7, "w", F.col("id"), [1, 2, 3, 4], [50, 35, 12, 0]).alias("v"))
    wc = {r.v: r["count"] for r in w.groupBy("v").count().collect()}
    assert 4 not in wc and abs(wc[1] - 20000 * 50 / 97) < 5 * 72
