import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans import generate

AS_OF = dt.date(2025, 6, 1)


def test_generated_tables_hold_their_invariants(spark, scratch):
    tables = generate.generate_dataset(spark, f"{scratch}/gen", 300, 120, 900, seed=7, as_of=AS_OF)
    c, p, o, i = tables["customers"], tables["products"], tables["orders"], tables["order_items"]
    assert sorted(r[0] for r in c.select("customer_id").collect()) == list(range(1, 301))
    assert c.where(~F.col("email").rlike(r"^[a-z]+\.[a-z]+[1-9][0-9]{0,3}@example\.com$")).count() == 0
    low = AS_OF - dt.timedelta(days=730)
    assert c.where((F.col("created_at") < F.lit(low)) | (F.col("created_at") > F.lit(AS_OF))).count() == 0
    assert p.where((F.col("price") < 5) | (F.col("price") > 500)).count() == 0
    assert p.select("sku").distinct().count() == 120
    assert tables["categories"].count() == 12
    ids = [r[0] for r in i.select("order_item_id").orderBy("order_item_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    per_order = i.groupBy("order_id").count()
    assert per_order.count() == 900 and per_order.where((F.col("count") < 1) | (F.col("count") > 4)).count() == 0
    assert o.join(per_order, "order_id").where(F.col("n_lines") != F.col("count")).count() == 0
    assert i.join(p, "product_id", "left_anti").count() == 0
    bands = i.join(p, "product_id").where(
        (F.col("unit_price") < F.round(F.col("price") * 0.9, 2)) |
        (F.col("unit_price") > F.round(F.col("price") * 1.05, 2)) |
        (F.col("quantity") < 1) | (F.col("quantity") > 5))
    assert bands.count() == 0
    totals = i.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("t"))
    assert o.join(totals, "order_id").where(F.col("t") != F.col("total_amount")).count() == 0


def test_generation_ignores_partitioning(spark):
    a = generate.generate_products(spark, 500, 12, 3).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    orders = generate.order_headers_draw(spark, 400, 50, 3, AS_OF)
    first = sorted(map(tuple, generate.generate_order_items(orders.repartition(7), spark.createDataFrame(a)).collect()))
    second = sorted(map(tuple, generate.generate_order_items(orders.coalesce(1), spark.createDataFrame(a)).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    assert sorted(map(tuple, generate.generate_products(spark, 500, 12, 3).collect())) == sorted(map(tuple, a))


def test_samplers(spark):
    keys = spark.range(1, 5001).select(F.col("id").alias("key"))
    u = generate.sample_uniform(keys, 1, "t", 3, 3).select("value").distinct().collect()
    assert [r[0] for r in u] == [3]
    m = generate.sample_uniform(keys, 1, "t", members=["a", "b"]).groupBy("member").count().collect()
    assert {r.member for r in m} == {"a", "b"} and all(abs(r["count"] - 2500) < 5 * 36 for r in m)
    d = generate.sample_date(keys, 1, "d", AS_OF, 10).agg(F.min("day"), F.max("day"), F.countDistinct("day"))
    assert tuple(d.first()) == (AS_OF - dt.timedelta(days=10), AS_OF, 11)
