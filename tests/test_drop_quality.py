"""Findings in landed drops, on files made up for these tests."""

from tests.test_ingest import BASE, _drop
from tillroll.plans.drop_quality import drop_quality_report


def _findings(spark, scratch, tag: str, files: dict[str, list | None]) -> set[tuple]:
    found = drop_quality_report(spark, *_drop(spark, files), f"{scratch}/quality-{tag}").collect()
    return {tuple(r)[1:] for r in found}


def test_every_finding_is_listed(spark, scratch):
    files = BASE | {
        "customers.csv": ["customer_id,first_name,created_at,colour,colour", "1,Ada,2024-02-30,,", "x,Bo,soon,,", "2,,,,", "02,,,,", "2,,,,"],
        "products.csv": ["product_id,category_id,price", "10,9,cheap", "11,1,2.00", "12,9,dear"],
        "categories.csv": None,
        "order_items.csv": ["order_item_id,order_id", "1,2,3"]}
    assert _findings(spark, scratch, "all", files) == {
        ("customers", "unknown_column", "colour", 2), ("customers", "nulled", "created_at", 2), ("customers", "bad_key", "customer_id", 1),
        ("customers", "repeated_key", "customer_id", 1), ("categories", "empty", "", 1), ("products", "nulled", "price", 2),
        ("products", "orphan", "category_id", 3), ("orders", "orphan", "customer_id", 1), ("order_items", "read_error", "", 1)}


def test_a_sound_drop_has_only_lost_values(spark, scratch):
    assert _findings(spark, scratch, "sound", BASE) == {("customers", "nulled", "created_at", 1)}
    assert ("orders", "missing", "", 1) in _findings(spark, scratch, "missing", {k: v for k, v in BASE.items() if k != "orders.csv"})
