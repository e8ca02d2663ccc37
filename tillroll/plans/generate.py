"""Reproducible generation of the five related shop tables at any size.

Every value is a pure function of (seed, column tag, row key) — see
``tillroll.functions.draws`` — so the same parameters give the same rows at
any partition or executor count.  Rows start from ``spark.range``; nothing is
built on the driver except the small word lists.

Sizes default to those of an existing set of shop tables, so a generated
stand-in matches the data it replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import uniform_date, uniform_int, uniform_member, weighted_choice
from tillroll.functions.money import MONEY, line_amount
from tillroll.functions.text import email_address, sku_code
from tillroll.session import run_folder, write_table
from tillroll.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_AS_OF = dt.date(2026, 1, 1)
SPAN_DAYS = 730

# Invented given names and family names (ASCII letters only) for customers.
FIRST_NAMES = (
    "Arlo", "Bryn", "Cato", "Della", "Emrys", "Fallon", "Gideon", "Hollis", "Ines", "Jory",
    "Kestrel", "Linnea", "Marek", "Nell", "Orrin", "Pippa", "Quill", "Rowan", "Sable", "Tamsin",
    "Ulric", "Vesna", "Wren", "Xanthe", "Yorick", "Zinnia", "Anselm", "Briar", "Corvin", "Dulcie",
)
LAST_NAMES = (
    "Ashdown", "Brackley", "Colquitt", "Dunmore", "Elderkin", "Fairweather", "Gorringe", "Hazeldine",
    "Ingleby", "Jessop", "Kettleby", "Lathbury", "Mossop", "Nettleton", "Oakhurst", "Pendry",
    "Quarrie", "Rushworth", "Saltonstall", "Thistlewood", "Underdown", "Vellacott", "Whitlock",
    "Yarwood", "Ashburner", "Blencowe", "Cotterill", "Drinkwater", "Eastaugh", "Fothergill",
)
# The shop's twelve category names, numbered from 1 in this order.
CATEGORY_NAMES = (
    "Audio & Video", "Kitchen Tools", "Camping Gear", "Skin Care", "Board Games", "Stationery",
    "Footwear", "Pet Care", "Car Care", "Garden Tools", "Home Décor", "Pantry",
)
# Product names are an adjective (15) and an item (20), joined by one space.
PRODUCT_ADJECTIVES = (
    "Amber", "Brisk", "Cozy", "Deft", "Everyday", "Featherlight", "Grand", "Handy", "Lunar",
    "Nimble", "Rustic", "Solar", "Sturdy", "Tidy", "Velvet",
)
PRODUCT_ITEMS = (
    "Alarm Clock", "Bookend", "Chess Set", "Cutting Board", "Desk Fan", "Dog Leash", "Hand Mixer",
    "Ice Tray", "Kettle", "Lantern", "Phone Stand", "Pillow", "Planter", "Puzzle Box",
    "Rain Poncho", "Step Stool", "Throw Blanket", "Trail Shoes", "Wall Clock", "Yoga Block",
)
LINE_COUNTS = (1, 2, 3, 4)
LINE_COUNT_WEIGHTS = (50, 35, 12, 3)
PRICE_CENTS = (500, 50_000)
QUANTITY = (1, 5)
# Unit price multiplier of the list price, in millionths: 0.900000 to 1.050000.
MULTIPLIER_MILLIONTHS = (900_000, 1_050_000)
EMAIL_NUMBER = (1, 9999)
# Orders per block when numbering lines; each block's lines are numbered in one task.
LINE_ID_BLOCK = 100_000


def distinct_count(df: DataFrame, key: str) -> int:
    return df.where(F.col(key).isNotNull()).select(key).distinct().count()


def sample_uniform(keys: DataFrame, seed: int, tag: str, lo: int | None = None, hi: int | None = None,
                   members: list[str] | None = None) -> DataFrame:
    """(key, value, member): a uniform integer in lo..hi, or a uniform list member."""
    key = F.col("key")
    if members is not None:
        position, member = uniform_member(seed, tag, key, members)
        return keys.select("key", position.alias("value"), member.alias("member"))
    return keys.select("key", uniform_int(seed, tag, key, lo, hi).alias("value"),
                       F.lit(None).cast("string").alias("member"))


def sample_weighted(keys: DataFrame, seed: int, tag: str, values=LINE_COUNTS,
                    weights=LINE_COUNT_WEIGHTS) -> DataFrame:
    return keys.select("key", weighted_choice(seed, tag, F.col("key"), values, weights).alias("value"))


def sample_date(keys: DataFrame, seed: int, tag: str, as_of: dt.date, days: int = SPAN_DAYS) -> DataFrame:
    return keys.select("key", uniform_date(seed, tag, F.col("key"), as_of, days).alias("day"))


def generate_customers(spark: SparkSession, n: int, seed: int = DEFAULT_SEED,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    cid = F.col("id")
    _, first = uniform_member(seed, "first_name", cid, FIRST_NAMES)
    _, last = uniform_member(seed, "last_name", cid, LAST_NAMES)
    number = uniform_int(seed, "email_number", cid, *EMAIL_NUMBER)
    return (spark.range(1, n + 1)
            .select(cid.alias("customer_id"), first.alias("first_name"), last.alias("last_name"), number.alias("_n"),
                    uniform_date(seed, "created_at", cid, as_of, SPAN_DAYS).alias("created_at"))
            .select("customer_id", "first_name", "last_name",
                    email_address("first_name", "last_name", F.col("_n")).alias("email"), "created_at"))


def generate_categories(spark: SparkSession, k: int | None = None, names=CATEGORY_NAMES) -> DataFrame:
    """Number the list from 1; ``k`` keeps only the first k names."""
    k = len(names) if k is None else min(k, len(names))
    listed = F.array(*[F.lit(n) for n in names[:k]])
    return (spark.range(1).select(F.posexplode(listed).alias("pos", "category_name"))
            .select((F.col("pos") + 1).cast("bigint").alias("category_id"), "category_name"))


def generate_products(spark: SparkSession, n: int, n_categories: int = len(CATEGORY_NAMES),
                      seed: int = DEFAULT_SEED) -> DataFrame:
    pid = F.col("id")
    _, adjective = uniform_member(seed, "product_adjective", pid, PRODUCT_ADJECTIVES)
    _, item = uniform_member(seed, "product_item", pid, PRODUCT_ITEMS)
    cents = uniform_int(seed, "price", pid, *PRICE_CENTS)
    return spark.range(1, n + 1).select(
        pid.alias("product_id"), F.concat_ws(" ", adjective, item).alias("product_name"),
        uniform_int(seed, "category", pid, 1, n_categories).alias("category_id"),
        (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY).alias("price"),
        sku_code(pid).alias("sku"))


def order_headers_draw(spark: SparkSession, n: int, n_customers: int, seed: int = DEFAULT_SEED,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Orders without totals: order_id, customer_id, order_date, n_lines."""
    oid = F.col("id")
    return spark.range(1, n + 1).select(
        oid.alias("order_id"), uniform_int(seed, "customer", oid, 1, n_customers).alias("customer_id"),
        uniform_date(seed, "order_date", oid, as_of, SPAN_DAYS).alias("order_date"),
        weighted_choice(seed, "n_lines", oid, LINE_COUNTS, LINE_COUNT_WEIGHTS).cast("int").alias("n_lines"))


def generate_order_items(orders: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expand orders (order_id 1..n with n_lines) into lines with gapless ids.

    A line's id is the number of lines of all earlier orders plus its position.
    Orders are cut into blocks of consecutive ids; line totals per block (one
    row per block) give each block's offset by a running sum, and a window
    within each block (bounded by the block size) gives the rest.
    """
    block = F.floor((F.col("order_id") - 1) / LINE_ID_BLOCK)
    blocks = orders.select("order_id", "n_lines", block.alias("_block"))
    per_block = blocks.groupBy("_block").agg(F.sum("n_lines").alias("_lines"))
    offsets = per_block.select("_block", F.coalesce(F.sum("_lines").over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = F.sum("n_lines").over(Window.partitionBy("_block").orderBy("order_id")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    starts = (blocks.join(offsets, "_block")
              .select("order_id", "n_lines", (F.col("_offset") + F.coalesce(within, F.lit(0))).alias("_before")))
    n_products = products.count()
    lines = starts.select("order_id", "_before", F.explode(F.sequence(F.lit(1), F.col("n_lines"))).alias("_pos"))
    line_key = F.concat_ws("-", F.col("order_id"), F.col("_pos"))
    multiplier = uniform_int(seed, "multiplier", line_key, *MULTIPLIER_MILLIONTHS)
    drawn = lines.select(
        (F.col("_before") + F.col("_pos")).cast("bigint").alias("order_item_id"), "order_id",
        uniform_int(seed, "product", line_key, 1, n_products).alias("product_id"),
        uniform_int(seed, "quantity", line_key, *QUANTITY).alias("quantity"),
        multiplier.alias("_m"))
    prices = products.select("product_id", "price")
    # Whole cents times millionths, rounded half up once.
    cents = F.expr("(CAST(price * 100 AS BIGINT) * _m + 500000) DIV 1000000")
    unit_price = (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
    return (drawn.join(prices, "product_id")
            .select("order_item_id", "order_id", "product_id", "quantity", unit_price.alias("unit_price")))


def order_totals_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with total_amount set to the exact sum of their lines."""
    totals = items.groupBy("order_id").agg(F.sum(line_amount()).cast(MONEY).alias("total_amount"))
    return (orders.join(totals, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "n_lines",
                    F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY)).alias("total_amount")))


def generate_dataset(spark: SparkSession, out_dir: str, n_customers: int, n_products: int, n_orders: int,
                     n_categories: int = len(CATEGORY_NAMES), seed: int = DEFAULT_SEED,
                     as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Generate and write the five tables; return them as stored."""
    out = {}
    out["customers"] = write_table(generate_customers(spark, n_customers, seed, as_of), f"{out_dir}/customers")
    out["categories"] = write_table(generate_categories(spark, n_categories), f"{out_dir}/categories")
    out["products"] = write_table(generate_products(spark, n_products, n_categories, seed), f"{out_dir}/products")
    orders = write_table(order_headers_draw(spark, n_orders, n_customers, seed, as_of), f"{out_dir}/_orders_drawn")
    out["order_items"] = write_table(generate_order_items(orders, out["products"], seed), f"{out_dir}/order_items")
    out["orders"] = write_table(order_totals_of(orders, out["order_items"]), f"{out_dir}/orders")
    return out


# Entry points: sizes follow the stored tables in data_dir.

def _keys(spark: SparkSession, data_dir: str, table: str, key: str) -> DataFrame:
    return (read_table(spark, data_dir, table).where(F.col(key).isNotNull())
            .select(F.col(key).alias("key")).distinct())


def run_sample_uniform(spark, data_dir, seed=DEFAULT_SEED, tag="email_number", lo=1, hi=9999, members=None):
    return sample_uniform(_keys(spark, data_dir, "customers", "customer_id"), seed, tag, lo, hi, members)


def run_sample_weighted(spark, data_dir, seed=DEFAULT_SEED, tag="n_lines"):
    return sample_weighted(_keys(spark, data_dir, "order_headers", "order_id"), seed, tag)


def run_sample_date(spark, data_dir, seed=DEFAULT_SEED, tag="order_date", as_of=DEFAULT_AS_OF, days=SPAN_DAYS):
    return sample_date(_keys(spark, data_dir, "order_headers", "order_id"), seed, tag, as_of, days)


def run_generate_customers(spark, data_dir, seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF, out_dir=None):
    n = distinct_count(read_table(spark, data_dir, "customers"), "customer_id")
    out_dir = out_dir or run_folder(spark, "generate_customers")
    return write_table(generate_customers(spark, n, seed, as_of), f"{out_dir}/customers")


def run_generate_categories(spark, data_dir, out_dir=None):
    k = distinct_count(read_table(spark, data_dir, "categories"), "category_id")
    out_dir = out_dir or run_folder(spark, "generate_categories")
    return write_table(generate_categories(spark, k), f"{out_dir}/categories")


def run_generate_products(spark, data_dir, seed=DEFAULT_SEED, out_dir=None):
    n = distinct_count(read_table(spark, data_dir, "products"), "product_id")
    out_dir = out_dir or run_folder(spark, "generate_products")
    return write_table(generate_products(spark, n, len(CATEGORY_NAMES), seed), f"{out_dir}/products")


def _sizes(spark: SparkSession, data_dir: str) -> tuple[int, int, int]:
    return (distinct_count(read_table(spark, data_dir, "customers"), "customer_id"),
            distinct_count(read_table(spark, data_dir, "products"), "product_id"),
            distinct_count(read_table(spark, data_dir, "order_headers"), "order_id"))


def run_generate_orders(spark, data_dir, seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF, out_dir=None):
    n_customers, n_products, n_orders = _sizes(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "generate_orders")
    tables = generate_dataset(spark, out_dir, n_customers, n_products, n_orders, seed=seed, as_of=as_of)
    return tables["orders"]


def run_generate_order_items(spark, data_dir, seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF, out_dir=None):
    n_customers, n_products, n_orders = _sizes(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "generate_order_items")
    tables = generate_dataset(spark, out_dir, n_customers, n_products, n_orders, seed=seed, as_of=as_of)
    return tables["order_items"]


def run_generate_dataset(spark, data_dir, seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF, out_dir=None):
    """Generate stand-ins of the stored tables' sizes; return rows written per table."""
    n_customers, n_products, n_orders = _sizes(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "generate_dataset")
    tables = generate_dataset(spark, out_dir, n_customers, n_products, n_orders, seed=seed, as_of=as_of)
    counts = [t.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")).groupBy("table_name")
              .agg(F.sum("rows").alias("rows")) for name, t in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
