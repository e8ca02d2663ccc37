"""Reduce re-sent and corrected rows to one version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _pick_version(df: DataFrame, key: str | list[str], order_col: str, latest: bool,
                  keep_null_keys: bool) -> DataFrame:
    keys = _keys(key)
    ident = keys[-1]
    others = [c for c in df.columns if c not in (*keys, order_col)]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    # max/min over a struct is a partial aggregate: each task reduces its own
    # rows per key before the shuffle, so a key repeated millions of times
    # never lands whole in one task.  Ties on the order column go to the
    # greatest (or least) remaining values, which keeps the choice
    # deterministic.
    agg = F.max(packed) if latest else F.min(packed)
    group = list(keys)
    if keep_null_keys:
        # A row without a key is a group of its own, which also spreads such rows over all tasks.
        df = df.withColumn("_alone", F.when(F.col(ident).isNull(), F.monotonically_increasing_id()))
        group.append("_alone")
    else:
        df = df.where(F.col(ident).isNotNull())
    return (df.groupBy(*group).agg(agg.alias("_v"))
            .select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in df.columns if c != "_alone"]))


def latest_version(df: DataFrame, key: str | list[str], order_col: str = "received_at",
                   keep_null_keys: bool = True) -> DataFrame:
    """One row per non-null key, the one with the latest ``order_col``.

    ``key`` may be a list: leading scope columns (never null) and the row's
    own id.  Rows with a null id are kept unchanged (each counts) unless
    ``keep_null_keys`` is false.
    """
    return _pick_version(df, key, order_col, True, keep_null_keys)


def earliest_version(df: DataFrame, key: str | list[str], order_col: str = "received_at",
                     keep_null_keys: bool = False) -> DataFrame:
    """One row per non-null key, the first to arrive."""
    return _pick_version(df, key, order_col, False, keep_null_keys)


# Tie order of the remaining columns when two versions arrive at the same
# instant: the greatest values win, compared in this column order.
HEADER_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount", "received_at")
ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "received_at")


def _project(df: DataFrame, scope, stored: tuple[str, ...], keep: list[str] | None) -> DataFrame:
    """Keep the stored columns up to the last one a job needs, plus the arrival time.

    Only trailing columns are dropped, which never changes which version wins
    for the kept ones, and it lets the Parquet scan read fewer columns.
    """
    if keep is None:
        return df
    body = [c for c in stored if c != "received_at"]
    last = max(body.index(c) for c in [stored[0], *keep] if c in body)
    return df.select(*scope, *body[:last + 1], "received_at")


def current_order_headers(order_headers: DataFrame, scope: tuple[str, ...] = (),
                          keep: list[str] | None = None, keep_null_keys: bool = True) -> DataFrame:
    """Order headers reduced to the last received row per order id.

    Jobs that join headers to lines by order id pass ``keep_null_keys=False``:
    a header without an id can never match a line.
    """
    return latest_version(_project(order_headers, scope, HEADER_COLUMNS, keep), [*scope, "order_id"],
                          keep_null_keys=keep_null_keys)


def current_order_items(order_items: DataFrame, scope: tuple[str, ...] = (),
                        keep: list[str] | None = None) -> DataFrame:
    """Order lines reduced to the last received row per line id; keyless lines all kept."""
    return latest_version(_project(order_items, scope, ITEM_COLUMNS, keep), [*scope, "order_item_id"])


def representative(df: DataFrame, key: str | list[str], prefer: list[str] | None = None) -> DataFrame:
    """One row per non-null key when a key may repeat with differing values.

    Picks the row with the least ``prefer`` columns (then the others), nulls
    first, as a partial aggregate.  Used where repeated keys leave their
    attributes open but the key must count once.
    """
    keys = _keys(key)
    prefer = prefer or [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    packed = F.struct(*[F.col(c) for c in [*prefer, *rest]])
    return (df.where(F.col(keys[-1]).isNotNull())
            .groupBy(*keys).agg(F.min(packed).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*prefer, *rest]])
            .select(*df.columns))
