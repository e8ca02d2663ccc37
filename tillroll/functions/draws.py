"""Seeded, reproducible random draws as pure column expressions.

Every draw is a function of (seed, tag, key): the MD5 digest of the text
``seed:tag:key`` read as a hexadecimal number.  Because nothing depends on
row order or partitioning, the same parameters give the same rows at any
partition or executor count, and different tags give independent draws.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 15 hex digits keep the draw inside a signed 64-bit integer and make the
# modulo bias of any range below a billion values negligible (< 1e-9).
WIDE_DIGITS = 15


def hash_draw(seed: int, tag: str, *keys: Column, digits: int = 8) -> Column:
    """Non-negative integer from the first ``digits`` hex digits of the digest."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def uniform_int(seed: int, tag: str, key: Column, lo: int, hi: int) -> Column:
    """Uniform integer in ``lo..hi`` (both included)."""
    if hi < lo:
        raise ValueError("empty range")
    width = hi - lo + 1
    return F.lit(lo).cast("bigint") + F.pmod(hash_draw(seed, tag, key, digits=WIDE_DIGITS), F.lit(width))


def uniform_member(seed: int, tag: str, key: Column, members: Sequence[str]) -> tuple[Column, Column]:
    """Uniform member of a list: (1-based position, member text)."""
    position = uniform_int(seed, tag, key, 1, len(members))
    member = F.element_at(F.array(*[F.lit(m) for m in members]), position.cast("int"))
    return position, member


def weighted_choice(seed: int, tag: str, key: Column, values: Sequence[int],
                    weights: Sequence[int]) -> Column:
    """One of ``values`` with probability proportional to its integer weight."""
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    ticket = F.pmod(hash_draw(seed, tag, key, digits=WIDE_DIGITS), F.lit(sum(weights)))
    expr = None
    upper = 0
    for value, weight in zip(values, weights):
        if weight == 0:
            continue
        upper += weight
        expr = (F.when(ticket < upper, F.lit(value)) if expr is None
                else expr.when(ticket < upper, F.lit(value)))
    return expr.cast("bigint")


def uniform_date(seed: int, tag: str, key: Column, as_of: dt.date, days: int = 730) -> Column:
    """Uniform day from ``as_of - days`` to ``as_of``, both ends included."""
    offset = uniform_int(seed, tag, key, 0, days)
    return F.date_add(F.lit(as_of - dt.timedelta(days=days)), offset.cast("int"))
