"""Money arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str = "quantity",
                unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price, exact; null when either factor is null."""
    return (_col(quantity).cast(DecimalType(20, 0)) * _col(unit_price)).cast(MONEY_SUM)


def round_money(value: Column | str, scale: int = 2) -> Column:
    """Round half up (away from zero) to cents; ``round`` on decimals does this."""
    return F.round(_col(value), scale)


def money_sum(value: Column | str) -> Column:
    """Sum of money values, kept exact at cents; null when all inputs are null."""
    return F.sum(_col(value)).cast(MONEY_SUM)


def default_if_null(value: Column | str, default) -> Column:
    """Replace null by a default of the same type."""
    return F.coalesce(_col(value), F.lit(default))


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def money_text(value: Column | str) -> Column:
    """Plain two-decimal text: no grouping, '-' for negatives, null stays null."""
    return _col(value).cast(DecimalType(38, 2)).cast("string")
