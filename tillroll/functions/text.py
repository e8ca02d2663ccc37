"""Text columns: names, addresses, codes and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space by Unicode's definition.
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name, as stored; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def email_address(first: Column | str, last: Column | str, number: Column) -> Column:
    """Lower-cased ``first.last<n>@example.com``; null if any part is null."""
    return F.lower(F.concat(_col(first), F.lit("."), _col(last), number.cast("string"),
                            F.lit("@example.com")))


def sku_code(product_id: Column | str = "product_id") -> Column:
    """``SKU`` and the id zero-padded to at least five digits, never truncated."""
    return F.format_string("SKU%05d", _col(product_id))


def strip_unicode(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (CR, tab, no-break space)."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def normal_email(email: Column | str = "email") -> Column:
    """Email with edge white space removed and lower-cased by Unicode rules."""
    return F.lower(strip_unicode(email))


def csv_field(value: Column) -> Column:
    """One CSV field with minimal quoting.

    Null is an empty field.  A value holding a comma, a double quote, CR or LF
    is wrapped in double quotes with inner quotes doubled; nothing else is
    quoted, so edge spaces stay bare.
    """
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs = text.rlike('[,"\r\n]')
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def csv_line(*fields: Column) -> Column:
    """Join CSV fields with commas."""
    return F.concat_ws(",", *[csv_field(f) for f in fields])
