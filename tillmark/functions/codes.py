"""Cleaning and classification of invoice and stock codes in point-of-sale exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, lit, when

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Non-merchandise stock codes (services and corrections), keyed by item type.
SERVICE_CODES = {
    "POSTAGE": ("POST", "DOT", "C2", "C3"),
    "FEE": ("AMAZONFEE", "BANK CHARGES", "CRUK"),
    "DISCOUNT": ("D",),
    "SAMPLE": ("S",),
    "MANUAL": ("M",),
    "ADJUSTMENT": ("ADJUST", "ADJUST2", "B"),
    "TEST": ("TEST001", "TEST002"),
}
VOUCHER_PREFIX = "GIFT"


def strip_whitespace(col_name: str) -> Column:
    """Strip leading and trailing whitespace, including the tabs and no-break spaces that Spark's ``trim`` keeps.

    Trimming by a character set is slow, so it is skipped for values with visible ASCII at both ends.
    """
    text = col(col_name)
    last_byte = expr(f"substring(binary({col_name}), -1)")
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def invoice_type(invoice_no: Column) -> Column:
    """Classify an upper-case invoice number as CREDIT, ADJUSTMENT or SALE by its first letter."""
    return (
        when(invoice_no.startswith("C"), "CREDIT")
        .when(invoice_no.startswith("A"), "ADJUSTMENT")
        .otherwise("SALE")
    )


def item_type(stock_code: Column) -> Column:
    """Map an upper-case stock code to its item type. Only PRODUCT is merchandise."""
    type_expr = when(stock_code.startswith(VOUCHER_PREFIX), "VOUCHER")
    for type_name, codes in SERVICE_CODES.items():
        type_expr = type_expr.when(stock_code.isin(*codes), type_name)
    return type_expr.otherwise("PRODUCT")
