"""Numeric conversion and amounts.

Incoming feed values are doubles that may be NaN, carry float noise or fall
outside the warehouse's column types. Conversion rounds half away from zero
(Spark's decimal cast and ``round`` both do), turns NaN into null, and reports
overflow as a failed ``try_cast`` rather than an exception, so a whole batch can
be checked in one aggregate before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c) -> Column:
    """The value as DOUBLE with NaN turned into null."""
    c = _col(c).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_decimal(c, precision: int, scale: int) -> Column:
    """Round half away from zero to ``DECIMAL(precision, scale)``; null on NaN or overflow."""
    return clean_double(c).try_cast(f"decimal({precision},{scale})")


def fits_decimal(c, precision: int, scale: int) -> Column:
    """True when the value is null, NaN, or fits ``DECIMAL(precision, scale)`` after rounding."""
    cleaned = clean_double(c)
    return cleaned.isNull() | cleaned.try_cast(f"decimal({precision},{scale})").isNotNull()


def to_rounded_int(c) -> Column:
    """Round half away from zero to INT; null on NaN or overflow."""
    return F.round(clean_double(c), 0).try_cast("int")


def fits_int(c) -> Column:
    """True when the value is null, NaN, or fits INT after rounding."""
    cleaned = clean_double(c)
    return cleaned.isNull() | F.round(cleaned, 0).try_cast("int").isNotNull()


def line_amount(unit_price="unit_price", quantity="quantity", discount="discount") -> Column:
    """Discounted line value in exact decimals, ``DECIMAL(27,4)``, unrounded.

    Expects ``DECIMAL(10,2)`` price, INT quantity and ``DECIMAL(4,2)`` discount,
    as stored in the warehouse; null when any factor is null.
    """
    return (_col(unit_price) * _col(quantity) * (F.lit(1) - _col(discount))).cast("decimal(27,4)")


def sales_amount(unit_price="unit_price", quantity="quantity", discount="discount") -> Column:
    """Discounted line value in DOUBLE from raw feed values; null if a factor is null or NaN."""
    return clean_double(unit_price) * clean_double(quantity) * (F.lit(1.0) - clean_double(discount))
