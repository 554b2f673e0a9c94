"""Column expressions shared by the jobs: typed conversion, amounts, text."""

from daybook.functions.values import (
    clean_double,
    fits_decimal,
    fits_int,
    line_amount,
    sales_amount,
    to_decimal,
    to_rounded_int,
)
from daybook.functions.text import iso_timestamp, key_text, tidy, tidy_upper

__all__ = [
    "clean_double", "fits_decimal", "fits_int", "line_amount", "sales_amount",
    "to_decimal", "to_rounded_int", "iso_timestamp", "key_text", "tidy", "tidy_upper",
]
