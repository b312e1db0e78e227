"""Strict number parsing for text fields (CSV prices, JSON leaves read as text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_decimal(text: Column) -> Column:
    """Read decimal text into the nearest double; anything else gives null.

    Letters, 'nan' in any case, infinities, thousands separators and currency
    signs give null, and so does a value that overflows to infinity.
    """
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_integer(text: Column) -> Column:
    """Read an optionally signed whole number into a long; anything else gives null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
