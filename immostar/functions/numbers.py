"""Numeric parsing: strict plain-decimal text and half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, ASCII digits, optional fraction.
# Thousand separators, units, words and exponents are not plain numbers.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: str | Column) -> Column:
    """True when the whole text is a plain decimal number; NULL for NULL."""
    return _col(c).rlike(PLAIN_DECIMAL)


def parse_plain_decimal(c: str | Column) -> Column:
    """The text's value as a double when it is a plain decimal number,
    otherwise NULL (NA tokens, ``1 250 000``, ``850000 DH``, ``RDC``...)."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def round_half_even_long(c: str | Column) -> Column:
    """Round a number half to even (2.5 -> 2, 3.5 -> 4) and make it a bigint.
    NaN and values beyond the bigint range give NULL."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), F.bround(c, 0)).try_cast("long")
