"""Text expressions: missing-value tokens, white-space stripping and keyword
labelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a delivered CSV field uses to mean "missing" (the standard
# pandas read_csv NA tokens). Matching is exact: case and spaces count.
NA_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Leading or trailing Unicode white space, tabs and no-break spaces included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: str | Column) -> Column:
    """True when the text is one of ``NA_TOKENS``; NULL for NULL input."""
    return _col(c).isin(*NA_TOKENS)


def na_to_null(c: str | Column) -> Column:
    """NULL when the text is NULL or an NA token, otherwise the text as is."""
    c = _col(c)
    return F.when(~is_na_token(c), c)


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` only
    removes ASCII spaces)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def normalize_text(c: str | Column) -> Column:
    """Strip outer Unicode white space, then lower-case. NULL stays NULL and a
    blank value becomes the empty string."""
    return F.lower(strip_unicode(c))


def keyword_label(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Label by the first rule whose keyword occurs anywhere in the lower-cased
    text. ``rules`` is a priority-ordered sequence of ``(keyword, label)``;
    priority beats position. No match or NULL text gives NULL."""
    text = F.lower(_col(c))
    expr = None
    for keyword, label in rules:
        cond = text.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")
