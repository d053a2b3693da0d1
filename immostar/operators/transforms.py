"""Whole-table string, date and number transforms, each a native expression
applied to one or more columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.functions.bins import right_closed_bins
from immostar.functions.dates import parse_date, parse_ymd
from immostar.functions.numbers import parse_plain_decimal, round_half_even_long
from immostar.functions.text import keyword_label
from immostar.functions.text import normalize_text as _normalize
from immostar.operators.lookup import map_values as _map_values


def normalize_text(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Strip outer Unicode white space and lower-case."""
    return df.withColumn(out or col, _normalize(col))


def map_values(df: DataFrame, col: str, mapping: DataFrame, out: str | None = None) -> DataFrame:
    """Replace whole values through a (from, to) mapping; others pass through."""
    return _map_values(df, F.col(col), mapping, out or col)


def parse_dates(df: DataFrame, col: str, strict: bool = False, out: str | None = None, pattern: str | None = None) -> DataFrame:
    """Text to date, written year-month-day or as ``pattern`` says; bad values
    become NULL, or fail the job when ``strict``."""
    date = parse_date(col, pattern, strict) if pattern else parse_ymd(col, strict=strict)
    return df.withColumn(out or col, date)


def coerce_integers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Numbers (or plain-decimal text) rounded half to even into nullable
    bigints; anything unreadable becomes NULL."""
    out = df
    for c in cols:
        src = parse_plain_decimal(c) if dict(df.dtypes)[c] == "string" else F.col(c)
        out = out.withColumn(c, round_half_even_long(src))
    return out


def classify_keywords(df: DataFrame, col: str, rules: Sequence[tuple[str, str]], out: str) -> DataFrame:
    """Label by the first keyword (priority order) found in the lower-cased text."""
    return df.withColumn(out, keyword_label(col, rules))


def fill_from_keywords(df: DataFrame, col: str, text_col: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Fill NULLs in ``col`` with the keyword label of ``text_col``."""
    return df.withColumn(col, F.coalesce(F.col(col), keyword_label(text_col, rules)))


def rounded_ratio(df: DataFrame, num: str, den: str, out: str) -> DataFrame:
    """``num / den`` rounded half to even into a bigint; NULL when the
    denominator is 0 or NULL."""
    ratio = F.when(F.col(den) != 0, round_half_even_long(F.try_divide(F.col(num), F.col(den))))
    return df.withColumn(out, ratio)


def age_in_years(df: DataFrame, col: str, out: str, as_of_year: int | None = None) -> DataFrame:
    """``as_of_year - col`` (the current year when not given); may be negative."""
    year = F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())
    return df.withColumn(out, year.cast("long") - F.col(col))


def bin_values(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], out: str) -> DataFrame:
    """Right-closed bins ``(edges[i], edges[i+1]]``; outside or NULL gives NULL."""
    return df.withColumn(out, right_closed_bins(col, edges, labels))


def date_parts(df: DataFrame, col: str, names: tuple[str, str, str]) -> DataFrame:
    """Calendar year, month (1-12) and quarter (1-4) of a date column."""
    y, m, q = names
    return df.withColumn(y, F.year(col)).withColumn(m, F.month(col)).withColumn(q, F.quarter(col))
