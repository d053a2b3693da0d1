"""Date expressions: the strict year-month-day rule and UTC calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, then month and day of one or two digits, joined by hyphens,
# with nothing before or after.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, pattern: str, strict: bool = False) -> Column:
    """Text -> date by a Spark date pattern such as ``dd/MM/yyyy``. What does
    not match gives NULL or, with ``strict``, fails the query."""
    c = _col(c)
    date = F.try_to_date(c, pattern)
    if not strict:
        return date
    unread = F.raise_error(F.concat(F.lit(f"not a date written {pattern}: "), c)).cast("date")
    return F.when(c.isNotNull(), F.coalesce(date, unread))


def parse_ymd(c: str | Column, strict: bool = False) -> Column:
    """Text -> date when it is a real calendar day written year-month-day;
    anything else (a time of day, day-first forms, words, ``2023-02-29``)
    gives NULL. With ``strict``, a present value that does not parse fails
    the query instead (NULL stays NULL)."""
    c = _col(c)
    if strict:
        return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
            F.when(c.rlike(YMD_PATTERN), F.to_date(c, "yyyy-M-d")).otherwise(
                F.raise_error(F.concat(F.lit("not a year-month-day date: "), c)).cast("date")
            )
        )
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")
