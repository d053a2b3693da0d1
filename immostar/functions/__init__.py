"""Column-level building blocks. Every function returns a native Spark
``Column`` so that the work stays inside whole-stage code generation."""

from immostar.functions.text import (
    NA_TOKENS,
    is_na_token,
    na_to_null,
    strip_unicode,
    normalize_text,
    keyword_label,
)
from immostar.functions.numbers import (
    PLAIN_DECIMAL,
    is_plain_decimal,
    parse_plain_decimal,
    round_half_even_long,
)
from immostar.functions.dates import (
    YMD_PATTERN,
    parse_ymd,
    utc_date,
    month_start,
)
from immostar.functions.bins import right_closed_bins

__all__ = [
    "NA_TOKENS",
    "is_na_token",
    "na_to_null",
    "strip_unicode",
    "normalize_text",
    "keyword_label",
    "PLAIN_DECIMAL",
    "is_plain_decimal",
    "parse_plain_decimal",
    "round_half_even_long",
    "YMD_PATTERN",
    "parse_ymd",
    "utc_date",
    "month_start",
    "right_closed_bins",
]
