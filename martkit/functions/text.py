"""Text normalisation used across the mart.

Feeds are delivered as raw text.  Trimming removes only the ASCII space
(U+0020): tabs and no-break spaces are data, not padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; null stays null."""
    return F.trim(_col(c), F.lit(" "))


def normalize_code(c: Column | str) -> Column:
    """Business codes compare trimmed and upper-cased."""
    return F.upper(trim_spaces(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after trimming U+0020."""
    col = _col(c)
    return col.isNull() | (trim_spaces(col) == F.lit(""))


def equals_upper(c: Column | str) -> Column:
    """True when text equals its Unicode upper-case form; null for null.

    Text without letters counts as upper case.
    """
    col = _col(c)
    return col == F.upper(col)


def starts_with_upper_c(c: Column | str) -> Column:
    """Cancellation test: the (trimmed) invoice starts with an upper-case C.

    Null in, null out; a lower-case ``c`` is not a cancellation.
    """
    return trim_spaces(c).startswith("C")
