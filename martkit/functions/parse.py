"""Strict, never-failing parsers for raw text fields.

Each parser guards Spark's ``try_`` conversions with a whole-string pattern,
so values that Spark alone would accept leniently (``1.5`` as an integer,
``1d`` or ``Infinity`` as a double, padded or two-digit-year times) become
null instead.  Bad values never raise: the row stays, with a null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.text import trim_spaces

# Invoice times are delivered as month/day/four-digit-year hour:minute.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"
INVOICE_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"

# An integer: optional sign and ASCII digits, surrounded by optional spaces.
INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# A decimal number: optional sign, digits, optional fraction and exponent.
DOUBLE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """The 32-bit integer spelled by the text, else null (out of range too)."""
    col = _col(c)
    return F.when(col.rlike(INT_PATTERN), trim_spaces(col).try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """The double spelled by the U+0020-trimmed text, else null."""
    t = trim_spaces(c)
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def parse_timestamp(c: Column | str, fmt: str = INVOICE_TIME_FORMAT,
                    pattern: str = INVOICE_TIME_PATTERN) -> Column:
    """A timestamp when the whole text matches ``fmt`` with a real date and
    time, else null.  Interpreted in the session time zone (pin it to UTC)."""
    col = _col(c)
    return F.when(col.rlike(pattern), F.try_to_timestamp(col, F.lit(fmt)))
