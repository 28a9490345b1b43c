"""Column expressions shared by the operators (all Spark built-ins)."""

from martkit.functions.text import (
    trim_spaces,
    normalize_code,
    is_blank,
    equals_upper,
    starts_with_upper_c,
)
from martkit.functions.parse import (
    parse_int,
    parse_double,
    parse_timestamp,
    INVOICE_TIME_FORMAT,
)
from martkit.functions.keys import surrogate_key
from martkit.functions.calendar import date_key, calendar_attributes

__all__ = [
    "trim_spaces",
    "normalize_code",
    "is_blank",
    "equals_upper",
    "starts_with_upper_c",
    "parse_int",
    "parse_double",
    "parse_timestamp",
    "INVOICE_TIME_FORMAT",
    "surrogate_key",
    "date_key",
    "calendar_attributes",
]
