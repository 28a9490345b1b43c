"""Calendar attributes for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column | str) -> Column:
    """Integer key yyyymmdd of a date, e.g. 20260301; null for null."""
    col = F.col(d) if isinstance(d, str) else d
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def calendar_attributes(d: Column | str) -> list[Column]:
    """The date dimension's columns for a date column, in table order."""
    col = F.col(d) if isinstance(d, str) else d
    return [
        date_key(col).alias("date_key"),
        col.alias("date"),
        F.dayofmonth(col).cast("int").alias("day"),
        F.month(col).cast("int").alias("month"),
        F.date_format(col, "MMMM").alias("month_name"),
        F.quarter(col).cast("int").alias("quarter"),
        F.year(col).cast("int").alias("year"),
        F.date_format(col, "EEEE").alias("day_of_week"),
    ]
