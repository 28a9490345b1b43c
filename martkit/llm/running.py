"""Running totals over tables of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def n_ranges(rows: int) -> int:
    """Ranges to cut ``rows`` rows into so that neither the ranges nor the
    rows within one are many: the square root of the row count."""
    return max(1, math.isqrt(rows))


def shuffled_range(order: Column, ranges: int) -> Column:
    """The range, 0 to ``ranges`` - 1, of a 64-bit hash used as sort order."""
    share = order.cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)
    return F.least(F.floor(share * ranges), F.lit(ranges - 1)).cast("long")


def running_total(df: DataFrame, value: str, by: list[str], span: str,
                  order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``by``.

    ``span`` numbers consecutive ranges of the order, ``order`` sorts the rows
    within one.  Only the ranges' totals are summed up in one place, so a hot
    value of ``by`` is spread over its ranges.  ``by`` and ``span`` must not be null.
    """
    keys = [*by, span]
    before = Window.partitionBy(*by).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(*keys).agg(F.sum(value).alias("_total"))
              .select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
    return (df.join(totals, keys)
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_before"))
