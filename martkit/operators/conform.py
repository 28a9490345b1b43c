"""Bronze -> silver conformance: trimming, typing, filtering and de-duplication.

All operators are lazy DataFrame -> DataFrame transforms made of built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import (
    trim_spaces,
    normalize_code,
    parse_int,
    parse_double,
    parse_timestamp,
    starts_with_upper_c,
)

# Product descriptions that mark stock movements rather than products
# (compared whole, ignoring case, after trimming).
OPERATIONAL_TERMS = (
    "check",
    "damaged",
    "found",
    "adjustment",
    "amazon",
    "dotcom",
    "wet damaged",
    "wet/rusty",
    "stock check",
)

ORDER_LINE_FIELDS = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID")
BATCH = ("ingestion_date", "ingestion_hour")


def usable_text(col: str, denylist: Iterable[str] = OPERATIONAL_TERMS):
    """Predicate: trimmed text is present, non-empty and not a denylisted term."""
    t = trim_spaces(col)
    return t.isNotNull() & (t != F.lit("")) & ~F.lower(t).isin(list(denylist))


def drop_unusable_text(df: DataFrame, col: str,
                       denylist: Iterable[str] = OPERATIONAL_TERMS) -> DataFrame:
    return df.filter(usable_text(col, denylist))


def flag_prefix(df: DataFrame, col: str, out: str = "is_cancellation") -> DataFrame:
    """Mark rows whose trimmed value starts with upper-case C (null stays null)."""
    return df.withColumn(out, starts_with_upper_c(col))


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Trim ID and country; keep every row (nulls, repeats, conflicts)."""
    return bronze.select(
        trim_spaces("CustomerID").alias("CustomerID"),
        trim_spaces("Country").alias("Country"),
        F.col("ingestion_date"),
    )


def type_products(bronze: DataFrame) -> DataFrame:
    """Normalise code, trim description, parse price -- before any filter."""
    return bronze.select(
        normalize_code("StockCode").alias("StockCode"),
        trim_spaces("Description").alias("Description"),
        parse_double("UnitPrice").alias("UnitPrice"),
        F.col("ingestion_date"),
    )


def clean_products(bronze: DataFrame,
                   denylist: Iterable[str] = OPERATIONAL_TERMS) -> DataFrame:
    """Typed products, keeping rows with a usable description only."""
    return drop_unusable_text(type_products(bronze), "Description", denylist)


def type_orders(bronze: DataFrame) -> DataFrame:
    """Trim and type every order line (no rows dropped)."""
    return bronze.select(
        trim_spaces("InvoiceNo").alias("InvoiceNo"),
        normalize_code("StockCode").alias("StockCode"),
        parse_int("Quantity").alias("Quantity"),
        parse_timestamp("InvoiceDate").alias("InvoiceDate"),
        trim_spaces("CustomerID").alias("CustomerID"),
        F.col("ingestion_date"),
        F.col("ingestion_hour").cast("int").alias("ingestion_hour"),
    )


_LOW32 = 4294967296
_INT_OFFSET = 2147483648


def batch_order(date_col: str = "ingestion_date", hour_col: str = "ingestion_hour"):
    """Order-preserving 64-bit code of a (date, int) batch stamp: days since
    the epoch in the high 32 bits, the offset hour in the low 32 bits."""
    return (F.unix_date(F.col(date_col)).cast("long") * F.lit(_LOW32)
            + (F.col(hour_col).cast("long") + F.lit(_INT_OFFSET)))


def batch_from_order(code, date_col: str = "ingestion_date", hour_col: str = "ingestion_hour"):
    """Inverse of ``batch_order``: the (date, hour) columns."""
    return [F.date_from_unix_date(F.shiftright(code, 32).cast("int")).alias(date_col),
            ((code.bitwiseAND(F.lit(_LOW32 - 1))) - F.lit(_INT_OFFSET)).cast("int").alias(hour_col)]


# Rows that one task compares with each other when they stay side by side.  Such rows
# compress so well that partitions sized by their bytes would not fit in memory.
ROWS_TOGETHER = 1_000_000


def dedup_earliest(df: DataFrame, cols: Iterable[str] = ORDER_LINE_FIELDS,
                   batch: Iterable[str] = BATCH, together: Iterable[str] = ()) -> DataFrame:
    """One row per distinct ``cols`` (nulls equal), carrying the earliest batch.

    The batch stamp is folded into one order-preserving long, so this plans
    as a hash aggregate.  Repeated lines collapse before the shuffle, unless
    ``together`` names some of ``cols``: rows that agree on these then stay side by
    side, here and in later shuffles, which compresses them far better.  Rows
    where one of them is null are spread by all columns.  The rows are counted
    first, so that there are enough tasks for them.
    """
    cols, together = list(cols), list(together)
    date_col, hour_col = list(batch)
    first = F.min(batch_order(date_col, hour_col)).alias("_first")
    by = cols
    if together:
        known = reduce(Column.__and__, [F.col(c).isNotNull() for c in together])
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // ROWS_TOGETHER)
        df = (df.withColumn("_place", F.when(known, F.xxhash64(*together)).otherwise(F.xxhash64(*cols)))
              .repartition(tasks, "_place"))
        by = ["_place", *cols]
    return (df.groupBy(*by).agg(first)
            .select(*cols, *batch_from_order(F.col("_first"), date_col, hour_col)))


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Silver order lines: typed, de-duplicated across batches, flagged."""
    deduped = dedup_earliest(type_orders(bronze), together=("InvoiceNo", "InvoiceDate"))
    return deduped.withColumn("is_cancellation", F.col("InvoiceNo").startswith("C"))


SILVER_ORDER_COLUMNS = (*ORDER_LINE_FIELDS, *BATCH, "is_cancellation")


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows whose business keys are all present (blank keys stay)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    return df.filter(cond) if cond is not None else df


def distinct_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Distinct projection (partial-aggregated before the shuffle)."""
    return df.select(*cols).distinct()


# Broadcasting a batch's invoice numbers is safe up to this many keys
# (a hashed relation of a few tens of MB).
MAX_BROADCAST_INVOICES = 2_000_000


def unseen_lines(cleaned: DataFrame, seen: DataFrame,
                 max_broadcast_keys: int = MAX_BROADCAST_INVOICES) -> DataFrame:
    """Rows of ``cleaned`` whose five line columns match no row of ``seen``
    (null-safe).

    A new batch is small next to the history it is checked against.  The
    batch's distinct invoice numbers are counted first (an action on the
    batch alone).  Within the bound they are broadcast, so the history is cut
    down to those invoices by a map-side semi join: it is scanned but never
    shuffled.  Beyond the bound the plain shuffled anti join is used.  Copies
    share their invoice time, so history outside the batch's times is left out.
    Callers should persist ``cleaned``, which is read twice.
    """
    fields = list(ORDER_LINE_FIELDS)
    invoices = cleaned.select(F.col("InvoiceNo").alias("_inv")).distinct()
    if invoices.count() <= max_broadcast_keys:
        seen = seen.join(F.broadcast(invoices), seen["InvoiceNo"].eqNullSafe(F.col("_inv")),
                         "left_semi")
    time = F.col("InvoiceDate")
    first, last = cleaned.agg(F.min(time), F.max(time)).first()
    history = seen.where(time.isNull() | time.between(F.lit(first), F.lit(last))).select(*fields)
    cond = [cleaned[c].eqNullSafe(history[c]) for c in fields]
    return cleaned.join(history, cond, "left_anti")
