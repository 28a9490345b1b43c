"""Raw feeds: all business fields are text exactly as delivered.

A feed can come as the delivered Parquet landing table (business columns
plus the delivery stamp) or as headered CSV files, read without type
inference and stamped with the delivery time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from martkit.session import ensure_utc


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


FEED_SCHEMAS: dict[str, StructType] = {
    "customer_snapshots": StructType(
        _strings("CustomerID", "Country") + [StructField("ingestion_date", DateType(), True)]),
    "product_snapshots": StructType(
        _strings("StockCode", "Description", "UnitPrice")
        + [StructField("ingestion_date", DateType(), True)]),
    "order_lines": StructType(
        _strings("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID")
        + [StructField("ingestion_date", DateType(), True),
           StructField("ingestion_hour", IntegerType(), True)]),
}

BATCH_COLUMNS = {
    "customer_snapshots": ("ingestion_date",),
    "product_snapshots": ("ingestion_date",),
    "order_lines": ("ingestion_date", "ingestion_hour"),
}


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """A landed feed (``<feed_dir>/<name>.parquet``) with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


def read_raw_csv(spark: SparkSession, path: str, columns: Iterable[str] | None = None,
                 line_sep: str = "\n", **options) -> DataFrame:
    """Headered CSV as text: every field as delivered, an empty one as null.

    Quoted fields may hold commas, line breaks and quotes, each quote doubled;
    a backslash is a character like any other.  Columns are matched by the
    names in the header.  ``columns`` chooses and orders them; one that the
    files lack is null.  Files whose headers differ can't be read together:
    Spark then stops instead of mixing columns up.  Other reader options pass through."""
    plain = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": line_sep} | options
    header = spark.read.options(**plain).csv(path).columns
    raw = spark.read.options(enforceSchema=False, **plain).schema(StructType(_strings(*header))).csv(path)
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in raw.columns
                        else F.lit(None).cast("string").alias(c) for c in columns or header])


def stamp_ingestion(df: DataFrame, at: _dt.datetime | None = None,
                    hourly: bool = False) -> DataFrame:
    """Add the delivery date (and hour, for hourly feeds), in UTC.  A time
    without a zone is UTC, whatever zone this machine is in."""
    ensure_utc(df.sparkSession)
    if at is not None and at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    out = df.withColumn("ingestion_date", F.to_date(ts))
    if hourly:
        out = out.withColumn("ingestion_hour", F.hour(ts).cast("int"))
    return out


def select_batches(df: DataFrame, batches: Iterable | None,
                   columns: tuple[str, ...] = ("ingestion_date",)) -> DataFrame:
    """Restrict a feed to the given deliveries (None = all).

    Each batch is a date (or a (date, hour) tuple for hourly feeds); the
    filter is a plain predicate on partition columns, so it prunes.
    """
    if batches is None:
        return df
    batches = list(batches)
    if not batches:
        return df.limit(0)
    if len(columns) == 1:
        return df.filter(F.col(columns[0]).isin([_as_date(b) for b in batches]))
    # One condition per hour, not per day: it stays short however many days are asked for.
    days: dict[int, set[_dt.date]] = {}
    for day, hour in batches:
        days.setdefault(int(hour), set()).add(_as_date(day))
    cond = F.lit(False)
    for hour, of in sorted(days.items()):
        cond = cond | ((F.col(columns[1]) == F.lit(hour)) & F.col(columns[0]).isin(sorted(of)))
    return df.filter(cond)


def batch_stamps(batches: Iterable, by: tuple[str, ...]) -> list[tuple]:
    """Deliveries as tuples of their partition values."""
    return [(_as_date(b),) if len(by) == 1 else (_as_date(b[0]), int(b[1])) for b in batches]


def _as_date(v):
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))
