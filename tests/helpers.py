"""Shared helpers: build small typed DataFrames and compare with DuckDB."""

import math
import os

import duckdb

from martkit.sources.feeds import FEED_SCHEMAS

FEEDS = ("customer_snapshots", "product_snapshots", "order_lines")


def feed(spark, name, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS[name])


def write_feeds(spark, folder, customers=(), products=(), orders=()):
    """Write small feeds as Parquet landing tables in ``folder``."""
    for name, rows in (("customer_snapshots", customers), ("product_snapshots", products),
                       ("order_lines", orders)):
        feed(spark, name, list(rows)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__ if x is not None else "", x if x is not None else 0)
                 for x in row)


def duck_rows(feed_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols, out = rel.columns, rel.fetchall()
    con.close()
    return cols, out


def assert_same(df, feed_dir, sql):
    d_cols, d_rows = duck_rows(feed_dir, sql)
    assert list(df.columns) == list(d_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    assert len(a) == len(b)
    assert a == b
