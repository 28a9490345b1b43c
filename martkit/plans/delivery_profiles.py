"""Profiles of the raw feeds, kept per delivery.

Each delivery is read once, when it arrives.  Its stored profile holds sketches that
add up, so running totals never need an old delivery again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.operators.profiling import delivery_profiles, running_profile
from martkit.plans.jobs import Warehouse
from martkit.sources.feeds import FEED_SCHEMAS, batch_stamps, read_feed, select_batches
from martkit.sources.tables import replace_partitions, rewrite_partitioned

BY = ("ingestion_date",)
SCHEMA = (StructType().add("ingestion_date", "date").add("row_count", "long").add("column_name", "string")
          .add("null_or_blank", "long").add("sketch", "binary"))


def _table(feed: str) -> str:
    return f"profiles_{feed}"


def profile_new(wh: Warehouse, feed_dir: str, feed: str, dates: Iterable | None = None) -> None:
    """Profile the deliveries of ``feed`` on the given dates (None: all), and store
    the profiles in place of earlier ones.  A date without rows any more has no profile."""
    dates = None if dates is None else list(dates)
    rows = select_batches(read_feed(wh.spark, feed_dir, feed), dates)
    profiles = delivery_profiles(rows, [c for c in FEED_SCHEMAS[feed].names if not c.startswith("ingestion_")])
    if dates is None:
        rewrite_partitioned(profiles, wh.path(_table(feed)), BY)
    else:
        replace_partitions(profiles, wh.path(_table(feed)), BY, batch_stamps(dates, BY))


def stored_profiles(wh: Warehouse) -> DataFrame:
    """Every profiled delivery of every feed, with running totals, from the stored profiles."""
    parts = [running_profile(wh.read(_table(feed), SCHEMA), feed) for feed in FEED_SCHEMAS]
    return parts[0].union(parts[1]).union(parts[2])


def profile_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile all deliveries of the three feeds."""
    wh = Warehouse.fresh(spark, "profile_deliveries")
    for feed in FEED_SCHEMAS:
        profile_new(wh, feed_dir, feed)
    return stored_profiles(wh)
