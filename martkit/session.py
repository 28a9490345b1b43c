"""Session settings and the shared working folder.

The mart writes tables under a folder every executor can reach.  On a
cluster that is the folder named by ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory); the library never invents a
machine-local location.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import SparkSession

# Settings the operators are designed for.  Apply them when building a
# session; they only change planning, never results.
RECOMMENDED_CONF = {
    # Timestamps parse and render in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: runtime broadcast of small build sides, partition
    # coalescing and splitting of skewed sort-merge join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split oversized partitions of rebalanced (partitioned-table) writes.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Partition replacement on rerun instead of whole-table overwrite.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def ensure_utc(spark: SparkSession) -> None:
    """Invoice times are wall-clock times in UTC, and calendar dates are
    taken in UTC.  Both follow the session time zone, so the mart pins it."""
    tz = spark.conf.get("spark.sql.session.timeZone", None)
    if tz != "UTC":
        logging.getLogger("martkit").warning(
            "session time zone %s changed to UTC for the mart", tz)
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach.")
    return d.rstrip("/")


def new_build_id() -> str:
    """Time-ordered unique id for one run (sorts by start time)."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, under the shared folder."""
    return f"{shared_dir(spark)}/martkit/{label}-{new_build_id()}"
