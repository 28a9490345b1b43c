"""Continuous landing and cleaning of order batches.

Both jobs read order files from a landing folder with the file stream
source and run with ``availableNow``: they process everything that has
arrived, commit their progress in the checkpoint folder and stop.  Started
again, they resume after the last committed input, so batches arriving over
days are handled by a scheduled run of the same job.

* ``stream_ingest_orders`` appends to the bronze table through the file sink,
  whose commit log makes each input file land exactly once.
* ``stream_clean_orders`` cleans each micro-batch, keeps one row per line
  (the earliest batch within the micro-batch) and drops lines already in
  silver, however late the copy arrives.  The silver table itself is the
  memory of seen lines, so a micro-batch replayed after a failure writes
  nothing twice.  Silver is cut down to the micro-batch's invoices by a
  broadcast semi join before the comparison (see
  ``martkit.operators.conform.unseen_lines``), so a trigger scans the
  history but shuffles only the matching part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import conform
from martkit.session import ensure_utc
from martkit.sources.feeds import FEED_SCHEMAS
from martkit.sources.tables import if_exists

PARTITIONS = ("ingestion_date", "ingestion_hour")
SILVER_SCHEMA = ("InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp, "
                 "CustomerID string, ingestion_date date, ingestion_hour int, "
                 "is_cancellation boolean")


def _order_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None):
    ensure_utc(spark)
    reader = spark.readStream.schema(FEED_SCHEMAS["order_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def stream_ingest_orders(spark: SparkSession, landing_dir: str, bronze_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Land all order files that have arrived into bronze, then stop."""
    query = (_order_stream(spark, landing_dir, max_files_per_trigger)
             .writeStream.format("parquet")
             .partitionBy(*PARTITIONS)
             .option("path", bronze_path)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver order table, or an empty one before the first write."""
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    silver = if_exists(lambda: spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*empty.columns))
    return empty if silver is None else silver


def new_silver_lines(cleaned: DataFrame, silver: DataFrame) -> DataFrame:
    """Cleaned lines of a micro-batch that are not yet in silver.

    ``cleaned`` is the micro-batch after ``conform.clean_orders`` (copies
    inside it keep the earliest batch stamp); the comparison with silver is
    null-safe on the five line columns and only shuffles the silver rows of
    the micro-batch's invoices."""
    return conform.unseen_lines(cleaned, silver)


def stream_clean_orders(spark: SparkSession, landing_dir: str, silver_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Clean all order files that have arrived into silver, then stop."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        cleaned = conform.clean_orders(batch).persist()
        try:
            rows = new_silver_lines(cleaned, read_silver(batch.sparkSession, silver_path))
            rows.hint("rebalance", *PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(silver_path)
        finally:
            cleaned.unpersist()

    query = (_order_stream(spark, landing_dir, max_files_per_trigger)
             .writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
