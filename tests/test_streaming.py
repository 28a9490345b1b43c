import datetime as dt
import os

from martkit.streaming import orders as stream
from tests.helpers import feed, rows

D = dt.date(2026, 1, 1)
LINE = ("1", "p1", "2", "1/5/2026 9:00", "7")


def _arrive(spark, landing, batch_rows):
    feed(spark, "order_lines", batch_rows).coalesce(1).write.mode("append").parquet(landing)


def test_stream_with_restarts_lands_each_row_once_and_drops_late_copies(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _arrive(spark, landing, [(*LINE, D, 10), (*LINE, D, 10), ("2", "P2", "1", None, None, D, 10)])
    stream.stream_ingest_orders(spark, landing, f"{scratch}/bronze", f"{scratch}/chk_b")
    stream.stream_clean_orders(spark, landing, f"{scratch}/silver", f"{scratch}/chk_s")
    _arrive(spark, landing, [(*LINE, D, 13), ("3", "P3", "x", "bad", None, D, 13)])
    stream.stream_ingest_orders(spark, landing, f"{scratch}/bronze", f"{scratch}/chk_b")
    stream.stream_clean_orders(spark, landing, f"{scratch}/silver", f"{scratch}/chk_s")
    stream.stream_clean_orders(spark, landing, f"{scratch}/silver", f"{scratch}/chk_s")
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert bronze.count() == 5
    silver = stream.read_silver(spark, f"{scratch}/silver").orderBy("InvoiceNo")
    assert rows(silver.select("InvoiceNo", "StockCode", "ingestion_hour")) == [
        ("1", "P1", 10), ("2", "P2", 10), ("3", "P3", 13)]
