import datetime as dt

from pyspark.sql import functions as F

from martkit.operators import conform
from tests.helpers import feed, rows

D = dt.date(2026, 1, 1)


def test_spellings_of_a_line_become_one_and_returns_are_flagged(spark):
    bronze = feed(spark, "order_lines", [("901", "kite9x", "2", "7/4/2026 17:05", "70", D, 3),
                                         ("901", "KITE9X  ", "2", "7/4/2026 17:05", "70", D, 3),
                                         ("C902", "  Kite9x", "-2", "7/5/2026 9:00", "70", D, 3)])
    got = conform.clean_orders(bronze).select("InvoiceNo", "StockCode", "Quantity", "is_cancellation")
    assert sorted(rows(got)) == [("901", "KITE9X", 2, False), ("C902", "KITE9X", -2, True)]


def test_repeat_across_batches_keeps_earliest(spark):
    line = ("1", "A", "2", "12/1/2025 8:26", None)
    bronze = feed(spark, "order_lines", [
        (*line, dt.date(2026, 1, 2), 1), (*line, D, 11), (*line, D, 10),
        ("1", "A", "3", "12/1/2025 8:26", None, D, 10),   # other quantity: its own line
    ])
    out = conform.clean_orders(bronze).orderBy("Quantity")
    assert rows(out.select("Quantity", "ingestion_date", "ingestion_hour")) == [(2, D, 10), (3, D, 10)]


def test_unparseable_values_become_null_and_rows_stay(spark):
    bronze = feed(spark, "order_lines", [
        ("1", "A", "abc", "2/30/2010 8:45", "1", D, 10),
        ("2", "A", "1.5", "12/1/10 8:45", "1", D, 10),
        ("c1", "A", "1e2", "12/1/2010 8:45:00", None, D, 10),
        (None, "A", "4", "12/1/2010 8:45", None, D, 10),
    ])
    out = conform.clean_orders(bronze).orderBy("InvoiceNo")
    got = rows(out.select("InvoiceNo", "Quantity", "InvoiceDate", "is_cancellation"))
    assert got == [(None, 4, dt.datetime(2010, 12, 1, 8, 45), None),
                   ("1", None, None, False), ("2", None, None, False), ("c1", None, None, False)]


def test_products_drop_unusable_descriptions_only(spark):
    bronze = feed(spark, "product_snapshots", [
        ("p1", " Damaged ", "0", D), ("p1", "damaged box", "0", D), ("p2", "  ", "0", D),
        ("p3", None, "1", D), ("p4", "\t", "1", D), ("p5", "STOCK CHECK", "0", D),
        ("p6", "Mug", "x", D), ("p6", "Mug", "1e2", D),
    ])
    out = conform.clean_products(bronze).orderBy("StockCode", "UnitPrice")
    assert rows(out.select("StockCode", "Description", "UnitPrice")) == [
        ("P1", "damaged box", 0.0), ("P4", "\t", 1.0), ("P6", "Mug", None), ("P6", "Mug", 100.0)]


def test_customers_keep_every_row(spark):
    bronze = feed(spark, "customer_snapshots", [
        (None, "France", D), ("  ", "France ", D), (" 7 ", "X", D), (" 7 ", "X", D), ("7", "Y", D)])
    out = conform.clean_customers(bronze)
    assert sorted(rows(out.select("CustomerID", "Country")), key=str) == sorted(
        [(None, "France"), ("", "France"), ("7", "X"), ("7", "X"), ("7", "Y")], key=str)


def test_unseen_lines_both_paths_are_null_safe(spark):
    cols = "InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp, CustomerID string"
    batch = spark.createDataFrame([("1", "A", 1, None, None), (None, "B", 2, None, "7"),
                                   ("2", "C", None, None, None), (None, "D", 1, None, None)], cols)
    seen = spark.createDataFrame([("1", "A", 1, None, None), (None, "B", 2, None, "7"),
                                  ("9", "C", None, None, None)], cols)
    for bound in (conform.MAX_BROADCAST_INVOICES, 0):
        out = conform.unseen_lines(batch, seen, max_broadcast_keys=bound)
        assert sorted(rows(out.select("InvoiceNo", "StockCode")), key=str) == sorted(
            [("2", "C"), (None, "D")], key=str)


def test_lines_of_an_invoice_stay_together_and_unnamed_ones_spread(spark):
    lines = [(invoice, f"A{i}", "2", "12/1/2025 8:26", None, D, 1) for i in range(180) for invoice in (str(i % 9), None)]
    typed = conform.type_orders(feed(spark, "order_lines", lines * 2))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = conform.clean_orders(feed(spark, "order_lines", lines * 2)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == typed.distinct().count() == 360
    tasks = {invoice: {r.task for r in got if r.InvoiceNo == invoice} for invoice in [None, *map(str, range(9))]}
    assert len(tasks.pop(None)) > 1 and {len(t) for t in tasks.values()} == {1}


def test_history_outside_the_times_of_a_batch_is_left_out(spark):
    line = lambda n, at: (n, "A", "1", at, None, D, 1)
    clean = lambda *lines: conform.clean_orders(feed(spark, "order_lines", list(lines)))
    seen = clean(line("1", "1/5/2026 8:00"), line("2", None), line("3", "3/3/2020 9:00"))
    batch = clean(line("1", "1/5/2026 8:00"), line("2", None), line("4", "1/6/2026 9:30"))
    out = conform.unseen_lines(batch, seen)
    assert [r.InvoiceNo for r in out.collect()] == ["4"]
    assert "<= 2026-01-06 09:30:00" in out._jdf.queryExecution().optimizedPlan().toString()


def test_repeats_are_removed_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(conform, "ROWS_TOGETHER", 10)
    lines = [(f"{n % 500}", "A", "1", "1/2/2026 3:04", "7", dt.date(2026, 1, 2), n // 500) for n in range(1000)]
    clean = conform.clean_orders(feed(spark, "order_lines", lines))
    tasks = clean.select("ingestion_hour", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 500 and {r.ingestion_hour for r in tasks} == {0}
    assert len({r.task for r in tasks}) > 50
