import datetime as dt
import os

from pyspark.sql import functions as F

from martkit.plans import jobs, reports
from martkit.plans.jobs import Warehouse
from martkit.sources.tables import publish_table, read_build, read_published, write_build
from tests.helpers import rows, write_feeds

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def _feeds(spark, folder, country="FR"):
    return write_feeds(
        spark, folder,
        customers=[("1", country, D1), ("2", "DE", D2)],
        products=[("P1", "Mug", "2.5", D1), ("p1 ", "Mug", "2.5", D2)],
        orders=[("1", "P1", "2", "1/5/2026 9:00", "1", D1, 10),
                ("1", "P1", "2", "1/5/2026 9:00", "1", D1, 11),
                ("2", "P1", "1", "1/6/2026 9:00", None, D1, 11)])


def test_relanding_replaces_only_its_partition(spark, scratch):
    feed_dir = _feeds(spark, os.path.join(scratch, "feeds"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.land_feed(wh, feed_dir, "customer_snapshots")
    changed = _feeds(spark, os.path.join(scratch, "feeds2"), country="ES")
    jobs.land_feed(wh, changed, "customer_snapshots", [D1])
    jobs.land_feed(wh, changed, "customer_snapshots", [D1])
    got = sorted(rows(wh.bronze("customer_snapshots")), key=str)
    assert got == sorted([("1", "ES", D1), ("2", "DE", D2)], key=str)


def test_relanding_one_hour_keeps_other_hours(spark, scratch):
    feed_dir = _feeds(spark, os.path.join(scratch, "feeds"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.land_feed(wh, feed_dir, "order_lines")
    jobs.land_feed(wh, feed_dir, "order_lines", [(D1, 11)])
    per = wh.bronze("order_lines").groupBy("ingestion_hour").count().orderBy("ingestion_hour")
    assert rows(per) == [(10, 1), (11, 2)]


def test_incremental_batches_equal_full_rebuild(spark, scratch):
    feed_dir = _feeds(spark, os.path.join(scratch, "feeds"))
    full = Warehouse(spark, os.path.join(scratch, "full"))
    jobs.land_feed(full, feed_dir, "order_lines")
    jobs.clean_orders_job(full)
    inc = Warehouse(spark, os.path.join(scratch, "inc"))
    for hour in (10, 11):
        jobs.land_feed(inc, feed_dir, "order_lines", [(D1, hour)])
        jobs.clean_orders_incremental_job(inc, D1, hour)
    again = jobs.clean_orders_incremental_job(inc, D1, 11)
    assert sorted(rows(inc.silver_orders()), key=str) == sorted(rows(full.silver_orders()), key=str)
    assert rows(again.select("InvoiceNo")) == [("2",)]


def test_publish_keeps_readers_on_whole_builds(spark, scratch):
    root = os.path.join(scratch, "gold")
    publish_table(spark.range(3), root, "t")
    publish_table(spark.range(5), root, "t")
    assert read_published(spark, root, "t").count() == 5


def test_a_large_table_is_split_into_parts_without_moving_its_rows(spark, scratch):
    df = spark.range(0, 100, 1, 4)
    written = write_build(df, scratch, "t", F.col("id") % 2, rows=100)
    assert set(written["folders"]) == {"0", "1"}
    assert all(len(os.listdir(os.path.join(scratch, f))) >= 4 for f in written["folders"].values())  # one from each task
    assert sorted(r[0] for r in read_build(spark, scratch, written).collect()) == list(range(100))


def test_mart_rerun_gives_same_tables(spark, scratch):
    feed_dir = _feeds(spark, os.path.join(scratch, "feeds"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    first = sorted(rows(jobs.run_mart(spark, feed_dir, wh)))
    second = sorted(rows(jobs.run_mart(spark, feed_dir, wh)))
    assert first == second
    counts = dict(first)
    assert counts["silver_orders"] == 2 and counts["fact_orders"] == 2
    assert counts["dim_product"] == 1 and counts["dim_customer"] == 3
    fact = wh.gold("fact_orders")
    assert rows(fact.agg(F.sum("revenue"))) == [(7.5,)]


def test_rerun_after_a_stop_equals_one_run(spark, scratch):
    feed_dir = _feeds(spark, os.path.join(scratch, "feeds"))
    stopped = Warehouse(spark, os.path.join(scratch, "stopped"))
    # a run that stopped after landing and cleaning, before any gold table
    for feed in ("customer_snapshots", "product_snapshots", "order_lines"):
        jobs.land_feed(stopped, feed_dir, feed)
    jobs.clean_orders_job(stopped)
    after_stop = sorted(rows(jobs.run_mart(spark, feed_dir, stopped)))
    clean = Warehouse(spark, os.path.join(scratch, "clean"))
    assert after_stop == sorted(rows(jobs.run_mart(spark, feed_dir, clean)))
    for name in ("dim_customer", "dim_product", "dim_date", "fact_orders"):
        assert sorted(rows(stopped.gold(name)), key=str) == sorted(rows(clean.gold(name)), key=str)


def test_cleaning_again_replaces_only_processed_dates(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.land_feed(wh, _feeds(spark, os.path.join(scratch, "f1")), "customer_snapshots")
    jobs.clean_customers_job(wh)
    first = sorted(rows(wh.silver_customers()), key=str)
    jobs.clean_customers_job(wh)
    assert sorted(rows(wh.silver_customers()), key=str) == first
    jobs.land_feed(wh, _feeds(spark, os.path.join(scratch, "f2"), country=" ES "), "customer_snapshots")
    jobs.clean_customers_job(wh, [D1])
    assert sorted(rows(wh.silver_customers()), key=str) == sorted(
        [("1", "ES", D1), ("2", "DE", D2)], key=str)


def test_csv_delivery_lands_as_text_and_reruns_replace(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    # a made-up order delivery with padding, a bad quantity and an empty field
    with open(os.path.join(folder, "orders.csv"), "w") as fh:
        fh.write("InvoiceNo,StockCode,Quantity,InvoiceDate,CustomerID\n")
        fh.write("536365, 85123a ,6,12/1/2025 8:26,17850\n")
        fh.write("C536379,D,n/a,12/1/2025 9:41,\n")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    at = dt.datetime(2026, 1, 2, 14, 5)
    assert jobs.land_csv(wh, folder, "order_lines", at) == 2
    assert jobs.land_csv(wh, folder, "order_lines", at) == 2
    got = sorted(rows(wh.bronze("order_lines")), key=str)
    assert got == sorted([("536365", " 85123a ", "6", "12/1/2025 8:26", "17850", dt.date(2026, 1, 2), 14),
                          ("C536379", "D", "n/a", "12/1/2025 9:41", None, dt.date(2026, 1, 2), 14)], key=str)


def test_quoted_csv_fields_and_reordered_headers(spark, scratch):
    # Made-up product names with every character that CSV files quote, or that readers tend to change.
    names = ['MAT 17" RED, LARGE', "two\nlines", "carriage\r\nreturn", "back\\slash\\", '"', " padded ", "é½", '\\"']
    at = {"2025-12-31T23": names, "2026-01-01T00": ["late"]}
    folder = os.path.join(scratch, "csv")
    quote = lambda text: '"' + text.replace('"', '""') + '"'
    for hour, texts in at.items():
        os.makedirs(os.path.join(folder, f"delivered={hour}"))
        with open(os.path.join(folder, f"delivered={hour}", "p.csv"), "w", newline="", encoding="utf-8") as fh:
            fh.write("UnitPrice,Description,StockCode\n")
            fh.writelines(f'2.5,{quote(t)},""\n' for t in texts)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for _ in range(2):
        assert jobs.land_csv_deliveries(wh, folder, "product_snapshots") == 9
    want = [(None, t, "2.5", dt.date.fromisoformat(hour[:10])) for hour, texts in at.items() for t in texts]
    assert sorted(rows(wh.bronze("product_snapshots")), key=repr) == sorted(want, key=repr)


def test_an_empty_redelivery_clears_its_partition(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.run_mart(spark, _feeds(spark, os.path.join(scratch, "f1")), wh)
    nothing = write_feeds(spark, os.path.join(scratch, "f2"))
    jobs.land_feed(wh, nothing, "customer_snapshots", [D1])
    jobs.land_feed(wh, nothing, "order_lines", [(D1, 11)])
    jobs.clean_customers_job(wh, [D1])
    jobs.clean_orders_job(wh)
    assert rows(wh.bronze("customer_snapshots")) == rows(wh.silver_customers()) == [("2", "DE", D2)]
    assert wh.bronze("order_lines").count() == wh.silver_orders().count() == 1


def test_a_mart_without_any_delivery(spark, scratch):
    empty = write_feeds(spark, os.path.join(scratch, "none"))
    counts = dict(rows(jobs.build_mart(spark, empty)))
    assert counts.pop("dim_customer") == 1 and not any(counts.values())
    assert jobs.clean_orders_incremental(spark, empty).count() == 0
    for merge in (jobs.merge_customer_snapshot, jobs.merge_product_snapshot):
        assert merge(spark, empty).where("valid_from is not null").count() == 0


def test_stored_mart_answers_like_the_lazy_one(spark, scratch):
    from martkit.operators import analytics
    from martkit.plans.retail import RetailMart
    feed_dir = _feeds(spark, os.path.join(scratch, "feeds"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.run_mart(spark, feed_dir, wh)
    stored, lazy = jobs.StoredMart(wh), RetailMart.from_feeds(spark, feed_dir)
    a = sorted(rows(analytics.revenue_by_country(stored.fact_orders, stored.dim_customer)))
    b = sorted(rows(analytics.revenue_by_country(lazy.fact_orders, lazy.dim_customer)))
    assert a == b and a


def test_failed_build_leaves_readers_on_the_last_published_one(spark, scratch):
    import pytest

    root = os.path.join(scratch, "gold")
    publish_table(spark.range(3), root, "t")
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish_table(failing, root, "t")
    assert sorted(r[0] for r in read_published(spark, root, "t").collect()) == [0, 1, 2]


def test_corrected_deliveries_leave_no_old_rows(spark, scratch):
    """A delivery is landed again with nothing left to keep or to report."""
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    bad = write_feeds(spark, os.path.join(scratch, "bad"), products=[("K7", "Teapot", "n/a", D1), ("K8", "Tray", "4", D2)],
                      orders=[("70", "K7", "many", "1/5/2026 9:00", None, D1, 10)])
    for feed in ("product_snapshots", "order_lines"):
        jobs.land_feed(wh, bad, feed)
    assert jobs.clean_products_job(wh)["rows_kept"] == 2
    assert jobs.quarantine_products_job(wh).count() == jobs.quarantine_orders_job(wh).count() == 1
    mended = write_feeds(spark, os.path.join(scratch, "mended"), products=[("K7", "damaged", "1", D1)],
                         orders=[("70", "K7", "3", "1/5/2026 9:00", None, D1, 10)])
    jobs.land_feed(wh, mended, "product_snapshots", [D1])
    jobs.land_feed(wh, mended, "order_lines", [(D1, 10)])
    assert jobs.clean_products_job(wh, [D1]) == {"rows_read": 1, "rows_kept": 0, "rows_dropped": 1}
    assert rows(wh.silver_products().select("StockCode")) == [("K8",)]
    assert jobs.quarantine_products_job(wh).count() == jobs.quarantine_orders_job(wh).count() == 0


def test_a_batch_of_repeats_leaves_its_partition_empty(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    line = ("81", "K7", "3", "1/5/2026 9:00", None)
    first = write_feeds(spark, os.path.join(scratch, "a"), orders=[(*line, D1, 10), ("82", *line[1:], D1, 11)])
    jobs.land_feed(wh, first, "order_lines")
    for hour in (10, 11):
        jobs.clean_orders_incremental_job(wh, D1, hour)
    again = write_feeds(spark, os.path.join(scratch, "b"), orders=[(*line, D1, 11)])
    jobs.land_feed(wh, again, "order_lines", [(D1, 11)])
    assert jobs.clean_orders_incremental_job(wh, D1, 11).count() == 0
    assert rows(wh.silver_orders().select("InvoiceNo")) == [("81",)]


def test_reports_read_a_built_mart(spark, scratch):
    feed_dir = _feeds(spark, os.path.join(scratch, "feeds"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.run_mart(spark, feed_dir, wh)
    for report in (reports.revenue_by_country, reports.invoice_totals, reports.distinct_counts):
        assert sorted(rows(report(spark, jobs.StoredMart(wh))), key=str) == sorted(rows(report(spark, feed_dir)), key=str)
