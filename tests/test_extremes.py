"""Values that feeds may deliver but no report may fail on."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from martkit.functions import parse_double, parse_int, parse_timestamp
from martkit.operators import analytics
from martkit.plans import jobs, reports
from martkit.plans.retail import RetailMart
from martkit.sources.feeds import stamp_ingestion
from tests.helpers import rows, write_feeds

DAY = dt.date(2026, 3, 1)


def test_line_ends_are_not_part_of_a_number(spark):
    df = spark.createDataFrame([("12\r", "2.5\n", "1/5/2026 9:00\n"), ("12", "2.5", "1/5/2026 9:00")], "i string, d string, t string")
    got = rows(df.select(parse_int("i"), parse_double("d"), parse_timestamp("t").isNull()))
    assert got == [(None, None, True), (12, 2.5, False)]


def test_reports_survive_an_extreme_price(spark, scratch):
    feeds = write_feeds(
        spark, os.path.join(scratch, "feeds"), customers=[("5", "Malta", DAY)],
        products=[("Z1", "Clock", "1e33", DAY), ("Z2", "Card", "0.125", DAY), ("Z3", "Pen", "1", DAY), ("Z3", "Pen", "2", DAY),
                  ("Z3", "Pen box", "2", DAY)],
        orders=[("1", "Z1", "3", "3/1/2026 8:00", "5", DAY, 9), ("2", "Z2", "1", "3/1/2026 8:00", "5", DAY, 9)])
    totals = dict(rows(reports.invoice_totals(spark, feeds).select("invoice_no", "net_revenue")))
    assert math.isclose(totals["1"], 3e33) and totals["2"] == 0.125
    assert math.isclose(rows(reports.revenue_by_country(spark, feeds))[0][1], 3e33)
    assert reports.price_vs_sales_volume(spark, feeds).count() == 2
    turnover = jobs.fact_orders_point_in_time(spark, feeds)
    assert analytics.stock_turnover_by_month(turnover, RetailMart.from_feeds(spark, feeds).dim_product).count() == 2
    mean = rows(reports.price_resolution_candidates(spark, feeds).select("mean_price"))
    assert math.isclose(mean[0][0], 5 / 3)


def test_revenue_is_exact_beside_large_amounts(spark):
    dim = spark.createDataFrame([(1, "Malta", True), (2, "Malta", True), (3, "Oman", True)], "customer_key long, country string, is_current boolean")
    fact = spark.createDataFrame([(1, 1e16), (2, 1.0), (1, -1e16), (2, None), (3, None), (1, 0.01)], "customer_key long, revenue double")
    assert rows(analytics.revenue_by_country(fact, dim)) == [("Malta", 1.01), ("Oman", None)]
    tenths = spark.range(300_000).select(F.lit(1).cast("long").alias("customer_key"), F.lit(0.1).alias("revenue"))
    assert rows(analytics.revenue_by_country(tenths, dim)) == [("Malta", 30_000.0)]


def test_key_cardinality_of_an_empty_feed(spark, scratch):
    got = rows(reports.key_cardinality(spark, write_feeds(spark, os.path.join(scratch, "none"))))
    assert got and all(r[2:] == (0, 0, 0, 0) for r in got)


def test_deliveries_are_stamped_in_utc(spark):
    at = dt.datetime(2026, 1, 2, 22, 5)
    row = stamp_ingestion(spark.range(1), at, hourly=True).select("ingestion_date", F.col("ingestion_hour")).first()
    assert tuple(row) == (dt.date(2026, 1, 2), 22)
