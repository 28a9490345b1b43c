import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from martkit.operators import joins, star
from martkit.plans.retail import RetailMart
from tests.helpers import feed, rows

D = dt.date(2026, 1, 1)
T = dt.datetime(2026, 1, 5, 9, 30)
SILVER = ("InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp, "
          "CustomerID string, ingestion_date date, ingestion_hour int, is_cancellation boolean")
DIM_P = ("product_key bigint, stock_code string, description string, unit_price double, "
         "valid_from date, valid_to date, is_current boolean")
DIM_C = ("customer_key bigint, customer_id string, country string, valid_from date, "
         "valid_to date, is_current boolean")


def test_lines_resolve_to_current_versions(spark):
    # One returned pack, one guest sale of an unpriced product, one customer who
    # has left the master data, and two lines whose product can't be found.
    silver = spark.createDataFrame([("C81", "KITE", -4, T, "70", D, 6, True),
                                    ("82", "DRUM", 9, None, None, D, 6, False),
                                    ("83", "KITE", 2, T, "GONE", D, 6, False),
                                    ("84", "RETIRED", 5, T, "70", D, 6, False),
                                    ("85", None, 5, T, "70", D, 6, False)], SILVER)
    prod = spark.createDataFrame([(31, "KITE", "Red kite", 7.25, D, None, True),
                                  (32, "DRUM", "Tin drum", None, D, None, True),
                                  (33, "RETIRED", "Top", 3.0, D, dt.date(2026, 1, 3), False)], DIM_P)
    cust = spark.createDataFrame([(44, "70", "Peru", D, None, True), (-1, None, "Unknown", None, None, True)], DIM_C)
    fact = star.build_fact_orders(silver, prod, cust)
    assert sorted(rows(fact.select("invoice_no", "customer_key", "revenue", "date_key"))) == [
        ("82", -1, None, None), ("83", -1, 14.5, 20260105), ("C81", 44, -29.0, 20260105)]
    dropped = star.dropped_fact_lines(silver, prod)
    assert sorted(rows(dropped.select("InvoiceNo", "reason"))) == [("84", "unknown_code"), ("85", "null_code")]


def test_point_in_time_uses_version_valid_on_invoice_date(spark):
    t_old, t_new = dt.datetime(2026, 1, 20, 8, 0), dt.datetime(2026, 3, 2, 8, 0)
    silver = spark.createDataFrame([("1", "P", 1, t_old, "C", D, 1, False),
                                    ("2", "P", 1, t_new, "C", D, 1, False),
                                    ("3", "P", 1, dt.datetime(2025, 6, 1), "C", D, 1, False),
                                    ("4", "P", 1, None, "C", D, 1, False)], SILVER)
    prod = spark.createDataFrame([(1, "P", "x", 1.0, D, dt.date(2026, 2, 28), False),
                                  (2, "P", "x", 2.0, dt.date(2026, 3, 1), None, True)], DIM_P)
    cust = spark.createDataFrame([(5, "C", "A", dt.date(2026, 2, 1), None, True)], DIM_C)
    fact = star.build_fact_orders_point_in_time(silver, prod, cust).orderBy("invoice_no")
    assert rows(fact.select("invoice_no", "product_key", "unit_price", "customer_key")) == [
        ("1", 1, 1.0, -1), ("2", 2, 2.0, 5)]


def test_point_in_time_joins_agree_and_bear_any_date(spark, monkeypatch):
    far = dt.datetime(9999, 12, 31, 8, 0)
    silver = spark.createDataFrame([(str(i), "KITE", 1, far if i % 2 else T, "70" if i % 3 else None, D, 1, False)
                                    for i in range(12)], SILVER)
    prod = spark.createDataFrame([(1, "KITE", "x", 1.0, D, dt.date(2026, 2, 28), False),
                                  (2, "KITE", "x", 2.0, dt.date(2026, 3, 1), None, True)], DIM_P)
    cust = spark.createDataFrame([(5, "70", "Peru", D, None, True), (-1, None, "Unknown", None, None, True)], DIM_C)
    want = [(str(i), 1 + i % 2, 5 if i % 3 else -1) for i in range(12)]
    for small in (True, False):
        monkeypatch.setattr(star, "fits_broadcast", lambda df, small=small: small)
        fact = star.build_fact_orders_point_in_time(silver, prod, cust)
        assert sorted(rows(fact.select("invoice_no", "product_key", "customer_key"))) == sorted(want)


def test_point_in_time_fact_of_feeds_counts_hot_keys_before_cleaning(spark, monkeypatch):
    orders = [(str(i), " kite ", "1", "1/5/2026 9:30", " 70" if i % 3 else None, D, 10) for i in range(6)]
    mart = RetailMart(feed(spark, "customer_snapshots", [("70", "Peru", D)]),
                      feed(spark, "product_snapshots", [("KITE", "Red kite", "2.5", D)]), feed(spark, "order_lines", orders))
    counted = []
    count = joins.hot_keys
    for module in (joins, star):
        monkeypatch.setattr(module, "hot_keys", lambda df, key: counted.append(df) or count(df, key))
    monkeypatch.setattr(star, "fits_broadcast", lambda df: False)
    fact = rows(mart.fact_orders_point_in_time.select("invoice_no", "unit_price", F.col("customer_key") == -1))
    assert sorted(fact) == [(str(i), 2.5, i % 3 == 0) for i in range(6)]
    assert len(counted) == 2 and all(df is mart.bronze_orders for df in counted)


def test_dim_date_attributes(spark):
    silver = spark.createDataFrame([("1", "P", 1, dt.datetime(2026, 3, 1, 23, 59), None, D, 1, False),
                                    ("2", "P", 1, dt.datetime(2026, 3, 1, 0, 0), None, D, 1, False),
                                    ("3", "P", 1, None, None, D, 1, False)], SILVER)
    got = rows(star.build_dim_date(silver))
    assert got == [(20260301, dt.date(2026, 3, 1), 1, 3, "March", 1, 2026, "Sunday")]


def test_fact_plan_has_no_python_and_no_cartesian(spark):
    silver = spark.createDataFrame([], SILVER)
    fact = star.build_fact_orders(silver, spark.createDataFrame([], DIM_P), spark.createDataFrame([], DIM_C))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        fact.explain()
    plan = buf.getvalue()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_fact_is_the_same_through_broadcast_and_shuffled_lookups(spark, monkeypatch):
    from martkit.operators import star as star_mod
    silver = spark.createDataFrame([(str(i), "HOT" if i % 2 else f"P{i % 5}", 1, T,
                                     None if i % 3 == 0 else f"C{i % 4}", D, 10, False)
                                    for i in range(60)], SILVER)
    prod = spark.createDataFrame([(10 + i, f"P{i}", "x", float(i), D, None, True) for i in range(5)]
                                 + [(99, "HOT", "hot", 2.0, D, None, True)], DIM_P)
    cust = spark.createDataFrame([(20 + i, f"C{i}", "c", D, None, True) for i in range(3)], DIM_C)
    small = sorted(rows(star.build_fact_orders(silver, prod, cust)))
    monkeypatch.setattr(star_mod, "fits_broadcast", lambda df, max_rows=0: False)
    large = sorted(rows(star_mod.build_fact_orders(silver, prod, cust, hot_codes=["HOT"])))
    assert small == large and len(small) == 60
