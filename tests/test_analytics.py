import datetime as dt

from martkit.operators import analytics
from tests.helpers import rows

DIM_P = ("product_key bigint, stock_code string, description string, unit_price double, "
         "valid_from date, valid_to date, is_current boolean")


def dim(spark, data):
    return spark.createDataFrame(data, DIM_P)


def test_two_falls_of_one_product_in_a_month(spark):
    d = dim(spark, [(1, "P", "x", 10.0, dt.date(2026, 6, 1), dt.date(2026, 6, 30), False),
                    (2, "P", "x", 8.0, dt.date(2026, 7, 1), dt.date(2026, 7, 14), False),
                    (3, "P", "x", 5.0, dt.date(2026, 7, 15), None, True)])
    out = analytics.top_product_price_drops(d, dt.date(2026, 8, 15))
    assert rows(out.select("valid_from", "price_drop")) == [(dt.date(2026, 7, 15), 3.0),
                                                            (dt.date(2026, 7, 1), 2.0)]


def test_december_fall_counts_in_january(spark):
    d = dim(spark, [(1, "P", "x", 10.0, dt.date(2026, 11, 1), dt.date(2026, 11, 30), False),
                    (2, "P", "x", 9.0, dt.date(2026, 12, 1), None, True)])
    out = analytics.top_product_price_drops(d, dt.date(2027, 1, 10))
    assert rows(out.select("stock_code", "price_drop")) == [("P", 1.0)]
    # the month bound is half-open: on as_of's own month it is not "last month"
    assert analytics.top_product_price_drops(d, dt.date(2026, 12, 31)).count() == 0


def test_single_snapshot_gives_empty_result_with_schema(spark):
    d = dim(spark, [(1, "P", "x", 10.0, dt.date(2026, 7, 1), None, True)])
    out = analytics.top_product_price_drops(d, dt.date(2026, 8, 1))
    assert out.count() == 0
    assert out.columns == ["stock_code", "description", "previous_unit_price", "unit_price",
                           "price_drop", "valid_from"]


def test_top_countries_tie_break_and_unknown_excluded(spark):
    data = [(1, "a", "B", None, None, True), (2, "b", "A", None, None, True),
            (-1, None, "Unknown", None, None, True), (3, "c", "C", None, None, False)]
    d = spark.createDataFrame(data, "customer_key bigint, customer_id string, country string, "
                                    "valid_from date, valid_to date, is_current boolean")
    assert rows(analytics.top_countries_by_customers(d, 10)) == [("A", 1), ("B", 1)]


def test_revenue_by_month_with_and_without_date_dimension(spark):
    fact = spark.createDataFrame(
        [("1", 20260131, 2, 3.0, False), ("1", 20260131, 1, 1.5, False),
         ("C2", 20260201, -1, -1.5, True), ("3", None, 5, 5.0, False)],
        "invoice_no string, date_key int, quantity int, revenue double, is_cancellation boolean")
    dates = spark.createDataFrame([(20260131, 2026, 1), (20260201, 2026, 2)],
                                  "date_key int, year int, month int")
    expected = [(2026, 1, 4.5, 3, 2, 1, 0), (2026, 2, -1.5, -1, 1, 1, 1)]
    assert rows(analytics.revenue_by_month(fact, dates)) == expected
    assert rows(analytics.revenue_by_month(fact)) == expected
