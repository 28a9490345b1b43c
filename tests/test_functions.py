import datetime as dt

from pyspark.sql import functions as F

from martkit.functions import (
    parse_int, parse_double, parse_timestamp, trim_spaces, normalize_code, equals_upper,
    starts_with_upper_c, surrogate_key, date_key,
)


def test_parse_int_is_strict(spark):
    df = spark.createDataFrame([(v,) for v in
                                ["12", " 4 ", "-5", "+3", "1.5", "1e2", "n/a", "twelve", None,
                                 "99999999999", "\t4"]], "q string")
    got = [r[0] for r in df.select(parse_int("q")).collect()]
    assert got == [12, 4, -5, 3, None, None, None, None, None, None, None]


def test_parse_double_accepts_numbers_only(spark):
    df = spark.createDataFrame([(v,) for v in
                                ["2.55", " 3 ", "1e2", "-0.5", "1,25", "£2.50", "-", "0.5.0",
                                 "n/a", "Infinity", "NaN", "1d", None]], "p string")
    got = [r[0] for r in df.select(parse_double("p")).collect()]
    assert got == [2.55, 3.0, 100.0, -0.5] + [None] * 9


def test_parse_timestamp_whole_pattern_only(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Deliberately malformed invoice times, made up for the test.
    values = ["12/1/2025 8:45", "2/30/2026 8:45", "12/1/25 8:45", "2026-08-22 17:16",
              " 8/14/2026 14:40 ", "3/19/2026 15:15:00", "1/5/2026 24:00", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2025, 12, 1, 8, 45)
    assert got[1:] == [None] * 7


def test_trim_only_ascii_space(spark):
    df = spark.createDataFrame([(" a ",), ("\tb\t",), (" c",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_spaces("s")).collect()]
    assert got == ["a", "\tb\t", " c", "", None]
    codes = [r[0] for r in spark.createDataFrame([(" abc123 ",)], "s string")
             .select(normalize_code("s")).collect()]
    assert codes == ["ABC123"]


def test_upper_and_cancellation_flags(spark):
    df = spark.createDataFrame([("ABC",), ("Abc",), ("½ ?",), (None,)], "s string")
    assert [r[0] for r in df.select(equals_upper("s")).collect()] == [True, False, True, None]
    inv = spark.createDataFrame([("C536370",), ("c1",), (" C9",), (None,)], "s string")
    assert [r[0] for r in inv.select(starts_with_upper_c("s")).collect()] == [True, False, True, None]


def test_surrogate_key_is_deterministic_and_null_aware(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("a", None)],
                               "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys[:4])) == 4
    assert keys[0] == keys[4]
    assert all(k >= 0 for k in keys)


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key(F.col("d"))).collect()] == [20260301, None]


def test_feeds_pin_the_session_to_utc(spark, data_dir):
    import os

    from martkit.sources.feeds import read_feed
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        read_feed(spark, os.path.join(data_dir, "sf0.001"), "order_lines")
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
