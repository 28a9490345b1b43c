import datetime as dt



from martkit.operators import analytics, conform, history, star
from martkit.plans.retail import build_dim_customer
from tests.helpers import rows

D = [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]


def test_step_by_step_scd2_equals_fused_scd2(spark):
    data = [("C", "A", D[0]), ("C", "A", D[1]), ("C", "B", D[2]), ("C", "A", D[3]),
            ("K", None, D[0]), ("K", "X", D[1]), (None, "Z", D[0])]
    df = spark.createDataFrame(data, "CustomerID string, Country string, ingestion_date date")
    clean = history.exclude_conflicts(conform.drop_null_keys(df, ["CustomerID"]),
                                      "CustomerID", "ingestion_date", ["Country"])
    flagged = history.flag_changes(clean, ["CustomerID"], "ingestion_date", ["Country"])
    numbered = history.number_versions(flagged, ["CustomerID"], "ingestion_date")
    collapsed = history.collapse_versions(numbered, ["CustomerID"], "version", "ingestion_date",
                                          ["Country"])
    closed = history.close_validity(collapsed, ["CustomerID"])
    got = sorted(rows(closed.select("CustomerID", "Country", "valid_from", "valid_to", "is_current")), key=str)
    fused = build_dim_customer(df).filter("customer_key <> -1").select(
        "customer_id", "country", "valid_from", "valid_to", "is_current")
    assert got == sorted(rows(fused), key=str)


def test_lookups_and_filters(spark):
    fact = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    dim = spark.createDataFrame([("a", "x")], "k2 string, attr string")
    got = sorted(rows(star.lookup_optional(fact, "k", dim, "k2", {"attr": "attr"})), key=str)
    assert got == sorted([("a", 1, "x"), (None, 2, None), ("b", 3, None)], key=str)
    keys = spark.createDataFrame([("a",), ("a",)], "k string")
    assert rows(star.rows_for_keys(fact, keys, ["k"])) == [("a", 1)]
    days = spark.createDataFrame([(dt.date(2026, 6, 30),), (dt.date(2026, 7, 1),),
                                  (dt.date(2026, 7, 31),), (dt.date(2026, 8, 1),)], "d date")
    kept = days.filter(analytics.in_previous_month("d", dt.date(2026, 8, 15)))
    assert rows(kept) == [(dt.date(2026, 7, 1),), (dt.date(2026, 7, 31),)]
    s = analytics.summarize(spark.createDataFrame([("g", 0.1), ("g", 0.2)], "g string, x double"),
                            ["g"], sums=["x"])
    assert [float(r[1]) for r in s.collect()] == [0.3]
    assert conform.distinct_values(fact, ["v"]).count() == 3
