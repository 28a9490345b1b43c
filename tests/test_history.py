import datetime as dt

from hypothesis import given, settings, strategies as st

from martkit.plans.retail import (
    build_dim_customer, build_dim_product, merge_customer_snapshot,
)
from martkit.operators.history import snapshot_conflicts
from tests.helpers import rows

D1, D2, D3, D4 = (dt.date(2026, m, 1) for m in (1, 2, 3, 4))


def customers(spark, data):
    return spark.createDataFrame(data, "CustomerID string, Country string, ingestion_date date")


def versions(dim):
    return rows(dim.filter("customer_key <> -1").orderBy("customer_id", "valid_from")
                .select("customer_id", "country", "valid_from", "valid_to", "is_current"))


def test_contradicting_snapshot_leaves_the_version_before_open(spark):
    dim = build_dim_customer(customers(spark, [("70", "Peru", D1), ("70", "Chad", D2), ("70", None, D2),
                                               ("70", "Peru", D3), ("71", "Oman", D2), ("71", "Oman", D2)]))
    assert versions(dim) == [("70", "Peru", D1, None, True), ("71", "Oman", D2, None, True)]


def test_product_with_two_names_on_a_date_waits_for_the_next(spark):
    df = spark.createDataFrame([("KITE", "RED KITE", 7.25, D2), ("KITE", "KITE, RED", 7.25, D2),
                                ("KITE", "RED KITE", 6.0, D4)],
                               "StockCode string, Description string, UnitPrice double, ingestion_date date")
    assert rows(build_dim_product(df).select("stock_code", "unit_price", "valid_from")) == [("KITE", 6.0, D4)]


def test_a_b_a_is_three_versions_closed_the_day_before(spark):
    dim = build_dim_customer(customers(spark, [("C", "A", D1), ("C", "A", D2), ("C", "B", D3),
                                               ("C", "A", D4)]))
    assert versions(dim) == [("C", "A", D1, dt.date(2026, 2, 28), False),
                             ("C", "B", D3, dt.date(2026, 3, 31), False),
                             ("C", "A", D4, None, True)]


def test_null_is_a_state(spark):
    dim = build_dim_customer(customers(spark, [("C", "A", D1), ("C", None, D2), ("C", "A", D3)]))
    assert [r[1] for r in versions(dim)] == ["A", None, "A"]
    df = spark.createDataFrame([("P", "X", 1.0, D1), ("P", "X", None, D2), ("P", "X", 2.0, D3)],
                               "StockCode string, Description string, UnitPrice double, ingestion_date date")
    assert build_dim_product(df).count() == 3


def test_null_and_value_in_one_snapshot_conflict(spark):
    df = customers(spark, [("C", "A", D1), ("C", None, D1)])
    assert snapshot_conflicts(df, "CustomerID", "ingestion_date", ["Country"]).count() == 1


def test_identical_rows_are_one_state(spark):
    dim = build_dim_customer(customers(spark, [("C", "A", D1), ("C", "A", D1)]))
    assert len(versions(dim)) == 1


def test_conflict_after_a_version_keeps_it_current(spark):
    dim = build_dim_customer(customers(spark, [("C", "A", D1), ("C", "A", D2), ("C", "B", D2)]))
    assert versions(dim) == [("C", "A", D1, None, True)]


def test_null_keys_dropped_blank_kept_and_unknown_added(spark):
    dim = build_dim_customer(customers(spark, [(None, "A", D1), ("", "B", D1)]))
    assert versions(dim) == [("", "B", D1, None, True)]
    unknown = rows(dim.filter("customer_key = -1").select("customer_id", "country", "is_current"))
    assert unknown == [(None, "Unknown", True)]


def test_empty_input_holds_only_unknown(spark):
    dim = build_dim_customer(customers(spark, []))
    assert rows(dim.select("customer_key")) == [(-1,)]


def test_vanished_key_stays_current(spark):
    dim = build_dim_customer(customers(spark, [("C", "A", D1), ("K", "B", D1), ("K", "B", D2)]))
    assert [r[4] for r in versions(dim)] == [True, True]


def _model(snapshots):
    """Plain-Python SCD2 of (key, date, value) rows: the expected versions."""
    by = {}
    for k, d, v in snapshots:
        if k is None:
            continue
        by.setdefault(k, {}).setdefault(d, set()).add(v)
    out = []
    for k, days in by.items():
        prev = object()
        starts = []
        for d in sorted(days):
            if len(days[d]) > 1:
                continue
            (v,) = days[d]
            if v != prev:
                starts.append((d, v))
            prev = v
        for i, (d, v) in enumerate(starts):
            end = starts[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(starts) else None
            out.append((k, v, d, end, end is None))
    return sorted(out, key=str)


rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                                   st.sampled_from([D1, D2, D3, D4]),
                                   st.sampled_from(["X", "Y", None])), max_size=25)


@settings(max_examples=25, deadline=None)
@given(rows_strategy)
def test_scd2_matches_plain_model(spark, data):
    dim = build_dim_customer(customers(spark, [(k, v, d) for k, d, v in data]))
    assert sorted(versions(dim), key=str) == _model(data)


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_merging_snapshots_in_order_equals_rebuild(spark, data):
    df = customers(spark, [(k, v, d) for k, d, v in data])
    dates = sorted({d for _, d, _ in data})
    dim = build_dim_customer(customers(spark, []))
    for d in dates:
        dim = merge_customer_snapshot(dim, df, d)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    again = merge_customer_snapshot(dim, df, dates[-1]) if dates else dim
    expected = build_dim_customer(df)
    key_rows = lambda x: sorted(rows(x), key=str)
    assert key_rows(dim) == key_rows(expected)
    assert key_rows(again) == key_rows(expected)
