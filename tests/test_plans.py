"""Physical plans: built-ins only (no Python evaluation), no cartesian or
nested-loop joins, and the expected exchanges in the SCD2 build."""

import contextlib
import datetime as dt
import io
import os

import pytest

from martkit.plans import reports
from martkit.plans.retail import build_dim_customer

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = [
    "revenue_by_country", "top_countries_by_customers", "price_vs_sales_volume", "revenue_by_month",
    "top_products_by_revenue", "invoice_totals", "lookup_order_lines", "profile_table",
    "key_cardinality", "distinct_counts", "grain_violations", "orphan_lines_by_product",
    "orphan_lines_by_customer", "unmatched_stock_codes", "price_ambiguity_histogram",
    "ambiguity_impact", "check_no_overlap", "check_fact_integrity", "check_key_uniqueness",
    "reconcile_counts", "fact_dropped_lines", "snapshot_conflict_report", "customer_first_order",
    "stock_turnover_by_month", "approx_distinct_profile",
]


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_use_built_ins_and_equi_joins(spark, data_dir, name):
    text = plan(getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, node


def test_scd2_has_one_distinct_and_one_window_exchange(spark):
    df = spark.createDataFrame([("C", "A", dt.date(2026, 1, 1))],
                               "CustomerID string, Country string, ingestion_date date")
    text = plan(build_dim_customer(df), "simple")
    assert text.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in text


def test_feed_scans_prune_columns(spark, data_dir):
    text = plan(reports.cancellation_profile(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<InvoiceNo:string,Quantity:string>" in text
