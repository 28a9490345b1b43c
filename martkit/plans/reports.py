"""Reports over the retail feeds: one function per report.

Each function takes a session and the folder holding the three landed feeds
(``customer_snapshots``, ``product_snapshots``, ``order_lines`` as Parquet)
and returns a lazy DataFrame over the whole feeds.  Instead of the folder, each
also takes a mart: with a ``jobs.StoredMart`` a report reads the tables that a
build has stored, and nothing is parsed or cleaned again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import normalize_code, trim_spaces, parse_int, parse_double
from martkit.operators import analytics, baskets, forecast, marketing, profiling, quality, star
from martkit.operators.history import snapshot_conflicts
from martkit.plans.retail import RetailMart
from martkit.sources.feeds import read_feed

FEEDS = ("customer_snapshots", "product_snapshots", "order_lines")


def _mart(spark: SparkSession, feed_dir: str | RetailMart) -> RetailMart:
    return feed_dir if isinstance(feed_dir, RetailMart) else RetailMart.from_feeds(spark, feed_dir)


def _feed(spark: SparkSession, feed_dir: str | RetailMart, name: str) -> DataFrame:
    """A raw feed, from its folder or as a mart has landed it."""
    if isinstance(feed_dir, RetailMart):
        return {"customer_snapshots": feed_dir.bronze_customers, "product_snapshots": feed_dir.bronze_products,
                "order_lines": feed_dir.bronze_orders}[name]
    return read_feed(spark, feed_dir, name)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- analytics -------------------------------------------------------------

def top_countries_by_customers(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """Countries with the most distinct current customers (Unknown excluded)."""
    return analytics.top_countries_by_customers(_mart(spark, feed_dir).dim_customer, k)


def approx_top_countries_by_customers(spark: SparkSession, feed_dir: str,
                                      k: int = 10) -> DataFrame:
    """The same ranking from HyperLogLog++ estimates (bounded error)."""
    return analytics.approx_top_countries_by_customers(_mart(spark, feed_dir).dim_customer, k)


def revenue_by_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Net revenue per current customer country, Unknown included."""
    m = _mart(spark, feed_dir)
    return analytics.revenue_by_country(m.fact_orders, m.dim_customer)


def price_vs_sales_volume(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean unit price and net quantity per product version in the fact."""
    return analytics.price_vs_sales_volume(_mart(spark, feed_dir).fact_orders)


def top_product_price_drops(spark: SparkSession, feed_dir: str, as_of=None,
                            k: int = 3) -> DataFrame:
    """The largest price falls in the calendar month before ``as_of``
    (default: today)."""
    return analytics.top_product_price_drops(_mart(spark, feed_dir).dim_product, as_of, k)


def price_drops_in_latest_month(spark: SparkSession, feed_dir: str, k: int = 3) -> DataFrame:
    """The largest price falls that took effect in the month of the latest
    product snapshot (``as_of`` = one month after it, a scalar subquery)."""
    m = _mart(spark, feed_dir)
    latest = m.bronze_products.select(F.add_months(F.max("ingestion_date"), 1)).scalar()
    return analytics.top_product_price_drops(m.dim_product, latest, k)


def revenue_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Net revenue, quantity, lines, invoices and cancellations per month."""
    return analytics.revenue_by_month(_mart(spark, feed_dir).fact_orders)


def top_products_by_revenue(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue."""
    m = _mart(spark, feed_dir)
    return analytics.top_products_by_revenue(m.fact_orders, m.dim_product, k)


def invoice_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines, net quantity and revenue per invoice with the customer's country."""
    m = _mart(spark, feed_dir)
    return analytics.invoice_totals(m.fact_orders, m.dim_customer)


def sales_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales by calendar period and country with every subtotal."""
    m = _mart(spark, feed_dir)
    return baskets.sales_cube(m.fact_orders, m.dim_date, m.dim_customer)


def products_bought_together(spark: SparkSession, feed_dir: str, min_support: float = 0.001) -> DataFrame:
    """Product pairs often bought on one invoice, with how strongly they attract each other."""
    return baskets.products_bought_together(_mart(spark, feed_dir).silver_orders, min_support)


def match_cancellations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cancelled units with the purchases they undo."""
    return baskets.match_cancellations(_mart(spark, feed_dir).silver_orders)


def forecast_demand(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unit sales forecast for the latest month, beside what was sold, and for the coming one.

    ``forecast_accuracy`` sums up how good the first was."""
    return forecast.judged_forecasts(_mart(spark, feed_dir).silver_orders).select(
        "stock_code", "month", "actual_units", "forecast_units")


def forecast_accuracy(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Total error of the demand forecast for the latest month, beside that of the simple forecast."""
    return forecast.forecast_accuracy(forecast.judged_forecasts(_mart(spark, feed_dir).silver_orders))


def unusual_quantities(spark: SparkSession, feed_dir: str, factor: int = 100) -> DataFrame:
    """Order lines far beyond the usual quantity of their product."""
    return quality.unusual_quantities(_mart(spark, feed_dir).silver_orders, factor)


def segment_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they buy."""
    m = _mart(spark, feed_dir)
    return marketing.segment_customers(m.fact_orders, m.dim_customer)


def price_elasticity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How strongly each product's sales react to its price."""
    m = _mart(spark, feed_dir)
    return marketing.price_elasticity(m.fact_orders_point_in_time, m.dim_product)


def compare_snapshots(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How each customer and product delivery differs from the one before."""
    m = _mart(spark, feed_dir)
    return baskets.compare_snapshots(m.silver_customers, "customer", "CustomerID", ["Country"]).unionByName(
        baskets.compare_snapshots(m.silver_products, "product", "StockCode", ["Description", "UnitPrice"]))


def price_change_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every product version change with the price before and after."""
    return analytics.price_change_history(_mart(spark, feed_dir).dim_product)


def customer_country_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers whose country changed, with first and current country."""
    return analytics.customer_country_changes(_mart(spark, feed_dir).dim_customer)


def snapshot_conflict_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every conflicting (key, snapshot) pair the dimensions leave out."""
    m = _mart(spark, feed_dir)
    cust = snapshot_conflicts(m.silver_customers, "CustomerID", "ingestion_date", ["Country"])
    prod = snapshot_conflicts(m.silver_products, "StockCode", "ingestion_date",
                              ["Description", "UnitPrice"])
    return _union([
        cust.select(F.lit("customer").alias("entity"), F.col("CustomerID").alias("business_key"),
                    "ingestion_date", "states", "row_count"),
        prod.select(F.lit("product").alias("entity"), F.col("StockCode").alias("business_key"),
                    "ingestion_date", "states", "row_count"),
    ])


def lookup_order_lines(spark: SparkSession, feed_dir: str,
                       invoices: Iterable[str] | DataFrame | None = None,
                       codes: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Raw order lines of the given invoices (optionally only given codes).

    ``invoices``/``codes`` are value lists or one-column DataFrames; values
    compare trimmed (codes also upper-cased); nulls never match.  Without
    ``invoices``, drills into the invoices holding a line with an
    unparseable quantity or invoice time: every raw line of those invoices,
    as delivered, for fixing upstream.
    """
    orders = _feed(spark, feed_dir, "order_lines")
    if invoices is None:
        invoices = quality.quarantine_orders(orders).select("InvoiceNo")
    inv = _key_frame(spark, invoices, trim_spaces, "_inv")
    out = orders.withColumn("_inv", trim_spaces("InvoiceNo")).join(inv, "_inv", "left_semi")
    if codes is not None:
        cds = _key_frame(spark, codes, normalize_code, "_code")
        out = out.withColumn("_code", normalize_code("StockCode")).join(cds, "_code", "left_semi")
    return out.select(*orders.columns).orderBy("ingestion_date", "ingestion_hour", "InvoiceNo")


def _key_frame(spark: SparkSession, values, norm, name: str) -> DataFrame:
    if isinstance(values, DataFrame):
        df = values.select(norm(F.col(values.columns[0])).alias(name))
    else:
        df = spark.createDataFrame([(v,) for v in values], f"v string").select(
            norm(F.col("v")).alias(name))
    return df.filter(F.col(name).isNotNull()).distinct()


# --- profiling -------------------------------------------------------------

def profile_table(spark: SparkSession, feed_dir: str,
                  tables: Iterable[str] = FEEDS) -> DataFrame:
    """Column profile of each named raw feed."""
    return _union([profiling.profile_table(_feed(spark, feed_dir, t), t) for t in tables])


def approx_distinct_profile(spark: SparkSession, feed_dir: str,
                            tables: Iterable[str] = FEEDS) -> DataFrame:
    """Estimated distinct non-null values per column of each named feed."""
    return _union([profiling.approx_distinct_profile(_feed(spark, feed_dir, t), t)
                   for t in tables])


CANDIDATE_KEYS = {
    "customer_snapshots": ["CustomerID"],
    "product_snapshots": ["StockCode"],
    "order_lines": ["InvoiceNo", "StockCode", "CustomerID"],
}


def key_cardinality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows against distinct raw values of the feeds' candidate keys."""
    return _union([profiling.key_cardinality(_feed(spark, feed_dir, t), t, keys)
                   for t, keys in CANDIDATE_KEYS.items()])


def distinct_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct non-null raw values in each order feed column."""
    return profiling.distinct_counts(_feed(spark, feed_dir, "order_lines"))


def numeric_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Range and parse failures of order quantities and product prices."""
    return _union([
        profiling.numeric_range(_feed(spark, feed_dir, "order_lines"), "order_lines",
                                "Quantity", parse_int),
        profiling.numeric_range(_feed(spark, feed_dir, "product_snapshots"),
                                "product_snapshots", "UnitPrice", parse_double),
    ])


def repeated_product_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Codes on several rows of one snapshot, with descriptions and prices."""
    return profiling.repeated_keys(_feed(spark, feed_dir, "product_snapshots"),
                                   "StockCode", "ingestion_date",
                                   {"Description": "descriptions", "UnitPrice": "prices"},
                                   "stock_code")


def repeated_customer_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer IDs on several rows of one snapshot, with their countries."""
    return profiling.repeated_keys(_feed(spark, feed_dir, "customer_snapshots"),
                                   "CustomerID", "ingestion_date", {"Country": "countries"},
                                   "customer_id")


def case_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product rows by whether the description is entirely upper case."""
    return profiling.case_profile(_feed(spark, feed_dir, "product_snapshots"), "Description")


def non_uppercase_values(spark: SparkSession, feed_dir: str, k: int = 20) -> DataFrame:
    """The most frequent product descriptions that are not upper case."""
    return profiling.non_uppercase_values(_feed(spark, feed_dir, "product_snapshots"),
                                          "Description", k)


def key_case_flags(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per code: upper-case description, another one, or both."""
    return profiling.key_case_flags(_feed(spark, feed_dir, "product_snapshots"),
                                    "StockCode", "Description")


def customers_per_country(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The most frequent raw country values in the customer feed."""
    return profiling.value_frequencies(_feed(spark, feed_dir, "customer_snapshots"),
                                       "Country", k, out="country")


def cancellation_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cancellation and negative-quantity counts of the raw order feed."""
    return profiling.cancellation_profile(_feed(spark, feed_dir, "order_lines"))


def adjustment_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Non-positive, non-cancellation lines per code, by customer presence."""
    return profiling.adjustment_lines(_feed(spark, feed_dir, "order_lines"))


def grain_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """(invoice, code) pairs on several raw rows, before and after dedup."""
    return profiling.grain_violations(
        _feed(spark, feed_dir, "order_lines"), ["InvoiceNo", "StockCode"],
        ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID"])


def orphan_lines_by_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw order lines whose normalised code matches no product code."""
    orders = _feed(spark, feed_dir, "order_lines")
    products = _feed(spark, feed_dir, "product_snapshots").select(
        normalize_code("StockCode").alias("k"))
    return profiling.orphan_rows(orders, normalize_code("StockCode"), products, True)


def orphan_lines_by_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw order lines naming a customer absent from every snapshot."""
    orders = _feed(spark, feed_dir, "order_lines")
    customers = _feed(spark, feed_dir, "customer_snapshots").select(
        trim_spaces("CustomerID").alias("k"))
    return profiling.orphan_rows(orders.filter(F.col("CustomerID").isNotNull()),
                                 trim_spaces("CustomerID"), customers, False)


def unmatched_stock_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw order codes without an exact product match, and whether
    normalising would match them."""
    return profiling.unmatched_codes(_feed(spark, feed_dir, "order_lines"), "StockCode",
                                     _feed(spark, feed_dir, "product_snapshots"), "StockCode")


def denylist_hits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw spellings of the operational description terms."""
    return profiling.denylist_hits(_feed(spark, feed_dir, "product_snapshots"), "Description")


def price_ambiguity_histogram(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Codes by number of distinct prices per snapshot, by cleaning stage."""
    return profiling.price_ambiguity_histogram(_feed(spark, feed_dir, "product_snapshots"))


def price_spread(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Multi-price codes per snapshot after cleaning, widest spread first."""
    return profiling.price_spread(_mart(spark, feed_dir).silver_products)


def rows_with_n_prices(spark: SparkSession, feed_dir: str, n: int = 2) -> DataFrame:
    """Silver product rows of codes with exactly n prices in a snapshot."""
    return profiling.rows_with_n_values(_mart(spark, feed_dir).silver_products, n)


def price_resolution_candidates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Min, max and mean price of each ambiguous (code, snapshot)."""
    return profiling.price_resolution_candidates(_mart(spark, feed_dir).silver_products)


def ambiguity_impact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of silver lines on multi-price products / multi-country customers."""
    m = _mart(spark, feed_dir)
    return profiling.ambiguity_impact(m.silver_orders, m.silver_products, m.silver_customers)


# --- data quality ----------------------------------------------------------

def check_required_fields(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw order and product rows missing an invoice number or stock code."""
    return _union([
        quality.missing_values(_feed(spark, feed_dir, "order_lines"), "order_lines",
                               ["InvoiceNo", "StockCode"]),
        quality.missing_values(_feed(spark, feed_dir, "product_snapshots"),
                               "product_snapshots", ["StockCode"]),
    ])


def quarantine_orders_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw order lines whose quantity or time is present but unparseable."""
    return quality.quarantine_orders(_feed(spark, feed_dir, "order_lines"))


def quarantine_products_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw product rows whose price is present but not a number."""
    return quality.quarantine_products(_feed(spark, feed_dir, "product_snapshots"))


def check_one_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dimension keys without exactly one current version."""
    m = _mart(spark, feed_dir)
    return _union([quality.check_one_current(m.dim_customer, "dim_customer", "customer_id"),
                   quality.check_one_current(m.dim_product, "dim_product", "stock_code")])


def check_no_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Overlapping validity ranges within one dimension key."""
    m = _mart(spark, feed_dir)
    return _union([quality.check_no_overlap(m.dim_customer, "dim_customer", "customer_id"),
                   quality.check_no_overlap(m.dim_product, "dim_product", "stock_code")])


def check_fact_integrity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact rows with null or dangling keys or inconsistent revenue."""
    m = _mart(spark, feed_dir)
    return quality.check_fact_integrity(m.fact_orders, m.dim_product, m.dim_customer)


def check_key_uniqueness(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Surrogate keys held by more than one row."""
    m = _mart(spark, feed_dir)
    return _union([quality.check_key_uniqueness(m.dim_customer, "dim_customer", "customer_key"),
                   quality.check_key_uniqueness(m.dim_product, "dim_product", "product_key"),
                   quality.check_key_uniqueness(m.fact_orders, "fact_orders", "order_key")])


def fact_dropped_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver lines the fact leaves out for want of a current product."""
    m = _mart(spark, feed_dir)
    return star.dropped_fact_lines(m.silver_orders, m.dim_product)


def reconcile_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows in, out and removed by each cleaning and gold step."""
    m = _mart(spark, feed_dir)
    dim_c = m.dim_customer.filter(F.col("customer_key") != -1)
    return quality.reconcile([
        ("clean_customers", m.bronze_customers, m.silver_customers),
        ("clean_products", m.bronze_products, m.silver_products),
        ("clean_orders", m.bronze_orders, m.silver_orders),
        ("build_dim_customer", m.silver_customers, dim_c),
        ("build_dim_product", m.silver_products, m.dim_product),
        ("build_fact_orders", m.silver_orders, m.fact_orders),
    ])


def data_quality_checks(spark: SparkSession, feed_dir: str) -> list[tuple[str, DataFrame]]:
    """Every data-quality rule as (rule, violating rows)."""
    return [
        ("required_fields", check_required_fields(spark, feed_dir)),
        ("unparseable_order_values", quarantine_orders_rows(spark, feed_dir)),
        ("unparseable_prices", quarantine_products_rows(spark, feed_dir)),
        ("snapshot_conflicts", snapshot_conflict_report(spark, feed_dir)),
        ("one_current", check_one_current(spark, feed_dir)),
        ("no_overlap", check_no_overlap(spark, feed_dir)),
        ("fact_integrity", check_fact_integrity(spark, feed_dir)),
        ("key_uniqueness", check_key_uniqueness(spark, feed_dir)),
        ("dropped_fact_lines", fact_dropped_lines(spark, feed_dir)),
    ]


def data_quality_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per rule with its number of violations."""
    return quality.summarize_checks(data_quality_checks(spark, feed_dir))


def top_customers_by_revenue(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k known customers with the highest net revenue."""
    m = _mart(spark, feed_dir)
    return analytics.top_customers_by_revenue(m.fact_orders, m.dim_customer, k)


def cancellation_rate_by_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cancellation lines and revenue per current customer country."""
    m = _mart(spark, feed_dir)
    return analytics.cancellation_rate_by_country(m.fact_orders, m.dim_customer)


def late_delivery_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver lines by days between invoice and delivery batch."""
    return analytics.late_delivery_profile(_mart(spark, feed_dir).silver_orders)


def customer_first_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First order date, cohort month and totals per known customer."""
    m = _mart(spark, feed_dir)
    return analytics.customer_first_order(m.fact_orders, m.dim_customer)


def stock_turnover_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Volume per product and month at the price in force on each line's date."""
    m = _mart(spark, feed_dir)
    return analytics.stock_turnover_by_month(m.fact_orders_point_in_time, m.dim_product)


def cohort_revenue_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Net revenue per (first-order month, order month) of known customers."""
    return analytics.cohort_revenue_by_month(_mart(spark, feed_dir).fact_orders)


def repeat_purchase_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of customers ordering in two or more months, per country."""
    m = _mart(spark, feed_dir)
    return analytics.repeat_purchase_rate(m.fact_orders, m.dim_customer)


def basket_size_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Invoices per country by number of distinct products."""
    m = _mart(spark, feed_dir)
    return analytics.basket_size_profile(m.fact_orders, m.dim_customer)
