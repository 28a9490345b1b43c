"""Business questions over the star schema.

Every aggregate that can be decomposed is pre-aggregated on the fact's own
keys before any join, so the large fact is shuffled once on a narrow row and
joins see one row per key.  Money is summed exactly (DECIMAL) and rounded to
the cent at the end.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.money import amount, cents, exact_sums, exact_total
from martkit.operators.joins import salted_join

UNKNOWN_KEY = -1


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of a total order (planned as a take-ordered)."""
    return df.orderBy(*order).limit(k)


def top_countries_by_customers(dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the most distinct current customers (Unknown excluded)."""
    cur = dim_customer.filter(F.col("is_current") & (F.col("customer_key") != UNKNOWN_KEY))
    counts = cur.groupBy("country").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customer_count"))
    return top_k(counts, [F.col("customer_count").desc(), F.col("country").asc_nulls_last()], k)


def approx_top_countries_by_customers(dim_customer: DataFrame, k: int = 10,
                                      rsd: float = 0.01) -> DataFrame:
    """As ``top_countries_by_customers`` with HyperLogLog++ counts.

    Each task keeps one fixed-size sketch per country, so the shuffle carries
    sketches instead of (country, customer) pairs; ``rsd`` = 1% keeps every
    count well inside a 5% error bound."""
    cur = dim_customer.filter(F.col("is_current") & (F.col("customer_key") != UNKNOWN_KEY))
    counts = cur.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customer_count"))
    return top_k(counts, [F.col("customer_count").desc(), F.col("country").asc_nulls_last()], k)


def revenue_by_country(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net revenue per current customer country, Unknown included, exact to the cent."""
    per_key = fact.groupBy("customer_key").agg(*exact_sums(F.col("revenue"), "_rev"))
    cur = dim_customer.filter(F.col("is_current")).select("customer_key", "country")
    joined = per_key.join(cur, "customer_key", "inner")
    out = joined.groupBy("country").agg(cents(exact_total("_rev")).alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_last())


def price_vs_sales_volume(fact: DataFrame) -> DataFrame:
    """Mean unit price and net quantity per product key in the fact."""
    return fact.groupBy("product_key").agg(
        F.avg("unit_price").alias("avg_unit_price"),
        F.sum("quantity").cast("bigint").alias("sales_volume"),
    )


def _month_start(as_of) -> Column:
    d = as_of if isinstance(as_of, Column) else F.lit(as_of or _dt.date.today()).cast("date")
    return F.trunc(d, "month")


def price_change_history(dim_product: DataFrame) -> DataFrame:
    """Every version after a product's first, with the price before and after."""
    w = Window.partitionBy("stock_code").orderBy("valid_from")
    prev = (dim_product.withColumn("previous_unit_price", F.lag("unit_price").over(w))
            .withColumn("_prev_from", F.lag("valid_from").over(w)))
    return prev.filter(F.col("_prev_from").isNotNull()).select(
        "stock_code", "description", "previous_unit_price", "unit_price",
        F.round(F.col("previous_unit_price") - F.col("unit_price"), 2).alias("price_drop"),
        "valid_from")


def top_product_price_drops(dim_product: DataFrame, as_of=None, k: int = 3) -> DataFrame:
    """Largest price falls that took effect in the calendar month before
    ``as_of`` (a date, a column such as a scalar subquery, or None = today).

    The previous price comes from the whole history, before the month filter.
    """
    this_month = _month_start(as_of)
    last_month = F.add_months(this_month, -1)
    w = Window.partitionBy("stock_code").orderBy("valid_from")
    prev = (dim_product.withColumn("previous_unit_price", F.lag("unit_price").over(w))
            .withColumn("_prev_from", F.lag("valid_from").over(w)))
    drops = prev.filter(
        F.col("_prev_from").isNotNull() & (F.col("_prev_from") != F.col("valid_from"))
    ).withColumn("price_drop", F.round(F.col("previous_unit_price") - F.col("unit_price"), 2))
    inside = drops.filter((F.col("price_drop") > 0) & (F.col("valid_from") >= last_month)
                          & (F.col("valid_from") < this_month))
    out = inside.select("stock_code", "description", "previous_unit_price", "unit_price",
                        "price_drop", "valid_from")
    return top_k(out, [F.col("price_drop").desc(), F.col("stock_code").asc_nulls_last(),
                       F.col("valid_from").asc()], k)


def revenue_by_month(fact: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Net revenue, quantity, lines, invoices and cancellations per month.

    The fact is first reduced to one row per (date_key, invoice), so the
    distinct invoice count needs no row expansion of the full fact.  Months
    come from ``dim_date``; without one they are read off the yyyymmdd date
    key itself, which is what the date dimension holds for every key of the
    fact (this avoids rebuilding the dimension from the raw lines).
    """
    per_day = (fact.filter(F.col("date_key").isNotNull())
               .groupBy("date_key", "invoice_no")
               .agg(F.sum("revenue").alias("_rev"),
                    F.sum("quantity").alias("_qty"),
                    F.count(F.lit(1)).alias("_lines"),
                    F.count_if(F.col("is_cancellation")).alias("_canc")))
    if dim_date is None:
        joined = per_day.select("*", (F.col("date_key") / 10000).cast("int").alias("year"),
                                ((F.col("date_key") / 100).cast("int") % 100).alias("month"))
    else:
        dates = dim_date.select("date_key", "year", "month")
        joined = per_day.join(dates, "date_key", "inner")
    out = joined.groupBy("year", "month").agg(
        amount(F.sum("_rev")).alias("net_revenue"),
        F.sum("_qty").cast("bigint").alias("net_quantity"),
        F.sum("_lines").cast("bigint").alias("order_lines"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
        F.sum("_canc").cast("bigint").alias("cancellation_lines"),
    )
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "net_revenue",
                      "net_quantity", "order_lines", "invoices", "cancellation_lines") \
        .orderBy("year", "month")


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k product keys with the highest net revenue."""
    per_key = fact.groupBy("product_key").agg(
        amount(F.sum("revenue")).alias("net_revenue"),
        F.sum("quantity").cast("bigint").alias("net_quantity"))
    ranked = per_key.filter(F.col("net_revenue").isNotNull()).join(
        dim_product.select("product_key", "stock_code", "description"), "product_key", "inner")
    out = ranked.select("stock_code", "description", "net_revenue", "net_quantity")
    return top_k(out, [F.col("net_revenue").desc(), F.col("stock_code").asc_nulls_last()], k)


def invoice_totals(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lines, net quantity and net revenue per invoice, with its country."""
    per_inv = (fact.filter(F.col("invoice_no").isNotNull())
               .groupBy("invoice_no", "customer_key", "is_cancellation")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.sum("quantity").cast("bigint").alias("net_quantity"),
                    amount(F.sum("revenue")).alias("net_revenue")))
    countries = dim_customer.select(F.col("customer_key").alias("_ck"), "country")
    # The Unknown member holds every guest sale: salt it so its invoices
    # spread over many tasks.
    joined = salted_join(per_inv, "customer_key", countries, "_ck", [UNKNOWN_KEY], how="left",
                         salt_source=["invoice_no", "customer_key", "is_cancellation"])
    return joined.select("invoice_no", "country", "is_cancellation",
                         F.col("lines").cast("bigint"), "net_quantity", "net_revenue")


def customer_country_changes(dim_customer: DataFrame) -> DataFrame:
    """Customers with two or more versions: first and current country."""
    known = dim_customer.filter(F.col("customer_id").isNotNull())
    cur_from = F.when(F.col("is_current"), F.col("valid_from"))
    agg = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("country"), "valid_from").alias("_first"),
        F.max_by(F.struct("country"), cur_from).alias("_cur"),
        F.max(cur_from).alias("changed_on"),
    )
    return agg.filter(F.col("versions") >= 2).select(
        "customer_id", F.col("versions").cast("bigint"),
        F.col("_first.country").alias("first_country"),
        F.col("_cur.country").alias("current_country"), "changed_on")


def in_previous_month(col: str | Column, as_of=None) -> Column:
    """Half-open test: first day of last month <= col < first day of this month."""
    c = F.col(col) if isinstance(col, str) else col
    this_month = _month_start(as_of)
    return (c >= F.add_months(this_month, -1)) & (c < this_month)


def sort_rows(df: DataFrame, by: list[Column]) -> DataFrame:
    """Total order on one or more columns (a range-partitioned sort)."""
    return df.orderBy(*by)


def summarize(df: DataFrame, by: list[str], sums: list[str] = (), means: list[str] = (),
              distincts: list[str] = ()) -> DataFrame:
    """Grouped exact sums (money-safe), means and exact distinct counts."""
    aggs = ([amount(F.sum(c)).alias(f"sum_{c}") for c in sums]
            + [F.avg(c).alias(f"avg_{c}") for c in means]
            + [F.count_distinct(c).alias(f"distinct_{c}") for c in distincts])
    return df.groupBy(*by).agg(*aggs)


def top_customers_by_revenue(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The k known customers with the highest net revenue, with their
    current country, net quantity, distinct invoices and lines.

    Reduced per (customer, invoice) and then per customer before the join,
    so the join sees one row per customer."""
    per_inv = (fact.filter(F.col("customer_key") != UNKNOWN_KEY)
               .groupBy("customer_key", "invoice_no")
               .agg(F.sum("revenue").alias("_rev"), F.sum("quantity").alias("_qty"),
                    F.count(F.lit(1)).alias("_lines")))
    per_cust = per_inv.groupBy("customer_key").agg(
        amount(F.sum("_rev")).alias("net_revenue"),
        F.sum("_qty").cast("bigint").alias("net_quantity"),
        F.count("invoice_no").cast("bigint").alias("invoices"),
        F.sum("_lines").cast("bigint").alias("lines"))
    cur = dim_customer.filter(F.col("is_current")).select("customer_key", "customer_id", "country")
    out = per_cust.filter(F.col("net_revenue").isNotNull()).join(cur, "customer_key", "inner")
    out = out.select("customer_id", "country", "net_revenue", "net_quantity", "invoices", "lines")
    return top_k(out, [F.col("net_revenue").desc(), F.col("customer_id").asc()], k)


def cancellation_rate_by_country(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per current customer country (Unknown included): lines, cancellation
    lines and their share, cancelled and net revenue."""
    canc = F.coalesce(F.col("is_cancellation"), F.lit(False))
    per_key = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(canc).alias("_canc"),
        F.sum(F.when(canc, F.col("revenue"))).alias("_crev"),
        F.sum("revenue").alias("_rev"))
    cur = dim_customer.filter(F.col("is_current")).select("customer_key", "country")
    per_country = per_key.join(cur, "customer_key", "inner").groupBy("country").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_canc").cast("bigint").alias("cancellation_lines"),
        amount(F.sum("_crev")).alias("cancelled_revenue"),
        amount(F.sum("_rev")).alias("net_revenue"))
    pct = F.round(F.col("cancellation_lines") * F.lit(100.0) / F.col("lines"), 2).cast("double")
    return per_country.select("country", "lines", "cancellation_lines",
                              pct.alias("cancellation_line_pct"), "cancelled_revenue",
                              "net_revenue")


def late_delivery_profile(silver_orders: DataFrame) -> DataFrame:
    """Silver lines and invoices by whole days between the invoice date and
    the delivery batch that brought the line (negative: batch stamped before
    the invoice time)."""
    dated = silver_orders.filter(F.col("InvoiceDate").isNotNull()).select(
        F.datediff(F.col("ingestion_date"), F.to_date("InvoiceDate")).alias("delay_days"),
        "InvoiceNo")
    per = dated.groupBy("delay_days", "InvoiceNo").agg(F.count(F.lit(1)).alias("_n"))
    out = per.groupBy("delay_days").agg(F.sum("_n").cast("bigint").alias("lines"),
                                        F.count("InvoiceNo").cast("bigint").alias("invoices"))
    return out.select(F.col("delay_days").cast("int"), "lines", "invoices").orderBy("delay_days")


def customer_first_order(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per known customer: first order date and its month (the cohort),
    current country, invoices, lines and net revenue.

    Reduced per (customer, invoice) and per customer before the join."""
    per_inv = (fact.filter(F.col("customer_key") != UNKNOWN_KEY)
               .groupBy("customer_key", "invoice_no")
               .agg(F.min("date_key").alias("_first"), F.sum("revenue").alias("_rev"),
                    F.count(F.lit(1)).alias("_lines")))
    per_cust = per_inv.groupBy("customer_key").agg(
        F.min("_first").alias("_first"), F.count("invoice_no").cast("bigint").alias("invoices"),
        F.sum("_lines").cast("bigint").alias("lines"), amount(F.sum("_rev")).alias("net_revenue"))
    cur = dim_customer.filter(F.col("is_current")).select("customer_key", "customer_id", "country")
    first = F.to_date(F.col("_first").cast("string"), "yyyyMMdd")
    return per_cust.join(cur, "customer_key", "inner").select(
        "customer_id", "country", first.alias("first_order_date"),
        F.date_format(first, "yyyy-MM").alias("cohort_month"), "invoices", "lines", "net_revenue")


def stock_turnover_by_month(fact_point_in_time: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product code and calendar month: mean price in force on the
    invoice dates, net quantity, lines and net revenue -- volume next to the
    price actually charged, from the point-in-time fact."""
    per_key = (fact_point_in_time
               .withColumn("year", (F.col("date_key") / 10000).cast("int"))
               .withColumn("month", ((F.col("date_key") / 100).cast("int") % 100))
               .groupBy("product_key", "year", "month")
               .agg(F.sum("unit_price").alias("_psum"),
                    F.count("unit_price").alias("_pn"), F.sum("quantity").alias("_qty"),
                    F.count(F.lit(1)).alias("_lines"), F.sum("revenue").alias("_rev")))
    codes = dim_product.select("product_key", "stock_code")
    per_code = per_key.join(codes, "product_key", "inner").groupBy("stock_code", "year", "month").agg(
        F.round(F.sum("_psum") / F.sum("_pn"), 6).alias("avg_unit_price"),
        F.sum("_qty").cast("bigint").alias("net_quantity"),
        F.sum("_lines").cast("bigint").alias("lines"), amount(F.sum("_rev")).alias("net_revenue"))
    return per_code.select("stock_code", F.col("year").cast("int"), F.col("month").cast("int"),
                           "avg_unit_price", "net_quantity", "lines", "net_revenue")


def _customer_months(fact: DataFrame) -> DataFrame:
    """Known customers' fact rows reduced to one row per (customer, month):
    month index (year * 12 + month - 1), lines and exact revenue."""
    month = ((F.col("date_key") / 10000).cast("int") * 12
             + ((F.col("date_key") / 100).cast("int") % 100) - 1)
    return (fact.filter((F.col("customer_key") != UNKNOWN_KEY) & F.col("date_key").isNotNull())
            .groupBy("customer_key", month.alias("_m"))
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum("revenue").alias("_rev")))


def _month_label(m: Column) -> Column:
    return F.format_string("%04d-%02d", (m / 12).cast("int"), (m % 12) + 1)


def cohort_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Net revenue of known customers per (cohort month, order month), the
    cohort being the month of a customer's first dated order.

    One window per customer over at most one row per month finds the cohort;
    no join is needed."""
    cm = _customer_months(fact)
    w = Window.partitionBy("customer_key")
    with_cohort = cm.withColumn("_c", F.min("_m").over(w))
    out = with_cohort.groupBy("_c", "_m").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("_lines").cast("bigint").alias("lines"),
        amount(F.sum("_rev")).alias("net_revenue"))
    return out.select(_month_label(F.col("_c")).alias("cohort_month"),
                      _month_label(F.col("_m")).alias("order_month"),
                      (F.col("_m") - F.col("_c")).cast("int").alias("months_since_first"),
                      "customers", "lines", "net_revenue")


def repeat_purchase_rate(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per current country: known customers with dated orders, those
    ordering in two or more calendar months, and their share."""
    per_cust = _customer_months(fact).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_months"))
    cur = dim_customer.filter(F.col("is_current")).select("customer_key", "country")
    out = per_cust.join(cur, "customer_key", "inner").groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("_months") >= 2).cast("bigint").alias("repeat_customers"))
    pct = F.round(F.col("repeat_customers") * F.lit(100.0) / F.col("customers"), 2).cast("double")
    return out.select("country", "customers", "repeat_customers", pct.alias("repeat_pct"))


def basket_size_profile(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Invoices per current customer country by basket size (distinct
    products on the invoice: 1, 2-4, 5-9, 10-19, 20+), with lines and net
    revenue.  Two partial-aggregated levels (invoice and product, then
    invoice) count distinct products without expanding rows."""
    per_product = (fact.filter(F.col("invoice_no").isNotNull())
                   .groupBy("invoice_no", "customer_key", "product_key")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("revenue").alias("_rev")))
    per_invoice = per_product.groupBy("invoice_no", "customer_key").agg(
        F.count(F.lit(1)).alias("_products"), F.sum("_lines").alias("_lines"),
        F.sum("_rev").alias("_rev"))
    n = F.col("_products")
    band = (F.when(n == 1, F.lit("1")).when(n < 5, F.lit("2-4")).when(n < 10, F.lit("5-9"))
            .when(n < 20, F.lit("10-19")).otherwise(F.lit("20+")))
    countries = dim_customer.filter(F.col("is_current")).select(
        F.col("customer_key").alias("_ck"), "country")
    joined = salted_join(per_invoice, "customer_key", countries, "_ck", [UNKNOWN_KEY],
                         salt_source=["invoice_no", "customer_key"])
    out = joined.groupBy("country", band.alias("basket_size")).agg(
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        F.sum("_lines").cast("bigint").alias("lines"),
        amount(F.sum("_rev")).alias("net_revenue"))
    return out
