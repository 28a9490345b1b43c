"""Star schema assembly: date dimension and order fact."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import calendar_attributes, date_key, surrogate_key
from martkit.operators.joins import (
    escape_key, fits_broadcast, hot_keys, lookup_or_default, salted_join, spread_nulls,
)

ORDER_KEY_KINDS = ("string", "string", "string", "timestamp", "string")

FACT_COLUMNS = ("order_key", "invoice_no", "customer_key", "product_key", "date_key",
                "quantity", "unit_price", "revenue", "is_cancellation")


def build_dim_date(silver_orders: DataFrame, time_col: str = "InvoiceDate") -> DataFrame:
    """One row per distinct calendar date of a non-null invoice time.

    ``distinct`` on a date collapses map-side, so the shuffle carries at most
    one row per date per partition.
    """
    dates = (silver_orders.select(F.to_date(time_col).alias("date"))
             .filter(F.col("date").isNotNull()).distinct())
    return dates.select(*calendar_attributes("date"))


def order_key(cols=("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID")):
    """64-bit line key determined by the five cleaned line columns alone."""
    return surrogate_key(*[F.col(c) for c in cols], kinds=ORDER_KEY_KINDS)


def line_revenue(quantity: str = "quantity", price: str = "unit_price"):
    """Signed, unrounded quantity x price; null when either is null."""
    return (F.col(quantity) * F.col(price)).cast("double")


def lookup_required(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                    cols: dict[str, str]) -> DataFrame:
    """Inner lookup: rows without a dimension match are dropped.

    Hot keys are left to AQE (broadcast when the measured build side is
    small, skew-partition splitting otherwise)."""
    d = dim.select(F.col(dim_key).alias("_rk"), *[F.col(c).alias(o) for c, o in cols.items()])
    return fact.join(d, F.col(fact_key) == F.col("_rk"), "inner").drop("_rk")


def build_fact_orders(silver_orders: DataFrame, dim_product: DataFrame,
                      dim_customer: DataFrame, hot_codes=None,
                      broadcast_products: bool | None = None,
                      broadcast_customers: bool | None = None) -> DataFrame:
    """Resolve silver lines against the current product and customer.

    * product: inner match on the current ``stock_code`` (others dropped);
    * customer: current ``customer_id``, else -1;
    * date_key: the yyyymmdd key of the line's calendar date.  The date
      dimension is built from the same lines, so every non-null date has its
      row there and the key is computed directly instead of joined.

    Each current dimension is broadcast when a bounded count shows it small
    (``joins.fits_broadcast``; callers that know a bound, such as the row
    count of the snapshot feed a dimension is built from, pass
    ``broadcast_products`` / ``broadcast_customers``): the lines are then
    never shuffled for the lookups, and skew cannot arise.  A larger dimension is joined by
    shuffle: hot product codes are salted (``hot_codes``: a list, or a
    callable returning one, by default ``joins.hot_keys`` over the lines),
    and null customer IDs are spread so guest sales do not gather in one
    task.
    """
    products = dim_product.filter(F.col("is_current")).select(
        "stock_code", "product_key", "unit_price")
    customers = dim_customer.filter(
        F.col("is_current") & F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_key")
    lines = silver_orders.select(
        order_key().alias("order_key"),
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode"),
        F.col("CustomerID"),
        date_key(F.to_date("InvoiceDate")).alias("date_key"),
        F.col("Quantity").alias("quantity"),
        F.col("is_cancellation"),
    )
    if broadcast_products is None:
        broadcast_products = fits_broadcast(products)
    if broadcast_customers is None:
        broadcast_customers = fits_broadcast(customers)
    if broadcast_products:
        p = products.withColumnRenamed("stock_code", "_code")
        with_product = lines.join(F.broadcast(p), lines["StockCode"] == p["_code"], "inner") \
            .drop("_code")
    else:
        if callable(hot_codes):
            hot_codes = hot_codes()
        if hot_codes is None:
            hot_codes = hot_keys(silver_orders, "StockCode")
        with_product = salted_join(lines, "StockCode", products, "stock_code", hot_codes,
                                   salt_source=["order_key"])
    if broadcast_customers:
        c = customers.withColumnRenamed("customer_key", "_ckey")
        with_customer = with_product.join(
            F.broadcast(c), with_product["CustomerID"] == c["customer_id"], "left") \
            .withColumn("customer_key", F.coalesce(F.col("_ckey"), F.lit(-1))) \
            .drop("customer_id", "_ckey")
    else:
        with_customer = lookup_or_default(with_product, "CustomerID", customers, "customer_id",
                                          "customer_key", -1, salt_source=["order_key"])
    return with_customer.select(
        "order_key", "invoice_no",
        F.col("customer_key").cast("bigint").alias("customer_key"),
        "product_key", "date_key", "quantity", "unit_price",
        line_revenue().alias("revenue"), "is_cancellation",
    )


def dropped_fact_lines(silver_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Silver lines without a current product, with the reason.

    The distinct line codes (few) are anti-joined to the current codes first;
    only that small set of unknown codes is joined back to the lines.
    """
    current = dim_product.filter(F.col("is_current")).select(
        F.col("stock_code").alias("StockCode")).distinct()
    line_codes = silver_orders.select("StockCode").filter(F.col("StockCode").isNotNull()).distinct()
    unknown = line_codes.join(current, "StockCode", "left_anti").withColumn("_unknown", F.lit(True))
    salt = [F.col(c) for c in silver_orders.columns]
    probe = silver_orders.withColumn("_dk", spread_nulls(F.col("StockCode"), salt))
    marked = probe.join(unknown.select(escape_key(F.col("StockCode")).alias("_dk"), "_unknown"),
                        "_dk", "left")
    out = marked.filter(F.col("StockCode").isNull() | F.col("_unknown").isNotNull())
    return out.select(*silver_orders.columns,
                      F.when(F.col("StockCode").isNull(), F.lit("null_code"))
                      .otherwise(F.lit("unknown_code")).alias("reason"))


def _histories(dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per key with all its versions: at most one per snapshot."""
    return (dim.filter(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
            .groupBy(key).agg(F.collect_list(F.struct("valid_from", "valid_to", *attrs)).alias("_versions")))


def _version_on(day: str):
    """The version of ``_versions`` that is valid on ``day``, or null."""
    return F.get(F.filter("_versions", lambda v: (F.col(day) >= v["valid_from"]) & (
        v["valid_to"].isNull() | (F.col(day) <= v["valid_to"]))), 0)


# Tells lines apart well enough to spread them, and costs less to move than their key.
_SPREAD_BY = ["invoice_no", "StockCode", "quantity"]


def _with_history(lines: DataFrame, key: str, dim: DataFrame, dim_key: str, attrs: list[str], how: str,
                  hot: Callable[[], list]) -> DataFrame:
    histories = _histories(dim, dim_key, attrs)
    if fits_broadcast(dim):
        return lines.join(F.broadcast(histories), lines[key] == histories[dim_key], how)
    return salted_join(lines, key, histories, dim_key, hot(), how, salt_source=_SPREAD_BY)


def build_fact_orders_point_in_time(silver_orders: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                                    hot_codes: Callable[[], list] | None = None,
                                    hot_customers: Callable[[], list] | None = None) -> DataFrame:
    """Resolve each dated line against the versions valid on its date.

    A version is valid on day d when valid_from <= d <= valid_to (null
    valid_to: no end).  Lines without a valid product version, or without a
    date, are dropped; a customer without a valid version gets -1.

    A line meets its key's whole history in one row and picks the version from
    it, so no line or version is ever multiplied.  Small dimensions are
    broadcast; with larger ones, hot keys are salted.  ``hot_codes`` and
    ``hot_customers`` find these; by default they are counted in
    ``silver_orders``, which is costly if it is not stored.
    """
    lines = silver_orders.filter(F.col("InvoiceDate").isNotNull()).select(
        order_key().alias("order_key"),
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode"), F.col("CustomerID"),
        F.to_date("InvoiceDate").alias("_d"),
        F.col("Quantity").alias("quantity"), F.col("is_cancellation"),
    )

    with_product = (_with_history(lines, "StockCode", dim_product, "stock_code", ["product_key", "unit_price"], "inner",
                                  hot_codes or (lambda: hot_keys(silver_orders, "StockCode")))
                    .withColumn("_product", _version_on("_d")).filter(F.col("_product").isNotNull())
                    .select(*lines.columns, "_product.product_key", "_product.unit_price"))
    probe = with_product.withColumn("_ck", spread_nulls(F.col("CustomerID"), [F.col(c) for c in _SPREAD_BY]))
    # An ID that needs escaping isn't found among these, and is joined like any other.
    ids = hot_customers or (lambda: hot_keys(silver_orders, "CustomerID"))
    customers = dim_customer.withColumn("_id", escape_key(F.col("customer_id")))
    return _with_history(probe, "_ck", customers, "_id", ["customer_key"], "left", ids).select(
        "order_key", "invoice_no",
        F.coalesce(_version_on("_d")["customer_key"], F.lit(-1)).cast("bigint").alias("customer_key"),
        "product_key", date_key(F.col("_d")).alias("date_key"), "quantity", "unit_price",
        line_revenue().alias("revenue"), "is_cancellation",
    )


def lookup_optional(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                    cols: dict[str, str]) -> DataFrame:
    """Left lookup: rows without a match keep nulls in ``cols``.  Null keys
    are salted so they do not gather in one task."""
    salt = [F.col(c) for c in fact.columns]
    probe = fact.withColumn("_ok", spread_nulls(F.col(fact_key), salt))
    d = dim.filter(F.col(dim_key).isNotNull()).select(
        escape_key(F.col(dim_key).cast("string")).alias("_ok"),
        *[F.col(c).alias(o) for c, o in cols.items()])
    return probe.join(d, "_ok", "left").drop("_ok")


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Attach dimension attributes by surrogate key (inner join)."""
    return fact.join(dim, key, "inner")


def rows_for_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a semi join: never duplicates)."""
    return df.join(keys.select(*on).distinct(), on, "left_semi")
