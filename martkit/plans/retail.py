"""The retail model: three raw feeds -> silver -> SCD2 dimensions -> fact.

``RetailMart`` holds the lazily built DataFrames of one mart.  Nothing runs
until an action or a write; each layer is built once per object, so a
report that uses several layers shares their plans (and Spark reuses
identical shuffles within one query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import conform, history, joins, star
from martkit.functions import normalize_code, trim_spaces
from martkit.session import ensure_utc
from martkit.sources.feeds import read_feed

CUSTOMER_UNKNOWN = {"customer_key": -1, "customer_id": None, "country": "Unknown",
                    "valid_from": None, "valid_to": None, "is_current": True}


def build_dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Type-2 history of country per customer ID, plus the Unknown member."""
    dim = history.scd2(silver_customers, "CustomerID", "ingestion_date", ["Country"],
                       key_out="customer_id", attrs_out=["country"], surrogate="customer_key")
    return history.add_unknown_member(dim, silver_customers.sparkSession, CUSTOMER_UNKNOWN)


def build_dim_product(silver_products: DataFrame) -> DataFrame:
    """Type-2 history of description and price per stock code."""
    return history.scd2(silver_products, "StockCode", "ingestion_date",
                        ["Description", "UnitPrice"], key_out="stock_code",
                        attrs_out=["description", "unit_price"], surrogate="product_key")


def merge_customer_snapshot(dim_customer: DataFrame, silver_customers: DataFrame,
                            as_of) -> DataFrame:
    """Apply snapshot ``as_of`` of silver customers to the customer dimension."""
    return history.merge_snapshot(dim_customer, silver_customers, key="CustomerID",
                                  snapshot="ingestion_date", attrs=["Country"],
                                  key_out="customer_id", attrs_out=["country"],
                                  surrogate="customer_key", as_of=as_of)


def merge_product_snapshot(dim_product: DataFrame, silver_products: DataFrame,
                           as_of) -> DataFrame:
    """Apply snapshot ``as_of`` of silver products to the product dimension."""
    return history.merge_snapshot(dim_product, silver_products, key="StockCode",
                                  snapshot="ingestion_date", attrs=["Description", "UnitPrice"],
                                  key_out="stock_code", attrs_out=["description", "unit_price"],
                                  surrogate="product_key", as_of=as_of)


class RetailMart:
    """Lazily built layers of the retail mart over three bronze DataFrames."""

    def __init__(self, customers: DataFrame, products: DataFrame, orders: DataFrame):
        self.bronze_customers = customers
        self.bronze_products = products
        self.bronze_orders = orders

    @classmethod
    def from_feeds(cls, spark: SparkSession, feed_dir: str) -> "RetailMart":
        """A mart over the landed feeds in ``feed_dir``."""
        ensure_utc(spark)
        return cls(read_feed(spark, feed_dir, "customer_snapshots"),
                   read_feed(spark, feed_dir, "product_snapshots"),
                   read_feed(spark, feed_dir, "order_lines"))

    @property
    def spark(self) -> SparkSession:
        return self.bronze_orders.sparkSession

    @cached_property
    def silver_customers(self) -> DataFrame:
        return conform.clean_customers(self.bronze_customers)

    @cached_property
    def silver_products(self) -> DataFrame:
        return conform.clean_products(self.bronze_products)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return conform.clean_orders(self.bronze_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self.silver_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return build_dim_product(self.silver_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        # De-duplication keeps one copy of every typed line, so the distinct
        # invoice dates of the typed lines are those of silver; reading them
        # before the de-duplication shuffle makes this a scan plus a tiny
        # distinct.
        return star.build_dim_date(conform.type_orders(self.bronze_orders))

    @cached_property
    def hot_codes(self) -> list:
        """Product codes on more than 1% of the order lines (at most 100),
        counted on the raw lines with the code normalised: de-duplication
        barely moves key shares, and this avoids a second de-duplication
        pass and any parsing beyond the code itself."""
        return joins.hot_keys(self.bronze_orders, normalize_code("StockCode"))

    @cached_property
    def hot_customers(self) -> list:
        """Customer IDs on more than 1% of the order lines that have one, counted like ``hot_codes``."""
        return joins.hot_keys(self.bronze_orders, trim_spaces("CustomerID"))

    @cached_property
    def fact_orders(self) -> DataFrame:
        # A dimension has at most as many current rows as its feed has rows,
        # and a Parquet feed's row count comes from file metadata.
        return star.build_fact_orders(
            self.silver_orders, self.dim_product, self.dim_customer,
            hot_codes=lambda: self.hot_codes,
            broadcast_products=joins.fits_broadcast(self.bronze_products) or None,
            broadcast_customers=joins.fits_broadcast(self.bronze_customers) or None)

    @cached_property
    def fact_orders_point_in_time(self) -> DataFrame:
        return star.build_fact_orders_point_in_time(
            self.silver_orders, self.dim_product, self.dim_customer,
            hot_codes=lambda: self.hot_codes, hot_customers=lambda: self.hot_customers)
