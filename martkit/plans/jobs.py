"""Batch jobs of the mart: land, clean, build and publish tables.

A ``Warehouse`` is a folder every executor can reach (by default a fresh
folder under ``spark.checkpoint.dir``).  Layer tables are partitioned
Parquet folders written with dynamic partition overwrite, so rerunning a
delivery replaces exactly its partitions.  Gold tables are published whole
(see ``martkit.sources.tables``): a reader never sees a mix of two builds,
and a build that stops part-way is never published.

Each job returns the table as it stands after the run and logs what it did
(rows read, written, removed).  Row counts come from ``DataFrame.observe``
during the write itself, not from extra passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.operators import conform, joins, quality, star
from martkit.plans import retail, silver_updates
from martkit.session import ensure_utc, run_dir
from martkit.sources.feeds import (
    BATCH_COLUMNS, FEED_SCHEMAS, batch_stamps, read_feed, read_raw_csv, select_batches, stamp_ingestion,
)
from martkit.sources.tables import (
    if_exists, publish, published, read_build, read_partitioned, replace_partitions, rewrite_partitioned, write_build,
    write_partitions,
)

log = logging.getLogger("martkit.jobs")

BRONZE = {"customer_snapshots": "bronze_customers", "product_snapshots": "bronze_products",
          "order_lines": "bronze_orders"}
SILVER_ORDER_PARTITIONS = ("ingestion_date", "ingestion_hour")
SILVER_SCHEMAS = {
    "silver_customers": FEED_SCHEMAS["customer_snapshots"],
    "silver_products": StructType().add("StockCode", "string").add("Description", "string")
    .add("UnitPrice", "double").add("ingestion_date", "date"),
    "silver_orders": StructType().add("InvoiceNo", "string").add("StockCode", "string").add("Quantity", "integer")
    .add("InvoiceDate", "timestamp").add("CustomerID", "string").add("ingestion_date", "date")
    .add("ingestion_hour", "integer").add("is_cancellation", "boolean"),
}
QUARANTINE_ORDERS_SCHEMA = StructType(
    FEED_SCHEMAS["order_lines"].fields + [StructField("reason", StringType(), True)])
QUARANTINE_PRODUCTS_SCHEMA = StructType(
    FEED_SCHEMAS["product_snapshots"].fields + [StructField("reason", StringType(), True)])


class _Rows:
    """Row count observed while a DataFrame is written (no extra pass)."""

    def __init__(self, obs: Observation, df: DataFrame):
        self._obs, self._df = obs, df

    @property
    def get(self) -> dict:
        try:
            return self._obs.get
        except Py4JJavaError:
            # Spark drops the observation from a plan that turns out to yield
            # nothing, and then fails to read it: count the rows instead.
            return {"rows": self._df.count()}


def _count(df: DataFrame, name: str) -> tuple[DataFrame, _Rows]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), _Rows(obs, df)


class Warehouse:
    """Tables of one mart under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "mart") -> "Warehouse":
        return cls(spark, run_dir(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema=None) -> DataFrame:
        """A layer table.  With a ``schema``, one that nothing was written to yet is empty."""
        table = if_exists(lambda: read_partitioned(self.spark, self.path(name), schema))
        if table is None and schema is None:
            raise FileNotFoundError(f"no table {name!r} under {self.root}")
        return self.spark.createDataFrame([], schema) if table is None else table

    @property
    def gold_root(self) -> str:
        return f"{self.root}/gold"

    def published(self) -> dict[str, dict]:
        """All gold tables of the newest build, for ``gold``."""
        return published(self.spark, self.gold_root)

    def gold(self, name: str, build: dict[str, dict] | None = None) -> DataFrame:
        """A gold table of the newest build, or of one that ``published`` returned."""
        tables = self.published() if build is None else build
        if name not in tables:
            raise FileNotFoundError(f"table {name!r} has no published build under {self.root}")
        return read_build(self.spark, self.gold_root, tables[name])

    def write_gold(self, df: DataFrame, name: str, part=None, rows: int | None = None) -> tuple[dict, int]:
        """Write a build of a gold table without publishing it; also returns its rows.

        ``part`` and ``rows`` are those of ``write_build``."""
        counted, obs = _count(df, name)
        written = write_build(counted, self.gold_root, name, part, rows)
        n = obs.get.get("rows", 0)
        log.info("wrote %s: %d rows", name, n)
        return written, n

    def publish(self, df: DataFrame, name: str) -> int:
        written, n = self.write_gold(df, name)
        publish(self.spark, self.gold_root, {name: written})
        return n

    # --- layer tables ------------------------------------------------------

    def bronze(self, feed: str) -> DataFrame:
        return self.read(BRONZE[feed], FEED_SCHEMAS[feed])

    def silver(self, name: str) -> DataFrame:
        return self.read(name, SILVER_SCHEMAS[name])

    def silver_customers(self) -> DataFrame:
        return self.silver("silver_customers")

    def silver_products(self) -> DataFrame:
        return self.silver("silver_products")

    def silver_orders(self) -> DataFrame:
        return self.silver("silver_orders")


# --- bronze -----------------------------------------------------------------

def land_feed(wh: Warehouse, feed_dir: str, feed: str, batches: Iterable | None = None) -> int:
    """Land deliveries of ``feed`` unchanged into its bronze table.

    ``batches``: dates (or (date, hour) pairs for orders); None = all.  Each
    landed delivery replaces its own partition; others survive.  A delivery
    that is asked for but has no rows any more leaves its partition empty.
    """
    by = BATCH_COLUMNS[feed]
    batches = None if batches is None else list(batches)
    df = select_batches(read_feed(wh.spark, feed_dir, feed), batches, by)
    counted, obs = _count(df, f"land_{feed}")
    if batches is None:
        write_partitions(counted, wh.path(BRONZE[feed]), by)
    else:
        replace_partitions(counted, wh.path(BRONZE[feed]), by, batch_stamps(batches, by))
    n = obs.get.get("rows", 0)
    log.info("landed %s: %d rows", feed, n)
    return n


def land_csv(wh: Warehouse, csv_path: str, feed: str, at=None) -> int:
    """Land one delivery of headered CSV files as today's (or ``at``'s)
    partition of ``feed``'s bronze table.

    Every field stays text exactly as delivered (no inference, padding kept);
    orders are stamped with the delivery date and hour.  Landing the same
    delivery time again replaces its partition.
    """
    by = BATCH_COLUMNS[feed]
    business = [f.name for f in FEED_SCHEMAS[feed].fields if f.name not in by]
    raw = read_raw_csv(wh.spark, csv_path, columns=business)
    stamped = stamp_ingestion(raw, at, hourly=len(by) == 2).select(
        *[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMAS[feed].fields])
    counted, obs = _count(stamped, f"land_csv_{feed}")
    write_partitions(counted, wh.path(BRONZE[feed]), by)
    n = obs.get.get("rows", 0)
    log.info("landed %s from CSV: %d rows", feed, n)
    return n


def land_csv_deliveries(wh: Warehouse, folder: str, feed: str) -> int:
    """Land all CSV deliveries of ``feed`` under ``folder``; returns the rows landed.

    Each delivery has a folder ``delivered=<UTC hour>``, such as
    ``delivered=2026-01-31T07``, and replaces what was landed for that time."""
    by = BATCH_COLUMNS[feed]
    business = [f.name for f in FEED_SCHEMAS[feed].fields if f.name not in by]
    time = F.to_timestamp("delivered", "yyyy-MM-dd'T'HH")
    stamps = {"ingestion_date": F.to_date(time), "ingestion_hour": F.hour(time).cast("int")}
    raw = read_raw_csv(wh.spark, folder, [*business, "delivered"])
    counted, obs = _count(raw.select(*business, *[stamps[c].alias(c) for c in by]), f"land_csv_{feed}")
    write_partitions(counted, wh.path(BRONZE[feed]), by, together=True)  # a file belongs to one delivery
    n = obs.get.get("rows", 0)
    log.info("landed %s from CSV: %d rows", feed, n)
    return n


def landed_feeds(wh: Warehouse) -> DataFrame:
    """The three bronze tables as one; columns that a feed lacks are null."""
    parts = [wh.bronze(feed).select(F.lit(feed).alias("feed"), "*") for feed in BRONZE]
    whole = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return whole.select("feed", "CustomerID", "Country", "StockCode", "Description", "UnitPrice", "InvoiceNo", "Quantity",
                        "InvoiceDate", "ingestion_date", "ingestion_hour")


def _ingest(spark: SparkSession, feed_dir: str, feed: str, warehouse: Warehouse | None,
            batches) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark, f"ingest_{feed}")
    land_feed(wh, feed_dir, feed, batches)
    return wh.bronze(feed)


def ingest_customers(spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None,
                     dates: Iterable | None = None) -> DataFrame:
    """Land customer snapshot deliveries; returns the bronze table."""
    return _ingest(spark, feed_dir, "customer_snapshots", warehouse, dates)


def ingest_products(spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None,
                    dates: Iterable | None = None) -> DataFrame:
    """Land product snapshot deliveries; returns the bronze table."""
    return _ingest(spark, feed_dir, "product_snapshots", warehouse, dates)


def ingest_orders(spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None,
                  batches: Iterable | None = None) -> DataFrame:
    """Land hourly order batches; returns the bronze table."""
    return _ingest(spark, feed_dir, "order_lines", warehouse, batches)


# --- silver -----------------------------------------------------------------

def _write_snapshots(wh: Warehouse, df: DataFrame, name: str, dates: list | None) -> None:
    """Replace the given snapshots of a silver table, or all of it."""
    by = ("ingestion_date",)
    if dates is None:
        rewrite_partitioned(df, wh.path(name), by)
    else:
        replace_partitions(df, wh.path(name), by, batch_stamps(dates, by))


def clean_customers_job(wh: Warehouse, dates: Iterable | None = None) -> dict:
    """Bronze -> silver customers for the given snapshot dates (None = all)."""
    dates = None if dates is None else list(dates)
    src = select_batches(wh.bronze("customer_snapshots"), dates)
    counted, obs = _count(conform.clean_customers(src), "clean_customers")
    _write_snapshots(wh, counted, "silver_customers", dates)
    n = obs.get.get("rows", 0)
    log.info("clean_customers: read %d, wrote %d", n, n)
    return {"rows_read": n, "rows_written": n}


def clean_products_job(wh: Warehouse, dates: Iterable | None = None) -> dict:
    """Bronze -> silver products for the given snapshot dates (None = all)."""
    dates = None if dates is None else list(dates)
    src, seen = _count(select_batches(wh.bronze("product_snapshots"), dates), "products_read")
    out, kept = _count(conform.clean_products(src), "products_kept")
    _write_snapshots(wh, out, "silver_products", dates)
    r, k = seen.get.get("rows", 0), kept.get.get("rows", 0)
    log.info("clean_products: read %d, kept %d, dropped %d", r, k, r - k)
    return {"rows_read": r, "rows_kept": k, "rows_dropped": r - k}


def clean_orders_job(wh: Warehouse) -> dict:
    """Rebuild the whole silver order table from every bronze batch."""
    src, seen = _count(wh.bronze("order_lines"), "orders_read")
    out, wrote = _count(conform.clean_orders(src), "orders_written")
    rewrite_partitioned(out, wh.path("silver_orders"), SILVER_ORDER_PARTITIONS)
    silver_updates.forget_seen_lines(wh)
    r, w = seen.get.get("rows", 0), wrote.get.get("rows", 0)
    log.info("clean_orders: read %d, repeats removed %d, wrote %d", r, r - w, w)
    return {"rows_read": r, "repeats_removed": r - w, "rows_written": w}


def clean_orders_incremental_job(wh: Warehouse, batch_date, batch_hour: int) -> DataFrame:
    """Clean one landed batch into silver; returns the rows it has there.

    The batch is compared with the seen lines of its own invoice days, not with
    the history.  In order of delivery only its own partition is written; a
    late or corrected batch also takes over, or gives back, copies."""
    stamp = batch_stamps([(batch_date, batch_hour)], SILVER_ORDER_PARTITIONS)
    silver_updates.update_silver_orders(wh, stamp)
    return select_batches(wh.silver_orders(), stamp, SILVER_ORDER_PARTITIONS)


def quarantine_orders_job(wh: Warehouse) -> DataFrame:
    """Write unparseable bronze order lines to the quarantine table."""
    rows, obs = _count(quality.quarantine_orders(wh.bronze("order_lines")), "quarantine_orders")
    rewrite_partitioned(rows, wh.path("quarantine_orders"), ["ingestion_date"])
    log.info("quarantine_orders: %d rows", obs.get.get("rows", 0))
    return wh.read("quarantine_orders", QUARANTINE_ORDERS_SCHEMA)


def quarantine_products_job(wh: Warehouse) -> DataFrame:
    """Write unparseable bronze product rows to the quarantine table."""
    rows, obs = _count(quality.quarantine_products(wh.bronze("product_snapshots")),
                       "quarantine_products")
    rewrite_partitioned(rows, wh.path("quarantine_products"), ["ingestion_date"])
    log.info("quarantine_products: %d rows", obs.get.get("rows", 0))
    return wh.read("quarantine_products", QUARANTINE_PRODUCTS_SCHEMA)


# --- gold -------------------------------------------------------------------

def fact_month(date_key: str = "date_key"):
    """The part of the fact that a line is stored in: its month, 0 if undated."""
    return F.coalesce(F.floor(F.col(date_key) / 100), F.lit(0)).cast("int")


def build_dims_and_fact(wh: Warehouse) -> dict:
    """Build the dimensions and the fact, and publish them together.

    Silver orders are listed once for the whole step (a partitioned table's
    listing is the costly part of opening it)."""
    silver_orders, seen = _count(wh.silver_orders(), "silver_orders_read")
    build, counts = {}, {}
    for name, df in (("dim_customer", retail.build_dim_customer(wh.silver_customers())),
                     ("dim_product", retail.build_dim_product(wh.silver_products())),
                     ("dim_date", star.build_dim_date(silver_orders))):
        build[name], counts[name] = wh.write_gold(df, name)
    fact = star.build_fact_orders(silver_orders, wh.gold("dim_product", build), wh.gold("dim_customer", build),
                                  hot_codes=lambda: joins.hot_keys(wh.silver_orders(), "StockCode"))
    lines = seen.get.get("rows", 0)  # known since the date dimension was written
    build["fact_orders"], counts["fact_orders"] = wh.write_gold(fact, "fact_orders", fact_month(), lines)
    publish(wh.spark, wh.gold_root, build)
    log.info("fact_orders: %d silver lines, %d dropped without a current product", lines, lines - counts["fact_orders"])
    return counts


def run_mart(spark: SparkSession, feed_dir: str, warehouse: Warehouse) -> DataFrame:
    """Land, clean and build the whole mart; returns rows per table.

    Every step is idempotent (partition replacement or whole-table publish),
    so after a stop the run can simply be started again.
    """
    wh = warehouse
    for feed in BRONZE:
        land_feed(wh, feed_dir, feed)
    clean_customers_job(wh)
    clean_products_job(wh)
    clean_orders_job(wh)
    build_dims_and_fact(wh)
    tables = {
        "bronze_customers": wh.bronze("customer_snapshots"),
        "bronze_products": wh.bronze("product_snapshots"),
        "bronze_orders": wh.bronze("order_lines"),
        "silver_customers": wh.silver_customers(),
        "silver_products": wh.silver_products(),
        "silver_orders": wh.silver_orders(),
        "dim_customer": wh.gold("dim_customer"),
        "dim_product": wh.gold("dim_product"),
        "dim_date": wh.gold("dim_date"),
        "fact_orders": wh.gold("fact_orders"),
    }
    parts = [df.select(F.lit(name).alias("table_name"),
                       F.count(F.lit(1)).cast("bigint").alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- entry points over a feed folder ------------------------------------------

def clean_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land and clean customer snapshots; returns the silver table."""
    wh = Warehouse.fresh(spark, "clean_customers")
    land_feed(wh, feed_dir, "customer_snapshots")
    clean_customers_job(wh)
    return wh.silver_customers()


def clean_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land and clean product snapshots; returns the silver table."""
    wh = Warehouse.fresh(spark, "clean_products")
    land_feed(wh, feed_dir, "product_snapshots")
    clean_products_job(wh)
    return wh.silver_products()


def clean_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land all order batches and rebuild silver orders."""
    wh = Warehouse.fresh(spark, "clean_orders")
    land_feed(wh, feed_dir, "order_lines")
    clean_orders_job(wh)
    return wh.silver_orders()


def clean_orders_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver built from every batch before the latest one, then the latest
    batch cleaned incrementally; returns the rows written for that batch."""
    wh = Warehouse.fresh(spark, "clean_orders_incremental")
    land_feed(wh, feed_dir, "order_lines")
    bronze = wh.bronze("order_lines")
    last = bronze.agg(F.max(F.struct(*SILVER_ORDER_PARTITIONS)).alias("b")).first()["b"]
    if last is None:
        return wh.silver_orders()
    earlier = bronze.filter(F.struct(*SILVER_ORDER_PARTITIONS) < F.struct(F.lit(last[0]), F.lit(last[1])))
    rewrite_partitioned(conform.clean_orders(earlier), wh.path("silver_orders"), SILVER_ORDER_PARTITIONS)
    return clean_orders_incremental_job(wh, *last)


def quarantine_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land order batches and write the quarantine of unparseable lines."""
    wh = Warehouse.fresh(spark, "quarantine_orders")
    land_feed(wh, feed_dir, "order_lines")
    return quarantine_orders_job(wh)


def quarantine_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land product snapshots and write the quarantine of bad prices."""
    wh = Warehouse.fresh(spark, "quarantine_products")
    land_feed(wh, feed_dir, "product_snapshots")
    return quarantine_products_job(wh)


def _silver_warehouse(spark: SparkSession, feed_dir: str, label: str,
                      feeds: Iterable[str]) -> Warehouse:
    wh = Warehouse.fresh(spark, label)
    for feed in feeds:
        land_feed(wh, feed_dir, feed)
    if "customer_snapshots" in feeds:
        clean_customers_job(wh)
    if "product_snapshots" in feeds:
        clean_products_job(wh)
    if "order_lines" in feeds:
        clean_orders_job(wh)
    return wh


def build_dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the customer dimension built from all snapshots."""
    wh = _silver_warehouse(spark, feed_dir, "build_dim_customer", ["customer_snapshots"])
    n = wh.publish(retail.build_dim_customer(wh.silver_customers()), "dim_customer")
    log.info("dim_customer: %d versions written", n - 1)
    return wh.gold("dim_customer")


def build_dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the product dimension built from all snapshots."""
    wh = _silver_warehouse(spark, feed_dir, "build_dim_product", ["product_snapshots"])
    n = wh.publish(retail.build_dim_product(wh.silver_products()), "dim_product")
    log.info("dim_product: %d versions written", n)
    return wh.gold("dim_product")


def build_dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the date dimension of the silver order dates."""
    wh = _silver_warehouse(spark, feed_dir, "build_dim_date", ["order_lines"])
    wh.publish(star.build_dim_date(wh.silver_orders()), "dim_date")
    return wh.gold("dim_date")


def build_fact_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish dimensions and the order fact; returns the fact."""
    wh = _silver_warehouse(spark, feed_dir, "build_fact_orders", list(BRONZE))
    build_dims_and_fact(wh)
    return wh.gold("fact_orders")


def fact_orders_point_in_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the order fact resolved against the versions valid on each
    line's invoice date."""
    wh = _silver_warehouse(spark, feed_dir, "fact_orders_point_in_time", list(BRONZE))
    wh.publish(retail.build_dim_customer(wh.silver_customers()), "dim_customer")
    wh.publish(retail.build_dim_product(wh.silver_products()), "dim_product")
    fact = star.build_fact_orders_point_in_time(wh.silver_orders(), wh.gold("dim_product"),
                                                wh.gold("dim_customer"))
    n = wh.publish(fact, "fact_orders_point_in_time")
    dated = wh.silver_orders().filter(F.col("InvoiceDate").isNotNull()).count()
    log.info("fact_orders_point_in_time: %d rows, %d dated lines dropped without a valid product",
             n, dated - n)
    return wh.gold("fact_orders_point_in_time")


def build_mart(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the whole mart in a fresh warehouse; returns rows per table."""
    return run_mart(spark, feed_dir, Warehouse.fresh(spark, "build_mart"))


def _merge_latest(spark: SparkSession, feed_dir: str, feed: str, label: str, build, merge,
                  silver_of, dim_name: str) -> DataFrame:
    wh = _silver_warehouse(spark, feed_dir, label, [feed])
    silver = silver_of(wh)
    latest = silver.agg(F.max("ingestion_date")).first()[0]
    wh.publish(build(silver.filter(F.col("ingestion_date") < F.lit(latest))), dim_name)
    merged = merge(wh.gold(dim_name), silver, latest)
    wh.publish(merged, dim_name)
    dim = wh.gold(dim_name)
    report_merge(dim, dim_name, latest)
    return dim


def report_merge(dim: DataFrame, dim_name: str, snapshot_date) -> dict:
    """Versions opened by and closed for a merged snapshot (one aggregate)."""
    d = F.lit(snapshot_date).cast("date")
    row = dim.agg(F.count_if(F.col("valid_from") == d).alias("opened"),
                  F.count_if(F.col("valid_to") == F.date_sub(d, 1)).alias("closed")).first()
    counts = {"opened": row["opened"], "closed": row["closed"]}
    log.info("%s merge of %s: %d versions opened, %d closed", dim_name, snapshot_date,
             counts["opened"], counts["closed"])
    return counts


def merge_customer_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer dimension of all earlier snapshots, then the latest snapshot
    merged in place (published as a new build); returns the dimension."""
    return _merge_latest(spark, feed_dir, "customer_snapshots", "merge_customer_snapshot",
                         retail.build_dim_customer, retail.merge_customer_snapshot,
                         lambda wh: wh.silver_customers(), "dim_customer")


def merge_product_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product dimension of all earlier snapshots, then the latest snapshot
    merged in place; returns the dimension."""
    return _merge_latest(spark, feed_dir, "product_snapshots", "merge_product_snapshot",
                         retail.build_dim_product, retail.merge_product_snapshot,
                         lambda wh: wh.silver_products(), "dim_product")


def data_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run every data-quality rule and write the report table."""
    from martkit.plans.reports import data_quality_summary

    wh = Warehouse.fresh(spark, "data_quality_report")
    run_mart(spark, feed_dir, wh)  # once, instead of once for every rule
    report = data_quality_summary(spark, StoredMart(wh))
    wh.publish(report, "data_quality_report")
    return wh.gold("data_quality_report")


class GoldMart(retail.RetailMart):
    """The dimensions and the fact of a warehouse, all of its newest build.  That
    is settled when the object is made; later builds don't show in it."""

    def __init__(self, wh: Warehouse):
        self.warehouse = wh
        build = wh.published()
        self.dim_customer = wh.gold("dim_customer", build)
        self.dim_product = wh.gold("dim_product", build)
        self.dim_date = wh.gold("dim_date", build)
        self.fact_orders = wh.gold("fact_orders", build)


class StoredMart(GoldMart):
    """All layers of a built warehouse: bronze and silver tables as written,
    dimensions and fact as last published.  Operators and reports that take
    a ``RetailMart`` then read stored tables instead of rebuilding them."""

    def __init__(self, wh: Warehouse):
        super().__init__(wh)
        self.bronze_customers = wh.bronze("customer_snapshots")
        self.bronze_products = wh.bronze("product_snapshots")
        self.bronze_orders = wh.bronze("order_lines")
        self.silver_customers = wh.silver_customers()
        self.silver_products = wh.silver_products()
        self.silver_orders = wh.silver_orders()
