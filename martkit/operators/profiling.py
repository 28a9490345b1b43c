"""Profiling of raw feeds, as distributed jobs returning DataFrames.

Each profile is one or two hash aggregates with map-side combine: the data
is reduced on each executor before anything is shuffled, and nothing is
collected to the driver.  Multi-column profiles unpivot first (one scan, a
row per (column, value)) rather than scanning once per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martkit.functions import (
    trim_spaces, normalize_code, parse_int, equals_upper, starts_with_upper_c,
)
from martkit.operators.conform import OPERATIONAL_TERMS, usable_text
from martkit.operators.joins import escape_key, spread_nulls


def _blank(c: Column, is_text: bool) -> Column:
    return (c.isNull() | (trim_spaces(c) == F.lit(""))) if is_text else c.isNull()


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, row and column counts,
    null-or-blank values and surplus duplicate rows (nulls equal)."""
    fields = df.schema.fields
    grouped = df.groupBy(*[F.col(f.name) for f in fields]).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
    for i, f in enumerate(fields):
        blank = _blank(F.col(f.name), isinstance(f.dataType, StringType))
        aggs.append(F.sum(F.when(blank, F.col("_n")).otherwise(F.lit(0))).alias(f"_b{i}"))
    totals = grouped.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_b{i}").alias("null_or_blank"))
        for i, f in enumerate(fields)
    ])
    out = totals.select(F.col("_rows"), F.col("_distinct"), F.inline(entries))
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("position").cast("int"), "data_type",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.coalesce(F.col("null_or_blank"), F.lit(0)).cast("bigint").alias("null_or_blank"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
    )


def _unpivot(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value as text) for each row and column."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(entries))


def key_cardinality(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows against distinct raw key values (null counts as one value)."""
    per_value = _unpivot(df, keys).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("null_rows"))
    names = df.sparkSession.createDataFrame([(k,) for k in keys], "column_name string")
    out = names.join(counted, "column_name", "left").fillna(0)  # an empty feed has no keys, but a row for each
    return out.select(F.lit(table_name).alias("table_name"),
                      F.col("column_name").alias("key_column"),
                      F.col("row_count").cast("bigint"), F.col("distinct_keys").cast("bigint"),
                      (F.col("row_count") - F.col("distinct_keys")).cast("bigint").alias("repeated_rows"),
                      F.col("null_rows").cast("bigint"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null raw values per column (every column gets a row)."""
    cols = list(cols or df.columns)
    per_value = _unpivot(df, cols).distinct()
    counted = per_value.groupBy("column_name").agg(F.count("value").cast("bigint").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def numeric_range(df: DataFrame, table_name: str, col: str, parse) -> DataFrame:
    """Min, max, non-positive, unparseable and missing counts of a text column."""
    v = parse(F.col(col))
    return df.agg(
        F.min(v).cast("double").alias("min_value"), F.max(v).cast("double").alias("max_value"),
        F.count_if(v <= 0).cast("bigint").alias("non_positive"),
        F.count_if(F.col(col).isNotNull() & v.isNull()).cast("bigint").alias("unparseable"),
        F.count_if(F.col(col).isNull()).cast("bigint").alias("missing"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"), "*")


def repeated_keys(df: DataFrame, key: str, snapshot: str, attrs: dict[str, str],
                  key_out: str) -> DataFrame:
    """Keys on two or more rows within one snapshot, with the number of
    distinct non-null values of each attribute (``attrs``: column -> output)."""
    per = df.filter(F.col(key).isNotNull()).groupBy(key, snapshot).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        *[F.count_distinct(c).cast("bigint").alias(o) for c, o in attrs.items()])
    out = per.filter(F.col("row_count") >= 2).select(
        F.col(key).alias(key_out), snapshot, "row_count", *attrs.values())
    return out.orderBy(F.col("row_count").desc(), F.col(key_out).asc(), F.col(snapshot).asc())


def case_profile(df: DataFrame, col: str) -> DataFrame:
    """Row counts by whether the text equals its upper-case form."""
    return df.groupBy(equals_upper(col).alias("is_upper")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"))


def non_uppercase_values(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The k most frequent non-null values that are not entirely upper case."""
    counts = (df.filter(F.col(col).isNotNull() & ~equals_upper(col))
              .groupBy(F.col(col).alias("description"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
    return counts.orderBy(F.col("row_count").desc(), F.col("description").asc()).limit(k)


def key_case_flags(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per key: has an upper-case value, has another, and the category."""
    flags = (df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
             .groupBy(F.col(key).alias("stock_code"))
             .agg(F.bool_or(equals_upper(col)).alias("has_upper"),
                  F.bool_or(~equals_upper(col)).alias("has_other")))
    cat = (F.when(F.col("has_upper") & F.col("has_other"), F.lit("mixed"))
           .when(F.col("has_other"), F.lit("never_upper")).otherwise(F.lit("upper_only")))
    return flags.select("stock_code", "has_upper", "has_other", cat.alias("category"))


def value_frequencies(df: DataFrame, col: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The k most frequent raw values (null is a value), by row count."""
    out = out or col
    counts = df.groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return counts.orderBy(F.col("row_count").desc(), F.col(out).asc_nulls_last()).limit(k)


def cancellation_profile(orders: DataFrame) -> DataFrame:
    """Cancellation and negative-quantity line counts and their overlap."""
    canc = F.coalesce(starts_with_upper_c("InvoiceNo"), F.lit(False))
    q = parse_int("Quantity")
    return orders.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(canc).alias("cancellation_lines"),
        F.count_if(q < 0).alias("negative_lines"),
        F.count_if(canc & (q < 0)).alias("negative_cancellations"),
        F.count_if(~canc & (q < 0)).alias("negative_other"),
        F.count_if(canc & (q > 0)).alias("positive_cancellations"),
    ).select(*[F.col(c).cast("bigint") for c in (
        "total_lines", "cancellation_lines", "negative_lines", "negative_cancellations",
        "negative_other", "positive_cancellations")])


def adjustment_lines(orders: DataFrame) -> DataFrame:
    """Per normalised code: non-positive, non-cancellation lines, split by
    whether a customer is present."""
    canc = F.coalesce(starts_with_upper_c("InvoiceNo"), F.lit(False))
    adj = orders.filter((parse_int("Quantity") <= 0) & ~canc)
    out = adj.groupBy(normalize_code("StockCode").alias("stock_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("CustomerID").isNull()).cast("bigint").alias("lines_without_customer"),
        F.count_if(F.col("CustomerID").isNotNull()).cast("bigint").alias("lines_with_customer"))
    return out.orderBy(F.col("lines").desc(), F.col("stock_code").asc_nulls_last())


def grain_violations(df: DataFrame, pair: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Candidate-key pairs on two or more rows, with raw and distinct row
    counts (two partial-aggregated levels; nulls equal)."""
    per_row = df.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    per_pair = per_row.groupBy(*pair).agg(F.sum("_n").alias("raw_rows"),
                                          F.count(F.lit(1)).alias("distinct_rows"))
    return per_pair.filter(F.col("raw_rows") >= 2).select(
        F.col(pair[0]).alias("invoice_no"), F.col(pair[1]).alias("stock_code"),
        F.col("raw_rows").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def orphan_rows(child: DataFrame, child_key: Column, parent_keys: DataFrame,
                null_is_orphan: bool) -> DataFrame:
    """Child rows whose key (a normalised text expression) matches no parent.

    The child's distinct keys (few) are anti-joined to the parent keys first;
    only the small set of orphan keys is joined back to the child rows, so
    the large child side is never shuffled by a skewed key.
    """
    cols = child.columns
    keyed = child.withColumn("_ok", child_key)
    distinct_keys = keyed.select("_ok").filter(F.col("_ok").isNotNull()).distinct()
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_ok")).distinct()
    orphans = distinct_keys.join(parents, "_ok", "left_anti").select(
        escape_key(F.col("_ok")).alias("_oj"), F.lit(True).alias("_orphan"))
    probe = keyed.withColumn("_oj", spread_nulls(F.col("_ok"), [F.col(c) for c in cols]))
    marked = probe.join(orphans, "_oj", "left")
    hit = F.col("_orphan").isNotNull()
    if null_is_orphan:
        hit = hit | F.col("_ok").isNull()
    return marked.filter(hit).select(*cols)


def unmatched_codes(child: DataFrame, child_col: str, parent: DataFrame,
                    parent_col: str) -> DataFrame:
    """Distinct raw child codes with no exact parent match, with line counts
    and whether the normalised forms would match."""
    counts = (child.filter(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("stock_code"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("line_count")))
    raw_parents = parent.select(F.col(parent_col).alias("stock_code")).distinct()
    unmatched = counts.join(raw_parents, "stock_code", "left_anti")
    norm_parents = (parent.select(normalize_code(parent_col).alias("_norm"))
                    .filter(F.col("_norm").isNotNull()).distinct()
                    .withColumn("_m", F.lit(True)))
    out = unmatched.withColumn("_norm", normalize_code("stock_code")).join(
        norm_parents, "_norm", "left")
    return out.select("stock_code", "line_count",
                      F.coalesce("_m", F.lit(False)).alias("matches_after_normalising"))


def denylist_hits(df: DataFrame, col: str, terms: Iterable[str] = OPERATIONAL_TERMS) -> DataFrame:
    """Each raw spelling matching an operational term as a whole value."""
    term = F.lower(trim_spaces(col))
    hits = df.filter(term.isin(list(terms))).groupBy(
        F.col(col).alias("description"), term.alias("term")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return hits.orderBy(F.col("row_count").desc(), F.col("description").asc())


def price_ambiguity_histogram(products: DataFrame) -> DataFrame:
    """Number of (code, snapshot) pairs by how many distinct raw price texts
    they carry, for the stages raw / described / usable."""
    code = normalize_code("StockCode")
    described = F.col("Description").isNotNull()
    stages = F.filter(F.array(F.lit("raw"), F.when(described, F.lit("described")),
                              F.when(usable_text("Description"), F.lit("usable"))),
                      lambda s: s.isNotNull())
    rows = products.select(code.alias("_code"), "ingestion_date",
                           trim_spaces("UnitPrice").alias("_price"),
                           F.explode(stages).alias("stage")).filter(F.col("_code").isNotNull())
    per_value = rows.select("stage", "_code", "ingestion_date", "_price").distinct()
    per_pair = per_value.groupBy("stage", "_code", "ingestion_date").agg(
        F.count("_price").alias("prices"))
    return per_pair.groupBy("stage", F.col("prices").cast("bigint").alias("prices")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"))


def price_stats(silver_products: DataFrame) -> DataFrame:
    """Per (code, snapshot): distinct prices, min, max, mean and rows."""
    return (silver_products.filter(F.col("StockCode").isNotNull())
            .groupBy("StockCode", "ingestion_date")
            .agg(F.count_distinct("UnitPrice").cast("bigint").alias("distinct_prices"),
                 F.min("UnitPrice").alias("min_price"), F.max("UnitPrice").alias("max_price"),
                 F.avg("UnitPrice").alias("mean_price"),
                 F.count(F.lit(1)).cast("bigint").alias("row_count")))


def price_spread(silver_products: DataFrame) -> DataFrame:
    """Codes with two or more prices in one snapshot, widest spread first."""
    s = price_stats(silver_products).filter(F.col("distinct_prices") >= 2)
    out = s.select(F.col("StockCode").alias("stock_code"), "ingestion_date", "distinct_prices",
                   "min_price", "max_price",
                   (F.col("max_price") - F.col("min_price")).alias("price_range"))
    return out.orderBy(F.col("price_range").desc(), "stock_code", "ingestion_date")


def price_resolution_candidates(silver_products: DataFrame) -> DataFrame:
    """Min, max and mean price for each ambiguous (code, snapshot)."""
    s = price_stats(silver_products).filter(F.col("distinct_prices") > 1)
    return s.select(F.col("StockCode").alias("stock_code"), "ingestion_date", "distinct_prices",
                    "min_price", "max_price", "mean_price", "row_count")


def rows_with_n_values(silver_products: DataFrame, n: int = 2) -> DataFrame:
    """Silver rows of (code, snapshot) pairs with exactly n distinct prices."""
    pairs = price_stats(silver_products).filter(F.col("distinct_prices") == n).select(
        "StockCode", "ingestion_date")
    rows = silver_products.join(pairs, ["StockCode", "ingestion_date"], "left_semi")
    return rows.select("StockCode", "Description", "UnitPrice", "ingestion_date").orderBy(
        "StockCode", "ingestion_date", "UnitPrice")


def ambiguous_keys(df: DataFrame, key: str, snapshot: str, value: str) -> DataFrame:
    """Distinct non-null keys with two or more distinct non-null values in
    some one snapshot."""
    per = (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
           .select(key, snapshot, value).distinct()
           .groupBy(key, snapshot).agg(F.count(F.lit(1)).alias("_v")))
    return per.filter(F.col("_v") >= 2).select(key).distinct()


def ambiguity_impact(silver_orders: DataFrame, silver_products: DataFrame,
                     silver_customers: DataFrame) -> DataFrame:
    """Share of silver order lines on ambiguous products and customers.

    The ambiguous key sets are small; each line is flagged by a left join
    whose null keys are salted, then all three counts come from one pass."""
    amb_p = ambiguous_keys(silver_products, "StockCode", "ingestion_date", "UnitPrice") \
        .select(escape_key(F.col("StockCode")).alias("_pk"), F.lit(True).alias("_p"))
    amb_c = ambiguous_keys(silver_customers, "CustomerID", "ingestion_date", "Country") \
        .select(escape_key(F.col("CustomerID")).alias("_ck"), F.lit(True).alias("_c"))
    salt = [F.col(c) for c in ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID")]
    lines = silver_orders.select(
        spread_nulls(F.col("StockCode"), salt).alias("_pk"),
        spread_nulls(F.col("CustomerID"), salt).alias("_ck"))
    flagged = lines.join(amb_p, "_pk", "left").join(amb_c, "_ck", "left")
    totals = flagged.agg(F.count(F.lit(1)).alias("total"),
                         F.count("_p").alias("prod"), F.count("_c").alias("cust"))
    rows = totals.select(F.col("total"), F.inline(F.array(
        F.struct(F.lit("product").alias("entity"), F.col("prod").alias("affected")),
        F.struct(F.lit("customer").alias("entity"), F.col("cust").alias("affected")))))
    pct = F.when(F.col("total") > 0,
                 F.round(F.col("affected") * F.lit(100.0) / F.col("total"), 2))
    return rows.select("entity", F.col("affected").cast("bigint").alias("affected_lines"),
                       F.col("total").cast("bigint").alias("total_lines"),
                       pct.cast("double").alias("pct"))


def approx_distinct_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++).

    One aggregate of fixed-size sketches per column: no shuffle of values."""
    aggs = [F.approx_count_distinct(F.col(c), rsd).alias(f"_a{i}") for i, c in enumerate(df.columns)]
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("_pos"),
                                 F.col(f"_a{i}").alias("approx_distinct"))
                        for i, c in enumerate(df.columns)])
    return df.agg(*aggs).select(F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("approx_distinct").cast("bigint"))


SKETCH_SIZE = 14  # 2^14 registers, at most 16 KB: a standard error of 0.8%


def delivery_profiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per delivery date and column: rows, null-or-blank values, and a
    sketch of the distinct values that can be merged with those of other deliveries."""
    text = {f.name: isinstance(f.dataType, StringType) for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        # Sketches leave out empty text, but not its hash.
        value = F.when(F.col(c).isNotNull(), F.xxhash64(c))
        aggs += [F.count_if(_blank(F.col(c), text[c])).alias(f"_b{i}"), F.hll_sketch_agg(value, SKETCH_SIZE).alias(f"_s{i}")]
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("null_or_blank"),
                                 F.col(f"_s{i}").alias("sketch")) for i, c in enumerate(columns)])
    return (df.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("row_count"), *aggs)
            .select("ingestion_date", "row_count", F.inline(entries)))


def running_profile(profiles: DataFrame, table_name: str) -> DataFrame:
    """Estimated distinct values of each delivery, and of all deliveries up to it,
    from the sketches of ``delivery_profiles`` alone."""
    upto = Window.partitionBy("column_name").orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, 0)
    return profiles.select(
        F.lit(table_name).alias("table_name"), "ingestion_date", "column_name", "row_count", "null_or_blank",
        F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).alias("approx_distinct_to_date"))
