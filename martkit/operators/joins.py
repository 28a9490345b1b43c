"""Skew-aware join helpers.

Two skew sources are common in order facts: a null key held by a large share
of rows (guest sales have no customer), and a few hot business keys.  Hot
non-null keys are left to adaptive execution (AQE converts a join to a
broadcast when the measured build side is small, and splits skewed
partitions of sort-merge joins).  Null keys are different: they can never
match, yet hash partitioning sends all of them to one task.  ``spread_nulls``
gives each null a salted join key that provably matches nothing, so those
rows are spread over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUL = "\u0000"
DEFAULT_SPREAD = 256


def escape_key(c: Column) -> Column:
    """Injective re-encoding of string keys whose range excludes salt values.

    A key starting with NUL gets a second NUL in front; a salt value is NUL
    followed by a digit, so no escaped key equals a salt value.
    """
    return F.when(c.startswith(NUL), F.concat(F.lit(NUL), c)).otherwise(c)


def spread_nulls(c: Column, salt_source: list[Column], spread: int = DEFAULT_SPREAD) -> Column:
    """Join key for the probe side: escaped key, or a salted never-matching
    value for nulls (the salt is a deterministic hash of the row, so a task
    retried after an executor loss sees the same key)."""
    salt = F.pmod(F.xxhash64(*salt_source), F.lit(spread)).cast("string")
    return F.when(c.isNull(), F.concat(F.lit(NUL), salt)).otherwise(escape_key(c))


def lookup_or_default(df: DataFrame, key: str, dim: DataFrame, dim_key: str,
                      value: str, default, out: str | None = None,
                      salt_source: list[str] | None = None) -> DataFrame:
    """Left lookup of ``dim.value`` by ``df.key = dim.dim_key``; unmatched and
    null keys get ``default``.  ``dim`` must hold at most one row per key.

    Null keys are spread with a salt instead of piling into one partition.
    """
    out = out or value
    salt_cols = [F.col(c) for c in (salt_source or df.columns)]
    probe = df.withColumn("_lk", spread_nulls(F.col(key), salt_cols))
    build = (dim.filter(F.col(dim_key).isNotNull())
             .select(escape_key(F.col(dim_key)).alias("_lk"), F.col(value).alias("_lv")))
    joined = probe.join(build, "_lk", "left")
    return (joined.withColumn(out, F.coalesce(F.col("_lv"), F.lit(default)))
            .drop("_lk", "_lv"))


def flag_membership(df: DataFrame, key: Column, keys: DataFrame, key_col: str,
                    flag: str, salt_source: list[str] | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` (a string) is in ``keys[key_col]``.

    ``keys`` is de-duplicated first; a null key is never a member.
    """
    salt_cols = [F.col(c) for c in (salt_source or df.columns)]
    probe = df.withColumn("_mk", spread_nulls(key, salt_cols))
    build = (keys.filter(F.col(key_col).isNotNull())
             .select(escape_key(F.col(key_col)).alias("_mk")).distinct()
             .withColumn("_mhit", F.lit(True)))
    return (probe.join(build, "_mk", "left")
            .withColumn(flag, F.coalesce(F.col("_mhit"), F.lit(False)))
            .drop("_mk", "_mhit"))


# A key is hot when it holds more than this share of the rows.  At most
# 1 / HOT_FRACTION keys can qualify, which bounds the list collected to the
# driver.
HOT_FRACTION = 0.01
HOT_BUCKETS = 32


def hot_keys(df: DataFrame, key: Column | str, fraction: float = HOT_FRACTION) -> list:
    """Values of ``key`` held by more than ``fraction`` of the rows.

    One partial-aggregated count per key; the total is a scalar subquery over
    the same counts (Spark reuses the exchange).  At most ``1 / fraction``
    values can qualify, so the collected list is small whatever the data.
    """
    k = F.col(key) if isinstance(key, str) else key
    counts = df.select(k.alias("_hk")).filter(F.col("_hk").isNotNull()) \
        .groupBy("_hk").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    hot = counts.filter(F.col("_n") > total * F.lit(fraction)).select("_hk")
    return [r[0] for r in hot.collect()]


def salted_join(df: DataFrame, key: str, dim: DataFrame, dim_key: str, hot: list,
                how: str = "inner", buckets: int = HOT_BUCKETS,
                salt_source: list[str] | None = None) -> DataFrame:
    """Equi-join ``df.key = dim.dim_key`` that splits hot keys.

    Rows of a hot key are spread over ``buckets`` salt values (a
    deterministic hash of the row, so retries see the same salt); the
    dimension rows of hot keys are replicated once per salt value.  Other
    keys keep salt 0.  Results equal the plain join.  ``dim`` keeps its
    own columns; ``dim_key`` is dropped from the output.
    """
    if not hot:
        return df.join(dim, df[key] == dim[dim_key], how).drop(dim[dim_key])
    salt_cols = [F.col(c) for c in (salt_source or df.columns)]
    is_hot = F.col(key).isin(hot)
    probe = df.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*salt_cols),
                                                         F.lit(buckets))).otherwise(F.lit(0)))
    d_hot = F.col(dim_key).isin(hot)
    salts = F.when(d_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    build = dim.withColumn("_salt", F.explode(salts)).withColumn("_salt", F.col("_salt").cast("long"))
    cond = (probe[key] == build[dim_key]) & (probe["_salt"] == build["_salt"])
    return probe.join(build, cond, how).drop(probe["_salt"]).drop(build["_salt"]).drop(build[dim_key])


# Dimension sides up to this many rows are broadcast (a few narrow columns:
# tens of MB per executor).
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.  All tasks count their
    part; for a stored table the file footers tell."""
    return df.count() <= max_rows
