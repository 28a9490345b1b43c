"""Type-2 slowly changing dimensions from full snapshots.

``scd2`` turns a table of snapshot deliveries (key, snapshot date, tracked
attributes) into one row per version of each key.  The plan is:

1. drop null keys;
2. reduce each (key, snapshot) to the min and max of its attribute struct --
   they differ exactly when the snapshot holds conflicting states, and such
   snapshots are left out (other snapshots of the key stay);
3. keep snapshots whose state differs, null-safely, from the previous
   snapshot's (``lag``);
4. close each version the day before the next one starts (``lead``).

Step 2 is a hash aggregate with map-side combine, so a key repeated on many
rows never lands whole in one task; steps 3 and 4 share one window
partitioned by key over at most one row per (key, snapshot).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import surrogate_key


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def distinct_states(df: DataFrame, key: str, snapshot: str,
                    attrs: Sequence[str]) -> DataFrame:
    """Distinct (key, snapshot, state) rows for non-null keys.

    A hash aggregate on the grouping columns with map-side combine: exact
    repeats collapse before the shuffle, nulls compare equal."""
    return (df.filter(F.col(key).isNotNull())
            .select(key, snapshot, *attrs).distinct())


def unambiguous_snapshots(df: DataFrame, key: str, snapshot: str,
                          attrs: Sequence[str]) -> DataFrame:
    """Per key, its snapshots holding exactly one state: (key, snapshot, s).

    Computed over the distinct states in one window partitioned by key and
    ordered by snapshot: a snapshot conflicts when its neighbour row has the
    same snapshot date."""
    w = Window.partitionBy(key).orderBy(snapshot)
    d = distinct_states(df, key, snapshot, attrs)
    flagged = (d.withColumn("_ps", F.lag(snapshot).over(w))
               .withColumn("_ns", F.lead(snapshot).over(w)))
    clean = flagged.filter(~(F.coalesce(F.col("_ps") == F.col(snapshot), F.lit(False))
                             | F.coalesce(F.col("_ns") == F.col(snapshot), F.lit(False))))
    return clean.select(key, snapshot, F.struct(*_cols(attrs)).alias("s"))


def snapshot_conflicts(df: DataFrame, key: str, snapshot: str,
                       attrs: Sequence[str]) -> DataFrame:
    """(key, snapshot) pairs holding more than one distinct state, with the
    number of states and of rows.  Null keys are ignored; null is a value."""
    per_state = (df.filter(F.col(key).isNotNull())
                 .groupBy(key, snapshot, *attrs).agg(F.count(F.lit(1)).alias("_n")))
    return (per_state.groupBy(key, snapshot)
            .agg(F.count(F.lit(1)).alias("states"), F.sum("_n").alias("row_count"))
            .filter(F.col("states") > 1)
            .select(key, snapshot, F.col("states").cast("bigint"),
                    F.col("row_count").cast("bigint")))


def exclude_conflicts(df: DataFrame, key: str, snapshot: str,
                      attrs: Sequence[str]) -> DataFrame:
    """Rows of ``df`` outside any conflicting (key, snapshot) pair."""
    bad = snapshot_conflicts(df, key, snapshot, attrs).select(key, snapshot)
    return df.join(bad, [key, snapshot], "left_anti")


def scd2(df: DataFrame, key: str, snapshot: str, attrs: Sequence[str], *,
         key_out: str, attrs_out: Sequence[str] | None = None,
         surrogate: str) -> DataFrame:
    """Snapshots -> versioned history.

    Output columns: ``surrogate`` (64-bit key of (business key, valid_from)),
    ``key_out``, the attributes (renamed to ``attrs_out``), ``valid_from``,
    ``valid_to`` (inclusive; null for the open version) and ``is_current``.
    A key missing from later snapshots stays current.  Planned as one
    partial-aggregated distinct and one window exchange on the key.
    """
    attrs_out = list(attrs_out or attrs)
    states = unambiguous_snapshots(df, key, snapshot, attrs)
    w = Window.partitionBy(key).orderBy(snapshot)
    starts = (states.withColumn("_prev", F.lag("s").over(w))
              .filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("s"))))
    versions = starts.select(
        F.col(key).alias(key_out),
        *[F.col(f"s.{a}").alias(o) for a, o in zip(attrs, attrs_out)],
        F.col(snapshot).alias("valid_from"),
        F.date_sub(F.lead(snapshot).over(w), 1).alias("valid_to"),
    )
    return versions.select(
        surrogate_key(F.col(key_out), F.col("valid_from"), kinds=("string", "date")).alias(surrogate),
        F.col(key_out), *_cols(attrs_out), F.col("valid_from"), F.col("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def current_versions(dim: DataFrame, key: str | None = None,
                     exclude_unknown: bool = False, surrogate: str | None = None) -> DataFrame:
    """Open SCD2 rows; optionally without the unknown member (key -1)."""
    out = dim.filter(F.col("is_current"))
    if exclude_unknown and surrogate:
        out = out.filter(F.col(surrogate) != F.lit(-1))
    return out


def add_unknown_member(dim: DataFrame, spark: SparkSession, values: dict) -> DataFrame:
    """Append one typed row (``values`` by column; missing columns are null)."""
    row = spark.range(1).select(*[
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields
    ])
    return dim.unionByName(row)


def merge_snapshot(dim: DataFrame, snapshot_rows: DataFrame, *, key: str, snapshot: str,
                   attrs: Sequence[str], key_out: str, attrs_out: Sequence[str],
                   surrogate: str, as_of) -> DataFrame:
    """Apply one new snapshot (date ``as_of``) to an existing SCD2 dimension.

    Same rules as ``scd2``: conflicting keys in the snapshot change nothing; a
    changed key has its open version closed the day before and a new version
    opened; a new key opens a version; absent keys stay.  Versions that start
    on or after ``as_of`` are treated as already applied, so merging the same
    snapshot twice changes nothing.  Returns the whole dimension.
    """
    d = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of.cast("date")
    snap = snapshot_rows.filter(F.col(snapshot).cast("date") == d)
    states = (unambiguous_snapshots(snap, key, snapshot, attrs)
              .select(F.col(key).alias("_k"), F.col("s")))
    open_rows = dim.filter(F.col("is_current") & F.col(key_out).isNotNull())
    cur = open_rows.select(
        F.col(key_out).alias("_k"),
        F.struct(*[F.col(o).alias(a) for a, o in zip(attrs, attrs_out)]).alias("_cur"),
        F.col("valid_from").alias("_cur_from"),
        F.col(surrogate).alias("_cur_key"),
    )
    cmp = states.join(cur, "_k", "left")
    applied = F.col("_cur_from").isNotNull() & (F.col("_cur_from") >= d)
    changed = cmp.filter(~applied & (F.col("_cur_key").isNull()
                                     | ~F.col("_cur").eqNullSafe(F.col("s"))))
    opened = changed.select(
        surrogate_key(F.col("_k"), d, kinds=("string", "date")).alias(surrogate),
        F.col("_k").alias(key_out),
        *[F.col(f"s.{a}").alias(o) for a, o in zip(attrs, attrs_out)],
        d.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    closed = (changed.filter(F.col("_cur_key").isNotNull())
              .select(F.col("_cur_key").alias(surrogate), F.lit(True).alias("_close")))
    kept = dim.join(closed, surrogate, "left").select(
        F.col(surrogate), F.col(key_out), *_cols(attrs_out), F.col("valid_from"),
        F.when(F.col("_close"), F.date_sub(d, 1)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return kept.unionByName(opened)


def version_deltas(dim: DataFrame, key: str, measure: str, order: str = "valid_from") -> DataFrame:
    """Each version with the measure of the version just before it
    (``previous_<measure>``) and ``prev_<order>``; first versions have nulls."""
    w = Window.partitionBy(key).orderBy(order)
    return (dim.withColumn(f"previous_{measure}", F.lag(measure).over(w))
            .withColumn(f"prev_{order}", F.lag(order).over(w)))


# Step-by-step building blocks.  ``scd2`` fuses them into one window pass;
# these are the same rules as separate operators for custom histories.

def flag_changes(df: DataFrame, keys: Sequence[str], order: str, attrs: Sequence[str],
                 out: str = "is_change") -> DataFrame:
    """True on a key's first row and where the tracked state differs,
    null-safely, from the row before (one row per key and ``order``)."""
    w = Window.partitionBy(*keys).orderBy(order)
    state = F.struct(*_cols(attrs))
    prev = F.lag(state).over(w)
    return df.withColumn(out, prev.isNull() | ~prev.eqNullSafe(state))


def number_versions(df: DataFrame, keys: Sequence[str], order: str, flag: str = "is_change",
                    out: str = "version") -> DataFrame:
    """Running count of changes per key: A, B, A gives versions 1, 2, 3."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(F.col(flag).cast("int")).over(w))


def collapse_versions(df: DataFrame, keys: Sequence[str], version: str, order: str,
                      attrs: Sequence[str]) -> DataFrame:
    """One row per (key, version) with the state of its first row and
    ``valid_from`` = its first ``order`` value."""
    first = F.min_by(F.struct(*_cols(attrs)), F.col(order)).alias("_s")
    return (df.groupBy(*keys, version).agg(first, F.min(order).alias("valid_from"))
            .select(*keys, version, *[F.col(f"_s.{a}").alias(a) for a in attrs], "valid_from"))


def close_validity(df: DataFrame, keys: Sequence[str], start: str = "valid_from") -> DataFrame:
    """``valid_to`` = the day before the next version starts (null for the
    last), and ``is_current`` when open."""
    w = Window.partitionBy(*keys).orderBy(start)
    return (df.withColumn("valid_to", F.date_sub(F.lead(start).over(w), 1))
            .withColumn("is_current", F.col("valid_to").isNull()))
