"""Exact duplicates by distributed most-significant-digit radix partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.stored import stored


def normalised(text: Column) -> Column:
    """Null as empty, and each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(df: DataFrame, text: Column, row_id: Column,
                 first_bytes: int = 256, growth: int = 8, keep: list[str] | None = None) -> DataFrame:
    """Group rows whose ``text`` is equal.  Returns the columns ``keep``
    (default: all) with keep_id, group_size and kept.

    Each round splits every group by the next bytes of its texts.  A row alone
    in its group is done, and so are rows whose texts have ended together; the
    others go on with the rest of their text.  A round looks at ``growth``
    times the bytes of the one before, so a text of any length takes few rounds
    while most texts part in the first.  Texts are compared themselves, never
    by a digest.  Groups are counted before rows meet, so thousands of copies
    send one row per task, and the join back is a plain one whose hot keys
    Spark splits.

    The row with the smallest ``row_id`` stays (null last; among repeated rows
    just one).  ``text`` must not be null; see ``normalised``.  An empty table
    gives an empty result; columns with the added names are replaced.
    """
    own = [c for c in keep or df.columns if c not in ("keep_id", "group_size", "kept")]
    # Texts are stored once, as part of their row.
    rows = stored(df.select(F.struct(*df.columns).alias("own"), F.struct(
        row_id.isNull().alias("last"), row_id.alias("id"), F.monotonically_increasing_id().alias("n")).alias("row")),
        "copies-rows")
    left = (rows.select(F.struct("row").alias("_of"), "own.*")
            .select("_of.row", F.encode(text, "UTF-8").alias("rest"), F.lit(0).cast("long").alias("group")))
    done, step = [], first_bytes
    while True:
        cut = left.withColumn("digit", F.substring("rest", 1, step)).withColumn("ended", F.octet_length("rest") <= step)
        groups = (cut.groupBy("group", "digit", "ended")
                  .agg(F.min("row").alias("first"), F.count("*").alias("size")).where("size > 1"))
        # Rows that find no group here are alone: they get their own number at the end.
        met = stored(cut.join(groups, ["group", "digit", "ended"]).select(
            "row", F.when(~F.col("ended"), F.substring("rest", step + 1, 2 ** 31 - 1)).alias("rest"),
            F.col("first.n").alias("group"), "first", "size", "ended"), "copies-round")
        done.append(met.where("ended").select("row", "first", "size"))
        if met.where("not ended").isEmpty():
            break
        left = met.where("not ended").select("row", "rest", "group")
        step *= growth
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    found = found.select(F.col("row.n").alias("n"), "first", "size")
    return (rows.select("own", "row", F.col("row.n").alias("n")).join(found, "n", "left")
            .select(*[F.col("own")[c].alias(c) for c in own], F.coalesce("first.id", "row.id").alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("first.n") == F.col("n"), F.lit(True)).alias("kept")))
