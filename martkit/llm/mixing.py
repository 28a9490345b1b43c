"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.running import n_ranges, running_total, shuffled_range
from martkit.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], max_repeats: int, share: float) -> DataFrame:
    """Words to take from each source; ``sizes`` has source and source_size.

    Sources in code point order, null last, weigh ``weights`` in turn.  Each
    gets its part of ``share`` of all words, but at most ``max_repeats`` times
    what it has; what that leaves over goes to the others by weight.  Filling
    sources in the order in which they run full gives the level of the rest
    at once: the highest level that any prefix of full sources leaves."""
    every = Window.partitionBy()  # one row per source
    ranked = sizes.withColumn("at", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("at") % len(weights) + 1).cast("int"))
    filled = (ranked.withColumn("weight", turn.cast("double"))
              .withColumn("full", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("budget", F.sum("source_size").over(every) * F.lit(share)))
    order = every.orderBy(F.col("full") / F.col("weight"), "at")
    earlier = F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(every)
    return (filled.withColumn("level", (F.col("budget") - earlier) / later)
            .withColumn("target", F.least(F.col("full"), F.col("weight") * level))
            .select(F.col("at").cast("int").alias("source_no"), "source", "source_size", "target", "budget"))


def mix(df: DataFrame, text: Column, source: Column, row: Column, weights: list[int],
        max_repeats: int = 3, share: float = 1.0, keep: list[str] | None = None) -> DataFrame:
    """Decide how often each document enters a mix of ``share`` of all words.

    Returns the columns ``keep`` (default: all) with size (words), source_size, target (of its source) and taken (words
    the mix takes; a document is taken whole, up to ``max_repeats`` times).

    The documents of a source queue up in hashed order, pass after pass.  Each
    has a virtual finish time: the words of its source up to its end, over the
    source's target.  The mix takes documents by that time until the budget is
    spent, so all sources reach their targets together.  Finish times are
    ranged first; only the range in which the budget runs out is sorted.  What
    a source then lacks, because its next document is too long, is filled up
    with others that fit.

    Repeated rows are documents of their own.

    Null text has no words and is never taken, a null source is a source of
    its own, and an empty table gives an empty result.  The order depends on
    ``row`` alone, so reruns agree.  Columns of ``df`` with these names are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    own = [c for c in keep or df.columns if c not in added]
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    docs = stored(df.select(F.struct(*own).alias("own"), source.alias("source"), words.alias("size"),
                            F.xxhash64(row, F.lit("mix")).alias("row"))
                  .withColumn("n", F.monotonically_increasing_id()), "mix-sizes")
    total = docs.count()
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_repeats, share)
    ranges = n_ranges(total)
    queued = (docs.withColumn("span", shuffled_range(F.col("row"), ranges))
              .join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
              .drop("named"))
    queued = stored(running_total(queued, "size", ["source_no"], "span", ["row", "size", "own"], "before"),
                    "mix-queue")
    ends = F.col("before") + F.col("size")
    times = F.array(*[(ends + F.col("source_size") * n) / F.col("target") for n in range(max_repeats)])
    # Sources finish at time 1 by construction, so equal ranges of time hold equal parts of the budget.
    spent = (queued.where("size > 0").select("size", "budget", F.explode(times).alias("time"))
             .withColumn("range", F.floor(F.least("time", F.lit(2.0)) * ranges).cast("long")))
    sums = spent.groupBy("range").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    upto = Window.partitionBy().orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    last = (sums.withColumn("upto", F.sum("words").over(upto)).where("upto > budget")
            .orderBy("range").select("range", F.col("upto") - F.col("words")).first())
    if last is None:
        cut = float("inf")
    else:
        inside = Window.partitionBy().orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
        cut = (spent.where(F.col("range") == last[0])
               .withColumn("upto", F.sum("size").over(inside) + F.lit(last[1]))
               .where("upto <= budget").agg(F.max("time")).first()[0])
        cut = last[0] / ranges if cut is None else cut
    # At time 1 every target is met.  What a source with few long documents
    # leaves of the budget is not for the others to take beyond theirs.
    cut = min(cut, 1.0)
    queued = queued.withColumn("times", F.when(F.col("size") > 0, F.size(F.filter(times, lambda t: t <= F.lit(cut)))).otherwise(0))
    more = _fill_up(queued, max_repeats)
    taken = F.col("size") * (F.col("times") + F.coalesce("extra", F.lit(0)))
    return (queued.join(more, "n", "left")
            .select("own.*", "size", "source_size", "target", taken.cast("long").alias("taken")))


def _fill_up(queued: DataFrame, max_repeats: int, near: float = 0.005) -> DataFrame:
    """n, extra: documents to take once more, for sources that are short of
    their target by more than ``near`` of it.

    Each round goes on through the queue with the documents that still fit, so
    what is missing soon falls below the shortest one.  That one is taken
    if it brings the source closer to its target."""
    left = (queued.groupBy("source_no").agg((F.max("target") - F.sum(F.col("size") * F.col("times"))).alias("gap"), F.max("target").alias("goal"))
            .where(F.col("gap") > near * F.col("goal")))
    free = queued.where((F.col("size") > 0) & (F.col("times") < max_repeats)).select("n", "row", "source_no", "span", "size")
    free = stored(free.join(left, "source_no").where(F.col("size") < 2 * F.col("gap")), "mix-free")
    found = []
    while True:
        fitting = free.where(F.col("size") <= F.col("gap"))
        if fitting.isEmpty():
            break
        chosen = stored(running_total(fitting, "size", ["source_no"], "span", ["row", "size", "n"], "ahead")
                        .where(F.col("ahead") + F.col("size") <= F.col("gap")).select("n", "source_no", "size"), "mix-more")
        found.append(chosen.select("n"))
        used = chosen.groupBy("source_no").agg(F.sum("size").alias("used"))
        free = stored(free.join(chosen.select("n"), "n", "left_anti").join(used, "source_no", "left")
                      .withColumn("gap", F.col("gap") - F.coalesce("used", F.lit(0))).drop("used")
                      .where((F.col("gap") > near * F.col("goal")) & (F.col("size") < 2 * F.col("gap"))), "mix-free")
    found.append(free.groupBy("source_no").agg(F.min(F.struct("size", "row", "n")).alias("best")).select("best.n"))
    more = found[0]
    for part in found[1:]:
        more = more.unionByName(part)
    return more.withColumn("extra", F.lit(1))
