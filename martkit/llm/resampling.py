"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.hashing import ngrams, word_hashes
from martkit.llm.stored import stored

SMOOTHING = (1, 3, 10, 30, 100, 300, 1000)  # counts added to each bucket; rare ones then say little


def _features(text: str | None, buckets: int) -> np.ndarray:
    """Hashed words, punctuation runs and pairs of them."""
    words = word_hashes(text or "", punctuation=True)
    pairs = ngrams(words, 2) if len(words) > 1 else words[:0]
    return (np.concatenate([words, pairs]) % np.uint64(buckets)).astype(np.int64)


def _counts(texts: DataFrame, buckets: int) -> dict[tuple[str, int], np.ndarray]:
    """How often each bucket occurs in each group and part of ``texts`` (group, part, text)."""
    def count(batches):
        totals = defaultdict(lambda: np.zeros(buckets, np.int64))
        for pdf in batches:
            for g, p, t in zip(pdf.group, pdf.part, pdf.text, strict=True):
                totals[g, p] += np.bincount(_features(t, buckets), minlength=buckets)
        for (g, p), total in totals.items():
            some = np.flatnonzero(total)
            yield pd.DataFrame({"group": g, "part": p, "bucket": some, "n": total[some]})
    sums = (texts.mapInPandas(count, "group string, part int, bucket long, n long")
            .groupBy("group", "part", "bucket").agg(F.sum("n").alias("n")).toPandas())
    out = {}
    for key, some in sums.groupby(["group", "part"]):
        out[key] = np.zeros(buckets)
        out[key][some.bucket] = some.n
    return out


def _ratios(counts: dict[tuple[str, int], np.ndarray], buckets: int) -> dict[str, np.ndarray]:
    """For each group, the log ratio of each bucket in good text to all text.

    The good texts of part 1 are held against what as many words of all text of
    their groups would have, so a group's share of the labels doesn't matter.
    Few labels give chance differences, which add up in long texts.  So the ratios
    are smoothed as strongly as suits the good texts of part 2 best; in a group
    without any, all text is equal."""
    of = lambda g, part: counts.get((g, part), np.zeros(buckets))
    whole = {g: of(g, 0) + of(g, 1) + of(g, 2) + 1 for g, _ in counts}
    whole = {g: w / w.sum() for g, w in whole.items()}
    good = sum(of(g, 1) for g in whole)
    usual = sum(of(g, 1).sum() * w for g, w in whole.items())
    out = {g: np.zeros(buckets) for g in whole}
    if not np.any(good):
        return out
    for g, w in whole.items():
        best = 0
        for strength in SMOOTHING:
            ratio = np.log((good + strength) / (usual + strength))
            ratio -= np.log(w @ np.exp(ratio))
            if (gain := of(g, 2) @ ratio) > best:
                best, out[g] = gain, ratio
    return out


def importance(df: DataFrame, text: Column, group: Column, part: Column, buckets: int = 10_000) -> DataFrame:
    """Add log_weight: how much likelier good text's model makes a text than
    the model of all text of its group does.

    ``part`` is 1 for good texts to learn from, 2 for good texts to choose the
    smoothing by, and 0 for all others.  The models are bags of hashed n-grams
    counted over every row."""
    counts = _counts(df.select(group.alias("group"), part.alias("part"), text.alias("text")), buckets)
    ratios = df.sparkSession.sparkContext.broadcast(_ratios(counts, buckets))

    @F.pandas_udf("double")
    def weigh(groups: pd.Series, texts: pd.Series) -> pd.Series:
        found = ((g, _features(t, buckets)) for g, t in zip(groups, texts, strict=True))
        return pd.Series([float(ratios.value[g][f].sum()) if len(f) else None for g, f in found], dtype=float)

    return df.withColumn("log_weight", weigh(group, text))


def gumbel_top(df: DataFrame, log_weight: str, row: Column, k: int) -> DataFrame:
    """Draw ``k`` rows without replacement, by weight: those with the highest
    log weight plus Gumbel noise, which is added as ``drawn_by``.

    The noise comes from a hash of ``row``, so reruns agree.  The lowest value
    drawn is found by counting rows in ever narrower ranges, never by sorting
    them in one place.  Rows with a null weight are never drawn."""
    uniform = F.xxhash64(row, F.lit("gumbel")).cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)
    noisy = df.where(F.col(log_weight).isNotNull()).withColumn(
        "drawn_by", F.col(log_weight) - F.log(-F.log(F.greatest(F.least(uniform, F.lit(1 - 1e-16)), F.lit(1e-300)))))
    low, high, total = noisy.agg(F.min("drawn_by"), F.max("drawn_by"), F.count("*")).first()
    if total <= k:
        return noisy
    above, bins = 0, 4096
    while True:
        width = (high - low) / bins
        place = F.least(F.floor((F.col("drawn_by") - F.lit(low)) / F.lit(width or 1.0)), F.lit(bins - 1))
        counts = dict(noisy.where(F.col("drawn_by").between(low, high)).groupBy(place.cast("int")).count().collect())
        at = bins - 1
        while above + counts.get(at, 0) < k and at > 0:
            above += counts.get(at, 0)
            at -= 1
        low, high = low + at * width, low + (at + 1) * width
        # Stop at a range of rows that are drawn together: all of it is needed, or its ends meet.
        if above + counts.get(at, 0) == k or not low < low + (high - low) / bins < high:
            return noisy.where(F.col("drawn_by") >= low)


def select_quality(df: DataFrame, text: Column, row_id: str, labels: DataFrame, group: Column | None = None,
                   keep: list[str] | None = None, max_labelled: int = 50_000) -> DataFrame:
    """Keep the rows of ``df`` that read like good text.

    Returns the columns ``keep`` (default: all) with log_weight and drawn_by.
    ``labels`` has ``row_id`` and good (boolean) for some rows.  The model of good
    text learns from half of the good ones, about ``max_labelled`` at most, drawn
    by hash; the other model from every row.  How many rows to draw follows
    from the other half, which the model has not seen: as many as are likelier
    good text than the weakest of those, leaving out up to a twentieth if that
    turns away more of the rows labelled as not good.

    ``group`` tells apart texts that differ for other reasons than quality, such
    as languages (up to some hundreds).  Each text is then compared with its own
    group, and no group loses more of its good rows than all together.  Groups
    without a good row to measure by stay whole.

    Text that is null or has no word is rejected.  Null labels and labels of
    unknown rows are ignored; without a good one nothing can be told apart and
    all rows with words stay.  Columns with the added names are replaced."""
    own = [c for c in (keep or df.columns) if c not in ("log_weight", "drawn_by")]
    good = labels.where("good").select(F.col(row_id).alias("_good")).distinct()
    share = min(0.5, max_labelled / max(1, good.count()))
    place = F.xxhash64("_good").cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)
    unseen = good.where(place > share)
    used = good.where(place <= 2 * share).withColumn("_part", F.when(place <= share, 1).otherwise(2))
    rows = df.select(F.struct(*own).alias("own"), F.col(row_id).alias("row"), text.alias("text"),
                     F.coalesce((F.lit("") if group is None else group).cast("string"), F.lit("")).alias("group"))
    rows = rows.join(F.broadcast(used), F.col("row") == F.col("_good"), "left")  # bounded by max_labelled
    scored = stored(importance(rows, F.col("text"), F.col("group"), F.coalesce("_part", F.lit(0)))
                    .select("own", "row", "group", "log_weight"), "quality")
    weights = scored.select("row", "group", "log_weight")
    shares = [0.002, 0.005, 0.01, 0.02, 0.05]  # of the good rows, that a cut would lose
    weakest = F.percentile_approx("log_weight", shares, 5000).alias("cuts")
    held = weights.where("log_weight is not null").join(unseen, F.col("row") == F.col("_good"))
    overall = held.agg(weakest).first().cuts
    cuts = {r.group: [min(c) for c in zip(r.cuts, overall, strict=True)] for r in held.groupBy("group").agg(weakest).collect()}
    # How far a row is above its group's cut; rows of groups without one are above any noise.
    above = lambda i: F.when(F.col("log_weight").isNotNull(), F.coalesce(
        *[F.when(F.col("group") == g, F.col("log_weight") - F.lit(c[i])) for g, c in cuts.items()], F.lit(100.0)))
    bad = labels.where("not good").select(F.col(row_id).alias("_bad")).distinct()
    passed = weights.join(bad, F.col("row") == F.col("_bad")).agg(
        *[F.avg((above(i) >= 0).cast("int")).alias(f"p{i}") for i in range(len(shares))]).first()
    _, cut = min((share + (kept or 0), i) for i, (share, kept) in enumerate(zip(shares, passed, strict=True)))
    scored = scored.withColumn("above", above(cut))
    return gumbel_top(scored, "above", F.col("row"), scored.where("above >= 0").count()).select("own.*", "log_weight", "drawn_by")
