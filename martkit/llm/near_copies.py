"""Near duplicates by consistent weighted sampling of TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import components
from martkit.llm.hashing import mixed, ngrams, word_hashes
from martkit.llm.stored import drop_stored, stored

COUNTER_BITS = 20  # document frequencies are counted in about a million hashed counters
COMMON = 0.1  # shingles in up to this share of the documents weigh the same, 1
VARIATES = 1 << 16


def _shingles(text: str | None, words: int) -> np.ndarray:
    """The text's shingles as sorted 32-bit hashes, repeated as in the text."""
    hashes = ngrams(word_hashes((text or "").lower()), words)
    return np.sort((hashes >> np.uint64(32)).astype(np.uint32))


def _frequency(rows: DataFrame, shingles: Callable[..., np.ndarray]) -> np.ndarray:
    """The share of ``rows`` (one column) that has shingles of each counter."""
    def count(batches):
        n, total = 0, np.zeros(1 << COUNTER_BITS, np.int64)
        for pdf in batches:
            for x in pdf.iloc[:, 0]:
                n += 1
                np.add.at(total, np.unique(shingles(x)) >> np.uint32(32 - COUNTER_BITS), 1)
        # Counters travel in chunks, so that sums are shared out among tasks.
        for i, chunk in enumerate(np.split(total.astype(np.uint32), 64)):
            yield pd.DataFrame({"chunk": [i], "n": [n], "counts": [chunk.tobytes()]})

    def add(pdf):
        sums = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in pdf["counts"])
        return pd.DataFrame({"chunk": [pdf.chunk[0]], "n": [pdf.n.sum()], "counts": [sums.astype(np.int64).tobytes()]})

    kind = "chunk int, n long, counts binary"
    sums = rows.mapInPandas(count, kind).groupBy("chunk").applyInPandas(add, kind).toPandas().sort_values("chunk")
    if sums.empty:
        return np.zeros(1 << COUNTER_BITS)
    return np.concatenate([np.frombuffer(c, np.int64) for c in sums["counts"]]) / max(1, sums.n.iloc[0])


def _idf(texts: DataFrame, words: int) -> np.ndarray:
    """The weight of each counter's shingles, from all documents.

    The smoothed inverse document frequency, levelled off at ``COMMON``.  Shingles
    that share a counter add up, but an average counter holds well under a
    thousandth of the documents, so only truly common shingles weigh less."""
    level = -np.log(np.clip(_frequency(texts, lambda t: _shingles(t, words)), COMMON, 1))
    return ((1 + level) / (1 - np.log(COMMON))).astype(np.float32)


def _weighted(shingles: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, times = np.unique(shingles, return_counts=True)
    return found, times * idf[found >> np.uint32(32 - COUNTER_BITS)]


class Sampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets agree on a sample with the probability of their weighted
    Jaccard similarity.  A shingle's random variates come from tables, by
    another hash for each sample; ties go to the smaller shingle in every set."""

    def __init__(self, samples: int):
        draw = np.random.default_rng(20100513)
        self.r, self.c = draw.gamma(2, 1, (2, VARIATES))
        self.beta = draw.random(VARIATES)
        self.unit = (self.c * np.exp(self.r * (self.beta - 1))).astype(np.float32)  # for weight 1
        self.by = draw.integers(1 << 62, size=(samples, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        spread = mixed(shingles.astype(np.uint64) + np.uint64(1))
        odd = np.flatnonzero(weights != 1)
        out = np.empty(len(self.by), np.uint64)
        step = max(1, 100_000 // len(spread))
        for i in range(0, len(self.by), step):
            at = (spread * self.by[i:i + step] >> np.uint64(48)).astype(np.int32)
            rank = self.unit[at]
            level = np.zeros(rank.shape, np.int32) if len(odd) else None
            if len(odd):
                r, beta = self.r[at[:, odd]], self.beta[at[:, odd]]
                t = np.floor(np.log(weights[odd]) / r + beta)
                rank[:, odd] = self.c[at[:, odd]] * np.exp(-r * (t - beta) - r)
                level[:, odd] = t
            best = rank.argmin(axis=1)
            out[i:i + step] = spread[best]
            if len(odd):
                out[i:i + step] += level[np.arange(len(best)), best].astype(np.int64).astype(np.uint64) * self.by[0]
        return out


def _similarity(a: bytes, b: bytes, idf: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    (x, wx), (y, wy) = _weighted(a, idf), _weighted(b, idf)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(wx[i], wy[j]).sum()
    return float(shared / (wx.sum() + wy.sum() - shared))


def _hubs(rows: DataFrame, *keys: str) -> DataFrame:
    """Two members of each bucket of more than one, and its size."""
    return rows.groupBy(*keys).agg(F.min("by")["key"].alias("low"), F.max("by")["key"].alias("high"),
                                   F.count("*").alias("size")).where("size > 1")


def _buckets(texts: DataFrame) -> DataFrame:
    """The buckets in which texts that agree on a band meet, from (key, bands)."""
    n = F.size("bands")
    after = lambda i: F.element_at("bands", (F.pmod(F.col("band") + i, n) + 1).cast("int"))
    rows = (texts.select("key", "bands", F.posexplode("bands").alias("band", "b0"))
            .select("key", F.struct(F.xxhash64("key", "band"), "key").alias("by"),
                    F.xxhash64("band", "b0").alias("b0"), after(1).alias("b1"), after(2).alias("b2")))
    return rows.join(_hubs(rows, "b0"), "b0")


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """The first pairs of texts to compare.

    Each text is paired with two hubs of its bucket, the members with the least
    and the greatest hash, which differ from band to band.  Members that also
    agree on the next bands, and so are more alike, get hubs of their own.
    That is every pair of a bucket of up to three, and links most of the similar
    texts of a larger one, in time that grows with the number of texts."""
    pairs = buckets.select("key", F.explode(F.array("low", "high")).alias("hub"))
    for keys in (["b0", "b1"], ["b0", "b1", "b2"]):
        closer = buckets.drop("low", "high", "size")
        pairs = pairs.unionByName(closer.join(_hubs(closer, *keys), keys)
                                  .select("key", F.explode(F.array("low", "high")).alias("hub")))
    return pairs.where("key <> hub").select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()


def _pairs_between(texts: DataFrame, idf: Broadcast, similarity: float) -> DataFrame:
    """All pairs of texts with different roots that can be similar, from
    (key, root, sketch).

    With the shingles of two texts in one order, the rarest first, the weight
    from the first shared one on must reach what similar texts of their weights
    share.  So only the rarest shingles of each text are matched: about a ninth
    of the lighter text and a fifth of the heavier.  A passage that many
    texts share is more frequent than the rest of them and comes last."""
    frequency = texts.sparkSession.sparkContext.broadcast(
        _frequency(texts.select("sketch"), lambda s: np.frombuffer(s, np.uint32)).astype(np.float32))
    share = similarity / (1 + similarity) * (1 - 1e-6)  # of both weights; a little less, for rounding

    @F.pandas_udf("total double, shingles array<int>, rest array<double>")
    def rarest(sketches: pd.Series) -> pd.DataFrame:
        out = []
        for s in sketches:
            found, weights = _weighted(np.frombuffer(s, np.uint32), idf.value)
            order = np.lexsort((found, frequency.value[found >> np.uint32(32 - COUNTER_BITS)]))
            rest = np.cumsum(weights[order][::-1].astype(float))[::-1]
            n = np.count_nonzero(rest >= similarity * (1 - 1e-6) * rest[0])
            out.append((rest[0], found[order[:n]].view(np.int32), rest[:n]))
        return pd.DataFrame(out, columns=["total", "shingles", "rest"])

    rare = stored(texts.select("key", "root", rarest("sketch").alias("r")).select("key", "root", "r.*"), "rarest")
    rows = (rare.select("key", "root", "total", F.explode(F.arrays_zip("shingles", "rest")).alias("s"))
            .select("key", "root", "total", F.col("s.shingles").alias("shingle"), "s.rest"))
    # Most texts of a large group have one root.  Setting the most frequent root of a
    # shingle apart spares comparing them with each other.
    main = (rows.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle")
            .agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("roots")).where("roots > 1"))
    rows = rows.join(main, "shingle").withColumn("others", F.col("root") != F.col("main")).drop("main", "roots")
    light = rows.where(F.col("rest") >= 2 * share * F.col("total"))
    heavy = rows.select(*[F.col(c).alias(f"{c}_2") for c in rows.columns])
    least = share * (F.col("total") + F.col("total_2"))
    fits = ((F.col("shingle") == F.col("shingle_2")) & (F.col("root") != F.col("root_2"))
            & (F.col("total") <= F.col("total_2")) & (F.least("rest", "rest_2") >= least))
    match = lambda x, y: x.join(y, fits).select(
        F.least("key", "key_2").alias("a"), F.greatest("key", "key_2").alias("b"))
    return match(light.where("others"), heavy).unionByName(match(light.where("not others"), heavy.where("others_2"))).distinct()


def near_copies(df: DataFrame, row_id: str, text: Column, similarity: float = 0.8, words: int = 5,
                bands: int = 16, band_rows: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Group texts whose TF-IDF weighted shingles have at least this Jaccard similarity.

    Returns the columns ``keep`` (default: all) with class_id, the smallest
    ``row_id`` of the group; links, the number of other texts found to be
    similar; and kept, true for one row of each group.

    Texts with the same words in the same order count as one text from the
    start.  Others meet if they agree on all samples of a band; with the
    defaults a pair at 0.8 does with probability 0.9998.  Pairs that meet are
    compared exactly, unless other links already connect them.  Groups are the
    connected components of the links.

    Case, punctuation and white space do not matter.  Texts shorter than
    ``words`` are one shingle; null and wordless texts equal only their like.
    Repeated rows fall in one group.  An empty table gives an empty result."""
    spark = df.sparkSession
    idf = spark.sparkContext.broadcast(_idf(df.select(text.alias("text")), words))

    @F.pandas_udf("key binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        sampler, out = Sampler(bands * band_rows), []
        for t in texts:
            found, weights = _weighted(_shingles(t, words), idf.value)
            if not len(found):
                out.append((xxhash.xxh3_128_digest(b"\0" + (t or "").encode("utf-8", "replace")), None))
                continue
            samples = sampler.sample(found, weights).reshape(bands, band_rows)
            out.append((xxhash.xxh3_128_digest(word_hashes(t.lower()).tobytes()), ngrams_of(samples).view(np.int64)))
        return pd.DataFrame(out, columns=["key", "bands"])

    def ngrams_of(samples: np.ndarray) -> np.ndarray:
        band = samples[:, 0]
        for i in range(1, samples.shape[1]):
            band = mixed(band + samples[:, i])
        return band

    own = [c for c in (keep or df.columns) if c not in ("class_id", "links", "kept")]
    # Texts are stored once, as part of their row.
    signed = stored(df.select(F.struct(*df.columns).alias("row"), F.col(row_id).alias("id"), sign(text).alias("found"))
                    .select("row", "id", "found.*", F.monotonically_increasing_id().alias("n")), "signed")
    texts = signed.where("bands is not null").groupBy("key").agg(F.first("bands").alias("bands"))
    buckets = stored(_buckets(texts), "buckets")
    pairs = stored(_hub_pairs(buckets), "pairs")

    @F.pandas_udf("binary")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series([_shingles(t, words).tobytes() for t in texts])

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_similarity(x, y, idf.value) for x, y in zip(a, b, strict=True)], dtype=float)

    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    example = signed.groupBy("key").agg(F.min("n").alias("n"))
    sketches = stored(signed.select("n", "key", "row").join(example.join(needed, "key"), ["key", "n"])
                      .select(F.struct("key").alias("_of"), "row.*")
                      .select("_of.key", sketch(text).alias("sketch")), "sketches")
    side = lambda c: sketches.select(F.col("key").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    similar = lambda pairs: (pairs.join(side("a"), "a").join(side("b"), "b")
                             .select("a", "b", compare("sketch_a", "sketch_b").alias("similarity"))
                             .where(F.col("similarity") >= similarity))
    linked = stored(similar(pairs), "similar")
    # Hubs leave out pairs of the larger buckets; those not connected yet are found by their shingles.
    crowded = (sketches.join(buckets.where("size > 3").select("key").distinct(), "key")
               .join(components(linked).withColumnRenamed("node", "key"), "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    further = stored(_pairs_between(crowded, idf, similarity), "pairs")
    links = stored(linked.unionByName(similar(further)).dropDuplicates(["a", "b"]), "similar")
    for done in (buckets, pairs, sketches, linked, further):
        drop_stored(spark, done)
    degree = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("links"))
    rows = (signed.select("id", "n", "key").join(components(links).withColumnRenamed("node", "key"), "key", "left")
            .join(degree, "key", "left").withColumn("root", F.coalesce("root", "key")))
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "n")).alias("first"))
    found = rows.join(first, "root").select(
        "n", F.col("first.id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        (F.col("first.n") == F.col("n")).alias("kept"))
    # Whole rows move once, when all is decided.
    return signed.select("row", "n").join(found, "n").select(*[F.col("row")[c].alias(c) for c in own],
                                                             "class_id", "links", "kept")
