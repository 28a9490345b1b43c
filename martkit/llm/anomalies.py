"""Quality rules: an isolation forest over the statistics of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.hashing import ngrams
from martkit.llm.stored import stored

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5  # words that repeat together

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct")
_BYTES = {name: np.frombuffer(of, np.uint8) for name, of in {
    "space": SPACE, "symbols": SYMBOLS, "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
    "marks": b"!\"'()+,-./:;=?@[\\]^_`{}~"}.items()}


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text: words are runs between ASCII white space."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    of = {name: int(seen[places].sum()) for name, places in _BYTES.items()}
    lines = [line for line in raw.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return (len(words), len(text) - of["space"], of["symbols"], len(lines) - len(set(lines)),
            _repeated(hashes), len(lines), of["upper"], of["digits"], of["marks"], len(set(words)))


def _repeated(words: np.ndarray) -> int:
    """Words inside a window of ``WINDOW`` words that the text holds again."""
    if len(words) <= WINDOW:
        return 0
    windows = ngrams(words, WINDOW)
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    starts = np.union1d(order[same], order[same + 1])
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + WINDOW, 1)
    return int((np.cumsum(edges) > 0).sum())


def rates(counts: pd.DataFrame) -> np.ndarray:
    """Statistics of how a text is made, whatever its length: one column each."""
    c = {name: counts[name].to_numpy(float) for name in COUNTS}
    words, chars, lines = (c[n] + 1 for n in ("n_words", "word_chars", "n_lines"))
    return np.stack([c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
                     c["n_upper"] / chars, c["n_digits"] / chars, c["n_marks"] / words, c["n_distinct"] / words], axis=1)


def levels(counts: pd.DataFrame) -> np.ndarray:
    """The ``rates`` as whole numbers on a scale that gets coarser upwards, so
    that however long a word is, there are only some ten thousand of them."""
    return np.floor(1000 * np.log2(1 + rates(counts))).astype(np.int64)


def _usual_depth(rows: int) -> float:
    """Mean depth at which a search tree of so many rows ends."""
    return 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else max(rows - 1.0, 0.0)


@dataclass
class Forest:
    """Trees in arrays of (tree, node): node i splits into 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray | None = None  # path length of a row that ends here
    rows: int = 0  # that the trees have counted

    def ends(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Per tree the node in which each row ends."""
        every = np.arange(len(x))
        for feature, split in zip(self.feature, self.split, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[every, feature[node]] >= split[node])
            yield node

    def count(self, ended: np.ndarray) -> Forest:
        """Depths from the number of rows that ended in each (tree, node)."""
        inner = self.feature.shape[1]
        rows, depth = ended.copy(), np.zeros(ended.shape)
        for node in reversed(range(inner)):
            rows[:, node] = rows[:, 2 * node + 1] + rows[:, 2 * node + 2]
        for tree, node in np.ndindex(ended.shape):
            above = (node - 1) // 2
            # A row is isolated where at most one row is left; the splits below don't count.
            depth[tree, node] = (depth[tree, above] if node and rows[tree, above] <= 1
                                 else int(math.log2(node + 1)) + _usual_depth(int(rows[tree, node])))
        return Forest(self.feature, self.split, depth, int(rows[0, 0]))

    def score(self, x: np.ndarray) -> np.ndarray:
        """How anomalous each row is, 0 to 1 in steps of 0.00001: rows that few splits isolate come near 1."""
        total = sum((depth[node] for depth, node in zip(self.depth, self.ends(x), strict=True)), np.zeros(len(x)))
        return np.round(2 ** (-total / len(self.depth) / max(_usual_depth(self.rows), 1.0)), 5)


def plant_forest(statistics: int, trees: int = 200, height: int = 8, seed: int = 1) -> Forest:
    """Random splits of a space with values from 0 to 1.

    A split falls anywhere in the space that a node covers, whatever rows lie in
    it.  So all rows can be counted at once, in any number of tasks, and space where
    none lies is cut off early: rows that turn up there later have short paths."""
    rng = np.random.default_rng(seed)
    inner = 2 ** height - 1
    feature, split = rng.integers(statistics, size=(trees, inner)), np.zeros((trees, inner))
    for tree in range(trees):
        space = {0: (np.zeros(statistics), np.ones(statistics))}
        for node in range(inner):
            low, high = space.pop(node)
            f = feature[tree, node]
            split[tree, node] = at = rng.uniform(low[f], high[f])
            below, above = high.copy(), low.copy()
            below[f] = above[f] = at
            space[2 * node + 1], space[2 * node + 2] = (low, below), (above, high)
    return Forest(feature, split)


def best_cut(scores: pd.DataFrame, good_weight: float) -> float:
    """The score above which rows are dropped: where the share of good rows
    lost, ``good_weight`` times, and the share of bad rows kept are least.  It lies midway
    to the next labelled row.  ``scores`` has the number of good and bad rows per score."""
    scores = scores.sort_values("score")
    at = scores["score"].to_numpy()
    lost = 1 - scores["good"].cumsum().to_numpy() / max(1, scores["good"].sum())
    kept = scores["bad"].cumsum().to_numpy() / scores["bad"].sum()
    best = len(at) - 1 - int(np.argmin((good_weight * lost + kept)[::-1]))
    return float(at[best] + at[best + 1]) / 2 if best + 1 < len(at) else math.inf


def judge_texts(df: DataFrame, text: Column, row_id: str, labels: DataFrame, min_words: int = 10, max_repeated: int = 20,
                good_weight: float = 10.0, keep: list[str] | None = None) -> DataFrame:
    """Tell ordinary texts from odd ones by simple statistics.

    Returns the columns ``keep`` (default: all) with ``COUNTS``, base_failed,
    anomaly and kept.  Two fixed rules come first: a text fails with fewer than
    ``min_words`` words, or if more than ``max_repeated`` per cent of them stand in
    windows of five words that it holds more than once.  Of the others, an
    isolation forest tells how odd their statistics are together.  Each
    statistic counts by its rank among all rows.  The trees count half of the
    rows that ``labels`` (``row_id``, good) call good.  The other half and the
    bad ones calibrate the threshold; a good row lost weighs as much as
    ``good_weight`` bad ones kept.  Every labelled row takes part.

    Null text has no words and fails.  Repeated rows are judged alike, equal
    scores too.  Labels that are null or of unknown rows don't count; without good or bad
    ones only the fixed rules drop rows.  An empty table gives an empty result.
    Columns with the added names are replaced."""
    own = [c for c in keep or df.columns if c not in (*COUNTS, "base_failed", "anomaly", "kept")]

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype=np.int64)

    rows = stored(df.select(F.struct(*own).alias("own"), F.col(row_id).alias("row"), counts(text).alias("counts"))
                  .select("own", "row", "counts.*")
                  .withColumn("base_failed", (F.col("n_words") < min_words) | (
                      100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))), "rules")
    passed = rows.where("not base_failed")
    known = _labelled(passed, labels, row_id)
    n = {(r.good, r.learn): r["count"] for r in known.groupBy("good", "learn").count().collect()}
    learnt, held = n.get((True, True), 0), n.get((True, False), 0)
    if learnt + held < 2 or not n.keys() & {(False, True), (False, False)}:
        return rows.select("own.*", *COUNTS, "base_failed", F.lit(None).cast("double").alias("anomaly"),
                           (~F.col("base_failed")).alias("kept"))
    ranks = _ranks(passed)
    # Of very few good rows, all may be on one side; then they serve for both.
    both = not (learnt and held)
    forest = _counted(plant_forest(len(ranks)), ranks, known.where("good" if both else "good and learn"))
    cut = best_cut(_scores(forest, ranks, known if both else known.where("not (good and learn)")), good_weight)
    model = df.sparkSession.sparkContext.broadcast((ranks, forest))

    @F.pandas_udf("double")
    def anomaly(pdf: pd.DataFrame) -> pd.Series:
        ranks, forest = model.value
        return pd.Series(forest.score(_places(pdf, ranks)))

    return (rows.withColumn("anomaly", anomaly(F.struct(*COUNTS)))
            .select("own.*", *COUNTS, "base_failed", "anomaly", (~F.col("base_failed") & (F.col("anomaly") <= cut)).alias("kept")))


def _ranks(rows: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per statistic its levels, and the share of rows below each."""
    @F.pandas_udf("array<long>")
    def of(pdf: pd.DataFrame) -> pd.Series:
        return pd.Series(list(levels(pdf)))

    found = (rows.select(F.posexplode(of(F.struct(*COUNTS))).alias("statistic", "level"))
             .groupBy("statistic", "level").count().toPandas().sort_values(["statistic", "level"]))
    return [(g["level"].to_numpy(float), (g["count"].cumsum() - g["count"]).to_numpy() / g["count"].sum())
            for _, g in found.groupby("statistic")]


def _places(counts: pd.DataFrame, ranks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The rank of each statistic, 0 to 1."""
    return np.stack([np.interp(v, *ranks[i]) for i, v in enumerate(levels(counts).T)], axis=1)


def _labelled(rows: DataFrame, labels: DataFrame, row_id: str) -> DataFrame:
    """The counts of all labelled rows, half of them to learn from."""
    known = labels.where("good is not null").groupBy(F.col(row_id).alias("row")).agg(F.min("good").alias("good"))
    return stored(rows.join(known, "row").groupBy("row", "good").agg(F.min(F.struct(*COUNTS)).alias("counts"))
                  .select("good", (F.pmod(F.xxhash64("row", F.lit("rules")), F.lit(2)) == 0).alias("learn"), "counts.*"), "labelled")


def _counted(forest: Forest, ranks: list, rows: DataFrame) -> Forest:
    """The forest after all ``rows`` have gone through it; each task counts its own."""
    trees, nodes = forest.feature.shape[0], 2 * forest.feature.shape[1] + 1

    def count(batches):
        ended = np.zeros((trees, nodes), np.int64)
        for pdf in batches:
            for tree, node in enumerate(forest.ends(_places(pdf, ranks))):
                ended[tree] += np.bincount(node, minlength=nodes)
        at = np.flatnonzero(ended)
        yield pd.DataFrame({"at": at, "rows": ended.ravel()[at]})

    found = rows.select(*COUNTS).mapInPandas(count, "at long, rows long").groupBy("at").agg(F.sum("rows").alias("rows")).toPandas()
    ended = np.zeros(trees * nodes, np.int64)
    ended[found["at"]] = found["rows"]
    return forest.count(ended.reshape(trees, nodes))


def _scores(forest: Forest, ranks: list, rows: DataFrame) -> pd.DataFrame:
    """How many good and bad rows have each score."""
    @F.pandas_udf("double")
    def score(pdf: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(_places(pdf, ranks)))

    return (rows.groupBy(score(F.struct(*COUNTS)).alias("score"))
            .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas())
