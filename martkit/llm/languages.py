"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"
LONGEST = 5  # characters in the longest n-gram
REMEMBERED = 1_000_000  # unseen words a task remembers the scores of


def word_grams(word: str, n: int) -> list[str]:
    """The word's n-grams of ``n`` characters, with its ends marked."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class Model:
    """Per-language log frequencies of words and of character n-grams."""

    def __init__(self, languages: list[str], words: pd.DataFrame, grams: pd.DataFrame):
        self.languages = languages
        at = {lang: i for i, lang in enumerate(languages)}
        self.words = self._table(words, at)
        self.grams = [self._table(grams[grams.item.str.len() == n], at) for n in range(1, LONGEST + 1)]
        self.scored: _Scored | None = None

    def scores(self, words: list[str]) -> np.ndarray:
        """One row per word.  Scores are remembered as long as the model lives."""
        if self.scored is None or len(self.scored) > REMEMBERED:
            self.scored = _Scored(self)
        rows = np.fromiter(map(self.scored.__getitem__, words), np.int64, len(words))
        return self.scored.scores[rows]

    def _table(self, counts: pd.DataFrame, at: dict[str, int]) -> dict[str, np.ndarray]:
        items = counts.item.unique()
        table = np.full((len(items), len(at)), 0.5)
        table[pd.Index(items).get_indexer(counts.item), counts.lang.map(at).to_numpy(int)] += counts.n.to_numpy()
        return dict(zip(items, np.log(table / table.sum(axis=0)), strict=True))

    def score(self, word: str) -> np.ndarray:
        """Log frequency of a word per language.  An unseen word gets the mean
        over its longest n-grams that are known."""
        if (known := self.words.get(word)) is not None:
            return known
        for n in range(min(LONGEST, len(word) + 2), 0, -1):
            found = [g for x in word_grams(word, n) if (g := self.grams[n - 1].get(x)) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


class _Scored(dict):
    """Rows of a score matrix by word; scores each word once."""

    def __init__(self, model: Model):
        self.model, self.scores = model, np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.scores):
            self.scores = np.vstack([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.score(word)
        return row


def _counted(batches):
    seen: dict[str, Counter] = {}
    for pdf in batches:
        for text, lang in zip(pdf.text, pdf.lang, strict=True):
            seen.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
    for lang, words in seen.items():
        yield pd.DataFrame({"lang": lang, "item": list(words), "n": list(words.values())})


def _grams(batches):
    for pdf in batches:
        found: dict[str, Counter] = {}
        for lang, word, count in zip(pdf.lang, pdf.item, pdf.n, strict=True):
            grams = found.setdefault(lang, Counter())
            for n in range(1, min(LONGEST, len(word) + 2) + 1):
                for gram in word_grams(word, n):
                    grams[gram] += count
        for lang, grams in found.items():
            yield pd.DataFrame({"lang": lang, "item": list(grams), "n": list(grams.values())})


def train(labelled: DataFrame, text: Column, lang: Column, row: Column,
          max_rows: int = 20_000, max_items: int = 100_000) -> Model | None:
    """Learn from at most about ``max_rows`` labelled rows, evenly drawn by the
    hash of ``row``, and keep the ``max_items`` most frequent words and n-grams.
    Rows without text or language are ignored; None if no row is left."""
    rows = labelled.select(text.alias("text"), lang.alias("lang"), F.xxhash64(row, F.lit("train")).alias("at")
                           ).where("text is not null and lang is not null")
    share = max_rows / max(rows.count(), max_rows)
    rows = rows.where(F.col("at").cast("double") < (share * 2 - 1) * 2.0 ** 63) if share < 1 else rows
    kind = "lang string, item string, n long"
    total = lambda df: df.groupBy("lang", "item").agg(F.sum("n").alias("n"))
    words = total(rows.select("text", "lang").mapInPandas(_counted, kind)).persist()
    most = lambda df: df.orderBy(F.desc("n"), "item", "lang").limit(max_items).toPandas()
    known = most(words.where("n > 2"))
    grams = most(total(words.mapInPandas(_grams, kind)).where("n > 2"))
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    words.unpersist()
    return Model(languages, known, grams) if languages else None


def identify(df: DataFrame, text: Column, model: Model | None) -> DataFrame:
    """Add lang_pred and score (0 to 1) from all words of each text.

    The score is the winner's share of the likelihood.  Text that is null or
    has no letter is ``und`` with score 0, and so is all text without a model.
    Columns of ``df`` with the added names are replaced; an empty table gives
    an empty result."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for t in texts:
                words = WORD.findall(t.lower()) if t and shared.value else ()
                if not words:
                    found.append((UNKNOWN, 0.0))
                    continue
                likely = shared.value.scores(words).sum(axis=0)
                best = int(likely.argmax())
                found.append((shared.value.languages[best], float(1 / np.exp(likely - likely[best]).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    own = [c for c in df.columns if c not in ("lang_pred", "score")]
    return df.select(F.struct(*own).alias("own"), predict(text).alias("found")).select("own.*", "found.*")
