"""Spelling variants among the words of a corpus, by partition and enumeration.

A word's letters are a binary vector: its dimensions are the first, second, ...
occurrence of each letter.  Replacing a letter changes two dimensions, inserting
or deleting one changes a single one.  So if the dimensions are dealt over n parts, at
least n - 2 (or n - 1) parts stay equal, and equal parts can be found by
equi-joins on every choice of them.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.stored import stored

# A to Z in lower case, and U+00C0 to U+00FF in either.
RUN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
REMEMBERED = 300_000  # distinct words whose counts a task holds before it passes them on


def word_counts(df: DataFrame, text: Column) -> DataFrame:
    """word, n: how often each run of Latin letters occurs, A to Z in lower case.

    Each task adds up its own words first, so a frequent word is a few rows."""
    def count(batches):
        seen: Counter = Counter()
        for pdf in batches:
            for raw in pdf.text:
                seen.update(RUN.findall(raw.lower()))
                if len(seen) > REMEMBERED:
                    yield _table(seen)
                    seen = Counter()
        yield _table(seen)

    texts = df.select(F.encode(text, "UTF-8").alias("text")).where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _table(seen: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": pd.Series([w.decode() for w in seen], dtype=object), "n": pd.Series([*seen.values()], dtype="int64")})


def signatures(word: str, parts: int = 4) -> set[str]:
    """Keys of which two words share at least one if a single edit turns one
    into the other.

    Each key holds the letters of the parts that stay equal.  As one edit
    touches one place, the first or the last half also stays as it is and
    is added to the key, which leaves few other words with the same.  Words of
    different length are keyed by the length of the shorter one."""
    dealt = [""] * parts
    for c in sorted(word):
        dealt[ord(c) % parts] += c
    found = set()
    for short, changed in ((len(word), 2), (len(word), 1), (len(word) - 1, 1)):
        half = short // 2
        for gone in combinations(range(parts), changed):
            letters = "|".join("" if i in gone else p for i, p in enumerate(dealt))
            key = f"{short} {changed} {gone} {letters} "
            found |= {key + "<" + word[:half], key + ">" + word[len(word) - (short - half):]}
    return found


def near_words(words: DataFrame) -> DataFrame:
    """a, a_n, b, b_n: all pairs of ``words`` (word, n; each word once) that differ by one
    inserted, deleted or replaced character, each pair once."""
    def keys(batches):
        for pdf in batches:
            for at in range(0, len(pdf), 2000):
                part = pdf.iloc[at:at + 2000]
                found = [[xxhash.xxh64_intdigest(s) - 2 ** 63 for s in signatures(w)] for w in part.word]
                yield part.assign(key=found).explode("key").astype({"key": "int64"})

    keyed = stored(words.select("word", "n").mapInPandas(keys, "word string, n long, key long"), "signatures")
    a, b = (keyed.select("key", F.col("word").alias(x), F.col("n").alias(f"{x}_n")) for x in "ab")
    # Different keys can have one hash; the comparison of the words themselves decides.
    return a.join(b, "key").where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).drop("key").distinct()


def group_spellings(counts: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Find the usual form of each word: of the words one edit away the most
    frequent one (at a tie, the first by code point), if it is ``factor`` times as
    frequent.

    ``counts`` has word and n, the counts of equal words adding up.  Words shorter than
    ``min_length`` or rarer than ``min_count`` take no part.  Returns word, form (or null),
    root (the form of the form, and so on), n, n_near (words one edit away) and
    form_n.  Null words are ignored; an empty table gives an empty result."""
    words = stored(counts.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= min_count), "words")
    near = near_words(words)
    ways = near.unionByName(near.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = (ways.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("minus"), "b")).alias("best"))
            .select(F.col("a").alias("word"), "n_near", F.col("best.b").alias("b"), (-F.col("best.minus")).alias("b_n")))
    usual = F.col("b_n") >= factor * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("b_n")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """word, root for the words that have a form.  Each round doubles the steps
    taken; as forms get ever more frequent, chains are short."""
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "roots")
        links = moved.select("word", "root")
        if moved.where("beyond is not null").isEmpty():
            return links
