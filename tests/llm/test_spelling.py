"""Spelling variants against a comparison of all words, on words made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F

from martkit.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts, least=5, factor=5):
    words = {w: n for w, n in counts.items() if w and len(w) >= 6 and n >= least}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= factor * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(5, 9)))
        counts[word] += rng.choice([5, 30, 200, 1200, 7000])
        for _ in range(8):  # variants, also of variants
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", word[at] + "b"]) + word[at + 1:]
            counts[word] += rng.choice([1, 5, 5, 30, 200])
    counts |= {"a" * 300: 50, "a" * 299: 5, "listen": 100, "silent": 9, "aaaaaa": 5}
    rows = [(w, n, None) for w, n in counts.items()] + [(None, 9, None), ("", 9, None), ("halves", 3, None), ("halves", 3, None)]
    df = spark.createDataFrame(rows, "word string, n long, form string")
    found = spelling.group_spellings(df)
    want = grouped(counts | {"halves": 6})
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert sum(1 for r in want if r[1] and r[2] != r[1]) > 3  # chains of forms occur
    assert spelling.group_spellings(df.limit(0)).collect() == []


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "REMEMBERED", 2)
    texts = ["Éclair éclair ÉCLAIR x2y", None, "", "über-Über\nstraße 北京", "word " * 50_000, "word"]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {r.word: r.n for r in spelling.word_counts(df, F.col("text")).collect()} == {
        "Éclair": 2, "éclair": 1, "x": 1, "y": 1, "über": 1, "Über": 1, "straße": 1, "word": 50_001}
    assert spelling.word_counts(df.limit(0), F.col("text")).collect() == []
