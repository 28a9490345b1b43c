"""Text statistics and the forest that judges them, on texts made up for the test."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from martkit.llm import anomalies

SCHEMA = "doc_id long, text string, kept string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_counts_equal_a_plain_version():
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e f a b c d e", "x " * 40, "é|ü b #tag x\n\né|ü", "a\r\nb\r\na\r\n", "a\nb\na\n a"]
    texts += ["".join(rng.choices(["a", "b", " ", " ", "\n", "é", "#", "\u0085"], k=rng.randint(1, 120))) for _ in range(300)]
    for t in texts:
        assert anomalies.count_text(t)[:5] == plain_counts(t), repr(t)


def prose(rng, words):
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(words)) + "."


def test_unseen_texts_are_judged_by_their_statistics(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(400)]
    odd = [" | ".join(prose(rng, 2) for _ in range(40)) for _ in range(60)] + [prose(rng, 60).upper() + "!!! 123 ???" for _ in range(60)]
    special = [(900, None, "k"), (901, "too short", "k"), (902, "say it again and " * 20, "k"), (None, texts[0], "k"), (903, "word " * 5 + prose(rng, 9000), "k"),
               (0, texts[0], "k")]
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts + odd)] + special, SCHEMA)
    labels = spark.createDataFrame([(i, i < 400) for i in range(0, 520, 2)] + [(1, None), (5000, True), (None, False), (0, True)], "doc_id long, good boolean")
    judged = anomalies.judge_texts(df, F.col("text"), "doc_id", labels).collect()
    assert len(judged) == 526
    unseen = [r for r in judged if r.doc_id is not None and r.doc_id < 520 and r.doc_id % 2]
    assert np.mean([r.kept for r in unseen if r.doc_id < 400]) >= 0.98
    assert np.mean([r.kept for r in unseen if r.doc_id >= 400]) <= 0.1
    by_id = {r.doc_id: r for r in judged}
    assert [(by_id[i].base_failed, by_id[i].kept) for i in (900, 901, 902)] == [(True, False)] * 3
    assert by_id[None].anomaly == by_id[0].anomaly and by_id[903].n_words == 9005


def test_without_labels_only_the_fixed_rules_hold(spark):
    df = spark.createDataFrame([(1, "one two three four five six seven eight nine ten", "k"), (2, "x", "k")], SCHEMA)
    for labels in ([], [(1, True)], [(2, False)]):
        known = spark.createDataFrame(labels, "doc_id long, good boolean")
        assert {r.doc_id: r.kept for r in anomalies.judge_texts(df, F.col("text"), "doc_id", known).collect()} == {1: True, 2: False}
        assert anomalies.judge_texts(df.limit(0), F.col("text"), "doc_id", known).collect() == []


def test_every_labelled_text_counts(spark, monkeypatch):
    rng = random.Random(3)
    df = spark.createDataFrame([(i, prose(rng, 30), "k") for i in range(300)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 10 > 0) for i in range(300)], "doc_id long, good boolean")
    seen = []
    cut, count = anomalies.best_cut, anomalies.Forest.count
    monkeypatch.setattr(anomalies, "best_cut", lambda s, w: (seen.append(s.good.sum() + s.bad.sum()), cut(s, w))[1])
    monkeypatch.setattr(anomalies.Forest, "count", lambda f, n: (seen.append(n[0].sum()), count(f, n))[1])
    anomalies.judge_texts(df, F.col("text"), "doc_id", labels)
    assert sum(seen) == 300 and min(seen) > 100
