"""Each corpus operator against a plain version of the same result, on small
rows made up for the test, odd ones included."""

import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import (chats, copies, credentials, languages, mixing, near_copies, nearest, packing, resampling,
                         shards)
from martkit.llm.components import components

DOCS = "doc_id long, text string, source string, size string, kept string"
ODD = [(None, None, None, "x", "y"), (907, "", "b", "x", "y"), (907, "", "b", "x", "y"), (908, " \t ", None, "x", "y")]


def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def prose(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(1, 300)), rng.choice("abbbb"), "x", "y") for i in range(120)]
    rows += [(200 + i, rows[3][1], "a", "x", "y") for i in range(20)] + ODD + [(300, "long " * 30_000, "c", "x", "y")]
    return docs(spark, rows), rows


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 40, "aeiouklm" if i % 2 else "äöürstnd"), "aa" if i % 2 else "bb") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(df.where("doc_id < 60"), F.col("text"), F.col("lang"), F.col("doc_id"))
    new = df.where("doc_id >= 60").union(spark.createDataFrame([(None, None, None), (1, "42 !", "aa")], df.schema))
    got = languages.identify(new, F.col("text"), model).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id and r.doc_id >= 60) and all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in got if not r.doc_id or r.doc_id == 1] == ["und", "und"]
    assert languages.train(df.limit(0), F.col("text"), F.col("lang"), F.col("doc_id")) is None


@pytest.mark.parametrize("top", [3, 2 ** 40])
def test_search_equals_brute_force(spark, top):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-top, top, (70, 4))
    vectors[10:30] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (900, None), (901, [1, None, 2, 3]), (None, [1, 1, 1, 1])], "id long, v array<bigint>")
    found = nearest.top_matches(df, F.col("id"), F.col("v"), F.col("id") % 7 == 0, k=4, block_rows=16, fan_in=2)
    clip = lambda x: max(-2 ** 63 + 1, min(2 ** 63 - 1, x))
    score = lambda a, b: clip(sum(int(x) * int(y) for x, y in zip(vectors[a], vectors[b], strict=True)))
    want = {(q, n + 1, i, score(q, i)) for q in range(0, 70, 7)
            for n, i in enumerate(sorted((i for i in range(70) if i != q), key=lambda i: (-score(q, i), i))[:4])}
    assert {tuple(r) for r in found.collect()} == want
    assert nearest.top_matches(df.limit(0), F.col("id"), F.col("v"), F.lit(True), k=4).count() == 0


def test_a_search_by_parts_equals_one_of_all_rows():
    rng = np.random.default_rng(4)
    for most in (2, 100, 2 ** 28):
        rows, ids = rng.integers(-most, most + 1, (90, 8)), np.arange(0, 270, 3)
        scores, near = nearest._search(rows[:20], ids[:20], rows, ids, 5, width=16)
        for q in range(20):
            all_scores = sorted((-int(rows[q] @ rows[i]), int(ids[i])) for i in range(90) if i != q)
            assert sorted(zip((-scores[q]).tolist(), near[q].tolist(), strict=True)) == all_scores[:5]


def test_shards_are_even_gapless_and_compact(spark):
    rows = [(i, float(i % 50), i % 7 + 1, "same" if i % 3 == 0 else str(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, place double, bytes long, slot string")
    deal = lambda d, n: shards.kd_shards(d, {"place": F.col("place")}, F.col("bytes"), F.col("id"), F.col("id"), n).collect()
    by = defaultdict(list)
    for r in deal(df, 6):
        by[r.shard].append(r)
    sizes = [sum(r.bytes for r in v) for v in by.values()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 30
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    assert sum(max(r.place for r in v) - min(r.place for r in v) for v in by.values()) <= 60
    assert deal(df.limit(0), 6) == []


def test_weak_secrets_need_their_complement(spark):
    # Credentials made up for the test.
    near = "login: bob99 and zq8Xw0Lm3Tq7Rr5Vb1 at https://db.example.org/x"
    texts = [near, "zq8Xw0Lm3Tq7Rr5Vb1 alone", "é password = 'hunter22' secret: abc", "", None,
             "token: token: abcdef1", "0123456789abcdef0123456789 AKIA" + "Q" * 16]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, near, "x")], "doc_id long, text string, found string")
    got = [(r.doc_id, r.s) for r in credentials.find_secrets(df, F.col("text")).select(
        "doc_id", credentials.as_text(F.col("found")).alias("s")).collect()]
    assert sorted(got) == [
        (0, "login:0:12,opaque:17:35,endpoint:39:63")] * 2 + [(1, ""), (2, "assign:2:22"), (3, ""), (4, ""),
        (5, ""), (6, "hex:0:26,access:27:47")]


def test_mix_meets_targets(corpus):
    df, rows = corpus
    got = mixing.mix(df, F.col("text"), F.col("source"), F.col("doc_id"), weights=[5, 2, 1]).collect()
    assert len(got) == len(rows) and {r.kept for r in got} == {"y"}
    longest, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len((r.text or "").split()) and r.taken in [n * r["size"] for n in range(4)]
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
    total = sum(r["size"] for r in got)
    targets = {r.source: r.target for r in got}
    assert abs(sum(targets.values()) - total) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in targets)
    assert mixing.mix(df.limit(0), F.col("text"), F.col("source"), F.col("doc_id"), weights=[1]).count() == 0


def test_packing_round_trip(spark, corpus):
    # Words made up to meet every way in which tokens and white space can interact.
    odd = "It's DON'T Straße, ÉTÉ! İx ΑΣ e\u0301 x<|endoftext|>, _a_ 12:30\u00a0b\u3000c"
    rows = [*corpus[1], (401, odd, "a", "x", "y"), (402, odd + " \x1cz\x1f", "a", "x", "y")]
    df = docs(spark, rows)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack(df, F.col("text"), file, max_tokens=256, max_documents=3).collect()
    ids = [Tokenizer.from_file(file).encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows]
    want = sorted((r[0] or -1, s, len(i[s:s + 256]), zlib.crc32(np.array(i[s:s + 256], "<u4").tobytes()))
                  for r, i in zip(rows, ids, strict=True) for s in range(0, len(i), 256))
    assert sorted((r.doc_id or -1, r.start, r.length, r.ids_crc32) for r in got) == want
    by = defaultdict(list)
    for r in got:
        by[r.sequence_id].append((r.offset, r.length))
    for v in by.values():
        v.sort()
        assert len(v) <= 3 and [o for o, _ in v] == list(itertools.accumulate([0] + [n for _, n in v[:-1]])) and sum(v[-1]) <= 256


def test_chats_are_repaired_at_least_cost(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "a"), (2, 1, "user", "b"),
            (2, 2, None, "c"), (3, 0, "assistant", "<|end|>"), (None, None, "robot", None)]
    rows += [(4, i, "assistant" if i % 2 else "user", str(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "chat long, turn long, role string, text string")
    parts = defaultdict(dict)
    for r in chats.repair_chats(df, "chat", "turn", "role", "text", block_turns=8).collect():
        parts[r.chat][r.part] = r
    whole = {c: "".join(p[i].rendered for i in sorted(p)) for c, p in parts.items()}
    turn = lambda role, text: f"<|{role}|>\n{text}\n<|end|>\n"
    assert whole[1] == turn("user", "hi") + turn("assistant", "yes") and parts[1][0].merged == 0
    assert whole[2] == turn("user", "a\nb") + turn("assistant", "c")
    assert whole[3].count("<|end|>") == whole[3].count("<|user|>") + whole[3].count("<|assistant|>")
    assert len(parts[4]) >= 7 and whole[4] == "".join(turn(r[2], r[3]) for r in rows if r[0] == 4)
    for text in whole.values():
        assert re.fullmatch(r"(system )?(user assistant )+", " ".join(re.findall(r"<\|(system|user|assistant)", text)) + " ")


def test_quality_keeps_good_text(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 60) if i % 4 else " ".join(f"{w}$$$ ###" for w in prose(rng, 60).split()), "a", "x", "y") for i in range(200)]
    df = docs(spark, rows + ODD)
    labels = spark.createDataFrame([(i, bool(i % 4)) for i in range(0, 200, 3)] + [(999, True), (None, None)], "doc_id long, good boolean")
    got = {r.doc_id for r in resampling.select_quality(df, F.col("text"), "doc_id", labels).collect()}
    good = {i for i in range(200) if i % 4}
    assert len(got & good) >= 0.95 * len(good) and len(got - good) <= 2
    assert resampling.select_quality(df.limit(0), F.col("text"), "doc_id", labels).count() == 0


def test_quality_keeps_long_text_of_a_rarely_labelled_language(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):  # a third is in another language, which has one in fifty of the labels
        text = prose(rng, rng.choice([40, 400]), "stuvwxyz" if i % 3 == 0 else "abcdefgh")
        rows.append((i, text if i % 5 else re.sub(r"\b ", " $$$ ### ", text), "b" if i % 3 == 0 else "a", "x", "y"))
    labels = spark.createDataFrame([(i, bool(i % 5)) for i in range(600) if i % 3 or i % 60 < 9], "doc_id long, good boolean")
    got = {r.doc_id for r in resampling.select_quality(docs(spark, rows), F.col("text"), "doc_id", labels, F.col("source")).collect()}
    long = {r[0] for r in rows if r[0] % 5 and r[0] % 3 == 0 and len(r[1].split()) == 400}
    assert len(long - got) <= 0.02 * len(long) and len([i for i in got if i % 5 == 0]) <= 6


def test_gumbel_draw_is_exact_and_repeatable(spark):
    df = spark.range(1000).withColumn("w", F.log(F.col("id") % 5 + 1))
    draw = lambda: sorted(r.id for r in resampling.gumbel_top(df, "w", F.col("id"), 100).collect())
    assert len(draw()) == 100 and draw() == draw()


def test_copies_are_equal_texts(corpus):
    df, rows = corpus
    plain = df.withColumn("text", copies.normalised(F.col("text")))
    got = copies.exact_copies(plain, F.col("text"), F.col("doc_id"), first_bytes=2, growth=4).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[ \t-\r]+", " ", r[1] or "")].append(r[0])
    assert len(got) == len(rows)
    for text, ids in groups.items():
        mine = [r for r in got if r.text == text]
        assert {r.group_size for r in mine} == {len(ids)} and sum(r.kept for r in mine) == 1
        assert {r.keep_id for r in mine} == {min((i for i in ids if i is not None), default=None)}
    assert copies.exact_copies(plain.limit(0), F.col("text"), F.col("doc_id")).count() == 0


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 120, "abcdefghijklmnop"), None, "x", "y") for i in range(60)]
    for i in range(40):  # copies with one or two words changed, a few per text
        words = rows[i % 12][1].split()
        for _ in range(1 + i % 2):
            words[rng.randrange(len(words))] = "changed"
        rows.append((100 + i, " ".join(words).upper() + "!", None, "x", "y"))
    got = near_copies.near_copies(docs(spark, rows + ODD), "doc_id", F.col("text")).collect()
    found = {r.doc_id: r.class_id for r in got}
    assert len(got) == len(rows) + len(ODD) and sum(r.kept for r in got) == len({r.class_id for r in got})
    assert all(found[100 + i] == i % 12 for i in range(40)) and all(found[i] == i for i in range(60))
    assert near_copies.near_copies(docs(spark, []), "doc_id", F.col("text")).count() == 0


def test_near_copies_within_a_family_of_similar_texts(spark):
    # Texts made up for the test: 600 share a long passage and are 0.75 alike, but in pairs 0.85.
    rng = random.Random(9)
    words = lambda n: prose(rng, n, "abcdefghijklmnop")
    passage, rows = words(184), [(1000 + i, words(5), None, "x", "y") for i in range(5500)]
    for i in range(0, 600, 2):
        own = words(13)
        rows += [(i + j, f"{passage} {own} {words(17)}", None, "x", "y") for j in range(2)]
    got = near_copies.near_copies(docs(spark, rows), "doc_id", F.col("text")).where("doc_id < 1000").collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(600)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 70)] + [(80, 80)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 50 for i in range(50, 70)}
