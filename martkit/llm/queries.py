"""The operators applied to the corpus tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (anomalies, chats, copies, credentials, languages, mixing, near_copies, nearest, packing, resampling, shards,
                         whitening)
from martkit.llm.stored import stored

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _checksum(text: Column) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def _grid(vector: Column, steps: int) -> Column:
    """A vector in whole steps of one ``steps``-th; null if an entry is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out
    from learning, so that accuracy can be measured."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    model = languages.train(docs.where(~held_out), F.col("text"), F.col("lang"), F.col("doc_id"))
    return languages.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), F.col("text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, among all others."""
    rows = table(spark, folder, "embeddings").select("vec_id", _grid(F.col("embedding"), 256).alias("vector"))
    found = nearest.top_matches(rows, F.col("vec_id"), F.col("vector"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("match_id").alias("vec_id"), "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal bytes, each close in language and length.

    Both dimensions are the same for copies of a text, so copies share a shard."""
    text = F.col("text")
    docs = stored(table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        _checksum(text).alias("text_crc32"), shards.text_position(F.col("lang")).alias("lang"),
        F.xxhash64("text").alias("same")), "sizes")
    dims = {"lang": F.col("lang"), "length": F.log2("size")}
    dealt = shards.kd_shards(docs, dims, F.col("size"), F.col("same"), F.col("doc_id"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with login names, opaque strings and
    endpoints where they stand together."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs.select("doc_id", "text"), F.col("text"), keep=["doc_id"])
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*credentials.STRONG))
    return found.select("doc_id", *[of(k) for k in credentials.STRONG],
                        F.sha2(credentials.as_text(base), 256).alias("base_sha256"),
                        credentials.as_text(F.col("found")).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, F.col("text"), F.col("source"), F.col("doc_id"), weights=[5, 2, 1], keep=["doc_id"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(docs, F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), keep=["doc_id"])


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations as legal turns, repaired at least cost."""
    return chats.repair_chats(table(spark, folder, "conversations"), "conv_id", "turn", "role", "text")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that read like those labelled as good."""
    return resampling.select_quality(table(spark, folder, "documents"), F.col("text"), "doc_id",
                                     quality_labels(spark, folder), F.col("lang"), keep=["doc_id"])


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Good means of high quality and not toxic; toxic text of high quality is
    no example of either sort."""
    good = F.when(F.col("quality") == 0, False).when(F.coalesce("toxic", F.lit(0)) == 0, F.col("quality") == 1)
    return table(spark, folder, "labels").select("doc_id", good.alias("good"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal up to white space."""
    docs = table(spark, folder, "documents").select("doc_id", copies.normalised(F.col("text")).alias("text"))
    found = copies.exact_copies(docs.select("doc_id", "text", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256")),
                                F.col("text"), F.col("doc_id"), keep=["doc_id", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word shingles."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return near_copies.near_copies(docs, "doc_id", F.col("text"), keep=["doc_id"])


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the sixteen widest uncorrelated directions."""
    rows = table(spark, folder, "embeddings").select("vec_id", F.transform(
        _grid(F.col("embedding"), 64), lambda x: x + 1_000_000).alias("vector"))
    found = whitening.whiten(rows, F.col("vector"), components=16, keep=["vec_id"])
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether they are those of ordinary text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = anomalies.judge_texts(docs, F.col("text"), "doc_id", quality_labels(spark, folder), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "anomaly")
