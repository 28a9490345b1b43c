"""From raw documents to packed training sequences.

``STAGES`` run in order.  Each takes the session, the documents that the one
before kept and the folder of the corpus tables; all but the last return
documents again.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import copies, mixing, near_copies, packing, queries, resampling
from martkit.llm.stored import drop_stored, stored


USED = ("doc_id", "text", "lang", "source")


def with_own_columns(stage):
    """Hide the columns that no stage uses, so that none has the name of one
    that an operator adds, and return the documents' columns as they were."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        other = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in USED}
        kept = stage(spark, docs.withColumnsRenamed(other), folder)
        return kept.withColumnsRenamed({new: c for c, new in other.items()}).select(docs.columns)
    return run_stage


@with_own_columns
def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that don't read like those labelled as good, and those without a word."""
    labels = queries.quality_labels(spark, folder)
    return resampling.select_quality(docs, F.col("text"), "doc_id", labels, F.col("lang"))


@with_own_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of the documents with equal text; null is empty text."""
    return copies.exact_copies(docs, copies.normalised(F.col("text")), F.col("doc_id")).where("kept")


@with_own_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return near_copies.near_copies(docs, "doc_id", F.col("text")).where("kept")


@with_own_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights; documents may repeat or drop out.

    Rows with one ``doc_id`` are taken equally often.  Documents without a word drop out."""
    # Only ids go through the mix; the texts meet the decisions once.
    mixed = mixing.mix(docs, F.col("text"), F.col("source"), F.col("doc_id"), weights=[5, 2, 1], keep=["doc_id"])
    times = (mixed.where("taken > 0").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times")))
    chosen = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
    return chosen.withColumn("_turn", F.explode(F.array_repeat(F.lit(0), F.col("_times"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048; null is empty text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    return packing.pack(docs, F.col("text"), tokenizer, keep=["doc_id"])


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    before = None
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before is not None:
            drop_stored(spark, before)
        before = docs
    return STAGES[-1][1](spark, docs, sf_dir)
