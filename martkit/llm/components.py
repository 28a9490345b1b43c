"""Connected components of a graph of any shape, with bounded neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.stored import drop_stored, stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to the least of
    its neighbourhood.  ``edges`` run from the larger node to the smaller."""
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = seen.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        out = (edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionByName(least.withColumnRenamed("m", "b")))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), where the root is the
    least node it is connected with.

    Alternates two steps that hang nodes on ever smaller neighbours until the
    graph is a set of stars; a chain of n links takes about log n rounds.  No
    step gathers a neighbourhood, so a node with millions of links is one
    aggregation.  Links from a node to itself and null ends are ignored."""
    spark = links.sparkSession
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state(edges)
    while before[0]:
        following = stored(_stars(_stars(edges, True), False), "links")
        drop_stored(spark, edges)
        edges, now = following, state(following)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
