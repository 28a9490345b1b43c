"""Sharding by a k-d tree over metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.running import n_ranges, running_total, shuffled_range
from martkit.llm.stored import stored

# A sort key of one dimension, most significant bits first: the value, a hash
# of the group (so that a cut keeps a group together unless it is the cut
# itself that falls inside it), and a hash of the row.
VALUE_BITS, GROUP_BITS, ROW_BITS = 20, 22, 20
DIGIT_BITS = 16
KEY_BITS = VALUE_BITS + GROUP_BITS + ROW_BITS


def text_position(c: Column) -> Column:
    """A number that orders strings by their first six bytes; null comes first."""
    head = F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 6)), 12, "0")
    return F.when(c.isNull(), F.lit(-1.0)).otherwise(F.conv(head, 16, 10).cast("double"))


def _hash_bits(c: Column, bits: int) -> Column:
    return F.shiftrightunsigned(c, 64 - bits)


def _median_cuts(rows: DataFrame, nodes: dict[int, tuple[str, float]]) -> dict[int, int]:
    """For each node, the key at which its bytes reach the wanted weight.

    ``rows`` has node, key and size.  The key is found digit by digit: each
    pass sums the bytes per value of the next digit, among the rows that agree
    with the digits found so far.  Passes stop once the remaining digit holds
    under a thousandth of the wanted bytes."""
    spark = rows.sparkSession
    state = {n: (0, want) for n, (_, want) in nodes.items()}
    found: dict[int, int] = {}
    shift = KEY_BITS
    while state:
        width = min(DIGIT_BITS, shift)
        shift -= width
        at = spark.createDataFrame([(n, p) for n, (p, _) in state.items()], "node long, prefix long")
        sums = (rows.join(F.broadcast(at), "node")  # one row per node
                .where(F.shiftright("key", shift + width) == F.col("prefix"))
                .groupBy("node", F.shiftright("key", shift).alias("digit"))
                .agg(F.sum("size").alias("bytes")).collect())
        for n, (prefix, want) in list(state.items()):
            left, chosen = want, None
            for digit, size in sorted((r.digit, r.bytes) for r in sums if r.node == n):
                chosen = (digit, left, size)
                if size >= left:
                    break
                left -= size
            digit, left, size = chosen
            if size <= nodes[n][1] / 1000 or shift == 0:
                found[n] = (digit + (left > size / 2)) << shift
                del state[n]
            else:
                state[n] = (digit, left)
    return found


def kd_shards(df: DataFrame, dims: dict[str, Column], size: Column, group: Column,
              row: Column, shards: int) -> DataFrame:
    """Deal rows into ``shards`` shards of nearly equal bytes that are compact in
    the metadata ``dims``; adds ``shard`` and ``slot`` (0, 1, ... within it).

    The tree splits each node at the weighted median of its widest dimension,
    measured against the whole table's extent, until a leaf holds the target:
    the table's bytes over ``shards``.  Medians come from byte sums over all
    rows.  Rows that share ``group`` stay in one shard unless a median falls
    inside the group, so even a group with a third of all bytes is dealt evenly.
    ``df`` is read once per pass and should be a narrow stored table; a null
    dimension value sorts first, an empty table gives an empty result.  Columns
    of ``df`` keep their values; ``shard`` and ``slot`` replace columns of that name.
    """
    own = [c for c in df.columns if c not in ("shard", "slot")]
    kept = df.select(F.struct(*own).alias("own"), size.cast("long").alias("size"),
                     F.xxhash64(group, F.lit("group")).alias("group"),
                     F.xxhash64(row, F.lit("row")).alias("row"),
                     *[F.coalesce(v.cast("double"), F.lit(-1.0)).alias(f"d{i}")
                       for i, v in enumerate(dims.values())])
    names = [f"d{i}" for i in range(len(dims))]
    ends = [f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]
    whole = kept.agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), *ends).first()
    extent = {n: (whole[f"max_{n}"] or 0) - (whole[f"min_{n}"] or 0) or 1.0 for n in names}
    low = {n: whole[f"min_{n}"] or 0.0 for n in names}

    def key(n: str) -> Column:
        value = ((F.col(n) - F.lit(low[n])) / F.lit(extent[n]) * F.lit(2 ** VALUE_BITS - 1)).cast("long")
        return (F.shiftleft(value, GROUP_BITS + ROW_BITS)
                + F.shiftleft(_hash_bits(F.col("group"), GROUP_BITS), ROW_BITS)
                + _hash_bits(F.col("row"), ROW_BITS))

    rows = kept.select("own", "size", "row", *names, *[key(n).alias(f"k_{n}") for n in names],
                       F.lit(0).cast("long").alias("node"))
    leaves = {0: shards}  # shards still to be made from each node
    while whole["n"] and max(leaves.values()) > 1:
        found = {r.node: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect()}
        cuts: dict[int, tuple[str, float]] = {}
        for n, parts in leaves.items():
            if parts > 1 and n in found:
                widest = max(names, key=lambda d: (found[n][f"max_{d}"] - found[n][f"min_{d}"]) / extent[d])
                cuts[n] = (widest, found[n]["bytes"] * (parts // 2) / parts)
        if not cuts:
            break
        spark = df.sparkSession
        dim = spark.createDataFrame([(n, d) for n, (d, _) in cuts.items()], "node long, dim string")
        by = F.coalesce(*[F.when(F.col("dim") == n, F.col(f"k_{n}")) for n in names])
        at = _median_cuts(rows.join(F.broadcast(dim), "node").select("node", by.alias("key"), "size"), cuts)
        split = spark.createDataFrame(
            [(n, cuts[n][0] if n in cuts else None, at.get(n)) for n in leaves],
            "node long, dim string, cut long")
        rows = (rows.join(F.broadcast(split), "node")  # one row per node
                .withColumn("node", F.col("node") * 2 + F.coalesce((by >= F.col("cut")).cast("long"), F.lit(0)))
                .drop("dim", "cut"))
        leaves = {2 * n + side: (parts - parts // 2 if side else parts // 2) if n in cuts else parts
                  for n, parts in leaves.items() for side in ((0, 1) if n in cuts else (0,))}
    numbers = df.sparkSession.createDataFrame(
        [(n, i) for i, n in enumerate(sorted(leaves))], "node long, shard int")
    placed = stored(rows.join(F.broadcast(numbers), "node").select(
        "own", "shard", F.lit(1).alias("one"), "row",
        shuffled_range(F.col("row"), n_ranges(whole["n"])).alias("span")), "shards")
    out = running_total(placed, "one", ["shard"], "span", ["row", "own"], "slot")
    return out.select("own.*", "shard", "slot")
