"""Exact top-k search by tiled matrix products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.stored import stored

NO_ID, NO_SCORE = np.iinfo(np.int64).max, np.iinfo(np.int64).min
_LISTS = "queries long, part long, query_ids binary, ids binary, scores binary"


def _packer(block_rows: int):
    """Pack rows of one length into blocks: sorted ids, and their matrix."""
    def pack(batches):
        held: dict[int, list] = {}

        def block(dims):
            ids, vectors = zip(*sorted(held.pop(dims), key=lambda r: r[0]), strict=True)
            matrix = np.array(vectors, np.int64)
            least = np.result_type(np.min_scalar_type(matrix.min()), np.min_scalar_type(matrix.max()), np.int16)
            return pd.DataFrame({"dims": [dims], "ids": [np.array(ids, np.int64).tobytes()],
                                 "matrix": [matrix.astype(least if least.kind == "i" else np.int64).tobytes()]})
        for pdf in batches:
            for i, v in zip(pdf.id, pdf.vector, strict=True):
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == block_rows:
                    yield block(len(v))
        for dims in list(held):
            yield block(dims)
    return pack


def _matrix(packed: bytes, rows: int, dims: int) -> np.ndarray:
    """The matrix of a block, whose numbers have as many bytes as the largest needs."""
    return np.frombuffer(packed, f"i{len(packed) // (rows * dims)}").reshape(rows, dims)


def _blocks(rows: DataFrame, block_rows: int, label: str) -> DataFrame:
    packed = rows.mapInPandas(_packer(block_rows), "dims long, ids binary, matrix binary")
    return stored(packed.withColumn("no", F.monotonically_increasing_id()), label)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of each row, by score and then smaller id."""
    order = np.lexsort((ids, -scores.astype(np.float64) if abs(scores).max(initial=0) < 2 ** 53
                        else ~scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Top lists of one tile.  A 53-bit product of score and place breaks ties
    by place, which follows the id; larger numbers take exact integers."""
    n = len(ids)
    bound = rows.shape[1] * float(abs(queries).max(initial=0)) * float(abs(rows).max(initial=0))
    own = np.searchsorted(ids, query_ids)
    own_row = np.flatnonzero((own < n) & (ids[np.minimum(own, n - 1)] == query_ids))
    k = min(k, n)
    if (bound + 1) * n < 2 ** 52:
        key = (queries.astype(float) @ rows.T.astype(float)) * n + np.arange(n - 1, -1, -1)
        key[own_row, own[own_row]] = -np.inf
        top = np.argpartition(-key, k - 1, axis=1)[:, :k]
        best = np.take_along_axis(key, top, 1)
        none = np.isinf(best)
        scores = np.floor_divide(np.where(none, 0, best), n).astype(np.int64)
    else:
        exact = np.clip(queries.astype(object) @ rows.T.astype(object), NO_SCORE + 1, NO_ID).astype(np.int64)
        exact[own_row, own[own_row]] = NO_SCORE
        top = np.argsort(~exact, axis=1, kind="stable")[:, :k]
        scores = np.take_along_axis(exact, top, 1)
        none = scores == NO_SCORE
    return np.where(none, NO_SCORE, scores), np.where(none, NO_ID, ids[top])


def _search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, width: int = 1024):
    """Top lists of a tile, ``width`` rows at a time.  Ids rise, so a later row only
    counts if it beats the last of a full list, which few do."""
    rows, queries = rows.astype(np.int64, copy=False), queries.astype(np.int64, copy=False)
    scores, near = _tile(queries, query_ids, rows[:width], ids[:width], k)
    bound = rows.shape[1] * float(abs(queries).max(initial=0)) * float(abs(rows).max(initial=0))
    exact = np.float32 if bound < 2 ** 24 else np.float64
    wanted = queries.astype(exact)
    for start in range(width, len(ids), width):
        part, part_ids = rows[start:start + width], ids[start:start + width]
        if scores.shape[1] < k or bound >= 2 ** 53:
            more = _tile(queries, query_ids, part, part_ids, k)
            scores, near = _best(np.concatenate([scores, more[0]], axis=1), np.concatenate([near, more[1]], axis=1), k)
            continue
        found = wanted @ part.T.astype(exact)
        query, row = np.divmod(np.flatnonzero(found > scores[:, -1:].astype(exact)), len(part))
        other = part_ids[row] != query_ids[query]
        query, row = query[other], row[other]
        better = np.unique(query)
        of = np.concatenate([np.repeat(better, k), query])
        score = np.concatenate([scores[better].ravel(), found[query, row].astype(np.int64)])
        match = np.concatenate([near[better].ravel(), part_ids[row]])
        order = np.lexsort((match, ~score, of))
        first = order[np.searchsorted(of[order], better)[:, None] + np.arange(k)]
        scores[better], near[better] = score[first], match[first]
    return scores, near


def top_matches(df: DataFrame, row_id: Column, vector: Column, is_query: Column, k: int,
                block_rows: int = 32_768, fan_in: int = 16) -> DataFrame:
    """For each query its ``k`` best other rows by inner product: query_id,
    rank (from 1), match_id, score.  Ties go to the smaller id.

    ``vector`` is an array of integers.  Queries and rows are packed into
    blocks; each pair of blocks is a tile, one matrix product that keeps only
    the best of its rows for each query.  Each query block travels to every block of
    rows, so few large blocks with small numbers move the least.  The tiles' lists are then merged
    ``fan_in`` at a time until each query has one.  Only vectors of the same
    length are compared.  Rows with a null id, a null vector or a null
    component take no part; scores beyond 64 bits stay at the limit; an empty
    table or one without queries gives an empty result."""
    rows = df.select(row_id.cast("long").alias("id"), vector.cast("array<bigint>").alias("vector"),
                     is_query.alias("query")).where(
        "id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    candidates = _blocks(rows.select("id", "vector"), block_rows, "search-rows")
    queries = _blocks(rows.where("query").select("id", "vector").hint("rebalance"), block_rows, "search-queries")
    # Block numbers meet as small rows; each query block then travels to the row blocks it is due at.
    numbers = candidates.select("dims", F.col("no").alias("part"))
    due = (numbers.groupBy("dims").agg(F.sort_array(F.collect_list("part")).alias("parts")))
    sent = (queries.join(due, "dims")
            .select(F.col("no").alias("queries"), F.col("ids").alias("query_ids"),
                    F.col("matrix").alias("query_matrix"), F.posexplode("parts").alias("part", "no")))

    def multiply(batches):
        for pdf in batches:
            for r in pdf.itertuples():
                ids, query_ids = np.frombuffer(r.ids, np.int64), np.frombuffer(r.query_ids, np.int64)
                matrix, wanted = _matrix(r.matrix, len(ids), r.dims), _matrix(r.query_matrix, len(query_ids), r.dims)
                found = [_search(wanted[i:i + 1024], query_ids[i:i + 1024], matrix, ids, k)
                         for i in range(0, len(query_ids), 1024)]
                scores, near = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame({"queries": [r.queries], "part": [r.part], "query_ids": [r.query_ids],
                                    "ids": [near.tobytes()], "scores": [scores.tobytes()]})

    def merge(pdf):
        n = len(pdf.query_ids[0]) // 8
        side = lambda c: np.concatenate([np.frombuffer(x, np.int64).reshape(n, -1) for x in pdf[c]], axis=1)
        scores, ids = _best(side("scores"), side("ids"), k)
        return pd.DataFrame({"queries": [pdf.queries[0]], "part": [pdf.part[0] // fan_in],
                             "query_ids": [pdf.query_ids[0]], "ids": [ids.tobytes()], "scores": [scores.tobytes()]})

    lists = sent.join(candidates, "no").select(
        "dims", "ids", "matrix", "queries", "part", "query_ids", "query_matrix").mapInPandas(multiply, _LISTS)
    parts = numbers.groupBy("dims").count().agg(F.max("count")).first()[0] or 1
    while True:
        lists = lists.groupBy("queries", F.floor(F.col("part") / fan_in).alias("next")).applyInPandas(merge, _LISTS)
        parts = -(-parts // fan_in)
        if parts == 1:
            break

    def unpack(batches):
        for pdf in batches:
            for r in pdf.itertuples():
                query_ids = np.frombuffer(r.query_ids, np.int64)
                ids, scores = (np.frombuffer(x, np.int64).reshape(len(query_ids), -1) for x in (r.ids, r.scores))
                width = ids.shape[1]
                out = pd.DataFrame({"query_id": np.repeat(query_ids, width),
                                    "rank": np.tile(np.arange(1, width + 1, dtype=np.int32), len(query_ids)),
                                    "match_id": ids.ravel(), "score": scores.ravel()})
                yield out[out.score > NO_SCORE]

    return lists.mapInPandas(unpack, "query_id long, rank int, match_id long, score long")
