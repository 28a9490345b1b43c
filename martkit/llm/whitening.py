"""Whitening of embeddings along the principal components of their covariance."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.stored import stored


def _refine(a: np.ndarray, x: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Correct approximate eigenvectors ``x`` of the symmetric ``a``, by
    Ogita and Aishima's iteration: matrix products in extended precision double the
    right digits each time.  It can't part eigenvalues that lie closer than
    its error, so each such cluster is solved on its own, within its subspace."""
    a, x = a.astype(np.longdouble), x.astype(np.longdouble)
    eye, size = np.eye(len(a), dtype=np.longdouble), np.abs(a).sum(axis=1).max()
    last = np.inf
    for _ in range(rounds):
        r, s = eye - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        near = 2 * (np.abs(s - np.diag(values)).sum(axis=1).max() + size * np.abs(r).sum(axis=1).max())
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        # The second part turns the axes and is antisymmetric, so rounding can't skew them.
        middle = (values[None, :] + values[:, None]) / 2
        step = r / 2 + np.where(apart, (s + middle * r) / np.where(apart, gaps, 1), 0)
        x = x + x @ step
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > near) + 1):
            if len(cluster) > 1:
                inside = x[:, cluster]
                inner = inside.T @ (a - values[cluster].mean() * eye) @ inside
                scale = np.abs(inner).max()
                if scale:
                    _, turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))
                    x[:, cluster] = inside @ turn[:, ::-1]
        change = np.abs(step).max()
        if change < 1e-18 or (change < 1e-14 and change >= last):
            break
        last = change
    return np.diag(x.T @ a @ x) / np.diag(x.T @ x), x / np.sqrt((x * x).sum(axis=0))


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix:
    solved in single precision, then refined to full double precision."""
    scale = np.abs(a).max() or 1.0
    _, x = np.linalg.eigh((a / scale).astype(np.float32))
    values, x = _refine(a / scale, x[:, ::-1])
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), x[:, order].astype(float)


@dataclass
class Whitening:
    rows: int  # distinct vectors that it was fitted to
    sums: list[int]  # per dimension
    components: np.ndarray  # one column each, largest variance first
    variances: np.ndarray  # along the components
    explained: np.ndarray  # share of all variance
    identity_error: float = 0.0


def _products(vectors: DataFrame, centre: list[int]) -> np.ndarray:
    """Exact sums of products of all pairs of dimensions, less ``centre``.

    Every task adds up its own rows; dimensions squared is all that is ever
    sent on."""
    dims = len(centre)

    def multiply(batches):
        total = np.zeros((dims, dims), object)
        for pdf in batches:
            x = np.array(pdf.vector.tolist(), np.int64).reshape(-1, dims) - np.array(centre)
            # Products of whole numbers are exact in doubles up to 2^53.
            exact = float(np.abs(x).max(initial=0)) ** 2 * len(x) < 2 ** 53
            total += (x.T.astype(float) @ x.astype(float)).astype(np.int64) if exact else x.T.astype(object) @ x.astype(object)
        yield pd.DataFrame({"i": np.repeat(np.arange(dims), dims), "j": np.tile(np.arange(dims), dims),
                            "product": [str(v) for v in total.ravel()]})

    sums = (vectors.mapInPandas(multiply, "i int, j int, product string")
            .groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product")).collect())
    out = np.zeros((dims, dims), object)
    for r in sums:
        out[r.i, r.j] = int(r.product)
    return out


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to the distinct ones among ``vectors``, a table with one column
    ``vector`` of whole numbers, all of one length.  None without a vector."""
    distinct = stored(vectors.distinct(), "whitening")
    sums = (distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
            .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n")).orderBy("at").collect())
    if not sums:
        return None
    n, totals = sums[0]["n"], [int(r["sum"]) for r in sums]
    # Centred at the nearest whole number all products stay exact; the rest is taken off at the end.
    centre = [round(Fraction(s, n)) for s in totals]
    left = [s - n * c for s, c in zip(totals, centre, strict=True)]
    products = _products(distinct, centre)
    covariance = np.array([[float(Fraction(n * products[i, j] - left[i] * left[j], n * n)) for j in range(len(left))]
                           for i in range(len(left))])
    values, axes = eigen(covariance)
    used = min(components, int((values > values[0] * len(values) * 1e-15).sum()))
    model = Whitening(n, totals, axes[:, :used], values[:used], values[:used] / max(np.trace(covariance), 1e-300))
    model.identity_error = _identity_error(distinct, model)
    return model


def _project(model: Whitening, vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The whitened vectors, and ``rows`` times their distance from the mean."""
    centre = np.array([round(Fraction(s, model.rows)) for s in model.sums], np.int64)
    left = np.array([s - model.rows * int(c) for s, c in zip(model.sums, centre, strict=True)], np.int64)
    near = np.array(vectors.tolist(), np.int64).reshape(-1, len(centre)) - centre
    return (near - left / model.rows) @ model.components / np.sqrt(model.variances), near.astype(object) * model.rows - left


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = len(model.variances)
    if not size:
        return 0.0

    def multiply(batches):
        total = np.zeros((size + 1, size + 1))
        for pdf in batches:
            x = _project(model, pdf.vector)[0]
            x = np.column_stack([x, np.ones(len(x))])
            total += x.T @ x
        yield pd.DataFrame({"at": np.arange(total.size), "product": total.ravel()})

    sums = vectors.mapInPandas(multiply, "at int, product double").groupBy("at").agg(F.sum("product")).orderBy("at").collect()
    total = np.array([r[1] for r in sums]).reshape(size + 1, size + 1) / model.rows
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(size)).max())


def whiten(df: DataFrame, vector: Column, components: int = 16, keep: list[str] | None = None) -> DataFrame:
    """Turn vectors into uncorrelated components of unit variance.

    ``vector`` holds whole numbers; scale floating-point ones to a grid first, so that
    sums are exact and don't depend on the order of the rows.  Returns the
    columns ``keep`` (default: all) once per component, with component (from 1), n (distinct
    vectors that the components were fitted to), deviation (summed squares of n
    times the distance from the mean, exact), whitened, explained (share of all variance) and
    identity_error (of the whole result).

    Each distinct vector counts once in the fit, however many copies there are; copies get equal
    results.  Vectors that are null, hold nulls or are not as long as most (at a tie: the
    longest) take no part.  Components without variance are left out, so a
    table of equal vectors, like an empty one, gives an empty result.  Columns
    with the added names are replaced."""
    own = [c for c in keep or df.columns if c not in ("component", "n", "deviation", "whitened", "explained", "identity_error")]
    rows = df.select(F.struct(*own).alias("own"), vector.cast("array<long>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    rows = rows.where(F.size("vector") == (usual.dims if usual else 0))
    model = fit(rows.select("vector"), components)
    size = len(model.variances) if model else 0
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("deviation string, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        white, far = _project(shared.value, vectors)
        return pd.DataFrame({"deviation": [str(d) for d in (far * far).sum(axis=1)], "whitened": list(white)})

    shares = F.array(*[F.lit(float(e)) for e in model.explained]) if size else F.array().cast("array<double>")
    return (rows.where(F.lit(size > 0)).select("own", project("vector").alias("white"))
            .select("own", F.col("white.deviation").cast("decimal(38,0)").alias("deviation"),
                    F.posexplode("white.whitened").alias("at", "whitened"))
            .select("own.*", (F.col("at") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))
