"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The covariance is summed up over the cluster; only that matrix, whose size is
set by the number of dimensions, reaches the driver.  Its eigenvectors are found
in single precision and then corrected by the matrix-multiplication iteration
of Ogita and Aishima in extended precision.  Eigenvalues too close to be told
apart that way are separated by small solves within their common subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

#: Components are cut off at this size before they become whole numbers.
LARGEST = float(1 << 50)
LONGEST_DECIMAL = 10**38
FINE = np.longdouble
#: Eigenvalues that differ by less, relative to the largest, count as equal: the matrix isn't known more exactly.
EQUAL = 1e-13


def whole_vectors(rows: DataFrame, scale: int, shift: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, x)`` with each component c as floor(scale * c) + shift.

    Rows whose vector is null, empty or has a null or non-finite component are
    left out, and so are vectors that don't have the most common length.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
    usual = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    within = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
    whole = F.transform(vector, lambda c: F.floor(within(c)).cast("long") + shift)
    return usable.where(F.size(vector) == (usual.length if usual else 0)).select(F.col(key).alias("id"), whole.alias("x"))


def _summed(rows: DataFrame, of) -> np.ndarray | None:
    """The sum over all partitions of the matrices that ``of`` makes of blocks of vectors."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = None
        for batch in batches:
            if len(batch):
                part = of(np.stack(batch["x"].to_numpy()))
                whole = part if whole is None else whole + part
        if whole is not None:
            yield pd.DataFrame({"row": np.arange(len(whole), dtype="i4"), "sums": list(whole.astype("f8"))})

    def add_rows(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"].iloc[:1], "sums": [np.stack(parts["sums"].to_numpy()).sum(axis=0)]})

    partial = rows.select("x").mapInPandas(add, "row int, sums array<double>")
    found = partial.groupBy("row").applyInPandas(add_rows, "row int, sums array<double>").toPandas().sort_values("row")
    return np.stack(found["sums"].to_numpy()) if len(found) else None


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors: the values, the better vectors and the size of the correction."""
    lack = np.eye(len(matrix), dtype=FINE) - vectors.T @ vectors
    turned = vectors.T @ (matrix @ vectors)
    values = np.diag(turned) / (1 - np.diag(lack))
    blur = 2 * (np.linalg.norm((turned - np.diag(values)).astype("f8")) + np.abs(values).max() * np.linalg.norm(lack.astype("f8")))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > max(blur, EQUAL * np.abs(values).max())
    step = np.where(apart, (turned + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
    return values, vectors + vectors @ step, float(np.abs(step).max())


def _separate(matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Turn the vectors of each cluster of close eigenvalues so that they fit the matrix within their subspace."""
    order = np.argsort(values)
    values, vectors = values[order], vectors[:, order].copy()
    close = np.diff(values) <= 1e-4 * np.abs(values).max()
    borders = np.flatnonzero(~close) + 1
    for own in np.split(np.arange(len(values)), borders):
        if len(own) > 1:
            basis, middle = vectors[:, own], values[own].mean()
            inner = basis.T @ (matrix @ basis) - middle * (basis.T @ basis)
            largest = np.abs(inner).max()
            if largest > 0:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * largest)).astype("f8"))[1]
                vectors[:, own] = basis @ turn.astype(FINE)
    return vectors


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    matrix = matrix.astype(FINE)
    size = np.abs(matrix).max()
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype("f4"))[1].astype(FINE)
    for i in range(steps):
        values, vectors, moved = refine(scaled, vectors)
        if i in (1, 3):
            vectors = _separate(scaled, values, vectors)
        elif i > 3 and moved < 1e-17:
            break
    vectors = vectors @ (1.5 * np.eye(len(matrix), dtype=FINE) - vectors.T @ vectors / 2)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    return (values[order] * size).astype("f8"), vectors.astype("f8")


def _squares(x: np.ndarray, n: int, centre: np.ndarray, rest: np.ndarray) -> list[Decimal | None]:
    """Each vector's exact sum of (n * x - S)**2, where S = n * centre + rest; null beyond 38 digits."""
    y = x - centre
    if np.abs(y).max(initial=0) * max(1, np.abs(rest).max(initial=0)) * len(centre) >= 1 << 62 or np.abs(y).max(initial=0) >= 1 << 26:
        y, rest = y.astype(object), rest.astype(object)
    own, crossed, fixed = (y * y).sum(axis=1), y @ rest, sum(int(r) ** 2 for r in rest)
    sums = (n * n * int(a) - 2 * n * int(b) + fixed for a, b in zip(own, crossed))
    return [Decimal(s) if s < LONGEST_DECIMAL else None for s in sums]


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Every vector's first ``components`` whitened components, fitted on the distinct vectors.

    Takes ``(id, x)`` with whole numbers and one number of dimensions.  Returns
    ``(id, component, n, deviation, whitened, explained, identity_error)``, one
    row per vector and component from 1: ``n`` distinct vectors, the exact sum
    over dimensions of (n * x - sum of x)**2 (null beyond 38 digits), the
    component's value, its share of the variance, and how far the covariance of
    all whitened components is from the identity at most.  Directions without
    variance give no component, so fewer than two distinct vectors give no rows.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    empty = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    fit = vectors.select("x").distinct().checkpoint()
    n = fit.count()
    if n == 0:
        return spark.createDataFrame([], empty)
    # A first centre near the data keeps all later sums small enough to be exact.
    near = np.array(fit.first().x, dtype="i8")
    offset = _summed(fit, lambda x: (x - near).sum(axis=0, dtype="i8")[None, :])[0]
    shift = [int(s) for s in offset]
    steps = [round(s / n) for s in shift]
    centre, rest = near + np.array(steps, dtype="i8"), np.array([s - n * t for s, t in zip(shift, steps)], dtype="i8")
    mean = rest.astype(FINE) / n  # of x - centre

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype("f8")
        return y.T @ y

    covariance = _summed(fit, products).astype(FINE) / n - np.outer(mean, mean)
    values, directions = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = int((values[:components] > max(trace, 0) * 1e-12).sum())
    if not kept:
        return spark.createDataFrame([], empty)
    scaled, middle = directions[:, :kept] / np.sqrt(values[:kept]), mean.astype("f8")

    def projected(x: np.ndarray) -> np.ndarray:
        return ((x - centre).astype("f8") - middle) @ scaled

    def with_ones(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([np.ones(len(x)), projected(x)])
        return w.T @ w

    sums = _summed(fit, with_ones) / n
    error = float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(kept)).max())

    @F.pandas_udf("whitened array<double>, deviation decimal(38,0)")
    def placed(x: pd.Series) -> pd.DataFrame:
        own = np.stack(x.to_numpy()).astype("i8") if len(x) else np.zeros((0, len(centre)), dtype="i8")
        return pd.DataFrame({"whitened": list(projected(own)), "deviation": pd.Series(_squares(own, n, centre, rest), dtype=object)})

    shares = F.array(*[F.lit(float(v / trace)) for v in values[:kept]])
    rows = vectors.select("id", placed("x").alias("placed")).select("id", "placed.deviation", F.posexplode("placed.whitened").alias("at", "whitened"))
    return rows.select(
        "id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
