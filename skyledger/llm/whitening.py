"""Whitening of embeddings: coordinates without correlation and of variance 1, by falling share of the variance.

The covariance is summed over all tasks in whole numbers, so it is exact and the same in every run. Its
eigenvectors are found in single precision first and then corrected by matrix products in double precision, each
round squaring the error (Ogita and Aishima, 2018). Eigenvalues too close to tell apart are solved once more
among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.vectors import exact_product, matrix

_ROUNDS = 8
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _summed_products(vectors: DataFrame, product: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all tasks of a small square matrix that `product` makes of some of the vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + product(matrix(batch["vector"]))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("vector").mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("at")["value"].to_numpy()
    return found.reshape(int(np.sqrt(len(found))), -1)


def _runs(close: np.ndarray) -> list[np.ndarray]:
    """Neighbouring eigenvalues that are pairwise too close, in groups of two and more."""
    groups = np.split(np.arange(len(close) + 1), np.flatnonzero(~close) + 1)
    return [g for g in groups if len(g) > 1]


def eigen(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = max(np.abs(symmetric).max(initial=0), np.finfo(np.float64).tiny)
    a = symmetric / size
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.float64)
    for _ in range(_ROUNDS):
        skew, image = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        image = (image + image.T) / 2  # rounding must not pull vectors of close eigenvalues together
        values = np.diag(image) / (1 - np.diag(skew))
        error = 2 * (np.linalg.norm(image - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(skew))
        if error < len(a) * np.finfo(np.float64).eps:
            break
        gaps = values - values[:, None]
        apart = np.abs(gaps) > error
        x = x + x @ np.divide(image + values * skew, gaps, out=skew / 2, where=apart)
        for group in _runs(np.abs(np.diff(values)) <= error):
            own = np.linalg.qr(x[:, group])[0]
            middle = values[group].mean()
            inner = own.T @ (a @ own - middle * own)
            x[:, group] = own @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order] / np.linalg.norm(x[:, order], axis=0)


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Whitened coordinates of all vectors (vec_id, vector: array of whole numbers), one row per component.

    Returns (vec_id, component from 1, n, deviation, whitened, explained, identity_error): the number of vectors,
    the exact sum over the dimensions of (n * entry - sum of the entries)^2, the coordinate, the component's share
    of the variance, and how far the coordinates' covariance is from the identity at most.

    Every row counts, repeated ones and those without a vec_id too; no vector may be null, hold nulls or differ
    in length. Vectors with fewer dimensions have fewer components. Components without any variance have null
    coordinates, and a deviation that exceeds a long is null. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "vector")
    entries = vectors.select(F.posexplode("vector").alias("at", "entry"))
    sums = entries.groupBy("at").agg(F.count("*").alias("n"), F.sum("entry").alias("sum")).orderBy("at").toPandas()
    if sums.empty:
        return spark.createDataFrame([], RESULT)
    n, totals = int(sums["n"].iloc[0]), [int(s) for s in sums["sum"]]
    if sums["n"].nunique() > 1:
        raise ValueError("vectors differ in length")
    # The mean is a whole number and a rest of at most a half; products of whole numbers are exact.
    middle = np.array([(2 * s + n) // (2 * n) for s in totals])
    over = np.array([s - n * int(m) for s, m in zip(totals, middle)])
    rest = over / n

    def squares(x: np.ndarray) -> np.ndarray:
        return exact_product((x - middle).T, x - middle)

    covariance = _summed_products(vectors, squares, "long") / n - np.outer(rest, rest)
    values, axes = eigen(covariance)
    varies = values > values.max() * len(values) * np.finfo(np.float64).eps
    kept = np.flatnonzero(varies[:components])
    projection = axes[:, kept] / np.sqrt(values[kept])

    def spread(x: np.ndarray) -> np.ndarray:
        coordinates = (x - middle - rest) @ projection
        return coordinates.T @ coordinates

    off = np.abs(_summed_products(vectors, spread, "double") / n - np.eye(len(kept))).max() if len(kept) else 0.0
    width = min(components, len(values))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = matrix(batch["vector"]) - middle if len(batch) else np.zeros((0, len(middle)), dtype=np.int64)
            found = np.full((len(batch), width), np.nan)
            found[:, kept] = (centred - rest) @ projection
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"],
                    "squares": (centred * centred).sum(axis=1),
                    "cross": centred @ over,
                    "found": pa.ListArray.from_arrays(ends, pa.array(found.ravel(), from_pandas=True)),
                }
            )

    whole = "decimal(38,0)"
    count = F.lit(n).cast(whole)
    inner = (count * F.col("squares") - 2 * F.col("cross").cast(whole)).cast(whole)
    deviation = (count * inner).cast(whole) + F.lit(str(sum(int(o) ** 2 for o in over))).cast(whole)
    shares = F.array(*[F.lit(float(v)) for v in values[:width] / max(np.trace(covariance), np.finfo(np.float64).tiny)])
    rows = vectors.mapInArrow(project, "vec_id long, squares long, cross long, found array<double>")
    return rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("found").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(float(off)).alias("identity_error"),
    )
