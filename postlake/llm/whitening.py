"""Whitening of embeddings with components found by spectral divide and conquer.

The sums and the covariance of all different vectors are added up in Spark's tasks. The covariance is small, a number
for each pair of dimensions. Its eigenvectors are found by dividing: the polar factor of the covariance, shifted by a
value between its eigenvalues, is 1 on the eigenvectors above and -1 on those below, which gives a projector on each
side. Each half is divided again. Polar factors come from dynamically weighted Halley steps (QDWH), which need only QR
and Cholesky factors. The components are then sent to the tasks, which whiten every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.tables import stored

STEPS = 64  # of the grid that entries are put on, in one unit
SHIFT = 1_000_000
LARGEST = 2.0**50  # steps from zero, as far as a double tells neighbouring steps apart
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without the eigenvalue 0."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = max(1 / np.linalg.norm(np.linalg.inv(x)), EPS**2)  # no singular value is smaller
    for _ in range(30):
        square = min(low * low, 1.0)
        d = np.cbrt(4 * (1 - square) / square**2)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:
            both, _ = np.linalg.qr(np.concatenate([np.sqrt(r) * x, np.eye(n)]))
            new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        else:
            half = np.linalg.cholesky(np.eye(n) + r * x.T @ x)
            new = q / r * x + (p - q / r) * np.linalg.solve(half.T, np.linalg.solve(half, x.T)).T
        new = (new + new.T) / 2
        low = min(low * (p + q * square) / (1 + r * square), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 10 * EPS and moved < np.cbrt(EPS) / 10:
            break
    return x


def eigenvectors(a: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns; equal eigenvalues have any basis of their space."""
    return _divide((a + a.T) / 2, np.linalg.norm(a))


def _divide(a: np.ndarray, scale: float) -> np.ndarray:
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n))
    if n == 1 or spread <= 4 * EPS * scale:
        return np.eye(n)
    start = np.random.default_rng(n).standard_normal((n, n))
    best: tuple[float, np.ndarray, int] = (np.inf, np.eye(n), 0)
    # The median of the diagonal divides into halves. A shift that hits an eigenvalue leaves a rest; others follow.
    for shift in (np.median(np.diag(a)), middle, *(middle + spread * f / n for f in (0.11, -0.13, 0.29, -0.31, 0.53, -0.57))):
        try:
            above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        except np.linalg.LinAlgError:
            continue
        k = int(round(np.trace(above)))
        if not 0 < k < n:
            continue
        basis = start
        for _ in range(2):
            basis, _ = np.linalg.qr(np.concatenate([above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:]], 1))
        rest = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
        best = min(best, (rest, basis, k), key=lambda b: b[0])
        if rest <= 8 * n * EPS * scale:
            break
    rest, basis, k = best
    if not k:
        return np.eye(n)  # no shift tells the eigenvalues apart
    turned = basis.T @ a @ basis
    parts = [slice(0, k), slice(k, n)]
    return np.concatenate([basis[:, p] @ _divide((turned[p, p] + turned[p, p].T) / 2, scale) for p in parts], 1)


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit vectors (as columns) of the ``most`` strongest components with any variance."""
    vectors = eigenvectors(covariance)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > len(covariance) * EPS * max(np.trace(covariance), 0)]
    return values[order], vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = None, 0
    for batch in batches:
        if len(batch):
            total, n = _matrix(batch["x"]).sum(0) + (0 if total is None else total), n + len(batch)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), n))], ["i", "s", "n"])


def _products(centre: np.ndarray, weights: np.ndarray | None):
    """Sums of products of all pairs of centred dimensions, or of their projections by ``weights``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                y = _matrix(batch["x"]) - centre
                y = y if weights is None else y @ weights
                total = y.T @ y + (0 if total is None else total)
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    return run


def covariance(vectors: DataFrame, centre: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the ``n`` vectors x, or of their projections, in as many numbers as there are pairs of dimensions."""
    size = len(centre) if weights is None else weights.shape[1]
    found = vectors.select("x").mapInArrow(_products(centre, weights), "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros((size, size))
    out[found["i"].to_numpy(), found["j"].to_numpy()] = found["v"].to_numpy()
    return out / n


def _deviation(x: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """Sum of (n * x - sums) ** 2 over the dimensions, exactly."""
    far = float(np.abs(x - sums / n).max(initial=0)) * n + 1
    if far**2 * x.shape[1] < 2**62 and n * float(np.abs(x).max(initial=0)) < 2**62:
        return pa.array(((x * n - sums) ** 2).sum(1)).cast(pa.decimal128(38, 0))
    exact = ((x.astype(object) * n - sums.astype(object)) ** 2).sum(1)
    return pa.array([int(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))


def _whiten(sums: np.ndarray, n: int, weights: np.ndarray, explained: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = weights.shape[1]
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = _matrix(batch["x"])
            row = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [batch["vec_id"].take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), _deviation(x, sums, n).take(row)]
            columns += [pa.array(((x - sums / n) @ weights).ravel()), pa.array(np.tile(explained, len(x)))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    return run


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the entries on a grid of whole numbers, for the vectors that can be whitened.

    Left out are null vectors, those with null, infinite or not-a-number entries or entries beyond LARGEST steps, and
    those that have another size than most (of sizes equally frequent, than the largest).
    """
    steps = F.transform("embedding", lambda c: c.cast("double") * STEPS)
    good = F.forall(steps, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))  # not-a-number is above all others
    kept = embeddings.select(F.col("vec_id").cast("long"), "embedding").filter(good & (F.size("embedding") > 0))
    size = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kept = kept.filter(F.size("embedding") == (size["size"] if size else 0))
    return kept.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("x"))


def whiten(embeddings: DataFrame, most: int = 16) -> DataFrame:
    """Vectors in ``embeddings`` (vec_id, embedding) on their ``most`` strongest components, each with variance 1.

    One row per vector and component, numbered from 1: vec_id, component, n (different vectors, to which mean and
    components are fitted), deviation (n * n times the squared distance from their mean, exact), whitened, explained
    (the component's share of all variance) and identity_error (how far the covariance of the different whitened vectors
    is from the identity at most). Components without variance have no rows, so neither has a table of equal vectors.
    """
    spark = embeddings.sparkSession
    vectors = grid_vectors(embeddings)
    different = stored(vectors.select("x").distinct(), "different-vectors")
    found = different.mapInArrow(_sums, "i long, s long, n long").groupBy("i").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).orderBy("i").toArrow()
    sums, n = found["s"].to_numpy(), found["n"][0].as_py() if len(found) else 0
    if n:
        spread = covariance(different, sums / n, n)
        values, directions = components(spread, most)
        weights, explained = directions / np.sqrt(values), values / np.trace(spread)
    if not n or not len(values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    error = np.abs(covariance(different, sums / n, n, weights) - np.eye(len(values))).max()
    out = vectors.mapInArrow(_whiten(sums, n, weights, explained), "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")
    return out.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(float(error)).alias("identity_error"))
