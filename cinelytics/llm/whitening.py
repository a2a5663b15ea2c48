"""Whitening of vectors along the principal components of a table.

The components come from spectral divide and conquer. The polar factor of the covariance, shifted by its mean
eigenvalue, is 1 on the directions of greater variance and -1 on the others. That gives a projector on either side,
and both sides are split again until every part is one component. Polar factors are found by QR-based dynamically
weighted Halley iterations, which need no inverse and converge in a few steps for any shift.

Spark counts, sums and multiplies the vectors; only matrices as wide as a vector reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm.vectors import limited_vector, matrix, usual_length
from cinelytics.session import materialize

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
#: Tried in turn as shifts, in standard deviations of the eigenvalues from their mean, until none lies on an eigenvalue.
SHIFTS = (0.0, 0.11, -0.13, 0.29, -0.31, 0.53, -0.57)

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors, with the signs of its eigenvalues."""
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS  # ``low`` bounds the singular values of x from below
    while 1 - low > 10 * _EPS:
        s = low * low
        d = np.cbrt(4 * (1 - s) / s**2)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - s) / (s * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        ortho = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * ortho[:n] @ ortho[n:].T
        x, low = (x + x.T) / 2, min(1.0, low * (p + q * s) / (1 + r * s))
    return x


def _side(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of the subspace on which ``projector`` projects."""
    start = np.random.default_rng(0).standard_normal((len(projector), rank))
    return np.linalg.qr(projector @ np.linalg.qr(projector @ start)[0])[0]


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of a symmetric matrix; none if all its eigenvalues are equal."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * _EPS * abs(mean):
        return None
    for shift in SHIFTS:
        upper = (polar_factor(a - (mean + shift * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(upper))
        if 0 < rank < n and np.linalg.norm(upper @ upper - upper) < 1e-9:
            return _side(upper, rank), _side(np.eye(n) - upper, n - rank)
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    found, open_parts = [], [np.eye(len(covariance))] if len(covariance) else []
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ covariance @ basis
        halves = _halves((part + part.T) / 2) if basis.shape[1] > 1 else None
        if halves:
            open_parts += [basis @ half for half in halves]
        else:
            found.append(basis)
    vectors = np.hstack(found) if found else np.empty((0, 0))
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


class Whitening(NamedTuple):
    """``n`` different vectors with sums ``sums``; ``axes`` has a column for each component, divided by its deviation."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / max(self.n, 1)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sums of (n * x - sums)^2; null where they exceed 64 bits."""
        off = self.n * x - self.sums
        return pa.array((off**2).sum(1), mask=(off.astype(float) ** 2).sum(1) >= 2.0**63)


def _total(vectors: DataFrame, length: int, kind: str, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``of_block`` gives for each block of rows, as a flat array."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_block(matrix(b.column(0), length).astype(np.int64) + OFFSET).ravel() for b in batches if len(b))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    rows = vectors.select("x").mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> Whitening:
    """Finds the components of all different vectors, each of which counts once however often it occurs.

    Components x become floor(``scale`` * x) + ``OFFSET``. Vectors that are null, hold a null or non-finite component, or
    have another length than most take no part. Components without variance are left out, so one vector alone has none.
    """
    x = vectors.select(limited_vector(F.col(vector_col), scale).alias("x")).where("x IS NOT NULL").distinct()
    x = materialize(x, vectors.sparkSession, "whitening-vectors")
    length = usual_length(x, "x")
    x = x.where(F.size("x") == length)
    if not length:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, *sums = _total(x, length, "long", lambda b: np.r_[len(b), b.sum(0)]).tolist()
    model = Whitening(n, np.array(sums), np.zeros((length, 0)), np.zeros(0), 0.0)

    def products(block: np.ndarray) -> np.ndarray:
        off = model.centred(block)
        return off.T @ off

    covariance = _total(x, length, "double", products).reshape(length, length) / n
    values, directions = principal_components(covariance)
    kept = np.flatnonzero(values > 8 * length * _EPS * values.max(initial=0))[:components]
    model = model._replace(axes=directions[:, kept] / np.sqrt(values[kept]), explained=values[kept] / max(np.trace(covariance), _EPS))
    if not len(kept):
        return model

    def whitened_products(block: np.ndarray) -> np.ndarray:
        white = model.centred(block) @ model.axes
        return white.T @ white

    found = _total(x, length, "double", whitened_products).reshape(len(kept), len(kept)) / n
    return model._replace(identity_error=float(np.abs(found - np.eye(len(kept))).max()))


def whitened(spark: SparkSession, vector: Column, model: Whitening, scale: int = SCALE) -> Column:
    """A struct of a vector's ``deviation`` from the mean and its whitened ``values``, one for each component.

    ``deviation`` is the sum of (n * x - sums)^2 over all dimensions, null beyond 64 bits. The struct is null for vectors
    that take no part. Repeated vectors have equal results.
    """
    shared, length = spark.sparkContext.broadcast(tuple(model)), len(model.sums)

    @F.arrow_udf("deviation long, values array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        own = Whitening(*shared.value)
        x = matrix(vectors.drop_null(), length).astype(np.int64) + OFFSET
        white = own.centred(x) @ own.axes
        known = vectors.is_valid().to_numpy(zero_copy_only=False)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
        found = pa.StructArray.from_arrays([own.deviations(x), lists], ["deviation", "values"])
        return found.take(pa.array(np.cumsum(known) - 1, pa.int64(), mask=~known))

    x = limited_vector(vector, scale)
    return project.asNondeterministic()(F.when(F.size(x) == length, x))
