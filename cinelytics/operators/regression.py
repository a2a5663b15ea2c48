"""Least-squares models fitted by gradient descent on distributed data.

For least squares the full-batch gradient ``mean((w·x − y) x)`` equals ``G w − b`` with
``G = mean(x xᵀ)`` and ``b = mean(x y)``. For a few numeric columns, one aggregation over
the data yields both, and a 3,000-step descent costs one scan instead of 3,000. One-hot
features are too many for that, so their gradient is added up in one aggregation per step.
Test metrics for many candidate weights are evaluated together in one more scan.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Moments:
    """Sufficient statistics of a least-squares problem: mean(x xᵀ), mean(x y), mean(y²), n."""

    n: int
    gram: np.ndarray
    b: np.ndarray
    yy: float

    @property
    def dim(self) -> int:
        return len(self.b)

    def gradient(self, w: np.ndarray) -> np.ndarray:
        return self.gram @ w - self.b

    def mse(self, w: np.ndarray) -> float:
        """mean((w·x − y)²) from the moments."""
        return float(w @ self.gram @ w - 2.0 * w @ self.b + self.yy)


class SparseRows:
    """A table of sparse features ``(indices, values)`` with ``dim`` columns, and a ``label``.

    The rows are kept on the executors as arrays, since every descent step reads them; lost ones are read again.
    """

    def __init__(self, rows: DataFrame, dim: int) -> None:
        self.dim, self.context = dim, rows.sparkSession.sparkContext
        blocks = rows.select("indices", "values", "label").mapInArrow(_pickled_blocks, "block binary").rdd
        self.blocks = blocks.map(lambda r: pickle.loads(r["block"])).persist(StorageLevel.MEMORY_AND_DISK)

    def gradient(self, w: np.ndarray) -> np.ndarray:
        """mean((w·x − y) x): tasks add up their rows, and each other's sums, so that few sums reach the driver."""
        shared, dim = self.context.broadcast(w), self.dim

        def add_rows(total: np.ndarray, block: tuple) -> np.ndarray:
            row, features, values, labels = block
            error = np.bincount(row, shared.value[features] * values, len(labels)) - labels
            return total + np.append(np.bincount(features, error[row] * values, dim), len(labels))

        total = self.blocks.treeAggregate(np.zeros(dim + 1), add_rows, np.add)
        shared.unpersist()
        return total[:-1] / max(total[-1], 1)


def _pickled_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row numbers, features and values of all entries of a batch, and the labels of its rows."""
    for batch in batches:
        indices, values, labels = batch.columns
        row = np.repeat(np.arange(len(batch)), np.diff(indices.offsets.to_numpy()))
        block = row, indices.flatten().to_numpy(), values.flatten().to_numpy(), labels.to_numpy()
        yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})


def _moment_sums(features: list[str], label: str) -> list[Column]:
    d = len(features)
    xs = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}") for i in range(d) for j in range(i, d)]
    return aggs + [F.sum(xs[i] * y).alias(f"b_{i}") for i in range(d)]


def _moments_of(r: Row, d: int) -> Moments:
    n = max(r["n"], 1)
    gram = np.array([[(r[f"g_{min(i, j)}_{max(i, j)}"] or 0.0) / n for j in range(d)] for i in range(d)])
    return Moments(r["n"], gram, np.array([(r[f"b_{i}"] or 0.0) / n for i in range(d)]), (r["yy"] or 0.0) / n)


def dense_moments(df: DataFrame, features: list[str], label: str) -> Moments:
    """Moments of dense numeric columns, in one aggregation."""
    return _moments_of(df.agg(*_moment_sums(features, label)).first(), len(features))


def moments_by_fold(df: DataFrame, features: list[str], label: str, fold: Column, folds: int) -> list[Moments]:
    """Moments of each of a few folds, numbered from 0, in one aggregation."""
    rows = {r["fold"]: r for r in df.groupBy(fold.alias("fold")).agg(*_moment_sums(features, label)).collect()}
    d = len(features)
    return [_moments_of(rows[k], d) if k in rows else Moments(0, np.zeros((d, d)), np.zeros(d), 0.0) for k in range(folds)]


def pooled(parts: list[Moments]) -> Moments:
    """The moments of several tables taken together."""
    n = sum(m.n for m in parts)
    share = [m.n / max(n, 1) for m in parts]
    return Moments(n, sum(s * m.gram for s, m in zip(share, parts)), sum(s * m.b for s, m in zip(share, parts)), sum(s * m.yy for s, m in zip(share, parts)))


@dataclass
class DescentRun:
    """Weights after every iteration of a gradient descent, and where it stopped."""

    weights: list[np.ndarray] = field(default_factory=list)

    @property
    def iterations(self) -> int:
        return len(self.weights)

    @property
    def final(self) -> np.ndarray:
        return self.weights[-1]


def decayed_descent(m: Moments | SparseRows, step: float, max_iterations: int, tolerance: float = 0.001,
                    l2: float = 0.0) -> DescentRun:
    """Full-batch descent from 0 with step ``step / √t``; optional L2 shrinkage.

    Stops after ``max_iterations``, or after the first iteration t ≥ 2 whose weight change
    has Euclidean norm below ``tolerance × max(‖w_t‖, 1)``.
    """
    run = DescentRun()
    w = np.zeros(m.dim)
    with np.errstate(all="ignore"):
        for t in range(1, max_iterations + 1):
            g = m.gradient(w)
            eta = step / math.sqrt(t)
            w_new = w * (1.0 - eta * l2) - eta * g
            run.weights.append(w_new)
            if t >= 2 and np.linalg.norm(w_new - w) < tolerance * max(np.linalg.norm(w_new), 1.0):
                break
            w = w_new
    return run


def least_squares(m: Moments) -> np.ndarray:
    """The exact minimiser of mean((w·x − y)²) from the normal equations."""
    return np.linalg.lstsq(m.gram, m.b, rcond=None)[0]


def finite_or_null(x: float) -> float | None:
    return float(x) if x is not None and math.isfinite(x) else None


def log_error_metrics(df: DataFrame, predictions: dict[str, Column], actual: Column) -> DataFrame:
    """One row with, per named prediction, n, mse, mae, rmsle and n_invalid (prediction ≤ −1).

    All candidates are scored in one scan. ``rmsle`` is null when any prediction is at
    most −1, never a mean over the valid rows only.
    """
    y = actual.cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, p in predictions.items():
        aggs += [
            F.avg((p - y) * (p - y)).alias(f"{name}__mse"),
            F.avg(F.abs(p - y)).alias(f"{name}__mae"),
            F.avg(F.when(p > -1, F.pow(F.log1p(p) - F.log1p(y), 2))).alias(f"{name}__msle"),
            F.count_if(~(p > -1)).alias(f"{name}__invalid"),
        ]
    return df.agg(*aggs)


def sparse_dot_udf(weights: np.ndarray):
    """A vectorised UDF computing w·x for sparse ``(indices, values)`` columns with fixed weights."""
    w = np.asarray(weights, dtype=float)

    @F.pandas_udf(T.DoubleType())
    def dot(indices: pd.Series, values: pd.Series) -> pd.Series:
        lengths = indices.map(len).to_numpy()
        if lengths.sum() == 0:
            return pd.Series(np.zeros(len(indices)))
        idx = np.concatenate(indices.to_numpy()).astype(int)
        val = np.concatenate(values.to_numpy()).astype(float)
        row = np.repeat(np.arange(len(indices)), lengths)
        return pd.Series(np.bincount(row, weights=w[idx] * val, minlength=len(indices)))

    return dot
