"""Full-batch gradient descent for linear models without intercept.

Each step is one Spark job over the cached training rows: the current weights travel with
the task (they are model-sized), every task sums its rows' gradient contributions over
Arrow batches with NumPy, the partial sums are added (see :mod:`orchard.operators.partials`),
and only the summed gradient reaches the driver, which updates the weights. The plan has the same shape at
every step, so nothing is re-planned or re-compiled but the weights. Step ``t`` (from 1) uses rate ``step / sqrt(t)``; from the second step on, the
loop stops after an update whose change has length below ``tol * max(|w|, 1)``.

- least squares: ``w <- w - rate * mean((w.x - y) x)`` over dense ``features``;
- linear SVM (hinge loss, L2): with ``z = 2y - 1``,
  ``w <- (1 - reg * rate) w + rate * mean(z x [z (w.x) < 1])`` over sparse rows
  (``indices``, ``values``), touching only the non-zero entries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.vectors import dot, lit_array, sparse_dot
from orchard.operators.partials import sum_partials


@dataclass
class LinearModel:
    """Weights of a linear model without intercept; ``kind`` is 'least_squares' or 'svm'."""

    kind: str
    weights: list[float]
    iterations: int

    def margin_dense(self, features: Column) -> Column:
        return dot(features, lit_array(self.weights))

    def margin_sparse(self, indices: Column, values: Column) -> Column:
        return sparse_dot(indices, values, lit_array(self.weights))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(self.kind, self.iterations, j, float(w)) for j, w in enumerate(self.weights)]
        spark.createDataFrame(rows, "kind string, iterations int, feature int, weight double").coalesce(
            1
        ).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        rows = spark.read.parquet(path).orderBy("feature").collect()
        return LinearModel(rows[0]["kind"], [r["weight"] for r in rows], rows[0]["iterations"])


def _converged(t: int, old: np.ndarray, new: np.ndarray, tol: float) -> bool:
    return t >= 2 and float(np.linalg.norm(new - old)) < tol * max(float(np.linalg.norm(new)), 1.0)


def _sum_partials(data: DataFrame, step_fn, width: int) -> tuple[np.ndarray, float]:
    """Sum ``step_fn``'s per-batch rows ``[loss, g...]`` over all tasks."""
    total = sum_partials(data, step_fn, width + 1)
    return total[1:], float(total[0])


def _dense_block(batch, width: int):
    import pyarrow as pa
    import pyarrow.compute as pc

    feats = batch.column("features")
    flat = np.asarray(pc.list_flatten(feats).to_numpy(zero_copy_only=False), dtype=float)
    return flat.reshape(-1, width), np.asarray(batch.column("label").to_numpy(zero_copy_only=False), dtype=float)


def _least_squares_step(w: np.ndarray, width: int):
    import pyarrow as pa
    import pyarrow.compute as pc

    def step(batches):
        g = np.zeros(width)
        loss = 0.0
        for b in batches:
            if b.num_rows == 0:
                continue
            x, y = _dense_block(b, width)
            r = x @ w - y
            g += x.T @ r
            loss += float(r @ r)
        yield pa.RecordBatch.from_pydict({"v": [[loss] + g.tolist()]})

    return step


def least_squares(rows: DataFrame, width: int, iterations: int = 100, step: float = 1.0,
                  tol: float = 1e-3) -> LinearModel:
    """Fit on ``label double, features array<double>``."""
    data = rows.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        w = np.zeros(width)
        done = 0
        for t in range(1, iterations + 1):
            g, _ = _sum_partials(data, _least_squares_step(w, width), width)
            new = w - (step / math.sqrt(t)) * g / max(n, 1)
            done = t
            stop = _converged(t, w, new, tol)
            w = new
            if stop:
                break
        return LinearModel("least_squares", w.tolist(), done)
    finally:
        data.unpersist()


def _svm_step(w: np.ndarray, width: int):
    import pyarrow as pa
    import pyarrow.compute as pc

    def step(batches):
        g = np.zeros(width)
        for b in batches:
            if b.num_rows == 0:
                continue
            idx_col, val_col = b.column("indices"), b.column("values")
            idx = np.asarray(pc.list_flatten(idx_col).to_numpy(zero_copy_only=False), dtype=np.int64)
            val = np.asarray(pc.list_flatten(val_col).to_numpy(zero_copy_only=False), dtype=float)
            lengths = np.asarray(pc.list_value_length(idx_col).to_numpy(zero_copy_only=False), dtype=np.int64)
            row_of = np.repeat(np.arange(b.num_rows), lengths)
            z = np.asarray(b.column("z").to_numpy(zero_copy_only=False), dtype=float)
            margin = z * np.bincount(row_of, weights=val * w[idx], minlength=b.num_rows)
            active = (margin < 1.0)[row_of]
            g += np.bincount(idx[active], weights=(z[row_of] * val)[active], minlength=width)
        yield pa.RecordBatch.from_pydict({"v": [[0.0] + g.tolist()]})

    return step


def svm(rows: DataFrame, width: int, iterations: int = 100, step: float = 1.0, reg: float = 0.01,
        tol: float = 1e-3) -> LinearModel:
    """Fit on ``label double (0/1), indices array<int>, values array<double>``."""
    data = rows.select(
        (F.col("label") * 2 - 1).alias("z"), "indices", "values"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        w = np.zeros(width)
        done = 0
        for t in range(1, iterations + 1):
            g, _ = _sum_partials(data, _svm_step(w, width), width)
            rate = step / math.sqrt(t)
            new = (1.0 - reg * rate) * w + rate * g / max(n, 1)
            done = t
            stop = _converged(t, w, new, tol)
            w = new
            if stop:
                break
        return LinearModel("svm", w.tolist(), done)
    finally:
        data.unpersist()
