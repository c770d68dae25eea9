"""Multinomial naive Bayes in closed form, with class labels kept as their own values.

Fitting is one grouped aggregate: per label, the row count and the per-feature sums
(partially aggregated in every task, so one row per label and task is shuffled). With
``n`` rows, ``C`` labels, ``D`` features and smoothing ``l``::

    prior(c)    = (n_c + l) / (n + C l)
    theta(c, j) = (s_cj + l) / (s_c + D l)

The model is ``C x D`` numbers. Prediction picks the label maximising
``ln prior(c) + sum_j x_j ln theta(c, j)``, ties to the smaller label. A small model is
written into a column expression, so scoring needs no join and no Python. A larger one is a
table, joined with the features that are present in each row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.vectors import lit_array

# Largest model (labels x features) that is written into scoring expressions.
MAX_INLINE_VALUES = 10_000


@dataclass
class BayesModel:
    labels: list[float]
    priors: list[float]
    thetas: list[list[float]]
    n_rows: int

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per (label, feature): prior and theta as probabilities."""
        rows = [
            (float(c), j, float(p), float(t))
            for c, p, th in zip(self.labels, self.priors, self.thetas)
            for j, t in enumerate(th)
        ]
        return spark.createDataFrame(rows, "label double, feature int, prior double, theta double")

    def predict(self, features: Column) -> Column:
        """The predicted label value for an array<double> of counts."""
        scored = []
        for c, p, th in zip(self.labels, self.priors, self.thetas):
            logs = lit_array([math.log(t) for t in th])
            s = F.lit(math.log(p)) + F.aggregate(
                F.zip_with(features, logs, lambda x, lt: x * lt), F.lit(0.0), lambda a, v: a + v
            )
            scored.append(F.struct(s.alias("s"), F.lit(float(c)).alias("label")))
        arr = F.array(*scored)
        best = F.aggregate(
            arr, F.element_at(arr, 1), lambda acc, x: F.when(x["s"] > acc["s"], x).otherwise(acc)
        )
        return best["label"]

    def score(self, rows: DataFrame, keys: list[str], max_inline_values: int = MAX_INLINE_VALUES) -> DataFrame:
        """``rows`` with their ``prediction``; ``keys`` identify a row. Both ways predict alike."""
        if len(self.labels) * len(self.thetas[0]) <= max_inline_values:
            return rows.withColumn("prediction", self.predict(F.col("features")))
        spark = rows.sparkSession
        table = self.table(spark).select("feature", "label", F.log("theta").alias("log_theta"))
        present = rows.select(*keys, F.posexplode("features").alias("feature", "value")).where("value != 0")
        sums = present.join(table, "feature").groupBy(*keys, "label").agg(F.sum(F.col("value") * F.col("log_theta")).alias("s"))
        priors = spark.createDataFrame([(float(c), math.log(p)) for c, p in zip(self.labels, self.priors)], "label double, log_prior double")
        # The smallest of (-score, label) has the highest score, ties to the smaller label.
        order = F.struct((-(F.col("s") + F.col("log_prior"))).alias("s"), "label")
        best = sums.join(F.broadcast(priors), "label").groupBy(*keys).agg(F.min(order)["label"].alias("prediction"))
        # Rows without any feature go by the priors alone.
        likeliest = min(zip(self.priors, self.labels), key=lambda c: (-c[0], c[1]))[1]
        return rows.join(best, keys, "left").withColumn("prediction", F.coalesce("prediction", F.lit(float(likeliest))))

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).withColumn("n_rows", F.lit(self.n_rows)).coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BayesModel":
        rows = spark.read.parquet(path).orderBy("label", "feature").collect()
        labels = sorted({r["label"] for r in rows})
        priors = [next(r["prior"] for r in rows if r["label"] == c) for c in labels]
        thetas = [[r["theta"] for r in rows if r["label"] == c] for c in labels]
        return BayesModel(labels, priors, thetas, rows[0]["n_rows"] if rows else 0)


def fit(rows: DataFrame, width: int, smoothing: float = 1.0) -> BayesModel:
    """Fit on ``label double, features array<double>`` (non-negative features)."""
    sums = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("features")[j]) for j in range(width)]).alias("s"),
    ).orderBy("label").collect()
    n = sum(r["n"] for r in sums)
    C = len(sums)
    labels, priors, thetas = [], [], []
    for r in sums:
        labels.append(float(r["label"]))
        priors.append((r["n"] + smoothing) / (n + C * smoothing))
        total = sum(r["s"])
        thetas.append([(s + smoothing) / (total + width * smoothing) for s in r["s"]])
    return BayesModel(labels, priors, thetas, n)
