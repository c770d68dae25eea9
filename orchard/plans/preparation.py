"""Data preparation, metrics and fixed-parameter scoring over the parsed line tables.

These jobs work on valid rows only; lines that do not parse are skipped here (the scan
jobs write them to quarantine). Splits, mini-batches and masks are keyed draws on
``(file, line_no)``, so they do not change with partitioning or re-runs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.keyed import keyed_uniform_sql
from orchard.functions.vectors import nearest_centre
from orchard.operators import neural as NN
from orchard.operators import prepare as P
from orchard.operators.correlation import correlations
from orchard.plans.scans import SCAN_DENSE_LINES_SQL, SCAN_POINT_LINES_SQL
from orchard.sources import lines as L

SPLIT_FRACTIONS = (0.7, 0.3)
SPLIT_SEED = 21
BATCH_SIZE = 100
EPOCHS = 10
BATCH_SEED = 11
MASK_FRACTION = 0.3
MASK_SEED = 5
# The centres that the fixed-centre k-means reports use, numbered from 0.
GIVEN_CENTRES = [(0, 0, 0, 0, 0), (9, 9, 9, 9, 9), (0, 9, 0, 9, 0)]
# Scoring dropout fraction of the fixed network.
GIVEN_DROPOUT = 0.2


def valid(spark: SparkSession, parsed: DataFrame, name: str) -> DataFrame:
    """Valid rows of ``parsed``, written once (with the quarantined lines) and read back.

    Writing evaluates the parse a single time; every later pass reads typed columns.
    """
    return L.scan(spark, parsed, name).rows


def dense_rows(spark: SparkSession, tables: str) -> DataFrame:
    return valid(spark, L.parse_dense_lines(L.read_lines(spark, tables, "dense_lines")), "dense_lines")


def point_rows(spark: SparkSession, tables: str) -> DataFrame:
    return valid(spark, L.parse_point_lines(L.read_lines(spark, tables, "point_lines")), "point_lines")


def keyed_train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    rows = dense_rows(spark, tables)
    train_fraction = SPLIT_FRACTIONS[0] / sum(SPLIT_FRACTIONS)
    return rows.select("file", "line_no", P.split_side(SPLIT_SEED, ["file", "line_no"], train_fraction).alias("side"))


def minibatch_assignment(spark: SparkSession, tables: str) -> DataFrame:
    return P.minibatches(dense_rows(spark, tables), BATCH_SIZE, EPOCHS, BATCH_SEED).select(
        "file", "line_no", F.col("epoch").cast("int").alias("epoch"), "batch"
    )


def scaled_dense_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Dense rows with the label and all 8 features scaled to [0, 1]."""
    return P.minmax_scale(dense_rows(spark, tables), 8, scale_label=True)


def minmax_scale_columns(spark: SparkSession, tables: str) -> DataFrame:
    return scaled_dense_rows(spark, tables).select("file", "line_no", "label", "features")


def column_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """How the label (column 0) and the features (columns 1 to 8) go together, by value and by rank."""
    columns = F.concat(F.array("label"), "features").alias("columns")
    rows = dense_rows(spark, tables).select("file", "line_no", columns)
    return correlations(rows, ["file", "line_no"], "columns", 9)


def masking_noise(spark: SparkSession, tables: str) -> DataFrame:
    return P.mask_features(dense_rows(spark, tables), MASK_FRACTION, MASK_SEED).select(
        "file", "line_no", "label", "features"
    )


def vector_mean(spark: SparkSession, tables: str) -> DataFrame:
    return P.vector_mean(point_rows(spark, tables), 5)


# The fixed linear predictor that the error report scores: intercept, then weights.
GIVEN_INTERCEPT = 2.5
GIVEN_WEIGHTS = (0.5, 0.25, 0.25, 0.0, 0.0, 0.0, 0.0, 0.0)


def regression_error_metrics(spark: SparkSession, tables: str) -> DataFrame:
    rows = dense_rows(spark, tables)
    pred = F.lit(GIVEN_INTERCEPT) + sum(
        (F.col("features")[j] * F.lit(w) for j, w in enumerate(GIVEN_WEIGHTS) if w != 0.0), F.lit(0.0)
    )
    err = pred - F.col("label")
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(err * err).alias("sse")).select(
        "n_rows", "sse", (F.col("sse") / F.col("n_rows")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"),
    )


def kmeans_assign_given_centres(spark: SparkSession, tables: str) -> DataFrame:
    nearest = nearest_centre(F.col("features"), GIVEN_CENTRES)
    return point_rows(spark, tables).select("file", "line_no", nearest.alias("n")).select(
        "file", "line_no", "n.cluster", "n.sq_distance"
    )


def kmeans_cost_given_centres(spark: SparkSession, tables: str) -> DataFrame:
    assigned = kmeans_assign_given_centres(spark, tables)
    return assigned.agg(F.count(F.lit(1)).alias("n_points"), F.sum("sq_distance").alias("cost"))


def given_network(dropout: float = 0.0) -> NN.Network:
    """The fixed 8-3-1 network: sigmoid hidden layer, linear output."""
    w0 = np.array([[((u + 2 * c) % 5 - 2) / 10 for c in range(9)] for u in range(3)])
    w1 = np.array([[(c - 1.5) / 2 for c in range(4)]])
    return NN.Network([w0, w1], activation="sigm", output="linear", dropout=dropout)


def nn_forward_given_weights(spark: SparkSession, tables: str) -> DataFrame:
    net = given_network()
    acts = NN.forward(net, F.col("features"))
    out = acts[-1][0]
    return scaled_dense_rows(spark, tables).select(
        "file", "line_no", acts[0].alias("hidden"), out.alias("output"), (F.col("label") - out).alias("error")
    )


def nn_loss_given_weights(spark: SparkSession, tables: str) -> DataFrame:
    return NN.loss_table(scaled_dense_rows(spark, tables), given_network())


def nn_batch_gradient_given_weights(spark: SparkSession, tables: str) -> DataFrame:
    return NN.gradient_table(scaled_dense_rows(spark, tables), given_network())


def nn_predict_given_weights(spark: SparkSession, tables: str) -> DataFrame:
    net = given_network(GIVEN_DROPOUT)
    pred = NN.forward(net, F.col("features"))[-1][0]
    return scaled_dense_rows(spark, tables).select(
        "file", "line_no", "label", "features", pred.alias("prediction"), (F.col("label") - pred).alias("error")
    )


# ---- the same results in DuckDB SQL -------------------------------------------------

_DENSE = f"dense AS ({SCAN_DENSE_LINES_SQL})"
_POINTS = f"pts AS ({SCAN_POINT_LINES_SQL})"

KEYED_TRAIN_TEST_SPLIT_SQL = f"""
WITH {_DENSE}
SELECT file, line_no,
       CASE WHEN {keyed_uniform_sql(SPLIT_SEED, ['file', 'line_no'])} < 0.7 THEN 'train' ELSE 'test' END AS side
FROM dense
"""

MINIBATCH_ASSIGNMENT_SQL = f"""
WITH {_DENSE},
b AS (SELECT greatest(1, CAST(floor(count(*) / {BATCH_SIZE}) AS BIGINT)) AS nb FROM dense),
e AS (SELECT CAST(unnest(range(1, {EPOCHS + 1})) AS INTEGER) AS epoch)
SELECT file, line_no, epoch,
       CAST(least(floor({keyed_uniform_sql(BATCH_SEED, ['epoch', 'file', 'line_no'])} * nb), nb - 1) AS INTEGER) AS batch
FROM dense, b, e
"""


def _minmax_sql(scale_label: bool) -> str:
    lab = "CASE WHEN hl = ll THEN 0.5 ELSE (label - ll) / (hl - ll) END" if scale_label else "label"
    return f"""{_DENSE},
r AS (SELECT min(label) AS ll, max(label) AS hl,
             {', '.join(f'min(features[{j + 1}]) AS l{j}, max(features[{j + 1}]) AS h{j}' for j in range(8))}
      FROM dense),
scaled AS (
  SELECT file, line_no, {lab} AS label,
         [{', '.join(f'CASE WHEN h{j} = l{j} THEN 0.5 ELSE (features[{j + 1}] - l{j}) / (h{j} - l{j}) END' for j in range(8))}] AS features
  FROM dense, r
)"""


MINMAX_SCALE_COLUMNS_SQL = f"WITH {_minmax_sql(True)} SELECT file, line_no, label, features FROM scaled"

MASKING_NOISE_SQL = f"""
WITH {_DENSE}
SELECT file, line_no, label,
       list_transform(features, lambda v, i:
         CASE WHEN {keyed_uniform_sql(MASK_SEED, ['file', 'line_no', 'i - 1'])} < {MASK_FRACTION} THEN 0.0 ELSE v END
       ) AS features
FROM dense
"""

VECTOR_MEAN_SQL = f"""
WITH {_POINTS}
SELECT count(*) AS n, [{', '.join(f'avg(features[{j + 1}])' for j in range(5))}] AS mean FROM pts
"""

REGRESSION_ERROR_METRICS_SQL = f"""
WITH {_DENSE},
e AS (SELECT 2.5 + 0.5 * features[1] + 0.25 * features[2] + 0.25 * features[3] - label AS err FROM dense)
SELECT count(*) AS n_rows, sum(err * err) AS sse, sum(err * err) / count(*) AS mse,
       sqrt(sum(err * err) / count(*)) AS rmse
FROM e
"""


def _dist_sql(c) -> str:
    return " + ".join(f"(features[{j + 1}] - {float(v)}) * (features[{j + 1}] - {float(v)})" for j, v in enumerate(c))


KMEANS_ASSIGN_GIVEN_CENTRES_SQL = f"""
WITH {_POINTS},
d AS (SELECT file, line_no, [{', '.join(_dist_sql(c) for c in GIVEN_CENTRES)}] AS ds FROM pts)
SELECT file, line_no, CAST(list_position(ds, list_min(ds)) - 1 AS INTEGER) AS cluster, list_min(ds) AS sq_distance
FROM d
"""

KMEANS_COST_GIVEN_CENTRES_SQL = f"""
WITH a AS ({KMEANS_ASSIGN_GIVEN_CENTRES_SQL})
SELECT count(*) AS n_points, sum(sq_distance) AS cost FROM a
"""


def _nn_sql(dropout: float) -> str:
    net = given_network()
    w0, w1 = net.weights
    hidden = [
        "1 / (1 + exp(-(" + " + ".join([f"{w0[u, 0]}"] + [f"{w0[u, c]} * features[{c}]" for c in range(1, 9)]) + ")))"
        for u in range(3)
    ]
    keep = 1.0 - dropout
    out = " + ".join([f"{w1[0, 0]}"] + [f"{w1[0, c]} * {keep} * h[{c}]" for c in range(1, 4)])
    return f"""{_minmax_sql(True)},
fw AS (SELECT file, line_no, label, features, [{', '.join(hidden)}] AS h FROM scaled),
nn AS (SELECT *, {out} AS output FROM fw)"""


NN_FORWARD_GIVEN_WEIGHTS_SQL = f"""
WITH {_nn_sql(0.0)}
SELECT file, line_no, h AS hidden, output, label - output AS error FROM nn
"""

NN_LOSS_GIVEN_WEIGHTS_SQL = f"""
WITH {_nn_sql(0.0)}
SELECT count(*) AS n_rows, 0.5 * avg((label - output) * (label - output)) AS loss FROM nn
"""

NN_PREDICT_GIVEN_WEIGHTS_SQL = f"""
WITH {_nn_sql(GIVEN_DROPOUT)}
SELECT file, line_no, label, features, output AS prediction, label - output AS error FROM nn
"""


def _gradient_sql() -> str:
    net = given_network()
    w1 = net.weights[1]
    rows = []
    for c in range(4):
        x = "1.0" if c == 0 else f"h[{c}]"
        rows.append(f"SELECT 1 AS layer, 0 AS unit, {c} AS input, avg(d2 * {x}) AS gradient FROM g")
    for u in range(3):
        for c in range(9):
            x = "1.0" if c == 0 else f"features[{c}]"
            d1 = f"(d2 * {w1[0, u + 1]} * h[{u + 1}] * (1 - h[{u + 1}]))"
            rows.append(f"SELECT 0 AS layer, {u} AS unit, {c} AS input, avg({d1} * {x}) AS gradient FROM g")
    body = "\nUNION ALL ".join(rows)
    return f"""
WITH {_nn_sql(0.0)},
g AS (SELECT features, h, -(label - output) AS d2 FROM nn),
grads AS ({body})
SELECT CAST(layer AS INTEGER) AS layer, CAST(unit AS INTEGER) AS unit, CAST(input AS INTEGER) AS input, gradient
FROM grads
"""


NN_BATCH_GRADIENT_GIVEN_WEIGHTS_SQL = _gradient_sql()

COLUMN_CORRELATIONS_SQL = f"""
WITH cells AS (SELECT file, line_no, unnest(range(9)) AS c, unnest(list_prepend(label, features)) AS v
               FROM ({SCAN_DENSE_LINES_SQL})),
ranked AS (SELECT *, rank() OVER (PARTITION BY c ORDER BY v) + (count(*) OVER (PARTITION BY c, v) - 1) / 2 AS r FROM cells)
SELECT CAST(a.c AS INTEGER) AS column1, CAST(b.c AS INTEGER) AS column2, count(*) AS n_rows,
       corr(a.v, b.v) AS pearson, corr(a.r, b.r) AS spearman
FROM ranked a JOIN ranked b ON a.file = b.file AND a.line_no = b.line_no AND a.c < b.c
GROUP BY 1, 2
"""
