"""Naive Bayes over count lines and isotonic regression over observation lines.

The naive Bayes model is closed form (see :mod:`orchard.operators.bayes`); the isotonic fit
is ``pyspark.ml``'s. Jobs split rows with the keyed train/test rule, save the model to a
fresh folder under the shared folder and score with the model loaded back from it.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.keyed import keyed_uniform_sql
from orchard.operators import bayes as NB
from orchard.operators import isotonic as ISO
from orchard.operators.prepare import keyed_split
from orchard.plans.preparation import valid
from orchard.plans.scans import SCAN_COUNT_LINES_SQL, SCAN_OBSERVATION_LINES_SQL
from orchard.sources import lines as L

COUNT_WIDTH = 12
BAYES_SPLIT = ((0.6, 0.4), 132)
ISOTONIC_SPLIT = ((0.6, 0.4), 11)
# Grid of feature values the isotonic fit is evaluated at: GRID_START + k * GRID_STEP.
GRID_START = -0.5
GRID_STEP = 0.001
GRID_POINTS = 2001


def count_rows(spark: SparkSession, tables: str) -> DataFrame:
    return valid(spark, L.parse_count_lines(L.read_lines(spark, tables, "count_lines")), "count_lines")


def observation_rows(spark: SparkSession, tables: str) -> DataFrame:
    return valid(spark, L.parse_observation_lines(L.read_lines(spark, tables, "observation_lines")), "observation_lines")


def naive_bayes_model(spark: SparkSession, tables: str) -> DataFrame:
    return NB.fit(count_rows(spark, tables), COUNT_WIDTH).table(spark)


def _accuracy(scored: DataFrame) -> DataFrame:
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"))


def bayes_training_metrics(spark: SparkSession, tables: str) -> DataFrame:
    rows = count_rows(spark, tables)
    model = NB.fit(rows, COUNT_WIDTH)
    acc = _accuracy(model.score(rows, ["file", "line_no"]))
    return acc.select(
        "n_rows",
        "accuracy",
        (F.lit(1.0) - F.col("accuracy")).alias("error_rate"),
        F.col("accuracy").alias("precision"),
        F.col("accuracy").alias("f_measure"),
    )


def naive_bayes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine bad count lines, fit on 60%, save, reload and measure on the other 40%."""
    scan = L.scan(spark, L.parse_count_lines(L.read_lines(spark, tables, "count_lines")), "naive_bayes_job")
    (fractions, seed) = BAYES_SPLIT
    train, test = keyed_split(scan.rows, fractions, seed)
    model = NB.fit(train, COUNT_WIDTH)
    path = f"{scan.folder}/model"
    model.save(spark, path)
    loaded = NB.BayesModel.load(spark, path)
    acc = _accuracy(loaded.score(test, ["file", "line_no"]))
    return acc.select(
        F.lit(model.n_rows).cast("bigint").alias("n_train"),
        F.col("n_rows").alias("n_test"),
        F.lit(len(model.labels)).alias("n_classes"),
        "accuracy",
    )


def isotonic_fit_knots(spark: SparkSession, tables: str) -> DataFrame:
    rows = observation_rows(spark, tables)
    return ISO.knots(ISO.fit(rows), rows)


def _grid(spark: SparkSession) -> DataFrame:
    return spark.range(GRID_POINTS).select(
        F.col("id").cast("int").alias("k"),
        (F.lit(GRID_START) + F.col("id").cast("double") * F.lit(GRID_STEP)).alias("x"),
    )


def isotonic_predict_grid(spark: SparkSession, tables: str) -> DataFrame:
    model = ISO.fit(observation_rows(spark, tables))
    return ISO.predict(model, _grid(spark), feature="x").select("k", "x", "prediction")


def isotonic_regression_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine bad lines, fit on 60%, save, reload and measure MSE on the other 40%."""
    scan = L.scan(
        spark, L.parse_observation_lines(L.read_lines(spark, tables, "observation_lines")), "isotonic_regression_job"
    )
    (fractions, seed) = ISOTONIC_SPLIT
    train, test = keyed_split(scan.rows, fractions, seed)
    model = ISO.fit(train)
    path = f"{scan.folder}/model"
    model.write().overwrite().save(path)
    loaded = IsotonicRegressionModel.load(path)
    err = F.col("prediction") - F.col("label")
    test_stats = ISO.predict(loaded, test).agg(F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("test_mse"))
    train_stats = train.agg(
        F.count(F.lit(1)).alias("n_train"), F.countDistinct("feature").alias("n_knots")
    )
    return train_stats.crossJoin(test_stats).select("n_train", "n_test", "n_knots", "test_mse")


# ---- the same results in DuckDB SQL -------------------------------------------------

_COUNTS = f"cnt AS ({SCAN_COUNT_LINES_SQL})"


def _bayes_model_sql(rows: str) -> str:
    sums = ", ".join(f"sum(features[{j + 1}])" for j in range(COUNT_WIDTH))
    return f"""cls AS (SELECT label, count(*) AS nc, [{sums}] AS s FROM {rows} GROUP BY label),
tot AS (SELECT sum(nc) AS n, count(*) AS nl FROM cls),
model AS (
  SELECT label, (nc + 1.0) / (n + nl) AS prior,
         list_transform(s, lambda v: (v + 1.0) / (list_sum(s) + {COUNT_WIDTH})) AS theta
  FROM cls, tot
)"""


def _bayes_predict_sql(rows: str) -> str:
    terms = " + ".join(f"r.features[{j + 1}] * ln(m.theta[{j + 1}])" for j in range(COUNT_WIDTH))
    return f"""scored AS (
  SELECT r.file, r.line_no, r.label, m.label AS cls, ln(m.prior) + ({terms}) AS score
  FROM {rows} r CROSS JOIN model m
), pred AS (
  SELECT file, line_no, label, cls AS prediction,
         row_number() OVER (PARTITION BY file, line_no ORDER BY score DESC, cls) AS rn
  FROM scored
)"""


NAIVE_BAYES_MODEL_SQL = f"""
WITH {_COUNTS}, {_bayes_model_sql('cnt')}
SELECT label, CAST(j - 1 AS INTEGER) AS feature, prior, theta[j] AS theta
FROM model, range(1, {COUNT_WIDTH + 1}) r(j)
"""

BAYES_TRAINING_METRICS_SQL = f"""
WITH {_COUNTS}, {_bayes_model_sql('cnt')}, {_bayes_predict_sql('cnt')},
acc AS (SELECT count(*) AS n_rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM pred WHERE rn = 1)
SELECT n_rows, accuracy, 1.0 - accuracy AS error_rate, accuracy AS precision, accuracy AS f_measure FROM acc
"""

_SIDE = f"CASE WHEN {keyed_uniform_sql(BAYES_SPLIT[1], ['file', 'line_no'])} < 0.6 THEN 'train' ELSE 'test' END"

NAIVE_BAYES_JOB_SQL = f"""
WITH {_COUNTS},
sided AS (SELECT *, {_SIDE} AS side FROM cnt),
train AS (SELECT * FROM sided WHERE side = 'train'),
test AS (SELECT * FROM sided WHERE side = 'test'),
{_bayes_model_sql('train')}, {_bayes_predict_sql('test')}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       CAST((SELECT count(*) FROM model) AS INTEGER) AS n_classes,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pred WHERE rn = 1
"""


def _isotonic_fit_sql(rows: str) -> str:
    """``fit(feature, n, fitted)``: the exact isotonic fit by the max-min formula."""
    return f"""pooled AS (SELECT feature, count(*) AS n, sum(label) AS sy FROM {rows} GROUP BY feature),
idx AS (SELECT feature, n, sy, row_number() OVER (ORDER BY feature) AS k,
               sum(n) OVER (ORDER BY feature) AS cw, sum(sy) OVER (ORDER BY feature) AS cs FROM pooled),
pairs AS (SELECT a.k AS j, b.k AS k, (b.cs - a.cs + a.sy) / (b.cw - a.cw + a.n) AS m
          FROM idx a JOIN idx b ON b.k >= a.k),
sufmin AS (SELECT j, k, min(m) OVER (PARTITION BY j ORDER BY k DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mn FROM pairs),
best AS (SELECT k, max(mn) AS fitted FROM sufmin GROUP BY k),
fit AS (SELECT feature, n, fitted FROM idx JOIN best USING (k))"""


def _isotonic_predict_sql(points: str, x: str) -> str:
    """``predicted``: every row of ``points`` with the interpolated fit at column ``x``."""
    return f"""lo AS (SELECT p.*, f.feature AS flo, f.fitted AS vlo FROM {points} p
              ASOF LEFT JOIN fit f ON p.{x} >= f.feature),
hi AS (SELECT l.*, f.feature AS fhi, f.fitted AS vhi FROM lo l ASOF LEFT JOIN fit f ON l.{x} <= f.feature),
predicted AS (
  SELECT *, CASE WHEN flo IS NULL THEN vhi WHEN fhi IS NULL THEN vlo WHEN fhi = flo THEN vlo
                 ELSE vlo + (vhi - vlo) * ({x} - flo) / (fhi - flo) END AS prediction
  FROM hi
)"""


_OBS = f"obs AS ({SCAN_OBSERVATION_LINES_SQL})"

ISOTONIC_FIT_KNOTS_SQL = f"""
WITH {_OBS}, {_isotonic_fit_sql('obs')}
SELECT feature, n AS n_rows, fitted FROM fit
"""

ISOTONIC_PREDICT_GRID_SQL = f"""
WITH {_OBS}, {_isotonic_fit_sql('obs')},
grid AS (SELECT CAST(k AS INTEGER) AS k, {GRID_START} + k * {GRID_STEP} AS x FROM range({GRID_POINTS}) r(k)),
{_isotonic_predict_sql('grid', 'x')}
SELECT k, x, prediction FROM predicted
"""

ISOTONIC_REGRESSION_JOB_SQL = f"""
WITH {_OBS},
sided AS (SELECT *, CASE WHEN {keyed_uniform_sql(ISOTONIC_SPLIT[1], ['file', 'line_no'])} < 0.6
                    THEN 'train' ELSE 'test' END AS side FROM obs),
train AS (SELECT * FROM sided WHERE side = 'train'),
test AS (SELECT * FROM sided WHERE side = 'test'),
{_isotonic_fit_sql('train')}, {_isotonic_predict_sql('test', 'feature')}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       (SELECT count(DISTINCT feature) FROM train) AS n_knots,
       avg((prediction - label) * (prediction - label)) AS test_mse
FROM predicted
"""
