"""Regression and classification jobs over dense and LibSVM lines.

Dense lines feed least squares by gradient descent and the regression tree; LibSVM lines
feed logistic regression (L-BFGS), the linear SVM (gradient descent) and the
classification tree. Jobs quarantine bad lines, split rows with the keyed train/test
rule, save each model to a fresh folder under the shared folder and evaluate the model
loaded back from there.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import gradient as GD
from orchard.operators import prepare as P
from orchard.operators import trees as TR
from orchard.operators.ordering import with_global_position
from orchard.operators.sparse import with_sparse_vectors
from orchard.plans.preparation import dense_rows, valid
from orchard.sources import lines as L
from orchard.sources.storage import materialize, run_folder

DENSE_WIDTH = 8
SVM_WIDTH = 692


def svm_rows(spark: SparkSession, tables: str) -> DataFrame:
    return valid(spark, L.parse_svm_lines(L.read_lines(spark, tables, "svm_lines")), "svm_lines")


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` cached while an iterative fit reads it many times.

    The cache is filled by one counting pass before the fit starts; otherwise the fit's
    first passes would each recompute the input.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    try:
        yield df
    finally:
        df.unpersist()


def tree_input(rows: DataFrame) -> DataFrame:
    return with_vector(rows).select("label", F.col("vec").alias("features"))


def fit_tree(rows: DataFrame, fitter):
    with persisted(tree_input(rows)) as data:
        return fitter(data)


def with_vector(rows: DataFrame) -> DataFrame:
    """Add ``vec``: an ml vector of the row's features; sparse rows give sparse vectors."""
    if "indices" in rows.columns:
        return with_sparse_vectors(rows, SVM_WIDTH, "vec")
    return rows.withColumn("vec", array_to_vector(F.col("features")))


# ---- least squares by gradient descent -------------------------------------------


def _rmse(model: GD.LinearModel, rows: DataFrame) -> DataFrame:
    err = model.margin_dense(F.col("features")) - F.col("label")
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(err * err)).alias("train_rmse"))


def linear_regression_sgd_job(spark: SparkSession, tables: str) -> DataFrame:
    scan = L.scan(spark, L.parse_dense_lines(L.read_lines(spark, tables, "dense_lines")), "linear_regression_sgd_job")
    model = GD.least_squares(scan.rows, DENSE_WIDTH)
    path = f"{scan.folder}/model"
    model.save(spark, path)
    loaded = GD.LinearModel.load(spark, path)
    return _rmse(loaded, scan.rows).select(
        "n_rows",
        F.array(*[F.lit(float(w)) for w in loaded.weights]).alias("weights"),
        F.lit(0.0).alias("intercept"),
        F.lit(loaded.iterations).alias("iterations"),
        "train_rmse",
    )


def linreg_sgd_scaled(spark: SparkSession, tables: str) -> DataFrame:
    rows = P.minmax_scale(dense_rows(spark, tables), DENSE_WIDTH, scale_label=False)
    model = GD.least_squares(rows, DENSE_WIDTH)
    return _rmse(model, rows).select(
        "n_rows",
        F.array(*[F.lit(float(w)) for w in model.weights]).alias("weights"),
        F.lit(model.iterations).alias("iterations"),
        "train_rmse",
    )


# ---- linear SVM by gradient descent ------------------------------------------------


def svm_sgd_weights(spark: SparkSession, tables: str) -> DataFrame:
    model = GD.svm(svm_rows(spark, tables), SVM_WIDTH)
    return spark.createDataFrame(
        [(j, float(w), model.iterations) for j, w in enumerate(model.weights)],
        "feature int, weight double, iterations int",
    )


def _accuracy(pred: DataFrame) -> DataFrame:
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return pred.agg(F.count(F.lit(1)).alias("n_test"), F.avg(hit).alias("accuracy"))


def svm_sgd_job(spark: SparkSession, tables: str) -> DataFrame:
    scan = L.scan(spark, L.parse_svm_lines(L.read_lines(spark, tables, "svm_lines")), "svm_sgd_job")
    train, test = P.keyed_split(scan.rows, (0.6, 0.4), 11)
    model = GD.svm(train, SVM_WIDTH)
    path = f"{scan.folder}/model"
    model.save(spark, path)
    loaded = GD.LinearModel.load(spark, path)
    pred = test.withColumn(
        "prediction", (loaded.margin_sparse(F.col("indices"), F.col("values")) > 0).cast("double")
    )
    n_train = train.count()
    return _accuracy(pred).select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "accuracy")


# ---- logistic regression -------------------------------------------------------------


def fit_logistic(rows: DataFrame) -> LogisticRegressionModel:
    """Binary logistic regression, no intercept and no penalty, by L-BFGS."""
    lr = LogisticRegression(
        featuresCol="vec", labelCol="label", family="binomial", fitIntercept=False, regParam=0.0,
        maxIter=100, tol=1e-6,
    )
    with persisted(with_vector(rows).select("label", "vec")) as data:
        return lr.fit(data)


def score_logistic(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``prediction`` (1.0 when above 0.5)."""
    scored = model.transform(with_vector(rows)).withColumn(
        "p1", vector_to_array(F.col("probability"))[1]
    )
    return scored.drop("probability", "prediction", "rawPrediction", "vec").withColumnRenamed(
        "p1", "probability"
    ).withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def logistic_lbfgs_fit(spark: SparkSession, tables: str) -> DataFrame:
    model = fit_logistic(svm_rows(spark, tables))
    coef = model.coefficients.toArray()
    return spark.createDataFrame([(j, float(c)) for j, c in enumerate(coef)], "feature int, coefficient double")


def logistic_regression_job(spark: SparkSession, tables: str) -> DataFrame:
    scan = L.scan(spark, L.parse_svm_lines(L.read_lines(spark, tables, "svm_lines")), "logistic_regression_job")
    train, test = P.keyed_split(scan.rows, (0.6, 0.4), 123)
    model = fit_logistic(train)
    path = f"{scan.folder}/model"
    model.write().overwrite().save(path)
    loaded = LogisticRegressionModel.load(path)
    n_train = train.count()
    return _accuracy(score_logistic(loaded, test)).select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        F.lit(SVM_WIDTH).alias("n_features"),
        "accuracy",
        F.col("accuracy").alias("precision"),
        F.col("accuracy").alias("f_measure"),
    )


def batch_scoring_logistic(spark: SparkSession, tables: str) -> DataFrame:
    rows = svm_rows(spark, tables)
    model = fit_logistic(rows)
    path = run_folder(spark, "batch_scoring_logistic") + "/model"
    model.write().overwrite().save(path)
    loaded = LogisticRegressionModel.load(path)
    return score_logistic(loaded, rows).select("file", "line_no", "label", "probability", "prediction")


# ---- decision trees ------------------------------------------------------------------


def regression_tree_structure(spark: SparkSession, tables: str) -> DataFrame:
    model = fit_tree(dense_rows(spark, tables), TR.fit_regressor)
    return TR.node_table(spark, model)


def classification_tree_structure(spark: SparkSession, tables: str) -> DataFrame:
    model = fit_tree(svm_rows(spark, tables), TR.fit_classifier)
    return TR.node_table(spark, model)


def regression_tree_job(spark: SparkSession, tables: str) -> DataFrame:
    scan = L.scan(spark, L.parse_dense_lines(L.read_lines(spark, tables, "dense_lines")), "regression_tree_job")
    train, test = P.keyed_split(scan.rows, (0.7, 0.3), 21)
    model = fit_tree(train, TR.fit_regressor)
    path = f"{scan.folder}/model"
    model.write().overwrite().save(path)
    TR.node_table(spark, model).write.mode("overwrite").parquet(f"{scan.folder}/nodes")
    loaded = DecisionTreeRegressionModel.load(path)
    pred = loaded.transform(tree_input(test))
    err = F.col("prediction") - F.col("label")
    n_train = train.count()
    return pred.agg(F.count(F.lit(1)).alias("n_test"), F.coalesce(F.sum(err * err), F.lit(0.0)).alias("test_sse")).select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        F.lit(loaded.depth).alias("depth"),
        F.lit(loaded.numNodes).alias("num_nodes"),
        "test_sse",
    )


def classification_tree_job(spark: SparkSession, tables: str) -> DataFrame:
    scan = L.scan(spark, L.parse_svm_lines(L.read_lines(spark, tables, "svm_lines")), "classification_tree_job")
    train, test = P.keyed_split(scan.rows, (0.7, 0.3), 11)
    model = fit_tree(train, TR.fit_classifier)
    path = f"{scan.folder}/model"
    model.write().overwrite().save(path)
    TR.node_table(spark, model).write.mode("overwrite").parquet(f"{scan.folder}/nodes")
    loaded = DecisionTreeClassificationModel.load(path)
    pred = loaded.transform(tree_input(test))
    miss = (F.col("prediction") != F.col("label")).cast("double")
    n_train = train.count()
    return pred.agg(F.count(F.lit(1)).alias("n_test"), F.avg(miss).alias("test_error")).select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        F.lit(loaded.depth).alias("depth"),
        F.lit(loaded.numNodes).alias("num_nodes"),
        "test_error",
    )


# ---- classifiers compared --------------------------------------------------------------


def ranking_quality(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """(model, n_test, accuracy, roc_area) from rows of ``model, label, score, prediction``.

    The area is that under the true curve: the share of pairs of a label-1 and a label-0 row in
    which the label-1 row scores higher, equal scores counting half. It follows from the
    label-1 rows' positions by score, where rows of equal score share their mean position. It
    is null for a model whose rows have one label only.
    """
    placed = with_global_position(spark, scored, [F.col("model"), F.col("score")])
    ties = placed.groupBy("model", "score").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").alias("ones"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("hits"),
        F.min("position").alias("first"),
        ((F.min("position") + F.max("position")) / 2).alias("place"),
    )
    sums = ties.groupBy("model").agg(
        F.sum("n").alias("n_test"), F.sum("ones").alias("ones"), F.sum("hits").alias("hits"),
        F.min("first").alias("first"), F.sum(F.col("ones") * F.col("place")).alias("places"),
    )
    ones, zeros = F.col("ones"), F.col("n_test") - F.col("ones")
    higher = F.col("places") - ones * (F.col("first") - 1) - ones * (ones + 1) / 2
    return sums.select(
        "model", "n_test", (F.col("hits") / F.col("n_test")).alias("accuracy"),
        F.try_divide(higher, ones * zeros).alias("roc_area"),
    )


def classifier_comparison_job(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression, linear SVM and Gini tree, fitted and tested on the same split."""
    scan = L.scan(spark, L.parse_svm_lines(L.read_lines(spark, tables, "svm_lines")), "classifier_comparison_job")
    train, test = P.keyed_split(scan.rows, (0.6, 0.4), 11)
    svm, tree, logistic = GD.svm(train, SVM_WIDTH), fit_tree(train, TR.fit_classifier), fit_logistic(train)
    margin = lambda weights: GD.LinearModel("margin", weights, 0).margin_sparse(F.col("indices"), F.col("values"))
    outputs = {
        "logistic": test.withColumn("score", margin(logistic.coefficients.toArray().tolist())).withColumn(
            "prediction", (F.col("score") > 0).cast("double")
        ),
        "svm": test.withColumn("score", margin(svm.weights)).withColumn("prediction", (F.col("score") > 0).cast("double")),
        "tree": tree.transform(tree_input(test)).withColumn(
            # A tree that saw label 0 only has no probability of label 1.
            "score", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
        ),
    }
    scored = None
    for model, rows in outputs.items():
        part = rows.select(F.lit(model).alias("model"), "label", "score", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    quality = ranking_quality(spark, materialize(spark, scored, f"{scan.folder}/scored"))
    models = spark.createDataFrame([(model, train.count()) for model in outputs], "model string, n_train bigint")
    return models.join(quality, "model", "left").select(
        "model", "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "accuracy", "roc_area"
    )
