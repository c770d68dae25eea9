"""Model persistence check and the document-language classifier.

``model_save_reload`` fits each model the way its job does, writes it to its own folder
under the shared folder, loads it back and scores the job's rows with both copies in one
pass, counting rows whose predictions differ.

``document_language_bayes`` learns the language of documents from hashed counts of their
lower-cased words with ``pyspark.ml``'s multinomial naive Bayes.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALSModel
from pyspark.ml.regression import DecisionTreeRegressionModel, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import bayes as NB
from orchard.operators import cluster as KM
from orchard.operators import gradient as GD
from orchard.operators import isotonic as ISO
from orchard.operators import trees as TR
from orchard.operators.prepare import keyed_split
from orchard.plans import bayes_isotonic as BI
from orchard.plans import factorization as ALSJ
from orchard.plans import supervised as SUP
from orchard.plans import unsupervised as UNS
from orchard.plans.preparation import dense_rows, point_rows
from orchard.sources.storage import read_table, run_folder

RELATIVE_TOLERANCE = 1e-12
HASH_BUCKETS = 4096


def _differs(a: Column, b: Column) -> Column:
    both_nan = F.isnan(a) & F.isnan(b)
    gap = F.abs(a - b) > F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
    return ~both_nan & (gap | (F.isnan(a) != F.isnan(b)))


def _report(name: str, scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.lit(name).alias("model"),
        F.count(F.lit(1)).alias("rows_scored"),
        F.count(F.when(_differs(F.col("p1").cast("double"), F.col("p2").cast("double")), 1)).alias("rows_differing"),
    )


def _ml_pair(model, loaded, rows: DataFrame, extra_cols=()) -> DataFrame:
    """Score ``rows`` with the fitted and the loaded ``pyspark.ml`` model side by side."""
    first = model.copy().setPredictionCol("p1")
    second = loaded.copy().setPredictionCol("p2")
    for c in extra_cols:
        getattr(first, f"set{c}")(f"_a_{c}")
        getattr(second, f"set{c}")(f"_b_{c}")
    return second.transform(first.transform(rows))


def model_save_reload(spark: SparkSession, tables: str) -> DataFrame:
    folder = run_folder(spark, "model_save_reload")
    reports = []

    ratings = ALSJ.ratings_input(spark, tables)
    als = ALSJ.fit_als(ratings)
    als.write().overwrite().save(f"{folder}/als")
    reports.append(_report("als", _ml_pair(als, ALSModel.load(f"{folder}/als"), ratings)))

    dense = dense_rows(spark, tables)
    lin = GD.least_squares(dense, SUP.DENSE_WIDTH)
    lin.save(spark, f"{folder}/linear_sgd")
    lin2 = GD.LinearModel.load(spark, f"{folder}/linear_sgd")
    reports.append(_report("linear_sgd", dense.select(
        lin.margin_dense(F.col("features")).alias("p1"), lin2.margin_dense(F.col("features")).alias("p2"))))

    obs = BI.observation_rows(spark, tables)
    obs_train, _ = keyed_split(obs, *BI.ISOTONIC_SPLIT)
    iso = ISO.fit(obs_train)
    iso.write().overwrite().save(f"{folder}/isotonic")
    iso2 = IsotonicRegressionModel.load(f"{folder}/isotonic")
    reports.append(_report("isotonic", _ml_pair(iso.copy().setFeaturesCol("feature"),
                                                iso2.copy().setFeaturesCol("feature"), obs)))

    dense_train, _ = keyed_split(dense, (0.7, 0.3), 21)
    rtree = SUP.fit_tree(dense_train, TR.fit_regressor)
    rtree.write().overwrite().save(f"{folder}/regression_tree")
    reports.append(_report("regression_tree", _ml_pair(
        rtree, DecisionTreeRegressionModel.load(f"{folder}/regression_tree"), SUP.tree_input(dense))))

    svm_rows = SUP.svm_rows(spark, tables)
    svm_train, _ = keyed_split(svm_rows, (0.6, 0.4), 123)
    logit = SUP.fit_logistic(svm_train)
    logit.write().overwrite().save(f"{folder}/logistic")
    logit2 = LogisticRegressionModel.load(f"{folder}/logistic")
    scored = _ml_pair(logit, logit2, SUP.with_vector(svm_rows), ("ProbabilityCol", "RawPredictionCol"))
    reports.append(_report("logistic", scored.select(
        vector_to_array("_a_ProbabilityCol")[1].alias("p1"), vector_to_array("_b_ProbabilityCol")[1].alias("p2"))))

    svm_fit_rows, _ = keyed_split(svm_rows, (0.6, 0.4), 11)
    svm = GD.svm(svm_fit_rows, SUP.SVM_WIDTH)
    svm.save(spark, f"{folder}/svm_sgd")
    svm2 = GD.LinearModel.load(spark, f"{folder}/svm_sgd")
    reports.append(_report("svm_sgd", svm_rows.select(
        svm.margin_sparse(F.col("indices"), F.col("values")).alias("p1"),
        svm2.margin_sparse(F.col("indices"), F.col("values")).alias("p2"))))

    counts = BI.count_rows(spark, tables)
    nb_train, _ = keyed_split(counts, *BI.BAYES_SPLIT)
    nb = NB.fit(nb_train, BI.COUNT_WIDTH)
    nb.save(spark, f"{folder}/naive_bayes")
    nb2 = NB.BayesModel.load(spark, f"{folder}/naive_bayes")
    reports.append(_report("naive_bayes", counts.select(
        nb.predict(F.col("features")).alias("p1"), nb2.predict(F.col("features")).alias("p2"))))

    ctree_train, _ = keyed_split(svm_rows, (0.7, 0.3), 11)
    ctree = SUP.fit_tree(ctree_train, TR.fit_classifier)
    ctree.write().overwrite().save(f"{folder}/classification_tree")
    ctree2 = DecisionTreeClassificationModel.load(f"{folder}/classification_tree")
    reports.append(_report("classification_tree", _ml_pair(
        ctree, ctree2, SUP.tree_input(svm_rows), ("ProbabilityCol", "RawPredictionCol"))))

    points = point_rows(spark, tables)
    km = UNS._fit(points, 2)
    km.save(spark, f"{folder}/kmeans")
    km2 = KM.KMeansModel.load(spark, f"{folder}/kmeans")
    reports.append(_report("kmeans", points.select(
        km.nearest(F.col("features"))["cluster"].alias("p1"), km2.nearest(F.col("features"))["cluster"].alias("p2"))))

    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def document_language_bayes(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy per language of naive Bayes on hashed word counts."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", gaps=True, toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_BUCKETS)
    featured = tf.transform(words.transform(docs)).select("doc_id", "lang", "tf")
    train, test = keyed_split(featured, (0.7, 0.3), 7, keys=("doc_id",))
    with SUP.persisted(train) as train_rows:
        indexer = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc").fit(train_rows)
        labels = indexer.labels
        model = NaiveBayes(featuresCol="tf", labelCol="label", smoothing=1.0, modelType="multinomial").fit(
            indexer.transform(train_rows)
        )
    predicted = model.transform(test).select(
        "lang", F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1).alias("guess")
    )
    test_stats = predicted.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_test"), F.count(F.when(F.col("guess") == F.col("lang"), 1)).alias("n_correct")
    )
    train_stats = train.groupBy("lang").agg(F.count(F.lit(1)).alias("n_train"))
    return train_stats.join(test_stats, "lang", "full_outer").select(
        "lang",
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
    )
