"""Network estimator, factor scoring, large naive Bayes models and sparse vectors."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from conftest import tables
from orchard.operators import bayes
from orchard.operators.network_estimator import NeuralNetwork
from orchard.operators.sparse import with_sparse_vectors
from orchard.plans import neural, supervised


def test_network_trains_saves_and_reloads_in_a_pipeline(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.uniform(-5, 5, (200, 2))
    rows = [(i, float(10 + 3 * a - 2 * b), [float(a), float(b), 7.0]) for i, (a, b) in enumerate(x)]
    data = spark.createDataFrame(rows, "id long, target double, inputs array<double>")
    data = data.withColumn("inputs", array_to_vector("inputs"))
    network = NeuralNetwork(layers=[3, 4, 1], featuresCol="inputs", labelCol="target", scaled=True)
    network.setParams(keyCols=["id"], batchSize=20, epochs=6, step=1.0, output="sigm")
    pipeline = Pipeline(stages=[network])
    pipeline.write().overwrite().save(str(tmp_path / "pipeline"))
    again = Pipeline.load(str(tmp_path / "pipeline"))
    assert again.getStages()[0].extractParamMap().keys() == network.extractParamMap().keys()
    model = again.fit(data)
    model.write().overwrite().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    found = [[r.prediction for r in m.transform(data).orderBy("id").collect()] for m in (model, loaded)]
    targets = np.array([r[1] for r in rows])
    assert found[0] == found[1] and targets.min() <= min(found[0]) <= max(found[0]) <= targets.max()
    assert np.mean((found[0] - targets) ** 2) < 0.3 * targets.var()
    losses = model.stages[0].losses
    assert len(losses) == 6 and losses[-1][1] < losses[0][1]


def test_held_out_labels_are_predicted_in_their_units(spark):
    rows = neural.dense_network_scoring_job(spark, tables()).toPandas()
    assert rows.columns.tolist() == ["file", "line_no", "label", "prediction"] and len(rows) > 10
    assert np.isfinite(rows.prediction).all()


def test_large_bayes_models_score_by_joining(spark):
    rng = np.random.default_rng(4)
    counts = rng.poisson(0.4, (300, 30)).astype(float)
    counts[:5] = 0
    rows = spark.createDataFrame([(i, float(i % 6), c.tolist()) for i, c in enumerate(counts)], "id long, label double, features array<double>")
    model = bayes.fit(rows, 30)
    inline, joined = (dict(model.score(rows, ["id"], limit).select("id", "prediction").collect()) for limit in (10**6, 1))
    assert len(joined) == 300 and inline == joined
    # 1,200,000 values: one feature tells each of three labels apart.
    wide = 400_000
    thetas = [[0.9 / 3 if j % 3 == c and j < 3 else 0.1 / wide for j in range(wide)] for c in range(3)]
    large = bayes.BayesModel([0.0, 1.0, 2.0], [0.5, 0.3, 0.2], thetas, 10)
    few = spark.range(4).select("id", F.transform(F.sequence(F.lit(0), F.lit(2)), lambda j: (j == F.col("id")).cast("double")).alias("features"))
    assert dict(large.score(few, ["id"]).select("id", "prediction").collect()) == {0: 0.0, 1: 1.0, 2: 2.0, 3: 0.0}


def test_sparse_vectors_keep_indices_and_values(spark):
    rows = spark.createDataFrame([(1, [0, 4], [2.0, 3.0]), (2, [], [])], "id int, indices array<int>, values array<double>")
    found = {r.id: r.features for r in with_sparse_vectors(rows, 6).collect()}
    assert found[1].indices.tolist() == [0, 4] and found[1].toArray().tolist() == [2, 0, 0, 0, 3, 0]
    assert found[2].size == 6 and found[2].numNonzeros() == 0


def test_classifiers_are_compared_when_training_rows_have_one_label(spark, tmp_path):
    lines = [("f", i, f"0 {1 + i % 5}:10 9:{1 + i}") for i in range(40)]
    spark.createDataFrame(lines, "file string, line_no long, value string").write.parquet(str(tmp_path / "svm_lines.parquet"))
    found = {r.model: r for r in supervised.classifier_comparison_job(spark, str(tmp_path)).collect()}
    assert set(found) == {"logistic", "svm", "tree"} and all(r.roc_area is None for r in found.values())
    assert found["tree"].accuracy == 1.0
