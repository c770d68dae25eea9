"""Jobs that fit models: their reports agree with the rows and with each other."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables
from orchard.operators import neural as NN
from orchard.plans import neural, persistence, supervised
from orchard.plans.bayes_isotonic import count_rows
from orchard.plans.preparation import dense_rows, scaled_dense_rows


def test_least_squares_report_matches_its_weights(spark):
    out = supervised.linear_regression_sgd_job(spark, tables()).first()
    rows = dense_rows(spark, tables()).collect()
    errors = [sum(w * x for w, x in zip(out["weights"], r["features"])) - r["label"] for r in rows]
    assert out["n_rows"] == len(rows)
    assert math.isclose(out["train_rmse"], math.sqrt(sum(e * e for e in errors) / len(rows)), rel_tol=1e-9)


def test_scaled_least_squares_beats_the_zero_model(spark):
    out = supervised.linreg_sgd_scaled(spark, tables()).first()
    zero = dense_rows(spark, tables()).agg(F.sqrt(F.avg(F.col("label") * F.col("label")))).first()[0]
    assert len(out["weights"]) == 8 and out["train_rmse"] < zero


def test_svm_weights_separate_the_rows_better_than_chance(spark):
    weights = [r["weight"] for r in supervised.svm_sgd_weights(spark, tables()).orderBy("feature").collect()]
    rows = supervised.svm_rows(spark, tables()).collect()
    right = [(sum(weights[i] * v for i, v in zip(r["indices"], r["values"])) > 0) == (r["label"] == 1) for r in rows]
    ones = sum(r["label"] == 1 for r in rows)
    assert len(weights) == 692 and sum(right) > max(ones, len(rows) - ones)


@pytest.mark.parametrize("job", ["svm_sgd_job", "logistic_regression_job", "classification_tree_job", "regression_tree_job"])
def test_split_jobs_use_every_row_once(spark, job):
    # The smallest tables hold too few test rows to tell a good classifier from a bad one.
    larger = tables("sf0.01")
    out = getattr(supervised, job)(spark, larger).first().asDict()
    rows = dense_rows(spark, larger) if job == "regression_tree_job" else supervised.svm_rows(spark, larger)
    assert out["n_train"] + out["n_test"] == rows.count()
    if job == "regression_tree_job":
        spread = rows.agg(F.var_pop("label")).first()[0]
        assert out["depth"] <= 5 and out["test_sse"] < out["n_test"] * spread
    else:
        assert out.get("accuracy", 1 - out.get("test_error", 0)) > 0.5


def test_logistic_scores_fit_their_predictions(spark):
    scored = supervised.batch_scoring_logistic(spark, tables())
    rows = scored.collect()
    assert len(rows) == supervised.svm_rows(spark, tables()).count()
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == float(r["probability"] > 0.5) for r in rows)


def test_ranking_quality_counts_ordered_pairs(spark):
    # Scores with ties, inside and across labels; the second model saw one label only.
    rows = [("a", 1.0, 3.0), ("a", 1.0, 2.0), ("a", 0.0, 2.0), ("a", 0.0, 1.0), ("a", 0.0, 3.0), ("b", 1.0, 0.5), ("b", 1.0, 0.5)]
    scored = spark.createDataFrame([(m, y, s, float(s > 1.5)) for m, y, s in rows], "model string, label double, score double, prediction double")
    found = {r["model"]: r for r in supervised.ranking_quality(spark, scored).collect()}
    pairs = [(s > t) + (s == t) / 2 for m, y, s in rows for n, z, t in rows if m == n == "a" and y > z]
    assert math.isclose(found["a"]["roc_area"], sum(pairs) / len(pairs)) and found["a"]["accuracy"] == 3 / 5
    assert found["b"]["roc_area"] is None and found["b"]["accuracy"] == 0


def test_compared_classifiers_share_one_split(spark):
    out = {r["model"]: r for r in supervised.classifier_comparison_job(spark, tables()).collect()}
    alone = supervised.svm_sgd_job(spark, tables()).first()
    assert set(out) == {"logistic", "svm", "tree"}
    assert all((r["n_train"], r["n_test"]) == (alone["n_train"], alone["n_test"]) for r in out.values())
    assert out["svm"]["accuracy"] == alone["accuracy"] and all(0 <= r["roc_area"] <= 1 for r in out.values())


def test_tanh_network_learns(spark):
    rows = scaled_dense_rows(spark, tables())
    weights = neural.nn_train_tanh(spark, tables()).collect()
    losses = []
    for column in ("start_weight", "weight"):
        layers = [np.zeros((7, 9)), np.zeros((1, 8))]
        for r in weights:
            layers[r["layer"]][r["unit"], r["input"]] = r[column]
        losses.append(NN.loss_table(rows, NN.Network(layers, "tanh_opt", "sigm")).first()["loss"])
    assert len(weights) == 71 and losses[1] < losses[0]


def test_network_variants_differ_only_in_their_weights(spark):
    jobs = [neural.nn_train_dense, neural.nn_sparse_train, neural.nn_dropout_train, neural.nn_denoising_train]
    found = [[r["weight"] for r in job(spark, tables()).orderBy("layer", "unit", "input").collect()] for job in jobs]
    assert all(len(weights) == 7 * 9 + 8 and all(map(math.isfinite, weights)) for weights in found)
    assert len({tuple(weights) for weights in found}) == len(jobs)


def test_class_network_scores_every_row(spark):
    rows = neural.nn_class_network_job(spark, tables()).collect()
    classes = sorted({r["label"] for r in rows if r["side"] == "train"})
    assert len(rows) == count_rows(spark, tables()).count() and {r["side"] for r in rows} == {"train", "test"}
    for r in rows:
        assert len(r["outputs"]) == len(classes) and all(0 <= o <= 1 for o in r["outputs"])
        assert r["prediction"] == classes[r["outputs"].index(max(r["outputs"]))]


def test_reloaded_models_score_alike(spark):
    reports = persistence.model_save_reload(spark, tables()).collect()
    assert len(reports) == 9 and all(r["rows_scored"] > 0 and r["rows_differing"] == 0 for r in reports)


def test_document_languages_are_learned(spark):
    rows = persistence.document_language_bayes(spark, tables()).collect()
    assert sum(r["n_correct"] for r in rows) > max(r["n_test"] for r in rows)
    assert all(0 <= r["n_correct"] <= r["n_test"] for r in rows)
