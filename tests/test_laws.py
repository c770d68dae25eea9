"""Laws that the model jobs must satisfy on the smallest tables."""

import math

from conftest import tables
from orchard.plans import neural, supervised


def test_logistic_fit_beats_the_zero_model(spark):
    coef = [r["coefficient"] for r in supervised.logistic_lbfgs_fit(spark, tables()).orderBy("feature").collect()]
    assert len(coef) == 692 and all(math.isfinite(c) for c in coef)
    rows = supervised.svm_rows(spark, tables()).collect()
    loss = 0.0
    for r in rows:
        z = sum(coef[i] * v for i, v in zip(r["indices"], r["values"]))
        p = 1 / (1 + math.exp(-max(min(z, 700), -700)))
        p = min(max(p, 1e-300), 1 - 1e-16)
        loss += -(r["label"] * math.log(p) + (1 - r["label"]) * math.log(1 - p))
    assert loss / len(rows) <= math.log(2) + 1e-12


def test_tree_structures_are_consistent(spark):
    for df, extra in ((supervised.regression_tree_structure(spark, tables()), None),
                      (supervised.classification_tree_structure(spark, tables()), "n_label1")):
        nodes = {r["node_id"]: r for r in df.collect()}
        assert max(nodes).bit_length() - 1 <= 5
        for k, r in nodes.items():
            if r["is_leaf"]:
                assert r["feature"] is None and r["threshold"] is None
                continue
            left, right = nodes[2 * k], nodes[2 * k + 1]
            assert left["n_rows"] + right["n_rows"] == r["n_rows"]
            if extra:
                assert left[extra] + right[extra] == r[extra]


def test_epoch_losses_are_finite(spark):
    rows = neural.nn_epoch_losses(spark, tables()).orderBy("epoch").collect()
    assert [r["epoch"] for r in rows] == list(range(1, 11))
    assert all(math.isfinite(r["train_loss"]) and r["train_loss"] >= 0 and r["val_loss"] >= 0 for r in rows)
