"""Decision trees from ``pyspark.ml`` and a table of their nodes.

Trees are fitted by Spark's distributed binned split search (continuous features, at most
``maxBins`` candidate thresholds per feature). The node table numbers nodes in heap order
(root 1, children ``2k`` and ``2k + 1``); a row goes left when its feature value is at
most the threshold. Node statistics are those Spark kept while fitting. Reading them walks
the fitted model on the driver, which holds at most ``2^(depth+1) - 1`` nodes.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession

MAX_DEPTH = 5
MAX_BINS = 32
SEED = 7


def fit_regressor(rows: DataFrame) -> DecisionTreeRegressionModel:
    """Variance tree on ``label, features`` (vector)."""
    return DecisionTreeRegressor(
        impurity="variance", maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=SEED
    ).fit(rows)


def fit_classifier(rows: DataFrame) -> DecisionTreeClassificationModel:
    """Gini tree on ``label`` (0/1) and ``features`` (vector)."""
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=SEED
    ).fit(rows)


def _walk(node, node_id: int, out: list, classifier: bool) -> None:
    stats = node.impurityStats()
    leaf = node.getClass().getSimpleName() == "LeafNode"
    row = {
        "node_id": node_id,
        "is_leaf": leaf,
        "feature": None if leaf else int(node.split().featureIndex()),
        "threshold": None if leaf else float(node.split().threshold()),
        "n_rows": int(round(stats.count())),
        "prediction": float(node.prediction()),
    }
    if classifier:
        counts = list(stats.stats())
        row["n_label1"] = int(round(counts[1])) if len(counts) > 1 else 0
    out.append(row)
    if not leaf:
        _walk(node.leftChild(), 2 * node_id, out, classifier)
        _walk(node.rightChild(), 2 * node_id + 1, out, classifier)


def node_table(spark: SparkSession, model) -> DataFrame:
    classifier = isinstance(model, DecisionTreeClassificationModel)
    rows: list = []
    _walk(model._java_obj.rootNode(), 1, rows, classifier)
    if classifier:
        schema = ("node_id int, is_leaf boolean, feature int, threshold double, n_rows bigint, "
                  "n_label1 bigint, prediction double")
        cols = ["node_id", "is_leaf", "feature", "threshold", "n_rows", "n_label1", "prediction"]
    else:
        schema = "node_id int, is_leaf boolean, feature int, threshold double, n_rows bigint, prediction double"
        cols = ["node_id", "is_leaf", "feature", "threshold", "n_rows", "prediction"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
