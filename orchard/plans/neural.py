"""Training jobs for the feed-forward network on scaled dense rows.

Rows are the dense lines with label and features scaled to [0, 1]. The base network is
8-7-1 with sigmoid hidden units and a linear output, trained by mini-batch descent
(batch 100, 10 epochs, step 2, momentum 0.5). The variants add a sparsity penalty,
non-inverted dropout or input masking. A further job learns the classes of count lines, with
one output per class. Each job saves the network to a fresh folder,
writes the per-epoch losses beside it and reports the reloaded network's weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.vectors import lit_array
from orchard.operators import neural as NN
from orchard.operators import nn_training as T
from orchard.operators.network_estimator import NeuralNetwork
from orchard.operators.prepare import keyed_split, minmax_scale, split_side
from orchard.plans.preparation import scaled_dense_rows
from orchard.sources import lines as L
from orchard.sources.storage import materialize, run_folder

TRAIN_SEED = 17
LAYERS = [8, 7, 1]
VALIDATION = (0.9, 0.1)
COUNTS = 12
CLASS_TRAIN_FRACTION = 0.6
CLASS_SPLIT_SEED = 132
SCORING_SPLIT = (0.7, 0.3)
SCORING_SPLIT_SEED = 21


def base_config(**overrides) -> T.TrainConfig:
    params = dict(layers=LAYERS, activation="sigm", output="linear", step=2.0, step_decay=1.0, momentum=0.5,
                  batch_size=100, epochs=10, seed=TRAIN_SEED)
    params.update(overrides)
    return T.TrainConfig(**params)


def _weights(spark: SparkSession, net: NN.Network) -> DataFrame:
    return spark.createDataFrame(NN.weight_rows(net), "layer int, unit int, input int, weight double")


def _train_job(spark: SparkSession, tables: str, job: str, cfg: T.TrainConfig) -> DataFrame:
    rows = scaled_dense_rows(spark, tables)
    result = T.train(rows, cfg)
    folder = run_folder(spark, job)
    T.save_network(spark, result.network, f"{folder}/model")
    spark.createDataFrame(result.losses, "epoch int, train_loss double, val_loss double").write.mode(
        "overwrite"
    ).parquet(f"{folder}/losses")
    return _weights(spark, T.load_network(spark, f"{folder}/model"))


def nn_train_dense(spark: SparkSession, tables: str) -> DataFrame:
    return _train_job(spark, tables, "nn_train_dense", base_config())


def nn_sparse_train(spark: SparkSession, tables: str) -> DataFrame:
    """Sparsity penalty 0.5 toward a mean hidden activation of 0.05."""
    cfg = base_config(sparsity_penalty=0.5, sparsity_target=0.05)
    return _train_job(spark, tables, "nn_sparse_train", cfg)


def nn_dropout_train(spark: SparkSession, tables: str) -> DataFrame:
    """Dropout of hidden units with fraction 0.2 during training."""
    return _train_job(spark, tables, "nn_dropout_train", base_config(dropout=0.2))


def nn_denoising_train(spark: SparkSession, tables: str) -> DataFrame:
    """Inputs masked to zero with fraction 0.2; targets stay clean."""
    return _train_job(spark, tables, "nn_denoising_train", base_config(input_mask=0.2))


def nn_train_tanh(spark: SparkSession, tables: str) -> DataFrame:
    """Hyperbolic tangent hidden units and a sigmoid output; start weights stand beside the fitted ones."""
    cfg = base_config(activation="tanh_opt", output="sigm")
    start = _weights(spark, NN.Network(T.initial_weights(cfg), cfg.activation, cfg.output))
    fitted = _train_job(spark, tables, "nn_train_tanh", cfg)
    return start.withColumnRenamed("weight", "start_weight").join(fitted, ["layer", "unit", "input"])


def dense_network_scoring_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the labels of held-out dense rows in their own units.

    Column scaling and network are fitted on the training rows as one pipeline, which is saved
    and loaded again before it predicts.
    """
    scan = L.scan(spark, L.parse_dense_lines(L.read_lines(spark, tables, "dense_lines")), "dense_network_scoring_job")
    train_rows, test_rows = keyed_split(scan.rows, SCORING_SPLIT, SCORING_SPLIT_SEED)
    network = NeuralNetwork(layers=LAYERS, activation="tanh_opt", output="sigm", seed=TRAIN_SEED, scaled=True)
    path = f"{scan.folder}/model"
    Pipeline(stages=[network]).fit(train_rows).write().overwrite().save(path)
    return PipelineModel.load(path).transform(test_rows).select("file", "line_no", "label", "prediction")


def nn_epoch_losses(spark: SparkSession, tables: str) -> DataFrame:
    rows = scaled_dense_rows(spark, tables)
    train_rows, val_rows = keyed_split(rows, VALIDATION, TRAIN_SEED)
    result = T.train(train_rows, base_config(), validation=val_rows)
    return spark.createDataFrame(result.losses, "epoch int, train_loss double, val_loss double")


def nn_class_network_job(spark: SparkSession, tables: str) -> DataFrame:
    """Learn the class of count lines with one sigmoid output per class and score every row.

    The classes are the labels of the training rows. The predicted class has the largest
    output, ties going to the smaller label. Bad lines go to quarantine; the network, its
    classes and the test accuracy are written beside them.
    """
    scan = L.scan(spark, L.parse_count_lines(L.read_lines(spark, tables, "count_lines")), "nn_class_network_job")
    rows = minmax_scale(scan.rows, COUNTS, scale_label=False).withColumn(
        "side", split_side(CLASS_SPLIT_SEED, ["file", "line_no"], CLASS_TRAIN_FRACTION)
    )
    train_rows = rows.where(F.col("side") == "train")
    found = train_rows.groupBy("label").count()
    classes = [r["label"] for r in materialize(spark, found, f"{scan.folder}/classes").orderBy("label").collect()]
    one_per_class = F.transform(lit_array(classes), lambda c: (F.col("label") == c).cast("double"))
    result = T.train(
        train_rows.withColumn("label", one_per_class), base_config(layers=[COUNTS, 7, len(classes)], output="sigm")
    )
    T.save_network(spark, result.network, f"{scan.folder}/model")
    outputs = NN.forward(T.load_network(spark, f"{scan.folder}/model"), F.col("features"))[-1]
    largest = F.array_position("outputs", F.array_max("outputs")).cast("int")
    scored = materialize(
        spark,
        rows.select("file", "line_no", "side", "label", outputs.alias("outputs")).withColumn(
            "prediction", F.element_at(lit_array(classes), largest)
        ),
        f"{scan.folder}/scored",
    )
    right = (F.col("prediction") == F.col("label")).cast("double")
    scored.where(F.col("side") == "test").agg(F.count(F.lit(1)).alias("n_test"), F.avg(right).alias("accuracy")).write.parquet(
        f"{scan.folder}/accuracy"
    )
    return scored
