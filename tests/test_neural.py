import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import batch_store
from orchard.operators import neural as NN
from orchard.operators import nn_training as T


def one_row(spark, x=1.0, y=1.0):
    return spark.createDataFrame([("f", 1, y, [x])], "file string, line_no long, label double, features array<double>")


TINY = [np.array([[0.0, 0.0]]), np.array([[0.0, 1.0]])]


def test_forward_loss_and_gradient_of_the_tiny_network(spark):
    net = NN.Network(TINY, "sigm", "linear")
    df = one_row(spark)
    acts = NN.forward(net, F.col("features"))
    row = df.select(acts[0].alias("h"), acts[1].alias("o")).first()
    assert row["h"] == [0.5] and row["o"] == [0.5]
    assert NN.loss_table(df, net).first()["loss"] == 0.125
    g = {(r["layer"], r["unit"], r["input"]): r["gradient"] for r in NN.gradient_table(df, net).collect()}
    assert g == {(0, 0, 0): -0.125, (0, 0, 1): -0.125, (1, 0, 0): -0.5, (1, 0, 1): -0.25}


def test_one_training_step_at_rate_two(spark):
    cfg = T.TrainConfig(layers=[1, 1, 1], step=2.0, momentum=0.5, batch_size=1, epochs=1,
                        initial_weights=TINY)
    net = T.train(one_row(spark), cfg).network
    assert np.allclose(net.weights[0], [[0.25, 0.25]]) and np.allclose(net.weights[1], [[1.0, 1.5]])


def test_sparsity_penalty_in_one_step(spark):
    cfg = T.TrainConfig(layers=[1, 1, 1], step=2.0, batch_size=1, epochs=1, initial_weights=TINY,
                        sparsity_penalty=0.5, sparsity_target=0.05)
    net = T.train(one_row(spark), cfg).network
    # The running mean is 0.01 * 0.5 = 0.005, so the penalty adds 0.5 * (-0.05 / 0.005 + 0.95 / 0.995).
    step = -2 * 0.25 * (-0.5 + 0.5 * (-10 + 0.95 / 0.995))
    assert np.allclose(net.weights[0], [[step, step]]) and np.allclose(net.weights[1], [[1.0, 1.5]])


def test_each_output_learns_its_own_label(spark):
    rng = np.random.default_rng(6)
    ws = [rng.normal(0, 0.5, (3, 3)), rng.normal(0, 0.5, (2, 4))]
    x, y = rng.uniform(0, 1, (5, 2)), rng.uniform(0, 1, (5, 2))
    df = spark.createDataFrame([("f", i, y[i].tolist(), x[i].tolist()) for i in range(5)],
                               "file string, line_no long, label array<double>, features array<double>")
    loss = lambda weights: NN.loss_table(df, NN.Network(weights)).first()["loss"]
    net = T.train(df, T.TrainConfig(layers=[2, 3, 2], step=1.0, momentum=0.0, batch_size=5, epochs=1,
                                    initial_weights=ws)).network
    gradients = {(r["layer"], r["unit"], r["input"]): r["gradient"] for r in NN.gradient_table(df, NN.Network(ws)).collect()}
    for l, u, c in gradients:
        assert math.isclose(ws[l][u, c] - net.weights[l][u, c], gradients[l, u, c], rel_tol=1e-9, abs_tol=1e-12)
    for l, u, c in [(0, 1, 2), (1, 0, 1), (1, 1, 1), (1, 1, 0)]:
        up, down = [w.copy() for w in ws], [w.copy() for w in ws]
        up[l][u, c] += 1e-5
        down[l][u, c] -= 1e-5
        assert math.isclose(gradients[l, u, c], (loss(up) - loss(down)) / 2e-5, rel_tol=1e-4, abs_tol=1e-8)


def test_labels_of_another_width_are_errors(spark):
    with pytest.raises(ValueError, match="array of 2 values"):
        T.train(one_row(spark), T.TrainConfig(layers=[1, 1, 2]))
    three = one_row(spark).withColumn("label", F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0)))
    with pytest.raises(Exception, match="label must have 2 values"):
        T.train(three, T.TrainConfig(layers=[1, 1, 2]))


@pytest.mark.parametrize("activation,output", [("sigm", "linear"), ("tanh_opt", "sigm"), ("sigm", "sigm")])
def test_gradient_matches_finite_differences(spark, activation, output):
    rng = np.random.default_rng(4)
    ws = [rng.normal(0, 0.5, (3, 3)), rng.normal(0, 0.5, (2, 4)), rng.normal(0, 0.5, (1, 3))]
    rows = [("f", i, float(rng.uniform()), [float(v) for v in rng.uniform(0, 1, 2)]) for i in range(6)]
    df = spark.createDataFrame(rows, "file string, line_no long, label double, features array<double>")
    net = NN.Network(ws, activation, output)
    grads = {(r["layer"], r["unit"], r["input"]): r["gradient"] for r in NN.gradient_table(df, net).collect()}
    x = np.array([r[3] for r in rows])
    y = np.array([r[2] for r in rows])[:, None]

    def loss(weights):
        acts, _ = T.forward_train(weights, x, np.zeros(len(x), dtype=np.int64),
                                  T.TrainConfig(layers=[2, 3, 2, 1], activation=activation, output=output), 1)
        return 0.5 * float(((y - acts[-1]) ** 2).sum()) / len(x)

    eps = 1e-6
    for (l, u, c), g in grads.items():
        up = [w.copy() for w in ws]
        down = [w.copy() for w in ws]
        up[l][u, c] += eps
        down[l][u, c] -= eps
        assert math.isclose(g, (loss(up) - loss(down)) / (2 * eps), rel_tol=1e-4, abs_tol=1e-8)
    acts, masks = T.forward_train(ws, x, np.zeros(len(x), dtype=np.int64),
                                  T.TrainConfig(layers=[2, 3, 2, 1], activation=activation, output=output), 1)
    summed, _ = T.gradients(ws, acts, masks, y, T.TrainConfig(layers=[2, 3, 2, 1], activation=activation,
                                                              output=output), None)
    for (l, u, c), g in grads.items():
        assert math.isclose(summed[l][u, c] / len(x), g, rel_tol=1e-9, abs_tol=1e-12)


def test_training_is_partition_independent(spark):
    rng = np.random.default_rng(5)
    rows = [("f", i, float(rng.uniform()), [float(v) for v in rng.uniform(0, 1, 3)]) for i in range(120)]
    df = spark.createDataFrame(rows, "file string, line_no long, label double, features array<double>")
    cfg = T.TrainConfig(layers=[3, 4, 1], batch_size=30, epochs=2, dropout=0.3, input_mask=0.2, seed=9)
    a = T.train(df.repartition(1), cfg).network
    b = T.train(df.repartition(5), cfg).network
    for wa, wb in zip(a.weights, b.weights):
        assert np.allclose(wa, wb, rtol=1e-9, atol=1e-12)


def test_keyed_masks_have_the_requested_rate():
    u = T.keyed_uniforms(np.arange(20000, dtype=np.int64).view(np.uint64), seed=3, epoch=1, layer=0, width=5)
    share = float((u < 0.3).mean())
    n = u.size
    assert abs(share * n - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1


def test_softmax_output_is_rejected():
    with pytest.raises(ValueError):
        T.TrainConfig(layers=[2, 2, 2], output="softmax")


@pytest.mark.parametrize("values", [1, 40, 1 << 18])
def test_a_batch_lies_in_its_own_partitions(spark, monkeypatch, values):
    monkeypatch.setattr(batch_store, "PARTITION_VALUES", values)  # batches spread over, or sharing, partitions
    rows = spark.range(60).select(
        (F.col("id") % 7).cast("int").alias("batch"), F.array(F.col("id").cast("double")).alias("label"),
        F.array(F.lit(1.0), F.col("id").cast("double")).alias("features"), F.xxhash64("id").alias("row_key"),
    )
    store = batch_store.BatchStore(rows, 60, 8, 3)
    try:
        assert store.blocks.getNumPartitions() == -(-8 // store.shared) * store.parts
        for batch in range(8):  # the last one has no rows
            found = store.sum(batch, lambda x, y, keys: np.array([len(keys), x[:, 1].sum(), y.sum()]), 3)
            own = range(batch, 60, 7) if batch < 7 else []
            assert found.tolist() == [len(own), sum(own), sum(own)]
    finally:
        store.close()


@pytest.mark.parametrize("options", [{}, {"dropout": 0.3}, {"input_mask": 0.2}, {"sparsity_penalty": 0.5}, {"activation": "tanh_opt"}])
def test_small_batches_share_jobs_and_give_the_same_weights(spark, monkeypatch, options):
    rng = np.random.default_rng(8)
    rows = [("f", i, float(rng.uniform()), [float(v) for v in rng.uniform(0, 1, 3)]) for i in range(90)]
    df = spark.createDataFrame(rows, "file string, line_no long, label double, features array<double>")
    cfg = T.TrainConfig(layers=[3, 4, 1], batch_size=9, epochs=2, seed=9, **options)
    jobs, run_job = [], type(spark.sparkContext).runJob
    monkeypatch.setattr(type(spark.sparkContext), "runJob", lambda *args: jobs.append(1) or run_job(*args))
    result = T.train(df, cfg)
    shared = result.network
    assert math.isclose(result.losses[-1][1], NN.loss_table(df, shared).first()["loss"], rel_tol=1e-9)
    assert len(jobs) == 4  # the steps and the loss of each epoch, not one for each batch
    monkeypatch.setattr(batch_store, "PARTITION_VALUES", 12)  # batches spread over several tasks
    for a, b in zip(shared.weights, T.train(df, cfg).network.weights):
        assert np.allclose(a, b, rtol=1e-9, atol=1e-12)
