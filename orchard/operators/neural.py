"""Feed-forward networks: forward pass, loss and gradient as column expressions.

A network is a list of weight matrices ``W[l]`` of shape ``(units[l+1], units[l] + 1)``
with the bias in column 0. Hidden layers use ``sigm`` (logistic) or ``tanh_opt``
(``1.7159 * tanh(2z/3)``); the output layer is ``sigm`` or ``linear``. The error is
``label - output`` and the loss is half the mean squared error summed over output units.

For a network with known weights every quantity is a higher-order SQL expression over
``features array<double>`` and ``label`` (a number, or an array with one per output), so scoring, loss and the mean gradient over a
table run in one JVM pass. Training (which changes the weights after every mini-batch)
lives in :mod:`orchard.operators.nn_training`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.vectors import lit_array

ACTIVATIONS = ("sigm", "tanh_opt")
OUTPUTS = ("sigm", "linear")


@dataclass
class Network:
    weights: list[np.ndarray]
    activation: str = "sigm"
    output: str = "linear"
    dropout: float = 0.0
    units: list[int] = field(init=False)

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"activation must be one of {ACTIVATIONS}")
        if self.output not in OUTPUTS:
            raise ValueError(f"output must be one of {OUTPUTS}")
        self.weights = [np.asarray(w, dtype=float) for w in self.weights]
        self.units = [self.weights[0].shape[1] - 1] + [w.shape[0] for w in self.weights]


def _act(z: Column, kind: str) -> Column:
    if kind == "sigm":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    if kind == "tanh_opt":
        return F.lit(1.7159) * F.tanh(z * F.lit(2.0 / 3.0))
    return z


def _layer(inputs: Column, w: np.ndarray, kind: str) -> Column:
    """array of ``kind(W . [1, inputs])`` over the layer's units."""
    units = []
    for u in range(w.shape[0]):
        row = lit_array(w[u, 1:])
        z = F.lit(float(w[u, 0])) + F.aggregate(
            F.zip_with(inputs, row, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
        )
        units.append(_act(z, kind))
    return F.array(*units)


def forward(net: Network, features: Column, scoring: bool = True) -> list[Column]:
    """Activations of every non-input layer; the last is the output.

    When ``scoring``, hidden activations are multiplied by the keep rate ``1 - dropout``
    before they feed the next layer, as non-inverted dropout requires.
    """
    acts = []
    current = features
    for l, w in enumerate(net.weights):
        last = l == len(net.weights) - 1
        a = _layer(current, w, net.output if last else net.activation)
        acts.append(a)
        current = a
        if not last and scoring and net.dropout > 0:
            current = F.transform(a, lambda v: v * F.lit(1.0 - net.dropout))
    return acts


def targets(df: DataFrame, outputs: int) -> Column:
    """``label`` as an array with one value per output unit.

    A plain number suits a network with one output. A label of any other width is an error.
    """
    if df.schema["label"].dataType.typeName() != "array":
        if outputs != 1:
            raise ValueError(f"label must be an array of {outputs} values, one for each output unit")
        return F.array("label")
    wrong = F.raise_error(F.lit(f"label must have {outputs} values, one for each output unit"))
    return F.when(F.size("label") == outputs, F.col("label")).otherwise(wrong)


def error(target: Column, output: Column) -> Column:
    """Per-unit error: target less output."""
    return F.zip_with(target, output, lambda t, o: t - o)


def loss_table(df: DataFrame, net: Network) -> DataFrame:
    """(n_rows, loss): half the mean over rows of the summed squared errors."""
    out = forward(net, F.col("features"))[-1]
    sq = F.aggregate(error(targets(df, net.units[-1]), out), F.lit(0.0), lambda acc, e: acc + e * e)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), (F.lit(0.5) * F.avg(sq)).alias("loss"))


def _derivative(a: Column, kind: str) -> Column:
    if kind == "sigm":
        return a * (F.lit(1.0) - a)
    return F.lit(1.7159 * 2.0 / 3.0) * (F.lit(1.0) - a * a / F.lit(1.7159**2))


def gradient_table(df: DataFrame, net: Network) -> DataFrame:
    """Mean back-propagated gradient of the loss: one row per (layer, unit, input).

    Activations and deltas are computed in projections first, so the aggregate reads
    plain columns instead of repeating the forward pass in every sum.
    """
    n = len(net.weights)
    acts = forward(net, F.col("features"), scoring=False)
    label = targets(df, net.units[-1]).alias("label")
    staged = df.select("features", label, *[a.alias(f"_a{l}") for l, a in enumerate(acts)])
    err = error(F.col("label"), F.col(f"_a{n - 1}"))
    if net.output == "sigm":
        delta = F.zip_with(err, F.col(f"_a{n - 1}"), lambda e, a: -e * a * (F.lit(1.0) - a))
    else:
        delta = F.transform(err, lambda e: -e)
    staged = staged.withColumn(f"_d{n - 1}", delta)
    for l in range(n - 2, -1, -1):
        w_next = net.weights[l + 1]
        units = []
        for u in range(w_next.shape[1] - 1):
            back = F.aggregate(
                F.zip_with(F.col(f"_d{l + 1}"), lit_array(w_next[:, u + 1]), lambda d, w: d * w),
                F.lit(0.0),
                lambda acc, v: acc + v,
            )
            units.append(back * _derivative(F.col(f"_a{l}")[u], net.activation))
        staged = staged.withColumn(f"_d{l}", F.array(*units))
    aggs = []
    for l, w in enumerate(net.weights):
        inputs = F.col("features") if l == 0 else F.col(f"_a{l - 1}")
        for u in range(w.shape[0]):
            d = F.col(f"_d{l}")[u]
            for c in range(w.shape[1]):
                x = F.lit(1.0) if c == 0 else inputs[c - 1]
                aggs.append(
                    F.struct(
                        F.lit(l).alias("layer"),
                        F.lit(u).alias("unit"),
                        F.lit(c).alias("input"),
                        F.avg(d * x).alias("gradient"),
                    )
                )
    return staged.agg(F.array(*aggs).alias("g")).select(F.explode("g").alias("g")).select("g.*")


def weight_rows(net: Network) -> list[tuple[int, int, int, float]]:
    return [
        (l, u, c, float(w[u, c]))
        for l, w in enumerate(net.weights)
        for u in range(w.shape[0])
        for c in range(w.shape[1])
    ]
