"""Mini-batch training of feed-forward networks (momentum, rate decay, L2, sparsity,
dropout and input masking).

Training is a sequence of small synchronous steps, one for each mini-batch. Tasks do the forward
and backward pass with NumPy. A task takes the steps of all small batches in its partition and
returns the weights for the next one; the parts of a large batch are worked on side by side
(see :mod:`orchard.operators.batch_store`).
With a sparsity penalty a first pass per batch measures the hidden units' mean
activations, because the penalty uses the running mean updated from the current batch.

Randomness is keyed: batch membership is :func:`orchard.operators.prepare.batch_of` and
dropout and input masks are hashes of (seed, epoch, row key, layer, unit), so a run is
the same on any partitioning and a lost task recomputes exactly the same masks.

Dropout is not inverted: training keeps a unit when its draw exceeds the fraction, and
scoring multiplies hidden activations by the keep rate instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import neural as NN
from orchard.operators.batch_store import BatchStore
from orchard.operators.prepare import batch_of, n_batches

TANH_A = 1.7159
TANH_B = 2.0 / 3.0


@dataclass
class TrainConfig:
    layers: list[int]
    activation: str = "sigm"
    output: str = "linear"
    step: float = 2.0
    step_decay: float = 1.0
    momentum: float = 0.5
    reg: float = 0.0
    sparsity_penalty: float = 0.0
    sparsity_target: float = 0.05
    running_decay: float = 0.99
    input_mask: float = 0.0
    dropout: float = 0.0
    batch_size: int = 100
    epochs: int = 10
    seed: int = 1
    initial_weights: list[np.ndarray] | None = field(default=None)

    def __post_init__(self):
        if self.activation not in NN.ACTIVATIONS:
            raise ValueError(f"activation must be one of {NN.ACTIVATIONS}")
        if self.output not in NN.OUTPUTS:
            raise ValueError(f"output must be one of {NN.OUTPUTS}; softmax is not supported")
        if self.sparsity_penalty > 0 and self.activation != "sigm":
            raise ValueError("the sparsity penalty needs sigmoid hidden units")


def initial_weights(cfg: TrainConfig) -> list[np.ndarray]:
    rng = np.random.default_rng(cfg.seed)
    ws = []
    for l in range(len(cfg.layers) - 1):
        n_in, n_out = cfg.layers[l], cfg.layers[l + 1]
        r = 4.0 * np.sqrt(6.0 / (n_in + n_out))
        ws.append(rng.uniform(-r, r, size=(n_out, n_in + 1)))
    if cfg.initial_weights:
        for l, w in enumerate(cfg.initial_weights):
            ws[l] = np.asarray(w, dtype=float).copy()
    return ws


# ---- keyed uniforms inside the tasks ------------------------------------------------

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays."""
    x = x ^ (x >> np.uint64(30))
    x = x * _M1
    x = x ^ (x >> np.uint64(27))
    x = x * _M2
    return x ^ (x >> np.uint64(31))


def keyed_uniforms(row_keys: np.ndarray, seed: int, epoch: int, layer: int, width: int) -> np.ndarray:
    """(rows, width) uniforms in [0, 1) from (seed, epoch, row key, layer, unit)."""
    with np.errstate(over="ignore"):
        base = _mix(row_keys.astype(np.uint64) ^ _mix(np.uint64(seed) * _GOLD + np.uint64(epoch)))
        base = _mix(base + np.uint64(layer + 1) * _GOLD)
        units = np.arange(width, dtype=np.uint64)
        h = _mix(base[:, None] + (units[None, :] + np.uint64(1)) * _GOLD)
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)


# ---- forward and backward in NumPy ---------------------------------------------------


def _act(z, kind):
    if kind == "sigm":
        return 1.0 / (1.0 + np.exp(-z))
    if kind == "tanh_opt":
        return TANH_A * np.tanh(TANH_B * z)
    return z


def _dact(a, kind):
    if kind == "sigm":
        return a * (1.0 - a)
    return TANH_A * TANH_B * (1.0 - (a / TANH_A) ** 2)


def forward_train(ws, x, keys, cfg: TrainConfig, epoch: int):
    """Activations (input first) and dropout masks of one training pass."""
    if cfg.input_mask > 0:
        x = x * (keyed_uniforms(keys, cfg.seed, epoch, -1, x.shape[1]) >= cfg.input_mask)
    acts, masks = [x], []
    for l, w in enumerate(ws):
        last = l == len(ws) - 1
        z = acts[-1] @ w[:, 1:].T + w[:, 0]
        a = _act(z, cfg.output if last else cfg.activation)
        if not last and cfg.dropout > 0:
            m = (keyed_uniforms(keys, cfg.seed, epoch, l, a.shape[1]) > cfg.dropout).astype(float)
            a = a * m
            masks.append(m)
        else:
            masks.append(None)
        acts.append(a)
    return acts, masks


def gradients(ws, acts, masks, y, cfg: TrainConfig, running):
    """Summed (not averaged) gradients of the batch and its summed squared error."""
    out = acts[-1]
    e = y - out
    delta = -e if cfg.output == "linear" else -e * out * (1.0 - out)
    grads = [None] * len(ws)
    for l in range(len(ws) - 1, -1, -1):
        inputs = acts[l]
        grads[l] = np.hstack([delta.sum(0)[:, None], delta.T @ inputs])
        if l == 0:
            break
        back = delta @ ws[l][:, 1:]
        if cfg.sparsity_penalty > 0 and running is not None:
            p = np.clip(running[l - 1], 1e-12, 1 - 1e-12)
            rho = cfg.sparsity_target
            back = back + cfg.sparsity_penalty * (-rho / p + (1.0 - rho) / (1.0 - p))
        delta = back * _dact(acts[l], cfg.activation)
        if masks[l - 1] is not None:
            delta = delta * masks[l - 1]
    return grads, float((e * e).sum())


def _activation_sums(ws, cfg: TrainConfig, epoch: int):
    """Block function: the number of rows and each hidden unit's summed activation."""

    def run(x, y, keys):
        acts, _ = forward_train(ws, x, keys, cfg, epoch)
        return np.concatenate([[len(x)], *(a.sum(0) for a in acts[1:-1])])

    return run


def _gradient_sums(ws, cfg: TrainConfig, epoch: int, running):
    """Block function: the number of rows and the summed gradient of every weight."""

    def run(x, y, keys):
        acts, masks = forward_train(ws, x, keys, cfg, epoch)
        grads, _ = gradients(ws, acts, masks, y, cfg, running)
        return np.concatenate([[len(x)], *(g.ravel() for g in grads)])

    return run


def _step(cfg: TrainConfig, epoch: int, rate: float):
    """Step function: weights, velocities and running mean activations after one more batch."""

    def run(state, batch_sum):
        ws, vel, running = state
        if cfg.sparsity_penalty > 0:
            s = batch_sum(_activation_sums(ws, cfg, epoch), 1 + sum(len(r) for r in running))
            if s[0] == 0:
                return state
            means = np.split(s[1:] / s[0], np.cumsum([len(r) for r in running])[:-1])
            running = [cfg.running_decay * r + (1 - cfg.running_decay) * mean for r, mean in zip(running, means)]
        tot = batch_sum(_gradient_sums(ws, cfg, epoch, running), 1 + sum(w.size for w in ws))
        n = tot[0]
        if n == 0:
            return state
        ws, vel, offset = list(ws), list(vel), 1
        for l, w in enumerate(ws):
            g = tot[offset:offset + w.size].reshape(w.shape) / n
            offset += w.size
            if cfg.reg > 0:
                g = g + cfg.reg * np.hstack([np.zeros((w.shape[0], 1)), w[:, 1:]])
            vel[l] = cfg.momentum * vel[l] + rate * g if cfg.momentum > 0 else rate * g
            ws[l] = w - vel[l]
        return ws, vel, running

    return run


def _error_sums(net: NN.Network):
    """Block function: the number of rows and the summed squared error in scoring mode."""

    def run(x, y, keys):
        for l, w in enumerate(net.weights):
            last = l == len(net.weights) - 1
            x = _act(x @ w[:, 1:].T + w[:, 0], net.output if last else net.activation)
            if not last:
                x = x * (1.0 - net.dropout)
        return np.array([len(x), ((y - x) ** 2).sum()])

    return run


@dataclass
class TrainResult:
    network: NN.Network
    losses: list[tuple[int, float, float | None]]


def train(rows: DataFrame, cfg: TrainConfig, validation: DataFrame | None = None,
          keys: tuple[str, ...] = ("file", "line_no")) -> TrainResult:
    """Train on ``label``, ``features array<double>`` and key columns. ``label`` is a number, or
    an ``array<double>`` with one value per output unit.

    Returns the network in scoring mode and, per epoch, the half mean squared error of the
    epoch's final weights over the training rows and (if given) the validation rows.
    """
    def prepared(df: DataFrame) -> DataFrame:
        label = NN.targets(df, cfg.layers[-1]).alias("label")
        return df.select(*keys, label, "features", F.xxhash64(*keys).alias("row_key")).persist(StorageLevel.MEMORY_AND_DISK)

    def deal(data: DataFrame, n_rows: int, epoch: int) -> BatchStore:
        batches = n_batches(n_rows, cfg.batch_size)
        dealt = data.withColumn("batch", batch_of(cfg.seed, epoch, list(keys), batches))
        return BatchStore(dealt, n_rows, batches, cfg.layers[0] + cfg.layers[-1])

    def loss(store: BatchStore | None, net: NN.Network) -> float | None:
        n, squared = store.sum_all(_error_sums(net), 2) if store is not None else (0, 0)
        return float(0.5 * squared / n) if n else None

    data = prepared(rows)
    held_out = None if validation is None else prepared(validation)
    store = val_store = None
    try:
        m = data.count()
        if held_out is not None:
            val_store = deal(held_out, held_out.count(), 0)
        ws = initial_weights(cfg)
        state = ws, [np.zeros_like(w) for w in ws], [np.zeros(w.shape[0]) for w in ws[:-1]]
        rate = cfg.step
        losses = []
        for epoch in range(1, cfg.epochs + 1):
            if store is not None:
                store.close()
            store = deal(data, m, epoch)
            state = store.fold(_step(cfg, epoch, rate), state)
            rate *= cfg.step_decay
            net = NN.Network(state[0], cfg.activation, cfg.output, cfg.dropout)
            losses.append((epoch, loss(store, net), loss(val_store, net)))
        return TrainResult(NN.Network(state[0], cfg.activation, cfg.output, cfg.dropout), losses)
    finally:
        for cached in (data, held_out):
            if cached is not None:
                cached.unpersist()
        for dealt in (store, val_store):
            if dealt is not None:
                dealt.close()


def save_network(spark: SparkSession, net: NN.Network, path: str) -> None:
    rows = [(l, u, c, w, net.activation, net.output, float(net.dropout)) for l, u, c, w in NN.weight_rows(net)]
    spark.createDataFrame(
        rows, "layer int, unit int, input int, weight double, activation string, output string, dropout double"
    ).coalesce(1).write.mode("overwrite").parquet(path)


def load_network(spark: SparkSession, path: str) -> NN.Network:
    rows = spark.read.parquet(path).collect()
    layers = sorted({r["layer"] for r in rows})
    ws = []
    for l in layers:
        lr = [r for r in rows if r["layer"] == l]
        w = np.zeros((max(r["unit"] for r in lr) + 1, max(r["input"] for r in lr) + 1))
        for r in lr:
            w[r["unit"], r["input"]] = r["weight"]
        ws.append(w)
    first = rows[0]
    return NN.Network(ws, first["activation"], first["output"], first["dropout"])
