"""A small dense regression network trained data-parallel on Spark.

Each epoch the current weights and Adam moments (a few hundred numbers) travel to every task
in the task closure. Every partition runs mini-batch Adam over its own rows in Arrow batches
(NumPy, no per-row Python) and returns its weights, moments and row count; the driver averages
them weighted by rows (federated averaging, McMahan et al. 2017; Adam, Kingma and Ba 2015).
Partition count and within-partition order are fixed by key hashes, so training repeats
exactly. Scoring is plain column arithmetic - weighted sums and ``greatest(x, 0)`` - so it runs
inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import key_hash


def _shapes(layers: Sequence[int]) -> list[tuple[int, int]]:
    return [(layers[i], layers[i + 1]) for i in range(len(layers) - 1)]


def _unpack(theta: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    out, pos = [], 0
    for a, b in _shapes(layers):
        w = theta[pos:pos + a * b].reshape(a, b)
        pos += a * b
        out.append((w, theta[pos:pos + b]))
        pos += b
    return out


def _init(layers: Sequence[int], seed: int) -> np.ndarray:
    """Glorot-uniform hidden weights; the output layer and all biases start at zero, so that
    training starts from the mean of the labels."""
    rng = np.random.default_rng(seed)
    parts = []
    for i, (a, b) in enumerate(_shapes(layers)):
        lim = np.sqrt(6.0 / (a + b)) if i < len(layers) - 2 else 0.0
        parts += [rng.uniform(-lim, lim, size=a * b), np.zeros(b)]
    return np.concatenate(parts)


def forward(theta: np.ndarray, layers: Sequence[int], x: np.ndarray) -> np.ndarray:
    params = _unpack(theta, layers)
    h = x
    for i, (w, b) in enumerate(params):
        h = h @ w + b
        if i < len(params) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def loss_and_grad(theta: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error of a ReLU network with linear output, and its gradient."""
    params = _unpack(theta, layers)
    acts, pre = [x], []
    h = x
    for i, (w, b) in enumerate(params):
        z = h @ w + b
        pre.append(z)
        h = np.maximum(z, 0.0) if i < len(params) - 1 else z
        acts.append(h)
    err = acts[-1][:, 0] - y
    n = len(y)
    delta = (2.0 / n) * err[:, None]
    grads = []
    for i in range(len(params) - 1, -1, -1):
        w, _ = params[i]
        grads.append((acts[i].T @ delta, delta.sum(axis=0)))
        if i > 0:
            delta = (delta @ w.T) * (pre[i - 1] > 0)
    flat = []
    for gw, gb in reversed(grads):
        flat += [gw.ravel(), gb]
    return float(np.mean(err ** 2)), np.concatenate(flat)


@dataclass
class NeuralRegressor:
    """Trained weights with the standardisation they expect."""

    features: list[str]
    layers: list[int]
    theta: np.ndarray
    x_mean: list[float]
    x_std: list[float]
    y_mean: float
    y_std: float

    def predict(self) -> Column:
        """The prediction in label units as a column expression."""
        h = [
            (F.col(f"`{c}`").cast("double") - F.lit(m)) / F.lit(s)
            for c, m, s in zip(self.features, self.x_mean, self.x_std)
        ]
        params = _unpack(self.theta, self.layers)
        for li, (w, b) in enumerate(params):
            nxt = []
            for j in range(w.shape[1]):
                z = F.lit(float(b[j]))
                for i in range(w.shape[0]):
                    z = z + h[i] * F.lit(float(w[i, j]))
                nxt.append(F.greatest(z, F.lit(0.0)) if li < len(params) - 1 else z)
            h = nxt
        return h[0] * F.lit(self.y_std) + F.lit(self.y_mean)

    def record(self) -> dict:
        """Everything needed to restore the model, as plain values."""
        return {**vars(self), "theta": self.theta.tolist()}

    @staticmethod
    def restore(record: dict) -> NeuralRegressor:
        return NeuralRegressor(**{**record, "theta": np.array(record["theta"])})


ADAM = dict(lr=1e-2, b1=0.9, b2=0.999, eps=1e-7)


def _local_epoch(theta, m, v, t, layers, batch, seed, epoch, n_features):
    """mapInPandas body: Adam over this partition's rows, mini-batches of ``batch``."""
    from pyspark import TaskContext

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, epoch, pid])
        th, mm, vv, step = theta.copy(), m.copy(), v.copy(), t
        rows = 0
        for pdf in frames:
            data = pdf.to_numpy(dtype=np.float64)
            order = rng.permutation(len(data))
            x, y = data[order, :n_features], data[order, n_features]
            rows += len(y)
            for s in range(0, len(y), batch):
                _, g = loss_and_grad(th, layers, x[s:s + batch], y[s:s + batch])
                step += 1
                mm = ADAM["b1"] * mm + (1 - ADAM["b1"]) * g
                vv = ADAM["b2"] * vv + (1 - ADAM["b2"]) * g * g
                mh = mm / (1 - ADAM["b1"] ** step)
                vh = vv / (1 - ADAM["b2"] ** step)
                th = th - ADAM["lr"] * mh / (np.sqrt(vh) + ADAM["eps"])
        if rows:
            yield pd.DataFrame({"theta": [th.tolist()], "m": [mm.tolist()], "v": [vv.tolist()],
                                "steps": [step - t], "rows": [rows]})

    return run


_EPOCH_SCHEMA = T.StructType([
    T.StructField("theta", T.ArrayType(T.DoubleType())), T.StructField("m", T.ArrayType(T.DoubleType())),
    T.StructField("v", T.ArrayType(T.DoubleType())), T.StructField("steps", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def fit_regressor(
    train: DataFrame, key: str, features: Sequence[str], label: str, *, hidden: Sequence[int] = (5, 5),
    epochs: int = 20, batch: int = 10, seed: int = 0, partitions: int = 8,
) -> NeuralRegressor:
    """Train a ReLU network (linear output) on standardised inputs and target with squared
    loss, mini-batches of ``batch`` and Adam, for ``epochs`` passes.

    The rows are dealt to ``partitions`` tasks, whatever their number. More tasks train a large
    table faster; each takes fewer steps between averages. The model depends on this number, so
    it is a parameter and not taken from the cluster."""
    features = list(features)
    layers = [len(features), *hidden, 1]
    stats = train.agg(
        *[F.avg(F.col(f"`{c}`").cast("double")).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_samp(F.col(f"`{c}`").cast("double")).alias(f"s{i}") for i, c in enumerate(features)],
        F.avg(F.col(label).cast("double")).alias("my"), F.stddev_samp(F.col(label).cast("double")).alias("sy"),
    ).first()
    x_mean = [float(stats[f"m{i}"] or 0.0) for i in range(len(features))]
    x_std = [float(stats[f"s{i}"]) if stats[f"s{i}"] else 1.0 for i in range(len(features))]
    y_mean, y_std = float(stats["my"] or 0.0), float(stats["sy"]) if stats["sy"] else 1.0
    z = [((F.col(f"`{c}`").cast("double") - F.lit(mu)) / F.lit(sd)).alias(f"_z{i}")
         for i, (c, mu, sd) in enumerate(zip(features, x_mean, x_std))]
    zy = ((F.col(label).cast("double") - F.lit(y_mean)) / F.lit(y_std)).alias("_zy")
    data = (
        train.select(key_hash([key], seed).alias("_h"), *z, zy)
        .repartition(partitions, "_h").sortWithinPartitions("_h").drop("_h")
        .persist()
    )
    try:
        theta = _init(layers, seed)
        m, v, t = np.zeros_like(theta), np.zeros_like(theta), 0
        for epoch in range(epochs):
            body = _local_epoch(theta, m, v, t, layers, batch, seed, epoch, len(features))
            parts = data.mapInPandas(body, _EPOCH_SCHEMA).collect()
            w = np.array([p["rows"] for p in parts], dtype=np.float64)
            w = w / w.sum()
            theta = sum(wi * np.array(p["theta"]) for wi, p in zip(w, parts))
            m = sum(wi * np.array(p["m"]) for wi, p in zip(w, parts))
            v = sum(wi * np.array(p["v"]) for wi, p in zip(w, parts))
            t += int(round(sum(wi * p["steps"] for wi, p in zip(w, parts))))
    finally:
        data.unpersist()
    return NeuralRegressor(features, layers, theta, x_mean, x_std, y_mean, y_std)
