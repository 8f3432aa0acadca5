"""Per-partition matrix passes that evaluate many logistic models over one training table.

A batch of m models trained on different folds could be evaluated with native expressions
by joining every row with the models that train on its fold, but that turns each row into
up to m rows before the aggregate.  Here each task computes the margins of many rows and all
models that train on them as one matrix product.  Each task emits the partial sums of every
model, and ``reduceByKey`` adds them up, so the shuffle carries m rows per task whatever the
table size.

Handing rows to Python costs more than the sums of a few models.  So :func:`packed` turns the
table into an RDD of blocks, each the matrix of some rows of one fold as plain bytes, which reach
Python as they are stored.  A fit packs its table once and reads the blocks in every pass.

The coefficient matrices reach the executors as Spark broadcast variables, bounded by
``MAX_BROADCAST_MODELS`` models, and rows are processed in chunks whose work arrays stay
small enough for a processor's cache.  Each task uses the same work arrays for all its chunks:
asking the system for new ones takes several times as long as the sums themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from raresignal.config import MAX_BROADCAST_MODELS
from raresignal.functions.logistic import feature_cols

# Upper bound on rows x models held in one work array of a task, which is read several times in a row (256 kB).
CELLS_IN_CACHE = 1 << 15

# Rows whose probabilities are multiplied before one logarithm is taken.
MOST_FACTORS = 500

# A product below this has lost digits.
SMALLEST_PRODUCT = 1e-300

# Up to so many Hessians, rows are weighed for each model instead of sharing the products of their inputs.
FEW_HESSIANS = 6

# Models whose partial sums one task adds up.
MODELS_PER_SUM = 1000


def packed(data: DataFrame, d: int, weights: list[str] | tuple[str, ...] = ()) -> RDD[tuple[int, bytes]]:
    """``data`` (fold, y, x1..xd) as blocks: fold, and the values of some of its rows as bytes.

    A row's values are y * x1 .. y * xd, all that loss and gradient need, and the ``weights``
    columns.  Rows without fold train no model and are left out.
    """
    xs = feature_cols(d)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = batch["fold"].to_numpy(zero_copy_only=False)
            y = batch["y"].to_numpy(zero_copy_only=False).astype(np.float64)
            column = lambda name: batch[name].to_numpy(zero_copy_only=False).astype(np.float64)
            values = np.stack([*(y * column(x) for x in xs), *(column(w) for w in weights)], axis=1)
            folds = [int(f) for f in np.unique(fold) if f >= 0]
            blocks = [values[fold == f].tobytes() for f in folds]
            yield pa.RecordBatch.from_arrays([pa.array(folds, pa.int32()), pa.array(blocks, pa.binary())], ["fold", "_rows"])

    blocks = data.select("fold", "y", *xs, *weights).mapInArrow(pack, "fold int, _rows binary")
    return blocks.rdd.map(lambda block: (block[0], bytes(block[1])))


def _rows_at_once(n_models: int) -> int:
    return min(MOST_FACTORS, max(64, CELLS_IN_CACHE // n_models))


def _chunks(blocks: Iterator[tuple[int, bytes]], mask: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Fold of a block and its rows a few at a time, for blocks that train any model."""
    for fold, block in blocks:
        if fold >= len(mask) or not mask[fold].any():
            continue
        rows = np.frombuffer(block, np.float64).reshape(-1, width)
        step = _rows_at_once(int(mask[fold].sum()))
        for at in range(0, len(rows), step):
            yield fold, rows[at : at + step]


def _membership(folds_per_model: list[tuple[int, ...]]) -> np.ndarray:
    """Boolean (fold, model) matrix: True where the model trains on that fold."""
    n_folds = max((f for folds in folds_per_model for f in folds), default=-1) + 1
    mask = np.zeros((max(n_folds, 1), len(folds_per_model)), dtype=bool)
    for j, folds in enumerate(folds_per_model):
        for f in folds:
            if f >= 0:
                mask[f, j] = True
    return mask


def _logistic_loss(yz: np.ndarray) -> np.ndarray:
    """ln(1 + e^(-yz)) without overflow."""
    return np.maximum(-yz, 0.0) + np.log1p(np.exp(-np.abs(yz)))


class _Margins:
    """Work arrays for the margins of some rows under the models of one fold, and what follows from them."""

    def __init__(self, n_models: int, n_steps: int = 1):
        self._rows = _rows_at_once(n_models)
        self.steps_at_once = min(n_steps, max(1, CELLS_IN_CACHE // (self._rows * n_models)))
        self._arrays = np.empty((3, self._rows, self.steps_at_once * n_models))

    def of(self, yx: np.ndarray, coefs: np.ndarray) -> np.ndarray:
        """y z of every row and model; ``coefs`` has one column per model."""
        return np.matmul(yx, coefs, out=self._arrays[0, : len(yx)])

    def less(self, z0: np.ndarray, ts: np.ndarray, zu: np.ndarray) -> np.ndarray:
        """z0 - t zu for at most ``steps_at_once`` steps t, side by side: all models of the first step, then of the next."""
        n, m = zu.shape
        yz = self._arrays[0].reshape(-1)[: n * len(ts) * m].reshape(n, len(ts), m)
        np.multiply(zu[:, None], -ts[:, None], out=yz)
        yz += z0[:, None]
        return yz.reshape(n, -1)

    def chances(self, yz: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """1 / (1 + e^(yz)), the weight of a row in the gradient, and 1 less that."""
        right, wrong = self._arrays[1:].reshape(2, -1)[:, : yz.size].reshape(2, *yz.shape)
        np.exp(yz, out=right)
        np.add(right, 1.0, out=wrong)
        np.reciprocal(wrong, out=wrong)
        right *= wrong
        return wrong, right


def _summed_loss(yz: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Column sums of ln(1 + e^(-yz)) over at most MOST_FACTORS rows, given right = 1 / (1 + e^(-yz)): one logarithm a column."""
    product = np.multiply.reduce(right, axis=0)
    if (product > SMALLEST_PRODUCT).all():
        return -np.log(product)
    return _logistic_loss(yz).sum(axis=0)


def _broadcast_models(spark: SparkSession, n_models: int, *arrays: np.ndarray):
    if n_models > MAX_BROADCAST_MODELS:
        raise ValueError(f"{n_models} models in one pass; at most {MAX_BROADCAST_MODELS}")
    return spark.sparkContext.broadcast(arrays)


def _added(blocks: RDD[tuple[int, bytes]], n_models: int, partial_sums: Callable[[Iterator[tuple[int, bytes]]], np.ndarray]) -> np.ndarray:
    """Sums over all tasks of what ``partial_sums`` makes of a task's blocks: one row per model."""

    def parts(blocks: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, np.ndarray]]:
        sums = partial_sums(blocks)
        for at in range(0, n_models, MODELS_PER_SUM):
            yield at // MODELS_PER_SUM, sums[at : at + MODELS_PER_SUM]

    found = dict(blocks.mapPartitions(parts).reduceByKey(np.add, -(-n_models // MODELS_PER_SUM)).collect())
    return np.concatenate([found[i] for i in sorted(found)]) if found else np.zeros((0, 1))


def matrix_loss_and_gradient(
    spark: SparkSession,
    blocks: RDD[tuple[int, bytes]],
    models: list[tuple[int, tuple[int, ...], np.ndarray]],
    d: int,
    with_gradient: bool = True,
    weights: list[str | None] | None = None,
    columns: tuple[str, ...] = (),
) -> dict[int, tuple[int, float, np.ndarray | None]]:
    """Rows, unpenalised loss sum and gradient sum of every model over its training folds.

    ``models``: (key, training folds, beta); ``blocks`` come from :func:`packed`, with the weight
    columns ``columns``.  ``weights`` names, for each model, the column by which its rows count
    (None: each once).  One pass.  Models without training rows are absent from the result.
    """
    keys = np.array([int(m[0]) for m in models], dtype=np.int64)
    bc = _broadcast_models(
        spark, len(models), np.stack([np.asarray(m[2], dtype=np.float64) for m in models]), _membership([m[1] for m in models])
    )
    weight_at = np.array([columns.index(name) if name else -1 for name in weights or [None] * len(models)])

    def partial_sums(blocks: Iterator[tuple[int, bytes]]) -> np.ndarray:
        B, mask = bc.value
        sums = np.zeros((len(keys), 2 + d))  # rows, loss, gradient
        folds = {}
        with np.errstate(over="ignore", invalid="ignore"):
            for fold, rows in _chunks(blocks, mask, d + len(columns)):
                if fold not in folds:
                    on = np.flatnonzero(mask[fold])
                    folds[fold] = on, np.ascontiguousarray(B[on].T), weight_at[on], _Margins(len(on)), np.zeros((len(on), 2 + d))
                _, coefs, by, margins, part = folds[fold]
                yx = rows[:, :d]
                yz = margins.of(yx, coefs)
                wrong, right = margins.chances(yz)
                part[:, 0] += len(rows)
                if (by >= 0).any():
                    w = np.where(by >= 0, rows[:, d + np.maximum(by, 0)], 1.0)
                    part[:, 1] += (_logistic_loss(yz) * w).sum(axis=0)
                    wrong *= w
                else:
                    part[:, 1] += _summed_loss(yz, right)
                if with_gradient:
                    part[:, 2:] -= wrong.T @ yx
        for on, *_, part in folds.values():
            sums[on] += part
        return sums

    try:
        sums = _added(blocks, len(keys), partial_sums)
    finally:
        bc.unpersist()
    return {int(k): (int(s[0]), float(s[1]), s[2:] if with_gradient else None) for k, s in zip(keys, sums) if s[0]}


def matrix_loss_gradient_hessian(
    spark: SparkSession, blocks: RDD[tuple[int, bytes]], models: list[tuple[int, tuple[int, ...], np.ndarray]], d: int
) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Unpenalised loss, gradient and Hessian sums of every model over its training folds.

    ``models``: (key, training folds, beta); ``blocks`` come from :func:`packed`, without weights.
    The products of a row's inputs serve all models, whose Hessians are then one matrix product; for a few
    models it is quicker to weigh the rows for each.
    Each task emits, per model, the d rows of its Hessian, its gradient and its loss as d + 2 rows of d values.
    """
    keys = np.array([int(m[0]) for m in models], dtype=np.int64)
    bc = _broadcast_models(
        spark, len(models), np.stack([np.asarray(m[2], dtype=np.float64) for m in models]), _membership([m[1] for m in models])
    )
    first, second = np.triu_indices(d)
    width = 1 + d + len(first)

    def partial_sums(blocks: Iterator[tuple[int, bytes]]) -> np.ndarray:
        B, mask = bc.value
        sums = np.zeros((len(keys), d + 2, d))
        folds = {}
        products = np.empty((len(first), MOST_FACTORS))
        with np.errstate(over="ignore", invalid="ignore"):
            for fold, yx in _chunks(blocks, mask, d):
                if fold not in folds:
                    on = np.flatnonzero(mask[fold])
                    folds[fold] = on, np.ascontiguousarray(B[on].T), _Margins(len(on)), np.zeros((len(on), width))
                _, coefs, margins, part = folds[fold]
                yz = margins.of(yx, coefs)
                wrong, right = margins.chances(yz)
                part[:, 0] += _summed_loss(yz, right)
                part[:, 1 : d + 1] -= wrong.T @ yx
                # An overflow of e^(yz) leaves no number here; the curvature is 0 there.
                np.nan_to_num(right, copy=False, nan=1.0)
                right *= wrong
                if len(on) <= FEW_HESSIANS:
                    weighted = (right[:, :, None] * yx[:, None]).reshape(len(yx), -1)
                    part[:, d + 1 :] += (weighted.T @ yx).reshape(-1, d, d)[:, first, second]
                    continue
                columns, pairs, at = np.ascontiguousarray(yx.T), products[:, : len(yx)], 0
                for i in range(d):
                    np.multiply(columns[i], columns[i:], out=pairs[at : at + d - i])
                    at += d - i
                part[:, d + 1 :] += (pairs @ right).T
        for on, *_, part in folds.values():
            sums[on, d + 1, 0] += part[:, 0]
            sums[on, d] += part[:, 1 : d + 1]
            upper = np.zeros((len(on), d, d))
            upper[:, first, second] = upper[:, second, first] = part[:, d + 1 :]
            sums[on, :d] += upper
        return sums

    try:
        sums = _added(blocks, len(keys), partial_sums)
    finally:
        bc.unpersist()
    return {int(k): (float(s[d + 1, 0]), s[d], s[:d]) for k, s in zip(keys, sums)}


def matrix_directional_losses(
    spark: SparkSession,
    blocks: RDD[tuple[int, bytes]],
    items: list[tuple[int, tuple[int, ...], np.ndarray, np.ndarray]],
    steps: list[float],
    d: int,
    n_weights: int = 0,
) -> dict[tuple[int, int], float]:
    """Unpenalised loss sums of ``beta - t * u`` for every step t, in one pass.

    ``items``: (key, training folds, beta, direction u); ``blocks`` come from :func:`packed`, with
    ``n_weights`` weight columns, which are not used.  Each row's margins ``beta.x`` and ``u.x``
    come from two matrix products; every candidate margin is ``beta.x - t * u.x``.
    Returns (key, step index) -> loss sum for models with training rows.
    """
    keys = np.array([int(it[0]) for it in items], dtype=np.int64)
    ts = np.asarray(steps, dtype=np.float64)
    bc = _broadcast_models(
        spark,
        len(items),
        np.stack([np.asarray(it[2], dtype=np.float64) for it in items]),
        np.stack([np.asarray(it[3], dtype=np.float64) for it in items]),
        _membership([it[1] for it in items]),
    )

    def partial_sums(blocks: Iterator[tuple[int, bytes]]) -> np.ndarray:
        B, U, mask = bc.value
        sums = np.zeros((len(keys), 1 + len(ts)))  # rows, loss of each step
        folds = {}
        with np.errstate(over="ignore", invalid="ignore"):
            for fold, rows in _chunks(blocks, mask, d + n_weights):
                if fold not in folds:
                    on = np.flatnonzero(mask[fold])
                    folds[fold] = on, np.ascontiguousarray(B[on].T), np.ascontiguousarray(U[on].T), _Margins(len(on), len(ts)), np.zeros((len(on), 1 + len(ts)))
                _, coefs, towards, margins, part = folds[fold]
                yx = rows[:, :d]
                z0, zu = yx @ coefs, yx @ towards
                part[:, 0] += len(rows)
                for j in range(0, len(ts), margins.steps_at_once):
                    some = ts[j : j + margins.steps_at_once]
                    yz = margins.less(z0, some, zu)
                    loss = _summed_loss(yz, margins.chances(yz)[1])
                    part[:, 1 + j : 1 + j + len(some)] += loss.reshape(len(some), -1).T
        for on, *_, part in folds.values():
            sums[on] += part
        return sums

    try:
        sums = _added(blocks, len(keys), partial_sums)
    finally:
        bc.unpersist()
    return {(int(k), j): float(loss) for k, s in zip(keys, sums) if s[0] for j, loss in enumerate(s[1:])}
