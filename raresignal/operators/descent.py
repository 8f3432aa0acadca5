"""Batched full-batch gradient descent for ridge-penalised logistic regression.

Objective of one model, summed (not averaged) over its training rows::

    F(beta) = sum ln(1 + e^(-y beta.x)) + lam * ||beta||^2
    grad F  = sum -y x / (1 + e^(y beta.x)) + 2 lam beta

Iteration k (from 1) computes the gradient g at the current beta and applies
``beta <- beta - step_k * g`` with ``step_k = gain / k**power``.  A model stops after the
iteration whose gradient norm is at most ``eps`` (that update still applies) or after
``max_iter`` iterations.

Many models train together.  Each iteration is ONE Spark pass over the training table, which
is packed into cached matrix blocks first: every task multiplies its blocks by the broadcast
coefficients of the active models that train on them, and emits per-model partial sums that are
added up by model (see :mod:`raresignal.operators.blocks`).  Only these sums reach the driver,
which updates the coefficients and drops finished models from the next pass.  Of many models that
lie close together, only some are summed (see :mod:`raresignal.operators.neighbours`).
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raresignal.config import (
    DEFAULT_EPS,
    DEFAULT_MAX_ITER,
    DEFAULT_POWER,
    LINE_SEARCH_A,
    LINE_SEARCH_B,
    LINE_SEARCH_STEPS,
    MAX_BROADCAST_MODELS,
    N_FEATURES,
)
from raresignal.functions.logistic import feature_cols
from raresignal.operators.blocks import matrix_directional_losses, matrix_loss_and_gradient, packed
from raresignal.operators.neighbours import derived_sums, third_moments
from raresignal.session import materialize, release


SAVE_PASSES = 10  # between two saves of the fits' state

# Fewer models than this cost little beside reading the rows, so each is summed by itself.
MANY_MODELS = 40


@dataclass(frozen=True)
class FitSpec:
    """One model to fit.  ``gain`` None means 1 / sum ||x||^2 over the model's training rows.

    ``weight`` names a column of the training table by which each row's loss counts.
    """

    key: int
    lam: float
    train_folds: tuple[int, ...]
    gain: float | None = None
    power: float = DEFAULT_POWER
    eps: float = DEFAULT_EPS
    max_iter: int = DEFAULT_MAX_ITER
    beta0: tuple[float, ...] | None = None
    weight: str | None = None


@dataclass
class FitResult:
    key: int
    lam: float
    beta: np.ndarray
    n_train: int
    gain: float
    iterations: int = 0
    final_grad_norm: float | None = None
    converged: bool = False
    final_loss: float | None = None
    trace: list[tuple[int, float, float, float, float]] = field(default_factory=list)


def training_table(
    df: DataFrame, d: int = N_FEATURES, n_partitions: int | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Project fold, y, the ``keep`` columns and x1..xd and materialise them.

    Every iteration re-reads this table, so it is written as a table in the shared
    checkpoint folder and cached; a lost executor recomputes its blocks from those files,
    not from the source.
    It is spread over one partition per ROWS_PER_PARTITION rows, and at least one per core,
    or over exactly ``n_partitions`` partitions when that is given.
    """
    slim = df.select(
        F.col("fold").cast("int").alias("fold"), F.col("y").cast("int").alias("y"), *keep, *feature_cols(d)
    )
    stored = materialize(slim, cache=False)
    spark = df.sparkSession
    if n_partitions is None:
        n_partitions = max(spark.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_PARTITION))
    # Reading the written table back may merge small files into few partitions; spread it
    # so every core works on every iteration.  The cached blocks recompute from the files.
    spread = stored if stored.rdd.getNumPartitions() == n_partitions else stored.repartition(n_partitions)
    spread = spread.persist(StorageLevel.MEMORY_AND_DISK)
    spread.count()
    return spread


# Rows per partition of a materialised training table: about 100 MB of 29 doubles.
ROWS_PER_PARTITION = 400_000


def fold_stats(data: DataFrame, d: int = N_FEATURES, weight: str | None = None) -> dict[int, tuple[int, float]]:
    """Rows and sum of ||x||^2, times the ``weight`` column if given, per fold, in one pass."""
    sq = sum((F.col(c) * F.col(c) for c in feature_cols(d)), F.lit(0.0))
    if weight:
        sq = sq * F.col(weight)
    rows = data.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum(sq).alias("ss")).collect()
    return {int(r["fold"]): (int(r["n"]), float(r["ss"] or 0.0)) for r in rows}


def split_size(stats: dict[int, tuple[int, float]], folds: tuple[int, ...]) -> tuple[int, float]:
    n = sum(stats.get(f, (0, 0.0))[0] for f in folds)
    ss = sum(stats.get(f, (0, 0.0))[1] for f in folds)
    return n, ss


def loss_and_gradient(
    spark: SparkSession,
    data: DataFrame | RDD,
    models: list[tuple[int, tuple[int, ...], np.ndarray]],
    d: int = N_FEATURES,
    with_gradient: bool = True,
    weights: list[str | None] | None = None,
    columns: tuple[str, ...] | None = None,
) -> dict[int, tuple[int, float, np.ndarray | None]]:
    """Unpenalised loss sum (and gradient sum) of every model over its training folds.

    ``models``: (key, training folds, beta).  One aggregation pass over ``data``, a training table
    or its blocks, packed with the weight columns ``columns``.
    Returns key -> (rows, loss, gradient).  Models with no training rows are absent.
    """
    if not models:
        return {}
    if columns is None:
        columns = _weight_columns(weights or [])
        data = packed(data, d, columns)
    return matrix_loss_and_gradient(spark, data, models, d, with_gradient, weights, columns)


def _weight_columns(weights: list[str | None]) -> tuple[str, ...]:
    return tuple(sorted({name for name in weights if name}))


def directional_losses(
    spark: SparkSession,
    data: DataFrame | RDD,
    items: list[tuple[int, tuple[int, ...], np.ndarray, np.ndarray]],
    steps: list[float],
    d: int = N_FEATURES,
    packed_rows: bool = False,
) -> dict[tuple[int, int], float]:
    """Unpenalised loss sums of ``beta - t * u`` for every step t of ``steps``, in one pass.

    ``data`` is a training table, or with ``packed_rows`` its blocks without weights.

    ``items``: (key, training folds, beta, direction u).  Each row computes its two margins
    ``beta.x`` and ``u.x`` once; every candidate margin is then ``beta.x - t * u.x``, so
    trying many steps costs no extra dot products.
    Returns (key, step index) -> loss sum.
    """
    if not items:
        return {}
    return matrix_directional_losses(spark, data if packed_rows else packed(data, d), items, steps, d)


def _check_finite(key: int, loss: float, g: np.ndarray | None) -> None:
    if not math.isfinite(loss) or (g is not None and not np.all(np.isfinite(g))):
        raise FloatingPointError(f"model {key}: non-finite loss or gradient; lower the gain")


def backtrack(
    spark: SparkSession,
    blocks: RDD,
    items: list[tuple[int, tuple[int, ...], np.ndarray, float, float, np.ndarray]],
    d: int = N_FEATURES,
    a: float = LINE_SEARCH_A,
    b: float = LINE_SEARCH_B,
    n_steps: int = LINE_SEARCH_STEPS,
) -> dict[int, tuple[float, tuple[int, float, np.ndarray]] | None]:
    """Backtracking line search for many models at once, over blocks without weights.

    ``items``: (key, folds, beta, lam, F(beta), gradient).  The largest t = b^j, j < n_steps, with
    F(beta - t g) <= F(beta) - a t ||g||^2 wins.  Returns key -> t and the unpenalised sums (rows,
    loss, gradient) at beta - t g, or None when no candidate passes.  All candidates are models of
    one pass, so the next step needs no pass of its own for its gradient.
    """
    out: dict[int, tuple[float, tuple[int, float, np.ndarray]] | None] = {}
    at_once = max(1, MAX_BROADCAST_MODELS // n_steps)
    for at in range(0, len(items), at_once):
        some = items[at : at + at_once]
        candidates = [(i * n_steps + j, folds, beta - b**j * g) for i, (_, folds, beta, _, _, g) in enumerate(some) for j in range(n_steps)]
        sums = loss_and_gradient(spark, blocks, candidates, d, columns=())
        for i, (key, _, _, lam, f0, g) in enumerate(some):
            out[key] = None
            for j in range(n_steps):
                _, _, nb = candidates[i * n_steps + j]
                found = sums[i * n_steps + j]
                if found[1] + lam * float(nb @ nb) <= f0 - a * b**j * float(g @ g):
                    out[key] = b**j, found
                    break
    return out


@contextmanager
def cached_blocks(data: DataFrame, d: int, columns: tuple[str, ...] = ()) -> Iterator[RDD]:
    """``data`` packed once for all passes of a fit, and freed at the end."""
    blocks = packed(data, d, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def fit_batch(
    spark: SparkSession,
    data: DataFrame,
    specs: list[FitSpec],
    d: int = N_FEATURES,
    *,
    stats: dict[int, tuple[int, float]] | None = None,
    line_search: bool = False,
    final_loss: bool = False,
    resume: dict[int, FitResult] | None = None,
    save: Callable[[list[FitResult]], None] | None = None,
) -> list[FitResult]:
    """Fit every spec on the materialised training table ``data`` (fold, y, x1..xd).

    Weighted fits need their ``gain`` given, as ``stats`` count each row once.
    With ``line_search``, which knows no weights, each step is chosen by backtracking instead of ``gain / k**power``,
    and a model stops before updating once its gradient norm is at most eps.

    ``save`` receives the state of all fits every few passes and at the end. Given back as
    ``resume`` (by key), fits go on from there as if they had never stopped.
    """
    if stats is None:
        stats = fold_stats(data, d)
    results: dict[int, FitResult] = {}
    folds_of: dict[int, tuple[int, ...]] = {}
    for s in specs:
        n, ss = split_size(stats, s.train_folds)
        if n == 0:
            raise ValueError(f"model {s.key}: no training rows in folds {s.train_folds}")
        gain = s.gain if s.gain is not None else 1.0 / ss
        beta = np.zeros(d) if s.beta0 is None else np.array(s.beta0, dtype=float)
        if beta.shape != (d,):
            raise ValueError(f"model {s.key}: start vector has {beta.shape[0]} values, expected {d}")
        results[s.key] = (resume or {}).get(s.key) or FitResult(s.key, s.lam, beta, n, gain)
        folds_of[s.key] = s.train_folds
    spec_of = {s.key: s for s in specs}
    active = [s.key for s in specs if results[s.key].iterations < s.max_iter and not results[s.key].converged]
    t0 = time.perf_counter() - max([r.trace[-1][4] for r in results.values() if r.trace], default=0.0)
    passes = 0
    ahead: dict[int, tuple[int, float, np.ndarray]] = {}  # sums at the new coefficients, known from the line search
    columns = _weight_columns([s.weight for s in specs])
    moments: dict[int, np.ndarray] | None = None
    with cached_blocks(data, d, columns) as blocks:

        def summed() -> dict[int, tuple]:
            """Rows, loss and gradient of every active model; those that lie close together share most of the work."""
            nonlocal moments
            models = [(key, folds_of[key], results[key].beta) for key in active]
            if len(active) >= MANY_MODELS and not columns and all(results[key].iterations for key in active):
                if moments is None:
                    moments = third_moments(blocks, d)
                found = derived_sums(spark, blocks, models, {key: results[key].final_grad_norm for key in active}, moments, d)
                if found is not None:
                    return {key: (results[key].n_train, *sums) for key, sums in found.items()}
            return loss_and_gradient(spark, blocks, models, d, weights=[spec_of[key].weight for key in active], columns=columns)

        while active:
            passes += 1
            sums = ahead or summed()
            finished: list[int] = []
            searches = []
            for key in active:
                res, s = results[key], spec_of[key]
                k = res.iterations + 1
                _, loss, g = sums[key]
                loss += s.lam * float(res.beta @ res.beta)
                g = g + 2.0 * s.lam * res.beta
                _check_finite(key, loss, g)
                norm = float(np.sqrt(g @ g))
                if line_search:
                    if norm <= s.eps:
                        res.final_grad_norm, res.converged = norm, True
                        res.trace.append((k, loss, norm, 0.0, time.perf_counter() - t0))
                        finished.append(key)
                        continue
                    searches.append((key, folds_of[key], res.beta, s.lam, loss, g))
                    res.trace.append((k, loss, norm, float("nan"), 0.0))
                    continue
                step = res.gain / k**s.power
                res.beta = res.beta - step * g
                res.iterations = k
                res.final_grad_norm = norm
                res.trace.append((k, loss, norm, step, time.perf_counter() - t0))
                if norm <= s.eps:
                    res.converged = True
                    finished.append(key)
                elif k >= s.max_iter:
                    finished.append(key)
            if searches:
                chosen = backtrack(spark, blocks, searches, d)
                for key, _, beta, _, _, g in searches:
                    res, s = results[key], spec_of[key]
                    if chosen[key] is None:
                        raise FloatingPointError(f"model {key}: no backtracking step decreases the loss")
                    t, ahead[key] = chosen[key]
                    res.beta = beta - t * g
                    res.iterations = k = res.iterations + 1
                    it, loss, norm, _, _ = res.trace[-1]
                    res.trace[-1] = (it, loss, norm, t, time.perf_counter() - t0)
                    res.final_grad_norm = norm
                    if k >= s.max_iter:
                        finished.append(key)
            done = set(finished)
            active = [key for key in active if key not in done]
            if save and (not active or passes % SAVE_PASSES == 0):
                save(list(results.values()))
        if final_loss:
            sums = loss_and_gradient(
                spark, blocks, [(key, folds_of[key], r.beta) for key, r in results.items()], d, with_gradient=False,
                weights=[spec_of[key].weight for key in results], columns=columns,
            )
            for key, r in results.items():
                r.final_loss = sums[key][1] + r.lam * float(r.beta @ r.beta)
    return [results[s.key] for s in specs]



def trace_frame(spark: SparkSession, results: list[FitResult]) -> DataFrame:
    """Per-iteration trace of every fit: key, iter, loss, grad_norm, step, elapsed_s."""
    schema = T.StructType(
        [
            T.StructField("key", T.LongType()),
            T.StructField("iter", T.IntegerType()),
            T.StructField("loss", T.DoubleType()),
            T.StructField("grad_norm", T.DoubleType()),
            T.StructField("step", T.DoubleType()),
            T.StructField("elapsed_s", T.DoubleType()),
        ]
    )
    rows = [(r.key, it, loss, norm, step, el) for r in results for it, loss, norm, step, el in r.trace]
    return spark.createDataFrame(rows, schema)
