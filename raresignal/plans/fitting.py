"""Fitting many models at once and evaluating each on its own fold.

These helpers sit between the row-level operators and the jobs: they turn a list of fits
into one batched gradient-descent run over a materialised training table, and evaluate
every fitted model on its own evaluation fold with one distributed exact-AUC job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from raresignal.config import DEFAULT_EPS, DEFAULT_MAX_ITER, DEFAULT_POWER, N_FEATURES
from raresignal.operators.auc import exact_auc
from raresignal.operators.descent import FitResult, FitSpec, fit_batch, fold_stats
from raresignal.operators.ranks import areas_by_ranks, positives
from raresignal.operators.scoring import score_on_folds


@dataclass(frozen=True)
class Cell:
    """One fit: trains on ``train_folds`` and is evaluated on ``eval_fold`` (if any)."""

    key: int
    lam: float
    train_folds: tuple[int, ...]
    eval_fold: int | None = None
    held_out: int | None = None


def fit_cells(
    spark: SparkSession,
    data: DataFrame,
    cells: list[Cell],
    *,
    gain: float | None = None,
    power: float = DEFAULT_POWER,
    eps: float = DEFAULT_EPS,
    max_iter: int = DEFAULT_MAX_ITER,
    stats: dict | None = None,
    line_search: bool = False,
    final_loss: bool = False,
    beta0: dict[int, np.ndarray] | None = None,
    d: int = N_FEATURES,
    progress: str | None = None,
) -> list[FitResult]:
    """Fit every cell from zero (or ``beta0``) in shared passes over ``data``.

    ``gain`` None means ``1 / sum ||x||^2`` over each cell's own training rows.  With a
    ``progress`` folder, fits are saved there every few passes, and those found there go on
    from their last saved pass.
    """
    beta0 = beta0 or {}
    specs = [
        FitSpec(
            key=c.key,
            lam=c.lam,
            train_folds=c.train_folds,
            gain=gain,
            power=power,
            eps=eps,
            max_iter=max_iter,
            beta0=None if c.key not in beta0 else tuple(float(v) for v in beta0[c.key]),
        )
        for c in cells
    ]
    if stats is None:
        stats = fold_stats(data, d)
    resume, save = None, None
    if progress:
        resume, save = _saved_fits(spark, progress, cells), lambda results: _save_fits(spark, progress, cells, results)
    return fit_batch(
        spark, data, specs, d, stats=stats, line_search=line_search, final_loss=final_loss, resume=resume, save=save
    )


_FIT_STATE = (
    "lam double, held_out int, n_train long, gain double, iterations int, grad_norm double, converged boolean, "
    "beta array<double>, trace array<struct<iter: int, loss: double, grad_norm: double, step: double, elapsed_s: double>>"
)


def _save_fits(spark: SparkSession, path: str, cells: list[Cell], results: list[FitResult]) -> None:
    cell_of = {c.key: c for c in cells}
    rows = [
        (r.lam, cell_of[r.key].held_out, r.n_train, r.gain, r.iterations, r.final_grad_norm, r.converged, r.beta.tolist(), r.trace)
        for r in results
    ]
    # One file, so that a stop leaves either all of this state or none of it.
    spark.createDataFrame(rows, _FIT_STATE).coalesce(1).write.mode("append").parquet(path)


def _saved_fits(spark: SparkSession, path: str, cells: list[Cell]) -> dict[int, FitResult]:
    """The furthest saved state of each cell, by the cell's key."""
    try:
        saved = spark.read.schema(_FIT_STATE).parquet(path)
        rows = saved.groupBy("lam", "held_out").agg(F.max_by(F.struct(*saved.columns), "iterations").alias("r")).select("r.*").collect()
    except AnalysisException:
        return {}
    key_of = {(c.lam, c.held_out): c.key for c in cells}
    return {
        key: FitResult(
            key, r["lam"], np.array(r["beta"]), r["n_train"], r["gain"], r["iterations"], r["grad_norm"], r["converged"],
            trace=[tuple(t) for t in r["trace"]],
        )
        for r in rows
        if (key := key_of.get((r["lam"], r["held_out"]))) is not None
    }


def evaluate_on_folds(
    spark: SparkSession,
    rows: DataFrame,
    betas: dict[int, np.ndarray],
    eval_folds: dict[int, list[int]],
    d: int = N_FEATURES,
) -> DataFrame:
    """Exact ROC and PR AUC of each model over the rows of its evaluation folds.

    Returns model_id, n_pos, n_neg, auc, pr_auc for every model in ``eval_folds`` (counts 0
    and NULL areas when its folds have no rows).
    """
    few = positives(rows, eval_folds, d)
    if few is None:
        entries = [(k, f, betas[k]) for k, folds in eval_folds.items() for f in folds]
        areas = exact_auc(score_on_folds(rows, entries, d, keep=("y",)), ["model_id"], margin="margin", label="y")
    else:
        areas = areas_by_ranks(spark, rows, betas, eval_folds, few, d)
    # One row per model: small enough to bring back, so the result outlives the cached input.
    got = {int(r["model_id"]): r for r in areas.collect()}
    out = []
    for k, folds in eval_folds.items():
        r = got.get(int(k))
        # Without negatives there is nothing to count positives against.
        alone = sum(few[f].shape[1] for f in set(folds) if f in few) if few else 0
        out.append((int(k), r["n_pos"], r["n_neg"], r["auc"], r["pr_auc"]) if r else (int(k), alone, 0, None, None))
    return spark.createDataFrame(out, "model_id long, n_pos bigint, n_neg bigint, auc double, pr_auc double")
