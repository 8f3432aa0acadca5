"""Exact minimiser of the ridge logistic objective by damped Newton steps.

    F(beta) = sum ln(1 + e^(-y beta.x)) + lam ||beta||^2

F is strictly convex for lam > 0, so Newton's method converges to its unique minimiser in a
handful of iterations.  Each iteration is one pass for all models: the
gradient ``sum r x + 2 lam beta`` and the Hessian ``sum w x x^T + 2 lam I`` with
``w = s (1 - s)``, ``s = 1 / (1 + e^(-z))``.  Each task sums both up as matrix products
(see :mod:`raresignal.operators.blocks`) and ships one partial sum per model.
The driver solves the small d x d system and chooses a damped step by evaluating all
candidate step lengths in one more pass.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import N_FEATURES
from raresignal.functions.logistic import feature_cols
from raresignal.operators.blocks import matrix_loss_gradient_hessian
from raresignal.operators.descent import cached_blocks, directional_losses, fold_stats

# Step lengths tried along the Newton direction, all in one pass: 1, 1/2, ..., 2^-19.
DAMPING_STEPS = 20


def newton_fit(
    spark: SparkSession,
    data: DataFrame,
    specs: list[tuple[int, float | np.ndarray, tuple[int, ...]]],
    d: int = N_FEATURES,
    rel_tol: float = 1e-9,
    max_iter: int = 50,
) -> dict[int, tuple[np.ndarray, float, float, int]]:
    """Minimise F for every (key, lam, training folds) spec on the materialised table ``data``.

    ``lam`` is one penalty for all coefficients or an array with one for each.

    Stops a model once its gradient norm is at most ``rel_tol * (1 + sum ||x||)`` over its
    training rows.  Returns key -> (beta, F(beta), gradient norm, iterations).
    """
    norm_sums = dict(
        (int(r["fold"]), float(r["s"] or 0.0))
        for r in data.groupBy("fold")
        .agg(F.sum(F.sqrt(sum((F.col(c) * F.col(c) for c in feature_cols(d)), F.lit(0.0)))).alias("s"))
        .collect()
    )
    stats = fold_stats(data, d)
    for key, lam, folds in specs:
        if sum(stats.get(f, (0, 0.0))[0] for f in folds) == 0:
            raise ValueError(f"model {key}: no training rows in folds {folds}")
    state = {key: np.zeros(d) for key, _, _ in specs}
    lam_of = {key: lam for key, lam, _ in specs}
    folds_of = {key: folds for key, _, folds in specs}
    tol = {key: rel_tol * (1.0 + sum(norm_sums.get(f, 0.0) for f in folds)) for key, _, folds in specs}
    result: dict[int, tuple[np.ndarray, float, float, int]] = {}
    active = [key for key, _, _ in specs]
    it = 0
    with cached_blocks(data, d) as blocks:
        while active and it <= max_iter:
            sums = matrix_loss_gradient_hessian(spark, blocks, [(k, folds_of[k], state[k]) for k in active], d)
            directions = {}
            values = {}
            for k in active:
                loss, g, h = sums[k]
                b, lam = state[k], lam_of[k]
                f0 = loss + float(b @ (lam * b))
                g = g + 2.0 * lam * b
                h = h + 2.0 * lam * np.eye(d)
                if not (math.isfinite(f0) and np.all(np.isfinite(g))):
                    raise FloatingPointError(f"model {k}: non-finite loss or gradient")
                gn = float(np.sqrt(g @ g))
                if gn > tol[k] and it == max_iter:
                    raise FloatingPointError(f"model {k}: gradient norm {gn:.3g} after {max_iter} Newton steps; not at the minimum")
                if gn <= tol[k]:
                    result[k] = (b.copy(), f0, gn, it)
                    continue
                try:
                    step = np.linalg.solve(h, g)
                except np.linalg.LinAlgError:
                    step = np.linalg.lstsq(h, g, rcond=None)[0]
                directions[k] = step
                values[k] = (f0, float(g @ step))
            if not directions:
                break
            steps = [0.5**j for j in range(DAMPING_STEPS)]
            losses = directional_losses(
                spark, blocks, [(k, folds_of[k], state[k], directions[k]) for k in directions], steps, d, packed_rows=True
            )
            for k, step in directions.items():
                f0, slope = values[k]
                chosen = None
                for j in range(DAMPING_STEPS):
                    t = 0.5**j
                    nb = state[k] - t * step
                    val = losses[(k, j)] + float(nb @ (lam_of[k] * nb))
                    if val <= f0 - 1e-4 * t * slope:
                        chosen = nb
                        break
                # No damped step passes only when the decrease is below rounding noise, i.e.
                # next to the optimum, where the full Newton step is the right one.
                state[k] = chosen if chosen is not None else state[k] - step
            active = list(directions)
            it += 1
    return result
