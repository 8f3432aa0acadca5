"""Loss and gradient sums of models that lie close together, as those of a fine grid of penalties do.

Take two models with the same training rows whose coefficients differ by a small s.  Given the sums of
the first and its Hessian H, those of the second are::

    loss + g.s + s'Hs / 2        gradient g + Hs

What this leaves out of the gradient is at most ``STEEPEST / 2 * s'Ms`` with M = sum ||x|| x x', whatever
the coefficients.  So a pass sums some models with their Hessians and derives from them those for which
this bound is below ``REST`` times the length of their gradient, and no others.  The more training
rows there are, the less a penalty moves a model, and the fewer models need sums of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from raresignal.operators.blocks import matrix_loss_gradient_hessian

# Largest second derivative of 1 / (1 + e^-z): 1 / (6 sqrt 3).
STEEPEST = 3**-0.5 / 6

# Most that may be left out of a gradient, as a share of its length.
REST = 1e-11

# A Hessian costs as much as the sums of a few models, so each must serve that many.
LEAST_SERVED = 4


def third_moments(blocks: RDD[tuple[int, bytes]], d: int) -> dict[int, np.ndarray]:
    """sum ||x|| x x' over the rows of each fold; ``blocks`` are packed without weights."""

    def moment(block: bytes) -> np.ndarray:
        x = np.frombuffer(block, np.float64).reshape(-1, d)
        return (x * np.sqrt((x * x).sum(axis=1))[:, None]).T @ x

    return dict(blocks.mapValues(moment).reduceByKey(np.add).collect())


def sources(betas: np.ndarray, moment: np.ndarray, allowed: np.ndarray) -> np.ndarray | None:
    """For each model, the place of the one to derive it from (or its own); None if that saves too little.

    ``allowed`` is what may be left out of each gradient.  Models come in order of their penalty.
    """
    found = np.full(len(betas), -1)
    n_sources = 0

    def served(by: int) -> np.ndarray:
        s = betas - betas[by]
        return (found < 0) & (STEEPEST / 2 * ((s @ moment) * s).sum(axis=1) <= allowed)

    while (found < 0).any():
        first = int(np.argmax(found < 0))
        # The farthest model near the first one left serves those on both its sides.
        source = int(np.flatnonzero(served(first))[-1])
        near = served(source)
        near[source] = True
        if not near[first]:
            source, near = first, served(first)
        found[near] = source
        n_sources += 1
        if n_sources * LEAST_SERVED > len(betas):
            return None
    return found


def derived_sums(
    spark: SparkSession,
    blocks: RDD[tuple[int, bytes]],
    models: list[tuple[int, tuple[int, ...], np.ndarray]],
    norms: dict[int, float],
    moments: dict[int, np.ndarray],
    d: int,
) -> dict[int, tuple[float, np.ndarray]] | None:
    """Unpenalised loss and gradient sum of every model, in one pass; None if too few models lie close together.

    ``models``: (key, training folds, beta); ``norms``: about how long each one's gradient is;
    ``moments``: the :func:`third_moments` of ``blocks``, which are packed without weights.
    """
    alike: dict[tuple[int, ...], list[tuple[int, np.ndarray]]] = {}
    for key, folds, beta in models:
        alike.setdefault(folds, []).append((key, beta))
    source_of: dict[int, int] = {}
    for folds, members in alike.items():
        moment = sum((moments[f] for f in folds if f in moments), np.zeros((d, d)))
        found = sources(np.stack([beta for _, beta in members]), moment, REST * np.array([norms[key] for key, _ in members]))
        if found is None:
            return None
        source_of |= {key: members[at][0] for (key, _), at in zip(members, found)}
    beta_of = {key: beta for key, _, beta in models}
    summed = set(source_of.values())
    sums = matrix_loss_gradient_hessian(spark, blocks, [m for m in models if m[0] in summed], d)
    out = {}
    for key, source in source_of.items():
        loss, g, hessian = sums[source]
        s = beta_of[key] - beta_of[source]
        turn = hessian @ s
        out[key] = loss + float(g @ s) + float(s @ turn) / 2, g + turn
    return out
