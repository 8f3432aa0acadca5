"""Fits of many models that lie close together, against NumPy loops for each of them."""

from __future__ import annotations

import numpy as np
import pytest

from raresignal.operators import descent
from raresignal.operators.descent import FitSpec, fit_batch

from tests import brute

FOLDS = ((0, 1), (0, 2), (1, 2))


@pytest.mark.parametrize(("apart", "own_sums"), [(1e-6, False), (1e-3, None), (5.0, True)])
def test_models_of_a_grid_match_numpy(spark, monkeypatch, apart, own_sums):
    """Whether the penalties lie so close that models share their sums, or each is summed by itself."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) * [1, 1, 20]
    y = np.where(rng.random(300) < 1 / (1 + np.exp(-x[:, 0])), 1, -1)
    fold = np.arange(300) % 3
    rows = [(int(f), int(label), *map(float, values)) for f, label, values in zip(fold, y, x)]
    data = spark.createDataFrame(rows, "fold int, y int, x1 double, x2 double, x3 double")
    specs = [FitSpec(i, apart * (i // 3), FOLDS[i % 3], max_iter=12) for i in range(60)]
    passes = []
    whole = descent.loss_and_gradient
    monkeypatch.setattr(descent, "loss_and_gradient", lambda *a, **k: passes.append(len(a[2])) or whole(*a, **k))
    results = fit_batch(spark, data, specs, 3)
    if own_sums is not None:
        assert len(passes) == (11 if own_sums else 1)
    for s, r in zip(specs, results):
        inside = np.isin(fold, s.train_folds)
        beta, trace = brute.descent(x[inside], y[inside], s.lam, 1 / float(np.sum(x[inside] ** 2)), max_iter=12)
        assert np.allclose(r.beta, beta, rtol=1e-10, atol=1e-14)
        assert r.n_train == inside.sum()
        assert [(k, loss, norm) for k, loss, norm, *_ in r.trace] == [pytest.approx(t[:3], rel=1e-10) for t in trace]
