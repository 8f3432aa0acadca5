"""Gradient descent, line search and exact optima against NumPy versions of the maths."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from raresignal.config import DEV_FOLDS
from raresignal.operators import descent
from raresignal.operators.blocks import matrix_loss_gradient_hessian, packed
from raresignal.operators.descent import loss_and_gradient, training_table
from raresignal.operators.newton import newton_fit
from raresignal.plans import common, evaluation
from raresignal.plans.fitting import Cell, fit_cells
from raresignal.session import release

from tests import brute

V = ", ".join(f"v{i}" for i in range(1, 29))
FIN = " AND ".join(f"isfinite(v{i})" for i in range(1, 29))


def _usable_arrays(folder, folds):
    sql = f"""
        WITH t AS (SELECT DISTINCT ON (txn_id) * FROM '{folder}/card_txns.parquet')
        SELECT {V}, amount / 100.0, CASE WHEN "class" = 1 THEN 1 ELSE -1 END
        FROM t WHERE "class" IS NOT NULL AND {FIN} AND isfinite(amount)
          AND fold IN ({', '.join(map(str, folds))}) ORDER BY txn_id
    """
    a = np.array(duckdb.sql(sql).fetchall(), dtype=float)
    return a[:, :29], a[:, 29]


@pytest.fixture(scope="module")
def table(spark, data_root):
    data = training_table(common.usable(spark, str(data_root / "sf0.001")))
    yield data
    release(data)


def test_first_pass_loss_is_n_ln2(spark, table, data_root):
    x, y = _usable_arrays(data_root / "sf0.001", DEV_FOLDS)
    (n, loss, g) = loss_and_gradient(spark, table, [(7, DEV_FOLDS, np.zeros(29))])[7]
    assert n == len(y)
    assert loss == pytest.approx(len(y) * np.log(2.0), rel=1e-12)
    assert np.allclose(g, brute.gradient(np.zeros(29), x, y, 0.0), rtol=1e-10, atol=1e-9)


@pytest.mark.parametrize("batch", [1, 6])
def test_descent_matches_numpy(spark, table, data_root, batch):
    """Batched fits (joined model table) and single fits (literal pass) both follow the
    same path as the NumPy loop, each cell on its own folds."""
    cells = []
    for i in range(batch):
        held = DEV_FOLDS[i % len(DEV_FOLDS)] if batch > 1 else None
        folds = tuple(f for f in DEV_FOLDS if f != held)
        cells.append(Cell(i, float(i * 3), folds, held_out=held))
    results = fit_cells(spark, table, cells, max_iter=15)
    for c, r in zip(cells, results):
        x, y = _usable_arrays(data_root / "sf0.001", c.train_folds)
        gain = 1.0 / float(np.sum(x * x))
        beta, trace = brute.descent(x, y, c.lam, gain, max_iter=15)
        assert np.allclose(r.beta, beta, rtol=1e-9, atol=1e-12)
        assert r.iterations == len(trace)
        for (k, loss, norm, step, _), (k2, loss2, norm2, step2) in zip(r.trace, trace):
            assert k == k2
            assert loss == pytest.approx(loss2, rel=1e-10)
            assert norm == pytest.approx(norm2, rel=1e-10)
            assert step == pytest.approx(step2, rel=1e-14)


def test_stops_after_update_meeting_tolerance(spark, table, data_root):
    x, y = _usable_arrays(data_root / "sf0.001", DEV_FOLDS)
    gain = 1.0 / float(np.sum(x * x))
    _, trace = brute.descent(x, y, 1.0, gain, max_iter=30)
    eps = trace[5][2] * 1.000001
    (r,) = fit_cells(spark, table, [Cell(0, 1.0, DEV_FOLDS)], eps=eps, max_iter=30)
    beta, trace2 = brute.descent(x, y, 1.0, gain, eps=eps, max_iter=30)
    assert r.iterations == len(trace2) <= 6
    assert r.converged
    assert np.allclose(r.beta, beta, rtol=1e-9, atol=1e-12)


def test_zero_iterations_keeps_start(spark, table):
    (r,) = fit_cells(spark, table, [Cell(0, 1.0, DEV_FOLDS)], max_iter=0)
    assert r.iterations == 0 and not r.trace
    assert np.all(r.beta == 0.0)


def test_line_search_fit_never_raises_loss(spark, table):
    (r,) = fit_cells(spark, table, [Cell(0, 1.0, DEV_FOLDS)], line_search=True, max_iter=8)
    losses = [t[1] for t in r.trace]
    assert all(b <= a + 1e-9 for a, b in zip(losses, losses[1:]))


def test_newton_reaches_stationary_point(spark, table, data_root):
    x, y = _usable_arrays(data_root / "sf0.001", DEV_FOLDS)
    fits = newton_fit(spark, table, [(0, 1.0, DEV_FOLDS), (1, 20.0, DEV_FOLDS)])
    for key, lam in ((0, 1.0), (1, 20.0)):
        beta = fits[key][0]
        g = brute.gradient(beta, x, y, lam)
        assert np.sqrt(g @ g) <= 1e-6 * (1.0 + np.sum(np.sqrt(np.sum(x * x, axis=1))))
    assert np.linalg.norm(fits[1][0]) < np.linalg.norm(fits[0][0])


def test_line_search_job_matches_numpy(spark, data_root):
    folder = data_root / "sf0.001"
    got = {r["model_id"]: r for r in evaluation.line_search(spark, str(folder)).collect()}
    models = evaluation.load_models(common.models(spark, str(folder)))
    assert set(got) == {m.model_id for m in models}
    for m in models[:5]:
        folds = tuple(f for f in DEV_FOLDS if f != m.held_out)
        x, y = _usable_arrays(folder, folds)
        f0 = brute.loss_sum(m.beta, x, y) + m.lam * float(m.beta @ m.beta)
        g = brute.gradient(m.beta, x, y, m.lam)
        t_want = None
        for j in range(40):
            t = 0.6**j
            nb = m.beta - t * g
            if brute.loss_sum(nb, x, y) + m.lam * float(nb @ nb) <= f0 - 0.2 * t * float(g @ g):
                t_want = t
                break
        r = got[m.model_id]
        assert r["loss_before"] == pytest.approx(f0, rel=1e-9)
        assert r["t"] == (pytest.approx(t_want, rel=1e-12) if t_want is not None else None)


def _brute_cv_means(folder, lam):
    """Mean held-out ROC and PR AUC of NumPy fits over the development folds; None when
    some held-out fold lacks a class."""
    rocs, prs = [], []
    for held in DEV_FOLDS:
        xv, yv = _usable_arrays(folder, (held,))
        if len(set(yv.tolist())) < 2:
            return None, None
        x, y = _usable_arrays(folder, tuple(f for f in DEV_FOLDS if f != held))
        beta, _ = brute.descent(x, y, lam, 1.0 / float(np.sum(x * x)))
        rocs.append(brute.roc_auc(xv @ beta, yv))
        prs.append(brute.pr_auc(xv @ beta, yv))
    return float(np.mean(rocs)), float(np.mean(prs))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pr_auc_by_lambda_matches_numpy(spark, data_root, scale):
    """Mean held-out ROC and PR AUC per penalty equal NumPy fits scored by brute force,
    including tables with repeated rows, non-finite inputs and thin folds."""
    from raresignal.plans import sweeps

    folder = data_root / scale
    lams = (0.0, 4.0)
    got = {r["lam"]: r for r in sweeps.pr_auc_by_lambda(spark, str(folder), lams=lams).collect()}
    assert set(got) == set(lams)
    for lam in lams:
        roc, pr = _brute_cv_means(folder, lam)
        if roc is None:
            assert got[lam]["mean_auc"] is None and got[lam]["mean_pr_auc"] is None
            continue
        assert got[lam]["mean_auc"] == pytest.approx(roc, rel=1e-9)
        assert got[lam]["mean_pr_auc"] == pytest.approx(pr, rel=1e-9)
    key = lambda v: (got[v]["mean_pr_auc"] is not None, round(got[v]["mean_pr_auc"] or 0.0, 12), -v)
    assert sorted(got[v]["rank"] for v in lams) == [1, 2]
    assert got[max(lams, key=key)]["rank"] == 1


def test_passes_read_blocks_of_many_rows(spark):
    """Weighted and plain models of different folds in one pass, and how few rows it hands to Python."""
    rng = np.random.default_rng(3)
    x, y, fold, cost = rng.normal(size=(900, 2)), rng.choice([-1, 1], 900), rng.integers(0, 3, 900), rng.uniform(0, 5, 900)
    rows = [(int(f), int(s), float(c), *map(float, r)) for f, s, c, r in zip(fold, y, cost, x, strict=True)]
    data = spark.createDataFrame([*rows, (None, 1, 1.0, 9.0, 9.0)], "fold int, y int, cost double, x1 double, x2 double").coalesce(2)
    blocks = packed(data, 2, ("cost",))
    assert blocks.count() <= 6
    models = [(1, (0, 1), np.array([0.5, -2.0])), (2, (2,), np.array([30.0, 800.0]))]
    for weights in ([None, None], ["cost", None]):
        found = loss_and_gradient(spark, blocks, models, 2, weights=weights, columns=("cost",))
        for (key, folds, beta), weight in zip(models, weights, strict=True):
            on = np.isin(fold, folds)
            w, z = cost[on] if weight else 1.0, y[on] * (x[on] @ beta)
            n, loss, g = found[key]
            assert n == on.sum()
            assert loss == pytest.approx((w * np.logaddexp(0, -z)).sum(), rel=1e-12)
            np.testing.assert_allclose(g, -(w * y[on] * np.exp(-np.logaddexp(0, z))) @ x[on], rtol=1e-10)


def test_hessians_come_from_packed_blocks(spark):
    """Sums of models on different folds, one with margins whose exponential overflows."""
    rng = np.random.default_rng(4)
    x, y, fold = rng.normal(size=(700, 3)), rng.choice([-1, 1], 700), rng.integers(0, 3, 700)
    data = spark.createDataFrame([(int(f), int(s), *map(float, r)) for f, s, r in zip(fold, y, x)], "fold int, y int, x1 double, x2 double, x3 double")
    models = [(1, (0, 1), np.array([0.5, -2.0, 1.0])), (2, (2,), np.array([30.0, 900.0, 0.0]))]
    found = matrix_loss_gradient_hessian(spark, packed(data, 3), models, 3)
    for key, folds, beta in models:
        on = np.isin(fold, folds)
        z = x[on] @ beta
        loss, g, h = found[key]
        assert loss == pytest.approx(brute.loss_sum(beta, x[on], y[on]), rel=1e-12)
        np.testing.assert_allclose(g, -(y[on] * np.exp(-np.logaddexp(0, y[on] * z))) @ x[on], rtol=1e-10)
        curvature = np.exp(-np.logaddexp(0, z) - np.logaddexp(0, -z))
        np.testing.assert_allclose(h, (x[on] * curvature[:, None]).T @ x[on], rtol=1e-10, atol=1e-12)


def test_line_search_takes_one_pass_a_step(spark, table, monkeypatch):
    """The pass that compares the steps also gives the gradient for the next."""
    passes, one_pass = [], descent.matrix_loss_and_gradient
    monkeypatch.setattr(descent, "matrix_loss_and_gradient", lambda *args: passes.append(args[1]) or one_pass(*args))
    (r,) = fit_cells(spark, table, [Cell(0, 1.0, DEV_FOLDS)], line_search=True, max_iter=4)
    assert r.iterations == 4 and len(passes) == 5


def test_passes_read_stored_bytes(spark, table):
    """Blocks reach every pass as they are stored, without a query that turns them into rows and columns again."""
    assert all(isinstance(block, bytes) for _, block in packed(table, 29).take(2))
