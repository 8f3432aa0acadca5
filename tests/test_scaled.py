"""Models with standardised inputs, and card histories, against plain versions."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from raresignal.config import DEV_FOLDS
from raresignal.operators.scaled import ScaledTable
from raresignal.plans import common, scaled
from raresignal.plans.validation import best_lambda
from raresignal.session import Scratch
from tests.brute import roc_auc
from tests.test_validation import inputs, usable


def standardise(x):
    std = x.std(0, ddof=1)
    return x.mean(0), np.where(std > 1e-12 * np.abs(x.mean(0)), std, np.inf)


def fit(x, y, lam) -> np.ndarray:
    """Intercept and coefficients by Newton steps, halved until they help."""
    mean, std = standardise(x)
    z = np.column_stack([np.ones(len(x)), (x - mean) / std])
    penalty, b = np.array([0.0] + [lam] * x.shape[1]), np.zeros(x.shape[1] + 1)

    def loss(b):
        return np.logaddexp(0, -y * (z @ b)).sum() + b @ (penalty * b)

    for _ in range(60):
        s = 1 / (1 + np.exp(-(z @ b)))
        gradient = z.T @ (s - (y == 1)) + 2 * penalty * b
        step, t = np.linalg.lstsq((z * (s * (1 - s))[:, None]).T @ z + 2 * np.diag(penalty), gradient)[0], 1.0
        while loss(b - t * step) > loss(b) and t > 1e-6:
            t /= 2
        b = b - t * step
    return b


def margin(b, train, x):
    mean, std = standardise(train)
    return b[0] + (x - mean) / std @ b[1:]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tuning_run(spark, data_root, tmp_path, folder):
    x, y = inputs(t := usable(data_root / folder))
    fold, lams, means = t["fold"].to_numpy(), (1.0, 20.0), {}
    for lam in lams:
        areas = []
        for f in DEV_FOLDS:
            train, test = (fold < 4) & (fold != f), fold == f
            two = len(set(y[train])) == 2
            areas.append(roc_auc(margin(fit(x[train], y[train], lam), x[train], x[test]), y[test]) if two else None)
        means[lam] = None if None in areas else np.mean(areas)
    got = scaled.tune_scaled_model(spark, str(data_root / folder), lams, str(tmp_path)).first()
    assert got["lam"] == best_lambda(means, digits=4)
    assert got["cv_auc"] == (None if means[got["lam"]] is None else pytest.approx(means[got["lam"]], abs=1e-9))
    dev = fold < 4
    want = fit(x[dev], y[dev], got["lam"])
    assert np.allclose([got["intercept"], *got["beta"]], want, rtol=1e-6, atol=1e-8)
    area = roc_auc(margin(want, x[dev], x[~dev]), y[~dev])
    assert got["test_auc"] == (None if area is None else pytest.approx(area, abs=1e-9))
    assert {r["lam"] for r in spark.read.parquet(f"{tmp_path}/mean_auc").collect()} == set(lams)
    assert np.allclose(spark.read.parquet(f"{tmp_path}/model").first()["mean"], x[dev].mean(0))


def test_other_units_a_constant_input_and_one_class(spark):
    rng = np.random.default_rng(31)
    x = rng.normal(size=(400, 3))
    x[:, 2] = 0.1
    fold = np.arange(400) % 3
    x[fold == 0, 1] = 5.0  # constant in one fold only
    y = np.where((fold < 2) & (x[:, 0] + rng.normal(size=400) > 1), 1, -1)
    found = []
    for unit, shift in ((1.0, 0.0), (1e6, 3e6)):
        rows = spark.createDataFrame([(int(f), int(a), *map(float, r)) for f, a, r in zip(fold, y, x * unit + shift)], "fold int, y int, x1 double, x2 double, x3 double")
        with ScaledTable(rows, 3, (0, 1, 2)) as table:
            fits = table.fit({0: (1.0, (0, 1)), 1: (1.0, (0,)), 2: (1.0, (2,))})
        assert set(fits) == {0, 1} and fits[0].beta[2] == 0 and fits[1].beta[1] == 0
        found.append(fits)
    for k, folds in ((0, (0, 1)), (1, (0,))):
        train = np.isin(fold, folds)
        for fits in found:
            assert np.allclose([fits[k].intercept, *fits[k].beta], fit(x[train], y[train], 1.0), atol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_card_history(spark, data_root, folder):
    want = duckdb.sql(f"""
        WITH t AS (SELECT DISTINCT ON (txn_id) * FROM '{data_root / folder}/card_txns.parquet')
        SELECT a.txn_id, count(b.txn_id) FILTER (b.ingest_ts >= a.event_ts - INTERVAL 1 HOUR), avg(b.amount) FILTER (isfinite(b.amount))
        FROM t a LEFT JOIN t b ON a.card_id = b.card_id AND a.txn_id <> b.txn_id AND b.ingest_ts < a.event_ts GROUP BY ALL
    """).fetchall()
    with Scratch(spark) as scratch:
        got = {r["txn_id"]: r for r in scaled.card_history(common.txns(spark, str(data_root / folder)), scratch.store).collect()}
    assert len(got) == len(want) and any(mean is not None for _, _, mean in want)
    for key, recent, mean in want:
        assert got[key]["recent"] == recent
        assert got[key]["usual_amount"] == (None if mean is None else pytest.approx(mean, abs=1e-6))


def test_training_with_card_history(spark, data_root):
    x, y = inputs(t := usable(data_root / "sf0.001"))
    got = {r["inputs"]: r for r in scaled.train_with_card_history(spark, str(data_root / "sf0.001")).collect()}
    assert set(got) == {"plain", "history"} and len(got["history"]["beta"]) == 31
    dev = t["fold"].to_numpy() < 4
    want = fit(x[dev], y[dev], 1.0)
    assert np.allclose([got["plain"]["intercept"], *got["plain"]["beta"]], want, rtol=1e-6, atol=1e-8)
    assert got["plain"]["test_auc"] == pytest.approx(roc_auc(margin(want, x[dev], x[~dev]), y[~dev]), abs=1e-9)
