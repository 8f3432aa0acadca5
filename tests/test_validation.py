"""Nested cross-validation, the walk through time and model comparisons, against NumPy versions."""

from __future__ import annotations

from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest

from raresignal.plans import comparison, validation
from raresignal.operators.auc import ranked_counts
from raresignal.operators.bootstrap import gaps, resampled_areas
from raresignal.session import Scratch
from tests.brute import pr_auc, roc_auc

V = [f"v{i}" for i in range(1, 29)]


def usable(folder) -> pd.DataFrame:
    t = duckdb.sql(f"SELECT DISTINCT ON (txn_id) * FROM '{folder}/card_txns.parquet'").df()
    return t[t["class"].notna() & np.isfinite(t[[*V, "amount"]].astype(float)).all(axis=1)].reset_index(drop=True)


def inputs(t: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    x = np.column_stack([t[V].to_numpy(float), t["amount"].to_numpy(float) / 100])
    return x, np.where(t["class"] == 1, 1.0, -1.0)


def fit(x, y, lam, weight=None) -> np.ndarray:
    weight = np.ones(len(y)) if weight is None else weight
    beta, gain = np.zeros(x.shape[1]), 1 / (weight @ (x * x).sum(1))
    for k in range(1, 101):
        g = (-weight * y / (1 + np.exp(y * (x @ beta)))) @ x + 2 * lam * beta
        beta = beta - g * gain / k**0.2
        if np.sqrt(g @ g) <= 0.01:
            break
    return beta


def test_nested_cross_validation(spark, data_root):
    x, y = inputs(t := usable(data_root / "sf0.001"))
    fold, lams = t["fold"].to_numpy(), (0.0, 3.0, 20.0)

    def auc(lam, left_out, scored):
        train = ~np.isin(fold, left_out)
        return roc_auc(x[fold == scored] @ fit(x[train], y[train], lam), y[fold == scored])

    got = {r["test_fold"]: r for r in validation.nested_cross_validation(spark, str(data_root / "sf0.001"), lams).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for test, r in got.items():
        means = {lam: validation.mean_or_none([auc(lam, (test, f), f) for f in range(5) if f != test]) for lam in lams}
        lam = validation.best_lambda(means)
        assert r["lam"] == lam
        assert r["cv_auc"] == pytest.approx(means[lam], abs=1e-9)
        assert r["test_auc"] == pytest.approx(auc(lam, (test,), test), abs=1e-9)


def test_choice_of_lambda():
    assert validation.best_lambda({0.0: 0.5, 1.0: 0.7, 2.0: 0.7 + 1e-14, 3.0: None}) == 1.0
    assert validation.best_lambda({0.0: None, 5.0: None}) == 1.0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_walk_forward(spark, data_root, folder):
    x, y = inputs(t := usable(data_root / folder))
    start = t["event_ts"].dt.floor("6h")
    got = {pd.Timestamp(r["block_start"]): r for r in validation.walk_forward_backtest(spark, str(data_root / folder)).collect()}
    assert set(got) == set(start)
    for block, r in got.items():
        train, test = ((t["event_ts"] < block) & (t["ingest_ts"] < block)).to_numpy(), (start == block).to_numpy()
        assert (r["n_train"], r["n_test"], r["n_pos"]) == (train.sum(), test.sum(), (y[test] == 1).sum())
        want = roc_auc(x[test] @ fit(x[train], y[train], 1.0), y[test]) if train.any() else None
        assert r["test_auc"] == (None if want is None else pytest.approx(want, abs=1e-9))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_comparison(spark, data_root, folder):
    t = usable(data_root / folder)
    x, y = inputs(t[t["fold"] == 4])
    wins, auc = {}, {}
    for key, beta in duckdb.sql(f"SELECT model_id, beta FROM '{data_root / folder}/models.parquet' WHERE held_out IS NULL").fetchall():
        if beta and len(beta) == 29 and all(b is not None and np.isfinite(b) for b in beta):
            m = x @ np.array(beta)
            better = (m[y == 1][:, None] > m[y != 1]) + 0.5 * (m[y == 1][:, None] == m[y != 1])
            wins[key], auc[key] = (better.mean(1), better.mean(0)), better.mean()
    got = {(r["model_a"], r["model_b"]): r for r in comparison.compare_refit_models(spark, str(data_root / folder)).collect()}
    assert set(got) == set(combinations(sorted(wins), 2)) and got
    for (a, b), r in got.items():
        se = sum(np.var(u - v, ddof=1) / len(u) for u, v in zip(wins[a], wins[b])) ** 0.5
        assert (r["auc_a"], r["auc_b"], r["diff"], r["se"]) == pytest.approx((auc[a], auc[b], auc[a] - auc[b], se), abs=1e-9)
        assert r["z"] == (None if se < 1e-12 else pytest.approx((auc[a] - auc[b]) / se, rel=1e-4, abs=1e-6))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_auc_intervals(spark, data_root, folder):
    t = usable(data_root / folder)
    x, y = inputs(t[t["fold"] == 4])
    rng = np.random.default_rng(23)
    draws = [np.repeat(np.arange(len(y)), rng.poisson(1, len(y))) for _ in range(300)]
    got = {r["model_id"]: r for r in comparison.auc_bootstrap_intervals(spark, str(data_root / folder)).collect()}
    stored = duckdb.sql(f"SELECT model_id, beta FROM '{data_root / folder}/models.parquet' WHERE held_out IS NULL").fetchall()
    betas = {k: np.array(b, float) for k, b in stored if b and len(b) == 29 and None not in b and np.isfinite(b).all()}
    assert set(got) == set(betas) and got
    for key in sorted(betas)[:3]:
        m = x @ betas[key]
        for measure, area in (("auc", roc_auc), ("pr_auc", pr_auc)):
            exact, low, high = (got[key][measure + end] for end in ("", "_low", "_high"))
            assert exact == (None if area(m, y) is None else pytest.approx(area(m, y), abs=1e-9))
            if exact is None:
                assert low is None and high is None
                continue
            again = np.array([a for a in (area(m[d], y[d]) for d in draws) if a is not None])
            assert np.mean(again < low - 1e-9) < 0.06 and np.mean(again > high + 1e-9) < 0.06
            assert np.mean(again <= low + 1e-9) > 0.002 and np.mean(again >= high - 1e-9) > 0.002


def test_resampled_areas_do_not_depend_on_how_positives_are_dealt(spark):
    rng = np.random.default_rng(29)
    y = np.where(rng.random(3_000) < 0.05, 1, -1)
    m = np.round(rng.normal(size=3_000) + (y == 1), 2)
    df = spark.createDataFrame([(7, float(a), int(b)) for a, b in zip(m, y)], "g long, margin double, y int")
    with Scratch(spark) as scratch:
        found = scratch.store(gaps(ranked_counts(df, ["g"], "margin", "y", scratch.store), "g"))
        spread = []
        for per_block in (10, 500):
            areas = [resampled_areas(rows, "g", 400, 1, scratch.store, per_block).toPandas().sort_values("resample") for rows in (found, found.repartition(5))]
            assert np.array_equal(areas[0][["auc", "pr_auc"]].round(12), areas[1][["auc", "pr_auc"]].round(12))
            spread.append(areas[0])
    draws = [np.repeat(np.arange(len(y)), rng.poisson(1, len(y))) for _ in range(400)]
    for measure, area in (("auc", roc_auc), ("pr_auc", pr_auc)):
        want = np.array([area(m[d], y[d]) for d in draws])
        for part in spread:
            assert part[measure].mean() == pytest.approx(want.mean(), abs=5 * want.std() / 20)
            assert part[measure].std() == pytest.approx(want.std(), rel=0.2)


def test_cost_sensitive_training(spark, data_root, tmp_path):
    x, y = inputs(t := usable(data_root / "sf0.001"))
    amount, dev = t["amount"].to_numpy(float), t["fold"].to_numpy() < 4
    got = {r["weighting"]: r for r in comparison.train_cost_sensitive(spark, str(data_root / "sf0.001"), out_dir=str(tmp_path)).collect()}
    for name, weight in {"plain": np.ones(len(y)), "cost": np.where(y == 1, np.maximum(amount, 0), 10.0)}.items():
        beta = fit(x[dev], y[dev], 1.0, weight[dev])
        assert np.allclose(got[name]["beta"], beta, rtol=1e-8, atol=1e-12)
        margin, fraud, lost = x[~dev] @ beta, y[~dev] == 1, amount[~dev]
        assert got[name]["test_auc"] == pytest.approx(roc_auc(margin, y[~dev]), abs=1e-9)
        costs = [10.0 * (margin > c).sum() + lost[fraud & (margin <= c)].sum() for c in [-np.inf, *margin]]
        assert got[name]["min_cost"] == pytest.approx(min(costs), abs=1e-5)
    assert spark.read.parquet(f"{tmp_path}/models").count() == 2
