"""Explained scores and distances from normal traffic, against NumPy versions."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from raresignal.operators.rising import height, rising_curve
from raresignal.plans import explanations
from raresignal.session import scoped_conf
from tests.test_validation import V


def scorable(folder):
    t = duckdb.sql(f"SELECT DISTINCT ON (txn_id) * FROM '{folder}/card_txns.parquet'").df()
    t = t[np.isfinite(t[[*V, "amount"]].astype(float)).all(axis=1)].reset_index(drop=True)
    return t, np.column_stack([t[V].to_numpy(float), t["amount"].to_numpy(float) / 100])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_explained_scores(spark, data_root, folder):
    t, x = scorable(data_root / folder)
    stored = duckdb.sql(f"SELECT beta FROM '{data_root / folder}/models.parquet' WHERE origin = 'sweep' AND lam = 1 AND held_out IS NULL ORDER BY model_id")
    beta = next(np.array(b, float) for (b,) in stored.fetchall() if b and len(b) == 29 and None not in b and np.isfinite(b).all())
    parts = beta * (x - x.mean(0))
    got = {r["txn_id"]: r for r in explanations.explain_scores(spark, str(data_root / folder)).collect()}
    assert set(got) == set(t["txn_id"])
    for key, row, part in zip(t["txn_id"], x, parts):
        first = np.argsort(-part.round(12), kind="stable")[:3]
        assert got[key]["inputs"] == [explanations.INPUTS[i] for i in first]
        assert np.allclose(got[key]["contributions"], part[first], atol=1e-9)
        assert got[key]["excess"] == pytest.approx(part.sum(), abs=1e-9)
        assert got[key]["score"] == pytest.approx(1 / (1 + np.exp(-(row @ beta))), abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distance_from_normal_traffic(spark, data_root, folder):
    t, x = scorable(data_root / folder)
    base = ((t["fold"] < 4) & (t["class"] == 0)).fillna(False).to_numpy(bool)
    got = {r["txn_id"]: r for r in explanations.unusual_transactions(spark, str(data_root / folder)).collect()}
    assert set(got) == set(t["txn_id"])
    centred = x - x[base].mean(0)
    want = np.einsum("ij,ij->i", centred @ np.linalg.inv(np.cov(x[base].T)), centred)
    for key, distance in zip(t["txn_id"], want):
        assert got[key]["distance"] == pytest.approx(distance, rel=1e-7)
        assert got[key]["normal_share"] == pytest.approx((want[base] >= distance * (1 - 1e-9)).mean(), abs=1e-9)


@pytest.mark.parametrize("change", [("v3", "0.1D"), ("v3", "2 * v4 + 1"), ("class", "1")])
def test_no_distance_without_invertible_covariance(spark, data_root, tmp_path, change):
    txns = spark.read.parquet(str(data_root / "sf0.001" / "card_txns.parquet"))
    txns.withColumn(change[0], F.expr(change[1])).write.parquet(f"{tmp_path}/card_txns.parquet")
    rows = explanations.unusual_transactions(spark, str(tmp_path)).collect()
    assert rows and all(r["distance"] is None and r["normal_share"] is None for r in rows)


def rising(at, y):
    """Height of the closest never-falling curve at each distinct value: of the least means of runs that end there or later, the largest."""
    values = np.unique(at)
    n = np.array([(at == v).sum() for v in values])
    pos = np.array([y[at == v].sum() for v in values])
    cn, cp = np.append(0, n.cumsum()), np.append(0, pos.cumsum())
    with np.errstate(all="ignore"):
        means = (cp[None, 1:] - cp[:-1, None]) / (cn[None, 1:] - cn[:-1, None])  # of the values i to j
    means[np.tril_indices(len(values), -1)] = np.inf
    least = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return values, np.array([least[: m + 1, m].max() for m in range(len(values))])


def test_rising_curve_over_several_ranges(spark):
    rng = np.random.default_rng(37)
    at = np.round(rng.normal(size=1_500), 1)
    y = rng.random(1_500) < 1 / (1 + np.exp(3 - 2 * at))
    df = spark.createDataFrame([(float(a), bool(b)) for a, b in zip(at, y)], "at double, pos boolean")
    values, want = rising(at, y)
    between = np.sort(rng.normal(size=5_000) * 3)
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        curve = rising_curve(df, "at", "pos")
    assert np.allclose(height(curve, values), want, atol=1e-12)
    assert np.allclose(height(curve, between), np.interp(between, values, want), atol=1e-12)
    assert (np.diff(height(curve, between)) >= 0).all()
    assert len(rising_curve(df.where("at > 99"), "at", "pos")[0]) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_calibrated_scores(spark, data_root, folder):
    t, x = scorable(data_root / folder)
    beta = {}
    for fold, b in duckdb.sql(f"SELECT coalesce(held_out, 4), beta FROM '{data_root / folder}/models.parquet' WHERE origin = 'sweep' AND lam = 1 ORDER BY model_id").fetchall():
        if b and len(b) == 29 and None not in b and np.isfinite(b).all():
            beta.setdefault(fold, np.array(b))
    fold = t["fold"].to_numpy()
    margin = np.array([row @ beta[f] if f in beta else np.nan for row, f in zip(x, fold)])
    known = (fold < 4) & np.isfinite(margin) & t["class"].notna().to_numpy()
    values, shares = rising(margin[known].round(9), (t["class"] == 1).fillna(False).to_numpy(bool)[known])
    got = {r["txn_id"]: r for r in explanations.calibrate_scores(spark, str(data_root / folder)).collect()}
    test = (fold == 4) & np.isfinite(margin)
    assert set(got) == set(t["txn_id"][test]) and got
    for key, m in zip(t["txn_id"][test], margin[test]):
        assert got[key]["score"] == pytest.approx(1 / (1 + np.exp(-m)), abs=1e-12)
        assert got[key]["probability"] == pytest.approx(np.interp(m, values, shares), abs=1e-5)
