"""Score deciles and daily score distributions of the refit model against NumPy versions."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from raresignal.operators.scoring import refit_model
from raresignal.plans import common, evaluation

V = ", ".join(f"v{i}" for i in range(1, 29))
FIN = " AND ".join(f"isfinite(v{i})" for i in range(1, 29))


def _scores(spark, folder, where: str, extra: str = ""):
    """Refit-model scores of the rows of ``card_txns`` (once per txn_id) that pass ``where``."""
    beta = refit_model(common.models(spark, str(folder)), 1.0).beta
    sql = f"""
        WITH t AS (SELECT DISTINCT ON (txn_id) * FROM '{folder}/card_txns.parquet')
        SELECT {V}, amount / 100.0, CASE WHEN "class" = 1 THEN 1 ELSE 0 END {extra}
        FROM t WHERE {FIN} AND isfinite(amount) AND {where} ORDER BY txn_id
    """
    rows = duckdb.sql(sql).fetchall()
    x = np.array([r[:29] for r in rows], dtype=float)
    score = 1.0 / (1.0 + np.exp(-(x @ beta)))
    return score, np.array([r[29] for r in rows]), [r[30:] for r in rows]


def _sketch_quantile(sorted_values: np.ndarray, p: float) -> float:
    """The value at rank ceil(p * n), which the quantile sketch returns exactly on small tables."""
    return float(sorted_values[max(math.ceil(p * len(sorted_values)), 1) - 1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_calibration_deciles_count_every_test_row(spark, data_root, folder):
    score, fraud, _ = _scores(spark, data_root / folder, '"class" IS NOT NULL AND fold = 4')
    cuts = [_sketch_quantile(np.sort(score), q / 10.0) for q in range(1, 10)]
    decile = 1 + np.sum(score[:, None] > np.array(cuts)[None, :], axis=1)
    got = {r["decile"]: r for r in evaluation.calibration_by_decile(spark, str(data_root / folder)).collect()}
    assert set(got) == set(decile.tolist())
    assert sum(r["n"] for r in got.values()) == len(score)
    for k, r in got.items():
        inside = decile == k
        assert r["n"] == int(inside.sum())
        assert r["n_fraud"] == int(fraud[inside].sum())
        assert r["min_score"] == pytest.approx(float(score[inside].min()), rel=1e-12)
        assert r["max_score"] == pytest.approx(float(score[inside].max()), rel=1e-12)
        assert r["mean_score"] == pytest.approx(float(score[inside].mean()), rel=1e-12)
        assert r["fraud_rate"] == pytest.approx(float(fraud[inside].mean()), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_score_distribution(spark, data_root, folder):
    score, _, extra = _scores(spark, data_root / folder, "TRUE", extra=", CAST(event_ts AS DATE)")
    day = np.array([e[0] for e in extra], dtype=object)
    got = {r["day"]: r for r in evaluation.score_drift_by_day(spark, str(data_root / folder)).collect()}
    assert set(got) == set(day.tolist())
    for d, r in got.items():
        s = np.sort(score[day == d])
        assert r["n_scored"] == len(s)
        assert r["mean_score"] == pytest.approx(float(s.mean()), rel=1e-12)
        assert r["flagged_share"] == pytest.approx(float(np.mean(s > 0.5)), rel=1e-12)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert r[name] == pytest.approx(_sketch_quantile(s, p), rel=1e-12)
