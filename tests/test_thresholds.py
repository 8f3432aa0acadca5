"""Cheapest alert thresholds and the separation of single inputs, against NumPy versions."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from raresignal.operators.running import running_sums
from raresignal.plans import thresholds
from tests.brute import roc_auc

V = [f"v{i}" for i in range(1, 29)]


def _txns(folder):
    return duckdb.sql(f"SELECT DISTINCT ON (txn_id) * FROM '{folder}/card_txns.parquet'").df()


def test_running_sums_of_a_large_and_a_small_group(spark):
    rows = spark.range(5000).selectExpr("if(id % 1000 = 0, 'small', 'large') AS g", "id AS at", "id % 7 AS n")
    got = running_sums(rows, ["g"], "at", ["n"]).orderBy("at").collect()
    total = {"small": 0, "large": 0}
    for r in got:
        total[r["g"]] += r["n"]
        assert r["n_upto"] == total[r["g"]]
    assert len(got) == 5000
    assert running_sums(rows.where(F.lit(False)), ["g"], "at", ["n"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cheapest_threshold(spark, data_root, folder):
    t = _txns(data_root / folder)
    t = t[(t["fold"] == 4) & t["class"].notna() & np.isfinite(t[[*V, "amount"]].astype(float)).all(axis=1)]
    x, amount, fraud = t[V].to_numpy(float), t["amount"].to_numpy(float), (t["class"] == 1).to_numpy(bool)
    x = np.column_stack([x, amount / 100])
    models = duckdb.sql(f"SELECT model_id, beta FROM '{data_root / folder}/models.parquet' WHERE held_out IS NULL").fetchall()
    want = {}
    for key, beta in models:
        if beta is None or len(beta) != 29 or any(b is None or not np.isfinite(b) for b in beta):
            continue
        margin = x @ np.array(beta)
        cuts = [-np.inf, *np.unique(margin)]
        want[key] = min((round(10.0 * (margin > c).sum() + amount[fraud & (margin <= c)].sum(), 6), int((margin > c).sum())) for c in cuts)
    got = {r["model_id"]: r for r in thresholds.threshold_by_expected_cost(spark, str(data_root / folder)).collect()}
    assert set(got) == set(want)
    for key, (cost, alerts) in want.items():
        assert got[key]["cost"] == pytest.approx(cost, abs=2e-6)
        assert got[key]["n_alerts"] == alerts
        assert (got[key]["margin_cut"] is None) == (got[key]["tau"] == 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_separation_of_single_inputs(spark, data_root, folder):
    t = _txns(data_root / folder)
    t = t[t["class"].isin([0, 1])]
    got = thresholds.rank_inputs_by_separation(spark, str(data_root / folder)).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 31))
    for r in got:
        value, y = t[r["input"]].to_numpy(float, na_value=np.nan), t["class"].to_numpy(int)
        value, y = value[np.isfinite(value)], y[np.isfinite(value)]
        assert (r["n_pos"], r["n_neg"]) == ((y == 1).sum(), (y == 0).sum())
        assert r["auc"] == pytest.approx(roc_auc(value, y), abs=1e-12)
        pos, neg = np.sort(value[y == 1]), np.sort(value[y == 0])
        gaps = [np.searchsorted(pos, v, "right") / len(pos) - np.searchsorted(neg, v, "right") / len(neg) for v in value]
        assert r["ks"] == pytest.approx(np.abs(gaps).max(), abs=1e-12)
    ks = [r["ks"] for r in sorted(got, key=lambda r: r["rank"])]
    assert all(a >= b - 1e-12 for a, b in zip(ks, ks[1:]))
