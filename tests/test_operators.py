"""Row-level and evaluation operators against brute-force versions on small built tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from raresignal.functions.logistic import LOSS_SQL, WEIGHT_SQL
from raresignal.operators.auc import binned_auc, exact_auc, ranked_counts, rounded
from raresignal.operators.curves import curve_points, grid_bucket
from raresignal.operators.folds import hashed_fold, split_roles
from raresignal.session import Scratch, scoped_conf

from tests import brute


def _scored(spark, rows):
    return spark.createDataFrame(rows, "g int, margin double, y int")


def test_exact_auc_with_ties_and_one_class_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(3):
        m = np.round(rng.normal(size=200), 1)  # rounding makes many ties
        y = np.where(rng.random(200) < 0.2, 1, -1)
        rows += [(g, float(a), int(b)) for a, b in zip(m, y)]
    rows += [(9, 0.5, -1), (9, 0.7, -1)]  # a group with no positive
    got = {r["g"]: r for r in exact_auc(_scored(spark, rows), ["g"]).collect()}
    for g in range(3):
        m = np.array([r[1] for r in rows if r[0] == g])
        y = np.array([r[2] for r in rows if r[0] == g])
        assert got[g]["auc"] == pytest.approx(brute.roc_auc(m, y), abs=1e-12)
        assert got[g]["pr_auc"] == pytest.approx(brute.pr_auc(m, y), abs=1e-12)
    assert got[9]["auc"] is None and got[9]["pr_auc"] is None
    assert got[9]["n_neg"] == 2 and got[9]["n_pos"] == 0


def test_running_auc_equals_that_of_all_groups_so_far(spark):
    rng = np.random.default_rng(7)
    m = np.round(rng.normal(size=400), 1)  # rounding makes many ties
    g, y = rng.integers(1, 6, 400), np.where(rng.random(400) < 0.1, 1, -1)
    y[g == 1], g[g == 4] = -1, 5  # the first group has no positive, the fourth no row with a class
    rows = [(int(a), float(b), int(c)) for a, b, c in zip(g, m, y)] + [(0, None, None), (4, None, None)]
    got = {r["g"]: r for r in exact_auc(_scored(spark, rows), ["g"], running=True).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert (got[1]["n_pos"], got[1]["n_neg"], got[1]["auc"], got[1]["pr_auc"]) == (0, (g == 1).sum(), None, None)
    for k in (2, 3, 4, 5):
        so_far = g <= k
        assert (got[k]["n_pos"], got[k]["n_neg"]) == ((y[so_far] == 1).sum(), (y[so_far] == -1).sum())
        assert got[k]["auc"] == pytest.approx(brute.roc_auc(m[so_far], y[so_far]), abs=1e-12)
        assert got[k]["pr_auc"] == pytest.approx(brute.pr_auc(m[so_far], y[so_far]), abs=1e-12)


def test_auc_of_negated_margins_is_complement(spark):
    rng = np.random.default_rng(5)
    rows = [(0, float(a), int(b)) for a, b in zip(rng.normal(size=300), np.where(rng.random(300) < 0.1, 1, -1))]
    df = _scored(spark, rows)
    a = exact_auc(df, ["g"]).first()["auc"]
    b = exact_auc(df.withColumn("margin", -F.col("margin")), ["g"]).first()["auc"]
    assert a + b == pytest.approx(1.0, abs=1e-12)


def test_auc_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    rows = [(0, float(a), int(b)) for a, b in zip(rng.normal(size=500), np.where(rng.random(500) < 0.05, 1, -1))]
    df = _scored(spark, rows)
    one = exact_auc(df.repartition(1), ["g"]).first()
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}):
        many = exact_auc(df.repartition(7), ["g"]).first()
    assert one["auc"] == pytest.approx(many["auc"], abs=1e-12)
    assert one["pr_auc"] == pytest.approx(many["pr_auc"], abs=1e-12)


def test_auc_of_rare_positives_and_heavy_ties_counts_few_margins(spark):
    rng = np.random.default_rng(17)
    m = np.concatenate([rng.normal(size=20_000), np.full(5_000, 0.25), rng.normal(size=20) + 1, [0.25, 0.0, -0.0]])
    y = np.where(np.arange(len(m)) < 25_000, -1, 1)
    df = spark.createDataFrame([(0, float(a), int(b)) for a, b in zip(m, y)], "g int, margin double, y int")
    got = exact_auc(df).first()
    assert (got["n_pos"], got["n_neg"]) == (23, 25_000)
    assert got["auc"] == pytest.approx(brute.roc_auc(m, y), abs=1e-12)
    assert got["pr_auc"] == pytest.approx(brute.pr_auc(m, y), abs=1e-12)
    with Scratch(spark) as scratch:
        assert ranked_counts(df, ["g"], "margin", "y", scratch.store).count() < 8_000


def test_rounding_keeps_the_order_at_every_scale(spark):
    rng = np.random.default_rng(19)
    m = rng.normal(size=3_000) * 10.0 ** rng.integers(-300, 300, size=3_000)
    m = sorted([*m, 0.0, 5e-324, 1.7e308, -1.7e308])
    df = spark.createDataFrame([(float(v),) for v in m], "m double").select("m", rounded(F.col("m")).alias("r")).orderBy("m")
    r = np.array([row["r"] for row in df.collect()])
    assert (np.diff(r) >= 0).all()
    assert np.allclose(r, m, rtol=2.0**-10, atol=1e-320)


@pytest.mark.parametrize("scale", [3.0, 1e-12])
def test_binned_auc_close_to_exact(spark, scale):
    rng = np.random.default_rng(7)
    rows = [(0, float(a), int(b)) for a, b in zip(rng.normal(size=2000) * scale, np.where(rng.random(2000) < 0.05, 1, -1))]
    df = _scored(spark, rows)
    exact = exact_auc(df, ["g"]).first()
    approx = binned_auc(df, ["g"]).first()
    assert abs(exact["auc"] - approx["auc"]) < 0.005
    assert abs(exact["pr_auc"] - approx["pr_auc"]) < 0.02


def test_grid_bucket_counts_thresholds_strictly_below(spark):
    scores = [0.0, 0.01, 0.07, 0.07 + 1e-17, 0.29, 0.5, 0.57, 0.99, 0.995, 1.0, 0.3]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    got = [r["b"] for r in df.select(grid_bucket(F.col("score")).alias("b")).collect()]
    want = [sum(1 for i in range(100) if i * 0.01 < s) for s in scores]
    assert got == want


def test_curve_points_match_direct_counts(spark):
    rng = np.random.default_rng(13)
    score = np.round(rng.random(400), 2)  # scores on the grid test the strict comparison
    y = np.where(rng.random(400) < 0.3, 1, -1)
    df = spark.createDataFrame([(1, float(s), int(v)) for s, v in zip(score, y)], "model_id long, score double, y int")
    keys = spark.createDataFrame([(1,), (2,)], "model_id long")
    pts = {(r["model_id"], r["tau_idx"]): r for r in curve_points(df, keys).collect()}
    assert len(pts) == 200
    for i in range(100):
        tau = i * 0.01
        pos = score > tau
        r = pts[(1, i)]
        assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (
            int((pos & (y == 1)).sum()), int((pos & (y != 1)).sum()), int((~pos & (y != 1)).sum()), int((~pos & (y == 1)).sum())
        )
        empty = pts[(2, i)]
        assert (empty["tp"], empty["fp"], empty["tn"], empty["fn"]) == (0, 0, 0, 0)
        assert empty["recall"] is None and empty["precision"] is None and empty["fpr"] is None


def test_stable_loss_and_weight_at_extreme_margins(spark):
    margins = [0.0, 1e-12, 30.0, -30.0, 800.0, -800.0, 1e300, -1e300]
    df = spark.createDataFrame([(m, y) for m in margins for y in (1, -1)], "margin double, y int")
    out = df.select("margin", "y", F.expr(LOSS_SQL.format(z="margin")).alias("l"), F.expr(WEIGHT_SQL.format(z="margin")).alias("r")).collect()
    for row in out:
        yz = row["y"] * row["margin"]
        assert math.isfinite(row["l"]) and row["l"] >= 0
        assert row["l"] == pytest.approx(float(np.logaddexp(0.0, -yz)), rel=1e-12, abs=1e-300)
        assert math.isfinite(row["r"]) and abs(row["r"]) <= 1
        assert row["r"] * row["y"] <= 0
    zero = [r for r in out if r["margin"] == 0.0][0]
    assert zero["l"] == pytest.approx(math.log(2.0), rel=1e-15)


def test_hashed_folds_stable_and_balanced(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "txn_id")
    a = {r["txn_id"]: r["f"] for r in df.repartition(3).select("txn_id", hashed_fold(F.col("txn_id"), 5, "s").alias("f")).collect()}
    b = {r["txn_id"]: r["f"] for r in df.repartition(11).select("txn_id", hashed_fold(F.col("txn_id"), 5, "s").alias("f")).collect()}
    assert a == b
    shares = np.bincount(list(a.values()), minlength=5) / len(a)
    assert np.all(np.abs(shares - 0.2) < 0.01)


def test_split_rejects_non_development_fold(spark):
    df = spark.createDataFrame([(1, 0), (2, 4)], "txn_id long, fold int")
    with pytest.raises(ValueError):
        split_roles(df, 4)
    roles = {r["txn_id"]: r["role"] for r in split_roles(df, 0).collect()}
    assert roles == {1: "validate"}


@pytest.mark.parametrize("few_positives", [True, False])
def test_areas_of_many_models_equal_brute_force(spark, monkeypatch, few_positives):
    """Areas over one or several folds, with ties, and folds without a class, whether or not positives are few."""
    from raresignal.operators import ranks
    from raresignal.plans.fitting import evaluate_on_folds

    if not few_positives:
        monkeypatch.setattr(ranks, "MOST_POSITIVES", 10)
    rng = np.random.default_rng(5)
    x, fold, y = rng.integers(-3, 4, (600, 2)).astype(float), rng.integers(0, 5, 600), np.where(rng.random(600) < 0.1, 1, -1)
    y[fold == 3], y[fold == 4] = -1, 1
    data = spark.createDataFrame([(int(f), int(s), *map(float, r)) for f, s, r in zip(fold, y, x)], "fold int, y int, x1 double, x2 double")
    on = {1: [0], 2: [1, 2], 3: [3], 4: [4], 5: [9], 6: [0, 3, 4]}
    betas = {k: np.array([1.0, 0.5 * k]) for k in on} | {2: np.zeros(2)}
    assert (ranks.positives(data, on, 2) is not None) == few_positives
    found = {r["model_id"]: r for r in evaluate_on_folds(spark, data, betas, on, 2).collect()}
    assert set(found) == set(on)
    for k, folds in on.items():
        some = np.isin(fold, folds)
        z, label = x[some] @ betas[k], y[some]
        assert (found[k]["n_pos"], found[k]["n_neg"]) == ((label == 1).sum(), (label != 1).sum())
        for name, expected in (("auc", brute.roc_auc(z, label)), ("pr_auc", brute.pr_auc(z, label))):
            assert found[k][name] == (None if expected is None else pytest.approx(expected, rel=1e-12))
