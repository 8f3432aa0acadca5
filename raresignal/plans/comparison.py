"""Comparisons of models on the test fold: by chance or not, and by what their errors cost."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import DEV_FOLDS, TEST_FOLD
from raresignal.operators.auc import areas, exact_auc, ranked_counts
from raresignal.operators.bootstrap import gaps, resampled_areas
from raresignal.operators.descent import FitSpec, fit_batch, fold_stats, split_size, training_table
from raresignal.operators.running import running_sums
from raresignal.operators.scoring import load_models, score_on_folds
from raresignal.plans import common
from raresignal.plans.thresholds import REVIEW_COST, cheapest_cuts
from raresignal.session import Scratch, job_dir, materialize, release

PAIRS_PER_PASS = 100  # pairs of models whose sums one aggregate holds
RESAMPLES = 2000


def win_rates(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each row of ``scored`` (model_id, txn_id, y, margin) beats the other class.

    A positive wins against negatives with a lower margin, a negative against positives with a
    higher one; ties count one half. Returns the rows with ``win``, and each model's n_pos, n_neg
    and auc, which is the mean win rate of either class.
    """
    positive = F.col("y") == 1
    counts = scored.groupBy("model_id", "margin").agg(F.sum(positive.cast("long")).alias("p"), F.sum((~positive).cast("long")).alias("q"))
    sums = running_sums(counts, ["model_id"], "margin", ["p", "q"])
    areas = sums.groupBy("model_id").agg(
        F.max("p_upto").alias("n_pos"), F.max("q_upto").alias("n_neg"), F.sum(F.col("p") * (F.col("q_upto") - F.col("q") / 2)).alias("wins")
    )
    areas = areas.select("model_id", "n_pos", "n_neg", F.try_divide("wins", F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"))
    lower, higher = F.col("q_upto") - F.col("q") / 2, F.col("n_pos") - F.col("p_upto") + F.col("p") / 2
    win = F.when(positive, F.try_divide(lower, "n_neg")).otherwise(F.try_divide(higher, "n_pos"))
    rated = sums.join(F.broadcast(areas.drop("auc")), "model_id")
    return scored.join(rated, ["model_id", "margin"]).select("model_id", "txn_id", "y", win.alias("win")), areas


def compare_refit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of refit models, the difference of their test AUCs and its standard error.

    Both models rank the same rows, so the error comes from how much each row's win rate differs
    between them. Returns model_a, model_b, auc_a, auc_b, diff, se and z, which is NULL for models
    that rank alike.
    """
    schema = "model_a long, model_b long, auc_a double, auc_b double, diff double, se double, z double"
    refits = [m for m in load_models(common.models(spark, data_dir)) if m.held_out is None and np.isfinite(m.beta).all()]
    if len(refits) < 2:
        return spark.createDataFrame([], schema)
    rows = common.usable(spark, data_dir).where(F.col("fold") == TEST_FOLD)
    scored = materialize(score_on_folds(rows, [(m.model_id, TEST_FOLD, m.beta) for m in refits], keep=("txn_id", "y")), cache=False)
    rated, areas = win_rates(scored)
    area = {r["model_id"]: r for r in areas.collect()}
    ids = [m.model_id for m in refits]
    wide = materialize(rated.groupBy("txn_id", "y").pivot("model_id", ids).agg(F.first("win")), cache=False)

    pairs, found = list(combinations(ids, 2)), []
    for at in range(0, len(pairs), PAIRS_PER_PASS):
        part = pairs[at : at + PAIRS_PER_PASS]
        diffs = [area[a]["auc"] - area[b]["auc"] if a in area and area[a]["auc"] is not None else None for a, b in part]
        sums = [
            F.sum(F.when((F.col("y") == 1) == is_pos, F.pow(F.col(f"`{a}`") - F.col(f"`{b}`") - F.lit(diff), 2))).alias(f"{i}{is_pos}")
            for i, ((a, b), diff) in enumerate(zip(part, diffs))
            for is_pos in (True, False)
            if diff is not None
        ]
        total = wide.agg(*sums).first() if sums else None
        for i, ((a, b), diff) in enumerate(zip(part, diffs)):
            if diff is None:
                found.append((a, b, None, None, None, None, None))
                continue
            n_pos, n_neg, se = area[a]["n_pos"], area[a]["n_neg"], None
            if min(n_pos, n_neg) > 1:
                se = (total[f"{i}True"] / (n_pos - 1) / n_pos + total[f"{i}False"] / (n_neg - 1) / n_neg) ** 0.5
            found.append((a, b, area[a]["auc"], area[b]["auc"], round(diff, 12), se and round(se, 12), None if se is None or se < 1e-12 else diff / se))
    return spark.createDataFrame(found, schema)


def auc_bootstrap_intervals(
    spark: SparkSession, data_dir: str, resamples: int = RESAMPLES, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """Both test AUCs of every refit model with the range that holds ``level`` of their resamples.

    With few frauds a single figure says little. Returns model_id and auc, auc_low, auc_high,
    pr_auc, pr_auc_low, pr_auc_high, all NULL where the test fold lacks a class.
    """
    refits = [m for m in load_models(common.models(spark, data_dir)) if m.held_out is None and np.isfinite(m.beta).all()]
    measures = ("auc", "pr_auc")
    schema = "model_id long, " + ", ".join(f"{m} double, {m}_low double, {m}_high double" for m in measures)
    if not refits:
        return spark.createDataFrame([], schema)
    rows = common.usable(spark, data_dir).where(F.col("fold") == TEST_FOLD)
    scored = score_on_folds(rows, [(m.model_id, TEST_FOLD, m.beta) for m in refits])
    tail = (1 - level) / 2
    with Scratch(spark) as scratch:
        ranked = scratch.store(ranked_counts(scored, ["model_id"], "margin", "y", scratch.store))
        again = resampled_areas(gaps(ranked, "model_id"), "model_id", resamples, seed, scratch.store)
        bounds = again.groupBy("model_id").agg(
            *[F.percentile(m, F.lit(at)).alias(f"{m}_{end}") for m in measures for end, at in (("low", tail), ("high", 1 - tail))]
        )
        models = spark.createDataFrame([(m.model_id,) for m in refits], "model_id long")
        found = models.join(areas(ranked, ["model_id"]), "model_id", "left").join(bounds, "model_id", "left")
        return materialize(found.select("model_id", *[f"{m}{end}" for m in measures for end in ("", "_low", "_high")]), cache=False)


def train_cost_sensitive(
    spark: SparkSession, data_dir: str, lam: float = 1.0, review_cost: float = REVIEW_COST, out_dir: str | None = None
) -> DataFrame:
    """Compare the plain fit with one in which each row counts by what its error would cost.

    A missed fraud costs its amount, a false alert ``review_cost``. Returns weighting, beta, test_auc
    and min_cost, the least cost of any cut on the test fold. Both models are stored in
    ``<out_dir>/models``.
    """
    out = job_dir(spark, out_dir, "cost-sensitive")
    cost = F.when(F.col("y") == 1, F.greatest("amount", F.lit(0.0))).otherwise(F.lit(float(review_cost)))
    data = training_table(common.usable(spark, data_dir, keep=("amount",)).withColumn("cost", cost), keep=("amount", "cost"))
    try:
        weightings = {"plain": None, "cost": "cost"}
        specs = []
        for key, weight in enumerate(weightings.values()):
            norm = split_size(fold_stats(data, weight=weight), DEV_FOLDS)[1]
            specs.append(FitSpec(key, lam, DEV_FOLDS, gain=1.0 / norm if norm else 0.0, weight=weight))
        fits = fit_batch(spark, data, specs)
        common.write_table(common.model_rows_frame(spark, [(lam, None, r.beta) for r in fits]), f"{out}/models")
        scored = materialize(score_on_folds(data, [(r.key, TEST_FOLD, r.beta) for r in fits], keep=("y", "amount")), cache=False)
        auc = {r["model_id"]: r["auc"] for r in exact_auc(scored, ["model_id"]).collect()}
        least = {r["model_id"]: r["cost"] for r in cheapest_cuts(scored, [r.key for r in fits], review_cost).collect()}
        found = [(name, r.beta.tolist(), auc.get(r.key), least[r.key]) for name, r in zip(weightings, fits)]
        return spark.createDataFrame(found, "weighting string, beta array<double>, test_auc double, min_cost double")
    finally:
        release(data)
