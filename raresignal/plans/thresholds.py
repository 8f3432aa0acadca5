"""Jobs that look at every possible cut of a score or an input: alert costs and separation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import TEST_FOLD
from raresignal.functions.logistic import local_table, sigmoid
from raresignal.operators.running import running_sums
from raresignal.operators.scoring import load_models, score_on_folds
from raresignal.plans import common
from raresignal.sources.transactions import RAW_FEATURES

REVIEW_COST = 10.0


def threshold_by_expected_cost(spark: SparkSession, data_dir: str, review_cost: float = REVIEW_COST) -> DataFrame:
    """For each refit model, the alert threshold that would have cost least on the test fold.

    An alert costs ``review_cost``; a fraud without an alert costs its amount. Rows with a margin
    above the cut are alerted. A NULL cut alerts every row; equal costs go to fewer alerts.
    """
    refits = [m for m in load_models(common.models(spark, data_dir)) if m.held_out is None and np.isfinite(m.beta).all()]
    rows = common.usable(spark, data_dir, keep=("amount",)).where(F.col("fold") == TEST_FOLD)
    scored = score_on_folds(rows, [(m.model_id, TEST_FOLD, m.beta) for m in refits], keep=("y", "amount"))
    best = cheapest_cuts(scored, [m.model_id for m in refits], review_cost)
    return best.select(
        "model_id",
        "margin_cut",
        F.coalesce(sigmoid(F.col("margin_cut")), F.lit(0.0)).alias("tau"),
        "n_alerts",
        "n_missed",
        "missed_amount",
        "cost",
    )


def cheapest_cuts(scored: DataFrame, model_ids: list[int], review_cost: float = REVIEW_COST) -> DataFrame:
    """The cheapest cut of each model over its ``scored`` rows (model_id, y, amount, margin).

    Returns model_id, margin_cut, n_alerts, n_missed, missed_amount and cost, also for models
    without rows.
    """
    spark = scored.sparkSession
    fraud = F.col("y") == 1
    by_margin = scored.groupBy("model_id", "margin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(fraud, 1).otherwise(0)).alias("frauds"),
        F.sum(F.when(fraud, F.col("amount")).otherwise(0.0)).alias("lost"),
    )
    sums = running_sums(by_margin, ["model_id"], "margin", ["n", "frauds", "lost"])
    keys = local_table(spark, [(m, 0) for m in model_ids] or [(-1, 0)], ["model_id", "n"])
    keys = keys.where(F.lit(bool(model_ids)))
    totals = keys.select("model_id").join(sums.groupBy("model_id").agg(F.max("n_upto").alias("total")), "model_id", "left")
    totals = totals.select("model_id", F.coalesce("total", F.lit(0)).alias("total"))

    alerts = F.col("total") - F.col("n_upto")
    cuts = sums.join(F.broadcast(totals), "model_id").select(
        "model_id", "margin", alerts.alias("n_alerts"), F.col("frauds_upto").alias("n_missed"), F.col("lost_upto").alias("missed_amount")
    )
    alert_all = totals.select(
        "model_id", F.lit(None).cast("double").alias("margin"), F.col("total").alias("n_alerts"), F.lit(0).cast("long").alias("n_missed"), F.lit(0.0).alias("missed_amount")
    )
    cost = F.round(F.lit(float(review_cost)) * F.col("n_alerts") + F.col("missed_amount"), 6)
    best = cuts.unionByName(alert_all).groupBy("model_id").agg(
        F.min(F.struct(cost.alias("cost"), "n_alerts", "margin", "n_missed", "missed_amount")).alias("b")
    )
    return best.select("model_id", F.col("b.margin").alias("margin_cut"), "b.n_alerts", "b.n_missed", "b.missed_amount", "b.cost")


def rank_inputs_by_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input ranked by how well it alone separates fraud from normal transactions.

    ``ks`` is the largest gap between the two classes' cumulative shares, ``auc`` the share of
    (fraud, normal) pairs in which the fraud has the higher value. A value that is missing or not
    finite leaves out its transaction for that input only.
    """
    names = [*RAW_FEATURES, "amount", "time_s"]
    rows = common.txns(spark, data_dir).where(F.col("class").isin(0, 1)).select("txn_id", "class", *names).dropDuplicates(["txn_id"])
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(c).cast("double").alias("value")) for i, c in enumerate(names)])
    long = rows.select("class", F.inline(pairs)).where("value is not null and not isnan(value) and abs(value) < double('infinity')")
    by_value = long.groupBy("pos", "value").agg(
        F.sum("class").cast("long").alias("p"), F.sum(1 - F.col("class")).cast("long").alias("q")
    )
    sums = running_sums(by_value, ["pos"], "value", ["p", "q"])
    totals = sums.groupBy("pos").agg(F.max("p_upto").alias("n_pos"), F.max("q_upto").alias("n_neg"))
    wins = F.col("p") * (F.col("q_upto") - F.col("q") / 2)
    gap = F.abs(F.try_divide("p_upto", "n_pos") - F.try_divide("q_upto", "n_neg"))
    found = sums.join(F.broadcast(totals), "pos").groupBy("pos", "n_pos", "n_neg").agg(
        F.try_divide(F.sum(wins), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"), F.max(gap).alias("ks")
    )
    inputs = spark.range(len(names)).select(F.col("id").cast("int").alias("pos"), F.element_at(F.array(*map(F.lit, names)), F.col("id").cast("int") + 1).alias("input"))
    return inputs.join(F.broadcast(found), "pos", "left").selectExpr(
        "input",
        "coalesce(n_pos, 0) AS n_pos",
        "coalesce(n_neg, 0) AS n_neg",
        "auc",
        "ks",
        "row_number() OVER (ORDER BY round(ks, 12) DESC NULLS LAST, pos) AS rank",  # 30 rows
    )
