"""Jobs over stored models: scoring, evaluation, threshold reports, losses and gradients.

Each job reads the model store and the transaction export.  Valid models (29 non-NULL
coefficients) are loaded once on the driver -- a size-checked handful of vectors -- and
enter the plans as literals or as a broadcast inline table; the transactions are scanned,
deduplicated and scored inside generated code, then reduced by two-phase aggregates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raresignal.config import DEV_FOLDS, N_FEATURES
from raresignal.functions.logistic import LOSS_SQL, WEIGHT_SQL, feature_cols, local_table, margin_expr
from raresignal.operators.auc import binned_auc as binned_areas
from raresignal.operators.auc import exact_auc
from raresignal.operators.curves import confusion_counts, curve_points, rates
from raresignal.operators.descent import directional_losses
from raresignal.operators.scoring import (
    StoredModel,
    coef_table,
    fold_values,
    load_models,
    on_eval_folds,
    refit_model,
    score_every,
    score_one,
)
from raresignal.plans import common
from raresignal.session import job_dir, materialize, release
from raresignal.sources.models import model_reject_reason
from raresignal.sources.versioned import read_current, replace_current

TAU = 0.5
REFIT_LAM = 1.0


def _models(spark: SparkSession, data_dir: str) -> list[StoredModel]:
    return load_models(common.models(spark, data_dir))


def _folds(spark: SparkSession, data_dir: str) -> list[int]:
    return fold_values(common.txns(spark, data_dir))


def _model_keys(spark: SparkSession, models: list[StoredModel]) -> DataFrame:
    rows = [(m.model_id, m.eval_fold) for m in models] or [(-1, -1)]
    keys = local_table(spark, rows, ["model_id", "eval_fold"])
    return keys if models else keys.where(F.lit(False))


def _training_entries(models: list[StoredModel], dev_folds=DEV_FOLDS) -> list[tuple[int, int, np.ndarray]]:
    """(model_id, fold, beta) for every development fold a model trained on."""
    return [(m.model_id, f, m.beta) for m in models for f in dev_folds if f != m.held_out]


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC and PR AUC of every valid model on its evaluation fold."""
    models = _models(spark, data_dir)
    scored = on_eval_folds(common.usable(spark, data_dir), models)
    areas = exact_auc(scored, ["model_id"])
    keys = _model_keys(spark, models)
    return keys.join(areas, "model_id", "left").select(
        "model_id",
        F.col("eval_fold").cast("int").alias("eval_fold"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        "auc",
        "pr_auc",
    )


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC and PR AUC per valid model from margins in narrow logarithmic bins:
    one aggregate bounded by the number of bins, for very large evaluation folds."""
    models = _models(spark, data_dir)
    scored = on_eval_folds(common.usable(spark, data_dir), models)
    areas = binned_areas(scored, ["model_id"])
    return _model_keys(spark, models).join(areas, "model_id", "left").select("model_id", "auc", "pr_auc")


def confusion_matrix(spark: SparkSession, data_dir: str, tau: float = TAU) -> DataFrame:
    """tp, fp, tn, fn of every valid model on its evaluation fold at threshold ``tau``."""
    models = _models(spark, data_dir)
    scored = on_eval_folds(common.usable(spark, data_dir), models)
    counts = confusion_counts(scored, ["model_id"], tau)
    return _model_keys(spark, models).join(counts, "model_id", "left").select(
        "model_id",
        F.col("eval_fold").cast("int").alias("eval_fold"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")],
    )


def threshold_metrics(spark: SparkSession, data_dir: str, tau: float = TAU) -> DataFrame:
    """Recall, precision and false-positive rate of every valid model at ``tau``."""
    cm = confusion_matrix(spark, data_dir, tau)
    return cm.select("model_id", *rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")))


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points of every valid model over the 100-threshold grid."""
    models = _models(spark, data_dir)
    scored = on_eval_folds(common.usable(spark, data_dir), models)
    return curve_points(scored, _model_keys(spark, models))


def threshold_for_recall(spark: SparkSession, data_dir: str, target: float = 0.8) -> DataFrame:
    """Per valid model, the grid threshold reaching ``target`` recall with the best precision
    (ties to the larger threshold); NULLs when no threshold qualifies."""
    models = _models(spark, data_dir)
    curve = roc_pr_curve(spark, data_dir)
    ok = curve.where(F.col("recall") >= F.lit(float(target)))
    best = ok.groupBy("model_id").agg(
        F.max(F.struct(F.col("precision"), F.col("tau"), F.col("recall"), (F.col("tp") + F.col("fp")).alias("flagged"))).alias("b")
    )
    return _model_keys(spark, models).join(best, "model_id", "left").select(
        "model_id",
        F.col("b.tau").alias("tau"),
        F.col("b.recall").alias("recall"),
        F.col("b.precision").alias("precision"),
        F.col("b.flagged").cast("long").alias("flagged"),
    )


def model_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every valid model on every fold present among usable rows."""
    models = _models(spark, data_dir)
    scored = score_every(common.usable(spark, data_dir), models, _folds(spark, data_dir), keep=("fold", "y"))
    areas = exact_auc(scored, ["model_id", "fold"])
    return areas.select("model_id", F.col("fold").cast("int").alias("fold"), "n_pos", "n_neg", "auc")


def classify_outcome(spark: SparkSession, data_dir: str, tau: float = TAU) -> DataFrame:
    """TP / FP / TN / FN tag of every usable transaction under every valid model."""
    models = _models(spark, data_dir)
    scored = score_every(common.usable(spark, data_dir), models, _folds(spark, data_dir), keep=("txn_id", "y"))
    pos = F.col("score") > F.lit(float(tau))
    outcome = (
        F.when(pos & (F.col("y") == 1), "TP").when(pos, "FP").when(F.col("y") == 1, "FN").otherwise("TN")
    )
    return scored.select("model_id", "txn_id", "score", outcome.alias("outcome"))


def row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overflow-free logistic loss of every usable transaction under every valid model."""
    models = _models(spark, data_dir)
    scored = score_every(common.usable(spark, data_dir), models, _folds(spark, data_dir), keep=("txn_id", "y"))
    return scored.select("model_id", "txn_id", "margin", F.expr(LOSS_SQL.format(z="margin")).alias("loss"))


def row_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient weight r and contribution r * x of every usable transaction per valid model."""
    models = _models(spark, data_dir)
    xs = feature_cols(N_FEATURES)
    scored = score_every(common.usable(spark, data_dir), models, _folds(spark, data_dir), keep=("txn_id", "y", *xs))
    r = scored.withColumn("r", F.expr(WEIGHT_SQL.format(z="margin")))
    return r.select("model_id", "txn_id", "r", F.array(*[F.col("r") * F.col(x) for x in xs]).alias("grad"))


def batch_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every scorable transaction with every valid stored refit model.

    Scores are written partitioned by model_id with dynamic partition overwrite, so a rerun
    after a stop rewrites each model's partition instead of appending duplicates.
    """
    out = job_dir(spark, out_dir, "batch-score")
    cands = common.models(spark, data_dir).where((F.col("origin") == "sweep") & F.col("held_out").isNull())
    models = load_models(cands)
    scored = score_every(common.scorable(spark, data_dir), models, _folds(spark, data_dir), keep=("txn_id",)).select(
        "model_id", "txn_id", "margin", "score", (F.col("score") > F.lit(TAU)).alias("flagged")
    )
    scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_id").parquet(
        f"{out}/scores"
    )
    return spark.read.parquet(f"{out}/scores").select("model_id", "txn_id", "margin", "score", "flagged")


def rank_scores(spark: SparkSession, data_dir: str, lam: float = REFIT_LAM) -> DataFrame:
    """All scorable transactions in ascending margin order (ties by txn_id) with 1-based pos.

    A range-partitioned sort spreads the rows over many tasks; each task numbers its own
    sorted rows, and the per-partition row counts (one small row per partition) give every
    partition its offset, so no step holds all rows in one task.
    """
    model = refit_model(common.models(spark, data_dir), lam)
    scored = score_one(common.scorable_copies(spark, data_dir), model, keep=("txn_id",)).dropDuplicates(["txn_id"])
    ordered = materialize(scored.orderBy("margin", "txn_id").withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ))
    try:
        starts = ordered.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = starts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
        ranked = ordered.join(F.broadcast(offsets), "_pid").select(
            (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("pos"),
            "txn_id",
            "margin",
            "score",
        )
        return materialize(ranked, cache=False).orderBy("pos")  # a stored table has no order of its own
    finally:
        release(ordered)


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of every valid model by named input, with the rank of |coef| per model."""
    from raresignal.sources.models import valid_models

    m = valid_models(common.models(spark, data_dir))
    exploded = m.select("model_id", "lam", "held_out", "origin", F.posexplode("beta").alias("p", "coef"))
    w = Window.partitionBy("model_id").orderBy(F.abs("coef").desc(), F.col("p"))
    return exploded.select(
        "model_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        "lam",
        F.col("held_out").cast("int").alias("held_out"),
        "origin",
        common.name_of_pos(F.col("p") + 1).alias("name"),
        "coef",
        F.row_number().over(w).cast("int").alias("abs_rank"),
    )


def _training_sums(spark: SparkSession, data_dir: str, models: list[StoredModel], gradient: bool) -> DataFrame:
    """Per model over its training rows: _n, _loss and (optionally) gradient sums _g1.._gd."""
    d = N_FEATURES
    rows = common.usable(spark, data_dir)
    coefs = coef_table(spark, _training_entries(models), d)
    j = rows.join(F.broadcast(coefs), "fold").select("model_id", "y", *feature_cols(d), margin_expr(d).alias("_z"))
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(F.expr(LOSS_SQL.format(z="_z"))).alias("_loss")]
    if gradient:
        j = j.withColumn("_r", F.expr(WEIGHT_SQL.format(z="_z")))
        aggs += [F.sum(F.col("_r") * F.col(x)).alias(f"_g{i}") for i, x in enumerate(feature_cols(d), 1)]
    return j.groupBy("model_id").agg(*aggs)


def _model_info(spark: SparkSession, models: list[StoredModel]) -> DataFrame:
    """model_id, lam, penalty = lam * ||beta||^2 and beta, as a small inline table."""
    d = N_FEATURES
    rows = [(m.model_id, m.lam, m.lam * float(m.beta @ m.beta), *[float(v) for v in m.beta]) for m in models]
    if not rows:
        rows = [(-1, 0.0, 0.0, *([0.0] * d))]
    t = local_table(spark, rows, ["model_id", "lam", "penalty", *[f"c{i}" for i in range(1, d + 1)]])
    return t if models else t.where(F.lit(False))


def total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised loss (a sum, not a mean) of every valid model over its own training rows."""
    models = _models(spark, data_dir)
    sums = _training_sums(spark, data_dir, models, gradient=False)
    info = _model_info(spark, models)
    j = info.join(sums, "model_id", "left")
    loss = F.coalesce(F.col("_loss"), F.lit(0.0))
    return j.select(
        "model_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_train"),
        loss.alias("loss"),
        F.col("penalty"),
        (loss + F.col("penalty")).alias("total"),
    )


def total_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of the penalised loss (29 values) and its norm for every valid model."""
    d = N_FEATURES
    models = _models(spark, data_dir)
    sums = _training_sums(spark, data_dir, models, gradient=True)
    info = _model_info(spark, models)
    j = info.join(sums, "model_id", "left")
    grad = F.array(
        *[F.coalesce(F.col(f"_g{i}"), F.lit(0.0)) + F.lit(2.0) * F.col("lam") * F.col(f"c{i}") for i in range(1, d + 1)]
    )
    g = j.select("model_id", grad.alias("grad"))
    return g.select("model_id", "grad", F.sqrt(F.aggregate("grad", F.lit(0.0), lambda a, v: a + v * v)).alias("grad_norm"))


def line_search(spark: SparkSession, data_dir: str, a: float = 0.2, b: float = 0.6, n_steps: int = 40) -> DataFrame:
    """Backtracking step for every valid model along its negative gradient.

    One pass computes every model's loss and gradient; a second pass evaluates all
    ``n_steps`` candidate steps of all models at once.
    """
    d = N_FEATURES
    models = _models(spark, data_dir)
    sums = {int(r["model_id"]): r for r in _training_sums(spark, data_dir, models, gradient=True).collect()}
    data = materialize(common.usable(spark, data_dir).select("fold", "y", *feature_cols(d)))
    try:
        items, f0, gg = [], {}, {}
        for m in models:
            r = sums.get(m.model_id)
            loss = 0.0 if r is None else float(r["_loss"])
            g = np.zeros(d) if r is None else np.array([r[f"_g{i}"] for i in range(1, d + 1)], dtype=float)
            g = g + 2.0 * m.lam * m.beta
            f0[m.model_id] = loss + m.lam * float(m.beta @ m.beta)
            gg[m.model_id] = float(g @ g)
            items.append((m.model_id, tuple(f for f in DEV_FOLDS if f != m.held_out), m.beta, g))
        steps = [b**j for j in range(n_steps)]
        losses = directional_losses(spark, data, items, steps, d) if items else {}
        out = []
        for (mid, _, beta, g) in items:
            m_lam = next(m.lam for m in models if m.model_id == mid)
            chosen = (None, None)
            for j, t in enumerate(steps):
                nb = beta - t * g
                val = losses.get((mid, j), 0.0) + m_lam * float(nb @ nb)
                if val <= f0[mid] - a * t * gg[mid]:
                    chosen = (t, val)
                    break
            out.append((mid, chosen[0], f0[mid], chosen[1]))
        return spark.createDataFrame(out, "model_id long, t double, loss_before double, loss_after double")
    finally:
        release(data)


def cv_auc_from_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per λ with fold models for all of folds 0-3: each fold model's AUC on its held-out
    fold, their plain mean and the rank of the mean (ties to the smaller λ)."""
    all_models = _models(spark, data_dir)
    chosen: dict[tuple[float, int], StoredModel] = {}
    for m in all_models:
        if m.origin == "sweep" and m.held_out in DEV_FOLDS:
            chosen.setdefault((m.lam, m.held_out), m)
    lams = sorted({lam for lam, _ in chosen if all((lam, f) in chosen for f in DEV_FOLDS)})
    fold_models = [chosen[(lam, f)] for lam in lams for f in DEV_FOLDS]
    areas = {}
    if fold_models:
        scored = on_eval_folds(common.usable(spark, data_dir), fold_models)
        areas = {int(r["model_id"]): r["auc"] for r in exact_auc(scored, ["model_id"]).collect()}
    rows = []
    for lam in lams:
        aucs = [areas.get(chosen[(lam, f)].model_id) for f in DEV_FOLDS]
        mean = None if any(v is None for v in aucs) else sum(aucs) / len(aucs)
        rows.append((float(lam), *aucs, mean))
    schema = "lam double, auc_f0 double, auc_f1 double, auc_f2 double, auc_f3 double, mean_auc double"
    df = spark.createDataFrame(rows, schema)
    w = Window.orderBy(F.col("mean_auc").desc_nulls_last(), F.col("lam"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def auc_by_day(spark: SparkSession, data_dir: str, lam: float = REFIT_LAM, test_fold: int = 4) -> DataFrame:
    """Test-fold ROC AUC of the refit model per day of event_ts."""
    model = refit_model(common.models(spark, data_dir), lam)
    scored = _test_fold_scores(spark, data_dir, model, test_fold, keep=("event_ts",))
    return exact_auc(scored.withColumn("day", F.to_date("event_ts")), ["day"]).select("day", "n_pos", "n_neg", "auc")


def _test_fold_scores(
    spark: SparkSession, data_dir: str, model: StoredModel, test_fold: int, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Labelled rows of one fold scored by ``model``, once per txn_id: y (+1 / -1), the
    ``keep`` columns, margin and score.

    Repeated deliveries are identical copies, so the fold filter runs in the scan and the
    repeats are dropped after scoring, shuffling only txn_id, y, ``keep`` and the scores.
    """
    rows = common.scorable_copies(spark, data_dir, keep=keep).where(
        (F.col("fold") == test_fold) & F.col("class").isNotNull()
    )
    scored = score_one(rows, model, keep=("txn_id", "class", *keep)).dropDuplicates(["txn_id"])
    y = F.when(F.col("class") == 1, 1).otherwise(-1).alias("y")
    return scored.select(y, *keep, "margin", "score")


def card_risk_summary(spark: SparkSession, data_dir: str, lam: float = REFIT_LAM) -> DataFrame:
    """Risk per card under the refit model.  A plain two-phase aggregate: partial sums per
    task mean even the hot card reaches the shuffle as one row per task."""
    model = refit_model(common.models(spark, data_dir), lam)
    copies = common.scorable_copies(spark, data_dir, keep=("card_id",))
    scored = score_one(copies, model, keep=("txn_id", "card_id", "class")).dropDuplicates(["txn_id"])
    return scored.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sum(F.when(F.col("score") > F.lit(TAU), 1).otherwise(0)).cast("long").alias("n_flagged"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.sum(F.when(F.col("class") == 1, 1).otherwise(0)).cast("long").alias("known_fraud"),
    )


def alert_top_k(spark: SparkSession, data_dir: str, k: int = 100, lam: float = REFIT_LAM) -> DataFrame:
    """The ``k`` highest-margin transactions of each day (ties to smaller txn_id).

    ``row_number() <= k`` lets Spark cut each day to its top ``k`` inside every task before
    the shuffle, so a day's window only sorts ``k`` rows per map task.
    """
    model = refit_model(common.models(spark, data_dir), lam)
    rows = common.scorable_copies(spark, data_dir, keep=("card_id", "amount", "event_ts"))
    scored = (
        score_one(rows, model, keep=("txn_id", "card_id", "amount", "event_ts"))
        .dropDuplicates(["txn_id"])
        .withColumn("day", F.to_date("event_ts"))
    )
    w = Window.partitionBy("day").orderBy(F.col("margin").desc(), F.col("txn_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "txn_id", "card_id", "amount", "score")


# Rank accuracy of the quantile sketch behind score deciles and daily score quantiles:
# cut points are within 1/QUANTILE_ACCURACY of the exact rank (exact on small tables).
QUANTILE_ACCURACY = 100_000


def calibration_by_decile(spark: SparkSession, data_dir: str, lam: float = REFIT_LAM, test_fold: int = 4) -> DataFrame:
    """Observed fraud rate per score decile of the refit model on the test fold.

    A calibrated model's mean score in each decile matches the fraud rate observed there.
    The nine decile cut points come from one distributed quantile-sketch aggregate (partial
    sketches merge per task, so no sort and no single task holds the fold); every row is
    then counted exactly in the bucket its score falls in, ``decile = 1 + #(cuts < score)``
    with the cuts as literals, through a plain two-phase aggregate.  Deciles with no rows (many tied scores) are absent.
    """
    model = refit_model(common.models(spark, data_dir), lam)
    scored = materialize(_test_fold_scores(spark, data_dir, model, test_fold))
    probs = F.array(*[F.lit(q / 10.0) for q in range(1, 10)])
    # Nine numbers: the one value of the sketch aggregate is safe to bring to the driver.
    cuts = scored.agg(F.percentile_approx("score", probs, QUANTILE_ACCURACY)).first()[0] or []
    decile = F.lit(1)
    for c in cuts:
        decile = decile + F.when(F.col("score") > F.lit(float(c)), 1).otherwise(0)
    bucketed = scored.select(decile.cast("int").alias("decile"), "score", "y")
    out = bucketed.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("long").alias("n_fraud"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("y") == 1, 1.0).otherwise(0.0)).alias("fraud_rate"),
    )
    return out


def score_drift_by_day(spark: SparkSession, data_dir: str, lam: float = REFIT_LAM, tau: float = TAU) -> DataFrame:
    """Daily score distribution of the refit model over every scorable transaction: row
    count, mean, sketch quantiles p50 / p90 / p99 and the share flagged (score > ``tau``).

    Shifts in these figures between days point at input drift before labels arrive.  Each
    day is one two-phase aggregate whose quantile sketches merge per task, so a day holding
    most of the rows still reaches the shuffle as one partial row per task.
    """
    model = refit_model(common.models(spark, data_dir), lam)
    rows = common.scorable_copies(spark, data_dir, keep=("event_ts",))
    scored = (
        score_one(rows, model, keep=("txn_id", "event_ts"))
        .dropDuplicates(["txn_id"])
        .withColumn("day", F.to_date("event_ts"))
    )
    q = F.percentile_approx("score", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), QUANTILE_ACCURACY)
    daily = scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("score").alias("mean_score"),
        q.alias("_q"),
        F.avg(F.when(F.col("score") > F.lit(float(tau)), 1.0).otherwise(0.0)).alias("flagged_share"),
    )
    return daily.select(
        "day",
        "n_scored",
        "mean_score",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "flagged_share",
    )


def export_model_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each valid model's coefficients as one comma-separated line that parses back exactly.

    Spark's double-to-string cast prints the shortest digits that round-trip, including
    ``-0.0``.  One text file per model is written (partitioned by model_id).
    """
    from raresignal.sources.models import valid_models

    out = job_dir(spark, out_dir, "model-text")
    m = valid_models(common.models(spark, data_dir))
    lines = m.select(
        "model_id",
        F.size("beta").cast("int").alias("n_values"),
        F.array_join(F.transform("beta", lambda v: v.cast("string")), ",").alias("line"),
    )
    lines.select("model_id", F.col("line").alias("value")).repartition("model_id").write.mode("overwrite").partitionBy(
        "model_id"
    ).text(f"{out}/text")
    return lines


def register_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate model rows, upsert accepted ones into the store keyed by model_id and write
    rejected ones with their reason to a quarantine table."""
    out = job_dir(spark, out_dir, "model-store")
    raw = common.models(spark, data_dir)
    checked = raw.withColumn("reason", model_reject_reason()).withColumn("accepted", F.col("reason").isNull())
    store_path = f"{out}/store"
    accepted = checked.where("accepted").drop("reason", "accepted")
    upsert_by_key(spark, accepted, store_path, "model_id")
    checked.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.select(
        "model_id",
        F.coalesce(F.size("beta"), F.lit(-1)).cast("int").alias("n_coef"),
        "accepted",
        "reason",
    )


def upsert_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str) -> None:
    """Merge ``batch`` into the Parquet table at ``path``: batch rows replace stored rows of
    the same key, other stored rows stay.  A failed write leaves the stored table as it was."""
    current = read_current(spark, path)
    if current is not None:
        batch = current.join(batch.select(key), key, "left_anti").unionByName(batch)
    replace_current(batch, path)


def evaluate_model_on_fold_file(spark: SparkSession, data_dir: str, test_fold: int = 4, tau: float = TAU) -> DataFrame:
    """Every valid model on the accepted lines of the raw test-fold file: AUC and counts."""
    models = _models(spark, data_dir)
    rows = common.fold_file_rows(spark, data_dir).where(F.col("fold") == test_fold)
    scored = score_every(rows, models, [test_fold], keep=("y",))
    areas = exact_auc(scored, ["model_id"])
    counts = confusion_counts(scored, ["model_id"], tau)
    keys = _model_keys(spark, models)
    j = keys.join(counts, "model_id", "left").join(areas, "model_id", "left")
    cnt = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")]
    return j.select(
        "model_id",
        (F.coalesce("tp", F.lit(0)) + F.coalesce("fp", F.lit(0)) + F.coalesce("tn", F.lit(0)) + F.coalesce("fn", F.lit(0)))
        .cast("long")
        .alias("n_test"),
        "auc",
        *cnt,
    )
