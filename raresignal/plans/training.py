"""Training jobs: single fits, traces, line search, warm starts, refit-and-test, exact optima.

Every job materialises its usable rows once (checkpoint in the shared folder plus cache),
then runs one Spark aggregation per iteration for all models it fits.  Fitted models,
traces and scores are written under the job's output folder.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raresignal.config import DEV_FOLDS, N_FEATURES, TEST_FOLD
from raresignal.functions.logistic import feature_cols, margin_with, sigmoid
from raresignal.operators.auc import exact_auc
from raresignal.operators.descent import fold_stats, split_size, trace_frame, training_table
from raresignal.operators.folds import training_folds
from raresignal.operators.newton import newton_fit
from raresignal.plans import common
from raresignal.plans.fitting import Cell, evaluate_on_folds, fit_cells
from raresignal.session import job_dir, release
from raresignal.sources.models import refit_model


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_table(common.usable(spark, data_dir), keep=("txn_id",))


def _store_models(spark, out: str, fitted, origin="sweep", mode="append") -> DataFrame:
    frame = common.model_rows_frame(spark, fitted, origin)
    common.write_table(frame, f"{out}/models", mode=mode)
    return frame


def _write_trace(spark, out: str, results, model_ids: dict[int, int] | None = None) -> None:
    tr = trace_frame(spark, results)
    if model_ids:
        m = F.create_map(*[x for k, v in model_ids.items() for x in (F.lit(k), F.lit(v))])
        tr = tr.withColumn("model_id", m[F.col("key")])
    common.write_table(tr, f"{out}/trace", mode="append")


def _coef_rows(spark: SparkSession, beta: np.ndarray, start: np.ndarray | None = None) -> DataFrame:
    vals = {"coef": list(beta)} if start is None else {"start_coef": list(start), "coef": list(beta)}
    return common.pos_frame(spark, vals, len(beta))


def train_ridge_logistic(
    spark: SparkSession,
    data_dir: str,
    lam: float = 1.0,
    train_on: tuple[int, ...] = DEV_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit one ridge logistic model from zero by decaying-step gradient descent and store it.

    Returns pos (1..29) and coef of the final coefficients.
    """
    out = job_dir(spark, out_dir, "train")
    data = _prepared(spark, data_dir)
    try:
        (res,) = fit_cells(spark, data, [Cell(0, lam, train_on)])
        stored = _store_models(spark, out, [(lam, None, res.beta)])
        _write_trace(spark, out, [res], {0: stored.first()["model_id"]})
        return _coef_rows(spark, res.beta)
    finally:
        release(data)


def training_trace(
    spark: SparkSession,
    data_dir: str,
    lam: float = 1.0,
    train_on: tuple[int, ...] = DEV_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Per-iteration loss, gradient norm, step and elapsed seconds of one fit, keyed by model."""
    out = job_dir(spark, out_dir, "trace")
    data = _prepared(spark, data_dir)
    try:
        (res,) = fit_cells(spark, data, [Cell(0, lam, train_on)])
        _write_trace(spark, out, [res], {0: common.new_model_id()})
        return trace_frame(spark, [res]).select("iter", "loss", "grad_norm", "step", "elapsed_s")
    finally:
        release(data)


def train_with_line_search(
    spark: SparkSession,
    data_dir: str,
    lam: float = 1.0,
    train_on: tuple[int, ...] = DEV_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit with a backtracking line search (a = 0.2, b = 0.6) choosing every step.

    All 40 candidate steps of an iteration are scored in one pass over the table.
    """
    out = job_dir(spark, out_dir, "train-ls")
    data = _prepared(spark, data_dir)
    try:
        (res,) = fit_cells(spark, data, [Cell(0, lam, train_on)], line_search=True)
        _store_models(spark, out, [(lam, None, res.beta)])
        return _coef_rows(spark, res.beta)
    finally:
        release(data)


def warm_start_refit(
    spark: SparkSession,
    data_dir: str,
    lam: float = 5.0,
    max_iter: int = 50,
    train_on: tuple[int, ...] = DEV_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Continue training the stored refit model at ``lam`` from its own coefficients.

    Returns pos, start_coef, coef; the continued model is stored as a new row.
    """
    out = job_dir(spark, out_dir, "warm-start")
    start_row = refit_model(common.models(spark, data_dir), lam).collect()
    if not start_row:
        raise ValueError(f"no valid stored refit model at lam {lam}")
    start = np.array(start_row[0]["beta"], dtype=float)
    model_lam = float(start_row[0]["lam"])
    data = _prepared(spark, data_dir)
    try:
        (res,) = fit_cells(
            spark, data, [Cell(0, model_lam, train_on)], max_iter=max_iter, beta0={0: start}
        )
        _store_models(spark, out, [(model_lam, None, res.beta)])
        return _coef_rows(spark, res.beta, start)
    finally:
        release(data)


def refit_and_test(
    spark: SparkSession,
    data_dir: str,
    lam: float = 1.0,
    train_on: tuple[int, ...] = DEV_FOLDS,
    test_fold: int = TEST_FOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Refit on the development folds at ``lam``, store the model, test on the test fold.

    Returns one row: lam, n_train, n_test, auc, pr_auc.
    """
    if test_fold in train_on:
        raise ValueError(f"test fold {test_fold} is also a training fold")
    out = job_dir(spark, out_dir, "refit-test")
    data = _prepared(spark, data_dir)
    try:
        (res,) = fit_cells(spark, data, [Cell(0, lam, train_on)])
        stored = _store_models(spark, out, [(lam, None, res.beta)])
        _write_trace(spark, out, [res], {0: stored.first()["model_id"]})
        d = len(res.beta)
        test = data.where(F.col("fold") == test_fold).select(
            "txn_id", "y", margin_with(res.beta, d).alias("margin")
        ).withColumn("score", sigmoid(F.col("margin")))
        common.write_table(test, f"{out}/test_scores")
        scores = spark.read.parquet(f"{out}/test_scores")
        areas = exact_auc(scores, [], margin="margin", label="y").collect()
        n_test = scores.count()
        a = areas[0] if areas else None
        schema = "lam double, n_train bigint, n_test bigint, auc double, pr_auc double"
        row = (float(lam), int(res.n_train), int(n_test), a["auc"] if a else None, a["pr_auc"] if a else None)
        return spark.createDataFrame([row], schema)
    finally:
        release(data)


def test_auc_by_lambda(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = tuple(float(v) for v in range(0, 51, 5)),
    train_on: tuple[int, ...] = DEV_FOLDS,
    test_fold: int = TEST_FOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Refit at every λ of a grid (all fits in shared passes) and report test AUC and ‖β‖."""
    out = job_dir(spark, out_dir, "test-by-lambda")
    data = _prepared(spark, data_dir)
    try:
        cells = [Cell(i, lam, train_on, test_fold) for i, lam in enumerate(lams)]
        results = fit_cells(spark, data, cells)
        _store_models(spark, out, [(r.lam, None, r.beta) for r in results])
        areas = evaluate_on_folds(spark, data, {r.key: r.beta for r in results}, {c.key: [test_fold] for c in cells})
        info = spark.createDataFrame(
            [(r.key, float(r.lam), float(np.sqrt(r.beta @ r.beta))) for r in results],
            "model_id long, lam double, beta_norm double",
        )
        return info.join(areas, "model_id").select("lam", F.col("auc").alias("test_auc"), "beta_norm")
    finally:
        release(data)


def fit_convergence_report(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = (0.0, 10.0, 20.0),
    dev_folds: tuple[int, ...] = DEV_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Iterations, final gradient norm, convergence and final loss of every (λ, held-out) fit."""
    data = _prepared(spark, data_dir)
    try:
        cells = []
        for lam in lams:
            for f in dev_folds:
                cells.append(Cell(len(cells), lam, training_folds(f, dev_folds), held_out=f))
        results = fit_cells(spark, data, cells, final_loss=True)
        held = {c.key: c.held_out for c in cells}
        rows = [
            (float(r.lam), held[r.key], int(r.iterations), r.final_grad_norm, bool(r.converged), r.final_loss)
            for r in results
        ]
        schema = "lam double, held_out int, iterations int, final_grad_norm double, converged boolean, final_loss double"
        return spark.createDataFrame(rows, schema)
    finally:
        release(data)


def safe_step_size(
    spark: SparkSession,
    data_dir: str,
    lam: float = 50.0,
    default_gain: float = 0.001,
    dev_folds: tuple[int, ...] = DEV_FOLDS,
) -> DataFrame:
    """Largest guaranteed-descent step ``2 / (sum ||x||^2 / 4 + 2 lam)`` per training split.

    One pass counts rows and sums ||x||^2 per fold; each split adds up its folds.
    """
    usable = common.usable(spark, data_dir)
    x = feature_cols(N_FEATURES)
    per_fold = usable.where(F.col("fold").isin(*dev_folds)).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(sum((F.col(c) * F.col(c) for c in x), F.lit(0.0))).alias("ss"),
    )
    stats = {int(r["fold"]): (int(r["n"]), float(r["ss"])) for r in per_fold.collect()}
    rows = []
    for h in [*dev_folds, None]:
        n, ss = split_size(stats, training_folds(h, dev_folds))
        bound = 2.0 / (ss / 4.0 + 2.0 * lam)
        rows.append((h, n, ss, bound, default_gain < bound))
    return spark.createDataFrame(
        rows, "held_out int, n_train bigint, sum_sq double, bound double, default_gain_ok boolean"
    )


def regularisation_path(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = (0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0),
    train_on: tuple[int, ...] = DEV_FOLDS,
) -> DataFrame:
    """Exact minimisers at every λ of a grid (batched Newton), one row per (lam, pos)."""
    data = _prepared(spark, data_dir)
    try:
        fits = newton_fit(spark, data, [(i, lam, train_on) for i, lam in enumerate(lams)])
        rows = []
        for i, lam in enumerate(lams):
            beta = fits[i][0]
            norm = float(np.sqrt(beta @ beta))
            rows += [(float(lam), p + 1, float(beta[p]), norm) for p in range(len(beta))]
        return spark.createDataFrame(rows, "lam double, pos int, coef double, norm double")
    finally:
        release(data)


def fit_ridge_minimiser(
    spark: SparkSession, data_dir: str, lam: float = 1.0, train_on: tuple[int, ...] = DEV_FOLDS
) -> DataFrame:
    """The exact minimiser at one λ, as pos and coef."""
    data = _prepared(spark, data_dir)
    try:
        beta = newton_fit(spark, data, [(0, lam, train_on)])[0][0]
        return _coef_rows(spark, beta)
    finally:
        release(data)


def daily_retrain_as_labels_arrive(
    spark: SparkSession,
    data_dir: str,
    lam: float = 1.0,
    dev_folds: tuple[int, ...] = DEV_FOLDS,
    test_fold: int = TEST_FOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """For every ingest day D, refit on the development rows received by the end of D and test
    on the test-fold rows received by then.

    All days train together: each row is tagged with (arrival day, fold) as its training
    group, and the model of day D trains on the groups of days up to D.  One pass per
    iteration serves every day's model.  A day by which no training row has come has n_train 0
    and no AUC.
    """
    out = job_dir(spark, out_dir, "daily-retrain")
    usable = common.usable(spark, data_dir, keep=("ingest_ts",))
    day = F.to_date("ingest_ts")
    days = sorted(r["d"] for r in common.txns(spark, data_dir).select(day.alias("d")).where("d IS NOT NULL").distinct().collect())
    if not days:
        return spark.createDataFrame([], "day date, n_train bigint, test_auc double")
    index = {dd: i for i, dd in enumerate(days)}
    width = max(max(dev_folds), test_fold) + 1
    idx = F.create_map(*[x for dd, i in index.items() for x in (F.lit(dd), F.lit(i))])
    grouped = usable.withColumn("fold", idx[day] * F.lit(width) + F.col("fold"))
    data = training_table(grouped)
    try:
        cells, evals = [], {}
        for i, _ in enumerate(days):
            groups = tuple(j * width + f for j in range(i + 1) for f in dev_folds)
            cells.append(Cell(i, lam, groups))
            evals[i] = [j * width + test_fold for j in range(i + 1)]
        stats = fold_stats(data)
        cells = [c for c in cells if split_size(stats, c.train_folds)[0] > 0]
        every = spark.createDataFrame([(d,) for d in days], "day date")
        if not cells:
            return every.select("day", F.lit(0).cast("long").alias("n_train"), F.lit(None).cast("double").alias("test_auc"))
        results = fit_cells(spark, data, cells, stats=stats)
        _store_models(spark, out, [(r.lam, None, r.beta) for r in results])
        areas = evaluate_on_folds(spark, data, {r.key: r.beta for r in results}, {r.key: evals[r.key] for r in results})
        keyed = spark.createDataFrame(
            [(int(r.key), days[r.key], int(r.n_train)) for r in results], "model_id long, day date, n_train bigint"
        )
        found = keyed.join(areas, "model_id").select("day", "n_train", F.col("auc").alias("test_auc"))
        return every.join(found, "day", "left").select("day", F.coalesce("n_train", F.lit(0)).alias("n_train"), "test_auc")
    finally:
        release(data)


def iteration_timing(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = (0.0, 1.0, 2.0, 5.0),
    dev_folds: tuple[int, ...] = DEV_FOLDS,
    partitions: tuple[int, ...] = (8, 32),
    max_iter: int = 10,
) -> DataFrame:
    """Seconds per training iteration and per sweep for several partition counts.

    For each partition count the usable rows are spread over that many partitions and a
    small cross-validation sweep (every λ × held-out fold) runs for ``max_iter`` iterations.
    Returns one row per (partitions, iter) with the cumulative and per-iteration seconds,
    and the sweep's total seconds.  Timings vary between runs; the shape is what matters.
    """
    usable = common.usable(spark, data_dir)
    rows = []
    for n_part in partitions:
        data = training_table(usable, n_partitions=n_part)
        try:
            cells = []
            for lam in lams:
                for f in dev_folds:
                    cells.append(Cell(len(cells), lam, training_folds(f, dev_folds)))
            t0 = time.perf_counter()
            results = fit_cells(spark, data, cells, max_iter=max_iter, eps=0.0)
            total = time.perf_counter() - t0
            trace = results[0].trace
            prev = 0.0
            for it, _, _, _, elapsed in trace:
                rows.append((n_part, len(cells), it, float(elapsed), float(elapsed - prev), float(total)))
                prev = elapsed
        finally:
            release(data)
    schema = T.StructType(
        [
            T.StructField("partitions", T.IntegerType()),
            T.StructField("n_models", T.IntegerType()),
            T.StructField("iter", T.IntegerType()),
            T.StructField("elapsed_s", T.DoubleType()),
            T.StructField("iter_s", T.DoubleType()),
            T.StructField("sweep_s", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
