"""Penalty tuning: cross-validation sweeps, configured runs, the run log and resumption.

A sweep is a table of cells (λ, held-out fold).  All cells train together: one Spark
aggregation per iteration serves every unfinished cell (see ``operators.descent``), so a
51 × 4 grid costs at most ``max_iter`` passes over the data, not 204 × ``max_iter``.
The state of all fits is saved every few passes, and finished cells go to the run's cell table.
A rerun with the same output folder never refits a finished cell, and goes on with the others
from their last saved pass.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from raresignal.config import DEFAULT_EPS, DEFAULT_GAIN, DEFAULT_MAX_ITER, DEFAULT_POWER, DEV_FOLDS, N_FEATURES, TEST_FOLD
from raresignal.functions.logistic import feature_cols
from raresignal.operators.descent import trace_frame, training_table
from raresignal.operators.folds import training_folds
from raresignal.plans import common
from raresignal.plans.fitting import Cell, evaluate_on_folds, fit_cells
from raresignal.session import job_dir, release

LAMBDA_GRID = tuple(float(v) for v in range(0, 51))


# ---------------------------------------------------------------------------------------
# Grids, the run log and cell states (small tables: one row per run, cell or log entry)


def grid_lams(start: Column, end: Column, step: Column) -> Column:
    """Array of λ = start + i * step, i = 0, 1, ... while λ <= end; empty when end < start
    or step <= 0."""
    n = F.floor((end - start) / step).cast("long") + 2
    idx = F.sequence(F.lit(0).cast("long"), F.greatest(n, F.lit(0).cast("long")))
    lams = F.transform(idx, lambda i: start + i.cast("double") * step)
    return F.when((step > 0) & (end >= start), F.filter(lams, lambda v: v <= end)).otherwise(
        F.array().cast("array<double>")
    )


def resolved_settings(runs: DataFrame) -> DataFrame:
    """sweep_runs with NULL gain, power, eps and max_iter replaced by their defaults."""
    return runs.withColumn("gain", F.coalesce("gain", F.lit(DEFAULT_GAIN))).withColumn(
        "power", F.coalesce("power", F.lit(DEFAULT_POWER))
    ).withColumn("eps", F.coalesce("eps", F.lit(DEFAULT_EPS))).withColumn(
        "max_iter", F.coalesce("max_iter", F.lit(DEFAULT_MAX_ITER)).cast("int")
    )


def run_cells(runs: DataFrame) -> DataFrame:
    """Every (run_id, lam, fold) cell of every run's grid."""
    g = runs.select("run_id", "k_folds", F.explode(grid_lams(F.col("lam_start"), F.col("lam_end"), F.col("lam_step"))).alias("lam"))
    return g.select("run_id", "lam", F.explode(F.sequence(F.lit(0), F.col("k_folds") - 1)).alias("fold")).where(
        F.col("k_folds") >= 1
    )


def fold_order_mean(fold: str, value: str) -> Column:
    """Mean of ``value`` summed in fold order, so the result does not depend on how rows
    reach the aggregate (a plain ``avg`` adds partial sums in task order)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(fold), F.col(value))))
    total = F.aggregate(ordered, F.lit(0.0), lambda acc, s: acc + s[value])
    return total / F.size(ordered)


def status_order() -> Column:
    """Tie-break among log entries with the same time: done, then failed, then running."""
    return F.when(F.col("status") == "done", 0).when(F.col("status") == "failed", 1).otherwise(2)


def latest_states(log: DataFrame) -> DataFrame:
    """One row per logged cell: status and auc of its latest entry (a tie on logged_at
    prefers done, then failed, then running), attempts and last_at."""
    key = ["run_id", "lam", "fold"]
    w = Window.partitionBy(*key).orderBy(F.col("logged_at").desc(), status_order())
    ranked = log.withColumn("_r", F.row_number().over(w)).withColumn("attempts", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return ranked.where(F.col("_r") == 1).select(
        "run_id", "lam", F.col("fold").cast("int"), "status", "auc", F.col("attempts").cast("long"), F.col("logged_at").alias("last_at")
    )


def latest_cell_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every logged cell of the tuning log."""
    return latest_states(common.sweep_log(spark, data_dir))


def validate_sweep_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid size, cell count, the first problem preventing a start, and resolved settings."""
    runs = resolved_settings(common.sweep_runs(spark, data_dir))
    n_lams = F.size(grid_lams(F.col("lam_start"), F.col("lam_end"), F.col("lam_step")))
    r = runs.withColumn("n_lams", n_lams.cast("int"))
    problem = (
        F.when((F.col("n_lams") == 0) | (F.col("lam_step") <= 0), "empty_grid")
        .when(F.col("k_folds") < 2, "too_few_folds")
        .when((F.col("test_fold") < F.col("k_folds")) | (F.col("test_fold") > 4), "bad_test_fold")
    )
    return r.select(
        "run_id",
        "n_lams",
        (F.col("n_lams") * F.col("k_folds")).cast("int").alias("n_cells"),
        problem.alias("problem"),
        "gain",
        "power",
        "eps",
        "max_iter",
    )


def _grid_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell of every run with the state of its latest log entry (NULL if none)."""
    cells = run_cells(common.sweep_runs(spark, data_dir))
    states = latest_states(common.sweep_log(spark, data_dir))
    return cells.join(states, ["run_id", "lam", "fold"], "left")


def sweep_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells done, failed, running and missing per run, and the λ values with all cells done."""
    runs = common.sweep_runs(spark, data_dir).select("run_id")
    g = _grid_states(spark, data_dir)
    st = F.col("status")

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("int")

    per_lam = g.groupBy("run_id", "lam").agg(F.min(F.coalesce(st == "done", F.lit(False)).cast("int")).alias("_all"))
    lam_done = per_lam.groupBy("run_id").agg(F.sum("_all").cast("int").alias("lams_complete"))
    per_run = g.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_cells"),
        cnt(st == "done").alias("n_done"),
        cnt(st == "failed").alias("n_failed"),
        cnt(st == "running").alias("n_running"),
        cnt(st.isNull()).alias("n_missing"),
    )
    out = runs.join(per_run, "run_id", "left").join(lam_done, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("n_cells", "n_done", "n_failed", "n_running", "n_missing", "lams_complete")],
    )


def _complete_means(g: DataFrame) -> DataFrame:
    """(run_id, lam, mean_auc) for λ whose cells are all done; NULL mean if any auc is NULL."""
    per_lam = g.groupBy("run_id", "lam").agg(
        F.min(F.coalesce(F.col("status") == "done", F.lit(False)).cast("int")).alias("_all"),
        fold_order_mean("fold", "auc").alias("_avg"),
        F.max(F.col("auc").isNull().cast("int")).alias("_any_null"),
    )
    return per_lam.where(F.col("_all") == 1).select(
        "run_id", "lam", F.when(F.col("_any_null") == 0, F.col("_avg")).alias("mean_auc")
    )


def best_lambda_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold AUC per complete λ of each run, and the best λ (ties to the smaller λ after
    rounding means to 12 decimals; NULL means are never best)."""
    means = _complete_means(_grid_states(spark, data_dir))
    w = Window.partitionBy("run_id").orderBy(F.round("mean_auc", 12).desc_nulls_last(), F.col("lam"))
    return means.withColumn("_r", F.row_number().over(w)).select(
        "run_id", "lam", "mean_auc", ((F.col("_r") == 1) & F.col("mean_auc").isNotNull()).alias("is_best")
    )


# ---------------------------------------------------------------------------------------
# Cross-validation over a materialised training table


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


def _finished_cells(spark: SparkSession, out: str) -> dict[tuple[float, int], float | None]:
    try:
        done = spark.read.parquet(f"{out}/cells").collect()
    except AnalysisException:
        return {}
    return {(float(r["lam"]), int(r["fold"])): r["auc"] for r in done}


def _claim(spark: SparkSession, data: DataFrame, out: str, settings: dict) -> None:
    """Note in ``out`` what its cells are fitted with, or fail if the note there says otherwise."""
    rows = data.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("fold", "y", *feature_cols(N_FEATURES)))).first()
    note = json.dumps(settings | {"rows": rows[0], "content": rows[1]})
    try:
        stored = spark.read.text(f"{out}/settings").first()
    except AnalysisException:
        stored = None
    if stored is None:
        spark.createDataFrame([(note,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/settings")
    elif stored["value"] != note:
        raise ValueError(f"{out} holds a run with other settings or rows: {stored['value']}, now {note}")


def cross_validate(
    spark: SparkSession,
    data: DataFrame,
    lams: tuple[float, ...],
    dev_folds: tuple[int, ...],
    out: str,
    *,
    gain: float | None = None,
    power: float = DEFAULT_POWER,
    eps: float = DEFAULT_EPS,
    max_iter: int = DEFAULT_MAX_ITER,
    run_id: int | None = None,
) -> tuple[DataFrame, list]:
    """Validation AUC of every (λ, held-out fold) cell, fitting only cells not yet in
    ``out/cells``.  Finished cells are appended to ``out/cells`` with their traces in
    ``out/trace``; returns the full cell table (lam, fold, auc, source) and the new fits.

    A run only goes on with cells of its own rows, folds and step settings; a folder that holds
    others is refused.  The grid of λ may change."""
    _claim(spark, data, out, {"folds": list(dev_folds), "gain": gain, "power": power, "eps": eps, "max_iter": max_iter})
    finished = _finished_cells(spark, out)
    cells = []
    for lam in lams:
        for f in dev_folds:
            if (float(lam), int(f)) not in finished:
                cells.append(Cell(len(cells), float(lam), training_folds(f, dev_folds), f, f))
    results = []
    if cells:
        results = fit_cells(
            spark, data, cells, gain=gain, power=power, eps=eps, max_iter=max_iter, progress=f"{out}/progress"
        )
        areas = {
            int(r["model_id"]): r
            for r in evaluate_on_folds(
                spark, data, {r.key: r.beta for r in results}, {c.key: [c.eval_fold] for c in cells}
            ).collect()
        }
        new_rows = [
            (run_id, c.lam, c.held_out, areas[c.key]["auc"], r.iterations, _now())
            for c, r in zip(cells, results)
        ]
        schema = "run_id long, lam double, fold int, auc double, iterations int, logged_at timestamp_ntz"
        spark.createDataFrame(new_rows, schema).coalesce(1).write.mode("append").parquet(f"{out}/cells")
        trace = trace_frame(spark, results)
        keyed = spark.createDataFrame([(c.key, c.lam, c.held_out) for c in cells], "key long, lam double, held_out int")
        trace.join(keyed, "key").drop("key").write.mode("append").parquet(f"{out}/trace")
    rows = [(lam, f, auc, "log" if (lam, f) in finished else "fit") for (lam, f), auc in finished.items()]
    rows += [(c.lam, c.held_out, areas[c.key]["auc"], "fit") for c in cells] if cells else []
    table = spark.createDataFrame(rows, "lam double, fold int, auc double, source string")
    return table, results


def mean_by_lambda(cells: DataFrame) -> DataFrame:
    """Plain mean of the fold AUCs per λ; NULL if any fold AUC is NULL."""
    return cells.groupBy("lam").agg(
        fold_order_mean("fold", "auc").alias("_avg"), F.max(F.col("auc").isNull().cast("int")).alias("_null")
    ).select("lam", F.when(F.col("_null") == 0, F.col("_avg")).alias("mean_auc"))


def _with_rank(means: DataFrame) -> DataFrame:
    w = Window.orderBy(F.round("mean_auc", 12).desc_nulls_last(), F.col("lam"))
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def tune_lambda(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = LAMBDA_GRID,
    dev_folds: tuple[int, ...] = DEV_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Mean validation ROC AUC per λ over the development folds of the transaction table,
    with rank 1 for the best mean (ties to the smaller λ)."""
    out = job_dir(spark, out_dir, "tune")
    data = training_table(common.usable(spark, data_dir).where(F.col("fold").isin(*dev_folds)))
    try:
        cells, _ = cross_validate(spark, data, lams, dev_folds, out)
        means = mean_by_lambda(cells)
        means.write.mode("overwrite").parquet(f"{out}/mean_auc")
        return _with_rank(spark.read.parquet(f"{out}/mean_auc"))
    finally:
        release(data)


def tune_lambda_from_folds(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = LAMBDA_GRID,
    dev_folds: tuple[int, ...] = DEV_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """The tuning run over the raw fold files: strict parse (rejects quarantined), then
    cross-validation of every λ; a rerun into the same folder resumes."""
    from raresignal.plans.ingest import ingest_fold_files

    out = job_dir(spark, out_dir, "tune-files")
    accepted = ingest_fold_files(spark, data_dir, out_dir=f"{out}/ingest")
    rows = common.unpack_rows(accepted).where(F.col("fold").isin(*dev_folds))
    data = training_table(rows)
    try:
        cells, _ = cross_validate(spark, data, lams, dev_folds, out)
        means = mean_by_lambda(cells)
        means.write.mode("overwrite").parquet(f"{out}/mean_auc")
        return spark.read.parquet(f"{out}/mean_auc").select("lam", "mean_auc")
    finally:
        release(data)


def cross_validate_one_lambda(
    spark: SparkSession, data_dir: str, lam: float = 1.0, dev_folds: tuple[int, ...] = DEV_FOLDS
) -> DataFrame:
    """K-fold cross-validation at one λ: training and validation sizes, iterations and AUC
    per held-out fold."""
    data = training_table(common.usable(spark, data_dir).where(F.col("fold").isin(*dev_folds)))
    try:
        cells = [Cell(i, float(lam), training_folds(f, dev_folds), f, f) for i, f in enumerate(dev_folds)]
        results = fit_cells(spark, data, cells)
        areas = {
            int(r["model_id"]): r
            for r in evaluate_on_folds(spark, data, {r.key: r.beta for r in results}, {c.key: [c.eval_fold] for c in cells}).collect()
        }
        rows = [
            (c.held_out, int(r.n_train), int(areas[c.key]["n_pos"] + areas[c.key]["n_neg"]), int(r.iterations), areas[c.key]["auc"])
            for c, r in zip(cells, results)
        ]
        return spark.createDataFrame(rows, "held_out int, n_train bigint, n_val bigint, iterations int, val_auc double")
    finally:
        release(data)


def pr_auc_by_lambda(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = LAMBDA_GRID,
    dev_folds: tuple[int, ...] = DEV_FOLDS,
) -> DataFrame:
    """Mean validation PR AUC per λ beside the mean ROC AUC, over the development folds.

    With a rare positive class the ROC AUC is dominated by the many easy negatives, while
    the area under the precision-recall curve moves with the ranking of the few positives;
    rank 1 marks the best mean PR AUC (ties to the smaller λ).  Every (λ, fold) cell trains
    in the same shared passes as ``tune_lambda`` and is scored by one exact-area job.
    """
    data = training_table(common.usable(spark, data_dir).where(F.col("fold").isin(*dev_folds)))
    try:
        cells = []
        for lam in lams:
            for f in dev_folds:
                cells.append(Cell(len(cells), float(lam), training_folds(f, dev_folds), f, f))
        results = fit_cells(spark, data, cells)
        areas = evaluate_on_folds(
            spark, data, {r.key: r.beta for r in results}, {c.key: [c.eval_fold] for c in cells}
        )
        keyed = spark.createDataFrame(
            [(c.key, c.lam, c.held_out) for c in cells], "model_id long, lam double, fold int"
        )
        per_cell = keyed.join(areas, "model_id")
        means = per_cell.groupBy("lam").agg(
            fold_order_mean("fold", "auc").alias("_roc"),
            fold_order_mean("fold", "pr_auc").alias("_pr"),
            F.max((F.col("auc").isNull() | F.col("pr_auc").isNull()).cast("int")).alias("_null"),
        ).select(
            "lam",
            F.when(F.col("_null") == 0, F.col("_roc")).alias("mean_auc"),
            F.when(F.col("_null") == 0, F.col("_pr")).alias("mean_pr_auc"),
        )
        w = Window.orderBy(F.round("mean_pr_auc", 12).desc_nulls_last(), F.col("lam"))
        return means.withColumn("rank", F.row_number().over(w).cast("int"))
    finally:
        release(data)


def fit_sweep_models(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = tuple(float(v) for v in range(0, 51, 5)),
    dev_folds: tuple[int, ...] = DEV_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """One model per (λ, held-out fold) plus a refit per λ, all fitted in shared passes and
    appended to the model table with origin 'sweep'."""
    out = job_dir(spark, out_dir, "sweep-models")
    data = training_table(common.usable(spark, data_dir).where(F.col("fold").isin(*dev_folds)))
    try:
        cells = []
        for lam in lams:
            for h in [*dev_folds, None]:
                cells.append(Cell(len(cells), float(lam), training_folds(h, dev_folds), held_out=h))
        results = fit_cells(spark, data, cells)
        fitted = [(c.lam, c.held_out, r.beta) for c, r in zip(cells, results)]
        common.write_table(common.model_rows_frame(spark, fitted, "sweep"), f"{out}/models", mode="append")
        rows = [(c.lam, c.held_out, [float(v) for v in r.beta], int(r.iterations)) for c, r in zip(cells, results)]
        return spark.createDataFrame(rows, "lam double, held_out int, beta array<double>, iterations int")
    finally:
        release(data)


def refit_and_test_from_folds(
    spark: SparkSession,
    data_dir: str,
    lam: float = 1.0,
    dev_folds: tuple[int, ...] = DEV_FOLDS,
    test_fold: int = TEST_FOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Refit on all accepted development-fold lines, store the model, AUC on the test file."""
    from raresignal.plans.ingest import ingest_fold_files

    if test_fold in dev_folds:
        raise ValueError(f"test fold {test_fold} is also a development fold")
    out = job_dir(spark, out_dir, "refit-files")
    accepted = ingest_fold_files(spark, data_dir, out_dir=f"{out}/ingest")
    data = training_table(common.unpack_rows(accepted).where(F.col("fold").isin(*dev_folds, test_fold)))
    try:
        (res,) = fit_cells(spark, data, [Cell(0, float(lam), tuple(dev_folds))])
        common.write_table(common.model_rows_frame(spark, [(lam, None, res.beta)], "sweep"), f"{out}/models", mode="append")
        trace_frame(spark, [res]).write.mode("append").parquet(f"{out}/trace")
        area = evaluate_on_folds(spark, data, {0: res.beta}, {0: [test_fold]}).first()
        n_test = int(area["n_pos"] + area["n_neg"])
        return spark.createDataFrame(
            [(float(lam), int(res.n_train), n_test, area["auc"])], "lam double, n_train bigint, n_test bigint, auc double"
        )
    finally:
        release(data)


# ---------------------------------------------------------------------------------------
# Configured runs from sweep_runs and the run log


def _run_config(spark: SparkSession, data_dir: str, run_id: int) -> dict:
    rows = resolved_settings(common.sweep_runs(spark, data_dir).where(F.col("run_id") == run_id)).withColumn(
        "lams", grid_lams(F.col("lam_start"), F.col("lam_end"), F.col("lam_step"))
    ).collect()
    if not rows:
        raise ValueError(f"no tuning run {run_id}")
    return rows[0].asDict()


def _check_config(cfg: dict) -> None:
    if not cfg["lams"] or cfg["lam_step"] <= 0:
        raise ValueError(f"run {cfg['run_id']}: empty λ grid")
    if cfg["k_folds"] < 2:
        raise ValueError(f"run {cfg['run_id']}: needs at least two development folds")
    if cfg["test_fold"] < cfg["k_folds"]:
        raise ValueError(f"run {cfg['run_id']}: test fold {cfg['test_fold']} is a development fold")


def _settings(cfg: dict) -> dict:
    return dict(gain=float(cfg["gain"]), power=float(cfg["power"]), eps=float(cfg["eps"]), max_iter=int(cfg["max_iter"]))


def _append_log(spark: SparkSession, out: str) -> None:
    """Append a 'done' log entry for every fitted cell under ``out`` that has none yet."""
    fitted = spark.read.parquet(f"{out}/cells").where("iterations IS NOT NULL")
    fresh = fitted.select("run_id", "lam", "fold", F.lit("done").alias("status"), "auc", F.col("logged_at").cast("timestamp").alias("logged_at"))
    try:
        fresh = fresh.join(spark.read.parquet(f"{out}/sweep_log").select("lam", "fold"), ["lam", "fold"], "left_anti")
    except AnalysisException:
        pass  # the first entries
    fresh.select("run_id", "lam", "fold", "status", "auc", "logged_at").write.mode("append").parquet(f"{out}/sweep_log")


def _write_complete_means(out: str, cells: DataFrame, k_folds: int) -> None:
    """Mean AUC per λ, written only for λ whose k_folds cells are all done."""
    full = cells.groupBy("lam").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == k_folds).select("lam")
    mean_by_lambda(cells.join(full, "lam")).write.mode("overwrite").parquet(f"{out}/mean_auc")


def run_sweep_config(spark: SparkSession, data_dir: str, run_id: int = 51002, out_dir: str | None = None) -> DataFrame:
    """Run one configured tuning run: its own grid, folds and step settings; AUC per cell."""
    cfg = _run_config(spark, data_dir, run_id)
    _check_config(cfg)
    out = job_dir(spark, out_dir, f"run-{run_id}")
    dev = tuple(range(cfg["k_folds"]))
    data = training_table(common.usable(spark, data_dir).where(F.col("fold").isin(*dev)))
    try:
        cells, _ = cross_validate(spark, data, tuple(cfg["lams"]), dev, out, run_id=run_id, **_settings(cfg))
        _append_log(spark, out)
        _write_complete_means(out, cells, len(dev))
        return cells.select(F.lit(run_id).cast("long").alias("run_id"), "lam", "fold", "auc")
    finally:
        release(data)


def resume_lambda_sweep(spark: SparkSession, data_dir: str, run_id: int = 51003, out_dir: str | None = None) -> DataFrame:
    """Finish a stopped run: cells whose latest log entry is done keep their logged AUC; all
    others are fitted now (in shared passes) and logged."""
    cfg = _run_config(spark, data_dir, run_id)
    out = job_dir(spark, out_dir, f"resume-{run_id}")
    dev = tuple(range(cfg["k_folds"]))
    lams = tuple(float(v) for v in cfg["lams"])
    states = latest_states(common.sweep_log(spark, data_dir).where(F.col("run_id") == run_id)).collect()
    done = {(float(r["lam"]), int(r["fold"])): r["auc"] for r in states if r["status"] == "done"}
    done = {k: v for k, v in done.items() if k[0] in lams and k[1] in dev}
    # Logged cells seed the cell table, so cross_validate fits only the rest. A rerun finds them
    # there, together with the cells that the last run fitted.
    stored = _finished_cells(spark, out)
    seed = [(run_id, lam, f, auc, None, _now()) for (lam, f), auc in done.items() if (lam, f) not in stored]
    done |= stored
    schema = "run_id long, lam double, fold int, auc double, iterations int, logged_at timestamp_ntz"
    if seed:
        spark.createDataFrame(seed, schema).coalesce(1).write.mode("append").parquet(f"{out}/cells")
    need = any((lam, f) not in done for lam in lams for f in dev)
    if need:
        data = training_table(common.usable(spark, data_dir).where(F.col("fold").isin(*dev)))
        try:
            cells, _ = cross_validate(spark, data, lams, dev, out, run_id=run_id, **_settings(cfg))
        finally:
            release(data)
    else:
        cells = spark.createDataFrame(
            [(lam, f, auc, "log") for (lam, f), auc in done.items()], "lam double, fold int, auc double, source string"
        )
    _append_log(spark, out)
    _write_complete_means(out, cells, len(dev))
    return cells.select(F.lit(run_id).cast("long").alias("run_id"), "lam", F.col("fold").cast("int"), "source", "auc")


def refit_best_logged_lambda(spark: SparkSession, data_dir: str, run_id: int = 51001, out_dir: str | None = None) -> DataFrame:
    """Take a stopped run's best complete λ from its log, refit on its development folds
    with its settings, store the model and report the test-fold AUC."""
    cfg = _run_config(spark, data_dir, run_id)
    out = job_dir(spark, out_dir, f"refit-best-{run_id}")
    best = best_lambda_from_log(spark, data_dir).where((F.col("run_id") == run_id) & F.col("is_best")).collect()
    if not best:
        raise ValueError(f"run {run_id}: no complete λ with a mean AUC in the log")
    lam, cv_auc = float(best[0]["lam"]), best[0]["mean_auc"]
    dev = tuple(range(cfg["k_folds"]))
    test_fold = int(cfg["test_fold"])
    data = training_table(common.usable(spark, data_dir).where(F.col("fold").isin(*dev, test_fold)))
    try:
        (res,) = fit_cells(spark, data, [Cell(0, lam, dev)], **_settings(cfg))
        common.write_table(common.model_rows_frame(spark, [(lam, None, res.beta)], "sweep"), f"{out}/models", mode="append")
        area = evaluate_on_folds(spark, data, {0: res.beta}, {0: [test_fold]}).first()
        return spark.createDataFrame(
            [(run_id, lam, cv_auc, area["auc"])], "run_id long, lam double, cv_auc double, test_auc double"
        )
    finally:
        release(data)
