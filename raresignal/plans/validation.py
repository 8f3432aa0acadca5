"""Honest tests of the modelling procedure: nested cross-validation and a walk through time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import ALL_FOLDS
from raresignal.operators.descent import fold_stats, split_size, training_table
from raresignal.plans import common
from raresignal.plans.fitting import Cell, evaluate_on_folds, fit_cells
from raresignal.plans.sweeps import LAMBDA_GRID
from raresignal.session import job_dir, release

BLOCK_HOURS = 6


def best_lambda(means: dict[float, float | None], default: float = 1.0, digits: int = 12) -> float:
    """The λ with the highest mean AUC (to ``digits`` decimals), the smaller of several; ``default`` if all are None."""
    known = [(-round(auc, digits), lam) for lam, auc in means.items() if auc is not None]
    return min(known)[1] if known else default


def mean_or_none(values: list[float | None]) -> float | None:
    return None if not values or None in values else sum(values) / len(values)


def nested_cross_validation(
    spark: SparkSession,
    data_dir: str,
    lams: tuple[float, ...] = LAMBDA_GRID,
    folds: tuple[int, ...] = ALL_FOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Test AUC of every fold with λ tuned on the others only: test_fold, lam, cv_auc, test_auc.

    A fit that leaves out two folds serves both: each is once the test fold and once the validation
    fold of the other. So a λ takes one fit per pair of folds, not one per ordered pair. All fits
    share the same passes. The AUC of each fit on both folds is stored in ``<out_dir>/fold_auc``.
    """
    out = job_dir(spark, out_dir, "nested-cv")
    data = training_table(common.usable(spark, data_dir).where(F.col("fold").isin(*folds)))
    try:
        stats = fold_stats(data)

        def fit(left_out: list[tuple[float, tuple[int, ...]]]) -> dict[tuple[float, int, int], float | None]:
            """AUC on each fold left out, by λ, that fold, and the other one (itself if there is none)."""
            trains = [tuple(f for f in folds if f not in out_) for _, out_ in left_out]
            cells = [Cell(i, lam, t) for i, ((lam, _), t) in enumerate(zip(left_out, trains)) if split_size(stats, t)[0]]
            beta = {r.key: r.beta for r in fit_cells(spark, data, cells, stats=stats)} if cells else {}
            tests = [(i, lam, f, out_) for i, (lam, out_) in enumerate(left_out) for f in out_]
            scored = {k: [t[2]] for k, t in enumerate(tests) if t[0] in beta}
            areas = evaluate_on_folds(spark, data, {k: beta[tests[k][0]] for k in scored}, scored).collect() if scored else []
            auc = {r["model_id"]: r["auc"] for r in areas}
            return {(lam, f, next((o for o in out_ if o != f), f)): auc.get(k) for k, (_, lam, f, out_) in enumerate(tests)}

        inner = fit([(lam, pair) for lam in lams for pair in combinations(folds, 2)])
        rows = [(lam, f, other, auc) for (lam, f, other), auc in inner.items()]
        common.write_table(spark.createDataFrame(rows, "lam double, fold int, also_left_out int, auc double"), f"{out}/fold_auc")

        means = {t: {lam: mean_or_none([inner[lam, f, t] for f in folds if f != t]) for lam in lams} for t in folds}
        chosen = {t: best_lambda(means[t]) for t in folds}
        outer = fit([(chosen[t], (t,)) for t in folds])
        found = [(t, chosen[t], means[t].get(chosen[t]), outer[chosen[t], t, t]) for t in folds]
        return spark.createDataFrame(found, "test_fold int, lam double, cv_auc double, test_auc double")
    finally:
        release(data)


def _block(ts: Column) -> Column:
    """Number of the six-hour block of a timestamp, counted from midnight of 1 January 1970."""
    per_day = 24 // BLOCK_HOURS
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * per_day + F.floor(F.hour(ts) / BLOCK_HOURS)).cast("int")


def walk_forward_backtest(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """For each six-hour block, the AUC of a model that was trained on what had arrived before it.

    Returns block_start, n_train, n_test, n_pos and test_auc, one row per block with usable rows.
    A row may train the blocks that start after both its event and its arrival. The first such
    block takes the place of its fold, so that the models of all blocks are fitted in shared passes,
    each on all rows up to its own block.
    """
    rows = common.usable(spark, data_dir, keep=("event_ts", "ingest_ts"))
    first = common.txns(spark, data_dir).agg(F.min(_block(F.col("event_ts")))).first()[0] or 0
    known = _block(F.greatest("event_ts", "ingest_ts")) + 1 - first
    data = training_table(rows.withColumn("block", _block(F.col("event_ts")) - first).withColumn("fold", known), keep=("block",))
    try:
        stats = fold_stats(data)
        blocks = data.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("y") == 1).cast("long")).alias("pos")).orderBy("block").collect()
        trains = {b["block"]: tuple(f for f in sorted(stats) if f <= b["block"]) for b in blocks}
        cells = [Cell(b, lam, folds) for b, folds in trains.items() if folds]
        beta = {r.key: r.beta for r in fit_cells(spark, data, cells, stats=stats)} if cells else {}
        tests = data.withColumn("fold", F.col("block"))
        auc = {r["model_id"]: r["auc"] for r in evaluate_on_folds(spark, tests, beta, {b: [b] for b in beta}).collect()} if beta else {}
        found = [(b["block"] + first, split_size(stats, trains[b["block"]])[0], b["n"], b["pos"], auc.get(b["block"])) for b in blocks]
        table = spark.createDataFrame(found, "block int, n_train long, n_test long, n_pos long, test_auc double")
        per_day = 24 // BLOCK_HOURS
        start = F.expr(f"CAST(date_add(DATE'1970-01-01', CAST(block DIV {per_day} AS INT)) AS TIMESTAMP_NTZ) + make_dt_interval(0, block % {per_day} * {BLOCK_HOURS})")
        return table.select(start.cast("timestamp").alias("block_start"), "n_train", "n_test", "n_pos", "test_auc")
    finally:
        release(data)
