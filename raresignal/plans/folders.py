"""Jobs over folders of text files: fold files written and read back, whole runs, and models as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import DEV_FOLDS, TEST_FOLD
from raresignal.operators.descent import training_table
from raresignal.operators.running import running_sums
from raresignal.operators.scoring import load_models
from raresignal.plans import common
from raresignal.plans.evaluation import upsert_by_key
from raresignal.plans.fitting import Cell, evaluate_on_folds, fit_cells
from raresignal.plans.sweeps import LAMBDA_GRID, cross_validate, mean_by_lambda
from raresignal.plans.validation import best_lambda
from raresignal.session import job_dir, materialize, release
from raresignal.sources.fold_lines import accepted_rows, read_fold_files, rejected_lines
from raresignal.sources.models import read_model_files
from raresignal.sources.transactions import RAW_FEATURES


def tune_refit_test(
    spark: SparkSession,
    folder: str,
    lams: tuple[float, ...] = LAMBDA_GRID,
    dev_folds: tuple[int, ...] = DEV_FOLDS,
    test_fold: int = TEST_FOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """The complete run on the CSV files in ``fold0``, ``fold1``, ... below ``folder``.

    λ is chosen by cross-validation over ``dev_folds``; the model refitted there at that λ is tested
    on ``test_fold``. Returns lam, cv_auc, n_train, n_test and test_auc. ``out_dir`` receives the
    rejected lines (``quarantine``), the mean AUC of each λ (``mean_auc``) and the coefficients as
    one line of text (``coefficients``). A stopped run goes on from there.
    """
    out = job_dir(spark, out_dir, "tune-refit-test")
    lines = read_fold_files(spark, folder)
    common.write_table(rejected_lines(lines), f"{out}/quarantine")
    data = training_table(common.unpack_rows(accepted_rows(lines)))
    try:
        cells, _ = cross_validate(spark, data, lams, dev_folds, out)
        common.write_table(mean_by_lambda(cells), f"{out}/mean_auc")
        means = {r["lam"]: r["mean_auc"] for r in spark.read.parquet(f"{out}/mean_auc").collect()}
        lam = best_lambda(means)
        (refit,) = fit_cells(spark, data, [Cell(0, lam, dev_folds)])
        line = ",".join(map(repr, refit.beta.tolist()))
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/coefficients")
        test = evaluate_on_folds(spark, data, {0: refit.beta}, {0: [test_fold]}).first()
        row = (lam, means.get(lam), refit.n_train, test["n_pos"] + test["n_neg"], test["auc"])
        return spark.createDataFrame([row], "lam double, cv_auc double, n_train long, n_test long, test_auc double")
    finally:
        release(data)


def import_text_models(spark: SparkSession, folder: str, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the coefficient files below ``folder`` into the model store, and test each on the test fold.

    One row per file: model_id, n_values, accepted, beta and auc. Accepted models replace those with
    the same id in ``<out_dir>/store``; rejected files go to ``<out_dir>/quarantine`` with their text.
    Of several files for one id, the last by path is stored. A file without a number in its name has
    no id and is rejected.
    """
    out = job_dir(spark, out_dir, "import-models")
    usable = F.col("beta").isNotNull() & F.col("model_id").isNotNull()
    files = materialize(read_model_files(spark, folder).withColumn("accepted", usable), cache=False)
    newest = files.where("accepted").groupBy("model_id").agg(F.max_by("beta", "file_path").alias("beta"))
    unset = {"lam": "double", "held_out": "int"}
    models = newest.select(
        "model_id", *[F.lit(None).cast(kind).alias(name) for name, kind in unset.items()], "beta",
        F.lit("import").alias("origin"), F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )
    models = materialize(models, cache=False)
    upsert_by_key(spark, models, f"{out}/store", "model_id")
    common.write_table(files.where("NOT accepted").select("model_id", "file_path", "n_values", "text"), f"{out}/quarantine")

    beta = {m.model_id: m.beta for m in load_models(models)}
    rows = common.usable(spark, data_dir).where(F.col("fold") == TEST_FOLD)
    areas = evaluate_on_folds(spark, rows, beta, {k: [TEST_FOLD] for k in beta}).select("model_id", "auc")
    found = files.join(F.broadcast(areas), "model_id", "left")
    kept = F.col("accepted")
    return found.select("model_id", "n_values", "accepted", F.when(kept, F.col("beta")).alias("beta"), F.when(kept, F.col("auc")).alias("auc"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Deal the usable transactions into k random folds, those of each class as evenly as possible.

    Returns txn_id, new_fold and the CSV line, which is also written, shuffled and without header,
    to ``<out_dir>/fold0`` and so on, ready for ``tune_refit_test``. A class is put in order of a hash
    of ``seed`` and txn_id, and dealt in turn. Its places come from running sums over ranges of that
    order, so the large class is never in one task. Only seed, ids and classes decide the fold.
    """
    out = job_dir(spark, out_dir, "stratified-folds")
    rows = common.usable(spark, data_dir, keep=tuple(RAW_FEATURES) + ("amount",))
    label = F.when(F.col("y") == 1, "1").otherwise("0")
    line = F.concat_ws(",", *[F.col(c).cast("double").cast("string") for c in (*RAW_FEATURES, "amount")], label)
    order = F.struct(F.xxhash64(F.lit(seed), "txn_id").alias("hash"), "txn_id")
    places = running_sums(rows.select("txn_id", "y", line.alias("line"), order.alias("at"), F.lit(1).alias("n")), ["y"], "at", ["n"])
    dealt = materialize(places.select("txn_id", ((F.col("n_upto") - 1) % k).cast("int").alias("new_fold"), "line"), cache=False)
    for fold in range(k):
        lines = dealt.where(F.col("new_fold") == fold).select("line", F.xxhash64("txn_id", F.lit(seed)).alias("at"))
        lines.repartition("at").sortWithinPartitions("at").select("line").write.mode("overwrite").text(f"{out}/fold{fold}")
    return dealt
