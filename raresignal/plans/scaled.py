"""Models with an intercept and standardised inputs: the tuning run, and inputs from a card's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import DEV_FOLDS, N_FEATURES, TEST_FOLD
from raresignal.functions.logistic import feature_cols
from raresignal.operators.running import running_sums
from raresignal.operators.scaled import ScaledTable
from raresignal.plans import common
from raresignal.plans.fitting import evaluate_on_folds
from raresignal.plans.validation import best_lambda, mean_or_none
from raresignal.session import Scratch, job_dir
from raresignal.sources.transactions import once_per_txn

SCALED_LAMBDAS = tuple(float(lam) for lam in range(1, 51))


def _fold_aucs(table: ScaledTable, fits: dict, folds: dict[int, int]) -> dict[int, float | None]:
    """AUC of each fit on its fold of ``folds``."""
    if not fits:
        return {}
    spark = table.data.sparkSession
    areas = evaluate_on_folds(spark, table.data, {k: f.weights for k, f in fits.items()}, {k: [folds[k]] for k in fits}, table.d)
    return {r["model_id"]: r["auc"] for r in areas.collect()}


def tune_scaled_model(
    spark: SparkSession, data_dir: str, lams: tuple[float, ...] = SCALED_LAMBDAS, out_dir: str | None = None
) -> DataFrame:
    """Choose λ by cross-validation, refit on the development folds and test: lam, cv_auc, intercept, beta, test_auc.

    Rare fraud moves the intercept instead of the coefficients, and inputs in other units give the
    same model. Fits and folds that lack a class give NULL. ``<out_dir>/mean_auc`` receives the mean
    AUC of every λ, ``<out_dir>/model`` the refit model with the means and standard deviations that
    it expects.
    """
    out = job_dir(spark, out_dir, "scaled-model")
    with Scratch(spark) as scratch, ScaledTable(scratch.store(common.usable(spark, data_dir)), N_FEATURES, DEV_FOLDS) as table:
        cells = dict(enumerate((lam, f) for lam in lams for f in DEV_FOLDS))
        fits = table.fit({k: (lam, tuple(o for o in DEV_FOLDS if o != f)) for k, (lam, f) in cells.items()})
        auc = _fold_aucs(table, fits, {k: f for k, (_, f) in cells.items()})
        means = {lam: mean_or_none([auc.get(k) for k, (of, _) in cells.items() if of == lam]) for lam in lams}
        common.write_table(spark.createDataFrame(list(means.items()), "lam double, mean_auc double"), f"{out}/mean_auc")

        lam = best_lambda(means, digits=4)
        refit = table.fit({0: (lam, DEV_FOLDS)})
        test_auc = _fold_aucs(table, refit, {0: TEST_FOLD}).get(0)
        model = [(lam, f.intercept, f.beta.tolist(), f.mean.tolist(), f.std.tolist()) for f in refit.values()]
        schema = "lam double, intercept double, beta array<double>, mean array<double>, std array<double>"
        common.write_table(spark.createDataFrame(model, schema), f"{out}/model")
        intercept, beta = model[0][1:3] if model else (None, None)
        found = [(lam, means.get(lam), intercept, beta, test_auc)]
        return spark.createDataFrame(found, "lam double, cv_auc double, intercept double, beta array<double>, test_auc double")


def card_history(txns: DataFrame, store) -> DataFrame:
    """What was known of a card when each transaction took place: txn_id, recent, usual_amount.

    Only other transactions of the card that had arrived before count. ``recent`` is the number
    that arrived within the hour before, ``usual_amount`` the mean of their finite amounts, NULL if
    there are none. Running sums over arrivals and transactions in order of time serve all rows at
    once and split cards of any size over many tasks.
    """
    t = store(once_per_txn(txns.select("txn_id", "card_id", "event_ts", "ingest_ts", F.col("amount").cast("double").alias("amount"))))
    known = F.col("amount").isNotNull() & ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    hour_before = F.col("event_ts") - F.expr("INTERVAL 1 HOUR")

    def moments(time, kind: int):
        """Kind 0 asks for the sums up to a time, kind 1 for those up to an hour before, kind 2 adds to them."""
        adds = F.lit(kind == 2)
        return t.select(
            "card_id",
            F.struct(time.alias("at"), F.lit(kind).alias("kind"), "txn_id").alias("place"),
            adds.cast("long").alias("n"),
            (adds & known).cast("long").alias("n_known"),
            F.when(adds & known, F.col("amount")).otherwise(0.0).alias("amount"),
        )

    line = moments(F.col("event_ts"), 0).union(moments(hour_before, 1)).union(moments(F.col("ingest_ts"), 2))
    sums = running_sums(line, ["card_id"], "place", ["n", "n_known", "amount"], store).where("place.kind < 2")
    now = F.col("place.kind") == 0
    asked = sums.groupBy(F.col("place.txn_id").alias("txn_id")).agg(
        F.sum(F.when(now, F.col("n_upto")).otherwise(-F.col("n_upto"))).alias("recent"),
        F.max(F.when(now, F.col("n_known_upto"))).alias("n_known"),
        F.max_by("amount_upto", now).alias("total"),
    )
    # A transaction that arrived before it took place is no part of its own history.
    own = F.col("ingest_ts") < F.col("event_ts")
    own_known = own & known
    n_known = F.col("n_known") - own_known.cast("long")
    total = F.col("total") - F.when(own_known, F.col("amount")).otherwise(0.0)
    return t.join(asked, "txn_id").select(
        "txn_id",
        (F.col("recent") - (own & (F.col("ingest_ts") >= hour_before)).cast("long")).alias("recent"),
        F.when(n_known > 0, total / n_known).alias("usual_amount"),
    )


def train_with_card_history(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Does a card's own history help to find fraud? inputs, intercept, beta, test_auc for two sets of inputs.

    'plain' has the inputs of a transaction; 'history' adds how many of the card's transactions
    arrived in the hour before, and how far the amount lies above the card's usual one (0 if there
    is no usual one). Both are NULL where the training rows lack a class.
    """
    d, found = N_FEATURES, []
    with Scratch(spark) as scratch:
        history = card_history(common.txns(spark, data_dir), scratch.store)
        above_usual = F.coalesce(F.col("amount") - F.col("usual_amount"), F.lit(0.0))
        rows = scratch.store(
            common.usable(spark, data_dir, keep=("amount",)).join(history, "txn_id").select(
                "fold", "y", *feature_cols(d), F.col("recent").cast("double").alias(f"x{d + 1}"), above_usual.alias(f"x{d + 2}")
            )
        )
        for name, n_inputs in (("plain", d), ("history", d + 2)):
            with ScaledTable(rows, n_inputs, DEV_FOLDS) as table:
                fits = table.fit({0: (lam, DEV_FOLDS)})
                auc = _fold_aucs(table, fits, {0: TEST_FOLD}).get(0)
                found.append((name, *((fits[0].intercept, fits[0].beta.tolist()) if fits else (None, None)), auc))
    return spark.createDataFrame(found, "inputs string, intercept double, beta array<double>, test_auc double")
