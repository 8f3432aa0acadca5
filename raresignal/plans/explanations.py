"""Reports for investigators: how likely fraud is, why a transaction was flagged, and which ones are unlike normal traffic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import DEV_FOLDS, N_FEATURES, TEST_FOLD
from raresignal.functions.logistic import feature_cols, margin_with, sigmoid
from raresignal.operators.rising import height, rising_curve
from raresignal.operators.running import running_sums
from raresignal.operators.scaled import SMALLEST_SPREAD
from raresignal.operators.scoring import load_models, refit_model, score_on_folds
from raresignal.plans import common
from raresignal.session import Scratch, materialize
from raresignal.sources.transactions import RAW_FEATURES

INPUTS = (*RAW_FEATURES, "amount")


def explain_scores(spark: SparkSession, data_dir: str, lam: float = 1.0, top: int = 3) -> DataFrame:
    """For every transaction, the ``top`` inputs that raise its score most above the average.

    An input contributes its coefficient times its distance from the mean of all transactions.
    Returns txn_id, score, excess (all contributions together), inputs and contributions, largest
    first, equal ones in the order of the model's inputs.
    """
    finite = F.forall("beta", lambda b: F.abs(b) < float("inf"))
    beta = refit_model(common.models(spark, data_dir).where(finite), lam).beta
    xs = feature_cols(N_FEATURES)
    with Scratch(spark) as scratch:
        rows = scratch.store(common.scorable(spark, data_dir).select("txn_id", *xs))
        means = rows.agg(*[F.avg(x).alias(x) for x in xs]).first()
        parts = [F.lit(float(b)) * (F.col(x) - F.lit(means[x])) for b, x in zip(beta, xs)]
        # Sorted by the first field, then by the place of the input.
        ranked = F.array_sort(
            F.array(*[
                F.struct((0.0 - F.round(part, 12)).alias("key"), F.lit(i).alias("place"), F.lit(name).alias("input"), part.alias("part"))
                for i, (name, part) in enumerate(zip(INPUTS, parts))
            ])
        )
        found = rows.select("txn_id", sigmoid(margin_with(beta, N_FEATURES)).alias("score"), ranked.alias("ranked"))
        excess = F.aggregate("ranked", F.lit(0.0), lambda total, r: total + r["part"])
        first = F.slice("ranked", 1, top)
        return materialize(
            found.select(
                "txn_id", "score", excess.alias("excess"), first["input"].alias("inputs"), first["part"].alias("contributions")
            ),
            cache=False,
        )


def calibrate_scores(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Fraud probabilities for the test fold: txn_id, score, probability.

    The scores of models without intercept lie far above the true fraud rate. Each development row
    is scored by the model that was not trained on its fold; the never-falling curve closest to the
    labels of these rows turns the refit model's margins into probabilities. They are NULL without
    such rows. Unlabelled transactions get one too.
    """
    models = common.models(spark, data_dir).where((F.col("origin") == "sweep") & (F.col("lam") == lam))
    chosen = {}
    for m in load_models(models):
        if np.isfinite(m.beta).all() and m.held_out != TEST_FOLD:
            chosen.setdefault(m.eval_fold, m)
    with Scratch(spark) as scratch:
        entries = [(m.model_id, fold, m.beta) for fold, m in chosen.items()]
        scored = score_on_folds(common.scorable_copies(spark, data_dir), entries, keep=("txn_id", "class"))
        scored = scratch.store(scored.select("txn_id", "fold", "class", "margin", "score").dropDuplicates(["txn_id"]))
        known = scored.where(F.col("fold").isin(*DEV_FOLDS) & F.col("class").isNotNull())
        curve = rising_curve(known.withColumn("fraud", F.col("class") == 1), "margin", "fraud")
        tests = scored.where(F.col("fold") == TEST_FOLD)
        if not len(curve[0]):
            return materialize(tests.select("txn_id", "score", F.lit(None).cast("double").alias("probability")), cache=False)

        def probabilities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[["txn_id", "score"]].assign(probability=height(curve, batch["margin"].to_numpy(float)))

        found = tests.select("txn_id", "score", "margin").mapInPandas(probabilities, "txn_id long, score double, probability double")
        return materialize(found, cache=False)


def _whitening(base: DataFrame, xs: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Mean of the rows of ``base``, and a matrix that gives centred rows unit covariance.

    None if there is no such matrix: with too few rows, a constant input, or one that follows from others.
    """
    d = len(xs)
    stats = base.agg(F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(f"m{x}") for x in xs], *[F.stddev_samp(x).alias(f"s{x}") for x in xs]).first()
    if stats["n"] <= d:
        return None
    mean, std = (np.array([stats[f"{c}{x}"] for x in xs]) for c in "ms")
    if not (std > SMALLEST_SPREAD * np.abs(mean)).all():
        return None

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((d, d))
        for batch in batches:
            z = (batch.to_numpy(float) - mean) / std
            total += z.T @ z
        yield pd.DataFrame(total, columns=xs).assign(place=range(d))

    partial = base.select(*xs).mapInPandas(products, ", ".join(f"{x} double" for x in xs) + ", place int")
    rows = partial.groupBy("place").agg(*[F.sum(x).alias(x) for x in xs]).orderBy("place").collect()
    correlation = np.array([[r[x] for x in xs] for r in rows]) / (stats["n"] - 1)
    if np.linalg.matrix_rank(correlation, hermitian=True) < d:
        return None
    return mean, np.linalg.inv(np.linalg.cholesky(correlation)) / std


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each transaction lies from normal traffic: txn_id, distance, normal_share.

    ``distance`` is the squared Mahalanobis distance from the normal transactions of the development
    folds, ``normal_share`` the share of these that lie at least as far away: the false alarms to
    expect if everything from this distance up were flagged. It also finds kinds of fraud that no
    model has seen. Both are NULL if the normal transactions have no invertible covariance.
    """
    xs = feature_cols(N_FEATURES)
    with Scratch(spark) as scratch:
        normal = F.coalesce(F.col("fold").isin(*DEV_FOLDS) & (F.col("class") == 0), F.lit(False))
        rows = scratch.store(common.scorable(spark, data_dir).select("txn_id", normal.alias("normal"), *xs))
        found = _whitening(rows.where("normal"), xs)
        if found is None:
            none = F.lit(None).cast("double")
            return materialize(rows.select("txn_id", none.alias("distance"), none.alias("normal_share")), cache=False)
        mean, whiten = found

        def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                centred = batch[xs].to_numpy(float) - mean
                # Added up input by input, so that equal rows get equal distances wherever they stand.
                white = np.zeros_like(centred)
                for i in range(len(xs)):
                    white += centred[:, i, None] * whiten[:, i]
                distance = np.zeros(len(batch))
                for i in range(len(xs)):
                    distance += white[:, i] ** 2
                yield pd.DataFrame({"txn_id": batch["txn_id"], "normal": batch["normal"], "down": -distance})

        far = scratch.store(rows.mapInPandas(distances, "txn_id long, normal boolean, down double"))
        counts = far.groupBy("down").agg(F.count_if("normal").alias("n"))
        sums = running_sums(counts, [], "down", ["n"], scratch.store)
        share = F.col("n_upto") / F.lit(far.where("normal").count())
        return materialize(far.join(sums, "down").select("txn_id", (-F.col("down")).alias("distance"), share.alias("normal_share")), cache=False)
