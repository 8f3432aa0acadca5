"""Scoring tables with stored models.

Rows carry inputs as double columns ``x1 .. xd``.  Model tables are small (one row per
fitted model), so their coefficients are brought to the driver once, after a bound on
their number is checked, and enter the plan as exact values:

* each model on its own folds: a broadcast hash join on ``fold`` against an inline table of
  (model_id, fold, b1..bd), so each row meets only the models evaluated on its fold and
  the row side is never shuffled.
* every model on every row: the same join with the model table repeated for every fold.
* one model: the coefficients folded into the margin expression as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import MAX_BROADCAST_MODELS, N_FEATURES, TEST_FOLD
from raresignal.functions.logistic import coef_frame, double_literal, margin_expr, sigmoid
from raresignal.sources.models import valid_models

@dataclass(frozen=True)
class StoredModel:
    model_id: int
    lam: float  # NaN where it is not known
    held_out: int | None
    origin: str
    beta: np.ndarray

    @property
    def eval_fold(self) -> int:
        """The fold a model is evaluated on: its held-out fold, else the test fold."""
        return TEST_FOLD if self.held_out is None else int(self.held_out)


def load_models(models: DataFrame, d: int = N_FEATURES, limit: int = MAX_BROADCAST_MODELS) -> list[StoredModel]:
    """Valid models (``d`` non-NULL coefficients), ordered by model_id.

    At most ``limit`` models are accepted; a larger model table is refused rather than
    shipped to every task.
    """
    rows = (
        valid_models(models, d)
        .select("model_id", "lam", "held_out", "origin", "beta")
        .orderBy("model_id")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(f"more than {limit} valid models; score them in smaller sets")
    return [
        StoredModel(
            int(r["model_id"]),
            np.nan if r["lam"] is None else float(r["lam"]),
            None if r["held_out"] is None else int(r["held_out"]),
            r["origin"],
            np.array(r["beta"], dtype=float),
        )
        for r in rows
    ]


def refit_model(models: DataFrame, lam: float, d: int = N_FEATURES) -> StoredModel:
    """The stored refit model at ``lam``: smallest model_id among valid models with origin
    'sweep' and held_out NULL.  Raises if there is none."""
    cands = valid_models(models, d).where(
        (F.col("origin") == "sweep") & F.col("held_out").isNull() & (F.col("lam") == F.lit(float(lam)))
    )
    found = load_models(cands.orderBy("model_id").limit(1), d)
    if not found:
        raise ValueError(f"no valid stored refit model at lam {lam}")
    return found[0]


def _margin_literal_sql(beta: np.ndarray, x_prefix: str = "x") -> str:
    return " + ".join(f"{x_prefix}{i + 1} * {double_literal(v)}" for i, v in enumerate(beta))


def score_every(
    rows: DataFrame, models: list[StoredModel], folds: list[int], keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (model, input row): model_id, the ``keep`` columns, margin, score.

    ``folds`` lists every fold value the rows can hold.  The model table is repeated once
    per fold and broadcast-hash-joined on ``fold``, so every row meets every model through
    an equi-join on a small, size-checked table, and the margin is one compact expression
    over columns whatever the number of models.
    """
    entries = [(m.model_id, int(f), m.beta) for m in models for f in folds]
    scored = score_on_folds(rows, entries, keep=tuple(c for c in keep if c != "fold"))
    return scored.select("model_id", *keep, "margin", "score")


def fold_values(txns: DataFrame) -> list[int]:
    """Distinct fold values of a table; only the fold column is read."""
    return sorted(int(r["fold"]) for r in txns.select("fold").distinct().collect() if r["fold"] is not None)


def score_one(rows: DataFrame, model: StoredModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows scored by one model: the ``keep`` columns, margin, score."""
    return rows.select(*keep, F.expr(_margin_literal_sql(model.beta)).alias("margin")).withColumn(
        "score", sigmoid(F.col("margin"))
    )


def coef_table(spark: SparkSession, entries: list[tuple[int, int, np.ndarray]], d: int = N_FEATURES) -> DataFrame:
    """Inline table of (model_id, fold, b1..bd) for ``entries`` of (model_id, fold, beta)."""
    return coef_frame(spark, entries, d, key="model_id")


def score_on_folds(
    rows: DataFrame,
    entries: list[tuple[int, int, np.ndarray]],
    d: int = N_FEATURES,
    keep: tuple[str, ...] = ("y",),
) -> DataFrame:
    """Each model scored on the rows of its folds.

    ``entries``: (model_id, fold, beta); a model may list several folds.  Returns model_id,
    fold, the ``keep`` columns, margin, score.
    """
    if not entries:
        empty = rows.select(F.lit(None).cast("long").alias("model_id"), "fold", *keep, F.lit(None).cast("double").alias("margin"))
        return empty.where(F.lit(False)).withColumn("score", sigmoid(F.col("margin")))
    coefs = coef_table(rows.sparkSession, entries, d)
    joined = rows.join(F.broadcast(coefs), "fold")
    return joined.select("model_id", "fold", *keep, margin_expr(d).alias("margin")).withColumn(
        "score", sigmoid(F.col("margin"))
    )


def on_eval_folds(rows: DataFrame, models: list[StoredModel], keep: tuple[str, ...] = ("y",)) -> DataFrame:
    """Each stored model scored on its own evaluation fold."""
    return score_on_folds(rows, [(m.model_id, m.eval_fold, m.beta) for m in models], keep=keep)
