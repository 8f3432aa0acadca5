"""Exact ROC and PR AUC of many models at once, where positives are rare.

Both areas only ask how many negatives lie above, at and below each positive.  So the positives,
a small share of the rows, are sent to every task.  A task scores its rows with all models that
are evaluated on them and counts, for each model, its negatives between the margins of the positives.
The shuffle carries these counts, not one row per model and scored row.

Margins are summed input by input, as :mod:`raresignal.operators.scoring` does, so equal rows tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.functions.logistic import feature_cols

# Most positives that are sent to the tasks (some 50 MB), and most margins of theirs that a task keeps (160 MB).
MOST_POSITIVES = 200_000
MOST_RANKED = 20_000_000

# Rows x models in one work array of a task.
CELLS_AT_ONCE = 1 << 16

AREAS = "model_id long, n_pos long, n_neg long, auc double, pr_auc double"


def margins(columns: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    """x1 b1 + x2 b2 + ... in this order, for every model and row; one row of ``columns`` per input."""
    z = np.multiply.outer(coefs[:, 0], columns[0])
    term = np.empty_like(z)
    for i in range(1, len(columns)):
        np.multiply(coefs[:, i, None], columns[i], out=term)
        z += term
    return z


def positives(rows: DataFrame, folds_of: dict[int, list[int]], d: int) -> dict[int, np.ndarray] | None:
    """Inputs of the positives by fold, one row per input; None if they are too many to send to every task."""
    wanted = rows.where((F.col("y") == 1) & F.col("fold").isin(sorted({f for folds in folds_of.values() for f in folds})))
    sizes = {r["fold"]: r["count"] for r in wanted.groupBy("fold").count().collect()}
    ranked = sum(sizes.get(f, 0) for folds in folds_of.values() for f in folds)
    if sum(sizes.values()) > MOST_POSITIVES or ranked > MOST_RANKED:
        return None
    found = wanted.select("fold", *feature_cols(d)).toArrow()
    fold = found["fold"].to_numpy()
    x = np.stack([found[c].to_numpy() for c in feature_cols(d)])
    return {int(f): x[:, fold == f] for f in sizes}


def areas_by_ranks(
    spark: SparkSession, rows: DataFrame, betas: dict[int, np.ndarray], folds_of: dict[int, list[int]], known: dict[int, np.ndarray], d: int
) -> DataFrame:
    """model_id, n_pos, n_neg, auc, pr_auc of each model over its folds, given the :func:`positives` of ``rows``.

    Areas are NULL where a class is absent; models without negatives are absent.
    """
    keys = list(folds_of)
    on = {f: [j for j, k in enumerate(keys) if f in folds_of[k]] for f in {f for folds in folds_of.values() for f in folds}}
    sent = spark.sparkContext.broadcast((np.array([betas[k] for k in keys], float), [sorted(set(folds_of[k])) for k in keys], known, on))
    xs = feature_cols(d)

    def levels(j: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct margins of the positives of a model, ascending, and how many have each."""
        beta, folds, known, _ = sent.value
        found = [margins(known[f], beta[j : j + 1])[0] for f in folds[j] if f in known]
        return np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0), np.zeros(0, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beta, _, _, on = sent.value
        steps, counts = {}, {}
        for batch in batches:
            fold = batch["fold"].to_numpy(zero_copy_only=False)
            x = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in xs])
            for f in np.unique(fold):
                models = on.get(int(f), [])
                inside = x[:, fold == f]
                step = max(1, CELLS_AT_ONCE // max(1, inside.shape[1]))
                for at in range(0, len(models), step):
                    some = models[at : at + step]
                    for j, z in zip(some, np.sort(margins(inside, beta[some]), axis=1)):
                        if j not in steps:
                            steps[j] = levels(j)[0]
                            counts[j] = np.zeros(2 * len(steps[j]) + 1, np.int64)
                        # Twice the number of positive margins below, and one more for a tie.
                        place = np.searchsorted(steps[j], z) + np.searchsorted(steps[j], z, side="right")
                        counts[j] += np.bincount(place, minlength=len(counts[j]))
        for j, c in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([j], pa.int32()), pa.array([c.tobytes()], pa.binary())], ["_model", "_counts"])

    def areas(key: tuple, parts: pa.Table) -> pa.Table:
        j = key[0].as_py()
        below = sum(np.frombuffer(c.as_buffer(), np.int64) for c in parts["_counts"])[::-1]
        _, p = levels(j)
        p, q = p[::-1].astype(float), below[1::2].astype(float)
        n_pos, n_neg = int(p.sum()), int(below.sum())
        found = [None, None]
        if n_pos and n_neg:
            tp, fp = np.cumsum(p), np.cumsum(below)[1::2].astype(float)
            precision = tp / (tp + fp)
            above = tp - p + fp - q
            before = np.where(above > 0, (tp - p) / np.maximum(above, 1.0), precision)
            found = [1 - float((p * (fp - q / 2)).sum()) / (float(n_pos) * n_neg), float((p * (precision + before) / 2).sum()) / n_pos]
        values = [[keys[j]], [n_pos], [n_neg], *([v] for v in found)]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.table([pa.array(v, t) for v, t in zip(values, types)], ["model_id", "n_pos", "n_neg", "auc", "pr_auc"])

    negatives = rows.where(F.col("y") != 1).select("fold", *xs)
    return negatives.mapInArrow(count, "_model int, _counts binary").groupBy("_model").applyInArrow(areas, AREAS)
