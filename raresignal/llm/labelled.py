"""Labelled rows for training document classifiers, and the calibration of their scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_is(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is in one fold of several, dealt by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


@dataclass
class Sample:
    """Texts with 0/1 labels; `log_odds` of label 1 among all labelled rows, not only these."""

    doc_id: pa.ChunkedArray
    text: pa.ChunkedArray
    label: np.ndarray
    log_odds: float

    @property
    def one_sided(self) -> bool:
        """Whether nothing can be learned: there are no examples, or only of one label."""
        return len(np.unique(self.label)) < 2

    def take(self, rows: np.ndarray) -> Sample:
        """Those rows for which `rows` is true."""
        return Sample(self.doc_id.filter(pa.array(rows)), self.text.filter(pa.array(rows)), self.label[rows], self.log_odds)


def known_labels(labels: DataFrame, label: str, held_out: tuple[int, int] = (4, 2)) -> DataFrame:
    """doc_id and 0/1 label of every labelled document outside the held-out fold; 1 if rows disagree."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~fold_is("doc_id", *held_out))
    return known.select("doc_id", F.col(label).cast("int").alias("label")).groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *, per_label: int, held_out: tuple[int, int] = (4, 2)) -> Sample:
    """Up to `per_label` documents of each label, chosen by a hash of their ids.

    `held_out` names the number of folds and the one that is never learned from. Rows without a
    label, an id or a text are no examples. Where all rows have one label, `log_odds` is that of near
    certainty, and where none has a label, that of label 0.
    """
    known = known_labels(labels, label, held_out)
    count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = None
    for value in (0, 1):
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        picked = some if picked is None else picked.unionAll(some)
    ids = docs.sparkSession.createDataFrame(picked.toArrow())  # at most 2 * per_label rows
    text = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    rows = text.join(F.broadcast(ids), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    found = rows["label"].to_numpy()
    log_odds = float(np.log(count[1] / count[0])) if len(count) == 2 else 30.0 if 1 in count else -30.0
    return Sample(rows["doc_id"], rows["text"], found.astype(np.float32), log_odds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


class Adam:
    """Adam steps for a dict of parameter arrays; rows of large tables may be updated alone."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray], rows: dict[str, np.ndarray] | None = None) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in gradients.items():
            at = (rows or {}).get(k, slice(None))
            self.mean[k][at] = mean = 0.9 * self.mean[k][at] + 0.1 * g
            self.square[k][at] = square = 0.999 * self.square[k][at] + 0.001 * g * g
            self.parameters[k][at] -= scale * mean / (np.sqrt(square) + 1e-8)


def pool(reduce: np.ufunc, values: np.ndarray, first: np.ndarray, empty: float = 0) -> np.ndarray:
    """One row per text from the rows of its words; `empty` for texts without words."""
    out = np.full((len(first) - 1, *values.shape[1:]), empty, values.dtype)
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = reduce.reduceat(values, first[:-1][full], axis=0)
    return out
