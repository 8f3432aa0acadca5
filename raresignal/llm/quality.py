"""Text quality, judged by a small network over pooled random-indexing word vectors.

Random indexing gives every word a fixed random index vector and sums up, as the word's own
vector, the index vectors of the words around it; no matrix is ever factored. Beside the word
itself each position has its shape (capitals, symbols, digits, a repeat of the word before), which
is indexed in the same way. A document is the mean of its words' vectors and of its shapes'
vectors. A two-layer network in NumPy reads that, and a temperature set on training rows kept
back from the fit makes its scores probabilities.

Word vectors are summed over all documents; only the network is fitted on a bounded sample of
labelled ones. Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.labelled import Adam, Sample, fold_is, labelled_sample, pool, sigmoid
from raresignal.llm.words import NOT_SPACE, Words, slices, split_words

PER_LABEL = 2500
THRESHOLD = 0.7
WORDS = 1 << 15
SHAPES = 96
SIZE = 24
HIDDEN = 32


def _shapes(words: Words) -> np.ndarray:
    """A number below SHAPES for each word: its capitals, symbols, digits, and whether it repeats."""
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    byte = words.data
    upper, digit = (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57)
    letter = upper | ((byte >= 97) & (byte <= 122)) | (byte >= 128)
    symbol = ~letter & ~digit & (byte > 32)
    count = lambda x: np.add.reduceat(x.astype(np.int32), words.starts)
    capital, letters, digits, symbols = count(upper), count(letter), count(digit), count(symbol)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.counts > 0]] = False
    code = np.minimum(capital, 2) * 4 + np.minimum(symbols, 3)
    return ((code * 2 + (digits > 0)) * 2 + (letters > 0)) * 2 + again


@dataclass
class QualityModel:
    word: np.ndarray
    shape: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]
    temperature: float
    prior: float  # log-odds that training left out by taking equally many of both labels

    def pooled(self, words: Words) -> np.ndarray:
        count = np.maximum(words.counts, 1)[:, None]
        word = pool(np.add, self.word[(words.hashes & np.uint64(WORDS - 1)).astype(np.int64)], words.first) / count
        shape = pool(np.add, self.shape[_shapes(words)], words.first) / count
        return np.concatenate([word, shape, np.log1p(words.counts)[:, None]], axis=1)

    def log_odds(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.tanh((pooled - self.mean) / self.scale @ self.layers["in"] + self.layers["in_bias"])
        return hidden @ self.layers["out"] + self.layers["out_bias"][0]

    def score(self, words: Words) -> np.ndarray:
        return sigmoid(self.log_odds(self.pooled(words)) / self.temperature + self.prior)


def random_index(size: int, seed: int) -> np.ndarray:
    """Sparse index vectors: a few places hold 1 or -1."""
    random = np.random.default_rng(seed)
    return (random.choice([-1, 0, 0, 0, 0, 1], (size, SIZE))).astype(np.float32)


def context_sums(words: Words, window: int = 2) -> np.ndarray:
    """For each word bucket, the index vectors of the words and shapes within `window` places of it; its own count twice."""
    word, text = (words.hashes & np.uint64(WORDS - 1)).astype(np.int64), words.text_of_word
    index = random_index(WORDS, 1)[word] + random_index(SHAPES * 2, 2)[_shapes(words)]
    around = 2 * index
    for k in range(1, window + 1):
        same = (text[k:] == text[:-k])[:, None]
        around[k:] += index[:-k] * same
        around[:-k] += index[k:] * same
    return np.stack([np.bincount(word, around[:, j], WORDS) for j in range(SIZE)], axis=1)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all word buckets over every text of `docs`, scaled to length 1."""
    places = [f"at{j}" for j in range(SIZE)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORDS, SIZE))
        for batch in slices(batches):
            total += context_sums(split_words(batch["text"], NOT_SPACE))
        bucket = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (bucket, *total[bucket].T)], ["bucket", *places])

    text = docs.select(F.col("text").cast("string").alias("text"))
    sums = text.mapInArrow(add_up, ", ".join(f"{x} long" for x in ("bucket", *places)))
    found = sums.groupBy("bucket").agg(*(F.sum(x).alias(x) for x in places)).toArrow()  # at most WORDS rows
    total = random_index(WORDS, 1).astype(np.float64)
    total[found["bucket"].to_numpy()] += np.stack([found[x].to_numpy() for x in places], axis=1)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)


def fit_quality(docs: DataFrame, labels: DataFrame, *, per_label: int = PER_LABEL) -> QualityModel:
    """Learn from the texts of `docs` (doc_id, text), and from up to `per_label` documents of each label in `labels` (doc_id, quality)."""
    sample = labelled_sample(docs, labels, "quality", per_label=per_label)
    return train(sample, np.zeros((WORDS, SIZE)) if sample.one_sided else word_vectors(docs))


def train(sample: Sample, vectors: np.ndarray, *, steps: int = 3000, batch: int = 128, rate: float = 0.003, seed: int = 0) -> QualityModel:
    """Fit the network; without examples of both labels, every text scores alike by the labels' shares."""
    if sample.one_sided:
        layers = {"in": np.zeros((2 * SIZE + 1, HIDDEN)), "in_bias": np.zeros(HIDDEN), "out": np.zeros(HIDDEN), "out_bias": np.zeros(1)}
        return QualityModel(np.zeros((WORDS, SIZE)), np.zeros((SHAPES * 2, SIZE)), np.zeros(1), np.ones(1), layers, 1.0, sample.log_odds)
    random = np.random.default_rng(seed)
    words, label = split_words(sample.text, NOT_SPACE), sample.label
    layers = {"in": random.normal(0, 0.15, (2 * SIZE + 1, HIDDEN)), "in_bias": np.zeros(HIDDEN), "out": random.normal(0, 0.15, HIDDEN), "out_bias": np.zeros(1)}
    model = QualityModel(vectors, random_index(SHAPES * 2, 2), np.zeros(1), np.ones(1), layers, 1.0, 0.0)
    x = np.concatenate([model.pooled(part) for part in words.pieces()])
    model.mean, model.scale = x.mean(0), x.std(0) + 1e-3
    x = (x - model.mean) / model.scale
    kept_back = random.random(len(label)) < 0.2
    fitted, adam = np.flatnonzero(~kept_back), Adam(layers, rate)
    for _ in range(steps):
        rows = random.choice(fitted, batch)
        hidden = np.tanh(x[rows] @ layers["in"] + layers["in_bias"])
        error = (sigmoid(hidden @ layers["out"] + layers["out_bias"]) - label[rows]) / batch
        back = error[:, None] * layers["out"] * (1 - hidden**2)
        adam.step({"in": x[rows].T @ back + 1e-4 * layers["in"], "in_bias": back.sum(0), "out": hidden.T @ error + 1e-4 * layers["out"], "out_bias": error.sum(keepdims=True)})
    checked = kept_back if len(set(label[kept_back].tolist())) > 1 else np.ones(len(label), bool)
    value, y = model.log_odds(x[checked] * model.scale + model.mean), label[checked]
    loss = lambda t: np.logaddexp(0, np.where(y == 1, -value, value) / t).mean()
    model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    model.prior = sample.log_odds - float(np.log((label == 1).sum() / (label == 0).sum()))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs` (doc_id, text); NULL scores as an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size, about 3 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value = sent.value.score(split_words(batch["text"], NOT_SPACE))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(value, pa.float64())], ["doc_id", "score"])

    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(score, f"doc_id {dict(plain.dtypes)['doc_id']}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", fold_is("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
