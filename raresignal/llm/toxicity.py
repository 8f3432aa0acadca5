"""Toxic documents, found by a convolutional network over hashed word embeddings.

Filters of several widths slide over the word embeddings of the whole text; the largest response
of each filter feeds a logistic output. A word's embedding is the sum of one for the word and one
for its first letters, so inflected forms that training never saw are known by their stem. The
network is trained in NumPy on a bounded sample of labelled documents. Every language then gets
a threshold from all labelled documents that the network was not fitted on, with the language
guessed from the words alone, and scores are shifted so that each threshold falls on the same score.

Scoring looks up, for each word, its share in every filter's response, so a text costs a few
table rows per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.labelled import Adam, Sample, fold_is, known_labels, labelled_sample, logit, pool, sigmoid
from raresignal.llm.words import ALPHANUMERIC, Words, mix, result, result_type, slices, split_words, texts_of

PER_LABEL = 2500
THRESHOLD = 0.3
WIDTHS = (1, 2, 3)
FILTERS = 6
SIZE = 8
WORDS = 1 << 16
STEMS = 1 << 16
STEM_BYTES = 4
LANGUAGE_WORDS = 1 << 14
BINS = 10  # of a histogram, per unit of the log-odds
SHARED_ROWS = 10  # rows with label 1 that all languages together count for in each one's threshold


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the embedding tables for each word: of the word, and of its first letters."""
    stem = np.zeros(len(words.hashes), np.uint64)
    for k in range(STEM_BYTES):
        at = np.minimum(words.starts + k, len(words.data) - 1)
        byte = words.data[at] | np.where((words.data[at] >= 65) & (words.data[at] <= 90), 32, 0).astype(np.uint8)
        stem = stem * np.uint64(256) + np.where(words.starts + k < words.ends, byte, 0)
    return (words.hashes & np.uint64(WORDS - 1)).astype(np.int64), (mix(stem) & np.uint64(STEMS - 1)).astype(np.int64)


@dataclass
class ToxicityModel:
    word: np.ndarray  # per word bucket and width and place in the filter: share in the responses
    stem: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    languages: np.ndarray  # per word bucket: log likelihood in each language
    shift: np.ndarray  # per language, added to the log-odds

    def log_odds(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Of every text, not yet shifted; and its likeliest language."""
        word, stem = _buckets(words)
        n, part, peaks = len(word), self.word[word], []
        part += self.stem[stem]
        left, column = words.first[1:][words.text_of_word] - np.arange(n), 0
        for width in WIDTHS:
            value = part[:, column : column + FILTERS].copy()
            for k in range(1, width):
                column += FILTERS
                inside = left[: n - k] > k
                value[: n - k] += part[k:, column : column + FILTERS] * inside[:, None]
            column += FILTERS
            peaks.append(pool(np.maximum, value, words.first, -np.inf))
        peak = np.maximum(np.concatenate(peaks, axis=1) + self.bias, 0)
        return peak @ self.out + self.out_bias, pool(np.add, self.languages[word % LANGUAGE_WORDS], words.first).argmax(1)

    def score(self, words: Words) -> np.ndarray:
        value, language = self.log_odds(words)
        return sigmoid(value + self.shift[language]).astype(np.float64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, per_label: int = PER_LABEL, threshold: float = THRESHOLD) -> ToxicityModel:
    """Learn from `docs` (doc_id, text, and lang if known) and `labels` (doc_id, toxic).

    The network is fitted on up to `per_label` documents of each label, less a quarter that is kept
    back; the thresholds come from all other labelled documents.
    """
    sample = labelled_sample(docs, labels, "toxic", per_label=per_label)
    fitted = sample.take(np.random.default_rng(1).random(len(sample.label)) >= 0.25)
    if fitted.one_sided:
        fitted = sample
    model = train(fitted)
    if not fitted.one_sided:
        model.languages = language_words(docs)
        model.shift = _thresholds(_histograms(docs, known_labels(labels, "toxic"), fitted, model), model.languages.shape[1], sample.log_odds, threshold)
    return model


def train(sample: Sample, *, epochs: int = 6, steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 0) -> ToxicityModel:
    """Fit the network; without examples of both labels, every text scores alike by the labels' shares."""
    if sample.one_sided:
        columns = FILTERS * sum(WIDTHS)
        none = lambda *shape: np.zeros(shape, np.float32)
        return ToxicityModel(none(WORDS, columns), none(STEMS, columns), none(len(WIDTHS) * FILTERS), none(len(WIDTHS) * FILTERS), sample.log_odds, none(LANGUAGE_WORDS, 1), none(1))
    random = np.random.default_rng(seed)
    words = split_words(sample.text, ALPHANUMERIC)
    word, stem = (np.concatenate(x) for x in zip(*map(_buckets, words.pieces()), strict=True))
    label, first = sample.label, words.first
    fitted = np.arange(len(label))

    def evidence(bucket: np.ndarray, size: int) -> np.ndarray:
        """How much likelier a bucket occurs in documents with label 1, as log-odds."""
        seen = np.unique(words.text_of_word * size + bucket)
        toxic = label[seen // size] == 1
        count = [np.bincount(seen[x] % size, minlength=size) + 1.0 for x in (toxic, ~toxic)]
        return np.log(count[0] / count[1] * (label == 0).sum() / (label == 1).sum())

    p = {"word": random.normal(0, 0.05, (WORDS, SIZE)), "stem": random.normal(0, 0.05, (STEMS, SIZE))}
    p["word"][:, 0], p["stem"][:, 0] = evidence(word, WORDS) / 4, evidence(stem, STEMS) / 4
    p |= {f"filter{w}": random.normal(0, 0.2, (w, SIZE, FILTERS)) for w in WIDTHS}
    for w in WIDTHS:
        p[f"filter{w}"][0, 0, 0] = 1
    p |= {"bias": np.zeros(len(WIDTHS) * FILTERS), "out": random.normal(0.1, 0.1, len(WIDTHS) * FILTERS), "out_bias": np.zeros(1)}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    adam = Adam(p, rate)

    for _ in range(max(epochs, -(-steps * batch // max(1, len(fitted))))):
        random.shuffle(fitted)
        for docs in np.split(fitted, range(batch, len(fitted), batch)):
            docs = docs[first[docs + 1] > first[docs]]
            if not len(docs):
                continue
            count = first[docs + 1] - first[docs]
            begin = np.concatenate([[0], np.cumsum(count)])
            at = np.arange(begin[-1]) + np.repeat(first[docs] - begin[:-1], count)
            left = np.repeat(begin[1:], count) - np.arange(begin[-1])
            x = p["word"][word[at]] + p["stem"][stem[at]]
            peak, where = [], []
            for w in WIDTHS:
                value = x @ p[f"filter{w}"][0]
                for k in range(1, w):
                    value[:-k] += (x[k:] @ p[f"filter{w}"][k]) * (left[:-k] > k)[:, None]
                top = np.maximum.reduceat(value, begin[:-1], axis=0)
                i, f = np.nonzero(value == np.repeat(top, count, axis=0))
                place = np.zeros(top.shape, np.int64)
                place[np.repeat(np.arange(len(docs)), count)[i], f] = i
                peak.append(top)
                where.append(place)
            z = np.concatenate(peak, axis=1) + p["bias"]
            hidden = np.maximum(z, 0)
            error = (sigmoid(hidden @ p["out"] + p["out_bias"]) - label[docs]) / len(docs)
            back = error[:, None] * p["out"] * (z > 0)
            g = {"out": hidden.T @ error, "out_bias": error.sum(keepdims=True), "bias": back.sum(0)}
            to_x, rows = [], []
            for j, w in enumerate(WIDTHS):
                b, place = back[:, j * FILTERS : (j + 1) * FILTERS], where[j]
                g[f"filter{w}"] = np.zeros_like(p[f"filter{w}"])
                for k in range(w):
                    inside = left[place] > k
                    there, weight = np.minimum(place + k, begin[-1] - 1), b * inside
                    g[f"filter{w}"][k] = np.einsum("dfs,df->sf", x[there], weight)
                    to_x.append((weight[:, :, None] * p[f"filter{w}"][k].T[None]).reshape(-1, SIZE))
                    rows.append(there.ravel())
            to_x, rows, touched = np.concatenate(to_x), at[np.concatenate(rows)], {}
            for k, bucket in (("word", word), ("stem", stem)):
                touched[k], inverse = np.unique(bucket[rows], return_inverse=True)
                g[k] = np.zeros((len(touched[k]), SIZE), np.float32)
                np.add.at(g[k], inverse, to_x)
            adam.step(g, touched)

    filters = np.concatenate([p[f"filter{w}"][k] for w in WIDTHS for k in range(w)], axis=1)
    languages, shift = np.zeros((LANGUAGE_WORDS, 1), np.float32), np.zeros(1, np.float32)
    return ToxicityModel(p["word"] @ filters, p["stem"] @ filters, p["bias"], p["out"], float(p["out_bias"][0]), languages, shift)


def language_words(docs: DataFrame) -> np.ndarray:
    """log likelihood of each word bucket in every language that `docs` name, from all their texts; one column if they name none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            coded = batch["lang"].dictionary_encode()
            place = coded.indices.to_numpy()[words.text_of_word] * LANGUAGE_WORDS + (words.hashes % np.uint64(LANGUAGE_WORDS)).astype(np.int64)
            found = np.bincount(place, minlength=len(coded.dictionary) * LANGUAGE_WORDS).reshape(-1, LANGUAGE_WORDS)
            for lang, n in zip(coded.dictionary.to_pylist(), found, strict=True):
                seen[lang] = seen.get(lang, 0) + n
        for lang, n in seen.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "word", "n"])

    if "lang" not in docs.columns:
        return np.zeros((LANGUAGE_WORDS, 1), np.float32)
    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang IS NOT NULL")
    counts = texts.mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    names, code = np.unique(counts["lang"].to_pylist(), return_inverse=True)
    total = np.full((LANGUAGE_WORDS, max(1, len(names))), 0.1)
    total[counts["word"].to_numpy(), code.astype(np.int64)] += counts["n"].to_numpy()
    return np.log(total / total.sum(0)).astype(np.float32)


def _histograms(docs: DataFrame, known: DataFrame, fitted: Sample, model: ToxicityModel) -> pa.Table:
    """Labelled documents (n) by guessed language, bin of the log-odds, and label.

    Those that the network was fitted on do not count, unless the others lack one of the labels.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size, about 20 MB

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value, language = sent.value.log_odds(split_words(batch["text"], ALPHANUMERIC))
            bins = np.floor(np.clip(value, -100, 100) * BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(language.astype(np.int32)), pa.array(bins)], ["doc_id", "language", "bin"])

    texts = texts_of(docs.where(~fold_is("doc_id", 4, 2)))
    ids = docs.sparkSession.createDataFrame(pa.table({"doc_id": fitted.doc_id})).distinct().withColumn("fitted", F.lit(True))
    judged = texts.mapInArrow(judge, result_type(texts, "language int, bin int")).join(known, "doc_id").join(F.broadcast(ids), "doc_id", "left")
    found = judged.groupBy("language", "bin", "label", F.coalesce("fitted", F.lit(False)).alias("fitted")).count().toArrow()
    others = found.filter(pc.invert(found["fitted"]))
    return others if len(others["label"].unique()) == 2 else found


def _thresholds(found: pa.Table, languages: int, log_odds: float, threshold: float) -> np.ndarray:
    """Shift for each language, so that its best threshold is met at the score `threshold`.

    The best threshold has the fewest errors, weighted to the labels' true shares. In the widest such
    gap it lies nearer to the documents with label 1: those with label 0 are many more in a corpus, so
    theirs reach further. All languages together count as a few more rows of each, so that one with
    few rows of its own has a threshold near the common one.
    """
    bins, at = np.unique(found["bin"].to_numpy(), return_inverse=True)
    count = np.zeros((languages, 2, len(bins)))
    np.add.at(count, (found["language"].to_numpy(), found["label"].to_numpy(), at), found["count"].to_numpy())
    whole = count.sum((0, 2))
    count[:, 1] *= np.exp(log_odds) * whole[0] / whole[1]
    count += count.sum(0) * SHARED_ROWS / whole[1]
    value = (bins + 0.5) / BINS
    cuts = np.concatenate([[value[0] - 2], (2 * value[1:] + value[:-1]) / 3, [value[-1] + 2]])
    gap = np.concatenate([[0], np.diff(value), [0]])
    none = np.zeros((languages, 1))
    missed = np.concatenate([none, np.cumsum(count[:, 1], axis=1)], axis=1)
    wrong = np.concatenate([np.cumsum(count[:, 0, ::-1], axis=1)[:, ::-1], none], axis=1)
    best = [np.lexsort((-gap, np.round(errors, 6)))[0] for errors in missed + wrong]
    return (logit(threshold) - cuts[best]).astype(np.float32)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, with_row: bool = False) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs` (doc_id, text); NULL scores as an empty text.

    With `with_row`, the struct column `row` holds the columns of `docs`.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size, about 20 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield result(batch, {"score": pa.array(sent.value.score(split_words(batch["text"], ALPHANUMERIC)))})

    texts = texts_of(docs, with_row)
    return texts.mapInArrow(score, result_type(texts, "score double"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", fold_is("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
