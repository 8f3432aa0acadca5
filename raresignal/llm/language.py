"""Language of documents, from a linear-chain conditional random field over their words.

Every word is labelled with a language, so texts that switch between languages are read word by
word. A word's features are its hashed form (the lexicon), its first and last letters and its
letter triples; learned transitions tie neighbouring words together, and forward-backward gives
each word's probabilities. A document has the language with the greatest share of its letters.

Training takes pieces of labelled documents and joins pieces of different languages, so that
switches are learned too. Texts are scored in stretches of fixed length with some words of
context on both sides, so a long text costs no more per word than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raresignal.llm.labelled import Adam, fold_is, pool
from raresignal.llm.words import NOT_SPACE, Words, mix, result, result_type, slices, split_words, texts_of

UNKNOWN = "und"
PER_LANGUAGE = 400
STEPS_PER_LANGUAGE = 10  # of training at least
STRETCH = 96
CONTEXT = 16
WORDS = 1 << 16
PARTS = 1 << 15
BLOCK = 1 << 22  # probabilities that are worked out at once
COLUMNS = 16  # languages whose letter triples are looked up at once


def _byte_classes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bytes in lower case, and whether each belongs to a letter."""
    upper = (words.data >= 65) & (words.data <= 90)
    byte = np.where(upper, words.data + 32, words.data).astype(np.int64)
    return byte, ((byte >= 97) & (byte <= 122)) | (byte >= 128)


def _bucket(*values: np.ndarray, kind: int) -> np.ndarray:
    code = np.full(len(values[0]), kind, np.uint64)
    for v in values:
        code = code * np.uint64(257) + v.astype(np.uint64)
    return (mix(code) & np.uint64(PARTS - 1)).astype(np.int32)


@dataclass
class Features:
    """Rows of the weight tables: of each word; of its beginning and end; of each letter triple."""

    word: np.ndarray
    affixes: np.ndarray
    triple: np.ndarray
    triple_first: np.ndarray
    letters: np.ndarray  # bytes of letters in each word

    def between(self, i: int, j: int) -> Features:
        """Those of the words from i on and before j."""
        a, b = self.triple_first[i], self.triple_first[j]
        return Features(self.word[i:j], self.affixes[i:j], self.triple[a:b], self.triple_first[i : j + 1] - a, self.letters[i:j])


def features(words: Words) -> Features:
    byte, letter = _byte_classes(words)
    if not len(words.hashes):
        none = np.zeros(0, np.int64)
        return Features(none, none.reshape(0, 2), none, np.zeros(1, np.int64), none)
    # A word's letters may stand between symbols, as in "(word)," or "word***".
    letters = np.add.reduceat(letter.astype(np.int64), words.starts)
    at = np.flatnonzero(letter)
    first = np.concatenate([[0], np.cumsum(letters)])
    byte = byte[at]
    begin, end = np.minimum(first[:-1], max(0, len(byte) - 1)), np.maximum(first[1:] - 1, 0)
    get = lambda i, ok: np.where(ok, byte[np.clip(i, 0, len(byte) - 1)], 256) if len(byte) else np.full(len(i), 256)
    affix = lambda i, step, kind: _bucket(*(get(i + step * k, letters > k) for k in range(3)), kind=kind)
    triple = _bucket(byte, np.concatenate([byte[1:], [0]])[: len(byte)], np.concatenate([byte[2:], [0, 0]])[: len(byte)], kind=3)
    return Features((words.hashes & np.uint64(WORDS - 1)).astype(np.int64), np.stack([affix(begin, 1, 1), affix(end, -1, 2)], 1), triple, first, letters)


@dataclass
class LanguageModel:
    languages: list[str]
    word: np.ndarray
    part: np.ndarray
    move: np.ndarray  # from language, to language
    usual: np.ndarray  # how much likelier than by chance each letter triple is in each language, as a logarithm

    def evidence(self, f: Features) -> np.ndarray:
        """Score of each word in each language, before its neighbours are heard."""
        triples = _sum_triples(self.part, f) / np.maximum(f.letters, 1)[:, None]
        found = self.word[f.word] + self.part[f.affixes[:, 0]] + self.part[f.affixes[:, 1]] + triples
        return np.where(f.letters[:, None] > 0, found, 0)

    def fits(self, f: Features) -> np.ndarray:
        """Whether each word's letters are likelier in one of the languages than by chance."""
        return _sum_triples(self.usual, f).max(1) > 0

    def letters_by_language(self, f: Features, words: Words) -> np.ndarray:
        """Expected letters of each text in each language, worked out for some stretches at a time."""
        total = np.zeros((len(words.first) - 1, len(self.languages)))
        pieces = -(-words.counts // STRETCH)
        text = np.repeat(np.arange(len(pieces)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin, text_of_word = words.first[text] + number * STRETCH, words.text_of_word
        step = max(1, BLOCK // ((STRETCH + 2 * CONTEXT) * len(self.languages)))
        for i in range(0, len(text), step):
            own, start = text[i : i + step], begin[i : i + step]
            low, high = max(0, start[0] - CONTEXT), min(len(f.word), start[-1] + STRETCH + CONTEXT)
            evidence = self.evidence(f.between(low, high))
            at = start[:, None] + np.arange(-CONTEXT, STRETCH + CONTEXT)[None]
            real = (at >= words.first[own][:, None]) & (at < words.first[own + 1][:, None])
            e = np.where(real[:, :, None], evidence[np.clip(at - low, 0, high - low - 1)], 0).astype(np.float32)
            both, _, _ = forward_backward(e, real, self.move)
            inner = slice(CONTEXT, CONTEXT + STRETCH)
            found = both[:, inner][real[:, inner]]  # stretches lie in the order of the words
            place = slice(start[0], start[0] + len(found))
            edge = np.flatnonzero(np.diff(text_of_word[place], prepend=-1))
            total[text_of_word[place][edge]] += np.add.reduceat(found * f.letters[place, None].astype(float), edge, axis=0)
        return total


def _sum_triples(table: np.ndarray, f: Features) -> np.ndarray:
    """For each word, the sum of the table's rows of its letter triples."""
    columns = range(0, table.shape[1], COLUMNS)
    return np.concatenate([pool(np.add, table[:, c : c + COLUMNS][f.triple], f.triple_first) for c in columns], axis=1)


def forward_backward(e: np.ndarray, real: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marginals (chain, place, label), forward messages and backward messages, each scaled.

    Places that are not `real` pass messages on unchanged, as if the chain began or ended there.
    """
    step = np.exp(move)
    e = np.exp(e - e.max(2, keepdims=True))
    n, length, k = e.shape
    ahead, back = np.empty_like(e), np.empty_like(e)
    message = np.ones((n, k), e.dtype)
    for t in range(length):
        moved = message @ step if t else message
        message = np.where((real[:, t] & real[:, max(t - 1, 0)])[:, None], moved, message) * e[:, t]
        message /= message.sum(1, keepdims=True)
        ahead[:, t] = message
    message = np.ones((n, k), e.dtype)
    for t in range(length - 1, -1, -1):
        back[:, t] = message
        moved = (message * e[:, t]) @ step.T
        message = np.where((real[:, t] & real[:, max(t - 1, 0)])[:, None], moved, message)
        message /= message.sum(1, keepdims=True)
    both = ahead * back
    return both / both.sum(2, keepdims=True), ahead, back * e


def _usual_triples(f: Features, language: np.ndarray, languages: int) -> np.ndarray:
    """Logarithm of each triple's frequency in each language over that of evenly spread ones."""
    count, step = np.zeros((languages, PARTS)), 1 << 18
    for i in range(0, len(f.word), step):
        own = f.between(i, min(i + step, len(f.word)))
        spoken = np.repeat(language[i : i + step], own.letters)
        for c in np.unique(spoken):
            count[c] += np.bincount(own.triple[spoken == c], minlength=PARTS)
    count += 1
    return np.log(count / count.mean(1, keepdims=True)).T.astype(np.float32)


def train(text: pa.ChunkedArray, lang: list[str], *, steps: int = 800, chains: int = 32, length: int = 48, rate: float = 0.03, seed: int = 0) -> LanguageModel:
    """Fit the field to chains made of two pieces of the labelled texts each."""
    random = np.random.default_rng(seed)
    languages = sorted(set(lang))
    words = split_words(text, NOT_SPACE)
    parts = [features(part) for part in words.pieces()]
    word, affixes, triple, letters = (np.concatenate([getattr(x, name) for x in parts]) for name in ("word", "affixes", "triple", "letters"))
    f, k = Features(word, affixes, triple, np.concatenate([[0], np.cumsum(letters)]), letters), len(languages)
    code = np.searchsorted(languages, lang)
    usable = [np.flatnonzero((code == c) & (words.counts >= 1)) for c in range(k)]
    usable = [x for x in usable if len(x)]
    p = {"word": np.zeros((WORDS, k), np.float32), "part": np.zeros((PARTS, k), np.float32), "move": np.zeros((k, k), np.float32)}
    model, adam, one = LanguageModel(languages, *p.values(), _usual_triples(f, code[words.text_of_word], k)), Adam(p, rate), np.eye(k, dtype=np.float32)
    for _ in range(max(steps, STEPS_PER_LANGUAGE * k) if k > 1 else 0):
        at, real, label = np.zeros((chains, length), np.int64), np.zeros((chains, length), bool), np.zeros((chains, length), np.int64)
        for i in range(chains):
            cut, place = random.integers(length // 4, length + 1), 0
            for piece in (cut, length - cut):
                doc = random.choice(usable[random.integers(len(usable))])
                piece = min(piece, words.counts[doc])
                begin = words.first[doc] + random.integers(words.counts[doc] - piece + 1)
                at[i, place : place + piece], real[i, place : place + piece], label[i, place : place + piece] = np.arange(begin, begin + piece), True, code[doc]
                place += piece
        rows = at.ravel()
        n = f.letters[rows]
        first = np.concatenate([[0], np.cumsum(n)])
        triple = f.triple[np.arange(first[-1]) + np.repeat(f.triple_first[rows] - first[:-1], n)]
        own = Features(f.word[rows], f.affixes[rows], triple, first, n)
        e = np.where(real[:, :, None], model.evidence(own).reshape(chains, length, k), 0).astype(np.float32)
        both, ahead, back = forward_backward(e, real, p["move"])
        error = (both - one[label]) * (real & (n.reshape(real.shape) > 0))[:, :, None] / chains
        step, left, right = np.exp(p["move"]), ahead[:, :-1], back[:, 1:]
        weight = real[:, 1:] / ((left @ step) * right).sum(2)
        expected = step * ((left * weight[:, :, None]).reshape(-1, k).T @ right.reshape(-1, k))
        seen = np.bincount((label[:, :-1] * k + label[:, 1:])[real[:, 1:]], minlength=k * k).reshape(k, k)
        error = error.reshape(-1, k)
        of_part = np.concatenate([own.affixes[:, 0], own.affixes[:, 1], triple])
        to_part = np.concatenate([error, error, np.repeat(error / np.maximum(n, 1)[:, None], n, axis=0)])
        g, touched = {"move": (expected - seen) / chains}, {}
        for name, bucket, value in (("word", own.word, error), ("part", of_part, to_part)):
            touched[name], inverse = np.unique(bucket, return_inverse=True)
            g[name] = np.stack([np.bincount(inverse, value[:, j], len(touched[name])) for j in range(k)], 1).astype(np.float32)
            g[name] += 1e-4 * p[name][touched[name]]
        adam.step(g, touched)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, *, with_row: bool = False, with_known: bool = False) -> DataFrame:
    """doc_id, lang_pred and score of every row of `docs` (doc_id, text).

    score is the mean probability of the language over the text's letters. Texts that are NULL or
    have no letter are `und`, with score 0. With `with_row`, the struct column `row` holds the
    columns of `docs`. With `with_known`, `known` is the share of the letters that stand in words
    which fit any of the model's languages, however many a text has.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches):
            words = split_words(batch["text"], NOT_SPACE)
            f = features(words)
            share = model.letters_by_language(f, words)
            letters = share.sum(1)
            # Bytes beyond ASCII count as letters above; a text with those alone is looked at in full.
            for i in np.flatnonzero(letters > 0):
                data = words.data[words.offsets[i] : words.offsets[i + 1]]
                if not (((data | 32) >= 97) & ((data | 32) <= 122)).any() and not any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace")):
                    letters[i] = 0
            best = np.where(letters > 0, share.argmax(1), len(model.languages))
            score = np.where(letters > 0, share.max(1) / np.maximum(letters, 1e-9), 0).clip(0, 1)
            columns = {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)}
            if with_known:
                columns["known"] = pa.array(pool(np.add, f.letters * model.fits(f), words.first) / np.maximum(pool(np.add, f.letters, words.first), 1))
            yield result(batch, columns)

    texts = texts_of(docs, with_row)
    return texts.mapInArrow(label, result_type(texts, "lang_pred string, score double" + ", known double" * with_known))


def fit_language_model(docs: DataFrame, *, per_language: int = PER_LANGUAGE, held_out: tuple[int, int] = (4, 2)) -> LanguageModel:
    """Train on up to `per_language` texts of every language in `docs` (doc_id, text, lang)."""
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    known = known.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").where(~fold_is("doc_id", *held_out))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= per_language)
    picked = picked.select("doc_id", "lang").distinct().toArrow()  # at most per_language rows a language
    if not picked.num_rows:
        return LanguageModel([UNKNOWN], *(np.zeros((n, 1), np.float32) for n in (WORDS, PARTS, 1, PARTS)))
    ids = docs.sparkSession.createDataFrame(picked)
    rows = known.join(F.broadcast(ids), ["doc_id", "lang"]).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train(rows["text"], rows["lang"].to_pylist())


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with a known one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_language(docs, fit_language_model(docs)).select("doc_id", fold_is("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
