"""Language-model scores of documents: a hashed maximum-entropy model with word classes.

The probability of a token is that of its class given the words before it, times that of the word
within its class. Classes come from word endings. A softmax over the classes reads hashed
features of the context: the word before, the word before that (a skip), and the endings of both.

Within a class, a second softmax has a weight for every word and class before it that the training
texts hold together, so this table grows with them. Its best weights under a fixed penalty per
feature are known without steps: each pair's count less a discount. What the discounts leave goes to
the class's words by their own counts, and a part of that to unknown words, one event per class.

The class weights are learned in rounds. Texts are dealt by a hash to shares of about
SHARE_TOKENS tokens, every share takes gradient steps from the common weights over its texts of the
round, and the results are averaged. So neither scores nor the work of a task depend on the number of cores.
Counts of common words go to all tasks in a table of fixed size; those of rare words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.labelled import fold_is, pool
from raresignal.llm.words import Words, mix, slices, split_words
from raresignal.session import materialize

CLASSES = 64
CLASS_BITS = np.uint64(CLASSES - 1)
FEATURES = 1 << 14
COMMON_WORDS = 1 << 17
DISCOUNT = 0.5
SHARE_TOKENS = 1 << 23
ROUNDS = 3
AVERAGED_TOGETHER = 64
STEP_TOKENS = 16_384
SHORT_RUN = 16
WEIGHT_ROWS = 64  # rows of the weight table that travel together
END = np.uint64(0x5851F42D4C957F2D)


class Tokens:
    """Words of several texts with an end token after each: hashes, classes and context features."""

    def __init__(self, words: Words):
        texts = len(words.first) - 1
        self.first = words.first + np.arange(texts + 1)
        self.hashes = np.full(self.first[-1], END, np.uint64)
        at = np.arange(len(words.hashes)) + words.text_of_word
        self.hashes[at] = words.hashes
        ending = np.zeros(len(self.hashes), np.uint64)
        ending[at] = _endings(words)
        self.classes = (mix(ending) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
        self.classes[self.first[1:] - 1] = 0
        self.hashes = self.hashes & ~CLASS_BITS | self.classes.astype(np.uint64)  # so that a hash tells its class
        place = np.arange(len(self.hashes)) - np.repeat(self.first[:-1], np.diff(self.first))
        before = lambda x, k: np.where(place >= k, np.concatenate([np.zeros(k, np.uint64), x])[: len(x)], np.uint64(0))
        one, two = before(self.hashes, 1), before(self.hashes, 2)
        self.before = (one & CLASS_BITS).astype(np.int64)  # class of the word before, 0 at the beginning
        both = before(ending, 1) * np.uint64(1 << 24) + before(ending, 2)
        bucket = lambda x, kind: (mix(x + np.uint64(kind)) & np.uint64(FEATURES - 1)).astype(np.uint16)  # sorts fastest
        self.features = np.stack([bucket(one, 1), bucket(two, 2), bucket(both, 3)])


def _endings(words: Words) -> np.ndarray:
    """The last two bytes of each word, without a punctuation mark after them, in lower case."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    data = words.data
    last = words.ends - 1
    mark = (data[last] < 128) & ~((data[last] | 32 >= 97) & (data[last] | 32 <= 122)) & (last > words.starts)
    last = last - mark
    lower = lambda x: np.where((x >= 65) & (x <= 90), x + 32, x).astype(np.uint64)
    return np.where(last > words.starts, lower(data[np.maximum(last - 1, 0)]), 0).astype(np.uint64) * np.uint64(256) + lower(data[last])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word follows a word of each class."""

    def merged(hashes: np.ndarray, before: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        words, word = np.unique(hashes, return_inverse=True)
        pairs, pair = np.unique(word * CLASSES + before, return_inverse=True)
        return words[pairs // CLASSES], pairs % CLASSES, np.bincount(pair, counts).astype(np.int64)

    def batch_of(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, before, counts = merged(*(np.concatenate(x) for x in zip(*held, strict=True)))
        columns = [hashes.view(np.int64), (hashes & CLASS_BITS).astype(np.int32), before.astype(np.int32), counts]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "class", "before", "n"])

    held, size = [], 0
    for batch in slices(batches):
        tokens = Tokens(split_words(batch["text"]))
        held.append(merged(tokens.hashes, tokens.before))
        size += len(held[-1][0])
        if size > 3_000_000:
            yield batch_of(held)
            held, size = [], 0
    if held:
        yield batch_of(held)


def _sum_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and for each the sum of its rows.

    Most keys have few rows: those are added one by one for all keys at once, which is much
    faster than `reduceat` over many short runs.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    size = np.diff(np.append(edge, len(keys)))
    total = rows[order[edge]]
    for k in range(1, SHORT_RUN):
        longer = np.flatnonzero((size > k) & (size <= SHORT_RUN))
        total[longer] += rows[order[edge[longer] + k]]
    long = size > SHORT_RUN
    if long.any():
        total[long] = np.add.reduceat(rows[order[np.repeat(long, size)]], np.cumsum(size[long]) - size[long], axis=0)
    return ordered[edge], total


def _learner(sent):
    """Adagrad steps over a share's texts in turn; returns the new weights and squares in pieces."""

    def learn(share: pa.Table) -> pa.Table:
        weights, squares = sent.value[:, :CLASSES].copy(), sent.value[:, CLASSES].copy()
        seen = 0
        for batch in slices(share.sort_by("deal").to_batches()):
            tokens = Tokens(split_words(batch["text"]))
            seen += len(tokens.hashes)
            for begin in range(0, len(tokens.hashes), STEP_TOKENS):
                f, y = tokens.features[:, begin : begin + STEP_TOKENS], tokens.classes[begin : begin + STEP_TOKENS]
                p = np.exp(_class_scores(weights, f))
                p /= p.sum(1, keepdims=True)
                p[np.arange(len(y)), y] -= 1
                for rows in f:
                    at, g = _sum_by(rows, p)
                    squares[at] += np.einsum("ij,ij->i", g, g) / CLASSES
                    g *= (0.3 / np.sqrt(squares[at]))[:, None]
                    weights[at] -= g
        state, pieces = np.column_stack([weights, squares]), range(0, FEATURES, WEIGHT_ROWS)
        values = [state[i : i + WEIGHT_ROWS].tobytes() for i in pieces]
        return pa.Table.from_pydict({"piece": pieces, "share": [share["share"][0].as_py()] * len(values), "tokens": [seen] * len(values), "state": values}, STATE)

    return learn


STATE = pa.schema([("piece", pa.int32()), ("share", pa.int32()), ("tokens", pa.int64()), ("state", pa.binary())])
STATE_DDL = "piece int, share int, tokens long, state binary"


def _mean(pieces: pa.Table) -> pa.Table:
    """Mean of one piece over several shares, each counting by its tokens."""
    pieces = pieces.sort_by("share")  # so that reruns add up in the same order
    tokens = pieces["tokens"].to_numpy()
    total = sum(np.frombuffer(x, np.float32) * (n / tokens.sum()) for x, n in zip(pieces["state"].to_pylist(), tokens, strict=True))
    share = pieces["share"][0].as_py() // AVERAGED_TOGETHER
    return pa.Table.from_pydict({"piece": [pieces["piece"][0].as_py()], "share": [share], "tokens": [tokens.sum()], "state": [total.astype(np.float32).tobytes()]}, STATE)


def _learn_classes(training: DataFrame, tokens: int, share_tokens: int) -> np.ndarray:
    """Weights of the class softmax, learned from all of `training` (deal, text)."""
    spark = training.sparkSession
    state = np.zeros((FEATURES, CLASSES + 1), np.float32)
    state[:, CLASSES] = 1e-3
    shares = -(-tokens // share_tokens)
    for k in range(ROUNDS if shares else 0):
        sent = spark.sparkContext.broadcast(state)  # of fixed size, 4 MB
        texts = training.where(F.pmod("deal", F.lit(ROUNDS)) == k)
        texts = texts.withColumn("share", F.pmod(F.xxhash64("deal"), F.lit(shares)).cast("int"))
        learned, left = texts.groupBy("share").applyInArrow(_learner(sent), STATE_DDL), shares
        while True:
            learned = learned.groupBy("piece", F.floor(F.col("share") / AVERAGED_TOGETHER)).applyInArrow(_mean, STATE_DDL)
            left = -(-left // AVERAGED_TOGETHER)
            if left == 1:
                break
        state = state.copy()
        for r in learned.collect():
            state[r["piece"] : r["piece"] + WEIGHT_ROWS] = np.frombuffer(r["state"], np.float32).reshape(-1, CLASSES + 1)
        sent.unpersist()
    return np.ascontiguousarray(state[:, :CLASSES])


def _class_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    z = weights[features[0]]
    z += weights[features[1]]
    z += weights[features[2]]
    z -= z.max(1, keepdims=True)
    return z


@dataclass
class LanguageModel:
    """What every task needs, of fixed size (about 45 MB).

    The last three have a row per class and a column per class before. A word seen n times, m of them after
    the class before, has the probability own * (m - DISCOUNT) + spare * (n - DISCOUNT) within its
    class, without the first part if m is 0; all unknown words together have `unknown`.
    """

    weights: np.ndarray
    words: np.ndarray  # hashes of the common words, ascending
    count: np.ndarray
    after: np.ndarray  # a row per common word: its count after each class
    own: np.ndarray
    spare: np.ndarray
    unknown: np.ndarray

    def log_classes(self, features: np.ndarray) -> np.ndarray:
        """log10 probability of every class at each token."""
        z = _class_scores(self.weights, features)
        return (z - np.log(np.exp(z).sum(1, keepdims=True))) / np.log(10)

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: whether it is a common word, its count, and its log10 probability, for rare words that of the class alone."""
        size = len(tokens.hashes)
        value = np.empty(size)
        for i in range(0, size, STEP_TOKENS):
            y = tokens.classes[i : i + STEP_TOKENS]
            value[i : i + STEP_TOKENS] = self.log_classes(tokens.features[:, i : i + STEP_TOKENS])[np.arange(len(y)), y]
        if not len(self.words):
            return np.zeros(size, bool), np.zeros(size, np.int64), value
        at = np.minimum(np.searchsorted(self.words, tokens.hashes), len(self.words) - 1)
        found = self.words[at] == tokens.hashes
        at, place = at[found], (tokens.classes[found], tokens.before[found])
        inside = self.own[place] * np.maximum(self.after[at, place[1]] - DISCOUNT, 0) + self.spare[place] * (self.count[at] - DISCOUNT)
        value[found] += np.log10(inside)
        count = np.zeros(size, np.int64)
        count[found] = self.count[at]
        return found, count, value


def count_words(training: DataFrame) -> DataFrame:
    """word (a hash), class, n and `after` (counts by class before) of every distinct token of `training` (text)."""
    pairs = training.select("text").mapInArrow(_count_pairs, "word long, class int, before int, n long").repartition("word")
    pairs = pairs.groupBy("word", "class", "before").agg(F.sum("n").alias("n"))
    after = F.map_from_entries(F.collect_list(F.struct("before", "n")))  # at most one entry per class
    return materialize(pairs.groupBy("word", "class").agg(F.sum("n").alias("n"), after.alias("after")), cache=False)


def fit(training: DataFrame, counts: DataFrame, share_tokens: int = SHARE_TOKENS) -> LanguageModel:
    """The model of the texts in `training` (deal, text), whose words are counted in `counts`."""
    tokens, words, together, pairs = np.zeros(CLASSES), np.zeros(CLASSES), np.zeros((CLASSES, CLASSES)), np.zeros((CLASSES, CLASSES))
    each = counts.select("class", F.explode("after").alias("before", "n"))
    for r in each.groupBy("class", "before").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        together[r["class"], r["before"]], pairs[r["class"], r["before"]] = r["n"], r["words"]
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        tokens[r["class"]], words[r["class"]] = r["n"], r["words"]
    left = np.where(together > 0, DISCOUNT * pairs / np.maximum(together, 1), 1)
    new = np.where(tokens > 0, DISCOUNT * words / np.maximum(tokens, 1), 1)

    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    common = common.select("word", "n", F.map_keys("after").alias("before"), F.map_values("after").alias("times")).toArrow().combine_chunks()
    after = np.zeros((common.num_rows, CLASSES), np.float32)
    if common.num_rows:
        lists = [common[x].combine_chunks() for x in ("before", "times")]
        row = np.repeat(np.arange(common.num_rows), lists[0].value_lengths().to_numpy())
        after[row, lists[0].flatten().to_numpy()] = lists[1].flatten().to_numpy()
    hashes = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return LanguageModel(
        _learn_classes(training, int(tokens.sum()), share_tokens), hashes[order], common["n"].to_numpy()[order], after[order],
        np.where(together > 0, 1 / np.maximum(together, 1), 0), left / np.maximum(tokens, 1)[:, None], left * new[:, None],
    )


def score_texts(docs: DataFrame, training: DataFrame, *, share_tokens: int = SHARE_TOKENS) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text) by a model of the texts in `training` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (those in training), train_tokens,
    base_score (log10 probability by add-one word counts) and score (that of the model). NULL is
    an empty text: the end token alone. Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    training = training.select(F.xxhash64("doc_id", text).alias("deal"), text.alias("text"))
    counts = count_words(training)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    model = fit(training, counts, share_tokens)
    sent = spark.sparkContext.broadcast(model)

    plain = docs.select("doc_id", text.alias("text"))
    schema = f"doc_id {dict(plain.dtypes)['doc_id']}, n_tokens long, n_known long, base double, score double, rare array<long>, place array<int>"
    scored = materialize(plain.mapInArrow(_scorer(sent), schema).withColumn("row", F.monotonically_increasing_id()), cache=False)

    places = [(i, i % CLASSES, *map(float, x)) for i, x in enumerate(zip(model.own.ravel(), model.spare.ravel(), model.unknown.ravel(), strict=True))]
    places = F.broadcast(spark.createDataFrame(places, "place int, before int, own double, spare double, unknown double"))  # one row per pair of classes
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "place")).alias("w")).select("row", "w.rare", "w.place")
    looked_up = rare.join(counts.select(F.col("word").alias("rare"), "n", "after"), "rare", "left").join(places, "place")
    followed = F.coalesce(F.try_element_at("after", F.col("before")) - DISCOUNT, F.lit(0.0))
    inside = F.coalesce(F.col("own") * followed + F.col("spare") * (F.col("n") - DISCOUNT), F.col("unknown"))
    summed = looked_up.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
        F.sum(F.log10(inside)).alias("rare_score"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(summed, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + zero("rare_known")).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base") - F.col("n_tokens") * F.lit(float(np.log10(total["tokens"] + total["words"] + 1)))).alias("base_score"),
        (F.col("score") + zero("rare_score")).alias("score"),
    )


def _scorer(sent):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = Tokens(split_words(batch["text"]))
            found, count, value = sent.value.look_up(tokens)
            rare = pa.array(np.concatenate([[0], np.cumsum(pool(np.add, (~found).astype(np.int64), tokens.first))]), pa.int32())
            place = (tokens.classes * CLASSES + tokens.before).astype(np.int32)
            lists = [pa.ListArray.from_arrays(rare, pa.array(x[~found])) for x in (tokens.hashes.view(np.int64), place)]
            known, base, value = (pa.array(pool(np.add, x, tokens.first)) for x in (found.astype(np.int64), np.log10(count + 1.0), value))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(tokens.first)), known, base, value, *lists], ["doc_id", "n_tokens", "n_known", "base", "score", "rare", "place"])

    return score


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold_is("doc_id", 7, 2)
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
