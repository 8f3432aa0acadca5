"""Phrases whose words stand together far more often than their parts apart, from exact counts over all texts.

Words are counted first; each gets a 64-bit id from its language and its letters. Then phrases are
counted, length by length. A phrase can only be frequent if all shorter ones in it are, so a phrase
is passed over where a bitmap of the frequent ones shows a gap. The bitmap may let a rare phrase
through, whose exact count then shows it, but never stops a frequent one.

Each task counts in a shallow trie over word ids with containers at its leaves. A container that
outgrows its room bursts into several, one for each next branch. When the trie is full, its largest
subtree is written out as a sorted run. Runs are cut at the prefixes by which phrases are dealt, so
that each prefix is merged by one task, a run at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raresignal.llm.bitmap import Bitmap
from raresignal.llm.words import IN_PIECES, PIECE_ENDS, Words, mix, run_hashes, slices, split_words
from raresignal.session import Scratch, materialize

UNKNOWN = "und"
LEAST = 30
LONGEST = 4
COVERED = 80  # percent of a phrase's occurrences that lie in one longer phrase
PER_LANGUAGE = 2000

ROOM = 1 << 20  # phrases that a task holds
BURST = 1 << 15  # phrases that a container holds
BRANCH_BITS = 4  # of a trie's node
PREFIX_WORDS = 1 << 16  # occurrences to which one prefix should come

_PIECE_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RUN = "width int, prefix long, ids binary, counts binary"


def merged(keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases (rows of `ids`) in order of their keys, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    differ = (ids[1:] != ids[:-1]).any(1)
    if (differ & ~new[1:]).any():  # different phrases with one key
        again = np.lexsort((*ids.T, keys))
        order, keys, ids = order[again], keys[again], ids[again]
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]).any(1)
    first = np.flatnonzero(new)
    return keys[first], ids[first], np.add.reduceat(counts[order], first) if len(first) else counts


def phrase_keys(ids: np.ndarray, width: int, prefix_bits: int) -> np.ndarray:
    """Keys of the runs of `width` words from each position on: the first bits tell all words but the last."""
    low = np.uint64(64 - prefix_bits)
    whole = run_hashes(ids, width)
    return (run_hashes(ids, width - 1)[: len(whole)] >> low << low) | (whole >> np.uint64(prefix_bits))


class PhraseTrie:
    """Counts of phrases of one length, by their keys.

    A leaf at some depth holds the phrases whose keys begin with the same `BRANCH_BITS` * depth
    bits, as arrays that are merged once they have outgrown `burst`. If that does not help, the
    leaf becomes a node with a leaf for each next branch.
    """

    def __init__(self, width: int, prefix_bits: int, room: int = ROOM, burst: int = BURST):
        self.width, self.prefix_bits, self.room, self.burst = width, prefix_bits, room, burst
        self.begins, self.leaves, self.depths, self.sizes = [], [], [], []
        self._grow(0, np.uint64(0), 1)

    def _grow(self, at: int, begin: np.uint64, depth: int) -> None:
        step = np.uint64(1 << (64 - BRANCH_BITS * depth))
        branches = 1 << BRANCH_BITS
        self.begins[at:at] = [begin + np.uint64(i) * step for i in range(branches)]
        self.leaves[at:at] = [[] for _ in range(branches)]
        self.depths[at:at] = [depth] * branches
        self.sizes[at:at] = [0] * branches

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        """Count phrases; yields the runs of subtrees for which there is no more room."""
        self._place(*merged(keys, ids, counts))
        while sum(self.sizes) > self.room:
            subtree = np.array(self.begins, np.uint64) >> np.uint64(64 - BRANCH_BITS)
            largest = np.bincount(subtree.astype(np.int64), self.sizes).argmax()
            yield from self.spill(np.flatnonzero(subtree == largest))

    def _place(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        cuts = np.append(np.searchsorted(keys, np.array(self.begins, np.uint64)), len(keys))
        for leaf in np.flatnonzero(np.diff(cuts))[::-1]:
            part = slice(cuts[leaf], cuts[leaf + 1])
            self.leaves[leaf].append((keys[part], ids[part], counts[part]))
            self.sizes[leaf] += part.stop - part.start
            if self.sizes[leaf] > self.burst:
                held = self._merge(leaf)
                if self.sizes[leaf] > self.burst // 2 and BRANCH_BITS * self.depths[leaf] < 32:
                    begin, depth = self.begins[leaf], self.depths[leaf]
                    for column in (self.begins, self.leaves, self.depths, self.sizes):
                        del column[leaf]
                    self._grow(leaf, begin, depth + 1)
                    self._place(*held)

    def _merge(self, leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        held = merged(*(np.concatenate(c) for c in zip(*self.leaves[leaf], strict=True)))
        self.leaves[leaf], self.sizes[leaf] = [held], len(held[0])
        return held

    def spill(self, leaves: np.ndarray | None = None) -> Iterator[tuple]:
        """Sorted runs (width, prefix, word ids, counts) of some leaves, or all, which are then empty."""
        for leaf in range(len(self.leaves)) if leaves is None else leaves:
            if self.leaves[leaf]:
                keys, ids, counts = self._merge(leaf)
                prefix = keys >> np.uint64(64 - self.prefix_bits)
                cuts = np.flatnonzero(np.diff(prefix, prepend=prefix[0] + np.uint64(1), append=prefix[-1] + np.uint64(1)))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    yield self.width, int(prefix[a]), ids[a:b].tobytes(), counts[a:b].tobytes()
                self.leaves[leaf], self.sizes[leaf] = [], 0


def _word_ids(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, their ids, and for each word whether the next one follows in the same piece."""
    words = split_words(batch["text"], IN_PIECES)
    text = words.text_of_word
    ids = mix(words.hashes + mix(batch["lang_hash"].to_numpy().view(np.uint64))[text])
    piece = np.cumsum(_PIECE_ENDS[words.data])[words.starts] if len(ids) else np.zeros(0, np.int64)
    follows = np.zeros(len(ids), bool)
    follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return words, ids, follows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, ids, _ = _word_ids(batch)
        found, first, counts = np.unique(ids, return_index=True, return_counts=True)
        length = words.ends[first] - words.starts[first]
        offsets = np.concatenate([[0], np.cumsum(length)])
        letters = _LOWER[words.data[np.arange(offsets[-1]) + np.repeat(words.starts[first] - offsets[:-1], length)]]
        text = pa.Array.from_buffers(pa.large_string(), len(found), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
        lang = batch["lang"].take(pa.array(words.text_of_word[first]))
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), lang, text.cast(pa.string()), pa.array(counts)], ["id", "lang", "word", "f"])


def _count_phrases(sent, known_width: int, widths: range, prefix_bits: int, room: int):
    """Runs of the phrases of some lengths in which all phrases of `known_width` words may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = {n: PhraseTrie(n, prefix_bits, room // len(widths)) for n in widths}
        for batch in slices(batches):
            _, ids, follows = _word_ids(batch)
            known = np.zeros(len(ids) + 1, bool)
            hashes = ids if known_width == 1 else run_hashes(ids, known_width)
            known[: len(hashes)] = sent.value(hashes)
            for n, trie in tries.items():
                if len(ids) < n:
                    continue
                places = len(ids) - n + 1
                here = np.ones(places, bool)
                for k in range(n - 1):
                    here &= follows[k : k + places]
                for k in range(n - known_width + 1):
                    here &= known[k : k + places]
                at = np.flatnonzero(here)
                phrases = ids[at[:, None] + np.arange(n)]
                yield from _rows(trie.add(phrase_keys(ids, n, prefix_bits)[at], phrases, np.ones(len(at), np.int64)))
        for trie in tries.values():
            yield from _rows(trie.spill())

    return run


def _rows(runs: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*runs, strict=True))
    if columns:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["width", "prefix", "ids", "counts"])


def _merge_runs(least: int, room: int):
    """Phrases that the runs of their prefix count at least so often together."""

    def frequent(held: list, width: int) -> Iterator[pa.RecordBatch]:
        hashes, ids, counts = merged(*(np.concatenate(c) for c in zip(*held, strict=True)))
        often = counts >= least
        lists = pa.ListArray.from_arrays(pa.array(np.arange(often.sum() + 1) * width, pa.int32()), pa.array(ids[often].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([lists, pa.array(counts[often]), pa.array(hashes[often].view(np.int64))], ["ids", "f", "hash"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, waiting = None, [], 0
        for batch in batches:
            for width, prefix, ids, counts in zip(*(batch[c] for c in ("width", "prefix", "ids", "counts")), strict=True):
                width, prefix = width.as_py(), prefix.as_py()
                if held and (width, prefix) != current:
                    yield from frequent(held, current[0])
                    held, waiting = [], 0
                current = width, prefix
                ids = np.frombuffer(ids.as_buffer(), np.uint64)
                held.append((run_hashes(ids, width)[::width], ids.reshape(-1, width), np.frombuffer(counts.as_buffer(), np.int64)))
                waiting += len(ids) // width
                if waiting > room:
                    held, waiting = [merged(*(np.concatenate(c) for c in zip(*held, strict=True)))], 0
        if held:
            yield from frequent(held, current[0])

    return run


def frequent_phrases(docs: DataFrame, scratch: Scratch, *, least: int = LEAST, longest: int = LONGEST, room: int = ROOM) -> tuple[DataFrame, DataFrame]:
    """All words (id, lang, word, f), and the phrases of 2 to `longest` words that occur at least `least` times (ids, f)."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    found = texts.mapInArrow(_count_words, "id long, lang string, word string, f long")
    words = scratch.store(found.groupBy("id", "lang", "word").agg(F.sum("f").alias("f")))
    total = words.agg(F.sum("f")).first()[0] or 0
    prefix_bits = min(20, max(4, (total // PREFIX_WORDS).bit_length()))
    frequent, known_width, phrases = words.where(F.col("f") >= least).select(F.col("id").alias("hash")), 1, None
    for widths in (range(2, 3), range(3, longest + 1)):
        if len(widths):
            sent = docs.sparkSession.sparkContext.broadcast(Bitmap(frequent))
            runs = texts.select("text", "lang_hash").mapInArrow(_count_phrases(sent, known_width, widths, prefix_bits, room), _RUN)
            dealt = runs.repartition("width", "prefix").sortWithinPartitions("width", "prefix")
            frequent = scratch.store(dealt.mapInArrow(_merge_runs(least, room), "ids array<long>, f long, hash long"))
            phrases, known_width = frequent if phrases is None else phrases.unionAll(frequent), 2
    return words, phrases.drop("hash")


def collocations(
    docs: DataFrame, *, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED, per_language: int = PER_LANGUAGE, room: int = ROOM
) -> DataFrame:
    """The `per_language` best phrases of each language in `docs` (text, lang).

    A phrase has 2 to `longest` words of one piece of text; pieces end at `.,;:!?` and line breaks.
    Its score compares its count a with those of two parts that make it up, l and r:
    floor(2000000 * a / (l + r)), at the cut that gives the least score, the earliest of several. A
    phrase is left out if one longer phrase covers `covered` percent of its occurrences. Returns
    lang, rank, phrase, a, l, r, n (all words of the language) and score; ties go to the larger a,
    then to the phrase that comes first. Only A-Z are put in lower case. NULL languages count as
    `und`; NULL and empty texts have no words. Repeated rows count each time.
    """
    with Scratch(docs.sparkSession) as scratch:
        words, phrases = frequent_phrases(docs, scratch, least=least, longest=longest, room=room)
        return materialize(_ranked(words, phrases, covered, per_language), cache=False)


def _ranked(words: DataFrame, phrases: DataFrame, covered: int, per_language: int) -> DataFrame:
    part = lambda begin, length: F.slice("ids", begin + 1, length)
    n = F.size("ids")
    inside = F.flatten(F.transform(F.sequence(F.lit(2), n - 1), lambda m: F.transform(F.sequence(F.lit(0), n - m), lambda i: part(i, m))))
    around = phrases.where(n > 2).select(F.explode(inside).alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("around"))
    big = lambda c: F.col(c).cast("decimal(30,0)")
    kept = phrases.join(around, "ids", "left").where(F.col("around").isNull() | (100 * big("around") < covered * big("f"))).select("ids", F.col("f").alias("a"))

    counts = words.select(F.array("id").alias("ids"), "f").unionAll(phrases)
    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), n - 1)).alias("k"))
    cuts = cuts.select("ids", "a", "k", part(F.lit(0), F.col("k")).alias("left"), part(F.col("k"), n - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select(F.col("ids").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("ids").alias("right"), F.col("f").alias("r")), "right")
    score = F.expr("(CAST(a AS DECIMAL(30,0)) * 2000000) DIV (CAST(l AS DECIMAL(30,0)) + r)")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spelled = scored.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("ids", "a", "cut", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = (F.desc("score"), F.desc("a"), "phrase")
    dealt = spelled.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))  # so that no task ranks a whole language
    first = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= per_language)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= per_language)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
