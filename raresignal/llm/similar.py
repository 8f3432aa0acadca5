"""Documents that share most of their shingles: an exact Jaccard join of sets of any size.

Small and large sets are found in different ways. A small set lists all its subsets of the sizes
that a similar set must share with it; similar sets have such a subset in common. A large set
would have far too many. Its shingles are dealt by hash into a number of parts just above the
number of shingles in which similar sets can differ, so some part is equal in both; inverted
lists hold the sets by the content of their parts. The fullest parts are taken, which few other
sets share. The boundary is the size from which listing subsets costs more than scanning lists.

Copies in great number share every list, so lists are never expanded into all pairs. Each set is
first compared with the first and the last of its list, which joins copies into components. Only
sets of one list that are then still in different components are compared with each other, seldom more
than once for all the lists they share, and only if their bitmaps (parities of hashed shingles, which
bound the difference from below) allow it. Each member of a list brings a short bitmap and its first few
lists only, so that what is sent grows with the lists. What remains is compared shingle by shingle.

Links are counted last, if asked for. Both sets of a link are in one component, so the sets of each
component are compared with each other, in blocks whose shared shingles are one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.bitmap import Bitmap
from raresignal.llm.components import components
from raresignal.llm.words import mix, shingles, slices, split_words
from raresignal.session import Scratch, materialize

WIDTH = 4
SIMILARITY = 85  # percent
SCAN_COST = 5  # of one inverted list, where listing one subset costs 1
MAP_WORDS = 32  # 64-bit words of a bitmap
SHORT_WORDS = 8  # of its short form, which tells most sets of up to a thousand shingles apart
FIRST_LISTS = 4  # of a set, by which most pairs are told that meet in an earlier list too
BLOCK_SHINGLES = 400_000  # of the sets that are compared with each other at once: 3 MB
FILTER_SLOTS = 1 << 22

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Scheme:
    """Keys of sets, such that two sets with Jaccard similarity of `percent` or more share one."""

    def __init__(self, percent: int = SIMILARITY, scan_cost: int = SCAN_COST):
        if not 50 < percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")
        self.percent = percent
        self.boundary = 1
        while self._subsets(self.boundary + 1, self.boundary + 1) <= scan_cost * (self.difference(self.boundary + 1) + 1):
            self.boundary += 1

    def least(self, n: int) -> int:
        """Size of the smallest set that can be similar to one of size n."""
        return -(-self.percent * n // 100)

    def shared(self, n: int, m: int) -> int:
        """Shingles that similar sets of sizes n and m have in common at least."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def difference(self, n: int) -> int:
        """Shingles at most that are in only one of two similar sets, one of them of size n."""
        return (100 - self.percent) * (n + n * 100 // self.percent) // (100 + self.percent)

    @cache
    def subset_sizes(self, n: int, boundary: int) -> list[int]:
        """Sizes of subsets through which a set of size n meets others, the smaller not above the boundary."""
        larger = range(n, n * 100 // self.percent + 1) if n <= boundary else ()
        return sorted({self.shared(n, m) for m in larger} | {self.shared(k, n) for k in range(self.least(n), min(n, boundary) + 1)})

    def _subsets(self, n: int, boundary: int) -> int:
        return sum(comb(n, c) for c in self.subset_sizes(n, boundary))

    def keys(self, found: np.ndarray) -> np.ndarray:
        """Keys of one set, given as sorted distinct hashes."""
        n = len(found)
        mixed, keys = mix(found + _ODD), []
        for size in self.subset_sizes(n, self.boundary) if n else ():
            keys.append(mix(mixed[_places(n, size)].sum(1, dtype=np.uint64) + np.uint64(size)))
        if n > self.boundary:
            differ, short = self.difference(n), False
            for level in {max(self.least(n), self.boundary + 1).bit_length(), n.bit_length()}:
                parts = max(1, -(-289 * (100 - self.percent) * 2**level // (2 * self.percent**2)))  # about 1.4 times the difference at least
                part = found % np.uint64(parts)
                order = np.argsort(part)
                begin = np.flatnonzero(np.diff(part[order], prepend=np.uint64(parts)))
                key = mix(np.add.reduceat(mixed[order], begin) + (part[order[begin]] + np.uint64(level << 40)) * _ODD)
                size = np.diff(begin, append=n)
                keys.append(key[np.lexsort((key, -size))[: differ + 1]])
                short |= len(key) <= differ
            if short:  # too many parts are empty: also lists by single shingles, in order of their hashes
                keys.append(mix(found[: n - self.least(n) + 1] ^ _ODD))
        return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


@cache
def _places(n: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(n), size)), np.int64)


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    found, first = shingles(split_words(texts), width)
    return [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _describe(width: int, scheme: Scheme):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch["text"], width)
            keys = [scheme.keys(x) for x in sets]
            bitmap = np.zeros((len(sets), MAP_WORDS), np.int64)
            for i, x in enumerate(sets):
                bit = np.bincount((mix(x) & np.uint64(64 * MAP_WORDS - 1)).astype(np.int64), minlength=64 * MAP_WORDS)
                bitmap[i] = np.packbits((bit & 1).astype(np.uint8)).view(np.int64)
            total = lambda seed: pa.array(np.array([mix(x + np.uint64(seed)).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64))
            ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))
            columns = {"doc_id": batch["doc_id"], "n": pa.array([len(x) for x in sets], pa.int64()), "s": total(1), "t": total(2), "keys": lists}
            yield pa.RecordBatch.from_pydict(columns | {f"m{k}": pa.array(bitmap[:, k]) for k in range(MAP_WORDS)})

    return describe


def similar_groups(docs: DataFrame, *, width: int = WIDTH, percent: int = SIMILARITY, count_links: bool = True) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id and, with `count_links`, n_links.

    A text's set holds its runs of `width` words; a shorter text is one run. component_id is the
    smallest doc_id reachable over links, itself included; n_links counts all other texts, each
    with its copies once, that are linked with its text. NULL and empty texts have no shingles and no links, nor do rows
    without doc_id, whose component is NULL. Rows of one doc_id are one document.
    """
    with Scratch(docs.sparkSession) as scratch:
        return materialize(_groups(docs, width, Scheme(percent), scratch, count_links), cache=False)


def _groups(docs: DataFrame, width: int, scheme: Scheme, scratch: Scratch, count_links: bool) -> DataFrame:
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = dict(plain.dtypes)["doc_id"]
    maps = ", ".join(f"m{k} long" for k in range(MAP_WORDS))
    sets = scratch.store(plain.mapInArrow(_describe(width, scheme), f"doc_id {id_type}, n long, s long, t long, keys array<long>, {maps}"))

    full = sets.where("n > 0 AND doc_id IS NOT NULL")
    first = full.groupBy("s", "t").agg(F.min("doc_id").alias("node"))
    rows = scratch.store(sets.select("doc_id", "n", "s", "t").join(first, ["s", "t"], "left").select("doc_id", "n", F.expr("IF(n > 0 AND doc_id IS NOT NULL, node, NULL)").alias("node")))
    same = rows.where("doc_id > node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")).distinct()
    nodes = rows.where("doc_id = node").select("node").distinct()
    keyed = scratch.store(full.drop("s", "t").withColumnRenamed("doc_id", "node").join(nodes, "node", "left_semi"))  # different sets
    scratch.drop(sets)

    members = keyed.select(F.explode("keys").alias("key"), "node")
    ends = members.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi"), F.count(F.lit(1)).alias("size")).where("lo < hi")
    ends = scratch.store(ends)
    long = ends.where("size > 2")
    between = keyed.select("node", "keys").mapInArrow(_members_of(Bitmap(long.select(F.col("key").alias("hash"))), docs), f"key long, node {id_type}")
    between = scratch.store(between.join(long.drop("size"), "key").where("lo < node AND node < hi"))
    texts = scratch.store(keyed.drop("keys").distinct())
    scratch.drop(keyed)
    tested = ends.select(F.col("lo").alias("a"), F.col("hi").alias("b")).unionAll(between.select("lo", "node")).unionAll(between.select("node", "hi"))
    links = _linked(plain, _possible(tested.distinct(), texts, scheme, scratch), width, scheme, scratch)

    group = components(links.unionAll(same), scratch)
    more = _checked(_apart(scratch.store(_open(between, group)), texts, scheme, scratch), texts, scheme, MAP_WORDS)
    links = _linked(plain, more, width, scheme, scratch)

    joined = group.where("node > component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    group = components(links.unionAll(joined), scratch)
    found = rows.join(group.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
    columns = ["doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")]
    if not count_links:
        return found.select(columns)
    sizes = rows.where("doc_id = node").groupBy("node").agg(F.max("n").alias("n"))
    count = _link_counts(plain, group.join(sizes, "node"), width, scheme, scratch).withColumnRenamed("node", "a")
    return found.join(count, F.col("node") == F.col("a"), "left").select(*columns, F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _link_counts(docs: DataFrame, members: DataFrame, width: int, scheme: Scheme, scratch: Scratch) -> DataFrame:
    """node and n_links, the number of other sets of its component that it is linked with.

    `members` holds different sets: node, component, n. Large components are dealt into blocks, and
    each pair of blocks is compared by itself.
    """
    blocks = F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")
    several = members.groupBy("component").agg(blocks, F.count(F.lit(1)).alias("sets")).where("sets > 1").drop("sets")
    placed = scratch.store(members.join(several, "component").select("node", "component", "blocks", F.expr("CAST(pmod(xxhash64(node), blocks) AS INT)").alias("part")))
    sets = _sets_of(docs, placed.select("node"), width).distinct().join(placed, "node")
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = sets.select("node", "found", "component", "part", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))

    def count(table: pa.Table) -> pa.Table:
        part, low, high = table["part"].to_numpy(), table["x"][0].as_py(), table["y"][0].as_py()
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["found"]]
        x, y = np.flatnonzero(part == low), np.flatnonzero(part == high)
        linked = _links_between([sets[i] for i in x], [sets[i] for i in y], scheme.percent)
        if low == high:
            np.fill_diagonal(linked, False)
            at, n = x, linked.sum(1)
        else:
            at, n = np.concatenate([x, y]), np.concatenate([linked.sum(1), linked.sum(0)])
        return pa.table({"node": table["node"].combine_chunks().take(pa.array(at)), "n": pa.array(n.astype(np.int64))})

    kind = dict(docs.dtypes)["doc_id"]
    return pairs.groupBy("component", "x", "y").applyInArrow(count, f"node {kind}, n long").groupBy("node").agg(F.sum("n").alias("n_links"))


def _links_between(x: list[np.ndarray], y: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of x are similar to which of y."""
    sizes = np.array([len(s) for s in x + y])
    _, shingle, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *x, *y]), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    column = np.full(len(times), -1)
    column[shared] = np.arange(len(shared))
    column, owner = column[shingle], np.repeat(np.arange(len(sizes)), sizes)
    both = np.zeros((len(x), len(y)), np.float32)  # exact below 2**24 shingles
    order = np.argsort(column, kind="stable")
    for at in range(0, len(shared), 4096):
        some = order[slice(*np.searchsorted(column[order], [at, at + 4096]))]
        holds = np.zeros((len(sizes), min(4096, len(shared) - at)), np.float32)
        holds[owner[some], column[some] - at] = 1
        both += holds[: len(x)] @ holds[len(x) :].T
    return both.astype(np.int64) * (100 + percent) >= percent * (sizes[: len(x), None] + sizes[None, len(x) :])


def _open(members: DataFrame, group: DataFrame) -> DataFrame:
    """The members (key, node) of lists that hold several components, with their components."""
    members = members.select("key", "node").join(group, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    several = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
    return members.join(several, "key")


def _members_of(lists: Bitmap, docs: DataFrame):
    """Sets by their keys, leaving out most keys of other lists."""
    sent = docs.sparkSession.sparkContext.broadcast(lists)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy().view(np.uint64)
            kept = np.flatnonzero(sent.value(keys))
            of = np.repeat(np.arange(batch.num_rows), batch["keys"].value_lengths().to_numpy())[kept]
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), batch["node"].take(pa.array(of))], ["key", "node"])

    return run


def _may_be_similar(a: str, b: str, scheme: Scheme, words: int = MAP_WORDS) -> Column:
    """Whether sizes and bitmaps of two sets leave room for a link."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"{a}.m{k}").bitwiseXOR(F.col(f"{b}.m{k}"))) for k in range(words)))
    sizes = F.least(n, m) * 100 >= F.greatest(n, m) * scheme.percent
    return sizes & (differ * (100 + scheme.percent) <= (n + m) * (100 - scheme.percent))


def _short_maps(texts: DataFrame) -> DataFrame:
    folded = [reduce(Column.bitwiseXOR, (F.col(f"m{k}") for k in range(i, MAP_WORDS, SHORT_WORDS))).alias(f"m{i}") for i in range(SHORT_WORDS)]
    return texts.select("node", "n", *folded)


def _checked(pairs: DataFrame, maps: DataFrame, scheme: Scheme, words: int) -> DataFrame:
    """Pairs (a, b) that the bitmaps in `maps` leave room for."""
    x, y = maps.alias("x"), maps.alias("y")
    both = pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
    return both.where(_may_be_similar("x", "y", scheme, words)).select("a", "b").distinct()


def _possible(pairs: DataFrame, texts: DataFrame, scheme: Scheme, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) that bitmaps leave room for: most drop out by short ones, before whole ones are sent."""
    pairs = scratch.store(_checked(pairs, _short_maps(texts), scheme, SHORT_WORDS))
    return scratch.store(_checked(pairs, texts, scheme, MAP_WORDS))


def _apart(members: DataFrame, texts: DataFrame, scheme: Scheme, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of members (key, node, component) of one list that are in different components, if short bitmaps leave room for a link.

    A pair is left out where both know an earlier list that they share; it is found there.
    """
    lists = members.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("key")), 1, FIRST_LISTS).alias("lists"))
    members = scratch.store(members.join(lists.join(_short_maps(texts), "node"), "node"))
    x, y = members.alias("x"), members.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.node") < F.col("y.node"))
    earlier = F.coalesce(F.array_min(F.array_intersect("x.lists", "y.lists")) < F.col("x.key"), F.lit(False))
    found = x.join(y, apart & _may_be_similar("x", "y", scheme, SHORT_WORDS) & ~earlier)
    return scratch.store(found.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def _sets_of(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """node and found, the hashed shingles, of documents with a doc_id in `nodes` and of a few others."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_SLOTS)).cast("int").alias("slot")
    used = np.zeros(FILTER_SLOTS, bool)  # spares most other texts the way to the join
    used[nodes.select(slot("node")).distinct().toArrow()["slot"].to_numpy()] = True
    sent = docs.sparkSession.sparkContext.broadcast(used)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(sent.value[batch["slot"].to_numpy()]))
            for part in slices([batch]):
                values = [x.tobytes() for x in _sets(part["text"], width)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(values, pa.binary())], ["node", "found"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", slot("doc_id")).mapInArrow(gather, f"node {kind}, found binary")


def _linked(docs: DataFrame, pairs: DataFrame, width: int, scheme: Scheme, scratch: Scratch) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar, compared shingle by shingle."""
    pairs = scratch.store(pairs)
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= scheme.percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = dict(docs.dtypes)["doc_id"]
    nodes = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b"))
    found = scratch.store(_sets_of(docs, nodes, width).distinct())
    both = pairs.join(found.select(F.col("node").alias("a"), F.col("found").alias("x")), "a").join(found.select(F.col("node").alias("b"), F.col("found").alias("y")), "b")
    links = scratch.store(both.select("a", "b", "x", "y").mapInArrow(compare, f"a {kind}, b {kind}").distinct())
    scratch.drop(pairs, found)
    return links


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85% or more."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
