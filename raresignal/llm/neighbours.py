"""Nearest neighbours by cosine, searched in the partitions that a learned router names.

The router comes from a bounded sample of the vectors. The sample's neighbour graph is cut into
equally large parts, each cut halving a part along the slowest mode of its graph, so that few
neighbours are separated. A small network learns which part a vector belongs to. It then
gives every vector of the table its likeliest part, and every query the several likeliest ones.
How many is measured on the sample: as many as it takes to find nearly all true neighbours there.
Neighbours in the whole table lie closer together than in a sample, so more of them are found.

Queries go to the tasks in blocks of bounded size. A task compares a block with its own rows, part
by part, and returns its best few for each query; exact cosines decide among all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raresignal.llm.labelled import Adam
from raresignal.session import materialize

SAMPLE = 8192  # vectors that the router is fitted on
PARTS = 32
GRAPH_NEIGHBOURS = 10
RECALL = 0.97  # of neighbours within the sample
BLOCK_BYTES = 32 << 20
TILE = 256  # queries compared at once


@dataclass
class Router:
    layers: dict[str, np.ndarray]
    probes: int = 1  # parts searched for each query

    def scores(self, unit: np.ndarray) -> np.ndarray:
        hidden = np.maximum(unit @ self.layers["in"] + self.layers["in_bias"], 0)
        return hidden @ self.layers["out"] + self.layers["out_bias"]

    def routes(self, unit: np.ndarray) -> np.ndarray:
        """Whether each query (row) searches each part (column)."""
        score = self.scores(unit)
        order = np.argsort(-score, axis=1, kind="stable")[:, : self.probes]
        chosen = np.zeros(score.shape, bool)
        np.put_along_axis(chosen, order, True, axis=1)
        return chosen


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # squares of very large or small components stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's k nearest other rows."""
    found = np.empty((len(unit), k), np.int64)
    for at in range(0, len(unit), 1024):
        near = unit[at : at + 1024] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found[at : at + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return found


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Part of each node; `parts`, a power of two, are equally large to within one node."""
    random, part = np.random.default_rng(seed), np.zeros(len(graph), np.int64)
    for _ in range(parts.bit_length() - 1):
        a = np.repeat(np.arange(len(graph)), graph.shape[1])
        b = graph.ravel()
        inside = part[a] == part[b]
        a, b = np.concatenate([a[inside], b[inside]]), np.concatenate([b[inside], a[inside]])
        degree = np.bincount(a, minlength=len(graph)) + 1.0
        size = np.bincount(part)
        mode = random.normal(size=len(graph))
        for _ in range(60):  # the slowest mode but the constant one, in all parts at once
            mode = (mode + np.bincount(a, mode[b], len(graph))) / degree
            mode -= (np.bincount(part, mode * degree) / np.bincount(part, degree))[part]
            mode /= np.sqrt(np.bincount(part, mode**2) / size + 1e-30)[part]
        order = np.lexsort((mode, part))
        begin = np.cumsum(size) - size
        place = np.empty(len(graph), np.int64)
        place[order] = np.arange(len(graph))
        part = part * 2 + (place - begin[part] >= (size[part] + 1) // 2)
    return part


def fit_router(vectors: np.ndarray, *, parts: int = PARTS, recall: float = RECALL, steps: int = 1500, batch: int = 256, seed: int = 0) -> Router:
    """Learn the parts of a sample of vectors, one a row, and how many of them to search."""
    random, unit = np.random.default_rng(seed), _unit(vectors)
    while parts > 1 and len(unit) < 32 * parts:
        parts //= 2
    width, hidden = unit.shape[1], 64
    layers = {"in": random.normal(0, 1, (width, hidden)), "in_bias": np.zeros(hidden), "out": np.zeros((hidden, parts)), "out_bias": np.zeros(parts)}
    router = Router(layers)
    if parts == 1:
        return router
    graph = neighbour_graph(unit, GRAPH_NEIGHBOURS)
    target, adam = np.eye(parts)[balanced_parts(graph, parts, seed)], Adam(layers, 0.01)
    for _ in range(steps):
        rows = random.integers(0, len(unit), batch)
        x = unit[rows]
        h = np.maximum(x @ layers["in"] + layers["in_bias"], 0)
        z = h @ layers["out"] + layers["out_bias"]
        p = np.exp(z - z.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - target[rows]) / batch
        back = (error @ layers["out"].T) * (h > 0)
        adam.step({"in": x.T @ back, "in_bias": back.sum(0), "out": h.T @ error, "out_bias": error.sum(0)})
    score = router.scores(unit)
    rank = np.argsort(np.argsort(-score, axis=1, kind="stable"), axis=1, kind="stable")
    needed = np.take_along_axis(rank, score.argmax(1)[graph[:, :5]], axis=1)
    router.probes = int(np.quantile(needed, recall, method="higher")) + 1
    return router


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 5, sample: int = SAMPLE, parts: int = PARTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The k nearest other rows found for the rows of `vectors` (vec_id, embedding) in `is_query`.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision; ties go to
    the smaller vec_id. Rows without vec_id, without a direction (see `usable`), or of another
    length than most take no part. Rows that share a vec_id count as one, with its best score, and
    never find each other.
    """
    spark = vectors.sparkSession
    known = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    known = known.where(F.col("vec_id").isNotNull() & usable("embedding"))
    kind = dict(known.dtypes)["vec_id"]
    lengths = known.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    known = known.where(F.size("embedding") == lengths["n"])

    fitted = known.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    router = spark.sparkContext.broadcast(fit_router(_matrix(fitted["embedding"]), parts=parts))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.value.scores(_unit(_matrix(batch["embedding"]))).argmax(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], [*batch.schema.names, "part"])

    index = materialize(known.mapInArrow(assign, f"vec_id {kind}, embedding {dict(known.dtypes)['embedding']}, is_query boolean, part int"), cache=False)
    queries = index.where("is_query")
    blocks = max(1, -(-queries.count() * lengths["n"] * 8 // block_bytes))
    found = None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).select("vec_id", "embedding").toArrow()
        if not len(block):
            continue
        sent = spark.sparkContext.broadcast((block["vec_id"].to_numpy(), _matrix(block["embedding"])))
        best = index.select("vec_id", "embedding", "part").mapInArrow(_searcher(sent, router, k), f"query_id {kind}, vec_id {kind}, score double")
        found = best if found is None else found.unionAll(best)
    if found is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(sent, router, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = sent.value
        unit = _unit(vectors)
        routes = router.value.routes(unit)
        held = np.zeros(0, np.int64), np.zeros(0, ids.dtype), np.zeros(0)  # query's place, vec_id, score
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, of, part = _distinct(_matrix(batch["embedding"]), batch["vec_id"].to_numpy(), k), batch["vec_id"].to_numpy(), batch["part"].to_numpy()
            found, x = [held], _unit(_matrix(batch["embedding"]))
            for p in np.unique(part[rows]):
                here, asked = rows[part[rows] == p], np.flatnonzero(routes[:, p])
                for at in range(0, len(asked), TILE):
                    q = asked[at : at + TILE]
                    near = unit[q] @ x[here].T
                    near[ids[q][:, None] == of[here][None]] = -np.inf
                    worst = np.partition(near, -k, axis=1)[:, -k] if len(here) > k else np.full(len(q), -2.0)
                    i, j = np.nonzero(near >= np.maximum(worst - 1e-12, -2)[:, None])
                    score = np.einsum("ij,ij->i", unit[q[i]], x[here[j]])  # alike for equal vectors, unlike a matrix product
                    found.append((q[i], of[here[j]], score))
            held = _best(*(np.concatenate(c) for c in zip(*found, strict=True)), k)
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "vec_id", "score"])

    return search


def _distinct(x: np.ndarray, of: np.ndarray, k: int) -> np.ndarray:
    """Rows without those copies of a vector that k + 1 others with smaller ids come before."""
    order = np.argsort(of, kind="stable")
    raw = np.ascontiguousarray(x[order] + 0.0).view(np.dtype((np.void, x.shape[1] * 8))).ravel()
    _, group = np.unique(raw, return_inverse=True)
    _, first = np.unique(np.stack([group, of[order]]), axis=1, return_index=True)  # a repeated row counts once
    order, group = order[first], group[first]
    begin = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    place = np.arange(len(group)) - np.repeat(begin, np.diff(begin, append=len(group)))
    return order[place <= k]


def _best(query: np.ndarray, of: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best different ids for each query."""
    order = np.lexsort((-score, of, query))
    query, of, score = query[order], of[order], score[order]
    first = np.ones(len(query), bool)
    first[1:] = (query[1:] != query[:-1]) | (of[1:] != of[:-1])
    query, of, score = query[first], of[first], score[first]
    order = np.lexsort((of, -score, query))
    query, of, score = query[order], of[order], score[order]
    begin = np.searchsorted(query, query)
    keep = np.arange(len(query)) - begin < k
    return query[keep], of[keep], score[keep]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
