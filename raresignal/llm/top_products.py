"""Exact search for the largest inner products, block by block, best blocks first.

The rows are put in order of the signs of their components, so that like vectors adjoin, and are cut
into blocks. A block keeps its vectors and, for each component, the largest and the smallest value
in it. From these follows a bound for each query: no vector of the block can score higher. A query
takes blocks in descending order of its bounds, and stops at the first whose bound is below its k-th
best score so far. What it skips cannot change its result, so the search is exact.

Blocks are dealt into shards of bounded size. All queries go to each shard, also in blocks, and
stream past it, so a task holds one shard and one block of queries whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raresignal.llm.vectors import all_finite, common_width, matrix, packed, unpacked, whole_numbers
from raresignal.session import materialize

SCALE = 1024
BLOCK_ROWS = 256
SHARD_BYTES = 64 << 20

_BLOCK = "ids binary, x binary, low binary, high binary"


def top_products(vectors: DataFrame, is_query: Column, *, k: int = 10, scale: int = SCALE, block_rows: int = BLOCK_ROWS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The k rows of `vectors` (vec_id long, embedding) with the largest inner products for each row in `is_query`.

    Components count as floor(scale * x). Returns query_id, rank (from 1), vec_id and score (long);
    ties go to the smaller vec_id, and a query never finds its own vec_id. Rows without vec_id, with
    no vector or a NULL or non-finite component, or of another length than most take no part. A
    vec_id that is repeated counts as often as it appears. Components are kept within a limit that
    lets no score overflow: above 2 ** 27 for 64 of them.
    """
    spark = vectors.sparkSession
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    known = known.where(F.col("vec_id").isNotNull() & all_finite("embedding"))
    width = common_width(known, "embedding")
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = known.where(F.size("embedding") == width)
    signs = F.array_join(F.transform("embedding", lambda x: F.when(x < 0, "0").otherwise("1")), "")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            x = whole_numbers(matrix(batch["embedding"]), scale, isqrt((1 << 62) // width)) if len(ids) else np.zeros((0, width))
            for at in range(0, len(ids), block_rows):
                part = x[at : at + block_rows]
                columns = ids[at : at + block_rows][None], part[None], part.min(0)[None], part.max(0)[None]
                yield pa.RecordBatch.from_arrays([packed(c) for c in columns], ["ids", "x", "low", "high"])

    def blocks(rows: DataFrame) -> DataFrame:
        near = rows.select("vec_id", "embedding", signs.alias("signs"))
        near = near.repartitionByRange("signs", "vec_id").sortWithinPartitions("signs", "vec_id")
        return materialize(near.select("vec_id", "embedding").mapInArrow(pack, _BLOCK), cache=False)

    index, queries = blocks(known), blocks(known.where("is_query"))
    size = index.count() * block_rows * width * 8
    shards = max(2 * spark.sparkContext.defaultParallelism, -(-size // shard_bytes))
    index = index.select(F.pmod(F.xxhash64("ids"), F.lit(shards)).alias("shard"), F.lit(0).alias("turn"), "*")
    queries = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"), F.lit(1).alias("turn"), "*")
    dealt = index.unionAll(queries).repartition(shards, "shard").sortWithinPartitions("shard", "turn")
    found = dealt.mapInArrow(_search(width, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(width: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks, shard = None, [], None
        for batch in batches:
            number, turn = batch["shard"].to_numpy(), batch["turn"].to_numpy()
            for i in range(batch.num_rows):
                if number[i] != current:
                    current, blocks, shard = number[i], [], None
                row = batch.slice(i, 1)
                ids, x = unpacked(row["ids"], np.int64, -1)[0], unpacked(row["x"], np.float64, -1, width)[0]
                if turn[i] == 0:
                    blocks.append((ids, x, unpacked(row["low"], np.float64, width)[0], unpacked(row["high"], np.float64, width)[0]))
                elif blocks:
                    shard = shard or Shard(*map(list, zip(*blocks, strict=True)))
                    best = shard.best(ids, x, k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"])

    return search


class Shard:
    """Blocks of vectors with the bounds of their components."""

    def __init__(self, ids: list[np.ndarray], vectors: list[np.ndarray], low: list[np.ndarray], high: list[np.ndarray]):
        self.ids, self.vectors, self.low, self.high = ids, vectors, np.stack(low), np.stack(high)
        self.scored = 0  # pairs of a query and a vector

    def best(self, of: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of the query, vec_id and score of the k best for each query, whose own ids are `of`."""
        bound = inner(np.maximum(queries, 0), self.high) + inner(np.minimum(queries, 0), self.low)
        order = np.argsort(-bound, axis=1, kind="stable")
        bound = np.take_along_axis(bound, order, axis=1)
        least = np.full(len(of), np.iinfo(np.int64).min)  # the k-th best score so far
        held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, step = 0, 1
        while done < order.shape[1]:
            open_ = np.flatnonzero(bound[:, done] >= least)
            if not len(open_):
                break
            # Each query takes its next few blocks; those that take the same one are scored together.
            wanted = bound[open_, done : done + step] >= least[open_, None]
            asks, place = np.nonzero(wanted)
            block = order[open_[asks], done + place]
            by_block = np.argsort(block, kind="stable")
            found = [held]
            for rows in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
                found.append(self._score(int(block[rows[0]]), open_[asks[rows]], of, queries, least, k))
            held = k_best(*(np.concatenate(c) for c in zip(*found, strict=True)), k)
            full = np.flatnonzero(np.bincount(held[0], minlength=len(of)) >= k)
            least[full] = held[2][np.searchsorted(held[0], full, side="right") - 1]
            done, step = done + step, 2 * step
        return held

    def _score(self, block: int, asked: np.ndarray, of: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = self.ids[block]
        self.scored += len(asked) * len(ids)
        near = inner(queries[asked], self.vectors[block])
        other = ids[None] != of[asked][:, None]
        worst = least[asked]
        if len(ids) > k:  # nothing below the block's own k-th best matters, the query itself left out
            near_others = np.where(other, near, near.min() - 1)
            worst = np.maximum(worst, np.partition(near_others, -k, axis=1)[:, -k])
        i, j = np.nonzero(other & (near >= worst[:, None]))
        return asked[i], ids[j], near[i, j].astype(np.int64)


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows that hold whole numbers: as doubles as long as these are exact, else as integers."""
    if len(a) and len(b) and np.abs(a).sum(1).max() * np.abs(b).max() >= 2**52:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return a @ b.T


def k_best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to smaller ids, in order of query and rank."""
    order = np.lexsort((ids, -score, query))
    placed = query[order]
    order = order[np.arange(len(placed)) - np.searchsorted(placed, placed) < k]
    return query[order], ids[order], score[order]


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth one."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
