"""Mix sources to target weights: how many words of each document a training mixture takes.

Words are allotted in equal blocks by Sainte-Laguë apportionment (each next block goes to the
highest quotient weight / (2 * blocks so far + 1)), first to the sources, then to the shards of
each source. Within a shard, documents follow each other in a seeded random order, and the
mixture takes the shard as often as its quota asks, the last time in part. Only the totals of
sources and of a bounded number of shards reach the driver; a large source has many shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raresignal.llm.words import slices, split_words
from raresignal.session import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARDS = 4096
SHARD_WORDS = 10_000


def apportion(weights: np.ndarray, blocks: int, most: np.ndarray) -> np.ndarray:
    """Blocks for each weight by highest quotients, none above its `most`.

    Rounding the exact shares is such an apportionment of some number of blocks near the one
    asked for; the highest quotients then get what is missing, or the lowest give back.
    """
    weights = np.asarray(weights, float)
    if not len(weights) or not weights.sum():
        return np.zeros(len(weights), np.int64)
    given = np.minimum(np.floor(weights / weights.sum() * blocks + 0.5).astype(np.int64), most)
    while (missing := blocks - int(given.sum())) > 0:
        quotient = np.where(given < most, weights / (2 * given + 1), 0)
        if not quotient.any():
            break
        free = quotient > 0
        step = int(missing * 0.5 / max(1, free.sum()))
        if step:  # far off, as after many limits: first an equal measure to all, by weight
            more = np.floor(np.where(free, weights, 0) / weights[free].sum() * missing * 0.5).astype(np.int64)
            if more.any():
                given = np.minimum(given + more, most)
                continue
        given[quotient.argmax()] += 1
    while given.sum() > blocks:
        given[np.where(given > 0, weights / np.maximum(2 * given - 1, 1), np.inf).argmin()] -= 1
    return given


def capped_targets(weights: np.ndarray, total: float, most: np.ndarray) -> np.ndarray:
    """Shares of the total by weight; what is above a limit is shared among the others anew."""
    target, free = np.zeros(len(weights)), np.ones(len(weights), bool)
    while free.any():
        target[free] = weights[free] / weights[free].sum() * max(0.0, total - target[~free].sum())
        over = free & (target > most)
        if not over.any():
            break
        target[over] = most[over]
        free &= ~over
    return target


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        size = pa.array(split_words(batch["text"]).counts, pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], size], ["doc_id", "source", "size"])


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """One row per row of `docs` (doc_id, text, source): doc_id, source, size, source_size, target, taken.

    size: words in the text, 0 for NULL. Sources in code-point order, NULL last, weigh `weights`,
    over and over, and share as many words as there are; none gets over `repeats` times its size.
    taken: how many of the document's words the mixture takes, repeats counted, at most `repeats`
    times its size. Equal input and seed give an equal mixture.
    """
    spark = docs.sparkSession
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"))
    sized = materialize(plain.mapInArrow(_sizes, f"doc_id {dict(plain.dtypes)['doc_id']}, source string, size long"), cache=False)
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    size = np.array([totals[s] for s in sources], float)
    target = capped_targets(np.resize(np.array(weights, float), len(sources)), size.sum(), repeats * size)
    shards = np.ceil(size / max(SHARD_WORDS, size.sum() / SHARDS)).clip(1)

    rows = [(s, int(n), float(t), int(k)) for s, n, t, k in zip(sources, size, target, shards, strict=True)]
    by_source = spark.createDataFrame(rows, "of string, source_size long, target double, shards long")
    dealt = sized.join(F.broadcast(by_source), sized.source.eqNullSafe(by_source.of)).drop("of")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards"))

    wanted = (target / shards)[target > 0]
    block = max(1, int(wanted.min() / 1000)) if len(wanted) else 1
    given = apportion(target, round(target.sum() / block), np.ceil(repeats * size / block).astype(np.int64))
    in_source: dict = {s: [] for s in sources}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("n")).orderBy("shard").collect():
        in_source[r["source"]].append((r["shard"], r["n"]))
    quotas = []
    for s, blocks in zip(sources, given, strict=True):
        n = np.array([n for _, n in in_source[s]], np.int64)
        quota = np.minimum(apportion(n, int(blocks), -(-repeats * n // block)) * block, repeats * n)
        quotas += [(s, k, int(q), int(m)) for (k, m), q in zip(in_source[s], quota, strict=True)]
    by_shard = spark.createDataFrame(quotas, "of string, part long, quota long, shard_size long")

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = dealt.withColumn("before", before)
    placed = placed.join(F.broadcast(by_shard), placed.source.eqNullSafe(by_shard.of) & (placed.shard == by_shard.part))
    whole = F.expr("IF(shard_size > 0, quota DIV shard_size, 0)")
    part = F.greatest(F.lit(0), F.least("size", F.col("quota") - whole * F.col("shard_size") - F.col("before")))
    return placed.select("doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture with weights 5, 2, 1 over the sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
