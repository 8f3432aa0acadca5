"""Benchmark passages in training texts: find them, and remove the documents that hold them.

Every run of ten consecutive words of a benchmark item is a window; an item with fewer words
is one window. The windows' hashes go to all tasks, which slide over each whole text and
compare the words themselves wherever a hash occurs. Words are runs of ASCII letters and digits
and of any non-ASCII characters, with A-Z in lower case.

The benchmark is read in blocks of bounded size. Each further block is one more pass over the
texts within the same stage, so a large benchmark needs no larger tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.words import ALPHANUMERIC, Words, result, result_type, run_hashes, slices, split_words, texts_of

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_HITS = "spans array<struct<first: int, last: int>>, items array<string>"


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES, with_row: bool = False
) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, n_hit, spans, items.

    spans: the hit words as ranges of word positions, last one included, in order; items: ids of
    the `benchmark` rows (item_id, text) with a window in the text, as sorted distinct strings.
    n_hit counts the words in spans. NULL and empty texts have no words. Items without words match
    nothing; the words of an item without an id count as hit, but it is not in items. With `with_row`,
    the struct column `row` holds the columns of `docs`.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = texts_of(docs, with_row)
    found = found.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast("array<struct<first: int, last: int>>"), "items": F.lit(None).cast("array<string>")})
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        windows = spark.sparkContext.broadcast(_windows(block.toArrow(), window))
        last = k == blocks - 1
        schema = f"{'' if last else 'text string, '}n_words long, {_HITS}"
        found = found.mapInArrow(_scanner(windows, last), result_type(found, schema))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items", *(["row"] if with_row else []))


def _windows(items: pa.Table, window: int) -> dict[int, tuple[np.ndarray, dict]]:
    """By number of words: sorted hashes, and for each hash the windows' texts with their items."""
    found: dict[int, dict] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    words = split_words(items["text"], ALPHANUMERIC)
    for i, item in enumerate(items["item_id"].to_pylist()):
        first, last = words.first[i : i + 2]
        width = min(window, last - first)
        if width:
            for at, h in enumerate(run_hashes(words.hashes[first:last], width).tolist(), first):
                found[int(width)][h][_text(words, at, width)].add(item)
    plain = {n: {h: dict(texts) for h, texts in by.items()} for n, by in found.items()}
    return {n: (np.array(sorted(by), np.uint64), by) for n, by in plain.items()}


def _text(words: Words, at: int, width: int) -> bytes:
    return b" ".join(words.word(i) for i in range(at, at + width))


def _scanner(windows, last: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            hit = np.zeros(len(words.hashes) + 1, np.int32)  # how many more windows cover a word than the one before
            items = [set(x or ()) for x in batch["items"].to_pylist()]
            for i, spans in enumerate(batch["spans"].to_pylist()):
                for span in spans or ():
                    hit[words.first[i] + span["first"]] += 1
                    hit[words.first[i] + span["last"] + 1] -= 1
            text_of = words.text_of_word
            for width, (hashes, texts) in windows.value.items():
                runs = run_hashes(words.hashes, width)
                at = np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)
                for i in np.flatnonzero((hashes[at] == runs) & (text_of[: len(runs)] == text_of[width - 1 :])).tolist():
                    ids = texts[int(runs[i])].get(_text(words, i, width))
                    if ids:
                        items[text_of[i]] |= ids - {None}
                        hit[i] += 1
                        hit[i + width] -= 1
            covered = np.cumsum(hit[:-1]) > 0
            new_text = np.zeros(len(covered) + 1, bool)
            new_text[words.first] = True
            before, after = np.concatenate([[False], covered[:-1]]), np.concatenate([covered[1:], [False]])
            begin = np.flatnonzero(covered & (~before | new_text[:-1]))
            end = np.flatnonzero(covered & (~after | new_text[1:]))
            base = words.first[text_of[begin]]
            spans = pa.StructArray.from_arrays([pa.array(x - base, pa.int32()) for x in (begin, end)], ["first", "last"])
            columns = {
                "text": batch["text"],
                "n_words": pa.array(words.counts, pa.int64()),
                "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, words.first), pa.int32()), spans),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            if last:
                del columns["text"]
            yield result(batch, columns)

    return scan


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words it shares with benchmark passages, and a digest of the items."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
