"""Words of whole texts as NumPy arrays, straight from the buffers of Arrow string columns.

Python tasks receive Arrow batches. A batch is cut into slices of a few megabytes (a longer
text is a slice of its own), and each slice becomes one array of 64-bit word hashes plus the
place where each text's words begin. All later work is array arithmetic over these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

#: Bytes of a word: anything but ASCII white space; or ASCII letters, digits and all of non-ASCII;
#: or anything but white space and the marks that end a piece of a sentence.
NOT_SPACE = "not space"
ALPHANUMERIC = "alphanumeric"
IN_PIECES = "in pieces"
PIECE_ENDS = b".,;:!?\n\v\f\r"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly over all 64 bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _letters(kind: str) -> np.ndarray:
    """A random number per byte, equal for A-Z and a-z, and 0 for bytes outside words."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)
    table[65:91] = table[97:123]
    return np.where(word_bytes(kind), table, np.uint64(0))


@cache
def word_bytes(kind: str) -> np.ndarray:
    byte = np.arange(256)
    if kind == NOT_SPACE:
        return ~((byte == 32) | ((byte >= 9) & (byte <= 13)))
    if kind == IN_PIECES:
        return ~np.isin(byte, list(b" \t" + PIECE_ENDS))
    alnum = ((byte >= 48) & (byte <= 57)) | ((byte >= 65) & (byte <= 90)) | ((byte >= 97) & (byte <= 122))
    return alnum | (byte >= 128)


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        base, size = 0xD1342543DE82EF95, max(n, SLICE_BYTES + 1)
        steps = [np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64))]
        for x in steps:
            x[0] = 1
        _powers = tuple(np.cumprod(x, dtype=np.uint64) for x in steps)
    return _powers


@dataclass
class Words:
    """Words of several texts: `hashes[first[i]:first[i + 1]]` are those of text i."""

    data: np.ndarray  # the texts' UTF-8 bytes, one text after the other
    offsets: np.ndarray  # where each text begins in data, and the end
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray  # just past each word's last byte
    hashes: np.ndarray  # of the words with A-Z in lower case
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def pieces(self) -> Iterator[Words]:
        """The same texts a few at a time, in order, so that work on a large sample stays small."""
        for i, j in _ranges(self.offsets):
            at, word = self.offsets[i], slice(self.first[i], self.first[j])
            yield Words(
                self.data[at : self.offsets[j]], self.offsets[i : j + 1] - at, self.starts[word] - at, self.ends[word] - at,
                self.hashes[word], self.first[i : j + 1] - self.first[i],
            )

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes().lower()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets of its rows; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """First text and end of runs of texts that hold about SLICE_BYTES together."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield at, end
        at = end


def split_words(column: pa.Array, kind: str = NOT_SPACE) -> Words:
    data, offsets = text_bytes(column)
    if len(data) <= 2 * SLICE_BYTES:
        return _split(data, offsets, kind)
    places, hashes = [], []
    for i, j in _ranges(offsets):
        part = _split(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], kind)
        places.append(np.stack([part.starts, part.ends]) + offsets[i])
        hashes.append(part.hashes)
    starts, ends = np.concatenate(places, axis=1)
    return Words(data, offsets, starts, ends, np.concatenate(hashes), np.searchsorted(starts, offsets))


def _split(data: np.ndarray, offsets: np.ndarray, kind: str) -> Words:
    inside = word_bytes(kind)[data]
    change = np.zeros(len(data) + 1, bool)
    if len(data):
        change[0], change[1:-1], change[-1] = inside[0], inside[1:] != inside[:-1], inside[-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    cut = np.unique(cut[inside[cut] & inside[cut - 1]]) if len(cut) else cut  # a word ends and another begins here
    edges = np.flatnonzero(change)
    starts, ends = np.sort(np.concatenate([edges[::2], cut])), np.sort(np.concatenate([edges[1::2], cut]))
    if len(starts):
        power, inverse = _power_tables(len(data) + 1)
        hashes = np.add.reduceat(_letters(kind)[data] * power[: len(data)], starts) * inverse[starts]
        hashes = mix(hashes + (ends - starts).astype(np.uint64) * _ODD)
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose texts hold about SLICE_BYTES, whole rows always."""
    for batch in batches:
        at, n = 0, batch.num_rows
        if not n:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        while at < n:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + SLICE_BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end


def texts_of(docs: DataFrame, with_row: bool = False) -> DataFrame:
    """doc_id and text; with `with_row` also all columns of `docs`, whatever their names, as `row`."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *([F.struct("*").alias("row")] if with_row else []))


def result_type(texts: DataFrame, columns: str) -> StructType:
    """Type of doc_id with more `columns`, and of `row` if there is one."""
    kind = StructType([texts.schema["doc_id"]])
    for field in StructType.fromDDL(columns):
        kind = kind.add(field)
    return kind.add(texts.schema["row"]) if "row" in texts.columns else kind


def result(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    row = {"row": batch["row"]} if "row" in batch.schema.names else {}
    return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **columns, **row})


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and each text's first; a shorter text is one run."""
    counts = words.counts
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    found = np.zeros(len(at), np.uint64)
    long = np.repeat(counts >= width, runs)
    found[long] = run_hashes(words.hashes, width)[at[long]]
    for n in range(1, width):
        short = np.repeat(counts == n, runs)
        if short.any():
            found[short] = run_hashes(words.hashes, n)[at[short]]
    return found, first


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` words from each position on, across texts too."""
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * (mix(np.array([k + 1], np.uint64) * _ODD) | np.uint64(1))
    return mix(total)
