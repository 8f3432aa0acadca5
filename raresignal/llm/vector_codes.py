"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned in rounds of assigning every part to its nearest entry and moving each entry
to the mean of its parts, all in whole numbers. Most parts keep their entry, and most are proved to
without looking at the entries again. A part keeps two bounds: the distance to its own entry, and
the least distance to any other, each with the round in which it was measured. As all earlier
codebooks are kept, the bounds are widened by how far entries have truly moved since that round.
Adding up the moves of the single rounds would widen them more, as entries wander back and forth.
Only where the bounds overlap is the distance to the own entry measured anew, and only if that does
not settle it are all entries compared. Entries are then updated by the parts that changed hands.

A round is one pass. It writes the bounds beside the vectors and adds up the changes of each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.vectors import all_finite, common_width, matrix, packed, unpacked, whole_numbers
from raresignal.session import Scratch, materialize

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LIMIT = 1 << 24  # of a component, so that squared distances stay exact

_STATE = "x binary, code binary, own binary, other binary, own_round binary, other_round binary"


@dataclass
class Assignment:
    """Entries of the parts of some vectors (rows: vectors, columns: parts), with bounds of distances.

    `own` is the distance to the part's entry as measured in round `own_round`, and `other` the
    least distance to any other entry as measured in round `other_round`.
    """

    code: np.ndarray
    own: np.ndarray
    other: np.ndarray
    own_round: np.ndarray
    other_round: np.ndarray
    compared: int = field(default=0, compare=False)  # parts for which all entries were measured

    @classmethod
    def unknown(cls, n: int, parts: int) -> Assignment:
        """Bounds that settle nothing, so that all entries are compared."""
        rounds = np.zeros((n, parts), np.uint8)
        return cls(rounds.copy(), np.full((n, parts), np.inf), np.zeros((n, parts)), rounds.copy(), rounds.copy())


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered rows to entries."""
    reach = (np.abs(x).max(initial=0) + np.abs(entries).max(initial=0)) ** 2 * x.shape[1]
    kind = np.float64 if reach < 2**52 else np.int64
    x, entries = x.astype(kind), entries.astype(kind)
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)[None]


def assign(x: np.ndarray, before: Assignment, history: np.ndarray) -> Assignment:
    """Nearest entries, ties to the lower number, in the last of the codebooks in `history`.

    `x` is (vector, part, component) and `history` (round, part, entry, component).
    """
    now, entries = len(history) - 1, history.shape[2]
    after = Assignment(*(a.copy() for a in (before.code, before.own, before.other, before.own_round, before.other_round)))
    moved = np.sqrt(((history[-1] - history) ** 2).sum(-1))  # since each round: (round, part, entry)
    for p in range(x.shape[1]):
        code, own, other = after.code[:, p], after.own[:, p], after.other[:, p]
        others = np.stack([np.delete(moved[:, p], j, axis=1).max(1, initial=0) for j in range(entries)], axis=1)
        least = (other - others[after.other_round[:, p], code]) * (1 - 1e-9) - 1e-6
        open_ = np.flatnonzero(own + moved[after.own_round[:, p], p, code] >= least)
        current = history[-1, p]
        own[open_] = np.sqrt(((x[open_, p] - current[code[open_]]) ** 2).sum(1))
        after.own_round[open_, p] = now
        open_ = open_[own[open_] >= least[open_]]
        if len(open_):
            distance = squared_distances(x[open_, p], current)
            code[open_] = distance.argmin(1)
            two = np.partition(distance, 1, axis=1) if entries > 1 else np.concatenate([distance, np.full_like(distance, 2**62)], axis=1)
            own[open_], other[open_] = np.sqrt(two[:, 0]), np.sqrt(two[:, 1])
            after.other_round[open_, p] = now
            after.compared += len(open_)
    return after


def changes(x: np.ndarray, old: np.ndarray | None, new: np.ndarray, entries: int) -> np.ndarray:
    """What parts that changed hands add to each entry: (part, entry, components and count)."""
    total = np.zeros((x.shape[1], entries, x.shape[2] + 1), np.int64)
    for p in range(x.shape[1]):
        rows = np.arange(len(x)) if old is None else np.flatnonzero(old[:, p] != new[:, p])
        values = np.concatenate([x[rows, p], np.ones((len(rows), 1))], axis=1).astype(np.int64)
        np.add.at(total[p], new[rows, p], values)
        if old is not None:
            np.subtract.at(total[p], old[rows, p], values)
    return total


def compress(
    vectors: DataFrame, *, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of `vectors` (vec_id, embedding, label), and the codebooks (part, entry, component).

    Components count as floor(scale * x). The first codebook holds the parts of the vectors with the
    `entries` smallest vec_ids; an entry that no part is nearest to stays. The codes have vec_id,
    label, code (two hex digits a part) and error, the squared distance to the entries, one row per
    vector, repeated vec_ids too. Rows whose vector is NULL or holds a NULL or non-finite component
    are left out, and so are vectors of another length than most. A length that is no multiple of
    `parts` is filled up with zeros. Components of more than 2 ** 24 count as that. With fewer than
    `entries` vectors there are fewer entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256, to fit two hex digits")
    spark = vectors.sparkSession
    known = vectors.select("vec_id", "label", "embedding").where(all_finite("embedding"))
    width = common_width(known, "embedding")
    known = known.where(F.size("embedding") == width)
    kinds = dict(known.dtypes)
    ids = f"vec_id {kinds['vec_id']}, label {kinds['label']}"
    if not width:
        return spark.createDataFrame([], f"{ids}, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    size = -(-width // parts)

    def whole(column: pa.Array) -> np.ndarray:
        x = whole_numbers(matrix(column), scale, LIMIT)
        return np.pad(x, ((0, 0), (0, parts * size - width))).reshape(len(x), parts, size)

    first = known.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()["embedding"]
    history = whole(first.combine_chunks()).transpose(1, 0, 2)[None]
    entries = history.shape[2]

    def state_of(batch: pa.RecordBatch) -> tuple[np.ndarray, Assignment]:
        if "embedding" in batch.schema.names:
            return whole(batch["embedding"]), Assignment.unknown(batch.num_rows, parts)
        kinds = {"code": np.uint8, "own": np.float64, "other": np.float64, "own_round": np.uint8, "other_round": np.uint8}
        x = unpacked(batch["x"], np.int32, parts, size).astype(np.float64)
        return x, Assignment(*(unpacked(batch[name], kind, parts) for name, kind in kinds.items()))

    def round_(sent, start: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, entries, size + 1), np.int64)
            for batch in batches:
                if not batch.num_rows:
                    continue
                x, state = state_of(batch)
                after = assign(x, state, sent.value)
                total += changes(x, None if start else state.code, after.code, entries)
                columns = [x.astype(np.int32), after.code, after.own, after.other, after.own_round, after.other_round]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], *map(packed, columns), pa.nulls(batch.num_rows, pa.list_(pa.int64()))], names)
            nothing = [pa.nulls(1, t) for t in (id_type, label_type, *[pa.binary()] * 6)]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array([total.ravel()], pa.list_(pa.int64()))], names)

        return run

    def finish(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x, state = state_of(batch)
                    code = assign(x, state, sent.value).code
                    nearest = sent.value[-1][np.arange(parts)[None], code]
                    error = ((x - nearest).astype(np.int64) ** 2).sum((1, 2))
                    text = [row.tobytes().hex() for row in code]
                    yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(text), pa.array(error)], ["vec_id", "label", "code", "error"])

        return run

    names = ["vec_id", "label", "x", "code", "own", "other", "own_round", "other_round", "change"]
    id_type, label_type = (known.limit(0).toArrow().schema.field(c).type for c in ("vec_id", "label"))
    with Scratch(spark) as scratch:
        rows, before, total = known, None, np.zeros((parts, entries, size + 1), np.int64)
        for k in range(rounds):
            sent = spark.sparkContext.broadcast(history)
            stored = scratch.store(rows.mapInArrow(round_(sent, k == 0), f"{ids}, {_STATE}, change array<long>"))
            sums = stored.where("change IS NOT NULL").select(F.posexplode("change")).groupBy("pos").agg(F.sum("col").alias("sum")).toArrow()
            total.reshape(-1)[sums["pos"].to_numpy()] += sums["sum"].to_numpy()
            count = total[:, :, -1:]
            moved = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), history[-1].astype(np.int64))
            history = np.concatenate([history, moved[None].astype(np.float64)])
            if before is not None:
                scratch.drop(before)
            before, rows = stored, stored.where("change IS NULL").drop("change")
        sent = spark.sparkContext.broadcast(history)
        codes = materialize(rows.mapInArrow(finish(sent), f"{ids}, code string, error long"), cache=False)
    return codes, history[-1].astype(np.int64)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors, with their errors, those of their labels, and a digest of the codebooks."""
    codes, codebooks = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    with_label = codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return with_label.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
