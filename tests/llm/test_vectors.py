from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from raresignal.llm.top_products import Shard, largest_products, top_products
from raresignal.llm.vector_codes import Assignment, assign, compress, squared_distances, vector_codes


def kept(rows) -> list:
    return [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Made-up vectors with ties, copies, a missing id, odd lengths and unusable or very large components."""
    draw = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in draw.integers(-2, 3, 8) / 4], int(i % 3)) for i in range(120)]
    rows += [(1000 + i, rows[5][1], None) for i in range(30)]
    rows += [(2000, None, 1), (2001, [None] * 8, 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, 1), (2004, [1.0] * 7, 1), (2005, [], 1)]
    rows += [(None, [0.5] * 8, 1), (2006, [0.0] * 8, None), (2007, [-1e30, 1e30] * 4, 7), rows[7]]
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, shard string")


def brute_products(rows, every: int, k: int, scale: int = 1024) -> set:
    ids = [r.vec_id for r in rows]
    x = np.floor(np.array([r.embedding for r in rows], float) * scale).astype(np.int64)
    found = set()
    for i in np.flatnonzero(np.array(ids) % every == 0):
        others = sorted((-int(x[i] @ x[j]), ids[j]) for j in range(len(ids)) if ids[j] != ids[i])
        found |= {(ids[i], rank, of, -score) for rank, (score, of) in enumerate(others[:k], 1)}
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_largest_products_are_those_of_all_pairs(spark, data_root, tables):
    rows = kept(spark.read.parquet(f"{data_root}/{tables}/embeddings.parquet").collect())
    assert {tuple(r) for r in largest_products(spark, f"{data_root}/{tables}").collect()} == brute_products(rows, 100, 10)


def test_products_of_odd_vectors(spark, odd_vectors):
    few = odd_vectors.where("vec_id IS NULL OR vec_id NOT IN (7, 2007)")
    rows = [r for r in kept(few.collect()) if len(r.embedding) == 8 and r.vec_id is not None]
    got = top_products(few, F.col("vec_id") % 10 == 0, k=4, block_rows=16, shard_bytes=4096).collect()
    assert len(got) == len({(r.query_id, r.rank) for r in got})
    assert {tuple(r) for r in got} == brute_products(rows, 10, 4)
    everything = top_products(odd_vectors, F.lit(True), k=3).collect()  # with a repeated id and components beyond the limit
    assert {r.rank for r in everything} == {1, 2, 3} and all(r.query_id != r.vec_id for r in everything)
    assert top_products(odd_vectors.limit(0), F.lit(True)).count() == 0
    assert top_products(odd_vectors.where("vec_id = 3"), F.lit(True)).count() == 0


def test_search_skips_blocks_whose_bound_is_too_low():
    draw = np.random.default_rng(0)
    centres = np.floor(draw.normal(size=(40, 16)) * 1000)
    vectors = [c + draw.integers(-9, 10, (50, 16)) for c in centres]
    ids = [np.arange(50) + 50 * i for i in range(40)]
    shard = Shard(ids, vectors, [v.min(0) for v in vectors], [v.max(0) for v in vectors])
    asked = np.concatenate([v[:2] for v in vectors])
    query, found, score = shard.best(np.full(len(asked), -1), asked, 5)
    exact = asked @ np.concatenate(vectors).T
    assert np.array_equal(score.reshape(-1, 5), -np.sort(-exact, axis=1)[:, :5])
    assert np.array_equal(exact[query, found], score)
    assert shard.scored < len(asked) * 2000 / 5


def brute_codes(rows, scale=4096, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks, with every entry compared for every part in every round."""
    rows = sorted(rows, key=lambda r: r.vec_id)
    x = np.floor(np.array([r.embedding for r in rows], float) * scale).astype(np.int64).reshape(len(rows), parts, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        distance = ((x[:, :, None] - book[None]) ** 2).sum(-1)
        code = distance.argmin(-1)
        if k < rounds:
            for p in range(parts):
                for e in range(book.shape[1]):
                    if (code[:, p] == e).any():
                        book[p, e] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    error = distance.min(-1).sum(-1)
    return {r.vec_id: ("".join(f"{c:02x}" for c in codes), int(e)) for r, codes, e in zip(rows, code, error, strict=True)}, book


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_codes_are_those_of_plain_rounds(spark, data_root, tables):
    rows = kept(spark.read.parquet(f"{data_root}/{tables}/embeddings.parquet").collect())
    want, book = brute_codes(rows)
    got = vector_codes(spark, f"{data_root}/{tables}").collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    label, errors = {r.vec_id: r.label for r in rows}, {}
    for vec_id, (_, error) in want.items():
        errors[label[vec_id]] = errors.get(label[vec_id], 0) + error
    assert all(r.label_error == errors[label[r.vec_id]] for r in got)
    assert {r.codebooks_sha256 for r in got} == {sha256(",".join(str(v) for v in book.ravel()).encode()).hexdigest()}


def test_codes_of_odd_vectors(spark, odd_vectors):
    usual = odd_vectors.where("vec_id < 2000 AND vec_id != 7")
    codes, book = compress(usual, parts=4, entries=5, rounds=9)
    want, plain = brute_codes(usual.collect(), parts=4, entries=5, rounds=9)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want and np.array_equal(book, plain)
    codes, _ = compress(odd_vectors, parts=3)
    assert codes.count() == 120 + 30 + 4 and codes.where("code IS NULL OR error < 0").count() == 0
    assert compress(odd_vectors.limit(0))[0].count() == 0
    alone, book = compress(odd_vectors.where("vec_id = 3"))
    assert [(r.code, r.error) for r in alone.collect()] == [("00" * 8, 0)] and book.shape == (8, 1, 1)


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(1)
    centres = draw.integers(-3000, 3000, (2, 16, 4))
    x = np.stack([centres[p, draw.integers(0, 16, 4000)] for p in range(2)], axis=1) + draw.integers(-40, 41, (4000, 2, 4)).astype(float)
    history, state = centres[None].astype(float), Assignment.unknown(4000, 2)
    compared = []
    for _ in range(6):
        state = assign(x, state, history)
        compared.append(state.compared)
        for p in range(2):
            assert np.array_equal(state.code[:, p], squared_distances(x[:, p], history[-1, p]).argmin(1))
        history = np.concatenate([history, history[-1:] + draw.integers(-20, 21, history[-1:].shape)])
    assert compared[0] == 8000 and sum(compared[1:]) < 800
