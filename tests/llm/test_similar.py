from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from raresignal.llm import similar
from raresignal.llm.similar import similar_groups


def shingles(text: str | None, width: int = 4) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def brute_components(rows, width: int = 4, percent: int = 85) -> dict:
    """Smallest id reachable over links, from a comparison of all pairs of different texts."""
    sets = {}
    for doc_id, text in rows:
        if doc_id is not None:
            sets.setdefault(shingles(text, width), set()).add(doc_id)
    found = {i: min(ids) if s else i for s, ids in sets.items() for i in ids}
    several = [s for s in sets if s]
    links = [(min(sets[a]), min(sets[b])) for k, a in enumerate(several) for b in several[:k] if 100 * len(a & b) >= percent * len(a | b)]
    while True:
        before = dict(found)
        for a, b in links:
            low = min(found[a], found[b])
            found = {i: low if c in (found[a], found[b]) else c for i, c in found.items()}
        if found == before:
            return found


def edited_copies() -> list[tuple[int, str]]:
    """Made-up texts of 1 to 60 words, each with copies that differ in a few words, near the limit of similarity."""
    pick, texts = random.Random(5), []
    for n in range(1, 61):
        words = [f"w{pick.randrange(10_000)}" for _ in range(n)]
        for edits in range(5):
            copy = list(words)
            for _ in range(edits):
                copy[pick.choice([0, -1, pick.randrange(n)])] = f"e{pick.randrange(10_000)}"
            texts.append(" ".join(copy[: max(1, n - pick.randrange(3))]))
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_are_those_of_all_pairs(spark, odd_docs, data_root, width, percent):
    stored = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 10_000, "text")
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(edited_copies(), "doc_id long, text string")).union(stored)
    rows = docs.collect()
    got = similar_groups(docs, width=width, percent=percent).collect()
    assert len(got) == len(rows)
    want = brute_components(rows, width, percent)
    assert all(r.component_id == want[r.doc_id] for r in got if r.doc_id is not None)
    assert {(r.doc_id, r.n_shingles) for r in got} == {(i, len(shingles(t, width))) for i, t in rows}


def test_every_link_is_counted(spark, monkeypatch):
    """Also links inside a component and those of exact copies, and between blocks of a large component."""
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 300)
    words = [f"w{i}" for i in range(100)]
    near = [(i, " ".join([*words[: 5 * i], f"e{i}", *words[5 * i :]])) for i in range(1, 20)]
    far = [(i, " ".join(words[i - 30 : 70 + i - 30])) for i in range(30, 50)]
    rows = [*near, *far, *edited_copies(), (90, near[3][1]), (91, near[3][1]), (92, None), (93, "")]
    sets = {i: shingles(t) for i, t in rows}
    texts = set(sets.values()) - {frozenset()}
    want = {i: sum(s != t and 100 * len(s & t) >= 85 * len(s | t) for t in texts) if s else 0 for i, s in sets.items()}
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == want
    assert want[90] == want[4] >= 18


def test_members_of_lists_bring_few_of_their_lists(spark):
    """Two sets that meet in 50 lists are one pair, and neither row says more than the first few lists of its set."""
    members = spark.createDataFrame([(key, node, node) for key in range(50) for node in (1, 2)], "key long, node long, component long")
    maps = ", ".join(f"0L AS m{k}" for k in range(similar.MAP_WORDS))
    texts = spark.sql(f"SELECT node, 40L AS n, {maps} FROM VALUES (1L), (2L) AS t(node)")
    stored = []
    with similar.Scratch(spark) as scratch:
        keep, scratch.store = scratch.store, lambda frame: stored.append(keep(frame)) or stored[-1]
        assert [tuple(r) for r in similar._apart(members, texts, similar.Scheme(), scratch).collect()] == [(1, 2)]
        assert {len(r.lists) for r in stored[0].collect()} == {similar.FIRST_LISTS}


def test_no_documents(no_docs):
    assert similar_groups(no_docs).count() == 0
