from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from raresignal.llm.phrases import PhraseTrie, collocations, merged, phrase_keys


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_collocations(rows, least: int, longest: int = 4, covered: int = 80, per_language: int = 2000) -> set:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        around = Counter()
        for phrase, a in f.items():
            if len(phrase) > 2 and a >= least:
                for m in range(2, len(phrase)):
                    for i in range(len(phrase) - m + 1):
                        around[phrase[i : i + m]] = max(around[phrase[i : i + m]], a)
        ranked = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * around[phrase] < covered * a:
                score, _, left, right = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:per_language], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize(("tables", "least", "room"), [("sf0.01", 30, 1 << 20), ("odd", 5, 1 << 11)])
def test_collocations_are_those_of_plain_counts(spark, data_root, tables, least, room):
    docs = spark.read.parquet(f"{data_root}/{tables}/documents.parquet")
    got = [tuple(r) for r in collocations(docs, least=least, room=room).collect()]
    want = brute_collocations([(r.text, r.lang) for r in docs.select("text", "lang").collect()], least)
    assert len(want) > 100 and len(got) == len(want) and set(got) == want


def test_odd_documents(spark, odd_docs, no_docs):
    rows = [(r.text, r.lang) for r in odd_docs.collect()]
    made_up = [("new york, new york new york. É à b\ta B. x\ny x y", "en")] * 3 + [("new york", None), ("a a a a a a", "und"), ("...", "en")]
    docs = odd_docs.select("text", "lang", "size").unionAll(spark.createDataFrame([(*r, 1) for r in made_up], "text string, lang string, size long"))
    for longest in (2, 4):
        got = {tuple(r) for r in collocations(docs, least=2, longest=longest, per_language=50).collect()}
        assert got == brute_collocations(rows + made_up, 2, longest, per_language=50)
    assert collocations(no_docs).count() == 0


def test_trie_keeps_exact_counts_when_it_bursts_and_spills():
    draw = np.random.default_rng(0)
    trie, runs, want = PhraseTrie(2, 8, room=3000, burst=200), [], Counter()
    for _ in range(30):
        ids = np.minimum(draw.geometric(0.02, 2000), 400).astype(np.uint64)
        phrases = np.stack([ids[:-1], ids[1:]], axis=1)
        want.update(map(tuple, phrases.tolist()))
        runs += trie.add(phrase_keys(ids, 2, 8), phrases, np.ones(len(phrases), np.int64))
        assert sum(trie.sizes) <= 3000
    assert len(trie.leaves) > 16 and runs
    got = Counter()
    for _, _, ids, counts in [*runs, *trie.spill()]:
        for phrase, n in zip(np.frombuffer(ids, np.uint64).reshape(-1, 2).tolist(), np.frombuffer(counts, np.int64), strict=True):
            got[tuple(phrase)] += int(n)
    assert got == want


def test_phrases_that_share_a_key_stay_apart():
    ids = np.array([[1, 2], [3, 4], [1, 2], [3, 4], [5, 6]], np.uint64)
    _, found, counts = merged(np.array([7, 7, 7, 7, 9], np.uint64), ids, np.ones(5, np.int64))
    assert found.tolist() == [[1, 2], [3, 4], [5, 6]] and counts.tolist() == [2, 2, 1]
