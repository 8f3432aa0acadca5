"""Passages, mixtures, language-model scores and token counts, against plain computations."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from raresignal.llm.decontaminate import contamination_report, find_passages
from raresignal.llm.mixture import apportion, mix_sources
from raresignal.llm.perplexity import Tokens, count_words, fit, score_texts
from raresignal.llm.token_counts import Vocabulary, count_tokens
from raresignal.llm.words import split_words
from tests.llm.conftest import prose


def lower(text: str | None) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lower(text))


def test_passages(spark, odd_docs, no_docs, data_root):
    items = [(1, odd_docs.first().text), (2, "ONE two"), (3, ""), (4, None), (None, "漢字"), (5, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-/:-`{-\x7f]+", lower(t))

    def brute(text, items):
        found, hit, ids = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            windows = {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(found) - n + 1 if n else 0):
                if tuple(found[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= {str(item)} - {"None"}
        return len(found), len(hit), sorted(ids)

    want = Counter((r.doc_id, *map(str, brute(r.text, items))) for r in odd_docs.collect())
    for block in (1 << 20, 100):  # the benchmark in one block, and in several
        got = find_passages(odd_docs, benchmark, block_bytes=block).collect()
        assert Counter((r.doc_id, *map(str, (r.n_words, r.n_hit, r["items"]))) for r in got) == want
    assert find_passages(no_docs, benchmark).count() == 0
    assert find_passages(odd_docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    kept = find_passages(odd_docs, benchmark, with_row=True).select("row.*")
    assert kept.schema.names == odd_docs.schema.names and kept.count() == odd_docs.count()

    folder = f"{data_root}/sf0.001"
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    report = contamination_report(spark, folder).collect()
    assert any(r.contaminated for r in report)
    assert all((r.n_words, r.n_hit, r.n_items) == (*brute(docs[r.doc_id], items)[:2], len(brute(docs[r.doc_id], items)[2])) for r in report[:60])


def test_mixture(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(odd_docs.withColumn("doc_id", F.col("doc_id") + 100))
    got = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == docs.count()
    size = Counter()
    for r in docs.collect():
        size[r.source] += len(words(r.text))
    assert all(r.source_size == size[r.source] and 0 <= r.taken <= 3 * r["size"] for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), sum(size.values()))
    assert all(t <= 3 * size[s] + 1e-6 and abs(taken[s] - t) <= 0.01 * t + 10 for s, t in target.items())
    assert mix_sources(no_docs).count() == 0


def test_apportionment_gives_blocks_to_the_highest_quotients():
    weights = np.array([5.0, 2.0, 1.0, 0.3])
    for blocks in range(100):
        given = apportion(weights, blocks, np.full(4, 10**6))
        assert given.sum() == blocks
        last = (weights / np.maximum(2 * given - 1, 1))[given > 0]
        assert not blocks or last.min() >= (weights / (2 * given + 1)).max() - 1e-12


def test_language_model_scores(odd_docs, no_docs):
    training = odd_docs.where("doc_id < 8")
    count = Counter(w for r in training.collect() for w in [*words(r.text), None])
    total, distinct = sum(count.values()), len(count)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    got = score_texts(odd_docs, training).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        tokens = [*words(texts[r.doc_id]), None]
        base = sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in count for t in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0
    assert score_texts(no_docs, training).count() == 0
    assert score_texts(odd_docs, no_docs).where("n_known = 0").count() == odd_docs.count()


def test_language_model_is_a_probability(spark):
    """Made-up texts over few words: all words that may follow, and the unknown ones, sum to 1."""
    texts = [prose(i, 30, "abc") for i in range(20)]
    training = spark.createDataFrame(list(enumerate(texts)), "deal long, text string")
    model = fit(training, count_words(training))
    known = sorted({w for t in texts for w in t.split()})
    for start in (texts[0].split()[:2], ["never", "seen"]):
        n = len(start)
        tokens = Tokens(split_words(pa.array([" ".join([*start, w]) for w in known] + [" ".join(start)])))
        found, _, value = model.look_up(tokens)
        at = tokens.first[:-1] + n
        assert found[at].all()
        classes = 10 ** model.log_classes(tokens.features[:, at[:1]])[0]
        unknown = classes @ model.unknown[:, tokens.before[at[0]]]
        assert math.isclose((10 ** value[at]).sum() + unknown, 1, rel_tol=1e-5)


def test_language_model_does_not_depend_on_partitions_and_prefers_known_text(spark):
    """Made-up texts, learned in several shares; the order and number of partitions change nothing."""
    texts = [(i, prose(i % 90, 40, "abcd")) for i in range(100)] + [(i, prose(i, 40, "abcd")) for i in range(200, 210)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    score = lambda d: {r.doc_id: r.score for r in score_texts(d, d.where("doc_id < 100"), share_tokens=500).collect()}
    one, many = score(docs.coalesce(1)), score(docs.orderBy(F.desc("doc_id")).repartition(7))
    assert all(math.isclose(one[i], many[i], rel_tol=1e-9) for i in one)
    assert np.mean([one[i] for i in range(100)]) > np.mean([one[i] for i in range(200, 210)])


def test_token_counts_are_those_of_a_unigram_tokenizer(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)
    least = min(vocabulary.scores.values())
    pieces = [*vocabulary.scores.items(), *((f"<0x{i:02X}>", least) for i in range(256)), ("<unk>", least)]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=len(pieces) - 1, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    more = [(200 + i, t) for i, t in enumerate(["  two  spaces ", "▁a▁b", "😀😀\n\nok\tx", "a b", "a" * 5000, "The international organisation's report."])]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).tokens) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()} == want
    assert count_tokens(no_docs, vocabulary).count() == 0
