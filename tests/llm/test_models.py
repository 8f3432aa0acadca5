"""Trained models, judged on documents they did not learn from, and on odd input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from raresignal.llm import language, neighbours, quality, toxicity
from raresignal.llm.extraction import Weights, extract, learn, main_text, page_texts
from raresignal.llm.words import split_words
from tests.llm.conftest import prose


def auc(rows, label: str) -> float:
    yes, no = ([r.score for r in rows if r[label] == v] for v in (1, 0))
    return float(np.mean([(a > b) + (a == b) / 2 for a in yes for b in no]))


@pytest.mark.parametrize(("scores", "label"), [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_classifiers_on_held_out_documents(spark, data_root, scores, label):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert auc(rows, label) > 0.95
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.95


def test_classifiers_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1, 0), (1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        for known in (labels, labels.limit(0)):
            model = fit(odd_docs, known, per_label=10)
            found = score(odd_docs, model).select("score").distinct().collect()
            assert len(found) == 1 and 0 <= found[0].score <= 1
            assert score(no_docs, model).count() == 0


def test_trained_classifiers_on_odd_texts(spark, data_root, odd_docs, no_docs):
    """Models that have learned something, on NULL, empty, very long and repeated texts."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{x}.parquet") for x in ("documents", "labels"))
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        model = fit(docs, labels)
        rows = score(odd_docs, model).collect()
        found = {r.doc_id: r.score for r in rows}
        assert len(rows) == odd_docs.count() and all(0 <= x <= 1 for x in found.values())
        assert found[0] == found[1] == found[14] and found[7] == found[8] == found[9]
        assert score(no_docs, model).count() == 0


def test_word_vectors_are_those_of_all_texts(odd_docs):
    """Against a plain loop over every word and its neighbours."""
    words = split_words(pa.array([r.text for r in odd_docs.select("text").collect() if r.text is None or len(r.text) < 1000]), quality.NOT_SPACE)
    of_word, of_shape, shape = quality.random_index(quality.WORDS, 1), quality.random_index(quality.SHAPES * 2, 2), quality._shapes(words)
    want = of_word.astype(float)
    bucket = [int(h) % quality.WORDS for h in words.hashes]
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        for i in range(begin, end):
            for j in [i, *range(max(begin, i - 2), min(end, i + 3))]:
                want[bucket[i]] += of_word[bucket[j]] + of_shape[shape[j]]
    want /= np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-6)
    assert np.allclose(quality.word_vectors(odd_docs.where("text IS NULL OR length(text) < 1000").repartition(3)), want)


def test_every_language_gets_its_own_toxicity_threshold():
    """Made-up counts in 40 languages, whose labels part at a different value each."""
    rows = [(k, 10 * k + side, label, 200) for k in range(40) for label, sides in ((0, (-9, -3)), (1, (3, 9))) for side in sides]
    table = pa.table(dict(zip(("language", "bin", "label", "count"), map(list, zip(*rows, strict=True)), strict=True)))
    cut = toxicity.logit(0.3) - toxicity._thresholds(table, 41, 0.0, 0.3)
    assert all(k - 0.3 < cut[k] < k + 0.4 for k in range(40))
    assert 0 < cut[40] < 40  # a language without rows has the common threshold


def test_language(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.language_report(spark, folder).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    found = {r.doc_id: r.lang_pred for r in language.identify_language(odd_docs, language.fit_language_model(odd_docs)).collect()}
    assert {i for i, x in found.items() if x == "und"} == {7, 8, 9, 13}
    assert language.identify_language(odd_docs, language.fit_language_model(no_docs)).where("lang_pred = 'und'").count() == odd_docs.count()


def test_every_language_with_labels_is_learned(spark):
    """Made-up texts in 66 languages, each with letters of its own; the last has the fewest."""
    letters = [chr(0x4E00 + 7 * i) + chr(0x4E03 + 7 * i) for i in range(66)]
    rows = [(100 * i + j, prose(100 * i + j, 30, x), f"l{i}") for i, x in enumerate(letters) for j in range(2 + (i < 65))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, held_out=(1, 1))
    assert len(model.languages) == 66
    assert language.identify_language(docs, model).join(docs, "doc_id").where("lang = lang_pred").count() == len(rows)


def test_nearest_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and None not in r.embedding]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = neighbours.nearest_vectors(spark, folder).collect()
    hits = total = 0
    for q in np.flatnonzero(ids % 50 == 0):
        near = x @ x[q]
        near[ids == ids[q]] = -2
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == ids[q])
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - near[ids == v][0]) < 1e-9 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(ids[np.argsort(-near, kind="stable")[:5]].tolist()))
        total += 5
    assert hits / total >= 0.9


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (9, [2.0, 0.0]), (8, [2.0, 0.0]), (7, [2.0, 0.0]), (7, [2.0, 0.0]), (6, [0.0, 1.0]), (5, [1.0, 1.0])]
    vectors += [(1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (10, [None, 1.0]), (None, [1.0, 0.0]), (11, [1.0]), (12, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 7), (2, 8), (3, 9), (4, 5)]
    assert neighbours.nearest(table, F.col("vec_id") == 0, k=50).count() == 5
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(table, F.lit(False)).count() == 0


def test_page_text(spark, data_root):
    """Made-up pages with the parts that a reader would not call the article."""
    body = "<p>First   words &amp; more<br>on <b>two</b> lines.</p><form>Mail <input></form><p>Last&nbsp;one, see <a href='x'>this</a></p>"
    page = f"<title>T</title><nav><a>Home</a></nav><article><header><h1>Head</h1></header>{body}<div class='reader-comments'><p>Me too</p></div></article><footer>Foot</footer>"
    want = "Head\n\nFirst words & more on two lines.\n\nLast one, see this"
    plain = f"<div><a>Home</a> <a>News</a></div><div>{body}</div><div><a>Up</a></div>"
    for weights in (Weights(), learn([page] * 3)):
        assert main_text(page, weights) == want
        assert main_text(plain, weights) == want.removeprefix("Head\n\n")
    for empty in (None, "", "<p", "<script>var x = '<p>no</p>'", "<nav>Menu</nav>"):
        assert main_text(empty, Weights()) == ""
    long = "<p>" + "word " * 200_000
    pages = spark.createDataFrame([(1, "u", page), (1, "u", page), (2, None, None), (3, "v", long)], "page_id long, url string, html string")
    got = {r.page_id: r for r in extract(pages, Weights()).collect()}
    assert got[1].text == want and got[2].n_chars == 0 and got[3].n_chars == len(long) - 4
    assert extract(pages.limit(0), Weights()).count() == 0
    assert page_texts(spark, f"{data_root}/sf0.001").where("n_chars > 0").count() > 0


@pytest.mark.parametrize(
    "page",
    [
        "<body class='right-sidebar'><article>{}</article></body>",
        "<body class='has-navbar modal-open'><div>{}</div></body>",
        "<div class='content with-sidebar'>{}</div>",
        "<div class='content sidebar-right'>{}<div class='sidebar'>Latest posts</div></div>",
        "<div class='layout-sidebar'><main class='main no-ads'>{}</main><div class='sidebar'><article>Latest posts</article></div></div>",
        "<form id='page'><div class='sidebar-left'><div role='main'>{}</div></div></form>",
        "<article>{}<div class='share-bar'><article>Another post</article></div></article><div class='related-posts'><article>Another post</article></div>",
        "<article>{}</article><div id='comments'><article class='item'>Me too</article></div><aside><article>Advice</article></aside>",
        "<div class='related'><article>Another post</article></div><div>{}</div>",
    ],
)
def test_page_text_in_wrappers_named_after_other_parts(page):
    """Made-up pages whose layout names a sidebar or a menu on elements around the article."""
    text = "<p>Some words of the text itself, and a few more.</p>"
    for weights in (Weights(), learn([page.format(text)] * 30)):
        assert main_text(page.format(text), weights) == "Some words of the text itself, and a few more."
    headed = page.format(f"<header class='entry-header'><h1>Head</h1></header>{text}")
    if "<article>{}" in page:
        assert main_text(headed, Weights()).startswith("Head\n\n")


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert 0 < mixed.count() < docs.count()
    assert mixed.select("doc_id").distinct().count() == mixed.count()


def test_pipeline_stages_keep_whole_rows(spark, odd_docs, no_docs, data_root):
    folder = f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, folder)
        assert kept.schema.names == odd_docs.schema.names, name
        if name == "near copies":
            assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 4, 5, 7, 8, 9, 10, 12, 13]
        else:
            assert stage(spark, no_docs, folder).count() == 0, name


def test_pipeline_drops_texts_with_a_fifth_of_words_added(spark, data_root):
    """Made-up texts: 96 of the 116 runs of five words that two of them have are in both."""
    words = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(1, " ".join(words[:100])), (2, " ".join(words)), (3, " ".join(words[60:]))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, str(data_root)).collect()) == [1, 3]


def test_pipeline_keeps_texts_in_several_languages(spark, data_root):
    """Made-up texts in three languages: mixed ones stay, one in letters of no language goes."""
    letters = ["abcde", "klmno", "uvwxy"]
    rows = [(3 * j + i, prose(3 * j + i, 40, x), f"l{i}") for i, x in enumerate(letters) for j in range(12)]
    mixed = " ".join(prose(900 + i, n, x) for i, (n, x) in enumerate(zip((40, 30, 30), letters, strict=True)))
    rows += [(100, mixed, None), (101, prose(7, 60, "αβγδεζηθικλμνξ"), None), (102, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.drop_unreadable(spark, docs, str(data_root)).collect()}
    assert kept == {r[0] for r in rows} - {101, 102}
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.drop_unreadable(spark, unnamed, str(data_root)).count() == len(rows)
