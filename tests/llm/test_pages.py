"""Main text of made-up web pages, and the scan against all possible regions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from raresignal.llm.extraction import Weights, best_region, extract, fit_weights, learn, main_text, regions

LONG = "plain words of an article " * 10
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav>'


def page(inside: str, wrap: str = "article") -> str:
    return f"<html><body>{MENU}<{wrap}><h1>Title</h1><p>{LONG}</p>{inside}<p>{LONG}end</p></{wrap}><footer>Imprint</footer></body></html>"


@pytest.fixture(scope="module")
def weights() -> Weights:
    return learn(page(f"<p>{LONG}</p>") for _ in range(50))


@pytest.mark.parametrize("wrap", ["article", "div"])
@pytest.mark.parametrize(
    "inside",
    [
        '<p class="ad">DROP</p>', '<p>See <span class="ad">DROP</span>this</p>', '<p class="ad">DROP<p>KEEP</p>', '<p class="comment">DROP</p>',
        '<div class="comment-list"><p>DROP</p></div>',
        '<aside>DROP <b>DROP</b></aside><p>KEEP &amp; more</p>', "<script>if (a < b) DROP</script>", "<ul><li>KEEP</li><li>one more</li></ul>",
    ],
)
def test_parts_of_an_article(weights, wrap, inside):
    text = main_text(page(inside, wrap), weights)
    assert "DROP" not in text and ("KEEP" in text) == ("KEEP" in inside)
    assert text.endswith("end") and "Imprint" not in text and "Home" not in text


def test_names_that_only_sound_like_boilerplate(weights):
    for name in ("social-history", "share-prices", "ad-hoc"):
        assert "KEEP" in main_text(page(f'<div class="{name}"><p>KEEP</p></div>'), weights)
    assert "DROP" not in main_text(page('<div class="share-buttons">DROP</div>'), weights)


def test_lists_and_several_articles(weights):
    items = "".join(f"<li>item {i}</li>" for i in range(20))
    text = main_text(f"<body>{MENU}<div><h1>Things</h1><p>{LONG}</p><ul>{items}</ul></div></body>", weights)
    assert text.split("\n\n")[-1] == "item 19" and "Home" not in text
    two = f"<body><article><p>{LONG}</p></article><p>{'between ' * 60}</p><article><p>{LONG}second</p></article><p>More stories of today</p><article>A teaser</article></body>"
    assert main_text(two, weights) == f"{LONG.strip()}\n\n{LONG}second"


def test_scan_finds_the_best_of_all_regions():
    draw = random.Random(0)
    for _ in range(300):
        scores = [float(draw.randint(-4, 4)) for _ in range(draw.randint(0, 12))]
        begin, end = best_region(scores)
        best = max([0.0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))])
        assert sum(scores[begin:end]) == best
        found = regions(scores, 0.5)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:])) and all(sum(scores[a:b]) >= best / 2 for a, b in found)


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 2), (3, "u", "no tags at all", 3), (4, "u", "<p", 4), (5, "u", page("<p>é 漢字</p>") * 200, 5), (1, "u", None, 1), (None, "u", page(""), 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = extract(pages, fit_weights(pages)).collect()
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    text = {r["page_id"]: r["text"] for r in got}
    assert text[1] == text[2] == text[4] == "" and text[3] == "no tags at all" and text[5].count("漢字") == 200
    assert extract(pages.where(F.lit(False)), Weights()).count() == 0
