"""Main text of web pages: the contiguous region where words outweigh tags.

A page is read as a row of words and tags. Words score positive and tags negative; one linear scan
finds the stretch with the highest sum. Elements that usually hold no content (menus, adverts,
comments) are left out of the sum and of the text, so they never cut an article in two.

The weights come from pages that name their content themselves, with an `article` or `main`
element. They tell how much commoner each tag is around the content than in it, and which elements,
by tag name or class, hold words outside it. A few well-known names count as seen beforehand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.words import slices

LABELLED_PAGES = 2000  # that weights are learned from

OTHER_ARTICLES = 1 / 3  # least score of a further article, as a share of the best one's

#: Elements whose text is never shown as part of a page.
HIDDEN = "script|style|title|template|noscript|textarea|select|svg|iframe|object"
#: Elements that name a page's content.
CONTENT = {"article", "main"}
#: Tag names and words of class names of elements that hold no content.
BOILERPLATE = set(
    """nav navbar navigation menu footer header aside sidebar form button dialog ad ads advert adverts
    advertisement banner sponsored promo cookie cookies consent notice newsletter subscribe breadcrumb breadcrumbs
    comment comments disqus related share sharing social login popup modal""".split()
)
#: Those that tell of other texts than the page's own, even as part of a longer class name.
OTHER_TEXTS = set("comment comments disqus related sponsored promo advert adverts advertisement newsletter".split())
#: Words that say nothing about what a part of a page holds, as in "share-buttons".
NEUTRAL = set("area bar block box button buttons container count form group icon icons inner item items label link links list section slot unit widget wrap wrapper".split())
#: Elements that a line of text does not go on beyond.
BLOCKS = set(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split()
)
#: Elements that can hold whole parts of a page, and so say something about the words in them.
HOLDERS = BLOCKS - set("p h1 h2 h3 h4 h5 h6 hr li ul ol dl dt dd tr tbody thead tfoot table pre blockquote html body div section".split()) | {"button"}
#: Elements that menus and articles both use: they count apart where they begin with a link.
LISTS = set("ul ol li dl dt dd table tbody tr td th".split())
#: Elements that are never closed.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b{_ATTRIBUTES}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>|<[!?][^>]*+>|<[a-z/!?][^>]*+\Z",
    re.I | re.S,
)
_LINK_FIRST = re.compile(r"(?:\s*<(?:li|d[dt]|t[dhr]|tbody|span|div|p)\b[^>]*>)*\s*<a\b", re.I)
#: Class names that say what a layout has beside the content, as in "with-sidebar".
_LAYOUT = re.compile(r"(?:^|[-_])(?:with|without|has|no)[-_]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Run:
    """Text between two tags; or a tag, with no text."""

    text: str | None
    tag: str  # its name, for lists also whether they begin with a link
    block: int  # runs of one block share this number
    names: frozenset[str]  # tags and class names of the elements around it
    in_content: bool  # of an element that names the page's content


def read_page(html: str) -> list[Run]:
    """All visible text and all tags of a page, in order.

    Layouts name their parts on wrappers of the whole page too (`right-sidebar`). So an element
    that holds the content clears such names of the elements around it, but not where one of them
    is boilerplate beyond doubt: by its tag, by a whole class name, or as a place for other texts.
    """
    runs, at, block = [], 0, 0
    stack: list[tuple[str, frozenset[str], bool, bool, str]] = [("", frozenset(), False, False, "")]

    def text(upto: int) -> None:
        if upto > at:
            runs.append(Run(html[at:upto], "", block, *stack[-1][1:3]))

    for m in _TOKEN.finditer(html):
        text(m.start())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            block += 1
            if not m["close"]:  # ends a paragraph that was not closed
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == "p":
                        del stack[i:]
                        break
                    if stack[i][0] in BLOCKS:
                        break
        elif tag in ("br", "td", "th", "img", "input", "option"):
            runs.append(Run(" ", "", block, *stack[-1][1:3]))
        if m["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    if tag in _CLOSES:
                        runs.append(Run(None, stack[i][4], block, *stack[i][1:3]))
                    del stack[i:]
                    break
            continue
        _, names, in_content, shut, _ = stack[-1]
        classes = {c for value in _NAMES.findall(m["attributes"]) for c in "".join(value).lower().split() if not _LAYOUT.search(c)}
        if tag in ("html", "body"):
            classes = set()
        parts = [{w for w in re.split(r"[^a-z0-9]+", c) if w} for c in classes]
        if in_content:  # an article may well have a part named "social-history"
            parts = [p for p in parts if p & OTHER_TEXTS or p <= BOILERPLATE | NEUTRAL or not p & BOILERPLATE]
        given = set().union(*parts)
        own = ({tag} & HOLDERS) | {f".{w}" for w in given}
        if in_content:
            own -= {"header", ".header"}  # a heading of the article itself
        certain = own & (_BOILERPLATE_TAGS | {f".{w}" for w in OTHER_TEXTS | classes & BOILERPLATE})
        holds_content = tag in CONTENT or "main" in classes
        if holds_content or "content" in classes:
            own -= _SEEN_OUTSIDE - certain
        outside = own & _SEEN_OUTSIDE
        shut = shut or bool(certain or in_content and outside)
        if holds_content and not shut:
            names = names - _SEEN_OUTSIDE
        inside = (in_content or holds_content or "main" in given) and not shut and not outside
        if own - names or inside != in_content:
            names = names | own
        kind = f"{tag} of links" if tag in LISTS and _LINK_FIRST.match(html, at) else tag
        runs.append(Run(None, kind, block, names, inside))
        if tag not in VOID and not m["attributes"].endswith("/"):
            stack.append((tag, names, inside, shut, kind))
    text(len(html))
    return runs


_CLOSES = BLOCKS - {"p", "hr"} | {"button"}  # whose end is a sign of a page's structure too
_SEEN_OUTSIDE = BOILERPLATE | {f".{w}" for w in BOILERPLATE}
_BOILERPLATE_TAGS = BOILERPLATE & HOLDERS - {"form"}  # a form may span the whole page


@dataclass
class Weights:
    """What the scan knows of tags and of elements; the defaults are for no labelled page at all."""

    tag: dict[str, float] = field(default_factory=dict)  # how many words a tag outweighs
    outside: set[str] = field(default_factory=lambda: set(_SEEN_OUTSIDE))  # names of elements without content

    def of(self, tag: str) -> float:
        return self.tag.get(tag, 0.5 if self.tag else 1.0)  # a tag that no labelled page has says little


def learn(pages: Iterable[str]) -> Weights:
    """Weights from pages that hold their content in an `article` or `main` element."""
    words, tags, held = Counter(), {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for html in pages:
        for run in read_page(html):
            if run.text is None:
                tags[run.in_content][run.tag] += 1
            else:
                n = len(run.text.split())
                words[run.in_content] += n
                held[run.in_content].update(dict.fromkeys(run.names, n))
    weights = Weights()
    if not words[True] or not words[False]:
        return weights
    for tag in tags[True] | tags[False]:
        odds = log((tags[False][tag] + 1) / (words[False] + 10)) - log((tags[True][tag] + 1) / (words[True] + 10))
        weights.tag[tag] = float(np.clip(odds, 0.25, 2))
    weights.outside |= {x for x, n in held[False].items() if n >= 100 and n > 20 * held[True][x]} - CONTENT
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the stretch with the highest sum above 0, the first and longest of equals."""
    best, region, total, begin = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, begin = 0.0, i
        total += score
        if total > best or total == best > 0 and region[0] == begin:
            best, region = total, (begin, i + 1)
    return region


def regions(scores: list[float], share: float) -> list[tuple[int, int]]:
    """The best region, and those before and after it that score at least `share` times as much, in order."""
    found, open_, least = [], [(0, len(scores))], 0.0
    while open_:
        low, high = open_.pop()
        begin, end = (low + i for i in best_region(scores[low:high]))
        total = sum(scores[begin:end])
        if begin < end and total >= least:
            least = least or share * total
            found.append((begin, end))
            open_ += [(low, begin), (end, high)]
    return sorted(found)


def main_text(html: str | None, weights: Weights) -> str:
    """Blocks of the main text, two line breaks apart; white space within a block is one space.

    A page that names its content may hold several articles. Those that score at least a third as
    much as the best belong to the text; smaller ones are mostly teasers for other pages.
    """
    runs = read_page(html or "")
    named = any(r.in_content and r.text and r.text.strip() for r in runs)
    scores, content = [], []
    for r in runs:
        known = bool(r.names & weights.outside)
        content.append(not known and (r.in_content or not named))
        if known:
            scores.append(0.0)
        elif r.text is None:
            scores.append(0.0 if r.in_content else -weights.of(r.tag))
        else:
            n = len(r.text.split())
            scores.append(float(n if content[-1] else -n))
    blocks: dict[int, list[str]] = {}
    for begin, end in regions(scores, OTHER_ARTICLES if named else 1.1):
        while begin and runs[begin - 1].block == runs[begin].block:  # a block belongs to the region as a whole
            begin -= 1
        while end < len(runs) and runs[end].block == runs[end - 1].block:
            end += 1
        for r, plain in zip(runs[begin:end], content[begin:end], strict=True):
            if plain and r.text is not None:
                blocks.setdefault(r.block, []).append(unescape(r.text))
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(x for x in lines if x)


def fit_weights(pages: DataFrame, *, most: int = LABELLED_PAGES) -> Weights:
    """Learn from up to `most` pages (page_id, html) that name their content, chosen by a hash."""
    html = F.col("html").cast("string")
    named = pages.where(html.rlike(r"(?i)<(article|main)\b")).select(F.xxhash64("page_id", html).alias("h"))
    edge = named.distinct().orderBy("h").limit(most).agg(F.max("h")).first()[0]
    if edge is None:
        return Weights()

    rows = pages.where(html.rlike(r"(?i)<(article|main)\b")).where(F.xxhash64("page_id", html) <= edge)
    return learn(r[0] for r in rows.select(html).distinct().toLocalIterator())


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """page_id, url, text and n_chars of every row of `pages` (page_id, url, html).

    NULL and empty pages, and pages without any content, have an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(weights)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(x, sent.value) for x in batch["html"].to_pylist()]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    plain = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return plain.mapInArrow(read, f"page_id {dict(plain.dtypes)['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract(pages, fit_weights(pages))
