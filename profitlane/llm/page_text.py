"""Main text of web pages by a tree-structured graphical model.

Every element and every run of text of a page is a node that is either main text or not.
Each node has a score from its own features (tag, words of its class and id, length, share
of links), and potentials tie parents to children. One pass of messages up the tree and
one down give each node's exact marginal probability; text whose marginal is at least one
half is kept. All weights are trained from labelled pages by maximum likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .labelled_pages import labelled_pages
from .tables import map_batches

#: Comments, elements without readable text (closed at once, or up to their end), and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|select|object|audio|video|canvas)(?=[\s/>])[^>]*/>"
    r"|<(script|style|noscript|template|textarea|select|svg|title|iframe|object|audio|video|canvas)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote opens a value only after "=", and closes it only where the next attribute or the end can follow.
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')(?=[\s/>])|[^>])*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img input".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
#: Elements that end an open one of the same kind, and where the search for it stops.
ENDS = {"li": ("li", "ul", "ol"), "dt": ("dt", "dd", "dl"), "dd": ("dt", "dd", "dl"), "tr": ("tr", "table"), "td": ("td", "th", "tr", "table"), "th": ("td", "th", "tr", "table")}
NAMED = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
LABEL = re.compile(r"data-main=.([01])")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words in class and id names, by what they usually hold.
HINTS = {word: kind for kind, words in {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs links skip",
    "head": "header masthead topbar top logo branding hero",
    "foot": "footer foot bottom copyright legal colophon contentinfo",
    "side": "sidebar side aside widget related recommended recommendations complementary more rail teaser popular trending",
    "ad": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner outbrain taboola commercial",
    "notice": "cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription paywall signup dialog message",
    "talk": "comment comments reply replies respond disqus discussion feedback review reviews forum thread reactions",
    "share": "share sharing social follow tags meta byline author toolbar tools buttons print",
    "form": "form login search signin register contact captcha poll survey",
    "main": "article content main post entry story body text page blog prose articlebody",
}.items() for word in words.split()}
TAGS = frozenset("article main section div nav header footer aside form p h1 h2 h3 h4 h5 h6 ul ol li dl dd dt table tr td th blockquote pre figure figcaption button fieldset body address details".split())


@dataclass
class Page:
    """Nodes in page order: parents come before their children."""

    parent: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    truth: list[int] = field(default_factory=list)


@lru_cache(maxsize=20_000)
def _element_features(tag: str, names: str) -> list[str]:
    hints = {HINTS[w] for w in (part.lower() for part in NAME_PART.findall(names)) if w in HINTS}
    return ["element", f"tag {tag if tag in TAGS else 'other'}", *[f"named {hint}" for hint in sorted(hints)]]


def _text_features(text: str, linked: int, tag: str) -> list[str]:
    size = len(text)
    return ["text", f"size {min(4, size.bit_length() // 2)}", f"links {round(3 * min(1.0, linked / size))}", f"in {tag if tag in TAGS else 'other'}",
            "sentence" if text[-1] in ".!?…。؟\"”»" else "phrase", *(["rights"] if "©" in text else [])]


def parse_page(html: str) -> Page:
    """The page as a tree of block elements, with the text runs between them as leaves."""
    page, stack, pieces = Page([-1], [["root"]], [None], [0]), [(0, "root")], []
    linked = links = end = 0

    def close_run() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            at, tag = stack[-1]
            page.parent.append(at)
            page.features.append(_text_features(text, linked, tag))
            page.text.append(text)
            page.truth.append(page.truth[at])
        pieces.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            pieces.append(piece)
            linked += len(piece) if links else 0

    for mark in MARKUP.finditer(html):
        add(html[end:mark.start()])
        end = mark.end()
        if not mark[3]:
            continue
        closing, tag = mark[2], mark[3].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close_run()
        links = 0
        if tag in VOID:
            continue
        if closing:
            for at in range(len(stack) - 1, 0, -1):
                if stack[at][1] == tag:
                    del stack[at:]
                    break
            continue
        if stack[-1][1] == "p":
            stack.pop()
        same, *stops = ENDS.get(tag, ("", ""))
        for at in range(len(stack) - 1, 0, -1) if same else ():
            if stack[at][1] == tag or stack[at][1] == same:
                del stack[at:]
                break
            if stack[at][1] in stops:
                break
        label = LABEL.search(mark[4])
        page.parent.append(stack[-1][0])
        page.features.append(_element_features(tag, " ".join(NAMED.findall(mark[4]))))
        page.text.append(None)
        page.truth.append(int(label[1]) if label else page.truth[stack[-1][0]])
        stack.append((len(page.parent) - 1, tag))
    add(html[end:])
    close_run()
    return page


def _either(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return a + log(1 + exp(b - a)) if a > b else b + log(1 + exp(a - b))


@dataclass
class PageModel:
    """``scores``: log-odds by feature. ``ties``: log-potentials [child is text][parent][child]."""

    scores: dict[str, float] = field(default_factory=dict)
    ties: list[list[list[float]]] = field(default_factory=lambda: [[[0.0, 0.0], [0.0, 0.0]] for _ in range(2)])

    def messages(self, page: Page) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of each node: marginal, from its subtree alone, and of its parent without it."""
        score, n = self.scores.get, len(page.parent)
        below = [sum([score(f, 0.0) for f in features]) for features in page.features]
        sent, without = [0.0] * n, [0.0] * n
        for at in range(n - 1, 0, -1):
            (t00, t01), (t10, t11) = self.ties[page.text[at] is not None]
            sent[at] = _either(t10, t11 + below[at]) - _either(t00, t01 + below[at])
            below[page.parent[at]] += sent[at]
        odds = below[:]
        for at in range(1, n):
            (t00, t01), (t10, t11) = self.ties[page.text[at] is not None]
            without[at] = rest = odds[page.parent[at]] - sent[at]
            odds[at] = below[at] + _either(t01, t11 + rest) - _either(t00, t10 + rest)
        return odds, below, without

    def main_text(self, html: str | None) -> str:
        """The kept text runs in page order, joined by an empty line."""
        page = parse_page(html or "")
        odds, _, _ = self.messages(page)
        return "\n\n".join(text for text, value in zip(page.text, odds, strict=True) if text is not None and value >= 0)


def train_page_model(pages: list[str], steps: int = 120, rate: float = 0.3, decay: float = 2e-3) -> PageModel:
    """Maximum likelihood on pages whose ``data-main`` attributes mark the main text.

    The slope of the likelihood is what the labels count minus what the model expects,
    and both come from the marginals of one pass up and down.
    """
    parsed, model = [parse_page(html) for html in pages], PageModel()
    names = sorted({f for page in parsed for features in page.features for f in features})
    place, values = {name: at for at, name in enumerate(names)}, np.zeros(len(names) + 8)
    size, total = sum(len(page.parent) for page in parsed), np.zeros(len(names) + 8)
    for _ in range(steps):
        slope = -decay * values * size / 50
        for page in parsed:
            odds, below, without = model.messages(page)
            for at, (truth, value) in enumerate(zip(page.truth, odds, strict=True)):
                miss = truth - 1 / (1 + exp(-max(-500.0, min(500.0, value))))
                for name in page.features[at]:
                    slope[place[name]] += miss
                if at:
                    kind = page.text[at] is not None
                    joint = [self_ + up * without[at] + down * below[at] for (up, down), self_ in zip(((0, 0), (0, 1), (1, 0), (1, 1)), sum(model.ties[kind], []), strict=True)]
                    most = max(joint)
                    joint = [exp(x - most) for x in joint]
                    for k in range(4):
                        slope[len(names) + 4 * kind + k] += (2 * page.truth[page.parent[at]] + truth == k) - joint[k] / sum(joint)
        total += slope**2
        values += rate * slope / np.sqrt(total + 1e-9)
        ties = values[len(names):].reshape(2, 2, 2).tolist()
        model = PageModel(dict(zip(names, values.tolist())), ties)
    return model


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``pages`` with the main text of the column ``html`` instead of it, as ``text``.

    Without a ``model``, one is trained on ``labelled_pages``. A missing page, or one without
    main text, gives an empty text. All rows and other columns stay; a column already named
    ``text`` is replaced.
    """
    model = model or train_page_model(labelled_pages())
    rest = [c for c in pages.columns if c not in ("html", "text")]
    shared = pages.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*[pages.schema[c] for c in rest], T.StructField("text", T.StringType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(html.as_py()) for html in batch.column(len(rest))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*rest, "text"])

    return map_batches(pages.select(*rest, "html"), work, schema)
