"""Extract the main text of web pages with a linear-chain conditional random field over the page's leaf blocks.

A page is cut into blocks: runs of text not broken by a block-level tag. Each block has features of its ancestors (tags,
and words of their classes and ids) and of its text (length, links, punctuation). The field scores each block as main
text or not, together with the labels of its neighbours, and Viterbi finds the best labelling.

The model always learns from made-up pages in many layouts (see ``MAIN`` and ``OTHER``), with menus, notices, comments and
the like. Pages that mark their article are labelled by their own markup: its blocks are main text and the rest is other
text. At most ``TRAINING_PAGES`` of them are used too, as they are and set into the other layouts.

Defined results: NULL and empty pages, and pages without main text, give the empty text. Repeated rows are separate
pages. Unclosed tags are fine.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshore.llm.tables import read_corpus, small_batches

TRAINING_PAGES = 150

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Tags whose content is never text of the page.
UNSEEN = frozenset("script style noscript template title svg iframe object select textarea button".split())
#: Tags that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Tags that close an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

#: Ancestor tags and, by group, words of classes and ids that count as features.
TAGS = "article main nav header footer aside form ul ol table section figure blockquote pre h1 h2 p li".split()
HINTS = {
    "content": "article content post entry story main body text",
    "menu": "nav navbar menu breadcrumb breadcrumbs toc pagination pager tabs",
    "frame": "header footer masthead top bottom copyright",
    "side": "sidebar side aside widget related recommended promo trending",
    "notice": "cookie consent notice banner alert popup modal newsletter subscribe",
    "advert": "ad ads advert advertisement adverts sponsor sponsored",
    "comments": "comment comments reply replies respond discussion disqus",
    "form": "form login signup search share social",
}
GROUPS = {word: group for group, words in HINTS.items() for word in words.split()}
FEATURES = {name: i for i, name in enumerate(["bias", *TAGS, *(f".{g}" for g in HINTS), "short", "long", "linked", "sentence", "first", "rights"])}

#: Where training pages put main text and other text.
MAIN = ('<article>', '<main>', '<div class="post-content">', '<div id="content">', '<section class="entry-body">', '<div class="article-text">', '<div>')
OTHER = (
    '<nav>', '<header>', '<footer>', '<aside>', '<form>', '<ul class="menu">', '<div class="sidebar">', '<div class="ad">', '<div class="cookie-notice">',
    '<section class="comments">', '<div id="comments">', '<div class="related">', '<div class="newsletter">', '<div class="footer">', '<div role="navigation">',
    '<div class="advert">', '<div class="share">', '<div class="banner">', '<div class="breadcrumbs">', '<div class="header">',
)
#: Texts of made-up pages: words of the story, and what stands around it.
STORY = "the a of and to in we they it was were with from after before town river garden market evening winter letter road bridge slowly found built asked carried small old new bright".split()
AROUND = (
    "Home", "About us", "Contact", "Products", "Log in", "Search", "Next page", "Read more", "Share this", "Most read", "Advertisement", "Sponsored",
    "We use cookies to improve this site.", "Accept all", "Subscribe to our newsletter for weekly updates!", "© 2024 Example Ltd. All rights reserved.",
    "Privacy policy", "Leave a comment", "Great post, thank you for sharing this with all of us!", "I don't agree with this at all. Where did you read that?",
    "You may also like these stories from last week.", "Buy now and save half the price on every order today!", "Posted by Ann, 3 comments",
)
MADE_PAGES = 60
Block = tuple[str, frozenset]


def _names(tag: str, attributes: str) -> frozenset:
    """Features of an element: its tag and the groups of its class and id words."""
    words = {w for m in NAMED.finditer(attributes) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())} if attributes else ()
    return frozenset({tag} & FEATURES.keys() | {f".{GROUPS[w]}" for w in words if w in GROUPS})


def blocks(page: str) -> list[Block]:
    """The page's leaf blocks: text in single spaces, and the names of the features that hold."""
    found: list[Block] = []
    open_tags: list[tuple[str, frozenset]] = []
    parts, linked, at = [], 0, 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            names = {"bias", *(n for _, own in open_tags for n in own)}
            names |= {n for n, holds in (
                ("short", len(text) < 40), ("long", len(text) > 120), ("linked", 2 * linked > len(text)),
                ("sentence", text[-1] in ".!?\"'»”"), ("first", not found), ("rights", "©" in text),
            ) if holds}
            found.append((text, frozenset(names)))
        parts, linked = [], 0

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text := html.unescape(text))
        if any(tag == "a" for tag, _ in open_tags):
            linked += len(text)

    while True:
        m = TAG.search(page, at)
        take(page[at : m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            close()
        if tag == "br":
            parts.append(" ")
        if tag in UNSEEN:
            if not m[1]:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif m[1]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
        elif tag not in VOID:
            if tag not in INLINE:  # a new block ends what was left open in the one before
                while open_tags and (open_tags[-1][0] in INLINE or open_tags[-1][0] == "p" or open_tags[-1][0] == tag in SIBLINGS):
                    open_tags.pop()
            open_tags.append((tag, _names(tag, m[3])))
    close()
    return found


class Field:
    """A linear-chain conditional random field with the labels other (0) and main text (1)."""

    def __init__(self) -> None:
        self.weights, self.moves = np.zeros(len(FEATURES)), np.zeros((2, 2))

    @staticmethod
    def matrix(page: list[Block]) -> np.ndarray:
        x = np.zeros((len(page), len(FEATURES)))
        for i, (_, names) in enumerate(page):
            x[i, [FEATURES[n] for n in names]] = 1
        return x

    def fit(self, pages: list[tuple[list[Block], list[int]]], rounds: int = 30, rate: float = 0.3, decay: float = 1e-3) -> Field:
        """Maximise the likelihood of the labels by stochastic gradient ascent with AdaGrad steps."""
        data = [(self.matrix(page), np.array(labels)) for page, labels in pages if page]
        seen_w, seen_m = np.full(len(FEATURES), 1e-2), np.full((2, 2), 1e-2)
        for _ in range(rounds):
            for x, y in data:
                n, up = len(y), np.stack([np.zeros(len(y)), x @ self.weights], 1)
                forth, back = up.copy(), np.zeros((n, 2))
                for i in range(1, n):
                    forth[i] += np.logaddexp(*(forth[i - 1][:, None] + self.moves))
                for i in range(n - 2, -1, -1):
                    back[i] = np.logaddexp(*(self.moves + up[i + 1] + back[i + 1]).T)
                total = np.logaddexp(*forth[-1])
                slope_w = x.T @ (y - np.exp(forth[:, 1] + back[:, 1] - total)) - decay * self.weights
                slope_m = -decay * self.moves
                if n > 1:
                    np.add.at(slope_m, (y[:-1], y[1:]), 1)
                    slope_m -= np.exp(forth[:-1, :, None] + self.moves + (up + back)[1:, None, :] - total).sum(0)
                seen_w += slope_w**2
                seen_m += slope_m**2
                self.weights += rate * slope_w / np.sqrt(seen_w)
                self.moves += rate * slope_m / np.sqrt(seen_m)
        return self

    def label(self, page: list[Block]) -> list[int]:
        """The best labelling, by Viterbi."""
        (a, b), (c, d) = self.moves.tolist()
        weights = dict(zip(FEATURES, self.weights.tolist()))
        other, main, came = 0.0, -math.inf, []
        for i, (_, names) in enumerate(page):
            score = sum([weights[n] for n in names])
            if i == 0:
                other, main = 0.0, score
                continue
            came.append((int(main + c > other + a), int(main + d > other + b)))
            other, main = max(other + a, main + c), max(other + b, main + d) + score
        labels = [int(main > other)] if page else []
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]


def relaid(main: list[str], other: list[str], rng: random.Random) -> tuple[list[Block], list[int]]:
    """The texts of a page in another layout, with their labels."""
    parts, labels = [], []

    def put(opening: str, texts: list[str], label: int, inside: str = "") -> str:
        tag = re.match(r"<(\w+)", opening)[1]
        labels.extend([label] * len(texts))
        short = label == 0 and rng.random() < 0.4
        return opening + "".join(f'<li><a href="/">{html.escape(t[:30])}</a></li>' if short else story(t) if label else f"<p>{html.escape(t)}</p>" for t in texts) + inside + f"</{tag}>"

    def story(text: str) -> str:
        """A paragraph; short ones may be items of a list or headings."""
        kind = rng.choice(["p", "p", "li", "h2"]) if len(text) < 60 else "p"
        return f"<ul><li>{html.escape(text)}</li></ul>" if kind == "li" else f"<{kind}>{html.escape(text)}</{kind}>"

    def others() -> str:
        return "".join(put(rng.choice(OTHER), rng.choices(other, k=rng.randint(1, 3)), 0) for _ in range(rng.randint(0, 3)))

    parts.append(others())
    opening = rng.choice(MAIN)
    cut = rng.randint(1, len(main))
    tag = re.match(r"<(\w+)", opening)[1]
    parts += [put(opening, main[:cut], 1).removesuffix(f"</{tag}>"), others() if rng.random() < 0.4 else ""]
    labels += [1] * len(main[cut:])
    parts += ["".join(map(story, main[cut:])), f"</{tag}>", others()]
    return blocks("<body>" + "".join(parts) + "</body>"), labels


def made_up(rng: random.Random) -> list[str]:
    """A story of paragraphs, some of them short."""
    sizes = rng.choices([rng.randint(2, 7), rng.randint(8, 20), rng.randint(20, 80)], k=rng.randint(2, 9))
    return [" ".join(rng.choices(STORY, k=size)).capitalize() + rng.choice([".", ".", ".", "?", ""]) for size in sizes]


def train(pages: list[str], layouts: int = 3, seed: int = 1) -> Field:
    """Fit the field on made-up pages and on pages that mark their article."""
    rng = random.Random(seed)
    examples = [(x, y) for x, y in (relaid(made_up(rng), list(AROUND), rng) for _ in range(MADE_PAGES)) if len(x) == len(y)]
    for page in pages:
        found = blocks(page)
        labels = [int("article" in names and not names & {"aside", "nav", "footer", "form", ".advert", ".comments"}) for _, names in found]
        main, other = ([text for (text, _), label in zip(found, labels) if label == wanted] for wanted in (1, 0))
        if main and other:
            examples.append((found, labels))
            examples += [(x, y) for x, y in (relaid(main[:12], other, rng) for _ in range(layouts)) if len(x) == len(y)]
    return Field().fit(examples)


def extractor(field: Field) -> Callable[[Column], Column]:
    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts = []
        for page in pages:
            found = blocks(page or "")
            texts.append("\n\n".join(text for (text, _), label in zip(found, field.label(found)) if label))
        return pd.Series(texts, dtype=object)

    return extract.asNondeterministic()


def fit_on(pages: DataFrame, rows: int = TRAINING_PAGES) -> Field:
    """Fit on a bounded sample of the pages (``page_id``, ``html``) that hold exactly one article. A threshold on a hash
    picks about twice the rows needed, so that no task sends many pages."""
    marked = pages.where(F.regexp_count("html", F.lit("(?i)<article[ >]")) == 1).where(F.length("html") < 20_000)
    share = F.lit(max(1, marked.count() // (2 * rows)))
    some = marked.where(F.pmod(F.xxhash64("page_id"), share) == 0)
    return train([r["html"] for r in some.orderBy(F.xxhash64("page_id"), "html").select("html").limit(rows).collect()])


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    small_batches(spark)
    pages = read_corpus(spark, folder, "pages")
    texts = pages.select("page_id", "url", extractor(fit_on(pages))("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
