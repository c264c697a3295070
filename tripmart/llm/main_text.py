"""The main text of web pages, from flat text blocks and a small decision tree.

A page is read as a flat list of text blocks. Each block is described by its
word count and link density, those of the blocks around it, whether the page's
markup puts it in a surrounding part (menu, footer, comments) or in an article,
and whether a class, id or role around it hints at a surrounding part. Such
names are given to whole pages too, so they only weigh in. A form, or an element named after comments, is a surrounding
part unless it holds the page's main element, its main heading or nearly all of its text. A decision tree trained on the
labelled blocks below tells main text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.texts import prepare_texts
from tripmart.session import read_table

SURROUNDING, UNMARKED, ARTICLE = -1, 0, 1
UNREAD = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
SURROUNDING_TAGS = {"nav", "footer", "aside", "dialog", "menu"}
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
COMMENT_NAMES = set("comment comments comment-body comment-content comment-form comment-list comment-section comments-area comments-list comments-section disqus disqus-thread respond".split())
# Whole names that hint at a surrounding part; "no-sidebar" or "related-work" do not.
HINTS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related reply share sidebar signup social sponsor "
    "sponsored subscribe toolbar widget ad-banner ad-container ad-slot cookie-banner cookie-bar cookie-consent cookie-notice login-form main-menu "
    "main-nav main-navigation nav-menu newsletter-signup page-footer related-articles related-posts share-buttons share-links side-bar sidebar-left "
    "sidebar-right site-footer site-header site-navigation social-links social-share sponsored-content widget-area".split()
)

# Made-up example blocks: words and link density of the block before, the block itself and the block
# after, the part of the page it is in, 1 for a hint at a surrounding part, and 1 for main text.
LABELLED_BLOCKS = [
    (0, 0.0, 12, 1.0, 9, 0.0, SURROUNDING, 0, 0), (6, 1.0, 5, 1.0, 7, 1.0, SURROUNDING, 0, 0), (5, 1.0, 60, 0.0, 10, 0.0, SURROUNDING, 0, 0),
    (80, 0.0, 45, 0.0, 3, 0.0, SURROUNDING, 0, 0), (70, 0.0, 12, 0.0, 0, 0.0, SURROUNDING, 0, 0), (1, 1.0, 8, 0.0, 11, 0.0, SURROUNDING, 0, 0),
    (12, 0.0, 20, 0.1, 25, 0.0, SURROUNDING, 0, 0), (30, 0.0, 150, 0.0, 40, 0.0, SURROUNDING, 0, 0), (90, 0.0, 2, 0.0, 30, 0.0, SURROUNDING, 0, 0),
    (10, 1.0, 9, 0.0, 85, 0.0, SURROUNDING, 0, 0), (0, 0.0, 14, 0.0, 120, 0.0, SURROUNDING, 0, 0), (25, 0.0, 70, 0.0, 64, 0.0, SURROUNDING, 0, 0),
    (3, 1.0, 4, 1.0, 140, 0.0, SURROUNDING, 0, 0), (52, 0.0, 33, 0.0, 58, 0.1, SURROUNDING, 0, 0), (2, 1.0, 5, 1.0, 90, 0.0, UNMARKED, 0, 0),
    (8, 0.0, 9, 0.0, 40, 0.0, ARTICLE, 0, 1), (9, 0.0, 40, 0.0, 75, 0.0, ARTICLE, 0, 1), (75, 0.0, 1, 0.0, 2, 0.0, ARTICLE, 0, 1),
    (1, 0.0, 2, 0.0, 55, 0.0, ARTICLE, 0, 1), (55, 0.0, 160, 0.05, 30, 0.0, ARTICLE, 0, 1), (160, 0.0, 30, 0.2, 9, 0.0, ARTICLE, 0, 1),
    (1, 1.0, 6, 0.0, 35, 0.0, ARTICLE, 0, 1), (45, 0.0, 4, 0.0, 12, 0.0, ARTICLE, 0, 1), (0, 0.0, 3, 0.0, 0, 0.0, ARTICLE, 0, 1),
    (120, 0.0, 7, 1.0, 6, 1.0, ARTICLE, 0, 0), (7, 1.0, 6, 1.0, 8, 1.0, ARTICLE, 0, 0), (6, 1.0, 9, 0.9, 5, 0.0, ARTICLE, 0, 0),
    (20, 0.0, 50, 0.35, 60, 0.0, ARTICLE, 0, 1), (40, 0.0, 12, 0.4, 60, 0.1, ARTICLE, 0, 1), (33, 0.0, 3, 1.0, 50, 0.0, ARTICLE, 0, 0),
    (2, 1.0, 3, 1.0, 2, 1.0, UNMARKED, 0, 0), (3, 1.0, 2, 0.0, 4, 1.0, UNMARKED, 0, 0), (4, 1.0, 5, 0.0, 3, 1.0, UNMARKED, 0, 0),
    (5, 0.0, 48, 0.0, 66, 0.0, UNMARKED, 0, 1), (48, 0.0, 66, 0.1, 5, 0.0, UNMARKED, 0, 1), (66, 0.0, 5, 0.0, 71, 0.0, UNMARKED, 0, 1),
    (71, 0.0, 22, 0.0, 4, 1.0, UNMARKED, 0, 1), (4, 1.0, 35, 0.0, 2, 0.0, UNMARKED, 0, 1), (2, 0.0, 130, 0.0, 6, 0.5, UNMARKED, 0, 1),
    (130, 0.0, 6, 0.5, 3, 1.0, UNMARKED, 0, 0), (22, 0.0, 7, 0.1, 0, 0.0, UNMARKED, 0, 0), (0, 0.0, 4, 0.0, 5, 1.0, UNMARKED, 0, 0),
    (3, 1.0, 25, 0.8, 12, 0.6, UNMARKED, 0, 0), (60, 0.0, 18, 0.7, 9, 0.9, UNMARKED, 0, 0), (9, 0.9, 40, 0.6, 2, 0.0, UNMARKED, 0, 0),
    (3, 1.0, 8, 0.0, 52, 0.0, UNMARKED, 0, 1), (0, 0.0, 7, 0.0, 64, 0.0, UNMARKED, 0, 1), (44, 0.0, 3, 0.0, 58, 0.0, UNMARKED, 0, 1),
    (6, 0.0, 4, 0.0, 3, 0.0, UNMARKED, 0, 0), (3, 0.0, 5, 0.0, 0, 0.0, UNMARKED, 0, 0), (0, 0.0, 26, 0.0, 0, 0.0, UNMARKED, 0, 1),
    (1, 1.0, 6, 0.0, 8, 0.0, UNMARKED, 1, 0), (1, 1.0, 13, 0.0, 7, 0.0, UNMARKED, 1, 0), (60, 0.0, 12, 0.0, 70, 0.0, UNMARKED, 1, 0),
    (0, 0.0, 9, 0.0, 60, 0.0, UNMARKED, 1, 0), (70, 0.0, 8, 0.0, 0, 0.0, UNMARKED, 1, 0), (4, 1.0, 20, 0.0, 5, 1.0, UNMARKED, 1, 0),
    (55, 0.0, 13, 0.0, 62, 0.0, ARTICLE, 1, 0), (48, 0.0, 5, 0.0, 51, 0.0, ARTICLE, 1, 0), (80, 0.0, 18, 0.0, 6, 1.0, ARTICLE, 1, 0),
    (9, 0.0, 16, 0.0, 44, 0.0, ARTICLE, 1, 0), (5, 0.0, 4, 1.0, 6, 1.0, ARTICLE, 1, 0), (12, 0.0, 45, 0.7, 30, 0.5, UNMARKED, 1, 0),
    (7, 0.0, 52, 0.0, 66, 0.0, UNMARKED, 1, 1), (52, 0.0, 66, 0.0, 41, 0.1, UNMARKED, 1, 1), (66, 0.0, 41, 0.1, 4, 1.0, UNMARKED, 1, 1),
    (41, 0.0, 33, 0.0, 58, 0.0, UNMARKED, 1, 1), (3, 1.0, 120, 0.0, 5, 1.0, UNMARKED, 1, 1), (58, 0.0, 36, 0.0, 47, 0.0, ARTICLE, 1, 1),
    (8, 0.0, 64, 0.0, 72, 0.0, ARTICLE, 1, 1), (72, 0.0, 90, 0.1, 9, 0.0, ARTICLE, 1, 1), (2, 1.0, 2, 0.0, 3, 1.0, SURROUNDING, 0, 0),
    (3, 0.0, 1, 1.0, 2, 1.0, SURROUNDING, 0, 0), (0, 0.0, 2, 0.0, 1, 1.0, SURROUNDING, 0, 0), (40, 0.0, 28, 0.0, 35, 0.0, SURROUNDING, 0, 0),
    (64, 0.0, 80, 0.0, 52, 0.0, SURROUNDING, 0, 0), (90, 0.0, 24, 0.0, 0, 0.0, SURROUNDING, 0, 0), (9, 0.0, 37, 0.0, 44, 0.0, SURROUNDING, 0, 0),
    (50, 0.0, 110, 0.1, 60, 0.0, SURROUNDING, 0, 0), (30, 0.0, 10, 0.0, 45, 0.0, ARTICLE, 0, 1), (6, 0.0, 5, 0.0, 4, 0.0, ARTICLE, 0, 1),
    (50, 0.0, 12, 0.0, 9, 0.0, ARTICLE, 0, 1), (10, 0.0, 15, 0.0, 3, 0.0, ARTICLE, 0, 1), (3, 0.0, 2, 0.0, 8, 0.0, ARTICLE, 0, 1),
    (70, 0.0, 18, 0.0, 11, 0.0, ARTICLE, 0, 1), (44, 0.0, 16, 0.0, 3, 1.0, UNMARKED, 0, 1), (25, 0.0, 19, 0.0, 5, 0.0, UNMARKED, 0, 1),
]


# Letters of scripts that don't put spaces between words, with about how many make a word.
UNSPACED = [(re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]"), 2), (re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]"), 5)]
WHOLE_PAGE = 0.9  # share of a page's words


def count_words(text: str) -> int:
    """Words between white space, or as many as letters of unspaced scripts would make."""
    words = len(text.split())
    return words if text.isascii() else max(words, sum(len(letters.findall(text)) // size for letters, size in UNSPACED))


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, part of the page, hint) for each text block.

    ``wrappers`` are the numbers of forms and comment elements, counted in page
    order, that hold the main text and therefore mark nothing.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int, bool]] = []
        self.open: list[tuple[str, int | None, bool]] = [("", UNMARKED, False)]  # None: not read at all
        self.text: list[str] = []
        self.linked = 0
        self.link: tuple[int, int] | None = None  # open elements and blocks before the link
        self.ignored = wrappers
        self.words = 0
        self.seen: list[list[int]] = []  # of each wrapper: open elements and words before it, words up to its end, 1 if it holds a main part
        self.inside: list[int] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            words = count_words(text)
            self.words += words
            self.blocks.append((text, words, min(self.linked, words), *self.open[-1][1:]))
        self.text, self.linked = [], 0

    def close_elements(self, at: int) -> None:
        """End all elements from place ``at`` on, and with them links that were never closed."""
        del self.open[at:]
        if self.link and self.link[0] > at:
            first = self.link[1] + 1
            self.blocks[first:] = [(text, words, 0, *rest) for text, words, _, *rest in self.blocks[first:]]
            self.link = None
        while self.inside and self.seen[self.inside[-1]][0] >= at:
            self.seen[self.inside.pop()][2] = self.words

    def whole_page_wrappers(self) -> frozenset[int]:
        return frozenset(i for i, (_, before, upto, main) in enumerate(self.seen) if main or upto - before > WHOLE_PAGE * self.words)

    def part(self, tag: str, attrs: Sequence[tuple[str, str | None]]) -> tuple[int | None, bool]:
        """The part of the page that an element is in, and whether names around it hint at a surrounding part."""
        _, around, hinted = self.open[-1]
        if around is None or tag in UNREAD:
            return None, False
        named = {name.replace("_", "-") for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()}
        if tag in ("html", "body"):
            named = set()
        wrapper = tag == "form" or not COMMENT_NAMES.isdisjoint(named)
        if wrapper:
            self.inside.append(len(self.seen))
            self.seen.append([len(self.open), self.words, self.words, 0])
            wrapper = self.inside[-1] not in self.ignored
        if tag in ("main", "h1"):
            for i in self.inside:
                self.seen[i][3] = 1
        if around == SURROUNDING or tag in SURROUNDING_TAGS or tag == "header" and around != ARTICLE or wrapper:
            return SURROUNDING, False
        own = not HINTS.isdisjoint(named)
        if tag in ("article", "main"):
            return ARTICLE, own  # an article inside a page that is called "sidebar" is an article
        return around, hinted or own

    def handle_starttag(self, tag: str, attrs: Sequence[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            if any(key == "href" for key, _ in attrs):
                self.link = len(self.open), len(self.blocks)
        elif tag not in INLINE and tag not in VOID:
            self.end_block()
            if self.open[-1][0] == "p" or self.open[-1][0] == tag == "li":
                self.close_elements(len(self.open) - 1)
            self.open.append((tag, *self.part(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: Sequence[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        elif tag not in INLINE and tag not in VOID:
            self.end_block()
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
            if at:
                self.close_elements(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is not None:
            self.text.append(data)
            if self.link:
                self.linked += count_words(data)


def read_blocks(html: str) -> list[tuple[str, int, int, int, bool]]:
    """The page's text blocks; it is read again if a form or a comments name turns out to hold the main text."""
    wrappers: frozenset[int] = frozenset()
    while True:
        parser = _Blocks(wrappers)
        parser.feed(html)
        parser.close()
        parser.end_block()
        parser.close_elements(1)
        found = parser.whole_page_wrappers() | wrappers
        if found == wrappers:
            return parser.blocks
        wrappers = found


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree by Gini impurity: (feature, threshold, at most, above), or a class."""
    if depth == 0 or y.min() == y.max():
        return int(2 * y.sum() >= len(y))
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= threshold
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, threshold, low)
    if best is None:
        return int(2 * y.sum() >= len(y))
    _, feature, threshold, low = best
    return feature, float(threshold), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> tuple | int:
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def extract_main_text(html: str | None) -> str:
    """Main-text blocks of a page in page order, joined by one space; empty if there are none."""
    blocks = read_blocks(html or "")
    shape = [(0, 0.0), *((words, linked / words) for _, words, linked, _, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, _, _, part, hinted) in enumerate(blocks):
        features = (*shape[i], *shape[i + 1], *shape[i + 2], part, hinted)
        node = block_tree()
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return " ".join(kept)


def main_text(html: str) -> Column:
    """The main text of a column of whole pages; null pages give an empty text."""
    return F.pandas_udf(lambda pages: pd.Series([extract_main_text(p) for p in pages], dtype=object), "string")(html)


def run_page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    prepare_texts(spark)
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
