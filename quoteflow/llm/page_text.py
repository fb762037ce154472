"""The main text of web pages, found by a graphical model on the page's tree.

Each block element is main text or not. Its own features (tag, words in its
class and id, amount of text and links) and its parent's state speak for one or
the other. Messages passed up the tree and down again give every element's
probability. The weights are trained on labelled pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from math import exp, log1p
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.labelled_pages import training_pages
from quoteflow.sources.tables import read_table

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style head title noscript template svg iframe textarea select button object".split())
#: what can stand in a head; anything else ends it, as its end tag may be left out
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: elements that a slash at the end of their start tag closes; on others it means nothing
CLOSE_THEMSELVES = frozenset(["svg", "math"])
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: an open paragraph, list item or cell ends where one of these begins
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOUNDS = frozenset("ul ol dl table body html article section div main".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
ROUNDS = 20
RATE = 0.1
DECAY = 1e-4


class Block:
    """A block element: where it hangs in the tree, and what speaks for or against main text."""

    __slots__ = ("tag", "parent", "names", "label", "chars", "link_chars")

    def __init__(self, tag: str, parent: int, names: list[str], label: int):
        self.tag, self.parent, self.names, self.label = tag, parent, names, label
        self.chars = self.link_chars = 0

    def features(self) -> list[str]:
        """Names of the features that the element has."""
        size = "none" if not self.chars else "short" if self.chars < 60 else "long"
        linked = self.link_chars * 2 > self.chars
        named = [f"name {n}" for n in self.names] or [f"unnamed {self.tag} with {size}"]
        return ["any", f"tag {self.tag}", f"text {size}", f"linked {linked}", *named]


class PageTree(HTMLParser):
    """Block elements of a page in order (a parent before its children) and the text in each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("page", -1, [], 0)]
        self.texts: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("page", 0)]
        self._unread = self._links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._end({"head"}, frozenset())
        if tag in UNREAD:
            self._unread += 1
            self._open.append((tag, self._open[-1][1]))
            return
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, BOUNDS)
        if tag in ENDS_SAME:
            self._end(ENDS_SAME[tag], BOUNDS - {"div"})
        if tag in VOID:
            self.texts.append((self._open[-1][1], " "))
            return
        block = self._open[-1][1]
        if tag in INLINE:
            self._links += tag == "a"
        else:
            given = dict(attrs)
            parent = self.blocks[block]
            named = f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}"
            label = int(given["data-main"]) if "data-main" in given else parent.label
            self.blocks.append(Block(tag, block, [n.lower() for n in NAME_PARTS.findall(named)], label))
            block = len(self.blocks) - 1
            self.texts.append((block, " "))
        self._open.append((tag, block))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in CLOSE_THEMSELVES:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, frozenset())

    def _end(self, tags: set[str], bounds: frozenset[str]) -> None:
        """Close the innermost open element of these tags and all in it, unless a bound lies between."""
        for at in range(len(self._open) - 1, 0, -1):
            tag = self._open[at][0]
            if tag in tags:
                for closed, _ in self._open[at:]:
                    self._unread -= closed in UNREAD
                    self._links -= closed == "a"
                    if closed not in INLINE:
                        self.texts.append((self._open[at - 1][1], " "))
                del self._open[at:]
                return
            if tag in bounds:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and not data.isspace():
            self._end({"head"}, frozenset())
        if self._unread:
            return
        block = self._open[-1][1]
        self.texts.append((block, data))
        size = len(data) if not data.isspace() else 0
        self.blocks[block].chars += size
        if self._links:
            self.blocks[block].link_chars += size


class Weights(NamedTuple):
    """Log-odds that features give an element, by itself and for each state of its parent."""

    features: dict[str, float]
    pairs: dict[int, float]


def _log_add(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


def marginals(blocks: list[Block], weights: Weights) -> list[tuple[float, float]]:
    """For each element: the probability that it is main text, and that it and its parent both are.

    Values are log-odds of main text against not. ``pairs`` adds to an
    element's log-odds where its parent is not main text (0) or is (1).
    """
    own = [sum(weights.features.get(f, 0.0) for f in block.features()) for block in blocks]
    below, up = own[:], [(0.0, 0.0)] * len(blocks)
    for at in range(len(blocks) - 1, 0, -1):
        outside, inside = (_log_add(0.0, below[at] + weights.pairs[state]) for state in (0, 1))
        up[at] = (outside, inside)
        below[blocks[at].parent] += inside - outside
    first = 1 / (1 + exp(-max(-500.0, min(500.0, below[0]))))
    found = [(first, 0.0)]
    for at in range(1, len(blocks)):
        parent = found[blocks[at].parent][0]
        given = [exp(min(0.0, below[at] + weights.pairs[state] - up[at][state])) for state in (0, 1)]
        found.append(((1 - parent) * given[0] + parent * given[1], parent * given[1]))
    return found


def train(pages: list[str]) -> Weights:
    """Weights that make the labels of ``pages`` likely, by gradient steps page after page."""
    weights = Weights(defaultdict(float), {0: -1.0, 1: 1.0})
    trees = [PageTree(page).blocks for page in pages]
    for _ in range(ROUNDS):
        for blocks in trees:
            found = marginals(blocks, weights)
            for block, (main, both) in zip(blocks, found):
                for feature in block.features():
                    weights.features[feature] += RATE * (block.label - main - DECAY * weights.features[feature])
                if block.parent >= 0:
                    inside = blocks[block.parent].label
                    weights.pairs[1] += RATE * (inside * block.label - both)
                    weights.pairs[0] += RATE * ((1 - inside) * block.label - (main - both))
    return Weights(dict(weights.features), weights.pairs)


@cache
def default_weights() -> Weights:
    """Weights trained on the labelled pages that come with the library."""
    return train(training_pages())


def main_text(html: str | None, weights: Weights) -> str:
    """The main text of a page: blocks in page order, white space as single blanks; empty if there is none."""
    tree = PageTree(html or "")
    main = [probability >= 0.5 for probability, _ in marginals(tree.blocks, weights)]
    return " ".join("".join(text if main[block] else " " for block, text in tree.texts).split())


def extract(pages: DataFrame, weights: Weights | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` and the main text of each whole page as ``text``. A null page has empty text."""
    trained = weights or default_weights()

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, trained) for html in batch], dtype=object)

    return pages.withColumn("text", texts(F.col(html_col)))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all stored pages."""
    pages = extract(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
