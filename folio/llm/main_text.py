"""The main text of web pages, found by gradient-boosted trees over the nodes of each page's tree.

A model trained on labelled layouts tells for every block, and for every run of text in one, how
likely it holds main text, from its subtree's size and link density, the words in its attributes,
its depth and its siblings. These votes can contradict each other, a paragraph being kept inside a
dropped sidebar. Decoding settles them for the page as a whole: among all choices without such a
contradiction it takes the one with the greatest sum of votes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.boosting import BoostedTrees
from folio.llm.html_tree import Node, parse
from folio.llm.layouts import MARK, labelled_page
from folio.session import ship_package

#: Labelled pages that the trees are fitted to, and the size of the model.
FIT_PAGES, TREES, DEPTH, RATE = 500, 60, 5, 0.3
PAGES_AT_ONCE = 100

#: Parts of class, id and role names that tell main text from each sort of furniture.
NAMES = (
    "content article post entry story main text body",
    "nav navbar navigation topnav menu breadcrumb",
    "header masthead banner topbar brand logo",
    "footer copyright colophon bottom legal",
    "side right-col related widget recommend popular more",
    "cookie consent notice alert popup modal gdpr message paywall overlay",
    "ad ads adsense advert sponsor promo",
    "form newsletter subscri signup search login",
    "comment discuss response repl disqus",
    "share social tags tools",
)
_NAMES = [re.compile(rf"(?<![a-z])(?:{'|'.join(n if len(n) > 3 else n + '(?![a-z])' for n in names.split())})") for names in NAMES]
_TAGS = ("article main", "nav menu", "header", "footer", "aside", "form button fieldset", "p pre blockquote", "h1", "h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody tr td th", "div section", "")
_TAG = {tag: i for i, tags in enumerate(_TAGS) for tag in (tags.split() or [""])}
_TAG_ROWS = np.eye(len(_TAGS)).tolist()
#: Elements that say what they hold without a name.
_SAYS = {"article": 0, "main": 0, "nav": 1, "menu": 1, "header": 2, "footer": 3, "aside": 4, "form": 7}


@lru_cache(maxsize=100_000)
def _named(tag: str, tokens: str) -> tuple[float, ...]:
    """For each of :data:`NAMES` whether an element's tag or attributes use one of its words."""
    return tuple(float(_SAYS.get(tag) == i or bool(names.search(tokens))) for i, names in enumerate(_NAMES))


def features(nodes: list[Node]) -> np.ndarray:
    """A row for each node of :func:`folio.llm.html_tree.parse`."""
    n = len(nodes)
    size, linked, runs, depth = [len(x.text) for x in nodes], [x.linked for x in nodes], [int(not x.tag) for x in nodes], [0] * n
    children, place = [0] * n, [0] * n
    for i in range(1, n):
        parent = nodes[i].parent
        depth[i], place[i] = depth[parent] + 1, children[parent]
        children[parent] += 1
    for i in range(n - 1, 0, -1):
        parent = nodes[i].parent
        size[parent] += size[i]
        linked[parent] += linked[i]
        runs[parent] += runs[i]
    # The longest run of text directly in a block or in a block of it.
    longest = [0 if node.tag else len(node.text) for node in nodes]
    for level in range(2):
        inside = longest.copy()
        for i in range(1, n):
            inside[nodes[i].parent] = max(inside[nodes[i].parent], longest[i])
        longest = inside
    rows, total, above = [], max(size[0], 1), []
    for i, node in enumerate(nodes):
        parent = max(node.parent, 0)
        own = _named(node.tag, node.tokens)
        above.append(tuple(map(max, own, above[parent])) if i else own)
        rows.append(
            (
                *_TAG_ROWS[_TAG.get(node.tag, len(_TAGS) - 2)],
                *own,
                *above[parent],
                size[i],
                size[i] / total,
                linked[i] / max(size[i], 1),
                size[i] / max(runs[i], 1),
                depth[i],
                children[i],
                children[parent],
                place[i] / max(children[parent], 1),
                size[i] / max(size[parent], 1),
                size[parent] / total,
                linked[parent] / max(size[parent], 1),
                size[parent] / max(runs[parent], 1),
                longest[parent] / total,
                _TAG.get(nodes[parent].tag, len(_TAGS) - 2),
            )
        )
    return np.array(rows, float)


def labelled_nodes(pages: range) -> tuple[np.ndarray, np.ndarray]:
    """Features of all nodes of made-up pages, and whether each holds any main text."""
    rows, labels = [], []
    for seed in pages:
        nodes = parse(labelled_page(seed))
        marked = np.zeros(len(nodes), bool)
        for i, node in enumerate(nodes):
            marked[i] = MARK in node.tokens or (i > 0 and marked[node.parent])
        holds = marked & np.array([not node.tag for node in nodes])
        for i in range(len(nodes) - 1, 0, -1):
            holds[nodes[i].parent] |= holds[i]
        for node in nodes:
            node.tokens = node.tokens.replace(MARK, "").strip()
        rows.append(features(nodes))
        labels.append(holds)
    return np.concatenate(rows), np.concatenate(labels)


def fit_trees(pages: int = FIT_PAGES) -> BoostedTrees:
    """Trees fitted to the nodes of the first ``pages`` labelled layouts."""
    return BoostedTrees(*labelled_nodes(range(pages)), TREES, DEPTH, RATE)


def decode(nodes: list[Node], votes: list[float]) -> list[bool]:
    """Which nodes to keep: the choice with the greatest sum of votes that doesn't contradict itself.

    No kept node lies in a dropped one, and a kept block holds a kept run of text.
    """
    keep, drop = list(votes), [-vote for vote in votes]
    # For each block the child that loses least by being kept, and what that gains.
    best, gain = [-1] * len(nodes), [-math.inf] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        if nodes[i].tag:
            keep[i] += min(gain[i], 0)
        parent, more = nodes[i].parent, keep[i] - drop[i]
        if i:
            keep[parent] += max(keep[i], drop[i])
            drop[parent] += drop[i]
            if more >= gain[parent]:
                best[parent], gain[parent] = i, more
    kept = [keep[0] > drop[0]]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and (keep[i] > drop[i] or best[nodes[i].parent] == i))
    return kept


def main_texts(pages: Iterable[str], trees: BoostedTrees) -> Iterator[str]:
    """The main text of each page: its kept runs of text in page order, one on a line."""
    pages = iter(pages)
    while some := [parse(html) for html in islice(pages, PAGES_AT_ONCE)]:
        votes = iter(trees.log_odds(np.concatenate([features(nodes) for nodes in some])).tolist())
        for nodes in some:
            kept = decode(nodes, list(islice(votes, len(nodes))))
            yield "\n".join(node.text for node, k in zip(nodes, kept) if k and not node.tag)


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is empty where the html is null, empty or holds no main text. Other columns are
    ignored, and repeated rows or ids are each extracted. ``trees`` are fitted unless given.
    """
    ship_package(pages.sparkSession)
    trees = trees or fit_trees()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = main_texts(((html.as_py() or b"").decode("utf-8", "replace") for html in batch.column(2)), trees)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(list(texts), pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("binary").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string")
