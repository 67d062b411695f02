"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and commas and passes them to the
elements around it, less the further out they are.  An element's points are
cut by the share of its text that is links.  The best element is taken as the
article's body.  Siblings are kept when they score well too, paragraphs beside
it when they read like prose, and headings when what they head is kept.  Inside
an ``article`` or ``main`` element everything but lists of links belongs to it.

Forms and elements named like page furniture are left out, unless they hold the
page's main ``article`` or most of its text: such a form or name belongs to the
layout.  A ``header`` inside an article holds its title and is read.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset(("script style noscript template head nav header footer aside button select "
                     "textarea iframe object svg dialog menu").split())
BLOCKS = frozenset(("address article aside blockquote body dd details div dl dt fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary "
                    "table tbody td tfoot th thead tr ul").split())
PARAGRAPHS = frozenset("p pre td blockquote li".split())
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {"p": BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot"}, "li": frozenset(["li"]),
            "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
            "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
TAG_POINTS = {"article": 10.0, "main": 8.0, "section": 2.0, "div": 2.0}
# Names of page furniture, as whole words in an element's class or id.
FURNITURE = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|footer|header|menu"
    r"|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share|sharing|sidebar"
    r"|social|sponsored|subscribe|widget)(?:$|[\s_-])")
# Readers may well write more than the author, so a discussion is taken for the
# page's text only when there is hardly anything else.  So is furniture beside an
# article, which may be short.
DISCUSSION = re.compile(r"(?i)(?:^|[\s_-])(?:comments?|replies)(?:$|[\s_-])")
MOST, NEARLY_ALL = 0.5, 0.95
ARTICLES = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLING_SHARE = 0.2
PASSED_ON = (1.0, 0.5, 0.25)
# A paragraph beside the article's body is prose from this length on, or when it
# is a sentence without links.
PROSE_CHARS = 80
PROSE_LINKS = 0.25
SENTENCE_END = re.compile(r"[.!?:…。！？][\"'”’»)]*$")
# From this share of linked text on, a part of an article is a list of links.
LINK_LIST = 0.5


class Element:
    __slots__ = ("tag", "parent", "children", "skipped", "points", "needed", "in_article")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, needed: float = 0.0):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        # The share of the page's text the element must hold to be read; 0 if its name is no furniture.
        self.needed = needed
        self.children: list[Element | str] = []
        self.points = TAG_POINTS.get(tag, 0.0)
        self.in_article: bool = tag in ARTICLES or parent is not None and parent.in_article


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)
        self.named: list[Element] = []
        self.open: Counter[str] = Counter()

    def leave(self, node: Element) -> None:
        """Closes ``node`` and all that is open in it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            node = self.at
            while node.parent is not None:
                if tag in ENDED_BY.get(node.tag, ()):
                    self.leave(node)
                    break
                if node.tag in BLOCKS:
                    break
                node = node.parent
        title = tag == "header" and self.at.in_article
        names = [value for name, value in attrs if value and name in ("class", "id")
                 and (DISCUSSION if title else FURNITURE).search(value)]
        needed = (NEARLY_ALL if any(map(DISCUSSION.search, names)) else MOST) if names or tag == "form" else 0.0
        hidden = any(name == "hidden" for name, _ in attrs)
        node = Element(tag, self.at, self.at.skipped or tag in SKIPPED and not title or hidden, needed)
        self.at.children.append(node)
        if needed and not node.skipped:
            self.named.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body"):
            self.leave(self.at)

    def handle_endtag(self, tag):
        if self.open[tag]:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self.leave(node)

    def handle_data(self, data):
        if not self.at.skipped:
            self.at.children.append(data)


def _blocks(top: Element) -> list[tuple[Element, str, int]]:
    """Text blocks under ``top`` in page order: block element, text and characters in links."""
    found: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    linked = 0
    owner = top

    def flush():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((owner, text, linked))
        parts.clear()
        linked = 0

    todo: list[tuple] = [("open", top, False)]
    while todo:
        step, node, in_link = todo.pop()
        if step == "text":
            parts.append(node)
            linked += len(node) * in_link
        elif step == "close":
            flush()
            owner = in_link
        elif not node.skipped:
            if node.tag in ("br", "hr"):
                parts.append(" ")
            if node.tag in BLOCKS:
                flush()
                todo.append(("close", node, owner))
                owner = node
            in_link = in_link or node.tag == "a"
            todo.extend(("text", child, in_link) if isinstance(child, str) else ("open", child, in_link)
                        for child in reversed(node.children))
    return found


def _inner_first(root: Element) -> list[Element]:
    """All elements, each after those inside it."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        order.append(node)
        todo.extend(child for child in node.children if isinstance(child, Element))
    return order[::-1]


def _with_inner(order: list[Element], own: dict[Element, np.ndarray]) -> dict[Element, np.ndarray]:
    """Every element's own figures plus those of all elements inside it."""
    sums, found = dict(own), {}
    for node in order:
        if node in sums:
            found[node] = sums[node]
            if node.parent is not None:
                sums[node.parent] = sums.get(node.parent, 0) + sums[node]
    return found


def _within(order: list[Element], tops: set[Element]) -> set[Element]:
    """The elements of ``tops`` and all inside them."""
    found: set[Element] = set()
    for node in reversed(order):
        if node in tops or node.parent in found:
            found.add(node)
    return found


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _skip_furniture(root: Element, named: list[Element]) -> None:
    """Marks the ``named`` elements as skipped that hold neither the main article nor most of the text."""
    own: dict[Element, float] = {}
    for block, text, linked in _blocks(root):
        own[block] = own.get(block, 0.0) + _points(text) * (1 - min(1, linked / len(text)))
    order = _inner_first(root)
    held = _with_inner(order, own)
    articles, spared = set(), set()
    for tag in ARTICLES:
        node = max((n for n in held if n.tag == tag and not n.needed), key=held.__getitem__, default=None)
        articles.add(node)
        while node is not None:
            spared.add(node)
            node = node.parent
    articles.discard(None)

    in_articles = _within(order, articles)
    for node in named:
        if node not in spared:
            needed = NEARLY_ALL if articles and node not in in_articles else node.needed
            node.skipped = held.get(node, 0.0) <= needed * held.get(root, 0.0)


def _is_prose(text: str, size: int, linked: int) -> bool:
    """Whether text beside an article's body reads like a paragraph; ``text`` is its end."""
    return linked < PROSE_LINKS * size if size >= PROSE_CHARS else not linked and bool(SENTENCE_END.search(text))


def _article_parts(best: Element, blocks: list[tuple[Element, str, int]], sizes: dict[Element, np.ndarray],
                   scores_well) -> tuple[set[Element], Element | None]:
    """The elements that make up the article around ``best``, and the ``article`` or ``main`` that holds them."""
    article = best.parent if best.tag not in ARTICLES else None
    while article is not None and article.tag not in ARTICLES:
        article = article.parent
    ends = {block: text for block, text, _ in blocks}

    def belongs(part: Element) -> bool:
        size, linked = sizes[part]
        if article is not None:
            return linked < LINK_LIST * size
        # Loose sections of the page itself are judged by their points alone.
        judged = part.tag in PARAGRAPHS or part.parent.parent is not None
        return best.tag not in ARTICLES and judged and _is_prose(ends.get(part, ""), size, linked)

    kept, node = {best}, best
    while node.parent is not None and node is not article:
        # From last to first: a heading stays when something under it does, or when the heading after it does.
        under: list[bool] = []
        next_heading = False
        for part in reversed(node.parent.children):
            if not isinstance(part, Element) or part not in sizes:
                continue
            if part.tag in HEADINGS and part is not node:
                stays = next_heading = any(under) if under else next_heading
                under = []
            else:
                stays = part is node or scores_well(part) or belongs(part)
                under.append(stays)
            if stays:
                kept.add(part)
        node = node.parent
        if article is None:
            break
    return kept, article


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty when the page has no text."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    if builder.named:
        _skip_furniture(builder.root, builder.named)
    blocks = _blocks(builder.root)
    order = _inner_first(builder.root)
    own: dict[Element, np.ndarray] = {}
    scored: dict[Element, None] = {}
    for block, text, linked in blocks:
        own[block] = own.get(block, 0) + np.array([len(text), linked])
        points = _points(text)
        node = block.parent if block.tag in PARAGRAPHS else block
        for share in PASSED_ON:
            if node is None:
                break
            node.points += points * share
            scored[node] = None
            node = node.parent
    if not scored:
        return ""
    sizes = _with_inner(order, own)

    def score(node: Element) -> float:
        text, linked = sizes.get(node, (0, 0))
        return node.points * (1 - min(1, linked / text)) if text else 0.0

    best = max(scored, key=score)
    least = SIBLING_SHARE * score(best)
    kept, article = _article_parts(best, blocks, sizes, lambda part: part in scored and score(part) >= least)
    # Text that stands between the parts of an article belongs to it as well.
    between = set()
    node = best.parent if article is not None else None
    while node is not None:
        between.add(node)
        node = node.parent if node is not article else None

    inside = _within(order, kept)
    return "\n".join(text for block, text, linked in blocks
                     if block in inside or block in between and linked < LINK_LIST * len(text))


def extract(html: str | Column) -> Column:
    """Column expression for a page's main text; null or empty html gives an empty text."""
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return F.arrow_udf(texts, "string").asNondeterministic()(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
