"""The main text of web pages, without menus, adverts, comments and other boilerplate.

A page becomes a sequence of blocks: paragraphs, headings, list items and so on.  A linear
classifier rates how much each looks like part of the article, by the names and classes of the
elements around it, its length and its share of links.  No page is labelled, so its weights are
stated below, not learnt.  Ratings alone would cut short lines out of an article and keep long
ones in a menu.  So neighbours are labelled together: rating a block against its sign costs
the rating, and labelling two blocks apart costs more the closer they are on the page and in its
element tree.  The labels with the least total cost are a minimum cut, found by maximum flow.

Pages are read one by one where they are; nothing is shuffled.

Defined results for unusual rows: a page that is NULL, empty or without any article text gives an
empty text; unclosed and misplaced tags are read as browsers do in common cases; rows that repeat an
id give one result each; other columns are ignored.  Blocks whose label is plain from their own
rating are settled first, so that long pages take time in proportion to their length.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm.common import text_batches
from tundra.sources.tables import load

# Elements that have no end tag, that never show text, and that don't end a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("audio button canvas datalist head iframe noscript object script select style svg template textarea title video".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output progress q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# A start tag of the first kind ends an open element of the second, up to the nearest of the third.
ENDS = {**dict.fromkeys("address article aside blockquote center details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                        "main menu nav ol p pre section table ul".split(), (("p",), ("button", "td", "th", "table"))),
        "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
        "option": (("option",), ("select",))}

# What the names of elements and classes say about the text inside.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment commentlist comments consent "
    "cookie cookies copyright dialog disclaimer disqus feedback follow foot footer form gdpr header hidden login masthead menu modal nav "
    "navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion recommended related replies "
    "reply respond responses search share sharing sidebar sidenav signin signup skip social sponsor sponsored submenu subscribe "
    "subscription toolbar topbar trending widget widgets".split())
ARTICLE_WORDS = frozenset("article body content entry main post prose story text".split())
LAYOUT_WORDS = frozenset("has no with without".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SECTION_END = re.compile(
    r"\W*\d*\W*(reader |user |leser|post a |leave a |related |more )?"
    r"(comments?|reply|articles?|posts?|stories|kommentare?|commentaires?|comentarios?|newsletter)\W*\d*\W*", re.I)
LEGAL = re.compile(r"\s*(©|\(c\)|copyright\b)|all rights reserved", re.I)

# Weights of the classifier and of the distance between neighbours, in hundredths.
IN_BOILERPLATE, IN_ARTICLE, IN_ARTICLE_CLASS, OUTSIDE = -800, 450, 200, -250
SHORT, PER_DOUBLING, ALL_LINKS, SENTENCE, HEADING, LEGAL_NOTE = -150, 60, -400, 50, 100, -300
ADJACENT, SAME_PARENT, SAME_SECTION = 40, 80, 40


class Element:
    """An open or closed element: its place in the tree and what it says about its text."""
    __slots__ = ("tag", "parent", "hint", "silent", "splits")

    def __init__(self, tag: str, parent: Element | None, hint: int = 0, silent: bool = False, splits: bool = True):
        self.tag, self.parent, self.hint, self.silent, self.splits = tag, parent, hint, silent, splits

    def above(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


class Block:
    __slots__ = ("element", "text", "links")

    def __init__(self, element: Element, text: str, links: int):
        self.element, self.text, self.links = element, text, links


def name_hint(names: str) -> int:
    """What class names, an id or a role say: each name is judged by its words."""
    best = 0
    for name in names.split():
        words = {w.lower() for w in WORD.findall(name)}
        if words & LAYOUT_WORDS:
            continue
        about_article, against = bool(words & ARTICLE_WORDS), words & BOILERPLATE_WORDS
        if against and not (about_article and against == {"header"}):
            return IN_BOILERPLATE
        if about_article:
            best = IN_ARTICLE_CLASS
    return best


class Page(HTMLParser):
    """Reads a page into ``blocks``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hints: dict[tuple, int] = {}

    def read(self, html: str) -> list[Block]:
        self.reset()
        self.now = Element("", None)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = 0
        self.in_link = 0
        self.feed(html)
        self.close()
        self.end_block()
        return self.blocks

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                element = self.now
                while not element.splits:
                    element = element.parent
                self.blocks.append(Block(element, text, self.links))
            self.parts, self.links = [], 0

    def hint_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in ("html", "body"):
            return 0
        given = dict(attrs)
        if "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", ""):
            return IN_BOILERPLATE
        named = " ".join(given.get(a) or "" for a in ("class", "id", "role", "itemprop"))
        hint = self.hints.get(named)
        if hint is None:
            hint = name_hint(named)
            if len(self.hints) < 10_000:
                self.hints[named] = hint
        if tag in BOILERPLATE_TAGS:
            return IN_BOILERPLATE
        if tag == "header" and not hint and not any(e.hint > 0 for e in self.now.above()):
            return IN_BOILERPLATE
        return max(hint, IN_ARTICLE) if tag in ("article", "main") and hint >= 0 else hint

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.now.tag == "head" and tag not in IN_HEAD:
            self.now = self.now.parent
        if tag in ENDS:
            ended, limits = ENDS[tag]
            for e in self.now.above():
                if e.tag in ended:
                    self.end_block()
                    self.leave(e)
                    break
                if e.tag in limits:
                    break
        if tag in ("main", "article", "h1"):  # some pages are one form, or name a wrapper after a part
            for e in self.now.above():
                if e.hint < 0 and (tag == "main" or e.tag == "form"):
                    e.hint = 0
        inline = tag in INLINE
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif not inline:
                self.end_block()
            return
        hint = self.hint_of(tag, attrs) if attrs or not inline else 0
        splits = not inline or hint < 0
        if splits:
            self.end_block()
        self.now = Element(tag, self.now, hint, self.now.silent or tag in SILENT, splits)
        self.in_link += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML, but for drawings
        if tag == "svg":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for e in self.now.above():
            if e.tag == tag:
                if any(x.splits for x in self.up_to(e)):
                    self.end_block()
                self.leave(e)
                break
            if tag in INLINE and e.splits:
                break

    def up_to(self, last: Element) -> Iterator[Element]:
        for e in self.now.above():
            yield e
            if e is last:
                break

    def leave(self, element: Element) -> None:
        self.in_link -= sum(e.tag == "a" for e in self.up_to(element))
        self.now = element.parent

    def handle_data(self, data: str) -> None:
        if not self.now.silent:
            self.parts.append(data)
            if self.in_link:
                self.links += len(data)


def ratings(blocks: list[Block]) -> list[int]:
    """How much each block looks like article text; below zero, like boilerplate."""
    around: dict[Element, int] = {}

    def hint(element: Element | None) -> int:
        """The worst hint around a block if any is bad, else the best."""
        path = []
        while element is not None and element not in around:
            path.append(element)
            element = element.parent
        found = around[element] if element is not None else 0
        for e in reversed(path):
            found = min(found, e.hint) if min(found, e.hint) < 0 else max(found, e.hint)
            around[e] = found
        return found

    hints = [hint(b.element) for b in blocks]
    whole = IN_ARTICLE in hints
    found, ended = [], None
    for block, own in zip(blocks, hints):
        tag, n = block.element.tag, block.text.count(" ") + 1
        level = int(tag[1]) if len(tag) == 2 and tag[0] == "h" and tag[1].isdigit() else 0
        if ended and (0 < level <= ended[1] or ended[0] not in block.element.above()):
            ended = None
        if level > 1 and SECTION_END.fullmatch(block.text):
            ended = block.element.parent, level
        score = (IN_BOILERPLATE if ended else own) + (OUTSIDE if whole and own < IN_ARTICLE else 0)
        score += SHORT + min(PER_DOUBLING * n.bit_length(), 400) + ALL_LINKS * min(block.links, len(block.text)) // len(block.text)
        score += SENTENCE * (block.text[-1] in ".!?…\"”»") + HEADING * (level > 0) + (LEGAL_NOTE if LEGAL.match(block.text) else 0)
        found.append(score)
    return found


def neighbours(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """(block, later block, cost of labelling them apart)."""
    edges, last = {}, {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = ADJACENT
        parent = block.element.parent or block.element
        for place, cost in ((parent, SAME_PARENT), (parent.parent, SAME_SECTION)):
            before = last.get((place, cost))
            if before is not None:
                edges[before, i] = edges.get((before, i), 0) + cost
            last[place, cost] = i
    return [(a, b, c) for (a, b), c in edges.items()]


def minimum_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The labels with the least cost: the rating of each block labelled against its sign, and the
    cost of each edge between different labels."""
    scores, links = list(scores), [{} for _ in scores]
    for a, b, cost in edges:
        links[a][b] = links[b][a] = links[a].get(b, 0) + cost
    labels: list[bool | None] = [None] * len(scores)
    todo = list(range(len(scores)))
    while todo:  # a rating that outweighs all edges decides, and then adds to its neighbours' ratings
        i = todo.pop()
        if labels[i] is None and abs(scores[i]) >= sum(links[i].values()):
            labels[i] = scores[i] > 0
            for j, cost in links[i].items():
                del links[j][i]
                scores[j] += cost if labels[i] else -cost
                todo.append(j)
    open_ = [i for i, label in enumerate(labels) if label is None]
    for i, label in zip(open_, source_side([scores[i] for i in open_], open_, links)):
        labels[i] = label
    return labels


def source_side(excess: list[int], nodes: list[int], links: list[dict[int, int]]) -> list[bool]:
    """Which nodes stay connected to the source at maximum flow.  The source feeds nodes of positive
    excess and those of negative excess drain; flow goes along shortest paths, level by level."""
    left = dict(zip(nodes, excess))
    room = {i: dict(links[i]) for i in nodes}
    while True:
        level = {i: 0 for i in nodes if left[i] > 0}
        queue, reached = deque(level), False
        while queue:
            i = queue.popleft()
            reached |= left[i] < 0
            for j, free in room[i].items():
                if free and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [i in level for i in nodes]
        ways = {i: iter(room[i]) for i in level}
        for start in [i for i in level if level[i] == 0]:
            path = [start]
            while path and left[start] > 0:
                i = path[-1]
                if left[i] < 0:
                    sent = min(left[start], -left[i], *(room[a][b] for a, b in zip(path, path[1:])))
                    left[start] -= sent
                    left[i] += sent
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= sent
                        room[b][a] += sent
                    path, ways[start] = [start], iter(room[start])
                    continue
                step = next((j for j in ways[i] if room[i][j] and level.get(j) == level[i] + 1), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)


def main_text(page: Page, html: str | None) -> str:
    """The article on a page, its blocks joined by one space."""
    blocks = page.read(html) if html else []
    labels = minimum_cut(ratings(blocks), neighbours(blocks))
    return " ".join(b.text for b, keep in zip(blocks, labels) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) for every row of ``pages``."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        page = Page()
        for batch in batches:
            yield pd.Series([main_text(page, html) for html in batch], dtype=object)

    found = text_batches(pages).select("page_id", "url", extract("html").alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(load(spark, data_dir, "pages"))
