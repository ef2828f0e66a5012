"""Extract the main text of web pages by a minimum cut.

A page is parsed into blocks of text.  A linear classifier gives each block a
cost for being called main text and one for being called boilerplate, from the
elements around it, their names, and the share of link text.  Neighbouring
blocks are joined by edges that cost more to cut the closer they stand in the
document tree.  The cheapest labelling of all blocks at once is a minimum cut
between the two labels, found by maximum flow, so a short line inside an
article stays with it and a stray paragraph in a menu does not.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
HIDDEN = frozenset("head title script style noscript template svg math iframe object canvas audio video select textarea".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body article aside main section nav header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
    "tfoot tr td th caption blockquote pre form fieldset legend figure figcaption address hr details summary dialog menu "
    "button label center title".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that leave an open head open; any other one, or text, ends it.
HEAD_CONTENT = frozenset("html head title base link meta script style noscript template".split())
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("td", "th", "tr"))
_ROW_GROUPS = _ROWS | frozenset("thead tbody tfoot caption colgroup".split())
_ITEM_BOUNDS = BLOCKS - frozenset("address div p label".split())
#: Elements whose end tag may be left out: which open ones they end when they start, and inside which they do not.
ENDED_BY_START = {
    "li": (frozenset(("li",)), _ITEM_BOUNDS),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), _ITEM_BOUNDS)),
    **dict.fromkeys(("td", "th"), (_CELLS, frozenset(("table", "tr")))),
    "tr": (_ROWS, frozenset(("table",))),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROW_GROUPS, frozenset(("table",)))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist", "optgroup"))),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select", "datalist"))),
}
#: Elements that hold page furniture; ``header`` only outside an article.
FURNITURE = frozenset("nav footer aside form menu button dialog fieldset label".split())
#: Words in a class, id or role that name page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices alert newsletter "
    "subscribe subscription signup login share sharing social related recommended recommendations comment comments "
    "disqus reply replies respond popup modal overlay widget toolbar pagination pager copyright legal disclaimer "
    "complementary contentinfo search teaser outbrain taboola".split()
)
ARTICLE_WORDS = frozenset("article content main post entry story body text".split())
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Weights of the classifier, in units of a cut between two sibling blocks.
IN_FURNITURE, IN_ARTICLE, IN_NAMED_ARTICLE, LINKS, FULL_LENGTH, OUTSIDE = 30.0, 8.0, 3.0, 6.0, 4.0, 1.0
SIBLINGS = 1.0


@dataclass(eq=False)
class Node:
    """A block element's place in the document tree."""

    number: int
    depth: int
    parent: Node | None


@dataclass(eq=False)
class Named:
    """An element whose name speaks of page furniture, and the length of the article text inside it."""

    outer: Named | None
    article: int = 0
    furniture: bool = True


@dataclass
class Block:
    """Text between two block boundaries and what surrounds it."""

    text: str
    node: Node
    linked: int
    furniture: bool
    named: Named | None
    article: bool
    named_article: bool


@dataclass
class _Open:
    tag: str
    node: Node
    #: Place in the stack of the innermost block element.
    block_at: int
    furniture: bool = False
    named: Named | None = None
    article: bool = False
    named_article: bool = False


class BlockParser(HTMLParser):
    """Splits a page into blocks; tolerates unclosed and stray tags.

    The work grows with the page's length, however deep its elements are nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Open("", Node(0, 0, None), 0)]
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.named: list[Named] = []
        self.pieces: list[str] = []
        self.linked = self.hidden = self.count = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Markup such as ``<![if IE]>`` is no text; what is no known section ends at the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            top = self.stack[-1]
            self.blocks.append(Block(text, top.node, self.linked, top.furniture, top.named, top.article, top.named_article))
        self.pieces, self.linked = [], 0

    def _leave(self, depth: int) -> None:
        for gone in self.stack[depth:]:
            self.hidden -= gone.tag in HIDDEN
            self.open[gone.tag] -= 1
        del self.stack[depth:]

    def _end_siblings(self, tag: str) -> None:
        """Leave the open elements that the start of ``tag`` ends."""
        ended, bounds = ENDED_BY_START[tag]
        left = sum(self.open[t] for t in ended)
        depth, i = 0, len(self.stack) - 1
        while left and i > 0 and self.stack[i].tag not in bounds - ended:
            if self.stack[i].tag in ended:
                depth, left = i, left - 1
            i -= 1
        if depth:
            self._leave(depth)

    def _end_head(self) -> None:
        if self.open["head"]:
            self._leave(next(i for i, o in enumerate(self.stack) if o.tag == "head"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.stack[-1].tag == "head" and tag not in HEAD_CONTENT):
            self._end_head()
        if tag == "br":
            self.pieces.append(" ")
        if tag in BLOCKS:
            self.flush()
        if tag in ENDED_BY_START:
            self._end_siblings(tag)
        if tag in BLOCKS:
            # A block element ends an open paragraph and the text styles opened in it.
            at = self.stack[-1].block_at
            if self.stack[at].tag == "p":
                self._leave(at)
        if tag in EMPTY:
            return
        top = self.stack[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        words = {w.lower() for w in _NAME_PARTS.findall(names)} if names else set()
        outer_header = tag == "header" and not (top.article or top.named_article)
        named = top.named
        if tag not in ("html", "body") and not words.isdisjoint(FURNITURE_WORDS):
            named = Named(top.named)
            self.named.append(named)
        self.count += 1
        block = tag in BLOCKS
        self.stack.append(
            _Open(
                tag,
                Node(self.count, top.node.depth + 1, top.node) if block else top.node,
                len(self.stack) if block else top.block_at,
                top.furniture or tag in FURNITURE or outer_header,
                named,
                top.article or tag in ("article", "main"),
                top.named_article or not words.isdisjoint(ARTICLE_WORDS),
            )
        )
        self.hidden += tag in HIDDEN
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.open[tag]:
            self._leave(next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self._end_head()
        if not self.hidden:
            self.pieces.append(data)
            if self.open["a"]:
                self.linked += len(data)

    def close(self) -> None:
        """End the page, and settle which names really mean furniture.

        An element that holds most of the article is a wrapper, whatever it is
        called (``content-with-sidebar``).
        """
        super().close()
        self.flush()
        for block in self.blocks:
            if block.named and block.article and not block.furniture:
                block.named.article += len(block.text)
        whole = sum(len(b.text) for b in self.blocks if b.article and not b.furniture)
        for named in reversed(self.named):
            if named.outer:
                named.outer.article += named.article
        for named in self.named:
            named.furniture = 2 * named.article <= whole or bool(named.outer and named.outer.furniture)
        for block in self.blocks:
            block.furniture |= bool(block.named and block.named.furniture)


def costs(block: Block, marked: bool) -> tuple[float, float]:
    """What it costs to call the block boilerplate, and to call it main text.

    On a page with a ``marked`` article, text without any sign of belonging to
    it is boilerplate; on other pages it is main text.
    """
    link_share = min(block.linked / len(block.text), 1.0)
    length = min(len(block.text) / 200, 1.0)
    main = IN_ARTICLE * block.article + IN_NAMED_ARTICLE * block.named_article + FULL_LENGTH * length * (1 - link_share)
    other = IN_FURNITURE * block.furniture + LINKS * link_share * (not block.article) + OUTSIDE * marked
    return main, other


def nearness(a: Block, b: Block) -> float:
    """Cost of cutting between neighbours: less for each tree level that parts them."""
    x, y = a.node, b.node
    while x is not y:
        if x.depth >= y.depth:
            x = x.parent
        else:
            y = y.parent
    return SIBLINGS / max(a.node.depth - x.depth, b.node.depth - x.depth, 1)


def minimum_cut(main: list[float], other: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each block whether it stays on the main text's side of the cheapest cut.

    Maximum flow along shortest paths, a layer of equal distances at a time.
    """
    n = len(main)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, forth: float, back: float) -> None:
        for x, y, c in ((a, b, forth), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(c)

    for i in range(n):
        # What both terminals could exchange through the block never decides.
        net = main[i] - other[i]
        if net > 0:
            join(source, i, net, 0.0)
        elif net < 0:
            join(i, sink, -net, 0.0)
    for a, b, cost in edges:
        join(a, b, cost, cost)

    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[full] ^ 1]
                del path[full:]
                continue
            while tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-9 and level.get(to[e]) == level[at] + 1:
                    break
                tried[at] += 1
            if tried[at] < len(out[at]):
                path.append(out[at][tried[at]])
                at = to[path[-1]]
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str) -> str:
    """The main text's blocks, one per line; empty if the page has none."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    marked = any((b.article or b.named_article) and not b.furniture for b in blocks)
    weighed = [costs(b, marked) for b in blocks]
    edges = [(i, i + 1, nearness(blocks[i], blocks[i + 1])) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        parent = (b.node.parent or b.node).number
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, SIBLINGS / 2))
        last[parent] = i
    kept = minimum_cut([m for m, _ in weighed], [o for _, o in weighed], edges)
    return "\n".join(b.text for b, k in zip(blocks, kept) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages (page_id, url, html)``.

    A null or empty page, or one without main text, has an empty text.  Text of
    scripts, styles and the head never counts; character references are
    decoded and white space within a block becomes one space.  Repeated rows
    are extracted each; other columns are ignored.  Pages are independent, so
    there is no shuffle.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[main_text(h) for h in batch["html"]])[["page_id", "url", "text"]]

    whole = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return whole.mapInPandas(extract, "page_id long, url string, text string")
