"""The main text of web pages, found by composite text density.

Running text has many characters per tag, menus and link lists have few, and
most of those stand inside links.  Each element of a page gets such a density,
adjusted for links.  The element whose children have the largest sum of
densities is the heart of the article.  An enclosing <article> or <main> is
taken whole.  Without one, the neighbours of the heart and of the elements around
it join when they hold running text about as dense, so that an article made of
several sections is whole, and sparse blocks at the heart's edges are left out.  A
single block must reach the lowest density on the path from the heart to the body.
Elements that state their purpose (navigation, footers, adverts, comments and so
on) are removed first and count for nothing.  Forms and telling names are weaker
signs: such an element stays when it holds the article or most of the text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.sources.files import read_table

#: Comments, elements whose content is not text, other declarations, and tags.
_ATTRIBUTES = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?![^\s/>]){_ATTRIBUTES}(?<=/)>"
    r"|<title(?![^\s/>]).*?(?:</title\s*>|(?=</head\s*>)|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe)(?![^\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_PURPOSE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|nav|navigation|navbar|menu|breadcrumbs?"
    r"|sidebar|footer|site-header|masthead|cookies?|consent|notices?|newsletter|subscribe|popup|modal|share|social"
    r"|related|comments?|complementary|contentinfo)(?:$|[\s_-])", re.IGNORECASE)

ASIDE_TAGS = {"nav", "footer", "aside", "button", "dialog", "menu", "object", "audio", "video", "canvas"}
ARTICLE_TAGS = {"article", "main"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Blocks that may hold a part of a page other than the article.
PART_TAGS = {"div", "section", "table", "tbody", "tr", "td"}
#: Elements that the start of another one closes, as their end tags are often left out.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "tr": {"tr"}} | {"p": BLOCK_TAGS}
#: The other way round: the elements that the start of a tag can close.
CLOSES = {tag: [left for left, by in CLOSED_BY.items() if tag in by] for tag in BLOCK_TAGS}
#: No start tag closes an element outside the innermost of these.
SCOPES = {"table", "ul", "ol", "dl", "div", "section", *ARTICLE_TAGS}


class _Node:
    __slots__ = ("tag", "parent", "children", "dropped", "doubtful", "in_link", "in_article", "own", "own_linked", "chars", "tags",
                 "link_chars", "link_tags", "start", "end")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool, doubtful: bool, start: int):
        self.tag, self.parent, self.children, self.start, self.end = tag, parent, [], start, start
        self.dropped, self.doubtful = dropped, doubtful
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.in_article = tag in ARTICLE_TAGS or (parent is not None and parent.in_article)
        self.own = self.own_linked = self.chars = self.tags = self.link_chars = self.link_tags = 0

    @property
    def plain(self) -> int:
        """Characters outside links."""
        return self.chars - self.link_chars


def _is_aside(tag: str, parent: _Node) -> bool:
    if tag == "header":  # an article's own header holds its title
        return not parent.in_article
    return tag in ASIDE_TAGS


def _is_doubtful(tag: str, attributes: str) -> bool:
    """Whether an element is a form or has a name that tells of another purpose than the article."""
    return tag == "form" or bool(attributes) and any(
        _ASIDE.search(next(filter(None, found.groups()), "")) for found in _PURPOSE.finditer(attributes))


def _parse(page: str) -> tuple[_Node, list[tuple[str | None, _Node]]]:
    """The page's root element and its text in order; None marks the border of a block."""
    root = node = _Node("html", None, False, False, 0)
    pieces: list[tuple[str | None, _Node]] = []
    # How many elements of each tag are open, in all and within each open scope: a search that would
    # find nothing is never begun, and one that finds something closes all it passes.
    opened, scopes = Counter(), [Counter()]

    def close(upto: _Node) -> _Node:
        at = node
        while at is not upto.parent:
            at.end = len(pieces)
            opened[at.tag] -= 1
            if at.tag in SCOPES:
                scopes.pop()
            else:
                scopes[-1][at.tag] -= 1
            at = at.parent
        return upto.parent

    def add(text: str) -> None:
        if text and not node.dropped:
            text = html.unescape(text)
            pieces.append((text, node))
            size = len(text) - text.count(" ")
            node.own += size
            node.own_linked += size * node.in_link

    place = 0
    for found in _MARKUP.finditer(page):
        add(page[place:found.start()])
        place = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in ("html", "head", "body"):
            continue
        if tag in BLOCK_TAGS:
            pieces.append((None, node))
        elif tag == "br" and not node.dropped:
            pieces.append((" ", node))
        if found["end"]:
            if opened[tag]:
                at = node
                while at.tag != tag:
                    at = at.parent
                node = close(at)
            continue
        if tag not in VOID_TAGS:
            if any(scopes[-1][left] for left in CLOSES.get(tag, ())):
                at = node
                while tag not in CLOSED_BY.get(at.tag, ()):
                    at = at.parent
                node = close(at)
            child = _Node(tag, node, node.dropped or _is_aside(tag, node), _is_doubtful(tag, found["attributes"]),
                          len(pieces))
            if not child.dropped:
                node.children.append(child)
            node = child
            opened[tag] += 1
            if tag in SCOPES:
                scopes.append(Counter())
            else:
                scopes[-1][tag] += 1
    add(page[place:])
    close(root)
    return root, pieces


def _count(root: _Node) -> list[_Node]:
    """All elements that stay, parents first, with the counts of their descendants added."""
    order = [root]
    for node in order:
        order.extend(node.children)
        node.chars, node.link_chars, node.tags, node.link_tags = node.own, node.own_linked, 0, 0
    for node in reversed(order):
        for child in node.children:
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.tags += child.tags + 1
            node.link_tags += child.link_tags + (child.tag == "a")
    return order


def _drop_doubtful(order: list[_Node]) -> None:
    """Take forms and elements with telling names out of the tree, unless they hold the article or most of its text."""
    doubtful = [n for n in order if n.doubtful and n.tag not in ARTICLE_TAGS]
    if not doubtful:
        return
    inside = set()
    outer = 0
    for node in order:
        if id(node.parent) in inside:
            inside.add(id(node))
        elif node.doubtful and node.tag not in ARTICLE_TAGS:
            inside.add(id(node))
            outer += node.plain
    articles = [n for n in order if n.tag in ARTICLE_TAGS and not n.doubtful]
    # Comments can be articles too, so one in a doubtful element counts only if no longer text stands outside.
    article = max([n for n in articles if id(n) not in inside] or
                  [n for n in articles if n.plain >= order[0].plain - outer], key=lambda n: n.plain, default=order[0])
    around, at = set(), article if article is not order[0] else None
    while at is not None:
        around.add(id(at))
        at = at.parent
    within, parents = {id(article)}, {}
    for node in order:
        if id(node.parent) in within:
            within.add(id(node))
        if node.doubtful and node.tag not in ARTICLE_TAGS and id(node) not in around and not (
                id(node) in within and 2 * node.plain > article.plain):
            node.dropped = True
            parents[id(node.parent)] = node.parent
    for parent in parents.values():
        parent.children = [c for c in parent.children if not c.dropped]


def _density(node: _Node, body: _Node) -> float:
    """Characters per tag, lowered for text in links relative to the body's share of it."""
    if not node.chars:
        return 0.0
    tags, linked = max(node.tags, 1), max(node.link_chars, 1)
    plain = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / plain * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars + math.e)
    return node.chars / tags * max(math.log(node.chars / linked * tags / max(node.link_tags, 1)), 0.0) / base


def _sparseness(heart: _Node) -> float:
    """Half the characters per tag at which the middle character of the heart's unlinked text stands."""
    found, seen = 0.0, 0
    for node in sorted(heart.children, key=_fullness):
        seen += node.plain
        found = _fullness(node)
        if 2 * seen >= heart.plain - heart.own:
            break
    return found / 2


def _fullness(node: _Node) -> float:
    """Characters outside links per tag, the element's own included."""
    return node.plain / (node.tags + 1)


def _span(node: _Node, stays: list[bool]) -> tuple[int, int] | None:
    """Where the children that stay begin and end; a heading goes with what follows it."""
    for k in reversed(range(len(stays) - 1)):
        if node.children[k].tag in HEADINGS:
            stays[k] = stays[k + 1]
    own = [c for c, stay in zip(node.children, stays, strict=True) if stay]
    return (own[0].start, own[-1].end) if own else None


def _article_span(heart: _Node, density: dict[int, float],
                  pieces: list[tuple[str | None, _Node]]) -> tuple[int, int]:
    """The pieces of text that belong to the article around ``heart``."""
    start, end = heart.start, heart.end
    limit = _sparseness(heart)
    divs_as_paragraphs = any(c.tag == "div" and not c.tags and _fullness(c) >= limit for c in heart.children)
    stays = [not (c.tag in BLOCK_TAGS and 2 * c.link_chars > c.chars or c.tag in PART_TAGS and _fullness(c) < limit
                  and (c.tags or not divs_as_paragraphs)) for c in heart.children]
    inner = _span(heart, stays)
    if inner:
        direct = [k for k in range(heart.start, heart.end) if pieces[k][1] is heart and (pieces[k][0] or "").strip()]
        start, end = min([inner[0], *direct[:1]]), max([inner[1], *(k + 1 for k in direct[-1:])])
    own = [c for c in heart.children if start <= c.start and c.end <= end]
    usual = (sum(c.plain for c in own) + heart.own - heart.own_linked) / (sum(c.tags + 1 for c in own) + 1)
    # The threshold for single blocks: the lowest density on the path from the heart to the body.
    threshold, node = density[id(heart)], heart.parent
    while node is not None:
        threshold = min(threshold, density[id(node)])
        node = node.parent

    def joins(node: _Node) -> bool:
        """Sections vary in density; a single line, such as a notice, has no tags to lower its own."""
        if node.tags > 1:
            return _fullness(node) >= usual / 4
        return _fullness(node) >= usual and density[id(node)] >= threshold

    node = heart
    while node.parent is not None:
        around = _span(node.parent, [c is node or joins(c) for c in node.parent.children])
        if around:
            start = start if around[0] >= node.start else around[0]
            end = end if around[1] <= node.end else around[1]
        node = node.parent
    return start, end


def main_text(page: str | None) -> str:
    """The article of a page: its blocks, white space collapsed, joined by two line feeds.

    A page that is NULL or empty, or holds nothing but menus and the like, has
    an empty text.  Unclosed and cut-off markup is tolerated.
    """
    if not page:
        return ""
    body, pieces = _parse(page)
    _drop_doubtful(_count(body))
    order = _count(body)
    density = {id(n): _density(n, body) for n in order}

    def density_sum(node: _Node) -> float:
        """Of the children and of the text directly in the element."""
        direct = 0.0
        if node.own > node.own_linked:
            text = _Node("", None, False, False, 0)
            text.chars = node.own - node.own_linked
            direct = _density(text, body)
        return direct + sum(density[id(c)] for c in node.children)

    best = max(order, key=density_sum)
    enclosing = best
    while enclosing is not None and enclosing.tag not in ARTICLE_TAGS:
        enclosing = enclosing.parent
    start, end = (enclosing.start, enclosing.end) if enclosing is not None else _article_span(best, density, pieces)
    blocks, block = [], []
    for text, node in [*pieces[start:end], (None, body)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif id(node) in density:
            block.append(text)
    return "\n\n".join(filter(None, blocks))


def page_texts(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the column ``html_column`` replaced by ``text`` and ``n_chars``, its code points.

    Every row gives one row; see ``main_text``.  Columns that are already named
    ``text`` or ``n_chars`` are replaced.
    """
    @F.pandas_udf("string")
    def main_texts(html_pages: pd.Series) -> pd.Series:
        return html_pages.map(main_text)

    text = main_texts(F.coalesce(html_column, F.lit("")))
    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_column, "text", "n_chars")]
    return pages.select(*others, text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return page_texts(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
