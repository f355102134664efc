"""The main text of web pages, found by scoring the tree of their elements.

Each block of text passes points for its length and commas to the elements around it,
fewer the farther away they are and the more of it is links. An element marked as an
article gets them undiminished, so that its parts do not outdo it; the mark decides
nothing else. The best container, with siblings that score alike, is the article. Elements
that never belong to one (menus, headers, footers, sidebars, forms, scripts) are left out
beforehand, with their headings. A class or id can only hint at such an element, so one that
holds nearly all text of a page stays, whatever it is called.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag with its attributes, or a declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup.
RAW = frozenset("script style noscript template textarea title iframe xmp".split())
#: Elements that are never part of an article.
LEFT_OUT = frozenset("head nav header footer aside form dialog menu button select svg canvas object audio video".split()) | RAW
#: Elements that run within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks of text, which a new block ends if they were left open.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr option".split())
ARTICLE = frozenset("article main".split())
#: Words in a class or id that mark something other than the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar aside comment comments disqus cookie cookies consent gdpr notice banner popup "
    "modal overlay newsletter subscribe signup login form search share sharing social related recommended pagination pager "
    "toolbar widget copyright".split()
)
#: Those that an id still marks inside an article, where ids of sections are places to link to.
COMMENT_NAMES = frozenset("comment comments disqus".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu".split())
#: Points of a block, and what share of the best score a sibling needs to be kept.
BLOCK_POINTS, POINTS_PER_COMMA, CHARS_PER_POINT, MOST_LENGTH_POINTS, SIBLING_SHARE = 1.0, 1.0, 100, 3.0, 0.2
#: The share of a page's text that no sidebar or notice holds.
NEARLY_ALL = 0.9


class _Element:
    __slots__ = ("tag", "parent", "out", "score", "chars", "linked", "article", "doubtful", "in_doubt")

    def __init__(self, tag: str, parent: _Element | None, out: bool, article: bool, doubtful: bool = False):
        self.tag, self.parent, self.out, self.article = tag, parent, out, article
        self.doubtful, self.in_doubt = doubtful, doubtful or parent is not None and parent.in_doubt
        self.score = 0.0
        self.chars = self.linked = 0


def _is_left_out(tag: str, attributes: str) -> bool:
    if tag in LEFT_OUT:
        return True
    if not attributes or tag in ("body", "html"):
        return False
    if re.search(r"(?:^|\s)hidden(?:\s|/|=|$)", re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes)):
        return True
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "role" and value.lower() in LEFT_OUT_ROLES:
            return True
        elif name == "aria-hidden" and value.lower() == "true":
            return True
        elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
    return False


def _is_named_so(tag: str, attributes: str, here: _Element) -> bool:
    """Whether a class or id suggests something other than the article."""
    if not attributes or tag in ARTICLE or tag in ("body", "html"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, names = name.lower(), LEFT_OUT_NAMES
        if name == "id" and tag in HEADINGS or name not in ("class", "id"):
            continue
        if name == "id" and tag == "section" and any(node.article for node in _above(here)):
            names = COMMENT_NAMES
        if not names.isdisjoint(w.lower() for w in _NAME_PARTS.findall("".join(values))):
            return True
    return False


def _above(node: _Element | None) -> Iterator[_Element]:
    """The element and all around it."""
    while node is not None:
        yield node
        node = node.parent


def _without_doubtful(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside elements that are named like something else and do not hold nearly all text."""
    held: dict[int, int] = {}
    for node, text, _ in blocks:
        for outer in _above(node) if node.in_doubt else ():
            if outer.doubtful:
                held[id(outer)] = held.get(id(outer), 0) + len(text)
    most = NEARLY_ALL * sum(len(text) for _, text, _ in blocks)
    gone = {node for node, size in held.items() if size <= most}
    return [b for b in blocks if not b[0].in_doubt or gone.isdisjoint(map(id, _above(b[0])))]


def text_blocks(html: str) -> list[tuple[_Element, str]]:
    """Every block of text outside the left-out elements, with its element, in page order; elements get their scores."""
    top = _Element("", None, False, False)
    here, blocks, pieces, linked, in_link = top, [], [], 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text and not here.out:
            blocks.append((here, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    at, size = 0, len(html)
    while at < size:
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else size]
        if text and not here.out:
            pieces.append(text)
            linked += len(text) * in_link
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag == "a":
            in_link = not closing
        if tag == "br":
            pieces.append(" ")
        if tag in INLINE or tag == "br":
            if not closing and tag not in VOID and found[3] and tag != "a" and (_is_left_out(tag, found[3]) or _is_named_so(tag, found[3], here)):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else at
            continue
        close()
        in_link = in_link and tag not in TEXT_BLOCKS
        if closing:
            node = here
            while node is not top and node.tag != tag:
                node = node.parent
            if node is not top:
                here = node.parent
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else size
        elif tag not in VOID and not found[3].endswith("/"):
            while here.tag in TEXT_BLOCKS and not (tag in ("p", "td", "th", "li", "tr") and here.tag in ("td", "th", "li", "dd", "tr") and here.tag != tag):
                here = here.parent
            out, article = here.out or _is_left_out(tag, found[3]), tag in ARTICLE or "articleBody" in found[3]
            here = _Element(tag, here, out, article, not out and _is_named_so(tag, found[3], here))
    close()
    kept = _without_doubtful(blocks)
    for block in kept:
        _pass_points(*block)
    return [(node, text) for node, text, _ in kept]


def _pass_points(block: _Element, text: str, linked: int) -> None:
    points = BLOCK_POINTS + POINTS_PER_COMMA * text.count(",") + min(len(text) / CHARS_PER_POINT, MOST_LENGTH_POINTS)
    points *= 1 - linked / len(text)
    node, share = block if block.tag not in TEXT_BLOCKS else block.parent, 1.0
    while node is not None:
        node.score += points if node.article else points * share
        node.chars += len(text)
        node.linked += linked
        node, share = node.parent, share / 2


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has no text outside the left-out elements."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""

    def value(node: _Element) -> float:
        return node.score * (1 - node.linked / node.chars) if node.chars else 0.0

    containers = {id(n): n for block, _ in blocks for n in _above(block) if n.tag not in TEXT_BLOCKS}
    best = max(containers.values(), key=value)
    least = SIBLING_SHARE * value(best)
    kept = {id(n) for n in containers.values() if n is best or n.parent is best.parent and value(n) >= least}
    return "\n".join(text for block, text in blocks if any(id(n) in kept for n in _above(block)))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: ``id_column, url_column, text, n_chars`` (code points).

    Character references are decoded and white space within a block becomes one space.
    A null or empty page has an empty text. Markup cut off at the end of a page, and
    elements left open, are read as browsers read them. Repeated rows are each kept.
    """

    @F.pandas_udf("string")
    def article(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in parts:
            yield html.map(main_text, na_action=None)

    return pages.select(id_column, url_column, article(F.col(html_column)).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
