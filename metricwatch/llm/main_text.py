"""Main text of web pages by scoring the page's tree.

Every text block gives points for its length and commas to the element that
holds it and half of them to the next one up. An element's points count less
the more of its text stands in links. The element with the most points is the
article, or what it stands in if that is marked as one. Paragraphs and headings
beside it belong to it, and so do siblings that score nearly as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment or declaration, or a tag with its closing slash, name and attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"\s(?:hidden|aria-hidden\s*=\s*[\"']?true)\b|display\s*:\s*none", re.I)

# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}

# Elements that never hold the article's text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", "head", "object", "canvas"}

# Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr", "br",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Words in class, id and role that mark menus, notices, adverts, comments and the like.
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted",
    "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}

# Side words for what readers write; there may be more of it than of the article.
REPLY_WORDS = {"comment", "comments", "disqus", "replies", "respond"}

# Before a side word, these tell of the layout around an element: has-sidebar, no-sidebar.
LAYOUT_WORDS = {"has", "have", "no", "with", "without", "hide", "show"}

# Elements of running text; they have no points of their own.
PROSE = {"p", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "figure", "table"}

# Elements that an open paragraph or list item ends at.
_ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class Node:
    """An element: its place in the tree and what its text adds up to."""

    __slots__ = ("tag", "parent", "aside", "side_word", "points", "chars", "linked", "links")

    def __init__(self, tag: str, parent: Node | None, aside: bool, side_word: str = ""):
        self.tag, self.parent, self.aside, self.side_word = tag, parent, aside, side_word
        self.points = 30.0 if tag in ("article", "main") else 0.0
        self.chars = self.linked = self.links = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.chars, 1))

    def path(self) -> Iterator[Node]:
        """The element and all that it stands in."""
        node: Node | None = self
        while node:
            yield node
            node = node.parent

    def within(self, others: set[Node]) -> bool:
        return any(node in others for node in self.path())


class Block(NamedTuple):
    """A text block, the element that holds it, and how much of it stands in how many links."""

    holder: Node
    text: str
    linked: int
    links: int


def _beside_text(tag: str, attributes: str, parent: Node) -> bool:
    """Whether an element is hidden or of a kind that never holds the article."""
    if parent.aside or tag in ASIDE or _HIDDEN.search(attributes):
        return True
    return tag == "header" and not any(node.tag in ("article", "main") for node in parent.path())


def _side_word(tag: str, attributes: str) -> str:
    """The word in an element's names that marks it as matter beside the article, if any."""
    if tag in ("html", "body", "article", "main"):
        return ""
    for name in " ".join(_NAMES.findall(attributes)).split():
        before = ""
        for part in map(str.lower, _NAME_PARTS.findall(name)):
            # Page builders call every part of a page some kind of widget.
            if part in SIDE_WORDS and before not in LAYOUT_WORDS and not (part == "widget" and before):
                return part
            before = part
    return ""


def _around(blocks: list[Block], tags: set[str]) -> set[Node]:
    """The elements with one of ``tags``, and all that they stand in."""
    return {above for block in blocks for node in block.holder.path() if node.tag in tags for above in node.path()}


def _side_matter(blocks: list[Block]) -> set[Node]:
    """The elements with a side word, but for those that hold the page's main part.

    These are layout wrappers: a main element stands in them, or most of the
    text that is neither linked nor written by readers.
    """
    named = {node for block in blocks for node in block.holder.path() if node.side_word}
    if not named:
        return named
    replies = {node for node in named if node.side_word in REPLY_WORDS} - _around(blocks, {"main", "h1"})
    plain: Counter[Node] = Counter()
    total = 0
    for block in blocks:
        if not block.holder.within(replies):
            total += len(block.text) - block.linked
            for node in block.holder.path():
                plain[node] += len(block.text) - block.linked
    return {node for node in named - _around(blocks, {"main"}) if 2 * plain[node] <= total}


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks, without those in elements that never hold the article."""
    stack, blocks = [Node("", None, False)], []
    pieces: list[str] = []
    in_link = linked = links = 0

    def flush() -> None:
        nonlocal linked, links
        text = " ".join("".join(pieces).split())
        holder = next(node for node in reversed(stack) if node.tag not in INLINE)
        if text and not holder.aside:
            blocks.append(Block(holder, text, min(linked, len(text)), links))
        pieces.clear()
        linked = links = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].aside:
            pieces.append(text := unescape(text))
            linked += len(text.strip()) * bool(in_link)

    def close(depth: int) -> None:
        nonlocal in_link
        if any(node.tag not in INLINE for node in stack[depth:]):
            flush()
        in_link -= sum(node.tag == "a" for node in stack[depth:])
        del stack[depth:]

    at = 0
    while (start := html.find("<", at)) >= 0:
        match = _MARKUP.match(html, start)
        if not match:
            add(html[at : start + 1])
            at = start + 1
            continue
        add(html[at:start])
        at = match.end()
        closing, tag, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
        elif closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
        elif tag in RAW:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        else:
            if tag not in INLINE:
                flush()
                for depth in range(len(stack) - 1, 0, -1):
                    ends = _ENDS.get(stack[depth].tag, ())
                    if ends is None or tag in ends:
                        close(depth)
                        break
                    if stack[depth].tag not in INLINE:
                        break
            if tag not in VOID:
                stack.append(Node(tag, stack[-1], _beside_text(tag, attributes, stack[-1]), _side_word(tag, attributes)))
                in_link += tag == "a"
                links += tag == "a"
    add(html[at:])
    flush()
    return blocks


def _give_points(block: Block) -> None:
    """Add a block to what its element and those around it amount to."""
    holder = block.holder
    points = 1 + block.text.count(",") + min(len(block.text) / 100, 3)
    # A paragraph's points go to what holds the paragraphs.
    node = holder.parent if holder.parent and holder.tag not in ("article", "main", "body", "div", "section", "td") else holder
    node.points += points
    if node.parent:
        node.parent.points += points / 2
    for node in holder.path():
        node.chars += len(block.text)
        node.linked += block.linked
        node.links += block.links


def _is_prose(node: Node) -> bool:
    """Whether an element is a headline, or a heading or paragraph with few links, judged by its own text."""
    return node.tag in ("h1", "h2") or node.tag in PROSE and node.linked < 0.25 * node.chars


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by one space; empty without any text."""
    blocks = text_blocks(html)
    side = _side_matter(blocks)
    blocks = [block for block in blocks if not block.holder.within(side)] if side else blocks
    for block in blocks:
        _give_points(block)
    nodes = dict.fromkeys(node for block in blocks for node in block.holder.path())
    if not nodes:
        return ""
    best = max(nodes, key=Node.score)
    # Every section of an article belongs to it, however short beside the longest.
    best = next((node for node in best.path() if node.tag in ("article", "main")), best)
    kept = {best}
    for node in nodes:
        if node.parent is best.parent and (_is_prose(node) or node.score() >= max(10.0, 0.2 * best.score())):
            kept.add(node)
    # Lists that consist of links are menus, wherever they stand.
    menus = {node for node in nodes if node.tag in ("ul", "ol", "div", "section", "table") and node.links > 2 and node.linked > 0.8 * node.chars}
    return " ".join(block.text for block in blocks if block.holder.within(kept) and not block.holder.within(menus - kept))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` (code points) of each page.

    ``pages`` has the markup in ``html``; other columns are ignored. Null and
    empty pages, and pages of menus alone, give an empty text. Character
    references are decoded, and white space within a block becomes one space.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )
