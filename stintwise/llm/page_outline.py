"""Parse an HTML page into a tree of block-level elements and the text blocks they contain."""

import re
from collections import defaultdict
from html import unescape
from itertools import batched
from string import digits
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Node kinds inferred from the markup. FURNITURE is boilerplate by tag. A class, id or role matches
# boilerplate keywords partly for SUSPECT and fully for NAMED; both may still wrap the main content.
TEXT, HEADLINE, BRANCH, CELL, ARTICLE, MAIN, SUSPECT, NAMED, FURNITURE = range(9)


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags, grouped by how extraction treats them.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_NODE_TAGS = _VOID_TAGS | _name_set("body head html")
_HIDDEN_TAGS = _name_set(
    "audio button canvas datalist iframe label noscript object select svg template video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_CONTAINER_TAGS = _name_set(
    "article center details dl div fieldset figure main ol section table td ul"
)
_TEXT_TAGS = _name_set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr"
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTAINER_TAGS | _TEXT_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget"
)
# Generic words in a class, id or role that do not indicate the element's purpose.
_NEUTRAL_WORDS = _name_set(
    "area bar block body bottom box buttons container content global inner item items left links "
    "list main outer page panel post posts primary reader right section site slot top user wrap "
    "wrapper"
)
# Keywords that distinguish an article header from the site header.
_ARTICLE_WORDS = _name_set("article entry post story")

# Matches comments, raw text elements, tags and declarations, any of which may be unterminated.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"[-_]\d{3,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """The elements of a page that share a DOM path. ``key`` is stable across a site's pages."""

    key: int
    parent: int
    kind: int
    style: int


class Block(NamedTuple):
    """A text block, with its containing node and the number of characters inside links."""

    node: int
    text: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_depth: int
    unseen: bool


def outline(site: str, html: str) -> tuple[list[Node], list[Block]]:
    """Parse a page into nodes (parents before children) and text blocks (in document order)."""
    parser = _OutlineParser(site)
    text, *parts = _MARKUP.split(_OVERLONG_CHAR_REFERENCE.sub("&#0", html))
    parser.add_text(text)
    for _, closing, tag, attributes, text in batched(parts, 5):
        if closing:
            parser.end_element(tag.lower())
        elif tag:
            parser.start_element(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    styles = (_hash(" ".join(children)) for children in parser.children)
    return [
        Node(*node, style) for node, style in zip(parser.nodes, styles)
    ], parser.blocks


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _split_identifier(name: str) -> list[str]:
    return [word.lower().rstrip(digits) for word in _NAME_PART.findall(name)]


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role as one string, and whether the element is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    is_hidden = (
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    return _SERIAL_NUMBER.sub("", identifiers), is_hidden


class _OutlineParser:
    def __init__(self, site: str):
        self.nodes = [(_hash(site), -1, BRANCH)]
        self.children: list[dict[str, int]] = [{}]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", 0, 0, False)]
        self._open_tags = defaultdict(int)
        self._branches_so_far = defaultdict(int)
        self._text: list[str] = []
        self._linked = 0

    def start_element(self, tag: str, attributes: str) -> None:
        if tag in _NON_NODE_TAGS or (tag in _HIDDEN_TAGS and attributes.endswith("/")):
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                self.end_block()
            return
        identifiers, hidden_by_attribute = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        is_hidden = hidden_by_attribute or tag in _HIDDEN_TAGS
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        _, node, block_depth, parent_hidden = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self.end_block()
            node = self._child(node, tag, identifiers)
            block_depth = len(self._stack)
        elif is_hidden:
            block_depth = len(self._stack)
        self._stack.append(
            _OpenElement(tag, node, block_depth, is_hidden or parent_hidden)
        )
        self._open_tags[tag] += 1

    def end_element(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            self._text.append(text := unescape(text))
            if self._open_tags["a"]:
                self._linked += len(text.strip())

    def end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                Block(self._stack[-1].node, text, min(self._linked, len(text)))
            )
        self._text, self._linked = [], 0

    def _end_implied(self, tag: str) -> None:
        while self._stack[depth := self._stack[-1].block_depth].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            while len(self._stack) > depth:
                self._pop()

    def _pop(self) -> str:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self.end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _child(self, parent: int, tag: str, identifiers: str) -> int:
        """Get or create a child node. Siblings with the same label share one, except containers."""
        siblings = self.children[parent]
        label = f"{tag}{identifiers}"
        if tag in _CONTAINER_TAGS:
            self._branches_so_far[parent, label] += 1
            label += f":{self._branches_so_far[parent, label]}"
        if label not in siblings:
            siblings[label] = len(self.nodes)
            key = _hash(f"{self.nodes[parent][0]}/{label}")
            self.nodes.append((key, parent, self._kind(tag, identifiers)))
            self.children.append({})
        return siblings[label]

    def _kind(self, tag: str, identifiers: str) -> int:
        words = _split_identifier(identifiers)
        if tag[1:].isdigit():
            return HEADLINE if tag == "h1" else TEXT
        if tag == "header" or words[-1:] == ["header"]:
            in_article = self._open_tags["article"] or self._open_tags["main"]
            if in_article or not _ARTICLE_WORDS.isdisjoint(words):
                return BRANCH
            return FURNITURE if tag == "header" else NAMED
        if tag in _BOILERPLATE_TAGS:
            return NAMED if tag == "form" else FURNITURE
        keyword_sets = (
            set(_split_identifier(name)) - _NEUTRAL_WORDS - {""}
            for name in identifiers.split()
        )
        if any(
            keywords and keywords <= _BOILERPLATE_WORDS for keywords in keyword_sets
        ):
            return NAMED
        if tag in ("article", "main"):
            return ARTICLE if tag == "article" else MAIN
        if not _BOILERPLATE_WORDS.isdisjoint(words):
            return SUSPECT
        if tag in ("td", "th"):
            return CELL
        return BRANCH if tag in _CONTAINER_TAGS or words else TEXT
