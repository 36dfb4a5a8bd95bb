"""Parse an HTML page into blocks of visible text, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from typing import NamedTuple

from aftercast.llm.html_scan import EndTag, StartTag, scan_page

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Tags grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords that identify adverts, which may also appear inline.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER = re.compile(
    "(?:^|[-_])(?:category|has|no|tag|with|without)[-_].*", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Heading ids, and ids with more words than this, are ignored as anchors generated from the text.
_ID_WORDS = 3
_ABSOLUTE_URL = re.compile("(?:https?:)?//", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 256


class Element:
    """A DOM node. ``words`` holds the tokens from its class, id and role attributes."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and tag not in _BLOCK_TAGS else self
        self.words = _extract_attribute_words(tag, attributes)
        self.is_advert = not _ADVERT_WORDS.isdisjoint(self.words)
        self.linked = "href" in attributes or bool(parent and parent.linked)
        self.links_out = bool(_ABSOLUTE_URL.match(attributes.get("href", "")))
        skipped = _is_hidden(tag, attributes) or (
            self.is_advert and self.block is not self
        )
        self.unseen = skipped or bool(parent and parent.unseen)
        self.plain_chars = 0
        self.holds_title = tag in ("h1", "main")
        self.holds_blocks = False


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """A page's blocks and elements in document order. The first element is the root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks and elements.

    Entities are decoded, whitespace is collapsed, and two consecutive ``<br>`` tags end a block.
    """
    parser = _BlockParser()
    for token in scan_page(html):
        match token:
            case StartTag(tag, attributes):
                parser.open_element(tag, attributes)
            case EndTag(tag):
                parser.close_element(tag)
            case text:
                parser.add_text(text)
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.plain_chars += element.plain_chars
        element.parent.links_out |= element.links_out
        element.parent.holds_title |= element.holds_title
        element.parent.holds_blocks |= element.block is element
    return Page(parser.blocks, parser.elements)


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _NON_RENDERED_TAGS or "hidden" in attributes:
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style", "")))


def _extract_attribute_words(tag: str, attributes: dict[str, str]) -> list[str]:
    if not attributes or tag in ("html", "body"):
        return []
    classes = (_MODIFIER.sub("", name) for name in attributes.get("class", "").split())
    words = _NAME_WORD.findall(" ".join([*classes, attributes.get("role", "")]))
    id_words = _NAME_WORD.findall(attributes.get("id", ""))
    if tag not in HEADINGS and len(id_words) <= _ID_WORDS:
        words += id_words
    return [word.lower() for word in words]


class _BlockParser:
    """Minimal tree builder for block extraction that tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        self.elements = [Element("", {}, None)]
        self.blocks: list[Block] = []
        self._open = self.elements[0]
        self._texts: list[str] = []
        self._link_chars = 0
        self._line_is_empty = False

    def open_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and self._open.unseen == self._open.block.unseen:
            self.end_block()
            while self._open.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._open = self._open.block.parent
        if tag == "br":
            self._break_line()
        elif tag not in _VOID_TAGS:
            parent = self._open if self._open.depth < _MAX_DEPTH else self._open.parent
            self._open = Element(tag, attributes, parent)
            self.elements.append(self._open)

    def close_element(self, tag: str) -> None:
        element = self._open
        can_cross_blocks = tag in _BLOCK_TAGS or tag in _NON_RENDERED_TAGS or tag == "a"
        while element.tag != tag:
            if not element.parent or (
                element.block is element and not can_cross_blocks
            ):
                return
            element = element.parent
        if self._open.block is not element.parent.block and not element.unseen:
            self.end_block()
        self._open = element.parent

    def add_text(self, text: str) -> None:
        if not self._open.unseen:
            self._texts.append(text)
            self._line_is_empty &= text.isspace()
            if self._open.linked:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(self._link_chars, len(text))
            self._open.block.plain_chars += len(text) - link_chars
            self.blocks.append(Block(text, link_chars / len(text), self._open.block))
        self._texts, self._link_chars = [], 0

    def _break_line(self) -> None:
        if not self._open.unseen:
            if self._line_is_empty:
                self.end_block()
            self._texts.append(" ")
            self._line_is_empty = True
