"""Single-pass HTML tokenizer that tolerates malformed markup.

As in browsers, an unclosed tag, comment or script extends to the end of the page. Input is
therefore never rescanned, so a pathological page cannot stall its task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_TAG = rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=/]++|/(?!>)|{_ATTRIBUTE_VALUE})*+)(/?>|\Z)"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?"
_MARKUP = re.compile(f"{_TAG}|{_COMMENT}", re.DOTALL)
_ATTRIBUTE = re.compile(rf"([^\s/=]++)\s*+({_ATTRIBUTE_VALUE})?")
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_TAGS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in ("script", "style")
}
# Truncate numeric references: eight digits already exceed the Unicode range, and Python rejects
# integer strings with thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


class StartTag(NamedTuple):
    tag: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    tag: str


def scan_page(html: str) -> Iterator[str | StartTag | EndTag]:
    """Yield decoded text and lowercased tags in order, skipping comments and script/style code."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if pos < markup.start():
            yield _decode_entities(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, name, raw_attributes, closing_bracket = markup.groups()
        if not closing_bracket:
            continue
        tag = name.lower()
        if not is_end_tag:
            yield StartTag(tag, _parse_attributes(raw_attributes))
        if is_end_tag or closing_bracket == "/>":
            yield EndTag(tag)
        elif tag in _RAW_TEXT_END_TAGS:
            raw_text_end = _RAW_TEXT_END_TAGS[tag].search(html, pos)
            pos = raw_text_end.start() if raw_text_end else len(html)
    if pos < len(html):
        yield _decode_entities(html[pos:])


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    pairs = _ATTRIBUTE.findall(raw_attributes)
    return {name.lower(): value[1:].strip().strip("\"'") for name, value in pairs}


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text
