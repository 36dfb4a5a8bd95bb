"""Chat template control strings, escaping and parsing.

    [SYS]Be brief.[/SYS][INST]What is this? [IMAGE_1][/INST][REPLY]A heron.</s>

Other roles are named explicitly, as in ``[ROLE]tool[/ROLE]42[END]``. A control string in the input
is escaped by inserting a backslash after its first character, in addition to any already there.
This guarantees that every control string in formatted text was emitted by the template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

ASSISTANT = "assistant"

_TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
_ROLE_OPEN = "[ROLE]"
_ROLE_CLOSE = "[/ROLE]"
_ROLE_END = "[END]"
_PLACEHOLDER_SUFFIX = r"(?:IMAGE|AUDIO|DOCUMENT)_[0-9]+\]"

_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _TURN_MARKERS.items()}
_TURN_END_MARKERS = (*(closing for _, closing in _TURN_MARKERS.values()), _ROLE_END)
_MARKERS = (*_ROLE_BY_MARKER, _ROLE_OPEN, _ROLE_CLOSE, *_TURN_END_MARKERS)
# One (first character, remainder) pair of regex patterns per control string.
_CONTROL_PATTERN_PARTS = [
    *((re.escape(m[0]), re.escape(m[1:])) for m in _MARKERS),
    (r"\[", _PLACEHOLDER_SUFFIX),
]
_CONTROL_PATTERN = re.compile(
    f"({'|'.join(first + rest for first, rest in _CONTROL_PATTERN_PARTS)})"
)
_ESCAPE_PATTERN = re.compile(
    "|".join(rf"{first}(?=\\*{rest})" for first, rest in _CONTROL_PATTERN_PARTS)
)
_UNESCAPE_PATTERN = re.compile(
    "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in _CONTROL_PATTERN_PARTS)
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(lambda match: match[0][0], text)


def turn_markers(role: str) -> tuple[str, str]:
    """Return the opening and closing turn markers for a role."""
    return _TURN_MARKERS.get(role) or (
        f"{_ROLE_OPEN}{escape(role)}{_ROLE_CLOSE}",
        _ROLE_END,
    )


def placeholder(part_type: str, number: int) -> str:
    return f"[{part_type.upper()}_{number}]"


def split_controls(formatted: str) -> tuple[list[str], list[str]]:
    """Split into escaped text fragments (including empty ones) and the control strings between."""
    parts = _CONTROL_PATTERN.split(formatted)
    return parts[::2], parts[1::2]


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn, omitting placeholders."""
    role, texts = "", []
    for text, control in zip(*split_controls(formatted)):
        texts.append(unescape(text))
        if control in _TURN_END_MARKERS:
            yield role, "".join(texts)
            texts = []
        elif control == _ROLE_CLOSE or control in _ROLE_BY_MARKER:
            role = _ROLE_BY_MARKER.get(control, "".join(texts))
            texts = []
