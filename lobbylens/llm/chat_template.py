"""A reversible chat template whose output can be parsed back regardless of turn content."""

import re
from collections.abc import Sequence

# A (role, text) pair.
Turn = tuple[str, str]

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Any other role is rendered as [ROLE]role[TEXT]text[/TEXT].
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}
_UNESCAPES = {escape: character for character, escape in _ESCAPES.items()}
_CONTROL_TOKENS = [
    _BOS_TOKEN,
    *_CUSTOM_ROLE_MARKERS,
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
]
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")
_ESCAPE_PATTERN = re.compile("|".join(_UNESCAPES))
_NEEDS_ESCAPE_PATTERN = re.compile(
    "|".join(map(re.escape, [*_CONTROL_TOKENS, *_UNESCAPES]))
)


def escape(text: str) -> str:
    """Escape the first character of each control token or literal escape sequence."""
    # Fast path: three character checks are much cheaper than the regex, and most texts exit here.
    if "&" not in text and "<" not in text and "[" not in text:
        return text
    return _NEEDS_ESCAPE_PATTERN.sub(
        lambda match: _ESCAPES[match[0][0]] + match[0][1:], text
    )


def unescape(text: str) -> str:
    """Restore text escaped by :func:`escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation, e.g. ``<s>[INST]question[/INST][ANSWER]answer</s>``."""
    parts = [_BOS_TOKEN]
    for role, text in turns:
        if role in _ROLE_MARKERS:
            opening, closing = _ROLE_MARKERS[role]
        else:
            opening = escape(role).join(_CUSTOM_ROLE_MARKERS[:2])
            closing = _CUSTOM_ROLE_MARKERS[2]
        parts += [opening, escape(text), closing]
    return "".join(parts)


def parse(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render` back into turns."""
    _, *parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], None
    for marker, text in zip(parts[::2], map(unescape, parts[1::2])):
        if marker == _CUSTOM_ROLE_MARKERS[0]:
            custom_role = text
        elif marker == _CUSTOM_ROLE_MARKERS[1] or marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER.get(marker, custom_role), text))
    return turns
