"""Single-pass HTML tokenizer that tolerates malformed input.

Crawled pages are often truncated or malformed. ``html.parser`` raises on some of them, takes
quadratic time on others, and differs between Python releases. Here, as in a browser, an unclosed
tag or comment extends to the end of the page, so it is scanned only once.
"""

from __future__ import annotations

import re
from html import unescape
from typing import Protocol

_ATTRIBUTE_VALUE_PATTERN = r""" "[^"]*+"? | '[^']*+'? | [^\s>]*+ """
_MARKUP_PATTERN = re.compile(
    rf"""
      <(?P<ends>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?: [^>=/]++ | /(?!>) | =\s*+(?:{_ATTRIBUTE_VALUE_PATTERN}) )*+) (?P<empty>/?) >?
    | <!-- (?: -?> | .*?(?:--!?>|\Z) )
    | <[!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    rf"([^\s/=]++) (?: \s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN}) )?", re.ASCII | re.VERBOSE
)
# Everything inside these elements is raw text until the matching end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate decimal references to eight digits, which already exceeds the maximum code point.
# Python raises when parsing integers with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Listener(Protocol):
    """Receives tokens in document order. Tag and attribute names are lowercased."""

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None: ...

    def end_tag(self, tag: str) -> None: ...

    def text(self, text: str) -> None: ...


def _decoded(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def scan(html: str, listener: Listener) -> None:
    """Emit tags and decoded text, skipping comments, declarations and processing instructions."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            listener.text(_decoded(html[pos : match.start()]))
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["ends"]:
            listener.end_tag(tag)
        elif tag:
            attributes = _ATTRIBUTE_PATTERN.findall(match["attributes"])
            listener.start_tag(
                tag, {name.lower(): value.strip("\"'") for name, value in attributes}
            )
            if match["empty"]:
                listener.end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
                listener.text(_decoded(html[match.end() : pos]))
    listener.text(_decoded(html[pos:]))
