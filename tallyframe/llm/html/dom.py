"""Array-backed representation of HTML pages as a forest of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tallyframe.llm.html.naming import HINT_IDS, hint, is_slug_of, is_topic
from tallyframe.llm.html.scanner import scan

ROOT, TEXT = "#page", "#text"
# Attribute that labels an element as main content (1) or boilerplate (0) on annotated pages.
LABEL_ATTRIBUTE = "data-main"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre section summary table td th tr
    ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ADVERT_TAGS = frozenset("a b em font i small span strong".split())
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Elements whose text is never displayed as page content.
_IGNORED_TAGS = _FORM_CONTROL_TAGS | frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


@dataclass(slots=True)
class Node:
    """A text block or a block element containing text. ``end`` is its subtree's exclusive end."""

    tag: str
    parent: int
    depth: int
    classes: str = ""
    own_id: str = ""
    mark: str | None = None
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    end: int = 0

    @property
    def names(self) -> str:
        """The element's classes and id as a space-separated string."""
        return f"{self.classes} {self.own_id}".strip()


class _TreeBuilder:
    """Appends a page's nodes in document order, tolerating unclosed and unmatched tags."""

    def __init__(self, nodes: list[Node]) -> None:
        self.title = ""
        self._nodes = nodes
        self._open = [len(nodes)]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0
        # Stack depth at which the current link or hidden block started, or 0 if not inside one.
        self._link_depth = self._hidden_depth = 0
        self._unseen, self._unseen_tags = [], Counter()
        nodes.append(Node(ROOT, len(nodes), 0))

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        self._nodes[self._open[-1]].controls += tag in _FORM_CONTROL_TAGS
        if self._unseen and self._leaves_unseen(tag):
            self._end_unseen()
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.text(" ")
        elif self._unseen or tag in _IGNORED_TAGS:
            self._start_unseen(tag)
        elif _is_block(tag, attributes):
            self._start_block(tag, attributes)
        elif self._open_tags[tag] or (
            attributes and _is_inline_advert(tag, attributes)
        ):
            self._start_node(tag, attributes)
        elif tag in ("html", "body"):
            self._nodes[self._open[0]].mark = attributes.get(LABEL_ATTRIBUTE)
        elif attributes and _is_hidden(attributes):
            self._start_unseen(tag)
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def end_tag(self, tag: str) -> None:
        if self._unseen_tags[tag]:
            self._end_unseen(tag)
        elif self._open_tags[tag]:
            self._end_unseen()
            while self._end_block() != tag:
                continue
        elif tag == "a":
            self._link_depth = 0
        elif tag == "br":
            self.text(" ")
        elif tag in BLOCK_TAGS:
            self._end_text()

    def text(self, text: str) -> None:
        if not (self._unseen or self._hidden_depth):
            self._pieces.append(text)
            self._link_chars += len(text) if self._link_depth else 0
        elif self._unseen == ["title"]:
            self.title += text

    def close(self) -> None:
        while self._open:
            self._end_block()

    def _start_unseen(self, tag: str) -> None:
        self._unseen.append(tag)
        self._unseen_tags[tag] += 1

    def _end_unseen(self, tag: str | None = None) -> None:
        """Close ignored elements through the innermost ``tag``, or all of them if none matches."""
        while self._unseen:
            self._unseen_tags[closed_tag := self._unseen.pop()] -= 1
            if closed_tag == tag:
                break

    def _leaves_unseen(self, tag: str) -> bool:
        """Return whether ``tag`` closes ignored elements open in the head, an SVG or a ``p``."""
        outermost = self._unseen[0]
        if tag not in BLOCK_TAGS:
            return tag == "body" and len(self._open) == 1
        if outermost == "svg":
            return not self._unseen_tags["foreignobject"]
        return outermost not in _IGNORED_TAGS and self._nodes[self._open[-1]].tag == "p"

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_text()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := self._nodes[self._open[-1]].tag
        ) == "p" or current_tag in tags_to_close:
            self._end_block()
        self._start_node(tag, attributes)

    def _start_node(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_text()
        node = Node(tag, self._open[-1], len(self._open))
        self._open.append(len(self._nodes))
        self._open_tags[tag] += 1
        self._nodes.append(node)
        if attributes:
            names = map(attributes.get, ("class", "role", "itemprop", "aria-label"))
            node.classes, node.mark = " ".join(filter(None, names)), attributes.get(
                LABEL_ATTRIBUTE
            )
            node.own_id = attributes.get("id") or ""
            if not self._hidden_depth and _is_hidden(attributes):
                self._hidden_depth = len(self._open)

    def _end_block(self) -> str:
        self._end_text()
        index = self._open.pop()
        node = self._nodes[index]
        node.end = len(self._nodes)
        self._open_tags[node.tag] -= 1
        if node.own_id and self._is_anchor(index):
            node.own_id = ""
        if self._link_depth > len(self._open):
            self._link_depth = 0
        if self._hidden_depth > len(self._open):
            self._hidden_depth = 0
        if node.end == index + 1 and self._open:
            self._nodes[node.parent].controls += self._nodes.pop().controls
        return node.tag

    def _is_anchor(self, index: int) -> bool:
        """Return whether an element's id is a heading anchor rather than a layout region name."""
        node, *descendants = self._nodes[index : index + 3]
        if (
            node.tag in HEADING_TAGS
            or len(descendants) < 2
            or descendants[0].tag not in HEADING_TAGS
        ):
            return node.tag in HEADING_TAGS and is_topic(node.own_id)
        return is_topic(node.own_id) and (
            node.tag == "section" or is_slug_of(node.own_id, descendants[1].text)
        )

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = Node(
                TEXT,
                self._open[-1],
                len(self._open),
                text=text,
                end=len(self._nodes) + 1,
            )
            node.link_chars = min(self._link_chars, len(text))
            self._nodes.append(node)
        self._pieces, self._link_chars = [], 0


def _is_block(tag: str, attributes: dict[str, str]) -> bool:
    """Check for a block tag, a custom element, or an ``ins`` with a class (a common ad slot)."""
    return tag in BLOCK_TAGS or "-" in tag or (tag == "ins" and "class" in attributes)


def _is_inline_advert(tag: str, attributes: dict[str, str]) -> bool:
    """Check for an inline ad, which gets its own node to separate it from the surrounding text."""
    return (
        tag in _ADVERT_TAGS
        and hint(attributes.get("class") or "") == HINT_IDS["advert"]
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class Forest:
    """The nodes of several pages in document order, so each subtree is a contiguous index range."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.nodes: list[Node] = []
        self.titles: list[str] = []
        for html in pages:
            builder = _TreeBuilder(self.nodes)
            scan(html or "", builder)
            builder.close()
            self.titles.append(" ".join(builder.title.split()))
        self.parent, self.depth, self.end = map(self.column, ("parent", "depth", "end"))
        self.number = np.arange(len(self.nodes))
        self.roots, self.page = (
            np.flatnonzero(self.depth == 0),
            np.cumsum(self.depth == 0) - 1,
        )
        self.is_text = np.array([node.tag == TEXT for node in self.nodes], bool)

    def column(self, name: str) -> np.ndarray:
        """Return the integer field ``name`` of every node as an array."""
        return np.array([getattr(node, name) for node in self.nodes], np.int64)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return, for each node, whether ``mask`` is set for it or any of its ancestors."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the value at the root of its page."""
        return values[self.roots][self.page]

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each node, the index of the first node with its page's highest score."""
        is_max = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        indices = np.where(is_max, self.number, len(scores))
        return np.minimum.reduceat(indices, self.roots)[self.page]

    def mere_wrappers(self) -> np.ndarray:
        """Return a mask of wrapper nodes, which have no siblings and a single element as child."""
        parent = self.parent
        is_only_child = (
            ~self.is_text & (self.number == parent + 1) & (self.end == self.end[parent])
        )
        return is_only_child & np.append(is_only_child[1:], False)
