"""Per-node features for the tree model: markup, text statistics and position in the page."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyframe.llm.html import naming
from tallyframe.llm.html.dom import ROOT, TEXT, Forest
from tallyframe.llm.html.naming import HINT_IDS

# Tags grouped by role. Unlisted tags are treated as div.
_TAG_KINDS = {
    "div": "div center details",
    "root": ROOT,
    "text": TEXT,
    "paragraph": "p",
    "code": "pre",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dt dd caption figcaption summary",
    "list": "ul ol dl",
    "inset": "blockquote figure hgroup",
    "table": "table tr",
    "cell": "td th",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset legend",
    "aside": "aside nav menu footer dialog address",
}
_BOILERPLATE_PATTERN = (
    r"(?i)©|\b(cookies?|privacy policy|rights reserved|subscribe|newsletter|advertisement"
    r"|sponsored|sign (up|in)|log in|read more|share (this|on)|comments?|repl(y|ies)|says:|wrote:)"
)

TAG_KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(_TAG_KINDS)}
_TAG_TO_KIND_ID = {
    tag: TAG_KIND_IDS[kind] for kind, tags in _TAG_KINDS.items() for tag in tags.split()
}

# Each feature crosses two small integers and occupies its own range of feature indices.
_VALUES_PER_FEATURE = 18
FEATURES_PER_NODE = 18
FEATURE_COUNT = FEATURES_PER_NODE * _VALUES_PER_FEATURE**2


def _is_kind(
    kind_ids: np.ndarray, name_to_id: dict[str, int], names: str
) -> np.ndarray:
    return np.isin(kind_ids, [name_to_id[name] for name in names.split()])


@dataclass(frozen=True)
class MarkupFeatures:
    """Each node's tag kind and the hint derived from its class, id and role attributes."""

    tag: np.ndarray
    hint: np.ndarray

    @classmethod
    def of(cls, forest: Forest) -> MarkupFeatures:
        """Extract markup features from a forest's nodes."""
        hints = {
            names: naming.hint(names) for names in {node.names for node in forest.nodes}
        }
        return cls(
            np.array(
                [
                    _TAG_TO_KIND_ID.get(node.tag, TAG_KIND_IDS["div"])
                    for node in forest.nodes
                ]
            ),
            np.array([hints[node.names] for node in forest.nodes]),
        )

    def tagged(self, kinds: str) -> np.ndarray:
        """Return a mask of nodes with any of the space-separated tag kinds."""
        return _is_kind(self.tag, TAG_KIND_IDS, kinds)

    def hinted(self, kinds: str) -> np.ndarray:
        """Return a mask of nodes with any of the space-separated hints."""
        return _is_kind(self.hint, HINT_IDS, kinds)

    @property
    def peripheral(self) -> np.ndarray:
        """Mask of nodes whose tag or hint indicates non-article content."""
        return self.tagged("aside form") | self.hinted(
            "comments advert notice menu aside"
        )


def find_headlines(forest: Forest, markup: MarkupFeatures) -> np.ndarray:
    """Return the most likely headline of each node's page, or the page root if there is none."""
    title_overlap = np.zeros(len(forest.nodes))
    is_heading = markup.tagged("h1 heading")
    for node_id in np.flatnonzero(is_heading):
        text = forest.nodes[node_id + 1].text
        title = forest.titles[forest.page[node_id]]
        if text and title and (text in title or title in text):
            title_overlap[node_id] = min(len(text) / len(title), 1)
    has_link = forest.below(forest.column("link_chars")) > 0
    score = (
        2 * markup.tagged("h1")
        + 6 * title_overlap
        + forest.within(markup.tagged("article main"))
    )
    score -= 1.5 * has_link + 1.5 * forest.within(markup.peripheral)
    return forest.best_of_page(np.where(is_heading, score, 0))


def _find_content_roots(
    forest: Forest,
    markup: MarkupFeatures,
    prose_chars: np.ndarray,
    headline: np.ndarray,
) -> np.ndarray:
    """Return, for each node's page, the element with the most prose shortly after the headline."""
    node_ids, parent = forest.number, forest.parent
    is_container = markup.tagged("div section article main cell root")
    # Find each paragraph's container, skipping list items, quotes and single-block wrappers.
    container = parent.copy()
    is_single_block_wrapper = (forest.below(forest.is_text) == 1) & markup.tagged("div")
    for _ in range(3):
        container = np.where(
            is_container[container] & ~is_single_block_wrapper[container],
            container,
            parent[container],
        )
    container_chars = np.bincount(
        container, prose_chars * ~markup.tagged("h1 heading")[parent], len(node_ids)
    )
    # Weight by proximity: an article starts right after its headline, however long the comments are.
    cumulative_blocks = np.cumsum(prose_chars > 0)
    distance = np.maximum(
        np.abs(cumulative_blocks - cumulative_blocks[headline]) - 1, 1
    )
    contains_headline = (node_ids <= headline) & (headline < forest.end)
    proximity = np.where(
        contains_headline, 1, np.where(node_ids > headline, 1, 0.1) / distance
    )
    proximity[forest.depth[headline] == 0] = 1
    has_content_markup = markup.tagged("article main") | markup.hinted("content")
    return forest.best_of_page(
        np.sqrt(container_chars) * proximity * (1 + 0.5 * has_content_markup)
    )


def _relative_position(forest: Forest, anchor: np.ndarray) -> np.ndarray:
    """Categorize each node's position relative to an anchor node on the same page."""
    node_ids = forest.number
    parent = forest.parent
    end = forest.end
    in_anchor_parent = (parent[anchor] < node_ids) & (node_ids < end[parent[anchor]])
    conditions = [
        node_ids == anchor,
        (node_ids < anchor) & (anchor < end),
        parent == anchor,
        (anchor < node_ids) & (node_ids < end[anchor]),
        in_anchor_parent & (node_ids < anchor),
        in_anchor_parent,
        node_ids < anchor,
    ]
    return np.select(conditions, range(len(conditions)), len(conditions))


def _sibling_group_ids(forest: Forest, markup: MarkupFeatures) -> np.ndarray:
    """Assign one id to siblings with the same tag kind and names, ignoring numeric suffixes."""
    names = pc.replace_substring_regex(
        pa.array([node.names for node in forest.nodes]), r"-\d+", ""
    )
    style_ids = (
        names.dictionary_encode().indices.to_numpy().astype(np.int64)
        * len(TAG_KIND_IDS)
        + markup.tag
    )
    return np.unique(
        forest.parent * (style_ids.max() + 1) + style_ids, return_inverse=True
    )[1]


def node_features(forest: Forest) -> np.ndarray:
    """Return the ``FEATURES_PER_NODE`` active feature indices for each node."""
    markup = MarkupFeatures.of(forest)
    texts = pa.array([node.text for node in forest.nodes], pa.large_string())
    node_chars = pc.utf8_length(texts).to_numpy()
    node_link_chars = forest.column("link_chars")
    subtree_chars = forest.below(node_chars)
    block_counts = np.maximum(forest.below(forest.is_text), 1)
    non_link_chars = subtree_chars - forest.below(node_link_chars)

    def bin_match_ratio(matches: pa.Array) -> np.ndarray:
        return np.digitize(
            forest.below(matches.to_numpy(False)) / block_counts, [0.01, 0.3, 0.7]
        )

    # Don't treat a wrapper around the headline as a sidebar, regardless of its class, id or role.
    headline = find_headlines(forest, markup)
    has_headline = forest.depth[headline] > 0
    headline_relation = np.where(has_headline, _relative_position(forest, headline), 8)
    has_high_text_ratio = non_link_chars > np.where(
        has_headline, 0.3, 0.9
    ) * forest.of_page(non_link_chars)
    is_aside = markup.peripheral & ~(
        has_high_text_ratio & np.isin(headline_relation, (1, 8))
    )
    in_aside = forest.within(is_aside)
    hint = np.where(markup.peripheral & ~is_aside, HINT_IDS["other"], markup.hint)
    prose_chars = (node_chars - node_link_chars) * ~in_aside
    prose_ratio = forest.below(prose_chars) / np.maximum(
        forest.of_page(forest.below(prose_chars)), 1
    )
    content_root = _find_content_roots(forest, markup, prose_chars, headline)
    group_ids = _sibling_group_ids(forest, markup)
    content_relation = _relative_position(forest, content_root)
    group_sizes = np.bincount(group_ids)[group_ids]
    # In a multi-section article, the other sections share the content root's markup, and the
    # headline is outside the content root.
    in_content_group = forest.within(
        (group_ids == group_ids[content_root]) & (headline_relation[content_root] != 1)
    )

    is_article = markup.tagged("article main") & ~in_aside
    has_article = forest.of_page(forest.below(is_article)) > 0
    article_context = has_article + 2 * forest.within(is_article)
    article_context += forest.within(
        markup.tagged("article") & (headline_relation == 1)
    )
    link_density_bin = np.digitize(
        1 - non_link_chars / np.maximum(subtree_chars, 1), [0.001, 0.15, 0.35, 0.6, 0.9]
    )
    first_child_tag = markup.tag[np.minimum(forest.number + 1, forest.end - 1)]
    tag = markup.tag
    feature_pairs = [
        (tag, tag[forest.parent]),
        (tag, hint),
        (tag, first_child_tag),
        (tag, content_relation),
        (tag, headline_relation),
        (tag, link_density_bin),
        (tag, np.digitize(prose_ratio, [1e-9, 0.05, 0.2, 0.5, 0.8, 0.999])),
        (tag, np.digitize(subtree_chars / block_counts, [15, 30, 60, 120, 250])),
        (
            tag,
            np.digitize(group_sizes, [2, 3]) * 4
            + np.digitize(block_counts, [2, 4, 10]),
        ),
        (tag, bin_match_ratio(pc.match_substring_regex(texts, _BOILERPLATE_PATTERN))),
        (tag, bin_match_ratio(pc.match_substring_regex(texts, r"[.!?…。][\"”’)]?$"))),
        (content_relation, headline_relation),
        (content_relation, link_density_bin),
        (
            content_relation,
            in_content_group
            * (1 + has_headline + 2 * markup.hinted("unnamed")[content_root]),
        ),
        (content_relation, article_context),
        (headline_relation, article_context),
        (in_aside + 2 * is_aside, hint),
        (
            in_aside + 2 * (forest.below(forest.column("controls")) > 0),
            content_relation,
        ),
    ]
    feature_ids = [
        (slot * _VALUES_PER_FEATURE + left) * _VALUES_PER_FEATURE + right
        for slot, (left, right) in enumerate(feature_pairs)
    ]
    return np.stack(feature_ids).astype(np.int16)
