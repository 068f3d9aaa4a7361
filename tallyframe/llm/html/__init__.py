"""Main text extraction for web pages, using a graphical model over the DOM tree."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tallyframe.llm.columns import (
    let,
    record,
    slice_texts,
    use_small_batches,
    to_valid_utf8,
    with_struct_fields,
)
from tallyframe.llm.html.dom import Forest
from tallyframe.llm.html.features import MarkupFeatures, find_headlines
from tallyframe.llm.html.layouts import generate_labelled_pages
from tallyframe.llm.html.tree_model import (
    BOILERPLATE,
    CONTENT,
    FRAME,
    STATES,
    LabelledBatch,
    TreeModel,
    fit_tree_model,
)
from tallyframe.llm.sampling import sample_rows

_PAGES_PER_BATCH = 40
_HTML_BYTES_PER_FOREST = 2**20
_UNKNOWN = -1


def _states_from_annotations(forest: Forest) -> np.ndarray:
    """Label annotated pages: content is inside an element labelled 1 and outside any labelled 0."""
    positive, negative = (
        np.array([node.mark == label for node in forest.nodes]) for label in "10"
    )
    is_content = forest.within(positive) & ~forest.within(negative)
    states = np.select(
        [is_content, forest.below(is_content) > 0], [CONTENT, FRAME], BOILERPLATE
    )
    return np.where(
        forest.of_page(forest.below(positive | negative)) > 0, states, _UNKNOWN
    )


def _states_from_markup(forest: Forest) -> np.ndarray:
    """Infer partial labels for pages whose only ``article`` contains the headline.

    Plain paragraphs directly under that article are content. All text outside it is boilerplate.
    """
    markup = MarkupFeatures.of(forest)
    parent = forest.parent
    headline = find_headlines(forest, markup)
    is_article = markup.tagged("article")
    is_only_article = is_article & (forest.of_page(forest.below(is_article)) == 1)
    is_main_article = (
        is_only_article & (forest.number < headline) & (headline < forest.end)
    )
    is_article_paragraph = (
        is_main_article[parent]
        & markup.tagged("paragraph code h1")
        & markup.hinted("unnamed")
    )
    is_outside_article = (
        forest.of_page(forest.below(is_main_article)) > 0
    ) & ~forest.within(is_main_article)
    conditions = [
        is_main_article | (forest.is_text & is_article_paragraph[parent]),
        forest.is_text & is_outside_article,
    ]
    return np.select(conditions, [CONTENT, BOILERPLATE], _UNKNOWN)


def label_pages(pages: Sequence[str | None]) -> LabelledBatch:
    """Parse pages and label their nodes from annotations, falling back to semantic markup."""
    forest = Forest(pages)
    annotated_states = _states_from_annotations(forest)
    states = np.where(
        annotated_states == _UNKNOWN, _states_from_markup(forest), annotated_states
    )[:, None]
    states[forest.mere_wrappers()] = _UNKNOWN
    return LabelledBatch(forest, (states == np.array(STATES)) | (states == _UNKNOWN))


def train_extractor(
    pages: DataFrame, *, max_pages: int = 100, layouts: int = 1000, seed: int = 0
) -> TreeModel:
    """Fit the model on at most ``max_pages`` pages, sampled by the hash of ``page_id``.

    To annotate a page, set ``data-main="1"`` on its article and ``data-main="0"`` on boilerplate
    inside it. Unannotated pages contribute only the labels, if any, that their semantic markup
    makes certain. Training also uses ``layouts`` synthetic pages, so ``pages`` may be empty.
    """
    sample = sample_rows(pages.select("page_id", "html"), "page_id", max_pages)
    examples = generate_labelled_pages(layouts, seed) + [
        row.html for row in sample.collect() if row.html
    ]
    num_batches = math.ceil(len(examples) / _PAGES_PER_BATCH)
    return fit_tree_model(
        [label_pages(examples[offset::num_batches]) for offset in range(num_batches)]
    )


def predict_main_texts(pages: Sequence[str | None], model: TreeModel) -> list[str]:
    """Return each page's text blocks with a content probability above 0.5, joined by spaces."""
    blocks_by_page: list[list[str]] = [[] for _ in pages]
    if pages:
        forest = Forest(pages)
        for index in np.flatnonzero(
            forest.is_text & (model.content_marginals(forest) > 0.5)
        ):
            blocks_by_page[forest.page[index]].append(forest.nodes[index].text)
    return [" ".join(blocks) for blocks in blocks_by_page]


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Extract the article text from each full ``html`` document, without a shuffle.

    Adds or replaces ``text`` and ``n_chars`` (its length in code points). Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined in document order by a
    single space. Scripts, styles, form controls and hidden elements are excluded. Pages that are
    null, empty or all boilerplate produce an empty string. Malformed markup is parsed on a
    best-effort basis, and truncated tags and comments are dropped. Pages are scored independently,
    so duplicate rows get the same text. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        chunks = slice_texts(batch, _HTML_BYTES_PER_FOREST)
        texts = [
            text
            for chunk in chunks
            for text in predict_main_texts(chunk.to_pylist(), model)
        ]
        return pa.array(texts, pa.string())

    use_small_batches(pages.sparkSession)
    main_text = arrow_udf(extract_batch, "string")(to_valid_utf8("html"))
    text_with_length = let(
        main_text, lambda text: record(text=text, n_chars=length(text).cast("long"))
    )
    return with_struct_fields(pages, text_with_length)
