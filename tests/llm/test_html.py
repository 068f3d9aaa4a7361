"""Main-text extraction tests on synthetic data: exact inference, hand-written and unseen pages."""

import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyframe.llm.html import (
    extract_main_text,
    label_pages,
    predict_main_texts,
    train_extractor,
)
from tallyframe.llm.html.dom import Forest
from tallyframe.llm.html.layouts import generate_labelled_pages
from tallyframe.llm.html.tree_model import CONTENT, FRAME, STATES, sum_product
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import random_text

SCHEMA = "page_id long, html string"
FIRST, SECOND, OTHER = (f"{random_text(seed, 40)}." for seed in range(3))
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
STORY = f"Big news {FIRST} {SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Some place</a></li>" * 5 + "</ul>"
POSTS = f"<div class=c7><div class=c8>Kim</div><p>{OTHER}</p></div>" * 30
HEAD = "<!DOCTYPE html><head><title>Big news - Site</title><script>a = '</p>'</script></head>"
HTML_FRAGMENTS = "p div svg script title hidden <p> </div> <!-- <![ <li> <svg>".split()
HTML_FRAGMENTS += list("<>/!-[]=&#;'\" 9")

PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>Big
        news</h1></header>{BODY}<footer>Filed under things</footer></article></main>
        <aside><p>{OTHER}</p></aside><footer>&copy; Site</footer>""",
    "named divs": f"""<div id=cookieNotice>{OTHER}</div><div class='page has-sidebar'>
        <div class=post><h1>Big news</h1><div class=entry-content>{BODY}</div></div>
        <div class=sidebar><h3>About</h3><p>{OTHER}</p></div></div>""",
    "nameless divs": f"""<div class=k1>{LINKS}</div><div class=k2>{OTHER}</div>
        <div class=k3><h1>Big news</h1>{BODY}</div><div class=k4><p>{OTHER}</p>{LINKS}</div>""",
    "inserts": f"""<article><h1>Big news</h1><p>{FIRST}</p><div class=ad>{OTHER}</div>
        <form><p>Get our letter</p><input></form><p>{SECOND}</p><aside>{OTHER}</aside></article>""",
    "comments inside": f"<article><h1>Big news</h1>{BODY}<div id=comments>{POSTS}</div></article>",
    "nameless comments": f"<div class=a><h1>Big news</h1>{BODY}</div><div class=b>{POSTS}</div>",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Big news</h1>{FIRST}<br><br>{SECOND}
        <tr><td>&copy; Site</table>""",
    "inside a form": f"<form><nav>{LINKS}</nav><div><h1>Big news</h1>{BODY}</div></form>",
    "inline advert": f"""<article><h1>Big news</h1><p>{FIRST}</p>
        <span class=advert>Buy <span>this</span> now</span><p>{SECOND}</p></article>""",
    "bare": f"<h1>Big news</h1>{BODY}",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_df(spark, SCHEMA, []))


def test_sum_product_computes_exact_marginals():
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(size=(7, 3, 3)) * 2
    expected = np.zeros_like(potentials)
    for states in map(np.array, product(STATES, repeat=7)):
        indices = np.arange(7), np.where(depth > 0, states[parent], FRAME), states
        expected[indices] += np.exp(potentials[indices].sum())
    assert sum_product(parent, depth, potentials) == pytest.approx(
        expected / expected[0].sum()
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e</div>f", ["ab c d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#x1F642;&eacute; 1 < 2", ["<p> &amp; 🙂é 1 < 2"]),
        ("a<style>p{}</style><!-- b --><svg><title>c</title></svg>d", ["ad"]),
        ("<div hidden><div>a</div>b</div>c<span style='display: none'>d</span>", ["c"]),
        ("<div><button>a</div>b<select><option>c</select>", ["b"]),
        ("<p hidden>a<p>b<ul><li hidden>c<li>d</ul>", ["b", "d"]),
        ("<P Title='a > b' x=\"'\">c</br>d<BR/>e</P ><?php f ?>", ["c d e"]),
        ("<div><textarea></div>a</textarea>b<SCRIPT>'</p>'</Script>c</div>", ["bc"]),
        ("a<![odd[ b ]]>c<![ d>e<![if !IE]>f<![endif]><!-->g", ["acefg"]),
        ('<p>a <a href="/cut', ["a"]),
        ("<p>a <!-- cut <p>b", ["a"]),
        ("<head><noscript><link></head><body>a", ["a"]),
        ("<svg><foreignObject><p>a</p></foreignObject><path><p>b", ["b"]),
        ("<p>a<span hidden>b<p>c", ["a", "c"]),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"], id="long references"
        ),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [node.text for node in Forest([html]).nodes if node.text] == blocks


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    forest = Forest(["".join(fragments)])
    assert forest.end[0] == len(forest.nodes)
    assert (forest.end <= forest.end[forest.parent]).all()


@pytest.mark.parametrize(
    "scrap", ["<a ", "<a b='", "<!--", "<![", "</", "<select><option>a</b>"]
)
def test_unclosed_markup_parses_in_linear_time(scrap):
    start_time = time.process_time()
    assert [
        node.text for node in Forest(["a" + scrap * 100_000]).nodes if node.text
    ] == ["a"]
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_hand_written_pages(model, layout):
    assert predict_main_texts([HEAD + PAGES[layout]], model) == [STORY]


@pytest.mark.parametrize("intro", ["", OTHER])
@pytest.mark.parametrize("tag", ["section", "div"])
def test_keeps_content_sections_with_heading_derived_ids(model, tag, intro):
    page = f"""<nav>{LINKS}</nav><article><h1>Big news</h1><p>{intro}</p>
        <{tag} id=legal-background><h2>Legal background</h2><p>{FIRST}</p></{tag}>
        <{tag} id=social-impact><h2>Social impact</h2><p>{SECOND}</p></{tag}>
        <{tag} id=related-posts><h2>Related posts</h2><p>{OTHER}</p></{tag}></article>"""
    expected = f"Big news {intro} Legal background {FIRST} Social impact {SECOND}"
    assert predict_main_texts([HEAD + page], model) == [" ".join(expected.split())]


def test_keeps_wrapped_code_blocks_in_article(model):
    code = "<div class=highlight><pre>for x in y:\n    print(x)</pre></div>"
    page = f"""<nav>{LINKS}</nav>
        <article><h1>Big news</h1><p>{FIRST}</p>{code}<p>{SECOND}</p></article>"""
    assert predict_main_texts([HEAD + page], model) == [
        f"Big news {FIRST} for x in y: print(x) {SECOND}"
    ]


def test_high_precision_and_recall_on_unseen_layouts(model):
    pages = label_pages(generate_labelled_pages(300, seed=1))
    char_counts = np.array([len(node.text) for node in pages.forest.nodes])
    predicted = model.content_marginals(pages.forest) > 0.5
    expected = pages.allowed[:, CONTENT]
    assert char_counts[predicted & expected].sum() > 0.98 * max(
        char_counts[predicted].sum(), char_counts[expected].sum()
    )


def test_model_learns_site_specific_layout_from_labels(spark, model):
    page = f"<article{{}}><h1>Big news</h1>{BODY}<blockquote{{}}>{OTHER}</blockquote></article>"
    labelled_df = make_df(
        spark, SCHEMA, enumerate([page.format(" data-main=1", " data-main=0")] * 50)
    )
    assert predict_main_texts([page.format("", "")], model) == [f"{STORY} {OTHER}"]
    assert predict_main_texts(
        [page.format("", "")], train_extractor(labelled_df, layouts=0)
    ) == [STORY]


def test_training_samples_pages_without_a_join(spark, executed_steps):
    train_extractor(
        make_df(spark, SCHEMA, enumerate([BODY] * 200)), max_pages=5, layouts=0
    )
    steps = executed_steps()
    assert steps and not [step for step in steps if "Join" in step]


def test_handles_edge_case_pages_and_column_name_conflicts(spark, model):
    cases = [
        *(
            (html, "")
            for html in (None, "", "<script>never closed", f"<nav>{LINKS}</nav>")
        ),
        (FIRST, FIRST),
        (f"<nav>{LINKS}</nav><article>{BODY * 5000}", " ".join([FIRST, SECOND] * 5000)),
        ("<div>" * 5000 + f"<h1>Big news</h1>{BODY}", STORY),
    ]
    pages = make_df(spark, SCHEMA, [(i, html) for i, (html, _) in enumerate(cases)] * 2)
    actual = extract_main_text(pages.withColumn("text", lit("own")), model).drop("html")
    assert_rows(actual, [(i, text, len(text)) for i, (_, text) in enumerate(cases)] * 2)
    assert extract_main_text(make_df(spark, SCHEMA, []), model).isEmpty()
