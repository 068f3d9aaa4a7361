"""Tests for the built-in corpus queries and the pipeline, run on the generated tables."""

import html
import os
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, expr, inline, length, lit, split

import corpus_pipeline
from tallyframe.llm import queries
from tallyframe.queries import equivalent_sql
from tallyframe.session import stage
from tallyframe.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_rows, make_df
from tests.llm.helpers import random_text


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.near_duplicate_groups,
        queries.top_collocations,
    ],
)
def test_query_matches_equivalent_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), equivalent_sql(query), tables)


def test_source_mix_matches_target_shares(spark, data_dir):
    mixed = queries.source_mix(spark, str(data_dir / "sf0.1"))
    sizes = dict(mixed.groupBy("source").agg(F.sum(length("text"))).collect())
    weights = dict.fromkeys(sizes, 1.0) | queries.SOURCE_WEIGHTS
    for source, size in sizes.items():
        target_share = weights[source] / sum(weights.values())
        assert size / sum(sizes.values()) == pytest.approx(target_share, abs=0.02)


def test_language_accuracy_on_held_out_documents(spark, tables):
    labeled = read_table(spark, tables, "documents").dropna(subset=["text", "lang"])
    predictions = (
        queries.document_languages(spark, tables)
        .where("held_out")
        .join(labeled, "doc_id")
    )
    assert (
        predictions.agg(avg(expr("int(lang = lang_pred AND NOT rejected)"))).first()[0]
        > 0.98
    )


def test_held_out_toxic_documents_are_detected(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    scored = queries.toxicity_scores(spark, tables).where("held_out")
    labeled = scored.join(read_table(spark, tables, "labels"), "doc_id")
    positive_rate_by_label = dict(labeled.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005


def test_page_texts_extracts_article_content(spark, tables):
    def extract_article(page_html):
        inner_html = (
            re.search("(?s)<article>(.*)</article>", page_html)[1] if page_html else ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, tables, "pages").collect()
    expected = [
        (row.page_id, row.url, text := extract_article(row.html), len(text))
        for row in pages
    ]
    assert_rows(queries.page_texts(spark, tables), expected)


def test_each_pipeline_stage_takes_effect(spark, tables):
    documents = read_table(spark, tables, "documents")
    words = documents.where("lang = 'en'").select(
        explode(split("text", " ")).alias("word")
    )
    sampled_words = (
        words.where("word RLIKE '^[a-z]+$'")
        .distinct()
        .orderBy(F.hash("word"))
        .head(100)
    )
    clean_text = " the ".join(row.word for row in sampled_words)
    injected = {
        -1: random_text(1, 99, "абвгд"),
        -2: f"{clean_text} {'#' * 99}",
        -3: f"{clean_text} too",
        -4: clean_text,
    }
    long_text = " ".join(
        row.text
        for row in documents.where("lang = 'en' AND length(text) > 5000").head(40)
    )
    injected |= {-5: "", -6: None, -7: long_text}
    documents = documents.unionByName(
        make_df(
            spark,
            "doc_id long, text string",
            [*injected.items(), (-4, clean_text), (None, None)],
        ),
        allowMissingColumns=True,
    )
    df = documents = documents.withColumns(
        dict.fromkeys(["score", "kept", "rate"], lit("own"))
    )
    id_counts_by_stage = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        df = stage(run_stage(spark, df, tables))
        assert df.dtypes == documents.dtypes
        id_counts_by_stage.append(
            Counter(row.doc_id for row in df.select("doc_id").collect())
        )
    identified, filtered, deduplicated, mixed = id_counts_by_stage
    assert [
        [id_counts[i] for i in injected] for id_counts in id_counts_by_stage[:3]
    ] == [
        [0, 1, 1, 2, 0, 0, 1],
        [0, 0, 1, 2, 0, 0, 1],
        [0, 0, 0, 1, 0, 0, 1],
    ]
    assert identified.keys() > filtered.keys() > deduplicated.keys() > mixed.keys()
    assert len(deduplicated) > 0.65 * documents.count() and max(mixed.values()) > 2

    pieces = corpus_pipeline.packing(spark, df, tables).select(inline("pieces"))
    assert Counter(row.doc_id for row in pieces.where("start = 0").collect()) == mixed


def test_pipeline_handles_empty_input(spark, tables, folder):
    read_table(spark, tables, "documents").limit(0).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_queries_run_without_package_installed_on_executors(data_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from tallyframe.llm import queries
from tallyframe.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
names = "page_texts packed_pieces document_languages repeated_passages top_collocations"
for name in names.split():
    assert getattr(queries, name)(spark, {str(data_dir / "sf0.001")!r}).collect()
"""
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=clean_env,
        check=True,
        timeout=300,
    )
