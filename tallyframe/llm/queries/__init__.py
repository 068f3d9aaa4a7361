"""Predefined corpus queries, each applying one operator to a table in the ``tables`` directory.

Queries expressible in SQL have a reference ``<name>.sql`` in this package for tests to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, lit, sha2, size

from tallyframe.llm.collocations import find_collocations
from tallyframe.llm.embedding_duplicates import find_embedding_duplicates
from tallyframe.llm.html import extract_main_text, train_extractor
from tallyframe.llm.language import identify_language, train_language_model
from tallyframe.llm.mixing import mix_sources
from tallyframe.llm.near_duplicates import find_near_duplicates
from tallyframe.llm.packing import pack_documents, build_piece_manifest
from tallyframe.llm.quality import apply_quality_rules
from tallyframe.llm.repeats import remove_duplicate_substrings
from tallyframe.llm.sampling import in_fold
from tallyframe.llm.toxicity import learn_lexicon, score_toxicity
from tallyframe.llm.urls import (
    ALLOW,
    BLOCK,
    filter_urls,
    build_rule_table,
    find_suspect_hosts,
)
from tallyframe.sources.tables import read_table_repartitioned, read_table

# Upweight three sources; all others have weight 1.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 3.0, "src2": 2.0}
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return one epoch of documents in random order, weighting each source's share of the text."""
    return mix_sources(
        read_table(spark, tables, "documents"), SOURCE_WEIGHTS, other_weight=1.0
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` fold."""
    documents = read_table_repartitioned(spark, tables, "documents")
    held_out = in_fold("doc_id", 4, 2)
    predictions = identify_language(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "familiarity",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's counts and quality rule results.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    evaluated = apply_quality_rules(
        read_table_repartitioned(spark, tables, "documents")
    )
    base_failed = arrays_overlap("failed_rules", lit(["n_words", "repeat_word_share"]))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = base_failed.alias("base_failed"), "kept", "failed_rules"
    return evaluated.select("doc_id", *count_cols, *result_cols)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return the piece manifest."""
    return build_piece_manifest(
        pack_documents(read_table_repartitioned(spark, tables, "documents"))
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% five-word shingle similarity."""
    return find_near_duplicates(
        read_table_repartitioned(spark, tables, "documents"), 0.85
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's links and duplicate group at a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_table(spark, tables, "embeddings"), 0.9)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the 20% ``held_out`` fold."""
    documents = read_table_repartitioned(spark, tables, "documents")
    held_out = in_fold("doc_id", 5, 0)
    lexicon = learn_lexicon(
        documents, read_table(spark, tables, "labels").where(~held_out)
    )
    scored = score_toxicity(documents, lexicon)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "terms"
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each page URL against the rules, falling back to a suspicious-hostname blocklist."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return filter_urls(
        pages, build_rule_table(spark, URL_RULES), find_suspect_hosts(pages)
    ).drop("url")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table_repartitioned(spark, tables, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result.

    Returns each document's removal counts and the SHA-256 digest of its remaining bytes.
    """
    return remove_duplicate_substrings(
        read_table_repartitioned(spark, tables, "documents"), 400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def top_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with phrase and component counts."""
    collocations = find_collocations(
        read_table_repartitioned(spark, tables, "documents"), top=2000
    )
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "all_words AS n"
    return collocations.selectExpr("lang", "rank", "phrase", *count_exprs, "score")
