"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. No stage truncates long
texts, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.language import filter_identified_documents, train_language_model
from tallyframe.llm.mixing import resample_documents
from tallyframe.llm.near_duplicates import drop_near_duplicates
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.quality import filter_by_quality
from tallyframe.llm.queries import SOURCE_WEIGHTS
from tallyframe.session import build_session, stage
from tallyframe.sources.tables import read_table_repartitioned


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the corpus and drop documents that clearly match no language.

    Null and empty texts are dropped. A null id or language only excludes a row from training. Ties
    between languages are broken alphabetically. Duplicate rows are all kept or all dropped.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Null and empty texts are dropped as too short, and values exactly at a threshold pass. Nulls in
    other columns are ignored. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    Each cluster keeps one row, the one with the smallest id, even if that row is duplicated. Null
    and empty texts never match other documents, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, 0.8)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the documents.

    A null source is treated as its own source, and a null or empty text counts as one character.
    Duplicate rows and rows with a null id are sampled independently.
    """
    return resample_documents(docs, SOURCE_WEIGHTS, other_weight=1.0)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens.

    A null or empty text yields a single end token, and a long text spans multiple sequences.
    Duplicate rows are all packed, but kept apart; chunks of equal length are ordered by hash.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
