"""Tests that invalid UTF-8 is decoded as the replacement character. All text is synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tallyframe.llm.chat import format_conversations
from tallyframe.llm.html import extract_main_text, train_extractor
from tallyframe.llm.language import identify_language, train_language_model
from tallyframe.llm.near_duplicates import sketch_documents
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.quality import apply_quality_rules
from tallyframe.llm.toxicity import Lexicon, score_toxicity

OPERATORS = {
    "chat": format_conversations,
    "html": lambda df: extract_main_text(df, train_extractor(df, layouts=40)),
    "language": lambda df: identify_language(df, train_language_model(df)),
    "packing": pack_documents,
    "quality": apply_quality_rules,
    "sketches": sketch_documents,
    "toxicity": lambda df: score_toxicity(df, Lexicon({"lait": 5.0})),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_character(spark, operator):
    def run_operator(content):
        text_cols = dict.fromkeys(["text", "html", "role"], lit(content).cast("string"))
        id_cols = dict.fromkeys(
            ["doc_id", "page_id", "conv_id", "turn", "lang"], col("id")
        )
        return (
            OPERATORS[operator](spark.range(1).withColumns(id_cols | text_cols))
            .drop(*text_cols)
            .collect()
        )

    assert run_operator(b"Un caf\xe9 au lait.") == run_operator("Un caf� au lait.")
