"""Tests for quality metrics, checked against brute force, and rule-based filtering."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyframe.llm.quality import QualityRule, apply_quality_rules, filter_by_quality
from tests.helpers import assert_rows, physical_plan
from tests.llm.helpers import make_corpus, collect_sorted, random_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LINES = [
    f"The {random_text(seed, 6)} of {random_text(-seed, 5)}." for seed in range(1, 9)
]
CLEAN_TEXT = "\n".join(LINES)


def counts_by_brute_force(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        *"aab  \n\n\t\r\x0b\xa0\u2028#<🙂",
        " a b ",
        " A b ",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        random_text(1, 50_000, "ab") * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(300)]
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual = apply_quality_rules(make_corpus(spark, texts)).select(
        "doc_id", *count_cols
    )
    assert_rows(
        actual, [(i, *counts_by_brute_force(text)) for i, text in enumerate(texts)]
    )


def test_each_rule_flags_only_its_own_violation(spark):
    violations = {
        "n_words": LINES[0],
        "mean_word_length": f"{CLEAN_TEXT} {'x' * 2000}",
        "symbols_per_word": CLEAN_TEXT.replace(".", "###."),
        "letter_word_share": f"{CLEAN_TEXT} {' '.join(map(str, range(100, 140)))}",
        "capital_share": CLEAN_TEXT.upper(),
        "stop_word_share": random_text(0, 100),
        "repeat_word_share": f"{CLEAN_TEXT} {' '.join(LINES)}",
        "dup_line_share": CLEAN_TEXT + "\nagain" * 12,
        "bullet_line_share": "\n".join(f" - {line}" for line in LINES),
        "ellipsis_line_share": CLEAN_TEXT.replace(".", "... "),
    }
    rows = collect_sorted(
        apply_quality_rules(make_corpus(spark, [CLEAN_TEXT, *violations.values()]))
    )
    assert [row.failed_rules for row in rows] == [[], *([name] for name in violations)]
    assert [row.kept for row in rows] == [True, *[False] * len(violations)]


def test_bounds_are_inclusive_and_unknown_measures_raise(spark):
    documents = make_corpus(spark, ["a", "a b", "a b c", "a b c d"])
    assert_rows(
        filter_by_quality(documents, [QualityRule("n_words", 2, 3)]).select("doc_id"),
        [(1,), (2,)],
    )
    assert filter_by_quality(documents, [], stop_words=[]).count() == 4
    with pytest.raises(ValueError, match="Unknown measures"):
        apply_quality_rules(documents, [QualityRule("beauty", 1)])


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    documents = make_corpus(spark, [CLEAN_TEXT, None]).withColumn("Kept", lit("own"))
    assert_rows(
        filter_by_quality(documents.union(documents)), [(0, CLEAN_TEXT, "own")] * 2
    )
    assert_rows(apply_quality_rules(documents).select("kept"), [(True,), (False,)])
    assert apply_quality_rules(make_corpus(spark, [])).isEmpty()


def test_rules_are_evaluated_once_without_python_udfs_or_shuffle(spark):
    documents = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    for filtered in (
        filter_by_quality(documents),
        apply_quality_rules(documents).where("kept"),
    ):
        plan = physical_plan(filtered)
        assert not re.search("Python|Arrow|Exchange", plan)
        assert plan.count("xxhash64(") == 1
