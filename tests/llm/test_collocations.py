"""Tests for stripe counting and collocation mining. All text is synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyframe.llm import collocations, stripes
from tallyframe.llm.collocations import count_stripes, dice_score, find_collocations
from tests.helpers import assert_rows, make_df

SCHEMA = "lang string, text string"


def collocations_by_brute_force(rows, min_count, max_words=4):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(size)))
                )
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), n in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words) and 100 * n >= 80 * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        n = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            (2_000_000 * n // (left + right), k, left, right)
            for k, left, right in splits
        )
        scored.append((lang, " ".join(words), n, *weakest_split, counts[lang, ()]))
    ranks = Counter()
    for row in sorted(scored, key=lambda row: (-row[3], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        yield *row, ranks[row[0]]


@pytest.mark.parametrize(
    "filter_bytes", [2, 2**20], ids=["full filter", "roomy filter"]
)
def test_collocations_match_brute_force_on_random_text(
    spark, either_join, filter_bytes
):
    rng = random.Random(1)
    words = ["the"] * 9 + [
        "Of",
        "of",
        "É",
        "é",
        "a\xa0b",
        "new york city hall",
        *"\uffff🙂\0",
    ]
    words += [f"w{n}" for n in range(200)] + ["ad hoc", "la la la"] * 3
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r", " . "]
    rows = [
        (
            rng.choice(["en", "en", "", "und", None]),
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(60))
            )[:-1],
        )
        for _ in range(300)
    ]
    actual = find_collocations(
        make_df(spark, SCHEMA, rows), min_count=3, filter_bytes=filter_bytes
    )
    expected = list(collocations_by_brute_force(rows, 3))
    assert {row[1].count(" ") for row in expected} == {1, 2, 3}
    assert_rows(actual, expected)


def test_stripes_report_total_max_and_extensions_and_shard_hot_prefixes(spark):
    rows = [("en", "a b. a b. a c. a")] + [("en", f"the w{n}") for n in range(400)]
    stripes_df = count_stripes(make_df(spark, SCHEMA, rows), min_count=2, max_words=2)
    assert_rows(stripes_df.where("prefix = 'a'"), [("en", "a", 0, 4, 2, [("b", 2)])])
    shard_totals = [row.total for row in stripes_df.where("prefix = ''").collect()]
    assert sum(shard_totals) == 807 and len(shard_totals) >= 8


def test_handles_edge_case_rows_ties_and_column_name_conflicts(spark):
    rows = [(None, None), ("en", ""), ("de", "..."), ("fr", "la " * 200_000)]
    rows += [("en", "x y. b c. a d")] * 2 + [("en", "p"), ("en", "q")] * 2
    documents = make_df(spark, SCHEMA, rows).coalesce(1)
    documents = documents.withColumns(
        dict.fromkeys(["phrase", "count", "prefix"], lit("own"))
    )
    expected = [row for row in collocations_by_brute_force(rows, 2, 5) if row[-1] <= 2]
    assert {row[1] for row in expected} == {"a d", "b c", "la la la la la"}
    assert_rows(find_collocations(documents, min_count=2, max_words=5, top=2), expected)


def test_chunking_long_texts_and_stripes_preserves_counts(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(collocations, "_STRETCH_CHARS", 10)
    monkeypatch.setattr(stripes, "_OCCURRENCES_PER_FLUSH", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [("en", "a 🙂 c d e f g, a 🙂\nc d e. " * 20)]
    actual = find_collocations(make_df(spark, SCHEMA, rows), min_count=2, max_words=3)
    assert_rows(actual, collocations_by_brute_force(rows, 2, 3))


def test_handles_vocabulary_too_large_to_pack_ngrams_into_one_integer(spark):
    rows = [("en", " ".join(f"w{n}" for n in range(9000)))] * 2 + [
        ("en", "w1 w2 w3. w7 w8")
    ]
    assert_rows(
        find_collocations(make_df(spark, SCHEMA, rows), min_count=2),
        collocations_by_brute_force(rows, 2),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = 2**62 - 1, 2**62, 2**62
    assert spark.range(1).select(dice_score(*map(lit, counts))).first()[0] == 999_999


def test_empty_input_returns_no_collocations(spark):
    assert find_collocations(make_df(spark, SCHEMA, [])).isEmpty()
