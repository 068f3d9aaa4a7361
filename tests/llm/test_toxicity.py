"""Tests for toxicity scoring. The insulting and obfuscated texts are synthetic test data."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from tallyframe.llm.folding import TextNormalizer
from tallyframe.llm.toxicity import INSULTS, Lexicon, learn_lexicon, score_toxicity
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import make_corpus, collect_sorted, random_text

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"idiot*": 5, "trash": 3, "loser": 5, "ass": 5, "shut up": 2}, ["trash can*"], -4
)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot"),
        ("íd\u200bi\xadöt!!", "idiot"),
        ("id!ot, 1053r", "idiot loser"),
        ("$tupid$$$ a$$hole b@d", "stupid asshole bad"),
        ("STRAẞE", "strasse"),
    ],
)
def test_obfuscated_words_normalize_to_plain_form(disguised, plain):
    assert TextNormalizer().words(disguised) == TextNormalizer().words(plain)


def test_terms_match_whole_words_and_skip_exceptions(spark):
    cases = {
        "You 1d10ts, l0ser!": ["idiot*", "loser"],
        "a closer class of 455 passes": [],
        "Shut\n  UP": ["shut up"],
        "two trash cans": [],
        "trash can, you trash": ["trash"],
    }
    rows = collect_sorted(score_toxicity(make_corpus(spark, cases), LEXICON))
    assert [row.terms for row in rows] == list(cases.values())


def test_scores_are_normalized_by_document_length(spark):
    texts = [
        f"idiot {random_text(1, 97)} trash idiot",
        f"{random_text(1, 199_899)} idiot",
    ]
    short_doc, long_doc = collect_sorted(
        score_toxicity(make_corpus(spark, texts), LEXICON)
    )
    assert short_doc.score == pytest.approx(1 / (1 + math.exp(4 - 13 * 100 / 200)))
    assert long_doc.score == pytest.approx(1 / (1 + math.exp(4 - 5 * 100 / 200_000)))
    assert (short_doc.predicted, long_doc.predicted, long_doc.terms) == (
        1,
        0,
        ["idiot*"],
    )


def test_learns_new_insults_and_generalizes_to_unseen_suffixes(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        words = random_text(doc_id, rng.randint(30, 200), "abcde").split()
        for i in rng.sample(range(len(words)), 3 + len(words) // 50) * (
            doc_id % 5 == 0
        ):
            suffix = rng.choice("aeiou" if doc_id < 400 else "xy")
            words[i] = rng.choice(["grumf", f"zork{suffix}"])
        return " ".join(words)

    documents = make_corpus(spark, map(make_text, range(600)))
    train_labels = [(i, int(i % 5 == 0)) for i in range(400)]
    labels = make_df(spark, LABELS_SCHEMA, [*train_labels, (401, None), (0, 1)])
    rows = collect_sorted(score_toxicity(documents, learn_lexicon(documents, labels)))[
        400:
    ]
    assert sum(row.predicted != (row.doc_id % 5 == 0) for row in rows) <= 2


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 0), (1, None), (None, 1), (9, 1)]]
)
def test_falls_back_to_default_lexicon_when_a_label_class_is_missing(spark, labels):
    lexicon = learn_lexicon(
        make_corpus(spark, ["some text", None]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert tuple(lexicon.weights) == INSULTS


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    documents = make_corpus(spark, [None, "", "?!"]).withColumn("score", lit("own"))
    for lexicon in (LEXICON, Lexicon({}, [])):
        scored = score_toxicity(documents.union(documents), lexicon).drop(
            "doc_id", "text"
        )
        assert_rows(scored, [(1 / (1 + math.exp(4)), 0, [])] * 6)
    assert score_toxicity(make_corpus(spark, []), LEXICON).isEmpty()


def test_scores_match_brute_force_including_consecutive_insults(spark):
    rng = random.Random(5)
    vocabulary = "idiot idiots loser losers trash can cans shut up class".split()
    word_lists = [
        rng.choices(vocabulary + ["fine"] * 60, k=rng.randrange(80)) for _ in range(200)
    ]
    word_lists += [
        random_text(1, 100).split() + ["loser"] * n_repeats for n_repeats in (1, 200)
    ]

    def compute_score(words):
        weight = 0
        for word, next_word in zip(words, [*words[1:], ""]):
            weight += 5 * (word.startswith("idiot") or word == "loser")
            weight += 3 * (word == "trash" and not next_word.startswith("can"))
            weight += 2 * ((word, next_word) == ("shut", "up"))
        return 1 / (1 + math.exp(4 - weight * 100 / (len(words) + 100)))

    rows = collect_sorted(
        score_toxicity(make_corpus(spark, map(" ".join, word_lists)), LEXICON)
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(compute_score, word_lists))
    )
    assert [row.predicted for row in rows[-2:]] == [0, 1]
