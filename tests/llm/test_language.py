"""Tests for language identification, using synthetic languages with overlapping alphabets."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyframe.llm.language import (
    SubwordHasher,
    identify_language,
    filter_identified_documents,
    train_language_model,
)
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import make_corpus, collect_sorted, random_text

SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "aaeeistn", "bb": "aeiioorn", "cc": "äeuukstn"}


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (random_text((lang, i), 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(300)
    ]
    samples += [(None, "aa"), ("123", "dd"), (random_text(0, 40), None)]
    rows = [(doc_id, *sample) for doc_id, sample in enumerate(samples)]
    documents = make_df(spark, SCHEMA, rows)
    return train_language_model(documents, max_rows=1000)


def test_subwords_respect_word_boundaries_and_cover_full_text():
    hasher = SubwordHasher()
    # "<ab>" has six subwords: <a, ab, b>, <ab, ab> and <ab>.
    assert hasher.bag("ab").counts.tolist() == [1] * 6
    assert hasher.bag("AB, 12 ab!").counts.tolist() == [2] * 6
    assert hasher.bag("ab " * 200_000).counts.tolist() == [200_000] * 6


def test_unseen_texts_are_identified_and_accepted(spark, model):
    labels = [lang for lang in ALPHABETS for _ in range(100)]
    texts = [
        random_text(("new", i), 30, ALPHABETS[lang]) for i, lang in enumerate(labels)
    ]
    rows = collect_sorted(identify_language(make_corpus(spark, texts), model))
    assert model.languages == tuple(ALPHABETS)
    assert [row.lang_pred for row in rows] == labels
    assert not any(row.rejected for row in rows)


def test_scores_are_calibrated_and_rejection_improves_accuracy(spark, model):
    labels = np.array([lang for lang in ALPHABETS for _ in range(500)])
    texts = [
        random_text(("short", i), 1 + i % 3, ALPHABETS[lang])
        for i, lang in enumerate(labels)
    ]
    rows = collect_sorted(identify_language(make_corpus(spark, texts), model))
    correct = labels == [row.lang_pred for row in rows]
    rejected = np.array([row.rejected for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        correct.mean(), abs=0.04
    )
    assert correct[rejected].mean() < correct[~rejected].mean() > 0.95


def test_unknown_language_is_rejected(spark, model):
    texts = [random_text(1, 50, "абвгдежз"), random_text(2, 50, "aexyzwqn"), "日本語"]
    rows = identify_language(make_corpus(spark, texts), model).collect()
    assert all(row.rejected and row.lang_pred in ALPHABETS for row in rows)


def test_long_text_is_not_truncated(spark, model):
    text = f"{random_text(1, 50_000, ALPHABETS['aa'])} {random_text(2, 150_000, ALPHABETS['bb'])}"
    assert (
        identify_language(make_corpus(spark, [text]), model).first().lang_pred == "bb"
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    text = random_text(1, 30, ALPHABETS["cc"])
    documents = make_corpus(spark, [text, None, "", "12 + 3 🙂"]).withColumn(
        "score", lit("own")
    )
    predictions = identify_language(documents.where("doc_id > 0"), model)
    assert_rows(
        predictions.select("lang_pred", "score", "rejected"), [("und", 0.0, True)] * 3
    )
    assert_rows(
        filter_identified_documents(documents.union(documents), model),
        [(0, text, "own")] * 2,
    )


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([(1, "word", "aa")], "aa")]
)
def test_trains_on_empty_or_single_row_input(spark, rows, language):
    model = train_language_model(make_df(spark, SCHEMA, rows), steps_per_language=10)
    assert (
        identify_language(make_corpus(spark, ["word"]), model).first().lang_pred
        == language
    )
    assert identify_language(make_corpus(spark, []), model).isEmpty()


def test_predictions_match_naive_subword_average(spark, model):
    def hash_to_bucket(subword):
        hash_value = (ord(subword[0]) + 1) * 0x9E3779B1 % 2**32
        for char in subword[1:]:
            hash_value = (
                (hash_value ^ hash_value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            )
        return hash_value * len(model.table) >> 32

    texts = [
        f"{random_text(n, 1 + n % 4, 'äeiorstn')}, {random_text(n, 1, 'AEUK')}!"
        for n in range(60)
    ]
    for text, row in zip(
        texts, collect_sorted(identify_language(make_corpus(spark, texts), model))
    ):
        words = [f"\0{word}\0" for word in re.findall(r"\w+", text.lower())]
        subwords = [
            w[i : i + n]
            for w in words
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        *logits, n_seen = sum(
            model.table[hash_to_bucket(subword)].astype(float) for subword in subwords
        )
        exp_logits = np.exp(
            np.array(logits)
            / (len(subwords) + model.blank_subwords)
            / model.temperature
        )
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        expected = exp_logits.max() / exp_logits.sum(), n_seen / len(subwords)
        assert (row.score, row.familiarity) == pytest.approx(expected, rel=1e-4)
