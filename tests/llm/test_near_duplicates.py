"""Tests for HyperMinHash sketches and near-duplicate detection, checked against brute force."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyframe.llm import hyperminhash
from tallyframe.llm.hyperminhash import densify, estimate_jaccard, shingle_set, sketch
from tallyframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import components_by_brute_force, make_corpus, random_text

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def duplicates_by_brute_force(texts, threshold_pct):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    components = components_by_brute_force(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), root, i == root) for i, root in components.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["", "x", "y", str(rng.random())])
    return " ".join(words)


def random_set(seed, size):
    return np.sort(
        np.random.default_rng(seed).integers(2**64, size=size, dtype=np.uint64)
    )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \t\r\n",
        "a",
        "a b c d",
        "A a a a a a a",
        "É é\xa0x\x1cy z\x0bw\x0cv u t",
    ],
)
def test_shingle_count_matches_brute_force(text):
    assert len(shingle_set(text)) == len(shingles(text))


def test_shingles_ignore_ascii_case_and_spacing_but_not_order():
    assert shingle_set("One\ttwo  THREE") == shingle_set("one two three")
    assert shingle_set("one two") != shingle_set("two one")
    assert shingle_set("É") != shingle_set("é")


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = int("00000011" + "0001" + "1010101010".ljust(52, "1"), 2)
    registers = sketch(np.array([min_hash, min_hash + 2**54], np.uint64))
    assert {i: registers[i] for i in np.flatnonzero(registers)} == {
        3: 4 << 10 | 0b1010101010
    }


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_estimates_and_densified_registers_approximate_jaccard_similarity(size):
    estimates, match_rates = [], []
    for seed in range(60):
        union = np.random.default_rng(seed).permutation(random_set(seed, size))
        left, right = (
            sketch(np.sort(subset))
            for subset in (union[size // 10 :], union[: -size // 10])
        )
        estimates.append(
            estimate_jaccard(left, size, right[None], np.array([size]))[0][0]
        )
        match_rates.append(np.mean(densify(left) == densify(right)))
    assert (np.mean(estimates), np.mean(match_rates)) == pytest.approx(
        (0.8, 0.8), abs=0.015
    )


def test_bias_correction_matches_collision_rate_of_unrelated_sets():
    sketches = np.stack([sketch(random_set(seed, 5000)) for seed in range(200)])
    collision_rate = np.mean([np.mean(a == b) for a, b in combinations(sketches, 2)])
    self_similarity, _ = estimate_jaccard(
        sketches[0], 5000, sketches[:1], np.array([5000])
    )
    assert 1 - self_similarity[0] == pytest.approx(collision_rate, rel=0.2)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99])
def test_band_width_bounds_false_negative_rate_at_threshold(threshold):
    width = hyperminhash.band_width(threshold, 1e-4)
    assert (1 - threshold**width) ** (hyperminhash.BUCKETS // width) <= 1e-4


@pytest.mark.parametrize("block_shingles", [10**6, 25_000], ids=["whole", "in blocks"])
def test_duplicate_groups_match_brute_force(spark, block_shingles):
    rng = random.Random(3)
    base_text = random_text(1, 120)
    passage = random_text(2, 90)
    chain_words = random_text(3, 400).split()
    variants = [
        apply_random_edits(base_text, rng.randint(0, 4), rng) for _ in range(70)
    ]
    threshold_words = random_text(4, 24).split()
    texts = [
        *variants,
        *(apply_random_edits(variant, 1, rng) for variant in variants),
        *(
            f"{passage} {random_text(f'own {i}', rng.randint(3, 40))}"
            for i in range(80)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)),
        *(" ".join(threshold_words[:n_words]) for n_words in (24, 21, 18)),
        *["Same words here"] * 40,
        *(
            "same WORDS\nhere",
            "same words",
            None,
            None,
            "",
            " ",
            "a a a a a a",
            "a a a a a",
        ),
        *(
            random_text(5, 60_000),
            random_text(5, 60_000) + " end",
            random_text(5, 30_000),
        ),
    ]
    rng.shuffle(texts)
    actual = find_near_duplicates(
        make_corpus(spark, texts), 0.85, block_shingles=block_shingles
    )
    assert_rows(actual, duplicates_by_brute_force(texts, 85))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    documents = make_df(spark, "doc_id long, text string", rows)
    with_colliding_cols = documents.withColumns(
        dict.fromkeys(["kept", "row", "count"], lit("own"))
    )
    expected = [(5, text), (None, text), (7, None), (8, None)]
    assert_rows(
        drop_near_duplicates(with_colliding_cols),
        [(*row, "own", "own", "own") for row in expected],
    )


def test_rows_with_same_id_are_treated_as_one_document(spark):
    short_text = random_text(1, 10)
    long_text = random_text(2, 50)
    rows = [
        (1, f"{short_text} end"),
        (2, None),
        (2, long_text),
        (3, long_text),
        *[(2, short_text)] * 5000,
    ]
    result = find_near_duplicates(make_df(spark, "doc_id long, text string", rows))
    counts = result.groupBy("doc_id", "component_id").count()
    assert_rows(counts, [(1, 1, 1), (2, 1, 5002), (3, 1, 1)])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()
