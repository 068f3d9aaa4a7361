"""Tests for fuzzy name matching by edit distance. All names are synthetic."""

import random

import duckdb
import pytest

from tallyframe.operators.similar_names import find_closest_names, score_candidate_pairs
from tests.helpers import assert_rows, make_df


def create_input_dfs(spark, names, candidates):
    candidate_rows = [(1, *entry) for entry in enumerate(candidates)]
    return (
        make_df(spark, "block int, name string", [(1, name) for name in set(names)]),
        make_df(
            spark, "block int, candidate_no long, candidate string", candidate_rows
        ),
    )


def assert_matches_brute_force(spark, names, candidates):
    expected = duckdb.execute(
        """SELECT name, no, 1 - levenshtein(name, other) / greatest(len(name), len(other)) AS score,
                  row_number() OVER (PARTITION BY name ORDER BY score DESC, no) AS rank_no
           FROM (SELECT DISTINCT unnest($1) AS name),
                (SELECT unnest($2) AS other, unnest(range(len($2))) AS no)
           QUALIFY rank_no <= 5""",
        [names, candidates],
    ).fetchall()
    actual_df = find_closest_names(*create_input_dfs(spark, names, candidates), 5)
    assert_rows(actual_df.select("name", "candidate_no", "score", "rank_no"), expected)


@pytest.mark.parametrize(
    ("letters", "count"), [("ab", 60), ("abcdefgh", 60), ("abcdefgh", 3)]
)
def test_handles_ties_repeated_bigrams_and_no_shared_bigrams(spark, letters, count):
    rng = random.Random(count)
    names = [
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(200 + count)
    ]
    assert_matches_brute_force(spark, [*names[count:], "z", "z" * 40], names[:count])


def test_prunes_most_candidate_pairs_for_misspelt_names(spark):
    rng = random.Random(1)
    syllables = [
        consonant + vowel for consonant in "bcdfglmnprstvz" for vowel in "aeiou"
    ]
    candidates = [
        "".join(rng.choices(syllables, k=rng.randint(3, 6))) for _ in range(3000)
    ]
    names = [f"{name[:3]}x{name[4:]}" for name in candidates[:100]]
    assert_matches_brute_force(spark, names, candidates)
    scored_pair_count = score_candidate_pairs(
        *create_input_dfs(spark, names, candidates), 5
    ).count()
    assert scored_pair_count < 0.25 * len(names) * len(candidates)
