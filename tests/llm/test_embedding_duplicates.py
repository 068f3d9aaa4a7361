"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyframe.llm.embedding_duplicates import find_embedding_duplicates
from tallyframe.llm.queries import embedding_groups
from tallyframe.sources.tables import read_table
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import components_by_brute_force, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Return unit vectors with exactly the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def duplicates_by_brute_force(vectors):
    is_similar = np.triu(unit(vectors) @ unit(vectors).T >= 0.9, 1)
    roots = components_by_brute_force(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    degrees = (is_similar.sum(axis=0) + is_similar.sum(axis=1)).tolist()
    return [(i, degrees[i], root, i == root) for i, root in roots.items()]


def test_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = unit(rng.normal(size=(6000, 64)))
    rotated = rotate_vectors(originals, np.tile([0.9001, 0.8999], 3000), rng)
    df = make_df(
        spark, SCHEMA, enumerate(np.concatenate([originals, rotated]).tolist())
    )
    actual = collect_sorted(find_embedding_duplicates(df), "vec_id")[6000:]
    assert (
        np.mean([row.component_id == row.vec_id - 6000 for row in actual[::2]]) > 0.95
    )
    assert all(row.kept and row.n_links == 0 for row in actual[1::2])


@pytest.mark.parametrize("block_rows", [2048, 60], ids=["whole", "in blocks"])
def test_each_edge_in_skewed_group_is_counted_once(spark, block_rows):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(500, 32)))
    neighbors = rotate_vectors(
        np.tile(originals[0], (200, 1)), rng.uniform(0.88, 1, 200), rng
    )
    vectors = rng.permutation(
        np.concatenate([originals, neighbors, np.tile(originals[1] * 7, (100, 1))])
    )
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert_rows(
        find_embedding_duplicates(df, block_rows=block_rows),
        duplicates_by_brute_force(vectors),
    )


@pytest.mark.parametrize("length", [3, 64, 768])
def test_quantization_does_not_add_or_drop_edges(spark, length):
    rng = np.random.default_rng(2)
    # Heavy tails give each vector one large component, so the others are coarsely quantized.
    originals = unit(rng.standard_cauchy(size=(150, length)))
    rotated = rotate_vectors(originals, np.tile([0.9 + 1e-12, 0.9 - 1e-12], 75), rng)
    vectors = np.concatenate([originals, rotated])
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert_rows(
        find_embedding_duplicates(df, probes=len(vectors)),
        duplicates_by_brute_force(vectors),
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *((20, [1, 1]), (20, [1, 1]), (21, [1e300, 1e300]), (22, [1e-300, 1e-300])),
        *((23, [-1, -1]), (None, [1, 1]), (30, [1, 1, 0]), (31, [2, 2, 0])),
    ]
    conflicting_cols = dict.fromkeys(["id", "vector", "n_links", "kept"], lit("own"))
    assert_rows(
        find_embedding_duplicates(
            make_df(spark, SCHEMA, rows).withColumns(conflicting_cols)
        ),
        [
            *((i, 0, i, True) for i in range(len(invalid_vectors))),
            *(
                (20, 2, 20, True),
                (20, 2, 20, True),
                (21, 2, 20, False),
                (22, 2, 20, False),
            ),
            *(
                (23, 0, 23, True),
                (None, 0, None, True),
                (30, 1, 30, True),
                (31, 1, 30, False),
            ),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0])]])
def test_empty_and_single_row_inputs_have_no_duplicates(spark, rows):
    actual = find_embedding_duplicates(make_df(spark, SCHEMA, rows))
    assert_rows(actual, [(1, 0, 1, True)] * len(rows))


def test_embedding_groups_query_finds_injected_duplicates(spark, data_dir, folder):
    rng = np.random.default_rng(2)
    source_df = read_table(spark, str(data_dir / "sf0.01"), "embeddings")
    originals = unit(np.array([row.embedding for row in source_df.collect()]))
    rotated = rotate_vectors(originals[:100], np.tile([0.97, 0.88], 50), rng)
    vectors = np.concatenate([originals, rotated])
    make_df(spark, SCHEMA, enumerate(vectors.tolist())).write.parquet(
        f"{folder}/embeddings.parquet"
    )
    expected = duplicates_by_brute_force(vectors)
    assert sum(not is_kept for *_, is_kept in expected) >= 50
    assert_rows(embedding_groups(spark, folder), expected)
