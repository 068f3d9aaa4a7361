"""Tests for connected components and the helpers that split skewed groups."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import collect_list, lit, spark_partition_id, struct

from tallyframe.llm.components import connected_components
from tallyframe.llm.groups import (
    salted_join_groups,
    aggregate_groups,
    group_by_block_pairs,
)
from tallyframe.llm.sampling import sample_per_label
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import components_by_brute_force


@pytest.mark.parametrize(
    "links_per_task", [10**6, 25], ids=["at once", "by contraction"]
)
def test_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, links_per_task
):
    rng = random.Random(1)
    edges = [
        *pairwise(range(100)),
        *((499, leaf) for leaf in range(400, 499)),
        *(rng.sample(range(-300, -100), 2) for _ in range(110)),
        (-(2**63), 2**63 - 1),
    ]
    expected = components_by_brute_force(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_df(
        spark, "a long, b long", [*edges, *edges[:5], (777, 777), (888, None)]
    )
    assert_rows(connected_components(edges_df, links_per_task), expected.items())


def test_empty_input_returns_no_components(spark):
    assert connected_components(make_df(spark, "a long, b long", [])).isEmpty()


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, configure, many_small_tasks
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined = salted_join_groups(
        df, aggregate_groups(df, "key"), "key", "id", part_size=20
    )
    actual = joined.select("group_size", spark_partition_id()).collect()
    assert Counter(size for size, _ in actual) == {1: 2000, 1000: 1000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 700


def test_block_pairs_cover_each_row_pair_once_unless_both_are_settled(spark):
    members = spark.range(90).selectExpr(
        "id", "id % 2 AS key", "id < 50 OR id % 2 = 1 AS settled"
    )
    pair_counts = Counter()
    grouped = group_by_block_pairs(members, "key", "id", lit(1 / 8))
    for block_pair in grouped.agg(
        collect_list(struct("id", "block")).alias("rows")
    ).collect():
        low, high = (
            [id_ for id_, block in block_pair.rows if block == b]
            for b in (block_pair.low, block_pair.high)
        )
        pairs = (
            combinations(low, 2)
            if block_pair.low == block_pair.high
            else product(low, high)
        )
        pair_counts.update(tuple(sorted(pair)) for pair in pairs)
        assert len(block_pair.rows) < 30
    assert pair_counts == {
        pair: 1 for pair in combinations(range(0, 90, 2), 2) if pair[1] >= 50
    }


def test_sample_is_capped_per_label_and_deterministic(spark):
    label_expr = (
        "CASE WHEN id < 7 THEN 'rare' WHEN id % 2 = 1 THEN 'usual' END AS label"
    )
    df = spark.range(5000).selectExpr("id AS doc_id", label_expr)
    sample = sample_per_label(df, 400).collect()
    assert Counter(row.label for row in sample) == {"rare": 7, "usual": 200}
    assert sorted(sample) == sorted(sample_per_label(df.repartition(3), 400).collect())
