"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit, xxhash64

from tallyframe.llm.columns import uniform
from tallyframe.llm.mixing import (
    mix_sources,
    resample_documents,
    poisson_table,
    compute_sampling_rates,
)
from tests.helpers import assert_rows, make_df

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    source_expr = "CASE WHEN id < 6000 THEN 'web' WHEN id < 8000 THEN 'books' ELSE 'spam' END AS source"
    return spark.range(9000).selectExpr(
        "id AS doc_id", "repeat('x', 10) AS text", source_expr
    )


@pytest.mark.parametrize("mean", [0.001, 0.7, 5, 900, 2e6])
def test_poisson_table_matches_exact_cdf(mean):
    min_count, cdf = poisson_table(mean)
    counts = range(min_count, min_count + len(cdf))
    exact_pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts
    ]
    assert cdf == pytest.approx(np.cumsum(exact_pmf), abs=1e-7)
    assert cdf[-1] == 1


def test_sampling_rates_scale_sources_to_target_shares(spark):
    rows = [(1, "x" * 70, "a"), (2, "x" * 28, "b"), (3, None, None), (4, "", None)]
    rates = compute_sampling_rates(
        make_df(spark, SCHEMA, rows), {"a": 7, "absent": 9}, 1.5, epochs=2
    )
    assert_rows(
        rates, [("a", 70, 0.7, 2.0), ("b", 28, 0.15, 30 / 28), (None, 2, 0.15, 15.0)]
    )


def test_copies_are_poisson_distributed_and_shuffled(documents):
    mixed = mix_sources(documents, {"web": 1, "books": 2}).collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    for ids, rate in (
        (range(6000), 0.5),
        (range(6000, 8000), 3),
        (range(8000, 9000), 0),
    ):
        counts = [copy_counts[doc_id] for doc_id in ids]
        assert (np.mean(counts), np.var(counts)) == pytest.approx((rate, rate), rel=0.1)
    expected_keys = sorted(
        (doc_id, n) for doc_id, count in copy_counts.items() for n in range(count)
    )
    assert sorted((row.doc_id, row.copy_no) for row in mixed) == expected_keys
    assert mixed == sorted(mixed, key=lambda row: row.shuffle_key)
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.05
    )


def test_mix_depends_on_seed_but_not_partitioning(documents, configure):
    def collect_mixed_ids(df, seed):
        return mix_sources(df, {}, other_weight=1, seed=seed).select("doc_id").collect()

    baseline = collect_mixed_ids(documents, 1)
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_mixed_ids(documents.repartition(5), 1)
        == baseline
        != collect_mixed_ids(documents, 2)
    )


def test_small_source_is_fully_upsampled(spark, documents, either_join):
    with_rare_source = documents.union(make_df(spark, SCHEMA, [(-1, "x" * 10, None)]))
    mixed = mix_sources(
        with_rare_source, {"books": 0, "spam": 0}, other_weight=1
    ).where("source IS NULL")
    copy_numbers = sorted(row.copy_no for row in mixed.collect())
    assert copy_numbers == list(range(len(copy_numbers)))
    assert len(copy_numbers) == pytest.approx(4500, rel=0.06)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "x", "a"), (3, "y" * 10**5, "a")]
    rows += [(4, "z", "a")] * 2
    extra_cols = ["rate", "copies", "row", "key", "rest", "a.b"]
    df = make_df(spark, SCHEMA, rows).select(
        "*", *[lit("own").alias(name) for name in extra_cols]
    )
    mixed = resample_documents(df, {"a": 1}, epochs=20)
    copy_counts = Counter(map(tuple, mixed.collect()))
    assert mixed.columns == df.columns
    assert set(copy_counts) == {(*row, *["own"] * len(extra_cols)) for row in rows}
    assert copy_counts[(4, "z", "a", *["own"] * len(extra_cols))] == pytest.approx(
        40, abs=3 * 40**0.5
    )
    assert mix_sources(df, {"a": 1}, epochs=20).first().rate == 20


def test_empty_input_or_zero_weight_returns_empty_mix(spark, documents):
    assert resample_documents(make_df(spark, SCHEMA, []), {"a": 1}).isEmpty()
    assert mix_sources(documents, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents, {"web": -1})


def test_copy_counts_match_inverse_cdf_sampling(documents):
    row_hash = xxhash64(xxhash64(lit(5), *documents.columns), lit(0).cast("long"))
    rates = {"web": 0.5, "books": 3.0, "spam": 0.0}
    expected = Counter()
    for doc_id, source, draw in documents.select(
        "doc_id", "source", uniform(row_hash)
    ).collect():
        pmf = math.exp(-rates[source])
        while (draw := draw - pmf) >= 0:
            expected[doc_id] += 1
            pmf *= rates[source] / expected[doc_id]
    mixed = mix_sources(documents, {"web": 1, "books": 2}, seed=5)
    assert Counter(row.doc_id for row in mixed.collect()) == expected


@pytest.mark.parametrize("seed", range(2))
def test_duplicate_rows_are_sampled_and_shuffled_independently(spark, documents, seed):
    duplicates = spark.range(9000).selectExpr(
        "-1L AS doc_id", "repeat('y', 10) AS text", "'one' source"
    )
    df = documents.union(duplicates).withColumn("tags", create_map(lit("a"), lit(1)))
    mixed = (
        mix_sources(df, {"one": 1, "web": 1}, seed=seed)
        .where("source = 'one'")
        .collect()
    )
    assert len(mixed) == pytest.approx(9000, rel=0.04)
    assert len({row.shuffle_key for row in mixed}) == len(mixed)
