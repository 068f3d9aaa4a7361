"""Test approximate queries against exact counts, with enough patients to saturate the sketches."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    get,
    lit,
    nullif,
    pmod,
    to_date,
    trunc,
    xxhash64,
)

from tallyframe.queries import patients, quality
from tallyframe.sources.tables import read_facts, table_path


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Return a folder of 600,000 facts for ~150,000 patients, with missing and repeated values."""

    def hash_choice(seed, *choices):
        return get(lit(list(choices)), pmod(F.hash("id", lit(seed)), lit(len(choices))))

    folder = str(tmp_path_factory.mktemp("crowd"))
    spark.range(600_000).select(
        to_date(hash_choice(1, "2020-01-05", "2020-01-20", "2020-02-11")).alias(
            "real_date"
        ),
        hash_choice(2, "tests", "vaccinated", "cases").alias("field"),
        hash_choice(3, "N", "N", "S", "", None).alias("region"),
        hash_choice(4, "a", "b", "", None).alias("state"),
        concat(lit("post "), col("id") % 30_000).alias("facility"),
        nullif(pmod(xxhash64("id"), lit(150_000)), lit(0)).alias("patient_id"),
    ).write.parquet(table_path(folder, "indicator_facts"))
    return folder


def patient_sets(facts, *keys):
    grouped = facts.replace("", None).dropna(subset="patient_id").groupBy(*keys)
    return {
        row[:-1]: set(row[-1])
        for row in grouped.agg(collect_set("patient_id")).collect()
    }


def test_cohort_estimate_error_is_within_three_percent_of_union_size(spark, crowd):
    cohorts = patient_sets(read_facts(spark, crowd), "field", "region")
    overall = patient_sets(read_facts(spark, crowd), "field")
    rows = patients.approx_cohort_sets(spark, crowd).collect()
    assert {row[:2] for row in rows} == {
        ("N", False),
        ("S", False),
        (None, False),
        (None, True),
    }
    for region, is_total, *estimates in rows:
        a, b = (
            overall[name,] if is_total else cohorts[name, region]
            for name in ("tests", "vaccinated")
        )
        exact = [len(members) for members in (a, b, a | b, a & b, a - b)]
        assert estimates == pytest.approx(exact, abs=0.03 * len(a | b))


def test_patient_estimates_are_within_three_percent_at_every_rollup_level(spark, crowd):
    facts = read_facts(spark, crowd)
    keys = ["field", "state", trunc("real_date", "month")]
    exact = {
        (level, *key, *[None] * (3 - depth)): len(members)
        for depth, level in enumerate(["all", "state", "month"], start=1)
        for key, members in patient_sets(facts, *keys[:depth]).items()
    }
    rows = patients.approx_patient_rollup(spark, crowd).collect()
    estimates = {
        (level, field, state, month): count
        for field, level, state, month, count in rows
    }
    assert len(rows) == len(exact)
    assert estimates == pytest.approx(exact, rel=0.03)


def test_dimension_cardinality_returns_estimates_and_sketch_sizes(spark, crowd):
    facts = read_facts(spark, crowd).replace("", None)
    rows = quality.dimension_cardinality(spark, crowd).collect()
    assert len(rows) == 10
    for dimension, estimate, size in rows:
        assert estimate == pytest.approx(
            facts.select(dimension).dropna().distinct().count(), rel=0.03
        )
        assert size == (estimate and max(16, 2 ** estimate.bit_length()))
