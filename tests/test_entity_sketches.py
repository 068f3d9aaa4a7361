"""Tests for sketch-based counts of entities whose totals satisfy a condition."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyframe.jobs.indexing import store_entity_sketches
from tallyframe.operators.entity_sketches import (
    build_sketches,
    estimate_entities,
    merge_sketches,
)
from tallyframe.plans.calculations import Average
from tallyframe.plans.entities import EntityCount
from tallyframe.plans.filters import equals, has
from tallyframe.plans.groups import Dimension, calendar_year
from tallyframe.plans.query import query, sums
from tallyframe.queries.deployment import MONTHLY
from tallyframe.queries.patients import (
    CONDITIONS,
    PATIENT,
    TOTALS,
    approx_patient_conditions,
)
from tallyframe.session import stage
from tallyframe.sources.tables import read_facts
from tests.helpers import assert_rows, table


def test_saturated_monthly_sketches_estimate_yearly_counts_within_error_bound(
    spark, folder
):
    facts = spark.range(300_000).selectExpr(
        "pmod(hash(id), 60000) AS patient_id",
        "make_date(2020, if(id % 3 = 0, 1, int(id % 12 + 1)), 1) AS real_date",
        "if(id % 1000 = 1, 'small', if(id % 5 = 0, NULL, 'large')) AS region",
        "if(id % 7 < 5, 'tests', 'positives') AS field",
        "1D AS val",
    )
    size, totals = 1024, sums("tests", "positives")
    sketches = store_entity_sketches(
        facts, PATIENT, totals, ["region", MONTHLY], folder, size
    )
    assert sketches.agg(F.max(F.size("entries"))).first()[0] == size

    conditions = {
        "all": lambda **_: lit(True),
        "often": lambda tests, **_: tests >= 4,
        "never_positive": lambda positives, **_: positives == 0,
    }
    groups = [Dimension("region", total=True)]
    counts = {
        name: EntityCount(PATIENT, totals, cond) for name, cond in conditions.items()
    }
    exact = {row[:2]: row[2:] for row in query(facts, counts, groups).collect()}
    approx = {
        row[:2]: row[2:]
        for row in estimate_entities(sketches, conditions, groups).collect()
    }
    assert approx.keys() == exact.keys() and approx != exact
    for key, values in exact.items():
        assert approx[key] == pytest.approx(values, abs=3 * values[0] / size**0.5)
    small_region_df = estimate_entities(
        sketches, conditions, where=equals("region", "small")
    )
    assert_rows(small_region_df, [exact["small", 1]])


def test_merged_sketches_match_sketch_built_from_all_facts(spark):
    facts = spark.range(30_000).selectExpr(
        "id % 9000 AS patient_id", "id % 7 AS delivery", "'tests' AS field", "1D AS val"
    )
    partials, overall = (
        build_sketches(facts, PATIENT, TOTALS, keys, 256) for keys in (["delivery"], [])
    )
    assert_rows(merge_sketches(stage(partials), [], 256), overall.collect())


def test_approx_patient_conditions_is_within_error_bound(spark, tables):
    counts = {
        name: EntityCount(PATIENT, TOTALS, cond) for name, cond in CONDITIONS.items()
    }
    groups = [calendar_year(total=True), Dimension("region", total=True)]
    rows = query(read_facts(spark, tables), counts, groups, has(PATIENT)).collect()
    exact = {
        (["all", "year", "region"][r.depth], r.region, r.calendar_year): r[3:]
        for r in rows
    }
    approx = {
        row[:3]: row[3:] for row in approx_patient_conditions(spark, tables).collect()
    }
    assert approx.keys() == exact.keys()
    for key, values in exact.items():
        assert approx[key] == pytest.approx(
            values, abs=0.03 * values[0] * (values[0] > 16_000)
        )


@pytest.mark.parametrize(
    ("totals", "groups"),
    [({"mean": Average()}, ["region"]), (TOTALS, ["risk_factors"])],
)
def test_rejects_non_additive_totals_and_groups(spark, totals, groups):
    with pytest.raises(ValueError, match="add"):
        build_sketches(table(spark, "indicator_facts"), PATIENT, totals, groups)
