"""Tests for row-level access control."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, struct, to_json, upper

from tallyframe.operators.policies import UserAccess, authorized_totals
from tallyframe.operators.profiling import dimension_catalog
from tallyframe.plans.calculations import Sum
from tallyframe.plans.groups import ComputedGroup
from tests.helpers import assert_rows, make_fact, table


def only(dimension, *values):
    return {"dimension": dimension, "include_values": values}


def exclude_values_filter(dimension, *values):
    return {"dimension": dimension, "exclude_values": values}


def all_values_filter(dimension):
    return {"dimension": dimension, "all_values": True}


def create_policies_df(spark, *filter_lists):
    return table(
        spark,
        "access_policies",
        *[(n, 7, filters) for n, filters in enumerate(filter_lists)],
    )


@pytest.fixture(scope="module")
def facts(spark):
    """Return facts whose values are powers of two, so each sum identifies the visible rows."""
    state_source_pairs = [("a", "lab"), ("a", "census"), ("b", "lab"), (None, "lab")]
    rows = [
        make_fact("2020-01-01", "f", 2**n, source, state=state, patient_id=n)
        for n, (state, source) in enumerate(state_source_pairs)
    ]
    return table(spark, "indicator_facts", *rows)


@pytest.mark.parametrize(
    ("granted", "total"),
    [
        ([], None),
        ([[all_values_filter("state")]], None),
        ([[only("state", None)], [all_values_filter("source")]], None),
        (
            [
                [all_values_filter("state")],
                [exclude_values_filter("state", "a")],
                [all_values_filter("source")],
            ],
            15,
        ),
        ([[only("state", "a")], [only("state", "")], [only("source", "lab")]], 9),
        (
            [[exclude_values_filter("state", "b", None), all_values_filter("source")]],
            11,
        ),
        (
            [
                [
                    only("state", "a", "b"),
                    exclude_values_filter("state", "a"),
                    all_values_filter("source"),
                ]
            ],
            4,
        ),
        (
            [
                [only("state", "a"), only("source", "census")],
                [only("state", "b"), only("source", "lab")],
            ],
            6,
        ),
        (
            [
                [all_values_filter("state"), only("source", "lab")],
                [only("state", "a"), all_values_filter("source")],
            ],
            15,
        ),
    ],
)
def test_single_user_query_matches_authorized_totals(spark, facts, granted, total):
    policies_df = create_policies_df(spark, *granted)
    expected = [(total,)] if total else []
    assert_rows(
        UserAccess.of_user(policies_df, 7).query(facts, {"total": Sum()}), expected
    )
    assert_rows(authorized_totals(facts, policies_df, []).select("total"), expected)


def test_grouping_by_patient_requires_case_permission(spark, facts):
    policies_df = create_policies_df(
        spark, [all_values_filter("state"), all_values_filter("source")]
    )
    for may_see_cases, expected_count in {False: 0, True: 4}.items():
        access = UserAccess.of_user(policies_df, 7, may_see_cases)
        assert (
            access.query(facts, {"total": Sum()}, ["patient_id"]).count()
            == expected_count
        )
        user_ids = [7] if may_see_cases else []
        assert (
            authorized_totals(
                facts, policies_df, ["patient_id"], case_users=user_ids
            ).count()
            == expected_count
        )


def test_dimension_catalog_lists_only_authorized_states(spark, facts):
    access = UserAccess.of_user(
        create_policies_df(spark, [only("state", "b"), all_values_filter("source")]), 7
    )
    catalog_df = dimension_catalog(facts, ["source"], visible={"state": access})
    assert_rows(catalog_df.select("dimension_value"), [("b",), ("lab",), ("census",)])


def test_computed_group_cannot_bypass_case_permission(spark, facts):
    access = UserAccess.of_user(
        create_policies_df(
            spark, [all_values_filter("state"), all_values_filter("source")]
        ),
        7,
    )
    patient_id_exprs = [
        col("PATIENT_ID"),
        facts["patient_id"] + 1,
        to_json(struct("*")),
    ]
    for expr in patient_id_exprs:
        assert access.query(
            facts, {"total": Sum()}, [ComputedGroup("p", expr)]
        ).isEmpty()
    assert (
        access.query(
            facts, {"total": Sum()}, [ComputedGroup("p", upper("state"))]
        ).count()
        == 3
    )


def test_supports_many_policies_per_user(spark, facts):
    template_df = create_policies_df(
        spark, [only("state", "b"), all_values_filter("source")]
    ).drop("policy_id")
    policies_df = template_df.withColumn(
        "policy_id", explode(sequence(lit(0), lit(50_000)))
    )
    assert_rows(
        UserAccess.of_user(policies_df, 7).query(facts, {"total": Sum()}), [(4,)]
    )
