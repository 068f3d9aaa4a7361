"""Tests for per-user report generation."""

from dataclasses import replace
from pathlib import Path

import pytest
from tallyframe.jobs.reports import TableRequest, build_user_tables
from tallyframe.operators.ordering import SortKey
from tallyframe.operators.rollup import roll_up
from tallyframe.plans.calculations import Average, Sum
from tallyframe.plans.groups import LookupGroup
from tallyframe.plans.query import query
from tallyframe.sources.datasource import Datasource
from tests.helpers import assert_rows, make_fact, make_df, table


@pytest.fixture(scope="module")
def facts(spark):
    reports = [("N", 1), ("N", 1), ("S", 7), ("", 3)]
    rows = [
        make_fact("2020-01-01", "f", val, state=state, patient_id=1)
        for state, val in reports
    ]
    return table(spark, "indicator_facts", *rows)


@pytest.fixture(scope="module")
def policies(spark):
    def make_policy(user_id, *states):
        return (
            user_id,
            user_id,
            [("source", [], [], True), ("state", states, [], not states)],
        )

    return table(
        spark,
        "access_policies",
        make_policy(1),
        make_policy(2, "N"),
        make_policy(3, "W"),
    )


def test_grouping_by_protected_dimension_is_restricted_to_case_users(facts, policies):
    request = TableRequest({"total": Sum()}, ["patient_id"], total=False)
    assert_rows(
        build_user_tables(facts, policies, request, case_users=[2]),
        [(2, False, 1, 1, 2)],
    )


def test_rejects_total_over_lookup_group(spark, facts):
    zone_group = LookupGroup(
        "zone", make_df(spark, "zone int, state string", []), total=True
    )
    with pytest.raises(ValueError, match="more than once"):
        query(facts, {"total": Sum()}, [zone_group])
