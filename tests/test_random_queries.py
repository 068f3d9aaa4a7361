"""Randomized tests of groups, totals, filters and calculations against a pure Python reference."""

import random
from collections import defaultdict
from datetime import date
from itertools import product
from statistics import fmean

import pytest

from tallyframe.functions.calendars import QUARTER
from tallyframe.operators.rollup import roll_up
from tallyframe.plans import calculations as calc
from tallyframe.plans.entities import Cohort, CountDistinct, SetSize
from tallyframe.plans.filters import NO_FILTER, Interval, equals, field, has
from tallyframe.plans.groups import Dimension, Period
from tallyframe.plans.query import query
from tests.helpers import assert_rows, table

COLUMN_VALUES = {
    "real_date": [date(2020, month, 10) for month in (1, 2, 5, 6)],
    "field": ["a", "b", "c"],
    "val": [-1.0, 0.0, 2.0, 3.5],
    "state": ["x", "y", "", None],
    "sex": ["female", "male", None],
    "patient_id": [1, 2, 3, 4, None],
    "risk_factors": [None, [], ["p"], ["q", "p", "q"], ["", None, "q"]],
}
FILTERS = {
    NO_FILTER: lambda fact: True,
    field("a"): lambda fact: fact["field"] == "a",
    field("a", "b") & has("state"): lambda fact: fact["field"] != "c" and fact["state"],
    ~equals("sex", "male"): lambda fact: fact["sex"] != "male",
    equals("risk_factors", "q"): lambda fact: "q" in (fact["risk_factors"] or []),
    Interval(end=date(2020, 5, 10)): lambda fact: fact["real_date"].month < 5,
}


def values(facts):
    return [fact["val"] for fact in facts]


def distinct(facts, column):
    return {fact[column] for fact in facts} - {None, ""}


def latest(facts):
    return [
        fact for fact in facts if fact["real_date"] == max(distinct(facts, "real_date"))
    ]


def patients_without_a(facts):
    field_a_facts = [fact for fact in facts if fact["field"] == "a"]
    return len(distinct(facts, "patient_id") - distinct(field_a_facts, "patient_id"))


PATIENTS = CountDistinct("patient_id")
STOCK = calc.LastValue(calc.Sum())
# Each entry is (calculation, reference implementation, expected value when no facts match).
CALCULATIONS = [
    (calc.Sum(), lambda facts: sum(values(facts)), None),
    (calc.Count(), len, 0),
    (calc.RawMin(), lambda facts: min(values(facts)), None),
    (calc.LastValue(calc.Average()), lambda facts: fmean(values(latest(facts))), None),
    (PATIENTS, lambda facts: len(distinct(facts, "patient_id")), None),
    (CountDistinct("state"), lambda facts: len(distinct(facts, "state")), None),
    (
        SetSize("patient_id", Cohort(NO_FILTER) - Cohort(field("a"))),
        patients_without_a,
        0,
    ),
    (
        calc.Formula("stock - patients", {"stock": STOCK, "patients": PATIENTS}),
        lambda facts: sum(values(latest(facts))) - len(distinct(facts, "patient_id")),
        None,
    ),
]


def get_group_keys(fact, group):
    if isinstance(group, Period):
        return [date(2020, 1 if fact["real_date"].month < 4 else 4, 1)]
    value = fact[group.name]
    return set(value if isinstance(value, list) else [value]) - {None, ""} or [None]


def compute_expected_rows(facts, fields, groups):
    subtotal_depths = [depth for depth, group in enumerate(groups) if group.total]
    facts_by_key = defaultdict(list)
    for fact, depth in product(facts, [len(groups), *subtotal_depths]):
        for key in product(*[get_group_keys(fact, group) for group in groups[:depth]]):
            facts_by_key[
                *key, *[None] * (len(groups) - depth), *[depth] * bool(subtotal_depths)
            ].append(fact)
    for key, group_facts in facts_by_key.items():
        field_inputs = [
            (list(filter(FILTERS[where], group_facts)), *rest)
            for where, (_, *rest) in fields
        ]
        if any(matched for matched, _, _ in field_inputs):
            yield (
                *key,
                *[
                    aggregate(matched) if matched else default
                    for matched, aggregate, default in field_inputs
                ],
            )


@pytest.mark.parametrize("seed", range(16))
def test_random_query_matches_python_reference(spark, seed):
    rng = random.Random(seed)
    facts = [
        {name: rng.choice(choices) for name, choices in COLUMN_VALUES.items()}
        for _ in range(80)
    ]
    groups = [
        Dimension(name, total=rng.random() < 0.5)
        for name in ("state", "sex", "risk_factors")
    ]
    groups.append(Period("quarter", QUARTER, total=rng.random() < 0.5))
    groups = rng.sample(groups, rng.randrange(5))
    fields = [(rng.choice(list(FILTERS)), spec) for spec in rng.sample(CALCULATIONS, 4)]
    where = rng.choice(list(FILTERS))

    facts_df = table(spark, "indicator_facts", *facts)
    if seed % 2:
        facts_df = roll_up(facts_df, [name for name in COLUMN_VALUES if name != "val"])
    named_fields = {
        f"field{i}": calculation.where(condition)
        for i, (condition, (calculation, _, _)) in enumerate(fields)
    }
    expected = compute_expected_rows(filter(FILTERS[where], facts), fields, groups)
    assert_rows(query(facts_df, named_fields, groups, where), expected)
