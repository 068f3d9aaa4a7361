"""Tests for aggregates with user-defined accumulator state."""

import os
import random
import subprocess
import sys
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from tallyframe.plans import accumulators
from tallyframe.plans.accumulators import Accumulator, WeeklyStreaks
from tallyframe.plans.calculations import AccumulatorAggregate, Formula, LastValue, Sum
from tallyframe.plans.filters import field
from tallyframe.plans.groups import Dimension
from tallyframe.plans.query import query
from tests.helpers import assert_rows, day, make_fact, table


def checksum():
    """Return a checksum aggregate that also counts the partial states merged into it."""

    class Checksum(Accumulator):
        result = pa.struct({"product": pa.int64(), "states": pa.int64()})

        def reset(self):
            return 1, 1

        def update(self, state, facts):
            for value in facts["patient_id"].to_pylist():
                state = self.combine(state, (value, 0))
            return state

        def combine(self, state, other):
            return state[0] * other[0] % 1009, state[1] + other[1]

        def finish(self, state):
            return state

    return AccumulatorAggregate(Checksum(), ["patient_id"])


@pytest.mark.parametrize("states_per_task", [2, 1000])
def test_totals_arrays_filters_and_formulas_match_brute_force(
    spark, monkeypatch, states_per_task
):
    monkeypatch.setattr(accumulators, "_STATES_PER_TASK", states_per_task)
    rng = random.Random(2)
    factor_choices = [None, [], ["x"], ["x", "y", "x"], ["", "y"]]
    rows = [
        make_fact(
            "2020-01-01",
            rng.choice("ab"),
            1,
            state=rng.choice(["N", "S", "", None]),
            risk_factors=rng.choice(factor_choices),
            patient_id=patient_id,
        )
        for patient_id in range(1, 200)
    ] + [make_fact("2020-01-01", "b", 1, state="only b", risk_factors=None)]
    groups = defaultdict(lambda: [0, None])
    for row in rows:
        state, factors = row["state"] or None, set(
            filter(None, row["risk_factors"] or ())
        )
        for key in [
            (None, None, 0),
            (state, None, 1),
            *((state, f, 2) for f in factors or [None]),
        ]:
            groups[key][0] += 1
            if row["field"] == "a":
                groups[key][1] = (groups[key][1] or 1) * row["patient_id"] % 1009

    product_agg = checksum().where(field("a"))["product"]
    fields = {
        "total": Sum(),
        "own": product_agg,
        "twice": Formula("2 * own", {"own": product_agg}),
    }
    group_by = [Dimension("state", total=True), Dimension("risk_factors", total=True)]
    assert_rows(
        query(table(spark, "indicator_facts", *rows), fields, group_by),
        [
            (*key, total, product, product and 2 * product)
            for key, (total, product) in groups.items()
        ],
    )


def test_single_group_is_aggregated_across_tasks_and_fields_share_state(
    spark, executed_steps
):
    facts = spark.range(1, 7, numPartitions=6).selectExpr("id AS patient_id")
    aggregate = checksum()
    assert_rows(
        query(facts, {name: aggregate[name] for name in ("product", "states")}),
        [(720, 6)],
    )
    assert sum(step.startswith("MapInArrow") for step in executed_steps()) == 2
    assert query(facts.limit(0), {"own": aggregate}).isEmpty()


def test_rejects_per_date_accumulator(spark):
    with pytest.raises(ValueError, match="accumulator"):
        query(table(spark, "indicator_facts"), {"last": LastValue(checksum())})


def test_weekly_streaks_breaks_ties_by_earliest_start():
    streaks = WeeklyStreaks()
    monday = day("1969-12-22")

    def build_state(*day_offsets):
        dates = [monday + timedelta(days=offset) for offset in day_offsets]
        return streaks.update(streaks.reset(), pa.record_batch({"real_date": dates}))

    assert streaks.finish(build_state(6)) == (1, 1, monday, 0)
    combined = streaks.combine(build_state(0, 48, 20), build_state(21, 49, 49))
    assert streaks.finish(combined) == (5, 2, date(1970, 1, 5), 2)


def test_runs_without_package_installed_on_executors(data_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(accumulators.__file__).parents[2])!r})
from tallyframe.queries.aggregates import reporting_streaks
from tallyframe.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
assert reporting_streaks(spark, {str(data_dir / "sf0.001")!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
