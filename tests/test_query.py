"""Tests for the query API, using datasets small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tallyframe.functions.calendars import MONTH, QUARTER, WEEK, DateBuckets
from tallyframe.operators.rollup import roll_up
from tallyframe.plans import entities
from tallyframe.plans import calculations as calc
from tallyframe.plans.filters import (
    NO_FILTER,
    And,
    In,
    Interval,
    Or,
    Regex,
    Where,
    equals,
    field,
    has,
    on_paths,
)
from tallyframe.plans.formulas import Expression, FormulaError, evaluation_layers
from tallyframe.plans.groups import Dimension, Period
from tallyframe.plans.query import query, sums
from tests.helpers import assert_rows, day, make_fact, table

CASES, STOCK = field("cases"), field("stock")
NORTH_FILTER = equals("region", "N")


@pytest.fixture(scope="module")
def facts(spark):
    return table(
        spark,
        "indicator_facts",
        make_fact(
            "2020-01-01",
            "cases",
            2,
            region="N",
            district="a",
            patient_id=1,
            risk_factors=["x", "y", "x"],
        ),
        make_fact(
            "2020-01-01",
            "cases",
            3,
            region="N",
            district="a",
            patient_id=2,
            risk_factors=["", None],
        ),
        make_fact(
            "2020-03-01",
            "cases",
            4,
            region="N",
            district="b",
            patient_id=1,
            risk_factors=[None, "y"],
        ),
        make_fact("2020-01-01", "stock", 10, region="N", district="a", patient_id=2),
        make_fact(
            "2020-03-01",
            "stock",
            7,
            region="N",
            district="b",
            patient_id=3,
            risk_factors=[],
        ),
        make_fact("2020-01-01", "cases", 0, region="S", district=""),
    )


def test_aggregates_distinguish_rollup_rows_from_raw_facts(facts):
    calculation_types = [
        calc.Sum,
        calc.Count,
        calc.StoredRows,
        calc.Average,
        calc.Min,
        calc.Max,
        calc.RawMin,
        calc.RawMax,
    ]
    fields = {calc_type.__name__: calc_type(CASES) for calc_type in calculation_types}
    assert_rows(
        query(roll_up(facts), fields, where=NORTH_FILTER), [(9, 3, 2, 3, 4, 5, 2, 4)]
    )


def test_empty_sum_is_null_but_treated_as_zero_in_formulas(facts):
    fields = {
        **sums("cases", "stock"),
        "reports": calc.Count(STOCK),
        "both": calc.Formula("cases + stock"),
        "ratio": calc.Formula("cases / stock"),
        "nothing": calc.Formula("stock + 1"),
        "nested": calc.Formula("cases + inner", {"inner": calc.Formula("stock + 1")}),
        "no_average": calc.Formula("cases + mean", {"mean": calc.Average(STOCK)}),
    }
    result_df = query(facts, fields, where=equals("region", "S"))
    assert_rows(result_df, [(0, None, 0, 0, None, None, 1, None)])


def test_groups_without_matching_facts_require_include_all(facts):
    assert_rows(query(facts, sums("stock"), ["region"]), [("N", 17)])
    all_regions = [Dimension("region", include_all=True)]
    assert_rows(query(facts, sums("stock"), all_regions), [("N", 17), ("S", None)])
    assert_rows(query(facts, sums("unknown")), [])


def test_last_value_total_uses_latest_date_across_groups(facts):
    fields = {
        "stock": calc.LastValue(calc.Sum(STOCK)),
        "mean": calc.LastValue(calc.Average(CASES)),
    }
    result_df = query(facts, fields, [Dimension("district", total=True)])
    assert_rows(
        result_df,
        [("a", 1, 10, 2.5), ("b", 1, 7, 4), (None, 1, None, 0), (None, 0, 7, 4)],
    )


def test_average_variants_scaled_sum_and_report_count(facts):
    fields = {
        "per_day": calc.AverageOverTime(CASES),
        "per_report": calc.AverageOverSequence(CASES, STOCK, step=3),
        "weighted": calc.weighted_average(CASES, STOCK),
        "scaled": calc.ScaledSum(CASES, 2),
        "touched": calc.ReportCount(calc.Formula("cases / stock")),
    }
    assert_rows(
        query(facts, fields, where=NORTH_FILTER), [(9 / 61, 4.5, 9 / 17, 4.5, 5)]
    )


def test_mixed_calculations_support_subtotals_over_array_dimension(facts):
    fields = {
        "cases": calc.Sum(CASES),
        "patients": entities.CountDistinct("patient_id", CASES),
        "districts": entities.CountDistinct("district", CASES, count_missing=True),
        "latest": calc.LastValue(calc.Sum(CASES)),
    }
    groups = [Dimension("region", total=True), Dimension("risk_factors", total=True)]
    assert_rows(
        query(facts, fields, groups),
        [
            ("N", "x", 2, 2, 1, 1, 2),
            ("N", "y", 2, 6, 1, 2, 4),
            ("N", None, 2, 3, 1, 1, 3),
            ("S", None, 2, 0, 0, 1, 0),
            ("N", None, 1, 9, 2, 2, 4),
            ("S", None, 1, 0, 0, 1, 0),
            (None, None, 0, 9, 2, 3, 4),
        ],
    )


@pytest.mark.parametrize("size", [entities.SetSize, entities.ApproxSetSize])
def test_set_sizes(facts, size):
    case_cohort = entities.Cohort(CASES)
    stock_cohort = entities.Cohort(STOCK)
    cohorts = {
        "any": case_cohort | stock_cohort,
        "both": case_cohort & stock_cohort,
        "only": stock_cohort - case_cohort,
        "none": case_cohort - case_cohort,
    }
    fields = {name: size("patient_id", cohort) for name, cohort in cohorts.items()}
    assert_rows(
        query(facts, fields, ["region"]), [("N", 3, 1, 1, 0), ("S", 0, 0, 0, 0)]
    )


def test_entity_count_excludes_entities_without_matching_facts(facts):
    below_threshold = entities.EntityCount(
        "patient_id", sums("cases"), lambda cases: cases < 5
    )
    assert_rows(
        query(
            facts, {"few": below_threshold, "all": entities.CountDistinct("patient_id")}
        ),
        [(1, 3)],
    )


def test_stored_sketches_can_be_filtered_and_merged(facts):
    sketches_df = query(
        facts, {"sketch": entities.HllSketch("patient_id")}, ["region", "field"]
    )
    fields = {
        name: entities.ApproxCountDistinct("sketch", field(name))
        for name in ("cases", "stock")
    }
    result_df = query(sketches_df, fields, [Dimension("region", total=True)])
    assert_rows(result_df, [("N", 1, 2, 2), ("S", 1, 0, 0), (None, 0, 2, 2)])


@pytest.mark.parametrize(
    "calculation",
    [
        calc.LastValue(entities.CountDistinct("patient_id")),
        calc.LastValue(calc.Formula("2 * recent", {"recent": calc.Rolling(CASES)})),
    ],
)
def test_unsupported_calculation_raises_value_error(facts, calculation):
    with pytest.raises(ValueError):
        query(facts, {"value": calculation})


def test_sketch_size_must_be_power_of_two(facts):
    with pytest.raises(ValueError, match="power of two"):
        query(facts, {"sketch": entities.ThetaSketch("patient_id", size=1000)})


def test_rolling_requires_full_window_and_falls_back_to_sum_without_periods(facts):
    fields = {
        "cases": calc.Sum(CASES),
        "one": calc.Rolling(CASES, size=1),
        "two": calc.Rolling(CASES, size=2),
    }
    assert_rows(
        query(facts, fields, ["region", Period("month", MONTH)], NORTH_FILTER),
        [
            ("N", day("2020-01-01"), 5, 5, None),
            ("N", day("2020-02-01"), None, None, None),
            ("N", day("2020-03-01"), 4, 4, None),
        ],
    )
    assert_rows(query(facts, fields, where=NORTH_FILTER), [(9, 9, 9)])


def test_rolling_supports_period_and_location_totals(spark):
    reports = [(1, "x", 1), (2, "x", 2), (4, "x", 4), (5, "x", 8), (3, "y", 16)]
    rows = [
        make_fact(date(2020, month, 9), "cases", val, state=state)
        for month, state, val in reports
    ]
    groups = [Period("start", MONTH, total=True), Dimension("state", total=True)]
    fields = {"mean": calc.Rolling(CASES, avg, 2)}
    result_df = query(table(spark, "indicator_facts", *rows), fields, groups)
    series_by_state = {
        "x": [None, 1.5, None, None, 6],
        "y": [None] * 5,
        None: [None, 1.5, 9, 10, 6],
    }
    expected = [
        (month, state, v)
        for state, series in series_by_state.items()
        for month, v in enumerate(series, 1)
    ]
    assert_rows(
        result_df.select(F.month("start"), "state", "mean"),
        [*expected, (None, None, 31)],
    )


def test_count_distinct_on_array_does_not_inflate_other_aggregates(spark):
    records = [
        ("x", ["a", "b", "a"]),
        ("x", ["b", "c", ""]),
        ("y", [None]),
        ("y", None),
    ]
    records.append(("z", ["a"]))
    rows = [
        make_fact(
            "2020-01-01",
            "cases",
            1,
            state=state,
            risk_factors=factors,
            patient_id=n // 2,
        )
        for n, (state, factors) in enumerate(records)
    ]
    fields = {
        "factors": entities.CountDistinct("risk_factors"),
        "cases": calc.Sum(),
        "patients": entities.CountDistinct("patient_id"),
    }
    assert_rows(
        query(
            table(spark, "indicator_facts", *rows),
            fields,
            [Dimension("state", total=True)],
        ),
        [("x", 1, 3, 2, 1), ("y", 1, 0, 2, 1), ("z", 1, 1, 1, 1), (None, 0, 3, 5, 3)],
    )


def test_custom_date_buckets_exclude_out_of_range_dates(facts):
    winter = DateBuckets([(date(2019, 12, 1), date(2020, 3, 1))])
    assert_rows(
        query(facts, sums("stock"), [Period("start", winter)]),
        [(day("2019-12-01"), 10)],
    )


def test_opening_and_closing_stock(facts):
    subperiod_filters = {
        "opening": calc.in_first_subperiod(QUARTER, MONTH),
        "closing": calc.in_last_subperiod(QUARTER, MONTH, date(2021, 1, 1)),
        "closing_so_far": calc.in_last_subperiod(QUARTER, MONTH, date(2020, 1, 20)),
        "finer_than_a_month": calc.in_first_subperiod(WEEK, MONTH),
    }
    fields = {
        name: calc.Sum(STOCK & condition)
        for name, condition in subperiod_filters.items()
    }
    assert_rows(query(facts, fields), [(10, 7, 10, 17)])


@pytest.mark.parametrize(
    ("where", "count"),
    [
        (equals("district", "a"), 3),
        (equals("district", ""), 1),
        (In("district", ["b", None]), 3),
        (In("district", []), 0),
        (has("patient_id"), 5),
        (equals("risk_factors", "y"), 2),
        (equals("risk_factors", None), 4),
        (Regex("district", "^a?$"), 3),
        (Regex("risk_factors", "x"), 1),
        (Interval(date(2020, 1, 1), date(2020, 3, 1)), 4),
        (on_paths({"region": "S"}, {"region": "N", "district": "b"}), 3),
        (Or([NO_FILTER, STOCK]), 2),
        (And([NO_FILTER, ~NO_FILTER, STOCK]), 2),
    ],
    ids=repr,
)
def test_filter_and_negation_are_complementary(facts, where, count):
    assert (where.apply(facts).count(), (~where).apply(facts).count()) == (
        count,
        6 - count,
    )


def test_path_filter_supports_thousands_of_locations(facts):
    paths = [{"district": name} for name in ["b", *map(str, range(2000))]]
    assert on_paths(*paths).apply(facts).count() == 2


def test_null_condition_is_treated_as_false(facts):
    assert (~Where(col("patient_id") > 1)).apply(facts).count() == 3


def test_reversed_interval_returns_empty_result(facts):
    reversed_interval = Interval(date(2021, 1, 1), date(2020, 1, 1))
    assert_rows(query(facts, sums("cases"), where=reversed_interval | CASES), [])


@pytest.mark.parametrize(
    ("formula", "value"),
    [
        ("1 + 2 * in", 13),
        ("-(in - 007) / .5", 2),
        ("2--in", 8),
        ("1 / (in - 6)", None),
        ("3/2", 1.5),
    ],
)
def test_formula_arithmetic(spark, formula, value):
    column = Expression(formula).column(lambda name: lit(6.0))
    assert spark.range(1).select(column).first()[0] == value


# The code injection attempts are synthetic test inputs.
@pytest.mark.parametrize(
    "formula",
    [
        "",
        "(a +",
        "a b",
        "a ^ 2",
        "a ** 2",
        "a // 2",
        "+a",
        "1e3",
        "a.b",
        "()",
        "abs(a)",
        "__import__('os')",
    ],
)
def test_formula_rejects_unsupported_syntax(formula):
    with pytest.raises(FormulaError):
        Expression(formula)


def test_evaluation_layers_exclude_cycles():
    dependencies = {
        "c": ["a", "b"],
        "b": ["a", "raw"],
        "a": [],
        "loop": ["loop"],
        "after": ["a", "loop"],
    }
    assert evaluation_layers(dependencies) == [["a"], ["b"], ["c"]]
